import json
import math
import re

import pyarrow.parquet as pq
import pytest

from cardrisk.functions.validation import REQUEST_FIELDS, validate_requests

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")


def _reject_constant(name):
    raise ValueError(name)


def plain_validate(body):
    """Validate one body by the rules, in plain Python: (valid, errors, values)."""
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return False, ["body"], None
    if not isinstance(obj, dict):
        return False, ["body"], None
    values = {}
    a = obj.get("amount")
    if isinstance(a, (int, float)) and not isinstance(a, bool) and math.isfinite(a):
        values["amount"] = float(a)
    elif isinstance(a, str) and DECIMAL.fullmatch(a):
        values["amount"] = float(a)
    for f in ("hour", "day_of_week"):
        v = obj.get(f)
        number = None
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            number = float(v)
        elif isinstance(v, str) and WHOLE.fullmatch(v):
            number = float(v)
        if number is not None and math.isfinite(number) and number == math.floor(number) \
                and -2 ** 31 <= number < 2 ** 31:
            values[f] = int(number)
    for f in ("merchant", "category"):
        if isinstance(obj.get(f), str):
            values[f] = obj[f]
    errors = [f for f in REQUEST_FIELDS if f not in values]
    return not errors, errors, values if not errors else None


VALID = {"amount": 45.0, "hour": 14, "day_of_week": 1, "merchant": "Walmart", "category": "grocery"}

# One changed field per case, made up for the test.
CASES = [
    ({"amount": "45.5"}, True), ({"amount": 45}, True), ({"amount": -1}, True),
    ({"hour": "2"}, True), ({"hour": 2.0}, True), ({"hour": "2.0"}, True), ({"hour": 99}, True),
    ({"merchant": ""}, True),
    ({"amount": None}, False), ({"amount": "abc"}, False), ({"hour": 2.5}, False), ({"merchant": 1}, False),
    ({"amount": "NaN"}, False), ({"amount": True}, False), ({"hour": "2.5"}, False), ({"category": None}, False),
]


@pytest.mark.parametrize("change,valid", CASES)
def test_single_field_rules(spark, change, valid):
    body = json.dumps({**VALID, **change})
    row = validate_requests(spark.createDataFrame([(1, body)], "request_id long, body string")).first()
    assert row.valid == valid
    if valid:
        assert row.errors == []
    else:
        assert row.errors == [next(iter(change))]
        assert all(row[f] is None for f in REQUEST_FIELDS)


def test_missing_fields_and_bad_bodies(spark):
    bodies = [(1, json.dumps({"hour": 1})), (2, "not json"), (3, "[]"), (4, ""), (5, '{"amount": }'),
              (6, json.dumps({**VALID, "extra": {"x": 1}}))]
    rows = {r.request_id: r for r in validate_requests(
        spark.createDataFrame(bodies, "request_id long, body string")).collect()}
    assert rows[1].errors == ["amount", "day_of_week", "merchant", "category"]
    assert rows[2].errors == rows[3].errors == rows[4].errors == rows[5].errors == ["body"]
    assert rows[6].valid and rows[6].merchant == "Walmart"


def test_matches_plain_validator_on_table(spark, sf001):
    bodies = pq.read_table(f"{sf001}/score_requests.parquet", columns=["request_id", "body"]).to_pylist()
    got = {r.request_id: r for r in validate_requests(
        spark.read.parquet(f"{sf001}/score_requests.parquet")).collect()}
    assert len(got) == len(bodies)
    for b in bodies:
        valid, errors, values = plain_validate(b["body"])
        row = got[b["request_id"]]
        assert (row.valid, list(row.errors)) == (valid, errors), b
        if valid:
            assert {f: row[f] for f in REQUEST_FIELDS} == values


# Awkward JSON values for any field, made up for the test.
POOL = [0, 2, -1, 45, 2 ** 31, 2 ** 40, 10 ** 30, 2.0, 2.5, -0.0, 1e3, 45.5, 0.30000000000000004, 1e300,
        "45.5", "2", "2.0", "2.5", "abc", "NaN", "", " 4", "1e3", "+5", ".5", "5.", "-7", "1,234.50",
        "Kestrel Mart", True, False, None, {"a": 1}, [1, 2]]


def test_random_bodies_match_plain_validator(spark):
    import random
    rnd = random.Random(17)
    bodies = []
    for i in range(600):
        obj = {}
        for f in REQUEST_FIELDS:
            if rnd.random() < 0.1:
                continue
            obj[f] = rnd.choice(POOL)
        if rnd.random() < 0.1:
            obj["extra"] = rnd.choice(POOL)
        bodies.append((i, json.dumps(obj)))
    rows = {r.request_id: r for r in validate_requests(
        spark.createDataFrame(bodies, "request_id long, body string")).collect()}
    for i, body in bodies:
        valid, errors, values = plain_validate(body)
        row = rows[i]
        assert (row.valid, list(row.errors)) == (valid, errors), body
        if valid:
            assert {f: row[f] for f in REQUEST_FIELDS} == values, body
