import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardrisk.functions import records as rec

FIELDS = rec.TRANSACTION_FIELDS
TEXT = {"transaction_id", "customer_id", "merchant", "category", "timestamp"}
INTS = {"hour", "day_of_week", "is_fraud"}


def plain_decode(value):
    """Decode one message by the rules, in plain Python: (fields, corrupt)."""
    nulls = {f: None for f in FIELDS}
    if value is None:
        return nulls, False
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return nulls, True
    if not isinstance(obj, dict):
        return nulls, True
    out, corrupt = {}, False
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in TEXT:
            out[f] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        elif f == "amount":
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                out[f] = float(v)
            elif isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
                out[f] = float(v.replace("Infinity", "inf"))
            else:
                out[f], corrupt = None, True
        else:
            if isinstance(v, int) and not isinstance(v, bool) and -2 ** 31 <= v < 2 ** 31:
                out[f] = v
            else:
                out[f], corrupt = None, True
    return out, corrupt


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


# Made-up messages covering every decoding rule.
MESSAGES = [
    b'{"transaction_id":"t1","customer_id":"CUST_1","amount":12.5,"merchant":"M","category":"food",'
    b'"hour":3,"day_of_week":1,"is_fraud":0,"timestamp":"2026-03-02T03:00:00.123456"}',
    b'{"amount":"abc","hour":2}',
    b'{"amount":"45.5","merchant":"Shop"}',
    b'{"amount":"NaN"}',
    b'{"amount":"-Infinity"}',
    b'{"hour":2.0,"day_of_week":3}',
    b'{"hour":"2"}',
    b'{"hour":99999999999}',
    b'{"hour":-1,"amount":-20}',
    b'{"merchant":12,"category":true}',
    b"{}",
    None,
    b"null",
    b"txn abc amount=3",
    b'{"transaction_id": "x", "amount"',
    b"[1, 2]",
    b'{"extra": {"a": [1, 2]}, "note": "long", "amount": 5}',
    b'  {\n  "amount": 7,\n  "merchant": "Caf\\u00e9"\n}  ',
    b'{"merchant": "  K\xc3\xa9strel  "}',
    b'{"is_fraud": true}',
]


def test_decode_rules_match_plain_decoder(spark):
    df = spark.createDataFrame([(i, 0, m) for i, m in enumerate(MESSAGES)], "offset long, partition int, value binary")
    got = {r.offset: r for r in rec.decode_records(df, envelope=()).collect()}
    for i, message in enumerate(MESSAGES):
        fields, corrupt = plain_decode(message)
        row = got[i]
        assert row.corrupt == corrupt, (message, row)
        for f in FIELDS:
            assert same(row[f], fields[f]), (message, f, row[f], fields[f])


def test_copies_count_once_and_redeliveries_are_kept(spark):
    rows = [(0, 10, b'{"transaction_id":"a"}'), (0, 10, b'{"transaction_id":"a"}'),
            (0, 11, b'{"transaction_id":"a"}'), (1, 10, b'{"transaction_id":"b"}')]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    out = rec.distinct_records(rec.decode_records(df, envelope=()))
    assert sorted((r.partition, r.offset) for r in out.collect()) == [(0, 10), (0, 11), (1, 10)]


def test_decode_matches_plain_decoder_on_odd_table(spark, odd):
    from cardrisk.plans import topic_reports
    table = pq.read_table(f"{odd}/txn_topic.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = {}
    for r in table:
        expected[(r["partition"], r["offset"])] = plain_decode(r["value"])
    got = topic_reports.decode_messages(spark, odd).collect()
    assert len(got) == len(expected)
    for row in got:
        fields, corrupt = expected[(row.partition, row.offset)]
        assert row.corrupt == corrupt
        for f in FIELDS:
            assert same(row[f], fields[f]), (row.partition, row.offset, f)


def test_event_time_parsing(spark):
    texts = ["2026-03-02T03:04:05", "2026-03-02T03:04:05.1", "2026-03-02T03:04:05.123456",
             "2026-03-02T03:04:05+01:00", "2026-03-02 03:04:05", "2026-02-30T01:00:00", None, "x",
             "2026-03-02T03:04:60", "2026-03-02T24:00:00", "2026-03-02T03:04:05."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(rec.event_time(F.col("t")).alias("e")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2026-03-02T03:04:05", "2026-03-02T03:04:05.100000", "2026-03-02T03:04:05.123456",
        None, None, None, None, None, None, None, None]


def test_encode_roundtrip_keeps_every_value(spark, odd):
    from cardrisk.plans import topic_reports
    out = topic_reports.json_encode_roundtrip(spark, odd)
    assert out.filter(~F.col("roundtrip_equal")).count() == 0
    nulls = out.filter(F.col("json").contains('"amount":null')).count()
    assert nulls > 0


# Awkward values for any field, made up for the test. Text fields get numbers whose JSON text
# is already canonical, since re-serialised numbers are written in canonical form.
VALUE_POOL = [0, 3, -1, 47, 2 ** 31, 2 ** 40, 10 ** 30, 2.0, 2.5, -0.0, 1e3, 45.5, 1e300,
              "45.5", "2", "NaN", "Infinity", "-Infinity", "abc", "", "Kestrel Mart", "Pell’s Diner",
              True, False, None, {"a": [1, 2]}, [1, 2]]
TEXT_POOL = [v for v in VALUE_POOL if not isinstance(v, float)] + [2.5, 45.5]


def test_random_messages_match_plain_decoder(spark):
    import random
    rnd = random.Random(23)
    messages = []
    for i in range(600):
        obj = {}
        for f in FIELDS:
            if rnd.random() < 0.1:
                continue
            obj[f] = rnd.choice(TEXT_POOL if f in TEXT else VALUE_POOL)
        text = json.dumps(obj, allow_nan=False) if rnd.random() < 0.9 else json.dumps(obj)[: rnd.randint(0, 30)]
        messages.append((i, 0, text.encode("utf-8")))
    df = spark.createDataFrame(messages, "offset long, partition int, value binary")
    got = {r.offset: r for r in rec.decode_records(df, envelope=()).collect()}
    for i, _, message in messages:
        fields, corrupt = plain_decode(message)
        row = got[i]
        assert row.corrupt == corrupt, message
        for f in FIELDS:
            assert same(row[f], fields[f]), (message, f, row[f], fields[f])
