"""Merchant name matching, cross-validation folds, depth tuning, and rewriting stores: erasure and compaction."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardrisk.functions import records
from cardrisk.operators import sampling
from cardrisk.plans import erasure
from cardrisk.plans.topic_reports import topic_records
from cardrisk.session import run_dir


def test_folds_are_even_and_do_not_depend_on_row_order(spark):
    rows = [(i, int(i % 11 == 0)) for i in range(500)]
    found = [sampling.folds(spark.createDataFrame(order, "row_id long, is_fraud int")).collect()
             for order in (rows, random.Random(1).sample(rows, len(rows)))]
    assert {(r.row_id, r.fold) for r in found[0]} == {(r.row_id, r.fold) for r in found[1]}
    sizes = Counter((r.is_fraud, r.fold) for r in found[0])
    for label in (0, 1):
        counts = [sizes[label, fold] for fold in range(3)]
        assert max(counts) - min(counts) <= 1 and sum(counts) == sum(y == label for _, y in rows)


def test_erasing_leaves_equal_rows_of_others(spark):
    scratch = run_dir(spark, "erasure-test")
    schema = "transaction_id string, amount double, is_fraud int, date date"
    day, other = "2026-03-02", "2026-03-03"
    rows = [("a", 1.0, 0, day)] * 3 + [("a", None, 0, day), ("b", 2.0, 1, day), ("b", 2.0, 1, other), ("c", 3.0, 0, "2026-03-04")]
    table = spark.createDataFrame(rows, "transaction_id string, amount double, is_fraud int, date string")
    table.withColumn("date", F.to_date("date")).write.partitionBy("date").parquet(f"{scratch}/store")
    theirs = spark.createDataFrame([("a", 1.0, 0, day, 2), ("a", None, 0, day, 0), ("b", 2.0, 1, other, 0)],
                                   "transaction_id string, amount double, is_fraud int, date string, others int")
    theirs = theirs.withColumn("date", F.to_date("date"))
    keys = ["date", "transaction_id", "amount", "is_fraud"]

    def stored():
        data = spark.read.schema(schema).parquet(f"{scratch}/store")
        return (sorted(((r[0], r[1], str(r[3])) for r in data.collect()), key=str),
                {r[0] for r in data.select(F.input_file_name()).distinct().collect()})
    files = stored()[1]
    for erased in ({day: 2, other: 1, "2026-03-04": 0}, {day: 0, "2026-03-04": 0}):
        report = erasure.erase_rows(spark, f"{scratch}/store", schema, "date", theirs, keys).collect()
        assert {str(r["date"]): r["erased"] for r in report} == erased
        left, now = stored()
        assert left == [("a", 1.0, day), ("a", 1.0, day), ("b", 2.0, day), ("c", 3.0, "2026-03-04")]
        assert {f for f in now if "2026-03-04" in f} == {f for f in files if "2026-03-04" in f}


def test_nothing_of_an_erased_customer_is_left_aside(spark, odd):
    out = run_dir(spark, "erasure-test")
    erasure.topic_to_feature_store(spark, odd, f"{out}/f")
    erasure.scored_predictions_store(spark, odd, f"{out}/p")
    records = erasure.dated_records(spark, odd)
    aside = [f"{out}/f/rejected", f"{out}/p/undated"]
    before = [spark.read.parquet(path).count() for path in aside]
    assert not [r for r in erasure.erase_customers(records, [], f"{out}/f", f"{out}/p").collect() if r.erased]
    customers = [r[0] for r in records.select("customer_id").distinct().collect() if r[0] is not None]
    report = erasure.erase_customers(records, customers, f"{out}/f", f"{out}/p").collect()
    assert report and all(r.rows_before == r.erased + r.rows_after for r in report)
    nameless = records.where("customer_id is null").select("partition", "offset")
    for path, count in zip(aside, before):
        left = spark.read.parquet(path)
        assert left.count() <= count and left.join(nameless, ["partition", "offset"], "left_anti").isEmpty()
    again = erasure.erase_customers(records, customers, f"{out}/f", f"{out}/p").collect()
    assert not any(r.erased for r in again)


def test_erasing_decodes_the_topic_once(spark, odd, monkeypatch):
    decoded, decode = [], records.decode_records
    monkeypatch.setattr(records, "decode_records", lambda *args: decoded.append(args) or decode(*args))
    report = erasure.erase_customer_data(spark, odd).collect()
    assert len(decoded) == 1
    assert all(row.rows_before == row.erased + row.rows_after for row in report) and any(row.erased for row in report)
