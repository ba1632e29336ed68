"""Customer history, offset bitmaps, alerts across restarts, and promotion of a better model."""

import random

import pytest
from pyspark.sql import functions as F

from cardrisk.functions import records as rec
from cardrisk.operators.history import recent_activity
from cardrisk.operators.metrics import distribution_drift, threshold_for_precision
from cardrisk.plans import model_service
from cardrisk.sources import tables, topic

SMALL = {"maxIter": 3, "maxDepth": 3}


def test_history_of_a_busy_customer_spreads_over_tasks(spark):
    rng = random.Random(5)
    # Made-up times in steps of an hour, so that many are equal or exactly 24 hours apart.
    rows = [(i, "busy" if i % 2 else f"c{i % 7}", rng.randrange(200) * 3_600_000_000, rng.choice([None, 1, -2, 5]))
            for i in range(600)]
    table = spark.createDataFrame(rows, "id long, customer_id string, at long, c int").select(
        "id", "customer_id", "at", F.col("c").cast("decimal(28,2)").alias("cents"))
    # As with a large table: no side of a join is small, no task takes several partitions.
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        found = recent_activity(table).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({row.task for row in found if row.customer_id == "busy"}) > 3
    by_id = {row.id: row for row in found}
    assert len(found) == len(by_id) == len(rows)
    for i, customer, at, _ in rows:
        earlier = [(other, cents) for _, name, other, cents in rows if name == customer and other < at]
        recent = [cents for other, cents in earlier if other >= at - 86_400_000_000]
        row = by_id[i]
        assert (row.transactions, row.amount_sum) == (len(recent), sum(c for c in recent if c is not None))
        assert row.seconds_since_previous == ((at - max(other for other, _ in earlier)) / 1e6 if earlier else None)


def test_lowest_threshold_for_a_precision(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(12) / 12, int(rng.random() < 0.4)) for _ in range(80)]
    scored = spark.createDataFrame(rows, "p double, label int")

    def at(threshold):
        flagged = [label for p, label in rows if p > threshold]
        return len(flagged), sum(flagged) / max(len(flagged), 1), sum(flagged) / sum(label for _, label in rows)

    for target in (0.0, 0.3, 0.45, 0.6, 1.0):
        found = threshold_for_precision(scored, target).first()
        fitting = [t for t in sorted({0.0, *[p for p, _ in rows]}) if at(t)[0] and at(t)[1] >= target]
        expected = (fitting[0], *at(fitting[0])) if fitting else (None,) * 4
        assert (found.threshold, found.flagged, found.precision, found.recall) == pytest.approx(expected)
        assert (found.default_precision, found.default_recall) == pytest.approx(at(0.5)[1:])
        assert (found.n_test, found.n_fraud_test) == (80, sum(label for _, label in rows))


def test_drift_is_symmetric_and_bounded(spark):
    left, right = (spark.createDataFrame([(v,) for v in values], "x string") for values in (["a", "a", None, ""], ["b", "c"]))
    drift = lambda a, b: distribution_drift(a, b, ["x"]).first().drift
    assert drift(left, left) == 0 and drift(left, right) == drift(right, left) == 1
    assert drift(left, right.limit(0)) is None


def labelled_rows(spark, first_minute, merchants, wrong=False):
    """Made-up labelled rows whose fraud is known by the merchant alone; ``wrong`` turns the labels round."""
    rows = [(0, i, (first_minute + i // 3) * 60_000_000, 10.0, 12, 1, merchants[i % 2], "food", int((i % 2 == 1) != wrong))
            for i in range(300)]
    return spark.createDataFrame(rows, "partition int, offset long, at long, amount double, hour int, day_of_week int, "
                                       "merchant string, category string, label int")


def test_the_newest_fifth_is_the_test(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(3), i, rng.randrange(6) * 25_000_000) for i in range(113)]
    split = model_service.newest_as_test(spark.createDataFrame(rows, "partition int, offset long, at long"))
    newest = sorted(rows, key=lambda r: (r[2], r[0], r[1]))[-23:]
    assert {(r.partition, r.offset, r.at) for r in split.where("split = 'test'").collect()} == set(newest)
