import pytest
from pyspark.sql import functions as F

from cardrisk.operators import monitoring

# Made-up timing log lines: repeats, nulls, other routes and failures, values on bucket bounds.
LINES = [
    (1, "/predict", 200, 0.005), (1, "/predict", 200, 0.005), (2, "/predict", 200, 0.0051),
    (3, "/predict", 200, None), (4, "/predict", 500, 0.2), (5, "/health", 200, 0.001),
    (6, "/predict", 200, 10.0), (7, "/predict", 200, 11.5), (8, "/predict", 200, 1.0), (9, "/predict", 422, 0.3),
]


def test_histogram_matches_brute_force(spark):
    df = spark.createDataFrame(LINES, "request_id long, route string, status_code int, latency_seconds double")
    rows = monitoring.latency_histogram(monitoring.prediction_observations(df)).collect()
    obs = {rid: v for rid, route, status, v in LINES if route == "/predict" and status == 200 and v is not None}
    values = list(obs.values())
    bounds = list(monitoring.LATENCY_BOUNDS) + [float("inf")]
    assert [r.le for r in sorted(rows, key=lambda r: r.le)] == bounds
    for r in rows:
        assert r.cumulative_count == sum(v <= r.le for v in values)
        assert r["count"] == len(values)
        assert r.sum == pytest.approx(sum(values))
    counts = [r.cumulative_count for r in sorted(rows, key=lambda r: r.le)]
    assert counts == sorted(counts) and counts[-1] == len(values)


def test_percentiles_are_observed_values_of_the_right_rank(spark, sf001):
    df = spark.read.parquet(f"{sf001}/request_timings.parquet")
    obs = monitoring.prediction_observations(df)
    values = sorted(r.latency_seconds for r in obs.collect())
    n = len(values)
    row = monitoring.latency_percentiles(obs).first()
    assert row.n == n
    for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_prediction_counters(spark):
    df = spark.createDataFrame([(True, 10.0), (True, -2.5), (False, 99.0)], "is_fraud boolean, amount double")
    counts = {r.result: r.predictions for r in monitoring.prediction_counts(df).collect()}
    assert counts == {"fraud": 2, "legit": 1}
    total = monitoring.fraud_amount_total(df).first()
    assert str(total.flagged_amount) == "7.50" and total.flagged_count == 2
    totals = {r.result: str(r.flagged_amount) for r in monitoring.prediction_totals(df).collect()}
    assert totals == {"fraud": "7.50", "legit": "0.00"}
    none = monitoring.fraud_amount_total(df.filter(~F.col("is_fraud"))).first()
    assert str(none.flagged_amount) == "0.00" and none.flagged_count == 0
