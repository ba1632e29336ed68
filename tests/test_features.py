import math

import pytest
from pyspark.sql import functions as F

from cardrisk.functions import features as feat
from cardrisk.functions import scoring


def test_amount_flag_and_band_edges(spark):
    amounts = [-1.0, 49.99, 50.0, 199.99, 200.0, 499.99, 500.0, 500.01, None, float("nan")]
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    rows = df.select(feat.high_amount_flag(F.col("amount")).alias("h"),
                     feat.amount_category(F.col("amount")).alias("b")).collect()
    assert [r.h for r in rows] == [0, 0, 0, 0, 0, 0, 0, 1, 0, 1]
    assert [r.b for r in rows] == ["low", "low", "medium", "medium", "high", "high",
                                   "very_high", "very_high", "very_high", "very_high"]


def test_night_flag_rules(spark):
    hours = [-1, 0, 5, 6, 23, 24, None]
    df = spark.createDataFrame([(h,) for h in hours], "hour int")
    rows = df.select(feat.night_hour_flag(F.col("hour")).alias("d"),
                     feat.night_hour_flag(F.col("hour"), first=None).alias("s")).collect()
    assert [r.d for r in rows] == [0, 1, 1, 0, 0, 0, 0]
    assert [r.s for r in rows] == [1, 1, 1, 0, 0, 0, 0]


def test_decision_risk_and_rounding(spark):
    ps = [0.0, 0.29996, 0.3, 0.5, 0.50004, 0.6999, 0.7, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    rows = df.select(*scoring.prediction_columns(F.col("p"))).collect()
    assert [r.is_fraud for r in rows] == [False, False, False, False, True, True, True, True]
    assert [r.risk_level for r in rows] == ["LOW", "LOW", "MEDIUM", "MEDIUM", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]
    assert [r.fraud_probability for r in rows] == [0.0, 0.3, 0.3, 0.5, 0.5, 0.6999, 0.7, 1.0]


@pytest.mark.parametrize("amount,hour,expected", [
    (45.0, 14, -3.5), (45.0, 2, -1.5), (600.0, 14, -0.5), (600.0, 2, 1.5), (900.0, 14, 0.25), (900.0, 2, 2.25),
    (500.0, 5, -1.5), (800.0, -1, 2.25),
])
def test_stand_in_margin(spark, amount, hour, expected):
    row = spark.range(1).select(
        scoring.stand_in_margin(F.lit(amount), F.lit(hour)).alias("m"),
        scoring.stand_in_probability(F.lit(amount), F.lit(hour)).alias("p")).first()
    assert row.m == expected
    assert row.p == pytest.approx(1 / (1 + math.exp(-expected)), rel=1e-12)


def test_money_sum_is_exact_and_zero_when_empty(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (1234.56,)], "amount double")
    assert str(df.agg(scoring.money_sum(F.col("amount"))).first()[0]) == "1234.56"
    empty = df.filter("amount > 1e9")
    assert str(empty.agg(scoring.money_sum(F.col("amount"))).first()[0]) == "0.00"
