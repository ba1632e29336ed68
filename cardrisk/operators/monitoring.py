"""The service's counters and histogram, computed as aggregates.

The scoring service counted predictions by result, summed the amount it
flagged as fraud and kept a latency histogram. Here each of those is an
aggregate over a table (or a stateful aggregate over a stream), so it covers
every scored transaction instead of one process's lifetime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.scoring import money_sum, result_label

#: Upper bounds, in seconds, of the default latency histogram buckets; +Inf closes it.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)


def prediction_observations(timings: DataFrame, route: str = "/predict", status: int = 200,
                            seconds: str = "latency_seconds", dedup_delay: str | None = None) -> DataFrame:
    """Latency observations of successful predictions, one per request.

    Log lines repeating a request id are identical copies, so filtering
    before the deduplicating shuffle is equivalent and shuffles less. On a
    stream, ``dedup_delay`` bounds the remembered ids to a watermark on
    ``started_at``; without it every id is remembered (exact).
    """
    kept = timings.filter((F.col("route") == route) & (F.col("status_code") == status)
                          & F.col(seconds).isNotNull())
    if dedup_delay is None:
        return kept.select("request_id", F.col(seconds).alias("latency_seconds")).dropDuplicates(["request_id"])
    return (kept.select("request_id", "started_at", F.col(seconds).alias("latency_seconds"))
            .withWatermark("started_at", dedup_delay)
            .dropDuplicatesWithinWatermark(["request_id"]).drop("started_at"))


def histogram_aggs(x: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> list[Column]:
    """One ``count_if(x <= b)`` per bound plus the total count and sum, for a single pass."""
    return ([F.count_if(x <= F.lit(b)).alias(f"le_{i}") for i, b in enumerate(bounds)]
            + [F.count(x).alias("count"), F.sum(x).alias("sum")])


def histogram_rows(wide: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Unpivot the single-row histogram into ``le, cumulative_count, count, sum`` rows."""
    items = ", ".join(f"cast({b!r} as double), le_{i}" for i, b in enumerate(bounds))
    n = len(bounds) + 1
    return wide.selectExpr(
        f"stack({n}, {items}, cast('Infinity' as double), `count`) as (le, cumulative_count)",
        "`count`", "coalesce(`sum`, 0D) as `sum`").select(
        "le", F.col("cumulative_count").cast("long").alias("cumulative_count"),
        F.col("count").cast("long").alias("count"), F.col("sum").cast("double").alias("sum"))


def latency_histogram(observations: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``<=`` bucket counts with the total count and sum of the observations."""
    wide = observations.agg(*histogram_aggs(F.col("latency_seconds"), bounds))
    return histogram_rows(wide, bounds)


def latency_percentiles(observations: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99),
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (observed values, rank error about ``n / accuracy``) and exact ``n``."""
    pct = F.percentile_approx("latency_seconds", list(quantiles), accuracy)
    names = [f"p{round(q * 100):d}" for q in quantiles]
    row = observations.agg(pct.alias("_q"), F.count(F.lit(1)).alias("n"))
    return row.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(names)],
                      F.col("n").cast("long").alias("n"))


def prediction_counts(scored: DataFrame, decision: str = "is_fraud") -> DataFrame:
    """``result`` ('fraud' or 'legit') and ``predictions``, for results that occur."""
    return (scored.groupBy(result_label(F.col(decision)).alias("result"))
            .agg(F.count(F.lit(1)).alias("predictions")))


def fraud_amount_total(scored: DataFrame, decision: str = "is_fraud", amount: str = "amount") -> DataFrame:
    """Exact total (cents) and count of rows predicted as fraud; 0 when there are none."""
    flagged = scored.filter(F.col(decision))
    return flagged.agg(money_sum(F.col(amount)).alias("flagged_amount"),
                       F.count(F.lit(1)).alias("flagged_count"))


def prediction_totals(scored: DataFrame, decision: str = "is_fraud", amount: str = "amount") -> DataFrame:
    """Per result: ``predictions`` and ``flagged_amount`` (the fraud amount; 0 for legit)."""
    result = result_label(F.col(decision))
    return (scored.groupBy(result.alias("result"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 money_sum(F.when(F.col(decision), F.col(amount)).otherwise(F.lit(0.0))).alias("flagged_amount")))
