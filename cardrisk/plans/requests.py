"""Batch jobs over scoring requests and the request timing log.

The scoring service validated and scored one request body at a time; here
the same rules run over a whole table of request bodies, with rejected
requests kept (with their reasons) in a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions.records import assign_ids, utc_date
from cardrisk.functions.scoring import fraud_decision, result_label, stand_in_probability
from cardrisk.functions.validation import validate_requests
from cardrisk.operators import monitoring
from cardrisk.operators.scoring import with_predictions
from cardrisk.session import run_dir, spread, staged
from cardrisk.sources import tables


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its validation outcome, failing fields and coerced values."""
    return validate_requests(spread(tables.score_requests(spark, tables_dir)))


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests per failing field, with the total number rejected."""
    validated = validate_score_requests(spark, tables_dir)
    # Each rejected request adds a null entry standing for "any field", so one
    # pass counts both; a valid request has no errors and explodes to nothing.
    with_any = F.when(F.size("errors") > 0, F.concat(F.col("errors"), F.array(F.lit(None).cast("string"))))
    fields = validated.select(F.explode(with_any).alias("field"))
    counts = fields.groupBy("field").agg(F.count(F.lit(1)).alias("rejected"))
    # At most six rows reach this window.
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("field").isNull(), F.col("rejected"))).over(everything)
    return (counts.select("field", "rejected", total.alias("total_rejected"))
            .filter(F.col("field").isNotNull()))


def request_predictions(validated: DataFrame, prefix: str = "REQ_") -> DataFrame:
    """Prediction records of valid requests, scored with the stand-in scorer."""
    valid = validated.filter(F.col("valid"))
    scored = with_predictions(valid, stand_in_probability(F.col("amount"), F.col("hour")))
    return scored.select("request_id", F.concat(F.lit(prefix), F.col("request_id").cast("string"))
                         .alias("transaction_id"), "is_fraud", "fraud_probability", "risk_level")


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Invalid requests with the fields that failed."""
    return validated.filter(~F.col("valid")).select("request_id", "errors")


def score_requests_to(spark: SparkSession, requests: DataFrame, out: str) -> DataFrame:
    """Validate once into ``<out>/validated``; write rejected requests to ``<out>/rejected``.

    Returns the predictions of the valid requests. Both outputs read the
    staged validation, so each body is parsed exactly once.
    """
    validated = staged(validate_requests(requests), f"{out}/validated")
    rejected_requests(validated).write.parquet(f"{out}/rejected")
    return request_predictions(validated)


def score_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and score every request; rejected requests go to a side table."""
    out = run_dir(spark, "score-request-batch")
    return score_requests_to(spark, spread(tables.score_requests(spark, tables_dir)), out)


def assign_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's transaction id (from its key) and a fresh random version-4 response id."""
    requests = tables.score_requests(spark, tables_dir).select("request_id")
    keyed = assign_ids(requests, "transaction_id", prefix="TXN_", key="request_id")
    return assign_ids(keyed, "response_id")


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative prediction latency histogram from the timing log."""
    obs = monitoring.prediction_observations(tables.request_timings(spark, tables_dir))
    return monitoring.latency_histogram(obs)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 prediction latency and the exact observation count."""
    obs = monitoring.prediction_observations(tables.request_timings(spark, tables_dir))
    return monitoring.latency_percentiles(obs)


def serving_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests against the timing log, per UTC day of arrival and outcome.

    Counts requests without a log line, those logged as a server error, and those
    logged with a status that does not fit their outcome (422 for rejected
    requests, 200 for the rest), with the mean and greatest latency of those that
    were answered.
    """
    validated = staged(validate_requests(spread(tables.score_requests(spark, tables_dir)), keep=("request_id", "received_at")),
                       run_dir(spark, "validated-requests"))
    decision = fraud_decision(stand_in_probability(F.col("amount"), F.col("hour")))
    requests = validated.select("request_id", utc_date(F.col("received_at")).alias("day"),
                                F.when(F.col("valid"), result_label(decision)).otherwise("rejected").alias("outcome"))
    # Repeated log lines are copies.
    log = (tables.request_timings(spark, tables_dir).where(F.col("route") == "/predict")
           .select("request_id", "status_code", "latency_seconds").dropDuplicates(["request_id"]))
    status = F.col("status_code")
    right = F.when(F.col("outcome") == "rejected", 422).otherwise(200)
    latency = F.when(status == 200, F.col("latency_seconds"))
    return requests.join(log, "request_id", "left").groupBy("day", "outcome").agg(
        F.count("*").alias("requests"), F.count_if(status.isNull()).alias("unlogged"),
        F.count_if(status == 500).alias("server_errors"),
        F.count_if((status != 500) & (status != right)).alias("status_conflicts"), F.count(latency).alias("timed"),
        F.avg(latency).alias("mean_latency"), F.max(latency).alias("max_latency"))
