"""From the topic to decisions: fraud alerts, and the connected flow into both stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions import records as rec
from cardrisk.operators.scoring import scorable, score_stand_in
from cardrisk.session import run_dir
from cardrisk.sources import feature_store, topic
from cardrisk.sources.tables import read_or_empty
from cardrisk.streaming.batches import Output
from cardrisk.streaming.jobs import (AVAILABLE_NOW, PREDICTION_COLUMNS, PREDICTION_SCHEMA, finish, run_outputs,
                                     topic_source)

ALERT_SCHEMA = ("transaction_id string, customer_id string, amount double, merchant string, timestamp string, "
                "fraud_probability double, risk_level string")
ALERT_COLUMNS = ("transaction_id", "customer_id", "amount", "merchant", "timestamp", "fraud_probability", "risk_level")


def start_fraud_alerts(source: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                       options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start publishing an alert for every topic message predicted as fraud, once per distinct message.

    Deliveries of one message are equal byte for byte. The stream remembers a
    digest of each message it alerted on, and of no other, in its checkpoint, so a
    delivery days later or after a restart stays silent. Alerts in a folder are
    exact. With ``fmt="kafka"`` (``target`` being the topic) Kafka may repeat the
    alerts of a batch that failed while it was written.
    """
    decoded = source.select(F.unhex(F.sha2("value", 256)).alias("digest"), rec.decode_value(F.col("value")).alias("m"))
    flagged = score_stand_in(decoded.select("digest", "m.*")).where("is_fraud").dropDuplicates(["digest"])
    alerts = topic.as_messages(flagged.select(*ALERT_COLUMNS))
    if fmt == "kafka":
        alerts = alerts.withColumn("topic", F.lit(target))
    writer = (alerts.writeStream.format(fmt).outputMode("append").options(**(options or {}))
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    return writer.start() if fmt == "kafka" else writer.start(target)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts published to a folder, one row each."""
    published = read_or_empty(spark, target, "key binary, value binary")
    return published.select(F.from_json(F.col("value").cast("string"), ALERT_SCHEMA).alias("a")).select("a.*")


def stream_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic, publish one alert per message flagged as fraud, and read the alerts back."""
    out = run_dir(spark, "fraud-alerts")
    finish(start_fraud_alerts(topic_source(spark, tables_dir), f"{out}/alerts", f"{out}/checkpoint"))
    return read_alerts(spark, f"{out}/alerts")


def start_connected_flow(source: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Start one stream from the topic into ``<out>/features``, ``<out>/predictions`` and ``<out>/set_aside``.

    Dated records with an id go to the feature store, dated ones that can be
    scored to the prediction store. A record missing from either is set aside with
    its place on the topic, its raw message and the reason. Every micro-batch is
    decoded once and fills all three; if it fails in between, its repetition
    replaces what was written.
    """
    decoded = rec.decode_records(source.withColumn("raw_value", F.col("value")), envelope=("timestamp", "raw_value"))
    dated = decoded.withColumn("date", F.to_date(rec.event_time(F.col("timestamp"))))
    reason = (F.when(F.col("corrupt"), "corrupt").when(F.col("date").isNull(), "no event date")
              .when(F.col("transaction_id").isNull(), "no transaction id").when(~scorable(), "not scorable"))
    is_feature = F.col("date").isNotNull() & F.col("transaction_id").isNotNull()
    is_prediction = F.col("date").isNotNull() & scorable()
    marked = dated.withColumn("reason", F.when(~(is_feature & is_prediction), reason))
    # Only messages that are set aside carry their text further.
    marked = marked.withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("raw_value")))
    features = Output(feature_store.store_path(out), lambda b: b.where(is_feature).select(
        "date", "transaction_id", "amount", "is_fraud"), date="date")
    predictions = Output(f"{out}/predictions", lambda b: score_stand_in(b.where("date is not null")).select(
        "date", *PREDICTION_COLUMNS), date="date")
    set_aside = Output(f"{out}/set_aside", lambda b: b.where("reason is not null").select(
        "partition", "offset", "broker_timestamp", "raw_value", "reason", "date"))
    return run_outputs(marked, out, [features, predictions, set_aside], trigger)


def flow_totals(spark: SparkSession, out: str) -> DataFrame:
    """What the connected flow has stored under ``out``, by event date, counted in the outputs themselves."""
    stores = {"features": feature_store.read_store(spark, out, schema=feature_store.FEATURE_STORE_SCHEMA),
              "predictions": read_or_empty(spark, f"{out}/predictions", f"{PREDICTION_SCHEMA}, date date"),
              "set_aside": read_or_empty(spark, f"{out}/set_aside", "reason string, date date")}
    flags = {name: F.lit(0) if name != "predictions" else F.col("is_fraud").cast("int") for name in stores}
    rows = [store.select("date", F.lit(name).alias("output"), flags[name].alias("flagged")) for name, store in stores.items()]
    return (rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy(F.col("date").alias("event_date"))
            .agg(*[F.count_if(F.col("output") == name).alias(name) for name in ("features", "predictions")],
                 F.sum("flagged").alias("flagged"), F.count_if(F.col("output") == "set_aside").alias("set_aside")))


def stream_connected_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the topic through the connected flow and count each date's rows in its three outputs."""
    out = run_dir(spark, "connected-flow")
    finish(start_connected_flow(topic_source(spark, tables_dir), out))
    return flow_totals(spark, out)
