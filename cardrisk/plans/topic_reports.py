"""Batch jobs over the transaction topic.

Each job reads ``txn_topic`` from a tables folder, decodes every record
(one per distinct partition and offset), and either returns the decoded
rows or scores the scorable ones and reports on them. The scorer here is
the fixed stand-in, so every figure has an exact expected value; the
fitted-model versions live in ``cardrisk.plans.training_jobs``.

Plan shape: the decode is a narrow projection; the only wide step before a
report's own aggregation is the deduplicating shuffle on (partition,
offset), which carries just the decoded columns the report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import features as feat
from cardrisk.functions import records as rec
from cardrisk.functions.scoring import cents, money_sum
from cardrisk.operators import encoding, metrics, monitoring
from cardrisk.operators.history import recent_activity
from cardrisk.operators.ranking import earlier_totals
from cardrisk.operators.scoring import scorable, score_stand_in
from cardrisk.session import run_dir, staged
from cardrisk.sources import tables

RECORD_FIELDS = rec.TRANSACTION_FIELDS


def topic_records(spark: SparkSession, tables_dir: str, envelope: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decoded topic records, one per (partition, offset)."""
    return rec.distinct_records(rec.decode_records(tables.topic(spark, tables_dir), envelope))


def scored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable topic records with the stand-in predictions (label = decoded is_fraud)."""
    return score_stand_in(topic_records(spark, tables_dir))


def labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records whose label is 0 or 1."""
    return metrics.labelled(scored_transactions(spark, tables_dir))


# ---------------------------------------------------------------- decoding


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into the nine typed fields, with a corrupt mark."""
    return topic_records(spark, tables_dir).select("partition", "offset", *RECORD_FIELDS, "corrupt")


def enrich_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's amount and hour with the high-amount flag, night flag and amount band."""
    r = topic_records(spark, tables_dir).select("partition", "offset", "amount", "hour")
    return feat.with_flags(r)


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time (local, no zone) and event date of every record, and whether its hour agrees."""
    r = topic_records(spark, tables_dir).select("partition", "offset", "hour", "timestamp")
    et = rec.event_time(F.col("timestamp"))
    return r.select("partition", "offset", et.alias("event_time"), F.to_date(et).alias("event_date"),
                    (F.col("hour") == F.hour(et)).alias("hour_matches"))


def json_encode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's fields encoded back to JSON, and whether decoding that text gives them again."""
    r = topic_records(spark, tables_dir).select("partition", "offset", *RECORD_FIELDS)
    encoded = r.select("*", rec.encode_value().alias("json"))
    again = encoded.select("*", rec.decode_value(F.col("json").cast("binary")).alias("_again"))
    same = F.lit(True)
    for name in RECORD_FIELDS:
        same = same & F.col(name).eqNullSafe(F.col(f"_again.{name}"))
    return again.select("partition", "offset", "json", same.alias("roundtrip_equal"))


def decode_quality_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records that are corrupt, empty, unscorable or scorable."""
    r = topic_records(spark, tables_dir)
    empty = F.lit(True)
    for name in RECORD_FIELDS:
        empty = empty & F.col(name).isNull()
    corrupt = F.col("corrupt")
    is_empty = ~corrupt & empty
    is_scorable = ~corrupt & ~empty & scorable()
    return r.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(corrupt).alias("corrupt"),
        F.count_if(is_empty).alias("empty"),
        F.count_if(~corrupt & ~empty & ~scorable()).alias("unscorable"),
        F.count_if(is_scorable).alias("scorable"), F.count_if(F.col("null_value")).alias("null_values"))


def approx_daily_distinct_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC broker day: exact record count and an estimate of distinct transaction ids (HLL++)."""
    r = topic_records(spark, tables_dir).select("broker_timestamp", "transaction_id")
    return (r.groupBy(rec.utc_date(F.col("broker_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("transaction_id", 0.01).alias("distinct_ids")))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions carried by two or more records, with distinct payloads and broker time span.

    Grouping is on the decoded id, so payloads are compared through their
    SHA-256 digest rather than shipped whole through the shuffle.
    """
    raw = tables.topic(spark, tables_dir)
    decoded = raw.select("partition", "offset", F.col("timestamp").alias("broker_timestamp"),
                         F.sha2(F.col("value"), 256).alias("_digest"),
                         rec.decode_value(F.col("value"))["transaction_id"].alias("transaction_id"))
    # Filtering after the deduplication keeps the filter from being pushed into
    # the decoding projection, where it would parse every payload a second time.
    one_per_record = (decoded.dropDuplicates(["partition", "offset"])
                      .filter(F.col("transaction_id").isNotNull()))
    return (one_per_record.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("_digest").alias("distinct_values"),
                 F.min("broker_timestamp").alias("first_timestamp"),
                 F.max("broker_timestamp").alias("last_timestamp"))
            .filter(F.col("records") >= 2))


# ---------------------------------------------------------------- scoring


def score_decoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorable record with its prediction from the stand-in scorer."""
    s = scored_transactions(spark, tables_dir)
    return s.select("partition", "offset", "transaction_id", "amount", "label",
                    "is_fraud", "fraud_probability", "risk_level")


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions by result, 'fraud' or 'legit'."""
    return monitoring.prediction_counts(scored_transactions(spark, tables_dir))


def fraud_amount_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total and count of transactions predicted as fraud."""
    return monitoring.fraud_amount_total(scored_transactions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, fn, tn of the decision against the label."""
    return metrics.confusion_matrix(labelled_scores(spark, tables_dir))


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the fraud class."""
    return metrics.precision_recall_f1(labelled_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report with accuracy, macro and weighted averages."""
    return metrics.classification_report(labelled_scores(spark, tables_dir))


def roc_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the unrounded probability."""
    return metrics.roc_auc(labelled_scores(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ROC area from binned probabilities."""
    return metrics.roc_auc_binned(labelled_scores(spark, tables_dir))


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve points at every distinct probability."""
    return metrics.roc_curve(labelled_scores(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality at decision thresholds 0.05 to 0.95."""
    return metrics.threshold_sweep(labelled_scores(spark, tables_dir))


def risk_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored transactions by risk level and decision, with amounts and labelled fraud."""
    s = scored_transactions(spark, tables_dir)
    return s.groupBy("risk_level", "is_fraud").agg(
        F.count(F.lit(1)).alias("records"), money_sum(F.col("amount")).alias("amount_total"),
        F.count_if(F.col("label") == 1).alias("labelled_fraud"))


def daily_detection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per event date."""
    s = labelled_scores(spark, tables_dir)
    dated = s.withColumn("event_date", F.to_date(rec.event_time(F.col("timestamp"))))
    daily = (dated.filter(F.col("event_date").isNotNull()).groupBy("event_date")
             .agg(*metrics.confusion_aggs(F.col("label"), F.col("is_fraud"))))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return daily.select("event_date", "tp", "fp", "fn", "tn",
                        metrics.precision_col(tp, fp).alias("precision"),
                        metrics.recall_col(tp, fn).alias("recall"))


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded hour: records, labelled fraud, flagged and the fraud rate."""
    s = labelled_scores(spark, tables_dir)
    by_hour = s.groupBy("hour").agg(F.count(F.lit(1)).alias("records"),
                                    F.count_if(F.col("label") == 1).alias("labelled_fraud"),
                                    F.count_if(F.col("is_fraud")).alias("flagged"))
    return by_hour.select("hour", "records", "labelled_fraud", "flagged",
                          (F.col("labelled_fraud") / F.col("records")).alias("fraud_rate"),
                          feat.night_hour_flag(F.col("hour")).alias("is_night_hour"))


def flagged_amount_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant text with a flagged transaction: records, flagged count and flagged amount."""
    s = scored_transactions(spark, tables_dir)
    per = s.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_fraud")).alias("flagged"),
        money_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("flagged_amount"))
    return per.filter(F.col("flagged") > 0)


def recall_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per amount band: records, tp, fp, fn, precision and recall."""
    s = labelled_scores(spark, tables_dir).withColumn("amount_category", feat.amount_category(F.col("amount")))
    per = s.groupBy("amount_category").agg(F.count(F.lit(1)).alias("records"),
                                           *metrics.confusion_aggs(F.col("label"), F.col("is_fraud"))[:3])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return per.select("amount_category", "records", "tp", "fp", "fn",
                      metrics.precision_col(tp, fp).alias("precision"),
                      metrics.recall_col(tp, fn).alias("recall"))


def flagged_by_risk_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged transactions and amounts by risk level and amount band -- the headline summary."""
    s = scored_transactions(spark, tables_dir).withColumn("amount_category", feat.amount_category(F.col("amount")))
    return s.groupBy("risk_level", "amount_category").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("is_fraud")).alias("flagged"),
        money_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("flagged_amount"))


# ---------------------------------------------------------------- encoding


def label_encode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant and category codes of every topic record from the training dictionaries."""
    dictionaries = encoding.fit_dictionaries(tables.training_rows(spark, tables_dir))
    r = topic_records(spark, tables_dir).select("partition", "offset", "merchant", "category")
    enc = encoding.encode(r, dictionaries)
    return enc.select("partition", "offset", "merchant", "merchant_enc", "category", "category_enc")


def unseen_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic merchant and category values the training dictionaries do not know."""
    dictionaries = encoding.fit_dictionaries(tables.training_rows(spark, tables_dir))
    r = topic_records(spark, tables_dir).select("merchant", "category")
    return encoding.unseen_values(r, dictionaries)


# ---------------------------------------------------------------- history and lateness


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transaction_id``, ``customer_id``, ``event_time`` and ``amount``, from each transaction's first delivery.

    The first is the one with the earliest broker timestamp, then partition, then
    offset. Records without an id, a customer or an event time are left out.
    """
    decoded = rec.decode_records(tables.topic(spark, tables_dir))
    whole = F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()
    delivery = F.struct("broker_timestamp", "partition", "offset", "customer_id", "event_time", "amount")
    # A filter on decoded fields before the grouping would parse every message again.
    return (decoded.withColumn("event_time", rec.event_time(F.col("timestamp")))
            .groupBy("transaction_id").agg(F.min(F.when(whole, delivery)).alias("first")).where("first is not null")
            .select("transaction_id", "first.customer_id", "first.event_time", "first.amount"))


def customer_recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its customer's number and amount of transactions in the 24 hours before it."""
    known = staged(first_deliveries(spark, tables_dir).select(
        "*", rec.local_micros(F.col("event_time")).alias("at"), cents(F.col("amount")).alias("cents")),
        run_dir(spark, "first-deliveries"))
    return recent_activity(known).select(
        "transaction_id", "customer_id", "event_time", "amount", F.col("transactions").alias("transactions_24h"),
        F.col("amount_sum").cast("decimal(18,2)").alias("amount_24h"), "seconds_since_previous")


#: Watermark delays, in seconds, from none to three days.
WATERMARK_DELAYS = (0, 60, 600, 3_600, 21_600, 86_400, 259_200)


def watermark_loss(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = WATERMARK_DELAYS) -> DataFrame:
    """How many transactions, and how much money, a stream would drop as too late under each watermark delay.

    A record is late by the time between its event and the latest event that had
    arrived before it.
    """
    timed = topic_records(spark, tables_dir).select(
        F.unix_micros("broker_timestamp").alias("arrived"),
        rec.local_micros(rec.event_time(F.col("timestamp"))).alias("event"), cents(F.col("amount")).alias("cents"))
    arrivals = staged(timed.where("event is not null"), run_dir(spark, "arrivals"))
    late = F.greatest(F.coalesce(F.col("event_before") - F.col("event"), F.lit(0)), F.lit(0))
    lateness = earlier_totals(arrivals, "arrived", 3_600_000_000, maxima=("event",)).select(late.alias("late"), "cents")
    # One pass counts all delays.
    beyond = [F.col("late") > delay * 1_000_000 for delay in delays]
    total = lateness.agg(F.count("*").alias("n"), F.max("late").alias("greatest"), *[
        F.struct(F.lit(delay).cast("long").alias("delay_seconds"), F.count_if(too_late).alias("late_records"),
                 F.coalesce(F.sum(F.when(too_late, F.col("cents"))), F.lit(0)).cast("decimal(18,2)").alias("late_amount"))
        .alias(f"delay_{i}") for i, (delay, too_late) in enumerate(zip(delays, beyond))])
    rows = total.select("n", "greatest", F.inline(F.array(*[f"delay_{i}" for i in range(len(delays))])))
    return rows.select("delay_seconds", "late_records", F.try_divide("late_records", "n").alias("late_share"),
                       "late_amount", (F.col("greatest") / 1_000_000).alias("max_lateness_seconds"))


# ---------------------------------------------------------------- drift

DRIFT_INPUTS = ("amount_category", "hour", "day_of_week", "merchant", "category")


def training_serving_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the model's inputs are distributed in the training table and on the topic, and how far apart they are."""
    def values(rows: DataFrame) -> DataFrame:
        return rows.withColumn("amount_category", feat.amount_category(F.col("amount"))).select(*DRIFT_INPUTS)

    return metrics.distribution_drift(values(tables.training_rows(spark, tables_dir)),
                                      values(topic_records(spark, tables_dir).where(scorable())),
                                      DRIFT_INPUTS, names=("training", "topic"))
