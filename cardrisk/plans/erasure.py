"""Erasing customers from the stored features and predictions.

The stores carry no customer, so the rows to erase are found through the
topic's records. Only the dates that lose rows are rewritten. Their remaining
rows are written to the shared folder first, so a run that was interrupted can be
repeated: it erases what is left to erase and nothing else. Only stores made by
the running process are changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.plans.storage_jobs import (FEATURE_COLUMNS, PREDICTION_STORE_SCHEMA, STORE_SCHEMA, dated_records,
                                         scored_predictions_store, topic_to_feature_store)
from cardrisk.session import require_own, run_dir, staged
from cardrisk.sources.feature_store import DATE_COLUMN, store_path
from cardrisk.sources.tables import read_or_empty

POSITION = ("partition", "offset")
_REJECTED_SCHEMA = ("partition int, offset bigint, date date, transaction_id string, amount double, is_fraud int, "
                    "corrupt boolean, run string")
_UNDATED_SCHEMA = ("partition int, offset bigint, transaction_id string, is_fraud boolean, "
                   "fraud_probability double, risk_level string, run string")


def erase_rows(spark: SparkSession, path: str, schema: str, folder: str, theirs: DataFrame,
               keys: Sequence[str]) -> DataFrame:
    """Remove rows from the dataset at ``path``, which is partitioned by ``folder``.

    ``theirs`` has ``keys``, once each, and ``others``: how many rows alike in the
    keys are someone else's and stay. Nulls match nulls. Folders that lose no row
    keep their files; one that loses all keeps an empty file. Returns ``folder``,
    ``rows_before`` and ``erased`` for every folder that had rows. Only a dataset
    under a ``run_dir`` of this process is changed; any other is refused.
    """
    require_own(path)
    stored = read_or_empty(spark, path, schema)
    wanted = theirs.select(*[F.col(key).alias(f"_{key}") for key in keys], F.col("others").alias("_others"))
    alike = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    # Rows that are alike are counted, so a row repeated without end is one entry here.
    matched = staged(stored.join(wanted, alike).groupBy(*stored.columns)
                     .agg(F.count("*").alias("_stored"), F.first("_others").alias("_others")),
                     run_dir(spark, "matched-rows"))
    surplus = F.greatest(F.col("_stored") - F.col("_others"), F.lit(0))
    erased = matched.groupBy(folder).agg(F.sum(surplus).alias("erased"))
    report = staged(stored.groupBy(folder).agg(F.count("*").alias("rows_before")).join(erased, folder, "left")
                    .select(folder, "rows_before", F.coalesce("erased", F.lit(0)).alias("erased")),
                    run_dir(spark, "erased-rows"))
    # One entry for each date or run of the store.
    touched = [row[0] for row in report.where("erased > 0").select(folder).collect()]
    if not touched:
        return report
    stays = (matched.where("_others > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("_stored", "_others")))).select(*stored.columns))
    kept = staged(stored.join(wanted, alike, "left_anti").unionByName(stays).where(F.col(folder).isin(touched)),
                  run_dir(spark, "kept-rows"))
    (kept.hint("rebalance", folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(folder).parquet(path))
    filled = {row[0] for row in kept.select(folder).distinct().collect()}
    for value in set(touched) - filled:
        kept.drop(folder).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}={value}")
    return report


def erase_customers(records: DataFrame, customers: Sequence[str], features: str, predictions: str) -> DataFrame:
    """Erase the rows that records of ``customers`` gave to both stores and to what was set aside from them.

    ``records`` are the dated topic records the stores were filled from, with
    ``customer_id``; ids match exactly and null matches none. ``features`` and
    ``predictions`` are the folders named to ``topic_to_feature_store`` and
    ``scored_predictions_store``. A stored feature row does not tell its record,
    so of equal rows as many stay as other customers' records gave.
    """
    spark = records.sparkSession
    owned = staged(records.select(*POSITION, DATE_COLUMN, *FEATURE_COLUMNS, F.coalesce(
        F.col("customer_id").isin(list(customers)), F.lit(False)).alias("theirs")), run_dir(spark, "record-owners"))
    positions = owned.where("theirs").select(*POSITION, F.lit(0).alias("others"))
    row = (DATE_COLUMN, *FEATURE_COLUMNS)
    rows = (owned.join(owned.where("theirs").select("transaction_id").distinct(), "transaction_id", "left_semi")
            .groupBy(*row).agg(F.count_if("theirs").alias("n"), F.count_if(~F.col("theirs")).alias("others")).where("n > 0"))
    erase_rows(spark, f"{features}/rejected", _REJECTED_SCHEMA, "run", positions, POSITION)
    erase_rows(spark, f"{predictions}/undated", _UNDATED_SCHEMA, "run", positions, POSITION)
    stores = {"features": (store_path(f"{features}/store"), STORE_SCHEMA, rows, row),
              "predictions": (store_path(predictions, "predictions"), PREDICTION_STORE_SCHEMA, positions, POSITION)}
    reports = []
    for name, (path, schema, theirs, keys) in stores.items():
        report = erase_rows(spark, path, schema, DATE_COLUMN, theirs, keys)
        left = read_or_empty(spark, path, schema).groupBy(DATE_COLUMN).agg(F.count("*").alias("rows_after"))
        reports.append(report.join(left, DATE_COLUMN, "left").select(
            F.lit(name).alias("store"), DATE_COLUMN, "rows_before", "erased",
            F.coalesce("rows_after", F.lit(0)).alias("rows_after")))
    return reports[0].unionByName(reports[1])


def erase_customer_data(spark: SparkSession, tables_dir: str, customers: Sequence[str] = ("CUST_4242",)) -> DataFrame:
    """Fill both stores from the topic, erase ``customers`` from them, and report the rows of every date."""
    out = run_dir(spark, "erasure")
    # Decoding takes most of the time, so it is done once for all three.
    records = staged(dated_records(spark, tables_dir), f"{out}/records")
    topic_to_feature_store(spark, tables_dir, f"{out}/features", records)
    scored_predictions_store(spark, tables_dir, f"{out}/predictions", records)
    return erase_customers(records, customers, f"{out}/features", f"{out}/predictions")
