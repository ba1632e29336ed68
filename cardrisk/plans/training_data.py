"""Batch jobs that prepare the labelled training table.

Every job reads ``training_rows`` from a tables folder. Splits and
permutations are seeded hashes of ``row_id``, so they do not depend on how
the table is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import features as feat
from cardrisk.operators import encoding, sampling
from cardrisk.sources import tables

#: The seven model inputs, in the order the model expects them.
FEATURE_ORDER = ("amount", "hour", "day_of_week", "is_high_amount", "is_night_hour",
                 "merchant_enc", "category_enc")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's split: exactly 20% of every class goes to test (seed 42)."""
    rows = tables.training_rows(spark, tables_dir).select("row_id", "is_fraud")
    return sampling.stratified_split(rows)


def approx_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's split from an independent seeded 20% draw: no shuffle at all."""
    rows = tables.training_rows(spark, tables_dir).select("row_id", "is_fraud")
    return sampling.approx_split(rows)


def shuffle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded permutation of the labelled rows, positions from zero."""
    return sampling.shuffle_positions(tables.training_rows(spark, tables_dir).select("row_id"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows with the class-balancing weight."""
    split = stratified_split(spark, tables_dir)
    return sampling.class_weights(split).select("row_id", "is_fraud", "weight")


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sizes, fraud rows per split and the fraud rate of the whole table."""
    split = stratified_split(spark, tables_dir)
    train, test, fraud = F.col("split") == "train", F.col("split") == "test", F.col("is_fraud") == 1
    return split.agg(F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test"),
                     F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
                     F.count_if(train & fraud).alias("n_fraud_train"),
                     F.count_if(test & fraud).alias("n_fraud_test"))


def label_dictionary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant and category dictionaries fitted on the whole labelled table."""
    return encoding.fit_dictionaries(tables.training_rows(spark, tables_dir))


def feature_frame(rows: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Rows with the three flags and both codes added (all model inputs as columns)."""
    flagged = rows.select("*", feat.high_amount_flag(F.col("amount")).alias("is_high_amount"),
                          feat.night_hour_flag(F.col("hour")).alias("is_night_hour"))
    return encoding.encode(flagged, dictionaries)


def feature_array(cols=FEATURE_ORDER):
    """The model inputs as an ``array<double>`` in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's seven model inputs as an array, in model order."""
    rows = tables.training_rows(spark, tables_dir)
    framed = feature_frame(rows, encoding.fit_dictionaries(rows))
    return framed.select("row_id", F.col("is_fraud").alias("label"), feature_array().alias("features"))


def union_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legit rows and fraud rows (columns in another order) combined by column name."""
    rows = tables.training_rows(spark, tables_dir)
    legit = rows.filter(F.col("is_fraud") == 0)
    fraud = rows.filter(F.col("is_fraud") == 1).select(*reversed(rows.columns))
    return sampling.union_classes(legit, fraud)
