"""Shuffling, stratified splitting and combining of labelled rows.

All randomness is a seeded hash of a stable row key, so results depend only
on the key and the seed -- never on partitioning, input order or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.ranking import (DEFAULT_BUCKETS, hash_bucket, hashed_order,
                                        running_totals, unit_uniform)

DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.2


def shuffle_positions(df: DataFrame, key: str = "row_id", seed: int = DEFAULT_SEED,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """A seeded permutation: ``key`` and ``position`` 0..n-1 in shuffled order.

    Rows are ordered by ``(xxhash64(seed, key), key)``; positions come from
    bucketed running counts, so no window holds more than one bucket.
    """
    h = hashed_order(F.col(key), seed)
    keyed = df.select(F.col(key), h.alias("_h"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, ["_h", key], ["_one"], bucket=hash_bucket(F.col("_h"), buckets))
    return ranked.select(F.col(key), (F.col("_one_running") - 1).cast("long").alias("position"))


def test_quota(n: Column, test_size: float) -> Column:
    """Rows a class of ``n`` rows gives to the test split: ``floor(n * test_size + 0.5)``."""
    return F.floor(n * F.lit(test_size) + F.lit(0.5))


def stratified_split(df: DataFrame, label: str = "is_fraud", key: str | Sequence[str] = "row_id",
                     test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exactly ``floor(test_size*n + 0.5)`` test rows per label.

    Within each label the rows with the smallest ``(xxhash64(seed, key), key)``
    go to test. Only the one bucket per label that straddles the quota is
    ranked row by row; every other bucket is decided from bucket counts alone.
    ``key`` may name several columns that together identify a row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    h = hashed_order([F.col(k) for k in keys], seed)
    keyed = df.select("*", h.alias("_h"), hash_bucket(h, buckets).alias("_b"))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(label)
    cum = counts.select(label, "_b", "_n", F.sum("_n").over(upto).alias("_cum"),
                        test_quota(F.sum("_n").over(whole), test_size).alias("_quota"))
    # Per label: the bucket holding the quota-th row and how many of its rows are test.
    boundary = (cum.filter((F.col("_cum") - F.col("_n") < F.col("_quota"))
                           & (F.col("_cum") >= F.col("_quota")))
                .select(label, F.col("_b").alias("_edge"),
                        (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    labels = counts.select(F.col(label).alias("_label")).distinct()
    bounds = boundary.select(F.col(label).alias("_bound_label"), "_edge", "_need")
    # A label whose quota is zero has no edge bucket: every row trains. Null is a label too.
    edges = (labels.join(F.broadcast(bounds), F.col("_label").eqNullSafe(F.col("_bound_label")), "left")
             .select("_label", F.coalesce("_edge", F.lit(-1)).alias("_edge"),
                     F.coalesce("_need", F.lit(0)).alias("_need")))
    joined = (keyed.join(F.broadcast(edges), F.col(label).eqNullSafe(F.col("_label")))
              .drop("_label"))
    cols = [c for c in df.columns]
    clear = (joined.filter(F.col("_b") != F.col("_edge"))
             .select(*cols, F.when(F.col("_b") < F.col("_edge"), "test").otherwise("train").alias("split")))
    in_edge = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    edge = (joined.filter(F.col("_b") == F.col("_edge"))
            .select(*cols, F.when(F.row_number().over(in_edge) <= F.col("_need"), "test")
                    .otherwise("train").alias("split")))
    return clear.unionByName(edge)


def folds(df: DataFrame, label: str = "is_fraud", key: str = "row_id", n_folds: int = 3,
          seed: int = DEFAULT_SEED, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``fold`` (0 to ``n_folds`` - 1); the counts of either label (0 or 1) in two folds differ by one at most.

    Rows of a label are dealt in turn in the order of a seeded hash of ``key``,
    whatever order they are stored in.
    """
    h = hashed_order(F.col(key), seed + 1)
    keyed = df.select(key, label, h.alias("_h"), (F.col(label) == 0).cast("int").alias("_legit"),
                      (F.col(label) == 1).cast("int").alias("_fraud"))
    ranked = running_totals(keyed, ["_h", key], ["_legit", "_fraud"], bucket=hash_bucket(F.col("_h"), buckets))
    nth = F.when(F.col(label) == 1, F.col("_fraud_running")).otherwise(F.col("_legit_running"))
    return df.join(ranked.select(key, (nth % n_folds).cast("int").alias("fold")), key)


def approx_split(df: DataFrame, key: str = "row_id", test_size: float = DEFAULT_TEST_SIZE,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: each row goes to test independently with probability ``test_size``.

    One narrow projection, no shuffle; the draw is a seeded hash of ``key``.
    """
    return df.withColumn("split", F.when(unit_uniform(F.col(key), seed) < F.lit(test_size), "test")
                         .otherwise("train"))


def class_weights(split_df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Training rows with ``weight``: legit/fraud count for label 1, 1.0 otherwise.

    Counts come from the train rows. With no fraud rows every weight is 1.0.
    """
    train = split_df.filter(F.col("split") == "train")
    counts = train.agg(F.count_if(F.col(label) == 0).alias("_neg"),
                       F.count_if(F.col(label) == 1).alias("_pos"))
    ratio = F.when(F.col("_pos") > 0, F.col("_neg").cast("double") / F.col("_pos")).otherwise(F.lit(1.0))
    # One-row table, broadcast; joined on a constant key.
    factor = counts.select(F.lit(1).alias("_k"), ratio.alias("_ratio"))
    return (train.withColumn("_k", F.lit(1)).join(F.broadcast(factor), "_k")
            .withColumn("weight", F.when(F.col(label) == 1, F.col("_ratio")).otherwise(F.lit(1.0)))
            .drop("_k", "_ratio"))


def union_classes(legit: DataFrame, fraud: DataFrame) -> DataFrame:
    """``UNION ALL`` matched by column name; duplicates are kept."""
    return legit.unionByName(fraud)
