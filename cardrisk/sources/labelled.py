"""A labelled transaction table of any size, built on the cluster.

Legit rows draw amounts uniformly from [5, 500) and hours from 8-21; fraud
rows draw amounts from [800, 5000) and hours from 1-4; day of week, merchant
and category are uniform and independent of the class. Exactly
``int(n * fraud_rate)`` rows are fraud. Every draw is a seeded hash of the row
id, so the table is the same however it is partitioned, and it is generated
in parallel by ``spark.range`` rather than on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.ranking import unit_uniform

# The eight merchant and eight category names of the training table.
MERCHANTS = ("Amazon", "Walmart", "Netflix", "Shell", "McDonalds", "Apple", "Uber", "Zara")
CATEGORIES = ("electronics", "grocery", "entertainment", "fuel", "food", "subscription", "travel", "clothing")


def labelled_table(spark: SparkSession, n: int = 10_000, fraud_rate: float = 0.05, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """``row_id, amount, hour, day_of_week, merchant, category, is_fraud`` for ``n`` rows."""
    fraud = int(n * fraud_rate)
    ids = spark.range(0, n, 1, partitions).withColumnRenamed("id", "row_id")

    def draw(tag: str):
        return unit_uniform(F.concat(F.lit(tag), F.col("row_id").cast("string")), seed)

    def pick(names, tag):
        return F.element_at(F.array(*map(F.lit, names)), (F.floor(len(names) * draw(tag)) + 1).cast("int"))

    is_fraud = F.col("row_id") >= n - fraud
    return ids.select(
        "row_id",
        F.when(is_fraud, 800 + 4200 * draw("amount")).otherwise(5 + 495 * draw("amount")).alias("amount"),
        F.when(is_fraud, 1 + F.floor(4 * draw("hour"))).otherwise(8 + F.floor(14 * draw("hour")))
        .cast("int").alias("hour"),
        F.floor(7 * draw("day")).cast("int").alias("day_of_week"),
        pick(MERCHANTS, "merchant").alias("merchant"),
        pick(CATEGORIES, "category").alias("category"),
        is_fraud.cast("int").alias("is_fraud"))
