"""Table-level scoring: pick the scorable rows and attach predictions.

Scoring is a narrow projection -- no shuffle -- so it runs the same on a
table and on a stream. The probability comes from a scorer: the fixed
stand-in expression here, or a fitted model (``cardrisk.operators.model``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.scoring import is_finite, prediction_columns, stand_in_probability


def scorable(amount: str = "amount", hour: str = "hour", day_of_week: str = "day_of_week",
             merchant: str = "merchant", category: str = "category") -> Column:
    """True when the amount is finite and hour, day of week, merchant and category are present."""
    return (is_finite(F.col(amount)) & F.col(hour).isNotNull() & F.col(day_of_week).isNotNull()
            & F.col(merchant).isNotNull() & F.col(category).isNotNull())


def with_predictions(df: DataFrame, p: Column) -> DataFrame:
    """Append the unrounded probability ``p`` and the prediction record columns."""
    return df.withColumn("p", p).select("*", *prediction_columns(F.col("p")))


def score_stand_in(df: DataFrame) -> DataFrame:
    """Scorable rows with the stand-in probability and predictions.

    Input columns follow the decoded transaction names; the decoded label
    ``is_fraud`` is renamed ``label`` so the decision can take its name.
    """
    rows = df.filter(scorable())
    if "is_fraud" in rows.columns:
        rows = rows.withColumnRenamed("is_fraud", "label")
    return with_predictions(rows, stand_in_probability(F.col("amount"), F.col("hour")))
