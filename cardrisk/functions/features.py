"""Transaction features: the high-amount flag, the night-hour flag, the amount band.

These three rules are defined once here and shared by the stream, the
training job and the scorers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Amount above which a transaction counts as high (strictly greater).
HIGH_AMOUNT_THRESHOLD = 500.0
#: First and last hour of the night window, inclusive.
NIGHT_FIRST_HOUR = 0
NIGHT_LAST_HOUR = 5
#: Amount band edges (exclusive upper bounds) and the band names.
AMOUNT_BAND_EDGES = (50.0, 200.0, 500.0)
AMOUNT_BAND_NAMES = ("low", "medium", "high", "very_high")


def high_amount_flag(amount: Column, threshold: float = HIGH_AMOUNT_THRESHOLD) -> Column:
    """1 when ``amount > threshold``, else 0; null gives 0 and NaN gives 1."""
    return F.coalesce((amount > F.lit(threshold)).cast("int"), F.lit(0))


def night_hour_flag(hour: Column, first: int | None = NIGHT_FIRST_HOUR,
                    last: int = NIGHT_LAST_HOUR) -> Column:
    """1 when ``first <= hour <= last``, else 0; null gives 0.

    ``first=None`` drops the lower bound, the rule the single-request
    service applied (a negative hour then counts as night).
    """
    inside = hour <= F.lit(last)
    if first is not None:
        inside = (hour >= F.lit(first)) & inside
    return F.coalesce(inside.cast("int"), F.lit(0))


def band(value: Column, edges: Sequence[float], names: Sequence[str]) -> Column:
    """Name of the first band whose exclusive upper edge exceeds ``value``.

    Anything at or above the last edge, NaN and null get the last name.
    """
    if len(names) != len(edges) + 1:
        raise ValueError("need one more band name than edges")
    expr = F.when(value < F.lit(edges[0]), F.lit(names[0]))
    for edge, name in zip(edges[1:], names[1:-1]):
        expr = expr.when(value < F.lit(edge), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def amount_category(amount: Column, edges: Sequence[float] = AMOUNT_BAND_EDGES,
                    names: Sequence[str] = AMOUNT_BAND_NAMES) -> Column:
    """``low`` below 50, ``medium`` below 200, ``high`` below 500, else ``very_high``."""
    return band(amount, edges, names)


def with_flags(df, amount: str = "amount", hour: str = "hour"):
    """Append ``is_high_amount``, ``is_night_hour`` and ``amount_category``."""
    return df.select("*",
                     high_amount_flag(F.col(amount)).alias("is_high_amount"),
                     night_hour_flag(F.col(hour)).alias("is_night_hour"),
                     amount_category(F.col(amount)).alias("amount_category"))
