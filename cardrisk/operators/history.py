"""What a customer did shortly before each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.ranking import earlier_totals

_SECOND = 1_000_000


def recent_activity(transactions: DataFrame, span_s: int = 86_400, slot_s: int = 21_600) -> DataFrame:
    """Add ``transactions``, ``amount`` and ``seconds_since_previous`` of the customer's history to each row.

    ``transactions`` has ``customer_id``, ``at`` (microseconds) and ``cents`` (an
    exact amount; null adds nothing), none of the first two null. The history of a
    row are the customer's rows that are strictly earlier, by ``span_s`` seconds at
    most; the previous one may be older.

    A row enters the history of later rows at its own time and leaves it when the
    span is over. Both are changes to running totals, so each row is read twice
    however many are in its history, and a busy customer is split by time.
    """
    own = [name for name in transactions.columns if name not in ("at", "cents")]
    enters = F.struct(F.col("at").alias("at"), F.lit(1).alias("transactions"), F.col("cents").alias("amount"),
                      F.col("at").alias("seen"))
    leaves = F.struct((F.col("at") + span_s * _SECOND).alias("at"), F.lit(-1).alias("transactions"),
                      (-F.col("cents")).alias("amount"), F.lit(None).cast("long").alias("seen"))
    changes = transactions.select(F.struct(*own).alias("row"), "customer_id",
                                  F.inline(F.array(enters, leaves)))
    found = earlier_totals(changes, "at", slot_s * _SECOND, sums=("transactions", "amount"), maxima=("seen",),
                           groups=("customer_id",)).where("seen is not null")
    return found.select("row.*", F.col("transactions_before").alias("transactions"),
                        F.col("amount_before").alias("amount_sum"),
                        ((F.col("at") - F.col("seen_before")) / _SECOND).alias("seconds_since_previous"))
