"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.ranking import unit_uniform
from cardrisk.session import run_dir, staged


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, per_class: bool = False,
                    seed: int = 5) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``rows`` labelled documents, or of all if there are fewer.

    With ``per_class``, about ``rows`` of every value of the label. Rows are
    chosen from ``labels`` by a hash of the id, so reruns agree, and without
    reading a text. The choice is bounded by ``rows``; it is broadcast, and no
    text is shuffled. Rows without an id or a label are left out.
    """
    known = labels.select("doc_id", label).where(F.col(label).isNotNull())
    group = F.col(label) if per_class else F.lit(0)
    sizes = {row["group"]: row["count"] for row in known.groupBy(group.alias("group")).count().collect()}
    limit = F.lit(0.0)
    for value, size in sizes.items():
        limit = F.when(group == F.lit(value), min(1.0, rows / size)).otherwise(limit)
    chosen = staged(known.where(unit_uniform(F.col("doc_id"), seed) < limit), run_dir(docs.sparkSession, "sample"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
