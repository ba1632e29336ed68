"""Exact deduplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """Find documents with identical text and the one of each group that stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the
    ``smallest`` or ``largest`` id of the group), ``group_size``, ``kept`` and
    ``text_sha256``.

    Rows are grouped by a 128-bit hash and, inside it, by the text itself, so
    texts whose hashes collide stay apart. The grouping is combined before the
    shuffle: a text copied a million times leaves each task as one row.

    Null text counts as empty. An id that repeats names one document: every row
    carrying the keeping id is kept. A null id is chosen only when the whole
    group has none. An empty table gives an empty result; other columns are
    ignored.
    """
    choose = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content_hash", content_hash(F.col("text")))
    digest = F.sha2("text", 256).alias("text_sha256")
    groups = (texts.groupBy("content_hash", "text")
              .agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select("content_hash", digest, "keep_id", "group_size"))
    return (texts.select("doc_id", "content_hash", digest)
            .join(groups, ["content_hash", "text_sha256"], "left")
            .select("doc_id",
                    F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
                    "text_sha256"))
