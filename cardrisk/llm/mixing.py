"""Mixing sources to target weights by nested hash thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.text import word_count
from cardrisk.session import run_dir, staged

#: Bits of the document hash that one histogram resolves.
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """The words each source should give: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by weight. No source gives more than
    ``most_copies`` times what it has; the excess goes to the others by weight
    until none is above. That settles at one level L with
    ``target = min(most_copies * size, L * weight)``, found from running sums
    over the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limits = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most_copies))))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    # Sources before the first one whose limit is above its level are full; that level holds for the rest.
    open_level = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct("rank", "level"))).over(
        everything)["level"]
    return (limits.withColumn("level", level).withColumn("rank", F.row_number().over(filling))
            .withColumn("open_level", open_level)
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def _bucket(step: int) -> Column:
    """Bits ``step * BUCKET_BITS`` onwards of the document's draw, most significant first."""
    return F.shiftrightunsigned(F.shiftleft("draw", step * BUCKET_BITS), 64 - BUCKET_BITS)


def _boundary(sized: DataFrame, wanted: DataFrame, step: int) -> DataFrame:
    """The bucket of each source in which the running total of words passes ``wanted``.

    Returns ``source``, the ``edge`` bucket, and ``wanted`` less the words of the buckets below.
    """
    histogram = sized.groupBy("source", _bucket(step).alias("edge")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("edge")
    totals = histogram.withColumn("upto", F.sum("words").over(running))
    names = wanted.select(F.col("source").alias("_source"), "wanted")
    return (totals.join(names, F.col("source").eqNullSafe(F.col("_source")))
            .where(F.col("upto") > F.col("wanted"))
            .groupBy("source").agg(F.min_by(F.struct("edge", (F.col("wanted") - F.col("upto") + F.col("words"))
                                                     .alias("wanted"), "words"), "edge").alias("at"))
            .select("source", "at.*"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_copies: int = 2, seed: int = 17, keys: Sequence[str] = ()) -> DataFrame:
    """How often each document is used so that sources reach their target sizes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``taken`` words and ``copies``,
    and the columns of ``docs`` named in ``keys``.

    A source gives every document ``floor(target / source_size)`` times, and the
    rest by a threshold on a hash of the document. A histogram of words by
    source and hash bucket shows the bucket in which the budget runs out; only
    that bucket is counted again, more finely. Nothing is sorted, a larger
    budget keeps all that a smaller one took, and reruns agree.

    Documents without words are used as often as their source's whole copies.
    Rows alike in id and text draw alike. Null is a source of its own.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), *keys),
                   run_dir(docs.sparkSession, "mix-sizes"))
    targets = staged(source_targets(sized, weights, share, most_copies)
                     .withColumn("whole", F.when(F.col("source_size") > 0,
                                                 F.floor(F.col("target") / F.col("source_size"))).otherwise(1))
                     .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")),
                     run_dir(docs.sparkSession, "mix-targets"))

    coarse = _boundary(sized, targets, 0).select(F.col("source").alias("s1"), F.col("edge").alias("e1"), "wanted")
    in_edge = (sized.join(coarse, F.col("source").eqNullSafe(F.col("s1")) & (_bucket(0) == F.col("e1")))
               .select("source", "size", "draw"))
    fine = _boundary(in_edge, coarse.select(F.col("s1").alias("source"), "wanted"), 1)
    # The finer edge bucket goes to the side that leaves the source nearer to its target.
    fine = fine.select(F.col("source").alias("s2"),
                       (F.col("edge") + F.when(F.col("wanted") * 2 > F.col("words"), 1).otherwise(0)).alias("e2"))
    # Written, so that Spark knows the size and need not shuffle the documents if it is small.
    thresholds = staged(targets.join(coarse.drop("wanted"), F.col("source").eqNullSafe(F.col("s1")), "left")
                        .join(fine, F.col("source").eqNullSafe(F.col("s2")), "left")
                        .select(F.col("source").alias("_source"), "source_size", "target", "whole", "e1", "e2"),
                        run_dir(docs.sparkSession, "mix-thresholds"))

    once_more = (_bucket(0) < F.col("e1")) | ((_bucket(0) == F.col("e1")) & (_bucket(1) < F.col("e2")))
    copies = (F.col("whole") + F.when(once_more & (F.col("size") > 0), 1).otherwise(0)).cast("int")
    return (sized.join(thresholds, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                    copies.alias("copies"), *keys))
