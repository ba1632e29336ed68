"""Hard negatives for contrastive training: unlike rows that score just below a positive."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm import words as w
from cardrisk.llm.best import Best
from cardrisk.session import run_dir, staged

#: Anchors that are scored in one pass over the vectors.
BLOCK_ANCHORS = 4096
#: Scores that a task holds at a time.
TILE_SCORES = 1 << 18


@dataclass
class Anchors:
    """A block of anchors. ``limits`` has the upper limits of each anchor's slots in rising order, padded at the end."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray
    least: np.ndarray


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), width), np.int64)
    inside = column < width
    matrix[row[inside], column[inside]] = vectors.flatten().to_numpy()[inside]
    return matrix


def _products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products, through floating point where it holds every possible sum."""
    largest = int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * max(rows.shape[1], 1)
    if largest < 1 << 53:
        return (rows.astype(np.float64) @ anchors.T.astype(np.float64)).astype(np.int64)
    return rows @ anchors.T


def _best_by_slot(vectors: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every slot of every anchor: ``anchor`` (its place in the block), ``slot``,
    ``vec_id``, ``score`` and ``place`` (from 1).

    Each task keeps the best of its rows, so a task returns at most ``k`` rows a slot, however many are alike.
    """
    n_slots = anchors.limits.shape[1]
    step = max(1, TILE_SCORES // max(len(anchors.ids), 1))
    base = np.arange(len(anchors.ids)) * n_slots

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(base) * n_slots, k, np.repeat(anchors.least, n_slots))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                ids, labels = (part.column(name).to_numpy() for name in ("vec_id", "label"))
                scores = _products(_matrix(part.column("vector"), anchors.vectors.shape[1]), anchors.vectors)
                alike = labels[:, None] == anchors.labels
                wanted = alike & (ids[:, None] != anchors.ids) if same_label else ~alike
                slot = sum((scores > anchors.limits[:, j]).astype(np.int64) for j in range(n_slots))
                group = base + np.minimum(slot, n_slots - 1)
                row, anchor = np.nonzero(wanted & (slot < n_slots) & (scores >= best.least[group]))
                best.add(group[row, anchor], scores[row, anchor], ids[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (best.group // n_slots, best.group % n_slots, best.id, best.score)],
            names=["anchor", "slot", "vec_id", "score"])

    # As many tasks as there are cores: each adds a list for every anchor.
    found = (vectors.coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
             .mapInArrow(search, "anchor long, slot long, vec_id long, score long"))
    in_slot = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(in_slot)).where(F.col("place") <= k)


def _hundredths(percent: int, score: Column) -> Column:
    """``percent`` hundredths of a whole number, rounded down."""
    return F.floor(score.cast("decimal(20,0)") * percent / 100).cast("long")


def _mine_block(vectors: DataFrame, chosen: pa.Table, positives: int, negatives: int, lowest: int,
                highest: int) -> DataFrame:
    spark = vectors.sparkSession
    size, top = len(chosen), np.iinfo(np.int64).max
    column = chosen.column("vector").combine_chunks()
    anchors = Anchors(chosen.column("vec_id").to_numpy(), chosen.column("label").to_numpy(),
                      _matrix(column, int(column.value_lengths().to_numpy().max(initial=0))),
                      np.full((size, 1), top), np.full(size, np.iinfo(np.int64).min))
    by_limit = Window.partitionBy("anchor").orderBy("high")
    windows = staged(
        _best_by_slot(vectors, anchors, positives, same_label=True)
        .select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                F.col("place").alias("positive_rank"), _hundredths(highest, F.col("score")).alias("high"),
                (-_hundredths(-lowest, F.col("score"))).alias("low"))
        .withColumn("last_slot", F.dense_rank().over(by_limit) - 1), run_dir(spark, "positives"))

    known = windows.select("anchor", "last_slot", "high", "low").toArrow()
    anchor, slot = known.column("anchor").to_numpy(), known.column("last_slot").to_numpy()
    anchors.limits = np.full((size, positives), top)
    anchors.limits[anchor, slot] = known.column("high").to_numpy()
    anchors.least = np.full(size, top)
    np.minimum.at(anchors.least, anchor, known.column("low").to_numpy())
    pairs = (_best_by_slot(vectors, anchors, negatives, same_label=False)
             .join(windows, "anchor").where("slot <= last_slot and score >= low"))
    names = spark.createDataFrame(pa.table({"anchor": np.arange(size), "anchor_id": anchors.ids}))
    of_positive = Window.partitionBy("anchor", "positive_rank").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(of_positive)).where(F.col("rank") <= negatives)
            .join(names, "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score"), "positive_rank"))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the best unlike rows within a share of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers. Scores are inner products; equal scores are ordered by the smaller
    id. An anchor's positives are its ``positives`` best other rows of its label.
    A negative has another label and a score from ``lowest`` to ``highest``
    percent of the positive's. Returns up to ``negatives`` rows for each pair:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score`` and ``positive_rank``.

    The windows of an anchor overlap. Their upper limits part the scores into
    slots. The best of each slot are kept once, and a window takes its rows from
    the slots up to its limit, best first. Anchors go in blocks of bounded size,
    each compared with all rows.

    Rows without an id, label or vector take no part. Missing components count
    as 0. Rows that repeat an anchor's id are not its positives; otherwise
    repeated rows count one by one, and a repeated anchor is answered once. A
    positive with a negative score has an empty window.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select("vec_id", F.xxhash64("label").alias("label"), "vector", is_anchor.alias("is_anchor"),
                                 (F.col("label").isNotNull() & F.col("vector").isNotNull()
                                  & F.col("vec_id").isNotNull()).alias("whole"))
                  .where("whole").drop("whole"), run_dir(spark, "vectors"))
    anchors = (rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("vec_id", "row.*"))
    n_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    done = []
    with w.small_batches(spark):
        for block in range(n_blocks):
            chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toArrow()
            done.append(run_dir(spark, "hard-negatives"))
            _mine_block(rows.drop("is_anchor"), chosen, positives, negatives, lowest, highest).write.parquet(done[-1])
    return spark.read.parquet(*done)
