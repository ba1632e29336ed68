"""Ranked lexical search: the best documents for every item of a query set, by whole-number term impacts.

A document is a vector with one impact for each of its terms, and an item one
with the weights of its terms; the score is their inner product. Vectors are
ordered by length. Whole ranges of short vectors are skipped where length alone
(the Cauchy-Schwarz inequality) keeps them under an item's tenth-best score, and
most others by bounds on single coordinates. The rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm import words as w
from cardrisk.llm.best import Best
from cardrisk.session import run_dir, staged

#: Bytes of item texts answered in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Share of the vectors, the longest ones, that are searched first for a lower bound on every item's scores.
FIRST_SHARE = 0.05


@dataclass
class Items:
    """``ids`` in order; item ``i`` has the terms ``terms[bounds[i]:bounds[i + 1]]``, places in ``vocabulary``."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray


def _item_terms(items: pa.Table) -> Items:
    """The distinct terms of each item; rows that share an id are one item."""
    ids = items.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    found = w.split_words(items.column("text").combine_chunks(), w.LETTER_OR_DIGIT)
    terms = w.word_array(found).dictionary_encode()
    owner = np.repeat(ids.indices.to_numpy(), np.diff(found.first)).astype(np.int64)
    size = max(len(terms.dictionary), 1)
    cells = np.unique(owner * size + terms.indices.to_numpy())
    return Items(ids.dictionary, terms.dictionary, cells % size,
                 np.searchsorted(cells // size, np.arange(len(ids.dictionary) + 1)))


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), and the document's ``terms`` of the vocabulary with their ``counts``."""
    size = max(len(vocabulary), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in w.slices(batch.column("text")):
                found = w.split_words(texts, w.LETTER_OR_DIGIT)
                term = pc.index_in(w.word_array(found), vocabulary).fill_null(-1).to_numpy()
                n = np.diff(found.first)
                owner = np.repeat(np.arange(len(texts)), n)
                cells, counts = np.unique((owner * size + term)[term >= 0], return_counts=True)
                bounds = pa.array(np.searchsorted(cells // size, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(n),
                     pa.ListArray.from_arrays(bounds, pa.array((cells % size).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts))],
                    names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


def _impact_vectors(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``doc_id``, ``length``, ``terms`` and ``impacts`` of the documents that share a term with an item."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("counts")
            row = np.repeat(np.arange(len(batch)), counts.value_lengths().to_numpy())
            times = counts.flatten().to_numpy()
            impacts = 1_000_000_000 * times // (1000 * times + 8 * batch.column("damping").to_numpy()[row])
            length = np.sqrt(np.bincount(row, impacts.astype(np.float64) ** 2, len(batch)))
            bounds = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), batch.column("terms"),
                 pa.ListArray.from_arrays(bounds, pa.array(impacts.astype(np.int32)))],
                names=["doc_id", "length", "terms", "impacts"])

    # A document's own number of terms, in hundredths of the average, makes up 90% of its damping.
    share = F.call_function("div", (90 * F.col("n")).cast("decimal(38,0)") * n_docs, F.lit(max(n_terms, 1)))
    return (counted.where("size(terms) > 0 and doc_id is not null")
            .select("doc_id", (10 + share).cast("long").alias("damping"), "terms", "counts")
            .mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<int>"))


class _Bucket:
    """A batch of vectors as one list of documents and impacts for every term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.ids = batch.column("doc_id").to_numpy()
        self.longest = batch.column("length").to_numpy().max(initial=0.0)
        terms = batch.column("terms")
        term = terms.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.row = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())[order]
        self.impact = batch.column("impacts").flatten().to_numpy()[order].astype(np.int64)
        self.begin = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, term[order], self.impact)

    def reaching(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose score is at least ``least`` and above 0, and their scores."""
        bounds = weights * self.most[terms]
        order = np.argsort(bounds, kind="stable")
        terms, weights, bounds = terms[order], weights[order], bounds[order]
        others = np.cumsum(bounds)
        # Rows that have none of the terms from here on cannot reach the score.
        first = int(np.searchsorted(others, max(least, 1)))
        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms[first:], weights[first:]):
            part = slice(self.begin[term], self.begin[term + 1])
            scores[self.row[part]] += weight * self.impact[part]
        rows = np.flatnonzero((scores > 0) & (scores + (others[first - 1] if first else 0) >= least))
        scores = scores[rows]
        for term, weight in zip(terms[:first], weights[:first]):
            part = slice(self.begin[term], self.begin[term + 1])
            listed = self.row[part]
            if len(listed) and len(rows):
                at = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
                scores += np.where(listed[at] == rows, weight * self.impact[part][at], 0)
        return rows[scores >= least], scores[scores >= least]


def _search(vectors: DataFrame, items: Items, weights: np.ndarray, k: int, least: np.ndarray) -> DataFrame:
    """The ``k`` best documents of each item that reach its ``least`` score: ``item``, ``doc_id`` and ``score``."""
    own_weights = weights[items.terms]
    item_length = np.sqrt(np.add.reduceat(np.append(own_weights.astype(np.float64) ** 2, 0), items.bounds[:-1])
                          * (np.diff(items.bounds) > 0))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), k, least)
        for batch in batches:
            bucket = _Bucket(batch, len(weights))
            # A little is added for rounding, so that no row is lost by it.
            for item in np.flatnonzero(item_length * bucket.longest * (1 + 1e-9) >= np.maximum(best.least, 1)):
                own = slice(items.bounds[item], items.bounds[item + 1])
                rows, scores = bucket.reaching(items.terms[own], own_weights[own], best.least[item])
                best.add(np.full(len(rows), item), scores, bucket.ids[rows])
        yield pa.RecordBatch.from_arrays([pa.array(best.group), pa.array(best.id), pa.array(best.score)],
                                         names=["item", "doc_id", "score"])

    # The shortest vector that can matter to any item; the scan skips files and row groups below it.
    shortest = float(np.min(np.maximum(least, 1)[item_length > 0] / item_length[item_length > 0], initial=np.inf))
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (vectors.where(F.col("length") >= shortest * (1 - 1e-9))
            .coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(search, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k))


def _answer_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    spark = docs.sparkSession
    counted = staged(_count_terms(docs, items.vocabulary), run_dir(spark, "term-counts"))
    total = counted.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    n_holding = np.zeros(len(items.vocabulary), np.int64)
    n_holding[holding.column("term").to_numpy()] = holding.column("count").to_numpy()
    weights = np.array([floor(1000 * log((2 * total["docs"] + 2) / (2 * n + 1))) for n in n_holding.tolist()], np.int64)

    vectors = staged(_impact_vectors(counted, total["docs"], total["terms"])
                     .repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")),
                     run_dir(spark, "impact-vectors"))
    edge = (vectors.approxQuantile("length", [1 - FIRST_SHARE], 0.01) or [0.0])[0]
    least = np.zeros(len(items.ids), np.int64)
    first = staged(_search(vectors.where(F.col("length") >= edge), items, weights, k, least), run_dir(spark, "first"))
    full = first.where(F.col("rank") == k).toArrow()
    least[full.column("item").to_numpy()] = full.column("score").to_numpy()
    rest = _search(vectors.where(F.col("length") < edge), items, weights, k, least)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(pa.table({"item": np.arange(len(items.ids)), "item_id": items.ids}))
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item, among those that score above 0.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id`` and ``text``. Terms are runs of letters and digits, with A-Z
    lower-cased; every character beyond ASCII counts as a letter. With N documents
    that have terms and n(t) that hold term t, the term weighs 1000 * ln((2N + 2)
    / (2n(t) + 1)), rounded down. Its impact in a document rises with its number
    of occurrences and falls with the document's number of terms. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are
    ordered by the smaller id.

    Null and empty texts have no terms. Rows that share an ``item_id`` are one
    item. Documents without an id are counted in N and n(t), but not returned.
    Repeated documents are returned one by one. Items go in blocks of bounded
    size, each compared with all documents.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    done = []
    with w.small_batches(spark):
        for block in range(n_blocks):
            chosen = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
            done.append(run_dir(spark, "search-results"))
            _answer_block(docs, _item_terms(chosen.toArrow()), k).write.parquet(done[-1])
    return spark.read.parquet(*done)
