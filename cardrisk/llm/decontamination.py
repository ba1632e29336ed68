"""Benchmark decontamination with a distributed positional inverted index.

The index is a table of segments. A segment holds a few megabytes of documents:
their ids and lengths, the sorted terms, and for every term the positions at
which it occurs. Positions count through the whole segment, with a gap between
documents, so that a phrase is a set of positions one apart and cannot run from
one document into the next. Segments are made and searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm import words as w
from cardrisk.session import run_dir, staged

#: Positions left free between documents; the largest slop a search may allow.
GAP = 64
#: Text of benchmark items sent to the executors at once; more items are searched block by block.
BLOCK_BYTES = 16 << 20
#: Text held by one segment.
SEGMENT_BYTES = 1 << 20
#: Segments written, and later read, at a time. Parquet would hold a hundred or more in memory before it writes any.
SEGMENTS_AT_A_TIME = 8

SEGMENT_SCHEMA = ("doc_ids array<bigint>, n_words array<bigint>, terms array<binary>, "
                  "counts binary, positions binary")


def _segment(doc_ids: pa.Array, texts: pa.Array) -> dict:
    found = w.split_words(texts, w.LETTER_OR_DIGIT)
    coded = w.word_array(found).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    document = np.repeat(np.arange(len(texts)), np.diff(found.first))
    positions = (np.arange(len(codes)) + document * GAP).astype(np.int32)
    by_term = np.argsort(codes, kind="stable")
    counts = np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32)
    return {"doc_ids": doc_ids.to_pylist(), "n_words": np.diff(found.first),
            "terms": coded.dictionary, "counts": counts.tobytes(), "positions": positions[by_term].tobytes()}


def build_index(docs: DataFrame) -> DataFrame:
    """Index the words of whole documents, and store the index in the shared folder.

    Words are runs of digits, a-z (A-Z lower-cased) and characters beyond ASCII.
    Null text has no words.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in w.slices(batch.column("text"), SEGMENT_BYTES):
                row = _segment(batch.column("doc_id").slice(start, len(texts)), texts)
                terms = row.pop("terms")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"]], pa.list_(pa.int64())),
                     pa.array([row["n_words"]], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), terms),
                     pa.array([row["counts"]]), pa.array([row["positions"]])],
                    names=["doc_ids", "n_words", "terms", "counts", "positions"])

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(segments, SEGMENT_SCHEMA)
    with w.small_batches(spark):
        return staged(rows.withColumn("segment", F.monotonically_increasing_id()), run_dir(spark, "postings"),
                      {"parquet.block.row.count.limit": str(SEGMENTS_AT_A_TIME)})


class Phrases(NamedTuple):
    """Windows of benchmark items: their distinct terms, and per window its item, length and term numbers."""

    terms: pa.Array
    item: np.ndarray
    length: np.ndarray
    codes: np.ndarray


def item_phrases(items: pa.Table, window: int) -> Phrases:
    """Every run of ``window`` words of each item; an item with fewer words is one shorter phrase."""
    found = w.split_words(items["text"].combine_chunks(), w.LETTER_OR_DIGIT)
    coded = w.word_array(found).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    n_words = np.diff(found.first)
    n_windows = np.where(n_words == 0, 0, np.maximum(n_words - window + 1, 1))
    item = np.repeat(np.arange(len(n_words)), n_windows)
    start = found.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    length = np.minimum(window, n_words[item])
    inside = np.arange(window) < length[:, None]
    at = np.where(inside, start[:, None] + np.arange(window), 0)
    return Phrases(coded.dictionary, item, length, np.where(inside, codes[at] if len(codes) else 0, -1))


def _occurrences(codes: np.ndarray, counts: np.ndarray, positions: np.ndarray,
                 slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Row of ``codes`` and first position of every phrase occurrence, from the postings of its terms.

    ``codes`` has one phrase per row, padded with -1. The postings of the rarest
    term give the candidates. From the next rarest on, each list, moved back by
    its term's offset, must hold every remaining candidate, or a position within
    ``slop`` of it. All phrases take each step together: term and position form
    one sorted key, in which a candidate is looked up.
    """
    postings = (np.repeat(np.arange(len(counts)), counts) << 32) | positions
    ends = np.cumsum(counts)
    sizes = np.where(codes >= 0, counts[codes], np.iinfo(np.int32).max)
    by_rarity = np.argsort(sizes, axis=1, kind="stable")
    ranked = np.take_along_axis(codes, by_rarity, axis=1)
    rarest = counts[ranked[:, 0]]
    phrase = np.repeat(np.arange(len(codes)), rarest)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(rarest) - rarest, rarest)
    begins = positions[(ends - counts)[ranked[phrase, 0]] + within].astype(np.int64) - by_rarity[phrase, 0]
    for step in range(1, codes.shape[1]):
        term = ranked[phrase, step]
        lowest = (term << 32) + np.maximum(begins + by_rarity[phrase, step] - slop, 0)
        highest = (term << 32) + begins + by_rarity[phrase, step] + slop
        nearest = np.minimum(np.searchsorted(postings, lowest), len(postings) - 1)
        held = (term < 0) | ((postings[nearest] >= lowest) & (postings[nearest] <= highest))
        phrase, begins = phrase[held], begins[held]
    return phrase, begins


def _search(segment: dict, phrases: Phrases, slop: int) -> Iterator[tuple[int, list, list]]:
    """Documents of one segment with hits: number in the segment, items, and merged [from, to) word spans."""
    known = pc.index_in(phrases.terms, value_set=segment["terms"]).fill_null(-1).to_numpy(zero_copy_only=False)
    if not len(known):
        return
    codes = np.where(phrases.codes >= 0, known[phrases.codes], -1).astype(np.int64)
    present = np.flatnonzero(((codes >= 0) | (phrases.codes < 0)).all(axis=1))
    phrase, begins = _occurrences(codes[present], np.frombuffer(segment["counts"], np.int32),
                                  np.frombuffer(segment["positions"], np.int32), slop)
    number = present[phrase]
    doc_begins = np.cumsum(np.concatenate([[0], np.asarray(segment["n_words"][:-1], np.int64) + GAP]))
    documents = np.searchsorted(doc_begins, begins + slop, side="right") - 1
    found = zip(documents.tolist(), (begins - doc_begins[documents]).tolist(), phrases.item[number].tolist(),
                phrases.length[number].tolist())
    hits: dict[int, tuple[set, list]] = {}
    for document, begin, item, length in found:
        items, spans = hits.setdefault(document, (set(), []))
        items.add(item)
        spans.append((max(begin - slop, 0), begin + length + slop))
    for document, (items, spans) in hits.items():
        merged: list[list[int]] = []
        for begin, end in sorted(spans):
            end = min(end, segment["n_words"][document])
            if merged and begin <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([begin, end])
        yield document, sorted(items), merged


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Documents that hold phrases of benchmark items.

    A phrase is ``window`` consecutive words of an item, or the whole of a
    shorter item. With ``slop`` 0 it must occur word for word. A larger slop
    finds proximity matches: every word within ``slop`` positions of its place.

    Returns one row per document with hits: ``segment``, ``document`` (its
    number there), ``item_ids`` and ``spans``, the word ranges covered, merged.
    Items without words match nothing.
    """
    if not 0 <= slop < GAP // 2:
        raise ValueError(f"slop must be from 0 to {GAP // 2 - 1}")
    spark = index.sparkSession
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total) // BLOCK_BYTES + 1
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    schema = "segment bigint, document int, item_ids array<string>, spans array<struct<begin:bigint,end:bigint>>"

    def search_block(block: int) -> DataFrame:
        part = numbered.where(F.col("block") == block).select(F.col("item_id").cast("string"), "text").toArrow()
        shared = spark.sparkContext.broadcast((part["item_id"].to_pylist(), item_phrases(part, window)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, phrases = shared.value
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = {name: batch.column(name)[i].as_py() for name in ("n_words", "counts", "positions")}
                    segment["terms"] = batch.column("terms")[i].values
                    rows = [{"segment": batch.column("segment")[i].as_py(), "document": document,
                             "item_ids": [ids[k] for k in found],
                             "spans": [{"begin": a, "end": b} for a, b in spans]}
                            for document, found, spans in _search(segment, phrases, slop)]
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("segment", pa.int64()), ("document", pa.int32()), ("item_ids", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))]))

        return index.select("segment", "n_words", "terms", "counts", "positions").mapInArrow(search, schema)

    found = search_block(0)
    for block in range(1, blocks):
        found = found.unionByName(search_block(block))
    return found.groupBy("segment", "document").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Measure how much of every document repeats benchmark items.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an occurrence of a phrase), ``n_items`` and ``item_ids`` (as
    text, sorted). Null and empty texts have no words; an empty benchmark hits
    nothing; rows with equal or null ids are measured one by one.
    """
    index = build_index(docs)
    documents = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("document", "of"))
    # Spans are sorted; each adds what lies beyond the end reached so far.
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'upto', 0L),
        (done, span) -> named_struct('n', done.n + greatest(0L, span.end - greatest(span.begin, done.upto)),
                                     'upto', greatest(done.upto, span.end)), done -> done.n)""")
    # Written here, as segments are large rows and must reach Python in small batches.
    with w.small_batches(docs.sparkSession):
        hits = staged(find_phrases(index, items, window, slop).select("segment", "document", "item_ids", covered.alias("n_hit")),
                      run_dir(docs.sparkSession, "hits"))
    return documents.join(hits, ["segment", "document"], "left").select(
        F.col("of.doc_ids").alias("doc_id"), F.col("of.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
