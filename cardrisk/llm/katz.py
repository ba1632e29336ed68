"""N-gram language model with Katz backoff, kept in partitioned tables and joined to the texts it scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm import words as w
from cardrisk.session import run_dir, staged

#: Hashes that stand for the place before the first word and for the end of a text.
START, END = -1, -2
#: Stands for any word, where a table holds the backoff weight of a context.
ANY = -3
#: Counts up to this one are discounted by Good-Turing.
DISCOUNTED = 5


def word_chains(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, preceding word and word of every token of the texts, each text closed by END."""
    found = w.split_words(texts)
    hashes = w.word_hashes(found).view(np.int64)
    n_words = np.diff(found.first)
    owner = np.repeat(np.arange(len(n_words)), n_words + 1)
    last = np.cumsum(n_words + 1) - 1
    word = np.full(len(owner), END, np.int64)
    is_word = np.ones(len(owner), bool)
    is_word[last] = False
    word[is_word] = hashes
    before = np.roll(word, 1)
    before[last - n_words] = START
    return owner, before, word


def _contexts(owner: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``length`` and the ``length - 1`` places before each token, and which tokens have so many."""
    context, shorter, whole = before, before, np.ones(len(before), bool)
    for _ in range(length - 1):
        shorter = context
        context = w.mixed(w.mixed(np.roll(context, 1).view(np.uint64)) + before.view(np.uint64)).view(np.int64)
        whole = np.roll(whole, 1) & (np.roll(owner, 1) == owner)
        whole[:1] = False
    return context, shorter, whole


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of the columns, sorted, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    ordered = [column[order] for column in columns]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([column[1:] != column[:-1] for column in ordered], axis=0)
    begins = np.flatnonzero(fresh)
    return [column[begins] for column in ordered], np.diff(np.append(begins, len(order)))


def count_bigrams(docs: DataFrame) -> DataFrame:
    """``before``, ``word`` and ``n`` over all documents, combined in every task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in w.slices(batch.column("text")):
                (before, word), n = _distinct(*word_chains(texts)[1:])
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(word), pa.array(n)],
                                                 names=["before", "word", "n"])

    return (docs.select("text").mapInArrow(count, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def _count_longer(docs: DataFrame, length: int) -> DataFrame:
    """``before`` (a context of ``length`` places), ``shorter`` (without its first), ``word`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in w.slices(batch.column("text")):
                owner, before, word = word_chains(texts)
                context, shorter, whole = _contexts(owner, before, length)
                columns, n = _distinct(context[whole], shorter[whole], word[whole])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n)],
                                                 names=["before", "shorter", "word", "n"])

    return (docs.select("text").mapInArrow(count, "before long, shorter long, word long, n long")
            .groupBy("before", "shorter", "word").agg(F.sum("n").alias("n")))


@dataclass
class KatzModel:
    """``words``: count, log10 probability and backoff weight by word; ``bigrams``: what a seen pair adds.

    ``longer`` has, for each context length from 2, what a seen word adds after
    a context, and under ``ANY`` the context's backoff weight.

    ``n_tokens`` and ``n_types`` describe the training text; ``start_backoff`` is
    the backoff weight of the place before the first word.
    """

    words: DataFrame
    bigrams: DataFrame
    n_tokens: int
    n_types: int
    start_backoff: float
    longer: list[DataFrame] = field(default_factory=list)

    def unigram(self, count: Column) -> Column:
        """log10 probability of a word by its count. All unknown words share the place of one more type."""
        return F.log10((count + 0.5) / F.lit(self.n_tokens + 0.5 * (self.n_types + 1)))


def good_turing(counts_of_counts: dict[int, int]) -> dict[int, float]:
    """The share of its count that a bigram seen r times keeps, for r up to ``DISCOUNTED``.

    Where the counts of counts are too thin for an estimate between 0 and 1, half
    an occurrence is taken off.
    """
    n = counts_of_counts
    kept = {}
    for r in range(1, DISCOUNTED + 1):
        tail = (DISCOUNTED + 1) * n.get(DISCOUNTED + 1, 0) / n[1] if n.get(1) else 1.0
        estimate = (r + 1) * n.get(r + 1, 0) / (r * n[r]) if n.get(r) else 0.0
        share = (estimate - tail) / (1 - tail) if tail < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def _discounted(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backoff weights by ``before``, and for each seen word its log10 probability and what it adds.

    ``grams`` has ``before``, ``word``, ``n`` and ``lower``, the log10 probability
    of the word after the next shorter context.
    """
    spark = grams.sparkSession
    kept_share = good_turing({row["n"]: row["count"] for row in
                              grams.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()})
    share = F.lit(1.0)
    for r, kept in kept_share.items():
        share = F.when(F.col("n") == r, kept).otherwise(share)
    seen = grams.select("before", "word", (share * F.col("n")).alias("mass"), "n", "lower")
    # A history whose words were all seen too often to be discounted leaves one occurrence to other words.
    backoff = staged(seen.groupBy("before").agg(F.sum("n").alias("total"), F.sum("mass").alias("mass"),
                                                F.sum(F.pow(F.lit(10.0), "lower")).alias("covered"))
                     .withColumn("total", F.greatest(F.col("total").cast("double"), F.col("mass") + F.when(
                         F.col("mass") >= F.col("total"), 1.0).otherwise(0.0)))
                     .select("before", "total", F.log10((1 - F.col("mass") / F.col("total")) / (1 - F.col("covered")))
                             .alias("backoff")), run_dir(spark, "backoff-weights"))
    own = F.log10(F.col("mass") / F.col("total"))
    return backoff, staged(seen.drop("n").join(backoff, "before").select(
        "before", "word", own.alias("own"), (own - F.col("backoff") - F.col("lower")).alias("gain")),
        run_dir(spark, "seen-words"))


def fit_katz(docs: DataFrame, order: int = 3) -> KatzModel:
    """Count all n-grams of ``docs`` up to ``order`` words (at least 2) and store the tables in the shared folder.

    After a context v, a word seen c times has probability d(c) * c / c(v). What
    is left goes to all other words in proportion to their probability after the
    context without its first word, so for every v the probabilities sum to
    exactly one.
    """
    spark = docs.sparkSession
    pairs = staged(count_bigrams(docs), run_dir(spark, "bigram-counts"))
    words = staged(pairs.groupBy("word").agg(F.sum("n").alias("count")), run_dir(spark, "word-counts"))
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    model = KatzModel(words, pairs, size["n"], size["v"], 0.0)
    backoff, model.bigrams = _discounted(pairs.join(words, "word").select(
        "before", "word", "n", model.unigram(F.col("count")).alias("lower")))
    model.words = staged(
        words.join(backoff.select(F.col("before").alias("word"), "backoff"), "word", "left")
        .select("word", "count", F.coalesce("backoff", F.lit(0.0)).alias("backoff")), run_dir(spark, "words"))
    start = backoff.where(F.col("before") == START).first()
    model.start_backoff = start["backoff"] if start else 0.0
    known = model.bigrams
    for length in range(2, order):
        lower = known.select(F.col("before").alias("shorter"), "word", F.col("own").alias("lower"))
        weights, known = _discounted(staged(_count_longer(docs, length).join(lower, ["shorter", "word"])
                                            .select("before", "word", "n", "lower"), run_dir(spark, "longer-counts")))
        model.longer.append(known.select("before", "word", "gain").unionByName(
            weights.select("before", F.lit(ANY).cast("long").alias("word"), F.col("backoff").alias("gain"))))
    return model


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """log10 probability of every text, its end included.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``,
    ``base_score`` (words taken one by one) and ``score``.

    A token's probability is that after its longest context if seen there, or
    else the backoff weight of that context times the probability after the next
    shorter one, down to the token's own. The sum over a text is taken in parts:
    backoff weights and own probabilities of its words, then for each seen pair
    what it adds to those, and the same for each longer context. Null texts are
    empty: one token, the end.
    """
    def tokens(with_pairs: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in w.slices(batch.column("text")):
                    owner, before, word = word_chains(texts)
                    columns, n = _distinct(owner, before, word) if with_pairs else _distinct(owner, word)
                    rows = [batch.column(name).slice(start, len(texts)).take(pa.array(columns[0]))
                            for name in ("doc_id", "copy")]
                    yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, columns[1:]), pa.array(n)],
                                                     names=["doc_id", "copy", *names[not with_pairs:], "n"])
        names = ["before", "word"]
        return read

    def in_context(length: int):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in w.slices(batch.column("text")):
                    owner, before, word = word_chains(texts)
                    context, _, whole = _contexts(owner, before, length)
                    owner, context, word = owner[whole], context[whole], word[whole]
                    columns, n = _distinct(np.tile(owner, 2), np.tile(context, 2),
                                           np.concatenate([word, np.full(len(word), ANY)]))
                    rows = [batch.column(name).slice(start, len(texts)).take(pa.array(columns[0]))
                            for name in ("doc_id", "copy")]
                    yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, columns[1:]), pa.array(n)],
                                                     names=["doc_id", "copy", "before", "word", "n"])
        return read

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy"))
    word = (source.mapInArrow(tokens(False), "doc_id long, copy long, word long, n long")
            .join(model.words, "word", "left"))
    known = F.coalesce("count", F.lit(0))
    own = model.unigram(known)
    follows = F.when(F.col("word") == END, F.lit(model.start_backoff)).otherwise(F.coalesce("backoff", F.lit(0.0)))
    by_word = word.select("doc_id", "copy", F.col("n").alias("tokens"), F.when(known > 0, F.col("n")).alias("known"),
                          (F.col("n") * own).alias("base"), (F.col("n") * (own + follows)).alias("score"),
                          F.when(F.col("word") == END, F.col("n")).alias("rows"))
    pairs = (source.mapInArrow(tokens(True), "doc_id long, copy long, before long, word long, n long")
             .join(model.bigrams, ["before", "word"])
             .select("doc_id", "copy", (F.col("n") * F.col("gain")).alias("score")))
    for length, table in enumerate(model.longer, 2):
        longer = (source.mapInArrow(in_context(length), "doc_id long, copy long, before long, word long, n long")
                  .join(table, ["before", "word"])
                  .select("doc_id", "copy", (F.col("n") * F.col("gain")).alias("score")))
        pairs = pairs.unionByName(longer)
    sums = (by_word.unionByName(pairs, allowMissingColumns=True).groupBy("doc_id", "copy")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name)
                   for name in ("tokens", "known", "base", "score", "rows")]))
    # Rows alike in id and text were summed together; each gets its share.
    return (sums.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", (F.col("tokens") / F.col("rows")).cast("long").alias("n_tokens"),
                    (F.col("known") / F.col("rows")).cast("long").alias("n_known"),
                    (F.col("base") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score")))
