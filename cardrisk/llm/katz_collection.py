"""Katz backoff probabilities of all texts of a collection that is itself the training text, wholly or in part.

The collection is read in chunks of a few megabytes. A chunk asks for each of
its distinct n-grams once, in packed blocks of sorted hashes, and gets back one
number for each, in the same order. So no n-gram is ever a row of a table, and a
frequent one weighs no more than a rare one. An n-gram that holds a pair of words
found in no other chunk is in no other chunk either, and is counted on the spot.
Further rounds add up, in the same way, what the backoff weights of contexts need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm import words as w
from cardrisk.llm.katz import DISCOUNTED, END, START, good_turing, word_chains
from cardrisk.session import passing_tables, run_dir, staged

#: Bytes of text in a chunk, about.
CHUNK_BYTES = 4 << 20
#: Chunks for each part into which the hashes are dealt. Each part has some hundred thousand n-grams for each of these.
CHUNKS_PER_PART = 4

BLOCKS = "round int, part int, chunk long, keys binary, first binary, second binary"
ANSWERS = "round int, part int, chunk long, first binary, second binary, totals array<long>"


def packed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: all first bytes, then all second ones, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values that :func:`packed` was given."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


class Grams(NamedTuple):
    """The distinct n-grams of one length in a chunk, and where they stand.

    ``at`` has the tokens that end one, ``which`` the n-gram each of them ends, and
    ``example`` a token for each n-gram.
    """

    keys: np.ndarray
    at: np.ndarray
    which: np.ndarray
    example: np.ndarray


class Chunk:
    """The tokens of some texts, and what is known about them after each round."""

    def __init__(self, rows: pa.Table, order: int):
        texts = rows.column("text").combine_chunks()
        parts = [(start, *word_chains(part)) for start, part in w.slices(texts)]
        self.owner = np.concatenate([start + owner for start, owner, _, _ in parts])
        self.word = np.concatenate([word for _, _, _, word in parts])
        self.in_training = rows.column("training").to_numpy()[self.owner]
        self.begins = np.ones(len(self.owner), bool)
        self.begins[1:] = self.owner[1:] != self.owner[:-1]
        self.grams = []
        keys, whole = self.word.view(np.uint64), np.ones(len(self.word), bool)
        for length in range(1, order + 1):
            if length > 1:
                # What ends at the token before is this token's context.
                context = np.where(self.begins, np.int64(START).astype(np.uint64), np.roll(keys, 1))
                whole = np.where(self.begins, length == 2, np.roll(whole, 1))
                keys = w.mixed(w.mixed(context) + self.word.view(np.uint64))
            at = np.flatnonzero(whole)
            distinct, which = np.unique(keys[at], return_inverse=True)
            example = np.zeros(len(distinct), np.int64)
            example[which] = at
            self.grams.append(Grams(distinct, at, which, example))

    def training_counts(self, length: int) -> np.ndarray:
        """How often each n-gram of ``length`` words occurs in the chunk's training texts."""
        grams = self.grams[length - 1]
        return np.bincount(grams.which, self.in_training[grams.at], len(grams.keys)).astype(np.int64)


def _blocks(chunk: int, number: int, n_parts: int, keys: np.ndarray, first: np.ndarray,
            second: np.ndarray | None = None) -> Iterator[tuple]:
    """Rows of ``BLOCKS`` for sorted ``keys``, cut into ``n_parts`` equal ranges of hashes."""
    limits = np.searchsorted(keys, np.array([(part << 64) // n_parts for part in range(1, n_parts)], np.uint64))
    bounds = [0, *limits.tolist(), len(keys)]
    for part, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if end > begin:
            yield (number, part, chunk, packed(np.diff(keys[begin:end], prepend=np.uint64(0))), packed(first[begin:end]),
                   None if second is None else packed(second[begin:end]))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)],
                                schema=schema)


def _totals(counts: np.ndarray) -> np.ndarray:
    """Tokens, distinct n-grams, and those seen 1, 2, ... times, from the counts of n-grams."""
    often = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    return np.array([counts.sum(), (counts > 0).sum(), *often[1:DISCOUNTED + 2]], np.int64)


_NUMBERS = [("round", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64())]
_BLOCK_SCHEMA = pa.schema([*_NUMBERS, ("keys", pa.binary()), ("first", pa.binary()), ("second", pa.binary())])
_ANSWER_SCHEMA = pa.schema([*_NUMBERS, ("first", pa.binary()), ("second", pa.binary()), ("totals", pa.list_(pa.int64()))])


def _answer(blocks: pa.Table) -> pa.Table:
    """Add up the values of equal keys over the blocks of one part, and answer each block in its own order.

    Counts come back as four times the count, plus 2 in the first block that has
    the n-gram in training text, plus 1 if no other block has it. One row has the
    ``totals``. Part -1 has those of n-grams that were counted on the spot.
    """
    columns = blocks.sort_by("chunk").to_pydict()
    if columns["part"][0] == -1:
        totals = sum(unpacked(x, np.int64) for x in columns["first"]).tolist()
        return _table([(columns["round"][0], -1, columns["chunk"][0], None, None, totals)], _ANSWER_SCHEMA)
    keys = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in columns["keys"]]
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals, second = None, [None] * len(keys)
    if columns["second"][0] is None:
        counts = np.concatenate([unpacked(x, np.int64) for x in columns["first"]])
        total = np.bincount(which, counts).astype(np.int64)
        seen = np.flatnonzero(counts)[::-1]
        reporter = np.full(len(distinct), -1)
        reporter[which[seen]] = seen
        answers = (total[which] * 4 + 2 * (reporter[which] == np.arange(len(which))) + (np.bincount(which) == 1)[which])
        first = [packed(x) for x in np.split(answers, cuts)]
        totals = _totals(total).tolist()
    else:
        first, second = ([packed(x) for x in np.split(np.bincount(which, np.concatenate(
            [unpacked(x, np.float64) for x in columns[name]]))[which], cuts)] for name in ("first", "second"))
    rows = [(*numbers, a, b, None if i else totals) for i, (*numbers, a, b) in enumerate(
        zip(columns["round"], columns["part"], columns["chunk"], first, second))]
    return _table(rows, _ANSWER_SCHEMA)


class Totals(NamedTuple):
    """Tokens and distinct n-grams of one length in the training text, and the share of its count each keeps."""

    tokens: int
    types: int
    kept: np.ndarray


class Scorer:
    """Probabilities of a chunk's tokens after contexts of growing length, as far as rounds have been answered."""

    def __init__(self, chunk: Chunk, answers: pa.Table, totals: list[Totals]):
        self.chunk, self.totals = chunk, totals
        columns = answers.select(["round", "part", "first", "second"]).sort_by([("round", "ascending"), ("part", "ascending")])
        self.found: dict[int, list[list]] = {}
        for number, _, first, second in zip(*columns.to_pydict().values()):
            self.found.setdefault(number, [[], []])
            self.found[number][0].append(first)
            self.found[number][1].append(second)
        self.codes: list[np.ndarray] = []
        for length in range(1, len(totals) + 1):
            local = self.local_only(length)
            counts = chunk.training_counts(length)
            codes = counts * 4 + 2 * (counts > 0) + 1
            if not local.all():
                codes[~local] = np.concatenate([unpacked(x, np.int64) for x in self.found[length][0]])
            self.codes.append(codes)
        unigram = self.codes[0][chunk.grams[0].which] >> 2
        self.known = unigram > 0
        self.base = (unigram + 0.5) / (totals[0].tokens + 0.5 * (totals[0].types + 1))
        self.n_texts = int(unigram[chunk.word == END][0])
        self.probability = self.base

    def local_only(self, length: int) -> np.ndarray:
        """Which n-grams hold a shorter one, of two words or more, that no other chunk has."""
        example = self.chunk.grams[length - 1].example
        if length < 3:
            return np.zeros(len(example), bool)
        shorter = self.chunk.grams[length - 2]
        alone = np.zeros(len(self.chunk.word), bool)
        alone[shorter.at] = (self.codes[length - 2] & 1 == 1)[shorter.which]
        return alone[example] | alone[example - 1]

    def contexts(self, length: int) -> tuple:
        """The contexts of ``length`` places, with this chunk's share of the sums over the words seen after them.

        Returns their keys and codes, the place before the first word coming last (it
        has no key), the sums of discounted counts and of shorter contexts'
        probabilities, the context of each token that ends a longer n-gram, and the
        discounted count of each of these n-grams.
        """
        longer, own = self.chunk.grams[length], self.chunk.grams[length - 1]
        # Contexts are numbered as the n-grams they are; the place before the first word comes last.
        number = np.full(len(self.chunk.word), -1)
        number[own.at] = own.which
        context = np.where(self.chunk.begins[longer.at], len(own.keys), number[longer.at - 1])
        codes = np.append(self.codes[length - 1], self.n_texts * 4)
        share = self.totals[length].kept
        counts = self.codes[length] >> 2
        mass = counts * share[np.minimum(counts, DISCOUNTED + 1)]
        reported = np.flatnonzero(self.codes[length] & 2)
        last = longer.example[reported]
        of = np.where(self.chunk.begins[last], len(own.keys), number[last - 1])
        lower = self.probability[last]
        sums = [np.bincount(of, values, len(codes)) for values in (mass[reported], lower)]
        return own.keys, codes, sums, context, mass

    def asked(self, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Keys, sorted, of the contexts that other chunks have too, and this chunk's share of their sums."""
        keys, codes, sums, context, _ = self.contexts(length)
        chosen = self._shared(codes, context, length)
        every = np.append(keys, np.int64(START).astype(np.uint64))[chosen]
        order = np.argsort(every)
        return every[order], [values[chosen][order] for values in sums]

    @staticmethod
    def _shared(codes: np.ndarray, context: np.ndarray, length: int) -> np.ndarray:
        used = np.zeros(len(codes), bool)
        used[context] = True
        return np.flatnonzero(used & (codes >= 4) & (codes & 1 == 0))

    def lengthen(self, length: int) -> None:
        """Take contexts of ``length`` places into account, whose round has been answered."""
        keys, codes, sums, context, gram_mass = self.contexts(length)
        chosen = self._shared(codes, context, length)
        if len(chosen):
            order = np.argsort(np.append(keys, np.int64(START).astype(np.uint64))[chosen])
            for values, blocks in zip(sums, self.found[-length]):
                values[chosen[order]] = np.concatenate([unpacked(x, np.float64) for x in blocks])
        mass, covered = sums
        count = (codes >> 2).astype(np.float64)
        # A context whose words were all seen too often to be discounted leaves one occurrence to other words.
        total = np.where(mass >= count, mass + 1, count)
        backoff = np.where(count > 0, (1 - mass / total) / np.where(count > 0, 1 - covered, 1), 1)
        longer = self.chunk.grams[length]
        own = gram_mass[longer.which]
        probability = self.probability.copy()
        probability[longer.at] = np.where(own > 0, own / total[context], backoff[context] * probability[longer.at])
        self.probability = probability


def score_collection(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """log10 probability of every text of ``docs`` under a Katz model of those texts where ``training`` is true.

    Returns what :func:`cardrisk.llm.katz.score_texts` does with a model fitted on
    these texts, and ``train_tokens``, their tokens. For a collection that is scored
    once this moves far less data; a model that is to be kept needs ``fit_katz``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "text-scores")
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_chunks = ceil((size + 1) / CHUNK_BYTES)
    n_parts = max(ceil(n_chunks / CHUNKS_PER_PART), min(n_chunks, 8))
    source = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).alias("chunk"),
                         F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                         "text")

    def count(rows: pa.Table) -> pa.Table:
        chunk = Chunk(rows, 2)
        return _table([block for length in (1, 2) for block in _blocks(
            rows["chunk"][0].as_py(), length, n_parts, chunk.grams[length - 1].keys, chunk.training_counts(length))],
                      _BLOCK_SCHEMA)

    totals: list[Totals] = []

    def answered(blocks: DataFrame) -> DataFrame:
        answers = staged(blocks.groupBy("round", "part").applyInArrow(_answer, ANSWERS), run_dir(spark, "answers"),
                         {"compression": "zstd"})
        for _, tokens, types, *often in answers.where("totals is not null").groupBy("round").agg(
                *[F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(DISCOUNTED + 3)]).orderBy("round").collect():
            kept = good_turing({r: n for r, n in enumerate(often, 1) if n})
            totals.append(Totals(tokens, types, np.array([0.0, *(kept[r] for r in range(1, DISCOUNTED + 1)), 1.0])))
        return answers.where("first is not null").drop("totals")

    def with_answers(answers: DataFrame, job: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return source.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(job, schema)

    def scorer(rows: pa.Table, found: pa.Table, length: int, totals: list[Totals]) -> Scorer:
        made = Scorer(Chunk(rows, min(len(totals) + 1, order)), found, totals)
        for shorter in range(1, length):
            made.lengthen(shorter)
        return made

    def ask(length: int, totals: list[Totals]) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Asks for the sums of contexts of ``length`` places, and for the counts of n-grams two words longer."""
        def blocks(rows: pa.Table, found: pa.Table) -> pa.Table:
            number = rows["chunk"][0].as_py()
            made = scorer(rows, found, length, totals)
            keys, (mass, covered) = made.asked(length)
            asked = list(_blocks(number, -length, n_parts, keys, mass, covered))
            if length + 2 <= order:
                local, counts = made.local_only(length + 2), made.chunk.training_counts(length + 2)
                asked += _blocks(number, length + 2, n_parts, made.chunk.grams[length + 1].keys[~local], counts[~local])
                asked.append((length + 2, -1, number, b"", packed(_totals(counts[local])), None))
            return _table(asked, _BLOCK_SCHEMA)
        return blocks

    with w.small_batches(spark), passing_tables(spark):
        answers = answered(source.groupBy("chunk").applyInArrow(count, BLOCKS))
        if not totals:
            totals += [Totals(0, 0, np.zeros(0))] * order
        for length in range(1, order):
            answers = answers.unionByName(answered(with_answers(answers, ask(length, list(totals)), BLOCKS)))

        def score(rows: pa.Table, found: pa.Table) -> pa.Table:
            made = scorer(rows, found, order, totals)
            owner, n = made.chunk.owner, len(rows)
            sums = [np.bincount(owner, values, n) for values in (made.known, np.log10(made.base), np.log10(made.probability))]
            return pa.table({"doc_id": rows["doc_id"], "n_tokens": np.bincount(owner, minlength=n).astype(np.int64),
                             "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})

        scores = staged(with_answers(answers, score, "doc_id long, n_tokens long, n_known long, base_score double, "
                                                     "score double"), folder)
    return scores.withColumn("train_tokens", F.lit(totals[0].tokens).cast("long"))
