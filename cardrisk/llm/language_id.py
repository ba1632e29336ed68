"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardrisk.llm import words as w
from cardrisk.llm.sampling import labelled_sample

#: Byte trigrams are counted in this many buckets.
BUCKETS = 1 << 15

_LETTERS = np.where(w.LETTER_OR_DIGIT & ((w.BYTES < 48) | (w.BYTES > 57)), w.BYTES, 32).astype(np.uint64)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram of the texts (A-Z lower-cased, other than letters as blanks), and its text."""
    found = w.split_words(texts)
    data = _LETTERS[found.data]
    bounds = w.text_bytes(texts).bounds
    key = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    bucket = (w.mixed(key) & np.uint64(BUCKETS - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = (owner[:-2] == owner[2:]) & (key != 0x202020)
    return bucket[inside], owner[:-2][inside]


def codewords(n_classes: int, seed: int = 3) -> np.ndarray:
    """A row of -1 and 1 for each class. Any two rows differ in about half of the columns.

    Few classes take every way to part them in two, more take random columns.
    """
    if n_classes <= 6:
        splits = np.arange(1, max(2, 1 << (n_classes - 1)))
        return np.where((splits[None, :] >> np.arange(n_classes)[:, None]) & 1, 1, -1)
    n_bits = 10 * int(np.ceil(np.log2(n_classes)))
    drawn = np.random.default_rng(seed).permuted(
        np.tile(np.where(np.arange(n_classes) % 2, 1, -1)[:, None], n_bits), axis=0)
    return drawn


@dataclass
class LanguageModel:
    """Class names, their codewords, one weight per trigram bucket and bit, and each bit's say in decoding."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The verdict of every bit's classifier on each text: mean log-odds over its trigrams."""
        bucket, owner = _trigrams(texts)
        n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return np.stack([np.bincount(owner, self.weights[bit][bucket], len(texts)) / n
                         for bit in range(len(self.weights))], axis=1)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword by weighted logistic loss, and every class's share of certainty."""
        loss = np.stack([(self.bit_weight * np.logaddexp(0, -8 * code * margins)).sum(axis=1)
                         for code in self.codes], axis=1)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), odds / odds.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Fit on documents with ``doc_id``, ``text`` and ``lang``, at most about ``per_language`` of each language.

    The cluster counts trigrams by language. From the counts, each bit gets a
    naive Bayes classifier between the languages on its two sides.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in w.slices(batch.column("text")):
                names, codes = np.unique(np.array(batch.column("lang").slice(start, len(texts)).to_pylist()),
                                         return_inverse=True)
                bucket, owner = _trigrams(texts)
                cell, n = np.unique(codes[owner] * BUCKETS + bucket, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[cell // BUCKETS].tolist(), pa.string()), pa.array(cell % BUCKETS), pa.array(n)],
                    names=["lang", "bucket", "n"])

    sample = labelled_sample(docs, docs, "lang", per_language, per_class=True)
    counts = (sample.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.1)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    shares = table / table.sum(axis=1, keepdims=True) if len(languages) else table
    codes = codewords(len(languages)) if languages else np.zeros((0, 0), int)
    weights = np.array([np.log(shares[code > 0].mean(axis=0)) - np.log(shares[code < 0].mean(axis=0))
                        if (code > 0).any() and (code < 0).any() else np.zeros(BUCKETS) for code in codes.T])
    # A bit that separates its sides well in expectation gets more say.
    apart = [abs((shares @ bit * code).mean()) for bit, code in zip(weights, codes.T)]
    bit_weight = np.array(apart) / max(np.mean(apart), 1e-9) if apart else np.zeros(0)
    return LanguageModel(languages, codes, weights, bit_weight)


def identify_language(text: Column, model: LanguageModel, ambiguous_below: float = 0.6) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column, as one struct.

    Null texts, texts without a letter, and all texts under a model without
    languages are ``und``, with score 0.
    """
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for _, part in w.slices(texts):
            chosen, odds = model.decode(model.margins(part))
            best.append(chosen)
            scores.append(odds.max(axis=1))
        names = np.array(model.languages)[np.concatenate(best)] if best else []
        return pa.StructArray.from_arrays(
            [pa.array(list(names), pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            names=["lang_pred", "score"])

    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    found = F.when(readable, predict(text) if model.languages else nothing).otherwise(nothing)
    return found.withField("ambiguous", found["score"] < ambiguous_below)
