"""Word splitting over whole Arrow columns, for operators that run inside Arrow batches.

Words are found on the UTF-8 bytes with NumPy, many documents at a time, so no
Python object is made per word. Work goes in slices of a quarter megabyte, which
bounds the memory of a task whatever the size of its documents' batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at a time, which takes some 40 times as much memory. A longer document makes a slice of its own.
SLICE_BYTES = 256 << 10

#: Bytes of rows handed to a Python worker at a time where rows hold several texts.
BATCH_BYTES = 4 << 20

BYTES = np.arange(256)
#: Bytes that are not ASCII white space.
NOT_BLANK = ~(((BYTES >= 9) & (BYTES <= 13)) | (BYTES == 32))
#: Digits, lower-case a-z and every byte of a character beyond ASCII.
LETTER_OR_DIGIT = ((BYTES >= 48) & (BYTES <= 57)) | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)

LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)


class Texts(NamedTuple):
    """Documents as one byte array; document ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; document ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``inside`` marks the bytes that belong to words.
    """

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a string column of about ``slice_bytes`` each, with the row each begins at."""
    bounds = text_bytes(column).bounds
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + slice_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, column.slice(start, stop - start)
        start = stop


#: Spark's own limit lets a batch of texts take several times 64 MB in the executor and again in its worker.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_batches_small(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> None:
    """Hand rows to Python in batches of ``batch_bytes`` at most from here on.

    For results that are evaluated after the function that describes them has returned.
    """
    spark.conf.set(BATCH_LIMIT, str(batch_bytes))


@contextmanager
def small_batches(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> Iterator[None]:
    """Queries run inside hand rows to Python in batches of ``batch_bytes``, then the session's setting returns."""
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, str(batch_bytes))
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK, lower: bool = True) -> Words:
    """Runs of ``word_bytes`` in the texts, A-Z lower-cased if ``lower``; a word never spans two documents."""
    texts = text_bytes(column)
    data = LOWER[texts.data] if lower else texts.data
    inside = word_bytes[data]
    edges = texts.bounds[texts.bounds < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return Words(data, inside, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, texts.bounds))


def word_array(words: Words) -> pa.Array:
    """The words as an Arrow binary array."""
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int32)
    packed = words.data[words.inside]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(packed)])


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial in its bytes, taken from running sums over the slice."""
    up, down = _power_table(len(words.data) + 1)
    running = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * up[:len(words.data)], out=running[1:])
    return mixed((running[words.ends] - running[words.starts]) * down[words.starts])
