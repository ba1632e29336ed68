"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own look and that of its neighbours speak for one
or the other, and so does the state of the line before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardrisk.llm import words as w
from cardrisk.llm.sampling import labelled_sample

#: Kinds of bytes whose shares describe a line; bytes not listed are "other" signs.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c", b".,", b"!?",
          b"|", b"-'\":;()", bytes(range(128, 256))]
_KIND_OF = np.full(256, len(_KINDS))
for _number, _members in enumerate(_KINDS):
    _KIND_OF[list(_members)] = _number
_N_KINDS = len(_KINDS) + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, where each text's lines begin, and the lines' lengths with their line ends.

    A line is described by the shares of kinds of bytes, its length, the length
    of its words and the share of words that repeat the word before them, then
    by the same of the lines before and after it. An empty text has one empty line.
    """
    data, bounds = w.text_bytes(texts)
    words = w.split_words(texts)
    hashes = w.word_hashes(words)
    is_end = data == 10
    line = np.concatenate([[0], np.cumsum(is_end)])[:len(data)]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    line = line + owner
    n_lines = np.bincount(owner[is_end], minlength=len(texts)) + 1
    first = np.concatenate([[0], np.cumsum(n_lines)])
    counts = np.bincount(line[~is_end] * _N_KINDS + _KIND_OF[data[~is_end]], minlength=first[-1] * _N_KINDS)
    counts = counts.reshape(-1, _N_KINDS).astype(np.float64)
    length = counts.sum(axis=1)
    of_word = line[words.starts]
    again = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    repeated = np.bincount(of_word[1:][again], minlength=first[-1]) / np.maximum(
        np.bincount(of_word, minlength=first[-1]), 1)
    own = np.column_stack([counts / np.maximum(length, 1)[:, None], np.log1p(length),
                           np.log((length + 1) / (counts[:, 3] + 1)), repeated])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = own[first[:-1]]
    after[first[1:] - 1] = own[first[1:] - 1]
    return np.column_stack([own, before, after]), first, length + 1


def forward_backward(score: np.ndarray, first: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact inference on many chains at once.

    ``score`` is each line's log-odds of being good, ``moves[i, j]`` the weight of
    a step from state i to j (0 bad, 1 good). Returns the chance of "good" per
    line, and per chain the expected count of each step and the log normaliser.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    node = np.column_stack([np.zeros(len(score)), score])
    ahead, behind = node.copy(), np.zeros_like(node)
    for step in range(1, len(active)):
        at = starts[:active[step]] + step
        reach = ahead[at - 1][:, :, None] + moves
        ahead[at] += np.logaddexp(reach[:, 0], reach[:, 1])
    steps = np.zeros((len(lengths), 2, 2))
    last = first[1:] - 1
    total = np.zeros(len(lengths))
    total[:] = np.logaddexp(ahead[last, 0], ahead[last, 1])
    for step in range(len(active) - 1, 0, -1):
        chains = order[:active[step]]
        at = starts[:active[step]] + step
        onward = moves + (node[at] + behind[at])[:, None, :]
        behind[at - 1] = np.logaddexp(onward[:, :, 0], onward[:, :, 1])
        steps[chains] += np.exp(ahead[at - 1][:, :, None] + onward - total[chains][:, None, None])
    good = 1 / (1 + np.exp(np.clip(ahead[:, 0] + behind[:, 0] - ahead[:, 1] - behind[:, 1], -500, 500)))
    return good, steps, total


@dataclass
class QualityModel:
    """Scaling of the features, their weights with a constant last, and the weights of steps between states."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The share of each text, by length, that is good."""
        features, first, lengths = line_features(texts)
        score = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        good, _, _ = forward_backward(score, first, self.moves)
        return np.add.reduceat(good * lengths, first[:-1]) / np.add.reduceat(lengths, first[:-1])


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = 4000, turns: int = 200,
                penalty: float = 1e-3) -> QualityModel:
    """Fit on ``docs`` with a ``quality`` label (0 or 1) in ``labels``, at most about ``documents`` of them.

    Only documents have labels, so all lines of a document are taken to have its
    label. The conditional likelihood, averaged so that documents count alike
    however many lines they have, is raised by gradient steps. Without labelled
    rows every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", documents)
    table = sample.select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int")).toArrow()
    n_features = 3 * (_N_KINDS + 3)
    model = QualityModel(np.zeros(n_features), np.ones(n_features), np.zeros(n_features + 1), np.zeros((2, 2)))
    if not table.num_rows:
        return model
    texts, label = table["text"].combine_chunks(), table["quality"].to_numpy()
    parts = [line_features(part) for _, part in w.slices(texts)]
    features = np.concatenate([part[0] for part in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[1]) for part in parts]))])
    model.mean, model.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    inputs = np.column_stack([(features - model.mean) / model.scale, np.ones(len(features))])
    n_lines = np.diff(first)
    line_weight = np.repeat(1 / n_lines, n_lines) / len(label)
    truth = np.repeat(label, n_lines)
    true_steps = np.zeros((len(label), 2, 2))
    true_steps[np.arange(len(label)), label, label] = n_lines - 1

    values = np.zeros(n_features + 5)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, turns + 1):
        good, steps, _ = forward_backward(inputs @ values[:-4], first, values[-4:].reshape(2, 2))
        slope = np.concatenate([inputs.T @ ((truth - good) * line_weight),
                                ((true_steps - steps) / n_lines[:, None, None]).mean(axis=0).ravel()])
        slope -= penalty * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values += 0.1 * (speed / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    model.weights, model.moves = values[:-4], values[-4:].reshape(2, 2)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The quality of each text from 0 to 1; null counts as empty."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score_texts(part) for _, part in w.slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
