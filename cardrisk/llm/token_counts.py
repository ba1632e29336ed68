"""Token counts of documents under a unigram vocabulary, by dynamic programming over shared prefixes."""

from __future__ import annotations

from collections.abc import Sequence
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cardrisk.llm import words as w

#: How a vocabulary marks the start of a word.
WORD_START = "▁"
#: Words whose counts are kept for later texts, about. They take some 30 MB.
KEPT_WORDS = 200_000


def read_vocabulary(path: str, rank_shift: int = 300) -> dict[str, float]:
    """Pieces of a SentencePiece model file with log-probabilities, without control and byte pieces.

    Files of merge vocabularies hold minus the rank of a piece as its score.
    Ranks become log-probabilities by the Zipf-Mandelbrot law with ``rank_shift``;
    on words of natural text the counts then mostly equal those of merging.
    """
    import sentencepiece  # Only reading a vocabulary file needs it.

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if all(score == int(score) for score in scores.values()):
        scores = {piece: -log(rank_shift - score) for piece, score in scores.items()}
    return scores


class TokenCounter:
    """Counts the tokens of the best-scoring division of words into pieces."""

    def __init__(self, vocabulary: dict[str, float], unknown_score: float | None = None):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        #: A character in no piece becomes its UTF-8 bytes, at a score below every piece's.
        self.unknown_score = min(vocabulary.values(), default=0.0) - 10 if unknown_score is None else unknown_score
        self.kept: dict[bytes, int] = {}

    def count(self, pre_tokens: Sequence[str]) -> list[int]:
        """Tokens of each pre-token, which must be distinct and sorted.

        Sorted words are the walk through their trie: what a word shares with the
        one before it is the path from the root to their last common node. The
        best score of every prefix on that path is kept, so it is computed once
        per trie node, and the count at a word's last node is the answer.
        """
        vocabulary, longest, unknown = self.vocabulary, self.longest, self.unknown_score
        scores, tokens = [0.0], [0]
        before, answers = "", []
        for word in pre_tokens:
            shared = len(commonprefix((before, word)))
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best = scores[end - 1] + unknown
                n = tokens[end - 1] + len(word[end - 1].encode())
                for start in range(max(end - longest, 0), end):
                    score = vocabulary.get(word[start:end])
                    if score is not None and scores[start] + score > best:
                        best, n = scores[start] + score, tokens[start] + 1
                scores.append(best)
                tokens.append(n)
            answers.append(tokens[-1])
            before = word
        return answers

    def count_words(self, words: Sequence[bytes]) -> list[int]:
        """Tokens of each of the distinct UTF-8 ``words``. Most were in earlier texts, whose counts are kept."""
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        # UTF-8 sorts like the characters it stands for.
        new = sorted(word for word in words if word not in self.kept)
        self.kept.update(zip(new, self.count([WORD_START + word.decode() for word in new])))
        return [self.kept[word] for word in words]


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for every row of ``docs``.

    Words are runs without ASCII white space, in their own case, each with the
    vocabulary's word-start mark before it. Null and empty texts have no tokens.
    The file is read where this is called, and its pieces are sent to the tasks.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(read_vocabulary(vocabulary_path)))

    @arrow_udf("n_words long, n_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        n_words, n_tokens = [], []
        for _, part in w.slices(texts):
            found = w.split_words(part, lower=False)
            coded = w.word_array(found).dictionary_encode()
            counts = np.array(counter.value.count_words(coded.dictionary.to_pylist()), np.int64)
            running = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy(zero_copy_only=False)])])
            n_words.append(np.diff(found.first))
            n_tokens.append(np.diff(running[found.first]))
        both = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_tokens)]
        return pa.StructArray.from_arrays(both, names=["n_words", "n_tokens"])

    return docs.select("doc_id", count("text").alias("of")).select("doc_id", "of.*")
