"""Models by held-out accuracy and exact sums, token counts by brute force, mixing by its targets."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cardrisk.llm import katz, katz_collection, language_id, mixing, quality, token_counts, toxicity


def test_mix_reaches_its_targets(make_docs):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 40), "", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    found = mixing.mix_sources(make_docs(rows)).toPandas()
    sources = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken - sources.target) <= 40).all()
    assert math.isclose(sources.target.sum(), 1.5 * found["size"].sum())
    assert (sources.target <= 2 * sources.index).all()
    assert (found.taken <= 2 * found["size"]).all()


def test_language_of_held_out_texts(make_docs):
    rng = random.Random(2)
    words = {"en": "the and with that house water".split(), "de": "der und mit dass haus wasser".split(),
             "fr": "le et avec que maison eau".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang, "")
            for i, lang in enumerate(rng.choices(list(words), k=300))]
    docs = make_docs(rows)
    model = language_id.fit_languages(docs.where("doc_id % 3 != 0"))
    found = docs.where("doc_id % 3 = 0").select("lang", language_id.identify_language(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang_pred").count() >= 0.98 * found.count()


def test_codewords_differ():
    for n in (2, 4, 6, 7, 40):
        codes = language_id.codewords(n)
        apart = (codes[:, None, :] != codes[None, :, :]).sum(axis=2)
        assert apart[~np.eye(n, dtype=bool)].min() >= max(1, codes.shape[1] // 5)


def test_quality_and_toxicity_of_held_out_texts(spark, make_docs):
    rng = random.Random(3)
    # Made up for the test: junk shouts, and insults mark toxic texts.
    def text(bad, toxic):
        words = [rng.choice(["water", "house", "green", "walks", "slowly"]) + str(rng.choice("abc")) for _ in range(40)]
        if toxic:
            words[5:5] = ["you", "idiot"]
        return "\n".join([" ".join(words[:20]), " ".join(words[20:])]).upper() + "!!" if bad else " ".join(words)
    rows, labels = [], []
    for i in range(600):
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        rows.append((i, text(bad, toxic), "en", ""))
        labels.append((i, int(not bad), int(toxic)))
    docs, rated = make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train, held = rated.where("doc_id % 4 != 0"), rated.where("doc_id % 4 = 0")
    model = quality.fit_quality(docs, train)
    good = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("p")).join(held, "doc_id")
    assert good.where("(p >= 0.7) = (quality = 1)").count() >= 0.97 * good.count()
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train, trees=5)).join(held, "doc_id")
    assert toxic.where("(score >= 0.5) = (toxic = 1)").count() >= 0.97 * toxic.count()


def test_chain_marginals_against_enumeration():
    rng = np.random.default_rng(0)
    first, score, moves = np.array([0, 4, 5, 8]), rng.normal(size=8), rng.normal(size=(2, 2))
    good, steps, total = quality.forward_backward(score, first, moves)
    for chain in range(3):
        s = score[first[chain]:first[chain + 1]]
        weight, on = 0.0, np.zeros(len(s))
        for code in range(2 ** len(s)):
            y = [(code >> k) & 1 for k in range(len(s))]
            w = math.exp(np.dot(s, y) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            weight, on = weight + w, on + w * np.array(y)
        assert np.allclose(good[first[chain]:first[chain + 1]], on / weight)
        assert math.isclose(total[chain], math.log(weight))
        assert math.isclose(steps[chain].sum(), len(s) - 1, abs_tol=1e-9)


def test_katz_probabilities_sum_to_one(make_docs):
    docs = make_docs([(1, "a b a b a c A b", "", ""), (2, "a b c d", "", ""), (3, None, "", "")])
    model = katz.fit_katz(docs)
    words, unknown_types = ["a", "b", "c", "d"], 1
    own = {r["word"]: (r["count"] + 0.5) / (model.n_tokens + 0.5 * (model.n_types + 1)) for r in model.words.collect()}
    unknown = 0.5 / (model.n_tokens + 0.5 * (model.n_types + 1))
    assert math.isclose(sum(own.values()) + unknown * unknown_types, 1)
    backoff = {r["word"]: r["backoff"] for r in model.words.collect()} | {katz.START: model.start_backoff}
    gains = {(r["before"], r["word"]): r["gain"] for r in model.bigrams.collect()}
    for before, weight in backoff.items():
        total = unknown * 10 ** weight + sum(p * 10 ** (weight + gains.get((before, word), 0)) for word, p in own.items())
        assert math.isclose(total, 1)
    scores = katz.score_texts(docs, model).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in scores} == {1: len("ababacAb") + 1, 2: len(words) + 1, 3: 1}


def test_katz_keeps_pairs_seen_once(make_docs):
    docs = make_docs([(1, "a b a b a c", "", ""), (2, "a b c d", "", "")])
    model = katz.fit_katz(docs)
    counts = {(r["before"], r["word"]): r["n"] for r in katz.count_bigrams(docs).collect()}
    assert 1 in counts.values()
    assert {(r["before"], r["word"]) for r in model.bigrams.collect()} == set(counts)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_katz_against_plain_recursion(make_docs, order):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randint(0, 25))) for _ in range(40)]
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        chain = ["<", *text.split(), ">"]
        for n in range(1, order + 1):
            counts[n].update(tuple(chain[i - n + 1:i + 1]) for i in range(max(1, n - 1), len(chain)))
    shares = [katz.good_turing(Counter(c.values())) for c in counts]
    n_tokens, n_types = sum(counts[1].values()), len(counts[1])

    def probability(context, word):
        if not context:
            return (counts[1][word,] + 0.5) / (n_tokens + 0.5 * (n_types + 1))
        n = len(context) + 1
        seen = {gram[-1]: c for gram, c in counts[n].items() if gram[:-1] == context}
        if not seen:
            return probability(context[1:], word)
        mass = {x: c * shares[n].get(c, 1) for x, c in seen.items()}
        total = sum(seen.values()) + (sum(mass.values()) >= sum(seen.values()))
        if word in seen:
            return mass[word] / total
        left = 1 - sum(probability(context[1:], x) for x in seen)
        return (1 - sum(mass.values()) / total) / left * probability(context[1:], word)
    model = katz.fit_katz(make_docs([(i, text, "", "") for i, text in enumerate(texts)]), order)
    asked = [*texts[:5], "e d e d a b new a b c", "new", ""]
    found = katz.score_texts(make_docs([(i, text, "", "") for i, text in enumerate(asked)]), model).collect()
    for row in found:
        chain = ["<", *asked[row["doc_id"]].split(), ">"]
        expected = sum(math.log10(probability(tuple(chain[max(0, i - order + 1):i]), chain[i]))
                       for i in range(1, len(chain)))
        assert math.isclose(row["score"], expected, rel_tol=1e-9)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_collection_scores_equal_those_of_a_stored_model(make_docs, monkeypatch, order):
    monkeypatch.setattr(katz_collection, "CHUNK_BYTES", 300)
    rng = random.Random(5)
    docs = make_docs([(i, " ".join(rng.choices("abcdefgh", [30, 9, 5, 3, 3, 1, 1, 1], k=rng.randint(0, 40))), "", "")
                      for i in range(90)] + [(90, None, "", ""), (91, "a new b", "", "")])
    training = F.col("doc_id") % 5 != 1
    model = katz.fit_katz(docs.where(training), order)
    expected = {r["doc_id"]: r for r in katz.score_texts(docs, model).collect()}
    found = katz_collection.score_collection(docs, training, order).collect()
    assert len(found) == len(expected) == 92
    for row in found:
        same = expected[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (same["n_tokens"], same["n_known"], model.n_tokens)
        assert math.isclose(row["base_score"], same["base_score"], rel_tol=1e-9)
        assert math.isclose(row["score"], same["score"], rel_tol=1e-9)


def test_frequent_ngrams_are_asked_for_once_a_chunk():
    rows = pa.table({"text": ["a b " * 500] * 20, "training": [True] * 20})
    chunk = katz_collection.Chunk(rows, 3)
    assert [len(grams.keys) for grams in chunk.grams] == [3, 4, 4]
    assert sum(chunk.training_counts(1)) == 20 * 1001


def test_words_of_earlier_texts_are_not_divided_again(monkeypatch):
    counter = token_counts.TokenCounter({"▁a": -1.0, "b": -1.0, "▁": -2.0})
    divided = []
    count = counter.count
    monkeypatch.setattr(counter, "count", lambda words: divided.extend(words) or count(words))
    assert counter.count_words([b"ab", b"a"]) == [2, 1]
    assert counter.count_words(["é".encode(), b"ab"]) == [3, 2]
    assert divided == ["▁a", "▁ab", "▁é"]


def test_token_counts_against_every_division():
    vocabulary = {"a": -1.0, "b": -2.5, "ab": -2.0, "ba": -1.7, "aba": -3.3, "bb": -3.9}
    counter = token_counts.TokenCounter(vocabulary)

    def best(word):
        if not word:
            return 0.0, 0
        tries = [(counter.unknown_score, len(word[0].encode()), word[1:])]
        tries += [(vocabulary[word[:k]], 1, word[k:]) for k in range(1, 4) if len(word) >= k and word[:k] in vocabulary]
        return max(((s + best(rest)[0], n + best(rest)[1]) for s, n, rest in tries), key=lambda t: t[0])
    words = sorted({"".join(random.Random(i).choices("abé", k=i % 8)) for i in range(60)})
    assert counter.count(words) == [best(word)[1] for word in words]


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(2, 1, 0), (5, 0, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    jobs = [lambda d: mixing.mix_sources(d), lambda d: token_counts.count_tokens(d, vocabulary),
            lambda d: katz.score_texts(d, katz.fit_katz(d)),
            lambda d: katz_collection.score_collection(d, F.col("doc_id") > 0),
            lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)),
            lambda d: d.select("doc_id", quality.quality_score(F.col("text"), quality.fit_quality(d, labels))),
            lambda d: d.select("doc_id", language_id.identify_language(F.col("text"), language_id.fit_languages(d)))]
    for job in jobs:
        assert job(odd_docs).count() == odd_docs.count()
        assert job(no_docs).count() == 0


def test_empty_texts_keep_to_the_copy_limit(make_docs):
    rows = [(i, "" if i % 2 else "word " * 5, "", "small" if i < 40 else "large") for i in range(400)]
    found = mixing.mix_sources(make_docs(rows), weights=(1, 50)).toPandas()
    assert found.copies.max() == 2
