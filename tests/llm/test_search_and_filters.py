"""Lexical search, URL filter and hard negatives against plain Python versions."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import hard_negatives, lexical_search, queries, url_filter
from cardrisk.llm.best import Best
from cardrisk.llm.url_filter import Rule
from cardrisk.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    """Rank every document for every item by computing all scores."""
    terms = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    terms = [(doc_id, found) for doc_id, found in terms if found]
    n, total = len(terms), sum(sum(found.values()) for _, found in terms)
    holding = Counter(term for _, found in terms for term in found)
    merged = {}
    for item_id, text in items:
        merged.setdefault(item_id, set()).update(TERM.findall((text or "").translate(UPPER)))
    answer = set()
    for item_id, wanted in merged.items():
        scores = []
        for doc_id, found in terms:
            m = 100 - 90 + 90 * sum(found.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * m)) for term in wanted if term in found)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        answer |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return answer


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_search_query_equals_scoring_every_document(spark, tables, request):
    tables = request.getfixturevalue(tables)
    docs, items = (read_table(spark, tables, name).select(key, "text").collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = queries.search_for_items(spark, tables)
    assert found.columns[:4] == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(row) for row in found.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items, 10)


def test_search_of_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "four ONE"), (1, "Äpfel"), (2, None), (None, "word 77 word"), (3, "absent"), (4, "one")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    rows = [tuple(row) for row in lexical_search.rank_documents(odd_docs, table, k=2).collect()]
    assert set(rows) == plain_search([(row.doc_id, row.text) for row in odd_docs.collect()], items, 2)
    assert lexical_search.rank_documents(no_docs, table).count() == 0
    assert lexical_search.rank_documents(odd_docs, table.limit(0)).count() == 0


def test_search_with_many_ties_and_blocks(spark, monkeypatch):
    # Made-up texts: a third of the rows are one text, so scores tie at every cut.
    texts = ["red green blue"] * 100 + [f"red word{i % 7} {'blue ' * (i % 5)}" for i in range(200)]
    docs = [(1000 - i, text) for i, text in enumerate(texts)]
    items = [(i, text) for i, text in enumerate(["red blue", "green", "word3 blue red", "word5", "red"])]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 12)
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
                                          spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert {tuple(row) for row in found.collect()} == plain_search(docs, items, 4)


def test_best_keeps_the_first_of_equal_scores():
    rng = np.random.default_rng(1)
    group, score, row_id = rng.integers(0, 5, 3000), rng.integers(-3, 9, 3000), rng.permutation(3000)
    best = Best(5, 6)
    for part in np.array_split(np.arange(3000), 40):
        best.add(group[part], score[part], row_id[part])
    expected = {(g, s, i) for g in range(5) for s, i in
                [(-s, i) for s, i in sorted(zip(-score[group == g], row_id[group == g]))[:6]]}
    assert set(zip(best.group, best.score, best.id)) == expected


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def plain_verdict(url):
    """Host, path, rule and verdict of the longest rule that fits."""
    host, path = "", ""
    if url is not None and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, tail = rest.partition("/")
        host, path = host.translate(UPPER), slash + tail
    fitting = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_every_page_is_judged_by_its_rule(spark, tables, request):
    tables = request.getfixturevalue(tables)
    found = queries.judge_page_urls(spark, tables)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    urls = {row.page_id: row.url for row in read_table(spark, tables, "pages").select("page_id", "url").collect()}
    rows = found.collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = plain_verdict(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("allow" if row.chance >= 0.5 else "block"))


def test_odd_addresses(spark):
    urls = [None, "", "plain text", "http://", "HTTP://WWW.Example.COM/EN/x", "https://www.example.com/en/?q=/x",
            "ftp://a.net?b=/es/", "x://é.net/fr/ü#top", "http://com/", "http://notcom/x", "a://b://c.com/d",
            "http://a.com", "http://a.com/\nline\n#x", "http://a.net/es/" + "y" * 100_000, "http://a.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    rules = [Rule(*rule) for rule in RULES]
    for row in url_filter.judge_urls(pages, rules).collect():
        assert (row.host, row.path, row.rule) == plain_verdict(urls[row.page_id])[:3]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {row.verdict for row in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_character_models_tell_unseen_addresses_apart(spark):
    # Made-up addresses: shops to allow on .com, casinos to block on .net; .org addresses have no rule.
    rng = np.random.default_rng(7)
    rows = [(f"http://{kind}{rng.integers(1e6)}.{top}/{page}/{rng.integers(1e6)}", kind)
            for kind, top, page in [("shop", "com", "item"), ("casino", "net", "win")] for _ in range(400)]
    rows += [(f"http://{kind}{rng.integers(1e6)}.org/{page}/{rng.integers(1e6)}", kind)
             for kind, page in [("shop", "item"), ("casino", "win")] for _ in range(100)]
    pages = spark.createDataFrame(rows, "url string, kind string")
    judged = url_filter.judge_urls(pages, [Rule("allow", "com"), Rule("block", "net")]).where("rule is null")
    right = judged.where("(kind = 'shop') = (verdict = 'allow')").count()
    assert judged.count() == 200 and right >= 190


def test_markov_shares_equal_the_recursion_and_sum_to_one():
    texts = ["abab", "abc", "", "ba"]
    pair = url_filter.fit_markov(pa.array(texts), pa.array(["zz"]))
    marked = [f"\0{text}\0" for text in texts]

    def share(context, byte):
        """The probability of ``byte`` after the text ``context``, by the definition."""
        shorter = share(context[1:], byte) if context else Fraction(1, 256)
        after = [text[i + len(context)] for text in marked for i in range(len(text))
                 if text[i:].startswith(context) and i + len(context) < len(text) and (context or i)]
        if not after:
            return shorter
        return (after.count(byte) + len(set(after)) * shorter) / (len(after) + len(set(after)))

    assert sum(share("ab", chr(i)) for i in range(256)) == 1
    other = url_filter.fit_markov(pa.array(["zz"]), pa.array(["zz"]))
    for text in ["abab", "cab", "", "q", "ababab"]:
        line = f"\0{text}\0"
        expected = sum(math.log(share(line[max(0, i - url_filter.LONGEST_CONTEXT):i], line[i])) for i in range(1, len(line)))
        # Both differences share the second model, so it drops out.
        models = [url_filter.MarkovPair(x.seen, [own[[i, i]] for own in x.own], x.contexts, [left[[i, i]] for left in x.left])
                  for x, i in ((pair, 0), (other, 0))]
        assert all(np.allclose(model.difference(pa.array([text])), 0) for model in models)
        uniform = url_filter.MarkovPair(pair.seen, [np.stack([own[0], own[0] * 0]) for own in pair.own], pair.contexts,
                                        [np.stack([left[0], left[0] * 0 + 1]) for left in pair.left])
        found = uniform.difference(pa.array([text]))[0] * (len(text) + 1) - (len(text) + 1) * math.log(256)
        assert found == pytest.approx(expected)


def plain_negatives(rows, is_anchor, positives=5, negatives=10, lowest=30, highest=90):
    """Mine by sorting all rows for every anchor."""
    rows = [row for row in rows if None not in row]
    answer = set()
    for anchor_id, label, vector in rows:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in rows if i != anchor_id)
        for score, positive_id, _ in [row for row in scored if row[2] == label][:positives]:
            inside = [row for row in scored if row[2] != label and -lowest * score <= -100 * row[0] <= -highest * score]
            answer |= {(anchor_id, positive_id, rank, i, -score, -s) for rank, (s, i, _) in
                       enumerate(inside[:negatives], 1)}
    return answer


COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_hard_negative_query_equals_sorting_all_rows(spark, tables, request):
    tables = request.getfixturevalue(tables)
    rows = []
    for vec_id, vector, label in read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label").collect():
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        rows.append((vec_id, (label + 1) % 10 if vec_id % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    found = queries.mine_hard_negatives(spark, tables)
    assert found.columns[:6] == COLUMNS
    got = [tuple(row) for row in found.select(COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 100 == 0)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_hard_negatives_with_ties_nulls_and_blocks(spark, monkeypatch, scale):
    # Made-up vectors: a third of the rows are one vector; some rows lack a field or have fewer components.
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), [3 * scale, scale] if i % 3 == 0 else (rng.integers(-4, 5, 2) * scale).tolist())
            for i in range(150)]
    rows += [(200, None, [1, 1]), (201, 1, None), (None, 1, [1, 1]), (202, 1, [5 * scale]), (203, 2, [])]
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "TILE_SCORES", 64)
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("clash"))
    found = hard_negatives.mine_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert {tuple(row) for row in found.select(COLUMNS).collect()} == plain_negatives(
        rows, lambda i: i % 10 == 0, positives=3, negatives=4)
    assert hard_negatives.mine_negatives(vectors.limit(0), F.lit(True)).count() == 0
