"""Exact, line and similarity deduplication, and decontamination, against brute force on small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import jaccard_join
from cardrisk.llm.components import connected_components
from cardrisk.llm.decontamination import build_index, contamination, find_phrases
from cardrisk.llm.exact_dedup import exact_duplicates
from cardrisk.llm.jaccard_join import (_gathered, _open_lists, _short_list_pairs, candidate_keys, light_below,
                                        most_different, parity_sketch, similar_documents, sketch_distance)
from cardrisk.llm.line_dedup import drop_lines, keep_bitmaps


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def key(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def random_docs(seed, n=120):
    """Made-up texts: fresh ones, exact copies, and copies with a few words changed or added."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        if texts and rng.random() < 0.5:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = [rng.choice("abcdefgh") * 2]
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(rng.choice("ABCdefghijklmnop") + rng.choice("xyzéÉ")
                                  for _ in range(rng.choice([1, 2, 8, 12, 14, 19, 21, 30, 60, 200]))))
    return [(i, text, "en", "s") for i, text in enumerate(texts)]


def near_copies(seed, n=150, most_edits=5):
    """Made-up variants of one text that share some of their edits, many of them just too different to link."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(100)]
    edits = [(rng.randrange(100), rng.choice(["new", "other", ""])) for _ in range(25)]
    rows = []
    for i in range(n):
        changed = list(words)
        for at, word in rng.sample(edits, rng.randint(2, most_edits)):
            changed[at] = word
        rows.append((i, " ".join(changed), "en", "s"))
    return rows


def prefixes():
    """Made-up texts in pairs, each one the beginning of the other and 71 to 75% as long."""
    rows = []
    for i in range(40):
        words = [f"t{i}w{j}" for j in range(100 + 5 * i)]
        rows += [(2 * i, " ".join(words), "en", "s"),
                 (2 * i + 1, " ".join(words[:len(words) * (71 + i % 5) // 100 + 1]), "en", "s")]
    return rows


def with_copies(rows):
    """The rows in another order, a few of them with many copies, as texts found all over a corpus."""
    copied = [text for _, text, *_ in rows[:4] for _ in range(25)]
    texts = [text for _, text, *_ in rows] + copied
    random.Random(9).shuffle(texts)
    return [(i, text, "en", "s") for i, text in enumerate(texts)]


def test_the_boundary_follows_the_cost():
    few, many = np.array([12, 300]), np.array([1, 1000])
    for percent in (80, 90):
        # Where almost all sets are just above a boundary, a lower one would only make them pay twice.
        found = [light_below(sizes, many, percent) for sizes in (few, few[::-1])]
        assert all(most_different(b - 1, percent) <= 1 < b for b in found)
    assert light_below(np.array([17]), np.array([5]), 90) != light_below(np.array([9]), np.array([5]), 90)
    assert light_below(np.array([17]), np.array([5]), 100) == 18


def test_exact_duplicates_keep_collisions_apart(make_docs):
    docs = make_docs([(1, "aa", "", ""), (2, "bb", "", ""), (3, "aa", "", ""), (4, None, "", ""), (5, "", "", "")])
    for content_hash in (None, F.length):
        options = {"content_hash": content_hash} if content_hash else {}
        found = {r["doc_id"]: r for r in exact_duplicates(docs, "largest", **options).collect()}
        assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {
            1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (5, 2, False), 5: (5, 2, True)}
        assert found[2]["text_sha256"] == hashlib.sha256(b"bb").hexdigest()


@pytest.mark.parametrize("keep_first", [True, False])
def test_lines_against_brute_force(make_docs, keep_first):
    rng = random.Random(4)
    lines = ["Same line", " same LINE\t", "other", "", "É", "é", "rare %d"]
    rows = [(i, "\n".join((line % i if "%" in line else line) for line in rng.choices(lines, k=rng.randint(0, 90))),
             "", "") for i in range(30)]
    documents = defaultdict(set)
    for i, text, *_ in rows:
        for line in text.split("\n"):
            documents[key(line)].add(i)
    seen, expected = set(), {}
    for i, text, *_ in rows:
        kept = []
        for line in text.split("\n"):
            k = key(line)
            if not k or len(documents[k]) < 5 or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        expected[i] = ("\n".join(kept), len(text.split("\n")), len(text.split("\n")) - len(kept))
    docs = make_docs(rows)
    found = drop_lines(docs, keep_bitmaps(docs, 5, keep_first)).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == expected


def test_similarity_against_brute_force(make_docs):
    for rows, width, percent in ((random_docs(1), 3, 90), (random_docs(2), 2, 80), (near_copies(3), 3, 90),
                                 (near_copies(4, most_edits=8), 5, 80), (random_docs(5), 2, 60),
                                 (prefixes(), 1, 70), (with_copies(near_copies(6)), 3, 90),
                                 (with_copies(random_docs(7)), 1, 100)):
        sets = []
        for _, text, *_ in rows:
            words = lower(text).split()
            sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
        group = list(range(len(rows)))
        for i in range(len(rows)):
            for j in range(i):
                common = len(sets[i] & sets[j])
                if common and 100 * common >= percent * len(sets[i] | sets[j]):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
        found = similar_documents(make_docs(rows), width, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            i: (len(sets[i]), group[i]) for i in range(len(rows))}


@pytest.mark.parametrize("percent, boundary", [(80, 8), (90, 18)])
def test_unrelated_texts_share_no_list(percent, boundary):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(rng.choice([15, 40, 120, 400]))) for _ in range(600)]
    lists = Counter(candidate_keys(pa.array(texts), 5, percent, boundary)["key"].to_pylist())
    assert max(lists.values()) <= 3


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 40, 300, 3000):
        x = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for kept in (0, size // 2, len(x)):
            y = np.union1d(x[:kept], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64))
            assert sketch_distance(parity_sketch(x), parity_sketch(y)) <= len(np.setxor1d(x, y))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    links = links.unionByName(spark.sql("select 100L u, 105L v"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 105: 100}


def test_passages_against_brute_force(spark, make_docs):
    rng = random.Random(8)
    draw = lambda n: " ".join(rng.choice(["a", "b", "C", "ü", "7"]) for _ in range(n))
    items = [(i, draw(rng.choice([0, 1, 3, 4, 6]))) for i in range(12)] + [(12, None)]
    rows = [(i, draw(rng.choice([0, 2, 5, 30])) + "!", "", "") for i in range(40)]
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    expected = {}
    for i, text, *_ in rows:
        words, hit, matched = split(text), set(), set()
        for item, phrase in items:
            other = split(phrase)
            for at in range(max(len(other) - 3, 1) if other else 0):
                window = other[at:at + 4]
                for begin in range(len(words) - len(window) + 1):
                    if words[begin:begin + len(window)] == window:
                        hit |= set(range(begin, begin + len(window)))
                        matched.add(str(item))
        expected[i] = (len(words), len(hit), sorted(matched))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(make_docs(rows), benchmark, window=4).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == expected


def test_proximity_matches(spark, make_docs):
    index = build_index(make_docs([(1, "red big old house", "", ""), (2, "red house", "", ""),
                                   (3, "house of the wide and open red", "", "")]))
    item = spark.createDataFrame([(1, "red house")], "item_id long, text string")
    assert find_phrases(index, item).count() == 1
    assert find_phrases(index, item, slop=2).count() == 2


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "one two three four"), (2, None)], "item_id long, text string")
    jobs = [lambda d: exact_duplicates(d), lambda d: drop_lines(d, keep_bitmaps(d, 2)),
            lambda d: similar_documents(d, 3, 90), lambda d: contamination(d, benchmark, 3),
            lambda d: contamination(d, benchmark.limit(0), 3)]
    ids = Counter(r["doc_id"] for r in odd_docs.collect())
    for job in jobs:
        assert Counter(r["doc_id"] for r in job(odd_docs).collect()) == ids
        assert job(no_docs).count() == 0


def test_index_keeps_few_segments_in_memory(spark, make_docs):
    """Segments are large rows: Parquet must not gather all of a task's before it writes any."""
    text = " ".join(f"word{i}" for i in range(100_000))
    index = build_index(make_docs([(i, text, "en", "a") for i in range(20)]).coalesce(1))
    files = [pq.ParquetFile(unquote(urlparse(name).path)) for name in index.inputFiles()]
    groups = [file.metadata.row_group(i).num_rows for file in files for i in range(file.metadata.num_row_groups)]
    assert sum(groups) >= 20 and max(groups) <= 8


def test_settled_lists_are_not_compared_again(spark):
    """Two members, or one component, leave nothing to compare after the centre was; others leave their cross pairs."""
    entries = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (2, 21), (2, 22), (3, 30), (3, 31), (3, 32), (3, 33)],
                                    "key long, set_id long")
    central = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "key long, v long")
    groups = spark.createDataFrame([(20, 20), (21, 20), (22, 20), (31, 31), (32, 31)], "node long, component long")
    lists = _open_lists(entries, central, groups)
    assert {row.key for row in lists.collect()} == {3}
    assert {tuple(row) for row in _short_list_pairs(lists).collect()} == {(33, 31), (33, 32)}


def test_members_of_many_lists_are_described_once(spark):
    """Changes that several near copies share make further lists, but no further groups."""
    lists = {0: range(1, 41), **{change: [*range(change, 41, 4), 100 + change] for change in range(1, 5)}}
    rows = [(key, member, max(members)) for key, members in lists.items() for member in members]
    found = _gathered(spark.createDataFrame(rows, "key long, set_id long, centre long")).collect()
    assert sorted(tuple(row) for row in found) == [(member, 40) for member in [*range(1, 41), *range(101, 105)]]


def test_long_and_short_lists_give_the_same_groups(make_docs, monkeypatch):
    """Made-up near copies of a few texts, compared pair by pair or by their differences."""
    rows = []
    for i in range(60):
        words = [f"t{i % 4}w{j}" for j in range(80)]
        for change in range(i // 4 % 7):
            words[(7 * i + 11 * change) % 80] = f"new{i}x{change}"
        rows.append((i, " ".join(words), "en", "a"))
    docs, found = make_docs(rows), []
    for longest in (32, 0):
        monkeypatch.setattr(jaccard_join, "SHORT_LIST", longest)
        found.append(sorted(tuple(row) for row in similar_documents(docs, width=2, percent=80).collect()))
    assert found[0] == found[1] and len({row[2] for row in found[0]}) >= 4
