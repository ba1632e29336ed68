"""Similarity join on word shingles: a size-aware split into light and heavy sets.

Light sets are joined by enumerating subsets: two small sets are similar only if
one is the other without a single shingle, so each set looks up its own subsets
of that size. Heavy sets are joined by scanning inverted lists. A list entry is
not one shingle but one part of a set: shingles are dealt into so many parts
that similar sets must agree on a whole part, which a passage shared by
unrelated documents does not bring about.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardrisk.llm import words as w
from cardrisk.llm.components import connected_components
from cardrisk.session import passing_tables, run_dir, staged

#: Ratio of the largest to the smallest set size served by one family of inverted lists.
CLASS_RATIO = 1.35
#: How often a row of an inverted list is shuffled until its set is compared.
LIST_COST = 3
#: Sets with more than this share of all rows are looked up through one row only.
COMMON_SHARE = 1e-4
#: Set ids, of 8 bytes each, that are broadcast at most.
BROADCAST_SETS = 2_000_000
#: Members of a group, about, that decide what its common text is.
VOTERS = 16
#: Members of a list, at most, that are compared pair by pair. For more, telling their differences apart shuffles less.
SHORT_LIST = 32
#: How often a set with many empty parts is dealt into parts anew.
DEALINGS = 6

WHOLE, SUBSET, PART = 0, 1, 2


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, and where each text's begin.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    found = w.split_words(texts)
    hashes = w.word_hashes(found)
    n_words = np.diff(found.first)
    n_shingles = np.where(n_words == 0, 0, np.maximum(n_words - width + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(n_shingles)])
    document = np.repeat(np.arange(len(n_words)), n_shingles)
    start = found.first[document] + np.arange(bounds[-1]) - bounds[document]
    shingles = np.zeros(bounds[-1], np.uint64)
    for offset in range(width):
        inside = start + offset < found.first[document + 1]
        word = hashes[np.minimum(start + offset, max(len(hashes) - 1, 0))]
        shingles = np.where(inside, w.mixed(shingles + word), shingles)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[begin:end].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[bounds[:-1][n_shingles > 0]] = True
    return shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def _sums(values: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
    """An order-free 64-bit hash of the values of each group, from exact sums of their halves."""
    low = np.bincount(group, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), n_groups)
    high = np.bincount(group, (values >> np.uint64(32)).astype(np.float64), n_groups)
    return w.mixed(w.mixed(low.astype(np.uint64)) + high.astype(np.uint64))


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set; equal sets have equal ids."""
    sizes = np.diff(bounds)
    return _sums(shingles, np.repeat(np.arange(len(sizes)), sizes), len(sizes)).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of about two buckets a shingle: whether the bucket holds an odd number of them.

    A shingle found in only one of two sets flips one bit, so sketches differ in
    no more bits than the sets differ in shingles.
    """
    n_bits = max(64, 1 << int(2 * len(shingles)).bit_length())
    bucket = (shingles & np.uint64(n_bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(bucket, minlength=n_bits) & 1, bitorder="little").tobytes()


def sketch_distance(left: bytes, right: bytes) -> int:
    """Bits in which two parity sketches differ, the longer one folded to the length of the other."""
    a, b = sorted((np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def most_different(size, percent: int):
    """Most shingles found in only one of two similar sets, the smaller of which has ``size``."""
    return size * (100 - percent) // percent


def _deal(size_class: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Most shingles in which similar sets of a class differ, and the number of parts its sets are dealt into."""
    limit = np.ceil(CLASS_RATIO ** (size_class + 1)).astype(np.int64)
    different = 2 * limit * (100 - percent) // (100 + percent)
    return different, different + (different + 4) // 5 + 2


def _classes(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's own size class and the last one that a similar, larger set can be in."""
    return tuple(np.floor(np.log(np.maximum(x, 1)) / np.log(CLASS_RATIO) + 1e-9).astype(np.int64)
                 for x in (sizes, sizes * 100 / percent))


def light_below(sizes: np.ndarray, counts: np.ndarray, percent: int) -> int:
    """The set size from which inverted lists cost less than enumerating subsets, for ``counts`` sets of each size.

    The cost is the number of rows shuffled: one for each subset, and
    ``LIST_COST`` for each part of a set in each class it is listed in. Sets just
    below the boundary pay both, as they can be similar to larger ones. Only sets
    that may lack one shingle at most are enumerated. Where similar sets are equal,
    no set needs a list.
    """
    own, reach = _classes(sizes, percent)
    listed = LIST_COST * sum(np.where(own + step <= reach, np.minimum(_deal(own + step, percent)[1], sizes), 0)
                             for step in range(int((reach - own).max(initial=0)) + 1))
    possible = [b for b in range(1, 200) if most_different(b - 1, percent) <= 1 and most_different(b, percent) > 0]
    if not possible:
        return int(sizes.max(initial=0)) + 1
    costs = [(counts * ((sizes + 1) * ((sizes < b) & (most_different(sizes, percent) > 0))
                        + listed * (sizes * 100 >= b * percent))).sum() for b in possible]
    return possible[int(np.argmin(costs))]


def _subset_keys(shingles: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> Iterator[tuple]:
    """For light sets: the key of the whole set and of each subset with one shingle less."""
    for row in chosen.tolist():
        values = shingles[bounds[row]:bounds[row + 1]]
        total = values.sum(dtype=np.uint64)
        keys = w.mixed(np.append(total - values, total))
        kinds = np.full(len(keys), SUBSET, np.int8)
        kinds[-1] = WHOLE
        yield keys, np.full(len(keys), row), kinds


def _part_keys(shingles: np.ndarray, bounds: np.ndarray, chosen: np.ndarray, size_class: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For heavy sets: a key for each part of the set, dealt as ``size_class`` has it.

    Sets of one class that are similar differ in at most ``different`` shingles,
    so they agree on all other parts. One of these has shingles, unless both sets
    have at least that many empty parts. Such sets are few, and are dealt again in
    another way. Those that stay so every time get a key they all share.
    """
    different, n_parts = _deal(size_class, percent)
    found = []
    for dealing in range(DEALINGS):
        first_part = np.concatenate([[0], np.cumsum(n_parts)])
        sizes = np.diff(bounds)[chosen]
        owner = np.repeat(np.arange(len(chosen)), sizes)
        at = bounds[chosen][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        values = w.mixed(shingles[at] + np.uint64(dealing))
        part = first_part[owner] + (values % n_parts[owner].astype(np.uint64)).astype(np.int64)
        filled = np.bincount(part, minlength=first_part[-1]) > 0
        of = np.repeat(np.arange(len(chosen)), n_parts)
        keys = w.mixed(_sums(values, part, first_part[-1]) + size_class[of].astype(np.uint64))
        found.append((keys[filled], chosen[of[filled]]))
        sparse = np.bincount(of[~filled], minlength=len(chosen)) >= n_parts - different
        chosen, size_class, different, n_parts = (x[sparse] for x in (chosen, size_class, different, n_parts))
    found.append((w.mixed(size_class.astype(np.uint64)), chosen))
    keys, owners = (np.concatenate(x) for x in zip(*found))
    return keys, owners


def candidate_keys(texts: pa.Array, width: int, percent: int, boundary: int, left_out=None) -> pa.RecordBatch:
    """Keys under which the sets of a slice of documents can meet similar sets; equal sets count once.

    Sets smaller than ``boundary`` are enumerated. ``left_out`` tells from the set
    ids which rows to pass over.
    """
    shingles, bounds = shingle_sets(texts, width)
    ids = set_ids(shingles, bounds)
    of = np.flatnonzero(~left_out(ids)) if left_out else np.arange(len(ids))
    rows = of[np.unique(ids[of], return_index=True)[1]]
    sizes = np.diff(bounds)[rows]
    # The smallest sets are similar to equal sets only.
    light = rows[(sizes < boundary) & (most_different(sizes, percent) > 0)]
    found = list(_subset_keys(shingles, bounds, light))
    heavy = rows[sizes * 100 >= boundary * percent]
    # A similar, larger set may be in a later class; each set is listed in all it can reach.
    own, reach = _classes(np.diff(bounds)[heavy], percent)
    for further in range(int((reach - own).max(initial=0)) + 1):
        reached = own + further <= reach
        chosen, size_class = heavy[reached], own[reached] + further
        keys, owners = _part_keys(shingles, bounds, chosen, size_class, percent)
        found.append((keys, owners, np.full(len(keys), PART, np.int8)))
    keys, owners, kinds = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[owners]), pa.array(kinds)],
                                      names=["key", "set_id", "kind"])


def shingle_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size of its shingle set, the set's id and its parity sketch."""
    @arrow_udf("n_shingles long, set_id long, sketch binary")
    def identify(texts: pa.Array) -> pa.Array:
        parts, sketches = [], []
        for _, part in w.slices(texts):
            shingles, bounds = shingle_sets(part, width)
            parts.append(np.stack([np.diff(bounds), set_ids(shingles, bounds)]))
            sketches += [parity_sketch(shingles[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
        sizes, ids = np.concatenate(parts, axis=1) if parts else np.zeros((2, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids), pa.array(sketches, pa.binary())],
                                          names=["n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", identify("text").alias("s")).select("doc_id", "s.*")


def _with_texts(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``pairs`` of set ids (``u``, ``v``) with one text of each set, ``text_u`` and ``text_v``."""
    @arrow_udf("long")
    def identify(texts: pa.Array) -> pa.Array:
        parts = [set_ids(*shingle_sets(part, width)) for _, part in w.slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    needed = staged(pairs.select(F.col("u").alias("set_id")).unionByName(pairs.select(F.col("v").alias("set_id")))
                    .distinct(), run_dir(docs.sparkSession, "needed-sets"))
    # Up to this number, the texts that are not needed stay where they are instead of being shuffled.
    if needed.count() <= BROADCAST_SETS:
        needed = F.broadcast(needed)
    # Not written first: both joins below use the exchange by set that this grouping makes.
    texts = (docs.select("text", identify("text").alias("set_id")).join(needed, "set_id", "left_semi")
             .groupBy("set_id").agg(F.min("text").alias("text")))
    left = texts.select(F.col("set_id").alias("u"), F.col("text").alias("text_u"))
    right = texts.select(F.col("set_id").alias("v"), F.col("text").alias("text_v"))
    return pairs.join(left, "u").join(right, "v")


def _set_pairs(left: pa.Array, right: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle sets of each pair of texts."""
    for start, part in w.slices(left):
        a, a_bounds = shingle_sets(part, width)
        b, b_bounds = shingle_sets(right.slice(start, len(part)), width)
        for i in range(len(part)):
            yield a[a_bounds[i]:a_bounds[i + 1]], b[b_bounds[i]:b_bounds[i + 1]]


def _plausible(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (``u``, ``v``) of set ids whose sketches do not rule out that the sets are similar."""
    @arrow_udf("long")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([sketch_distance(x.as_py(), y.as_py()) for x, y in zip(left, right)], pa.int64())

    sets = members.groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    left, right = (sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"),
                               F.col("sketch").alias(f"sketch_{side}")) for side in "uv")
    return (pairs.join(left, "u").join(right, "v")
            .where(distance("sketch_u", "sketch_v") * (100 + percent)
                   <= (F.col("size_u") + F.col("size_v")) * (100 - percent)).select("u", "v"))


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``u``, ``v``) of set ids whose sets are similar, by comparing the sets themselves."""
    @arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        answers = []
        for x, y in _set_pairs(left, right, width):
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            answers.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(answers, pa.bool_())

    return _with_texts(pairs, docs, width).where(similar("text_u", "text_v")).select("u", "v")


def _open_lists(entries: DataFrame, central: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists with something left to compare once every member was compared with the list's centre.

    These have members in several components, and more than two members. Returns
    their ``entries`` with ``component``, ``members`` (of the list) and ``centre``.
    """
    placed = (entries.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
              .select("key", "set_id", F.coalesce("component", "set_id").alias("component")))
    unsettled = (placed.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("a"),
                                           F.max("component").alias("b"))
                 .where("members > 2 and a != b").select("key", "members"))
    return placed.join(unsettled, "key").join(central.withColumnRenamed("v", "centre"), "key")


def _gathered(lists: DataFrame) -> DataFrame:
    """For every member ``u`` of long lists the groups ``v`` in which it meets all others of its lists.

    Near copies share a list for each change that many of them have, and each of
    these lists has a centre of its own. But nearly all of their members are in the
    list of the whole group's centre, too. So a list goes to the centre whose group
    is the largest one of most of its members. That way a member is described about
    once, however many lists it is in.
    """
    placed = lists.select("set_id", "centre").distinct()
    largest = (placed.join(placed.groupBy("centre").count(), "centre").groupBy("set_id")
               .agg(F.max(F.struct("count", "centre"))["centre"].alias("largest")))
    groups = (lists.select("key", "set_id").join(largest, "set_id").groupBy("key", "largest").count()
              .groupBy("key").agg(F.max(F.struct("count", "largest"))["largest"].alias("v")))
    return lists.select("key", F.col("set_id").alias("u")).join(groups, "key").select("u", "v").distinct()


def _short_list_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of members of a short list that are in different components and were not compared yet."""
    members = lists.where((F.col("members") <= SHORT_LIST) & (F.col("set_id") != F.col("centre")))
    others = members.select("key", F.col("set_id").alias("v"), F.col("component").alias("other"))
    return (members.select("key", F.col("set_id").alias("u"), "component").join(others, "key")
            .where("u > v and component != other").select("u", "v").distinct())


def _remaining(stars: DataFrame, groups: DataFrame, docs: DataFrame, width: int,
               percent: int) -> tuple[DataFrame, DataFrame]:
    """What is left to compare among the members ``u`` of each group, which is named by its centre ``v``.

    Comparing all members of a group with each other would take the square of
    its size. Instead each member is described by its difference r from what most
    of the group have in common. Two members whose differences share no shingle
    are r(x) + r(y) apart, so they are similar only if a(x) + a(y) <= 0, where
    a = (100 + percent) * r - (100 - percent) * size. Then both are similar to
    the member with the least a, too. It is enough to compare all with that one,
    and those with each other whose differences share enough shingles.

    How many are enough follows from r. Similar sets are at most d apart, so of
    two differences, put in one order, the shorter has a shared shingle among its
    first d / 2 + 1 and the longer has it among its first d + 1. Shingles that the
    common text lacks come first in that order, because few members share them.

    Returns the pairs with that member, and the lists of those that have one of
    these shingles (``key``, ``set_id``, ``component``, ``apart`` for r, ``half``
    for d / 2, and ``at``, the shingle's place in the difference).
    """
    spark = docs.sparkSession
    component = groups.withColumnRenamed("component", "_component")
    placed = (stars.join(component.withColumnRenamed("node", "u"), "u", "left")
              .withColumn("component", F.coalesce("_component", "u")).drop("_component"))
    open_groups = (placed.groupBy("v").agg(F.count("*").alias("members"), F.min("component").alias("a"),
                                           F.max("component").alias("b"))
                   .where("a != b").select("v", "members"))
    texts = staged(_with_texts(staged(placed.join(open_groups, "v"), run_dir(spark, "open-groups")), docs, width),
                   run_dir(spark, "open-texts"))

    @arrow_udf("array<long>")
    def difference(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([np.setxor1d(x, y, assume_unique=True).view(np.int64)
                         for x, y in _set_pairs(left, right, width)], pa.list_(pa.int64()))

    @arrow_udf("a long, apart long, half long, first array<long>")
    def from_common(left: pa.Array, right: pa.Array, own: pa.Array) -> pa.Array:
        rows = []
        for (x, y), flipped in zip(_set_pairs(left, right, width), own):
            flipped = np.sort(np.array(flipped.as_py() or [], np.int64).view(np.uint64))
            apart = np.setxor1d(np.setxor1d(x, y, assume_unique=True), flipped, assume_unique=True)
            added = np.isin(apart, x, assume_unique=True)
            limit = most_different(len(x), percent)
            rows.append(((100 + percent) * len(apart) - (100 - percent) * len(x), len(apart), limit // 2,
                         np.concatenate([apart[added], apart[~added]])[:limit + 1].view(np.int64)))
        scores, lengths, halves, firsts = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (scores, lengths, halves)), pa.array(firsts, pa.list_(pa.int64()))],
            names=["a", "apart", "half", "first"])

    # What most members lack or have unlike the centre is the centre's own peculiarity. About ``VOTERS`` members of
    # each group settle it: any common text gives the same links, a typical one with the fewest comparisons.
    voters = texts.where(F.pmod(F.xxhash64("u", "v"), F.ceil(F.col("members") / VOTERS)) == 0)
    n_voters = voters.groupBy("v").agg(F.count("*").alias("voters"))
    own = (voters.select("v", F.explode(difference("text_u", "text_v")).alias("shingle"))
           .groupBy("v", "shingle").count().join(n_voters, "v").where("count * 2 > voters")
           .groupBy("v").agg(F.collect_list("shingle").alias("own")))
    described = staged(texts.join(own, "v", "left").select("u", "v", "component", from_common(
        "text_u", "text_v", "own").alias("d")).select("u", "v", "component", "d.*"), run_dir(spark, "differences"))
    nearest = described.groupBy("v").agg(F.min(F.struct("a", "u", "component")).alias("w"))
    with_nearest = described.join(nearest, "v").where("component != w.component").select("u", F.col("w.u").alias("v"))
    shared = described.select(F.col("u").alias("set_id"), "component", "v", "apart", "half",
                              F.posexplode("first").alias("at", "shingle"))
    return with_nearest, _split_lists(shared.select(F.xxhash64("v", "shingle").alias("key"), "set_id", "component",
                                                    "apart", "half", "at"))


def _split_lists(entries: DataFrame) -> DataFrame:
    """The lists whose members are in more than one component."""
    split = (entries.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a != b").select("key"))
    return entries.join(split, "key", "left_semi")


def _list_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of a list's members in different components whose differences can share enough shingles.

    If this is the first shingle they share, they share no more than either has from there on.
    """
    longer = entries.select("key", F.col("set_id").alias("v"), F.col("component").alias("other"),
                            F.col("apart").alias("longer"), F.col("at").alias("other_at"))
    return (entries.where("at <= half").withColumnRenamed("set_id", "u").join(longer, "key")
            .where("(apart < longer or apart = longer and u < v) and component != other")
            .where("2 * least(apart - at, longer - other_at) >= apart + longer - 2 * half - 1")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _similar_sets(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every shingle set that is similar to another one."""
    spark = docs.sparkSession
    sets = staged(members.groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.count("*").alias("rows"),
                                                F.min(F.col("doc_id").cast("long")).alias("first_id")), run_dir(spark, "sets"))
    by_size = sets.where("size > 0").groupBy("size").count().toArrow()
    boundary = light_below(by_size.column("size").to_numpy(), by_size.column("count").to_numpy(), percent)
    # A text copied everywhere would enter its lists once for every slice. One row stands for all its copies.
    n_rows = sets.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    common = sets.where(F.col("first_id").isNotNull() & (F.col("rows") > max(COMMON_SHARE * n_rows, 10))).toArrow()
    order = np.argsort(common.column("set_id").to_numpy())
    common_ids, first_ids = (common.column(name).to_numpy()[order] for name in ("set_id", "first_id"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(0).to_numpy()
            for start, part in w.slices(batch.column("text")):
                def is_copy(ids: np.ndarray) -> np.ndarray:
                    if not len(common_ids):
                        return np.zeros(len(ids), bool)
                    at = np.minimum(np.searchsorted(common_ids, ids), len(common_ids) - 1)
                    return (common_ids[at] == ids) & (first_ids[at] != doc_ids[start:start + len(ids)])
                yield candidate_keys(part, width, percent, boundary, is_copy)

    in_list = Window.partitionBy("key").orderBy("kind", "set_id")
    whole_list = in_list.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lists = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(keys, "key long, set_id long, kind byte")
             .withColumn("hub", F.first("set_id").over(whole_list))
             .withColumn("hub_kind", F.first("kind").over(whole_list))
             .where("set_id != hub and hub_kind != 1"))
    lists = staged(lists.select("key", "set_id", "hub", "kind"), run_dir(spark, "shared-lists"))
    entries = lists.where(F.col("kind") == PART)
    entries = staged(entries.select("key", "set_id").unionByName(
        entries.select("key", F.col("hub").alias("set_id"))).distinct(), run_dir(spark, "list-entries"))
    pairs = lists.where(F.col("kind") != PART).select(F.col("set_id").alias("u"), F.col("hub").alias("v"))
    # Of near copies, the one that shares most lists is nearest to all others.
    central = staged(entries.join(entries.groupBy("set_id").count(), "set_id").groupBy("key")
                     .agg(F.max(F.struct("count", "set_id"))["set_id"].alias("v")), run_dir(spark, "centres"))
    stars = staged(entries.join(central, "key").select(F.col("set_id").alias("u"), "v").where("u != v").distinct(),
                   run_dir(spark, "stars"))
    first = staged(_plausible(stars.unionByName(pairs).distinct(), members, percent), run_dir(spark, "pairs"))
    links = staged(_verified(first, docs, width, percent), run_dir(spark, "links"))
    groups = staged(connected_components(links), run_dir(spark, "groups"))
    lists = staged(_open_lists(entries, central, groups), run_dir(spark, "open-lists"))
    stars = staged(_gathered(lists.where(F.col("members") > SHORT_LIST)), run_dir(spark, "stars"))
    pairs = _short_list_pairs(lists)
    if not stars.isEmpty():
        nearest, left = _remaining(stars, groups, docs, width, percent)
        pairs = pairs.unionByName(nearest).unionByName(_list_pairs(left)).distinct()
    last = staged(_plausible(pairs, members, percent), run_dir(spark, "pairs"))
    if not last.isEmpty():
        links = links.unionByName(_verified(last, docs, width, percent))
        groups = staged(connected_components(links), run_dir(spark, "groups"))
    return groups


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their shingle sets.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links, its own included.

    Equal sets are one node. In every list the members are first compared with
    the most central of them. Where that leaves several components, the members
    that could still be similar are compared: all pairs of a short list, and in a
    long one those whose differences from the common text overlap. This misses no link between
    components, and leaves out most pairs of a large group of near copies.

    Null and empty texts have no shingles and link with nothing. Rows that share
    an id are linked by it in the result only if their sets are similar. A null
    id never names a component that has another id. Ids are compared as numbers.
    """
    spark = docs.sparkSession
    with w.small_batches(spark):
        members = staged(shingle_set_ids(docs, width), run_dir(spark, "shingle-sets"))
        folder = run_dir(spark, "similar-sets")
        with passing_tables(spark):
            groups = staged(_similar_sets(docs, members, width, percent), folder)
    linked = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    names = linked.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return (linked.join(names, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
