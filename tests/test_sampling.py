import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.operators import sampling


def labelled_rows(spark, sizes):
    """Rows with ids 0..n-1 and the given number of rows per label."""
    rows, start = [], 0
    for label, n in sizes.items():
        rows += [(start + i, label) for i in range(n)]
        start += n
    return spark.createDataFrame(rows, "row_id long, is_fraud int")


def brute_force_test_ids(df, test_size=0.2, seed=42):
    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    w = Window.partitionBy("is_fraud").orderBy(h, "row_id")
    n = F.count(F.lit(1)).over(Window.partitionBy("is_fraud"))
    ranked = df.select("row_id", F.row_number().over(w).alias("rn"), n.alias("n"))
    return {r.row_id for r in ranked.filter(F.col("rn") <= F.floor(F.col("n") * test_size + 0.5)).collect()}


def test_stratified_split_exact_and_stable(spark):
    df = labelled_rows(spark, {0: 950, 1: 47, 2: 2})
    for buckets in (1, 7, 4096):
        split = sampling.stratified_split(df, buckets=buckets)
        rows = split.collect()
        assert len(rows) == df.count() and len({r.row_id for r in rows}) == len(rows)
        counts = {}
        for r in rows:
            counts.setdefault(r.is_fraud, 0)
            counts[r.is_fraud] += r.split == "test"
        assert counts == {0: 190, 1: 9, 2: 0}
        assert {r.row_id for r in rows if r.split == "test"} == brute_force_test_ids(df)
    shuffled = df.repartition(5).orderBy(F.rand(3))
    again = {r.row_id: r.split for r in sampling.stratified_split(shuffled, buckets=7).collect()}
    assert again == {r.row_id: r.split for r in sampling.stratified_split(df, buckets=7).collect()}


def test_shuffle_positions_is_seeded_permutation(spark):
    df = spark.range(0, 2500).withColumnRenamed("id", "row_id")
    pos = {r.row_id: r.position for r in sampling.shuffle_positions(df, buckets=13).collect()}
    assert sorted(pos.values()) == list(range(2500))
    h = F.xxhash64(F.lit(42), F.col("row_id"))
    brute = {r.row_id: r.p for r in df.select("row_id", (F.row_number().over(Window.orderBy(h, "row_id")) - 1)
                                             .alias("p")).collect()}
    assert pos == brute
    moved = {r.row_id: r.position for r in sampling.shuffle_positions(df.repartition(7), buckets=64).collect()}
    assert moved == pos
    other = {r.row_id: r.position for r in sampling.shuffle_positions(df, seed=7).collect()}
    assert other != pos


def test_approx_split_bounds_and_determinism(spark):
    df = labelled_rows(spark, {0: 9500, 1: 500})
    split = sampling.approx_split(df)
    counts = {r.is_fraud: r.n for r in split.filter("split = 'test'").groupBy("is_fraud")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    for label, n in ((0, 9500), (1, 500)):
        assert abs(counts[label] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert sorted(split.collect()) == sorted(sampling.approx_split(df.repartition(3)).collect())


def test_class_weights(spark):
    df = labelled_rows(spark, {0: 950, 1: 50})
    w = sampling.class_weights(sampling.stratified_split(df)).collect()
    assert len(w) == 800
    assert {r.weight for r in w if r.is_fraud == 0} == {1.0}
    assert {r.weight for r in w if r.is_fraud == 1} == {760 / 40}
    none = sampling.class_weights(sampling.stratified_split(labelled_rows(spark, {0: 10}))).collect()
    assert {r.weight for r in none} == {1.0}


def test_union_classes_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id int")
    assert sorted(sampling.union_classes(a, b).collect()) == sorted([(1, "x"), (1, "x"), (2, "y")])


def test_null_label_is_a_class_with_its_own_quota(spark):
    rows = [(i, None if i < 50 else i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "row_id long, is_fraud int")
    split = sampling.stratified_split(df, buckets=7).collect()
    tests = {}
    for r in split:
        tests[r.is_fraud] = tests.get(r.is_fraud, 0) + (r.split == "test")
    assert tests == {None: 10, 0: 95, 1: 95}
