from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.operators import sampling


@settings(max_examples=12, deadline=None)
@given(sizes=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=4),
       buckets=st.sampled_from([1, 2, 5, 64]), seed=st.integers(min_value=0, max_value=10_000),
       test_size=st.sampled_from([0.1, 0.2, 0.5]))
def test_every_class_gets_its_exact_quota(spark, sizes, buckets, seed, test_size):
    rows, start = [], 0
    for label, n in enumerate(sizes):
        rows += [(start + i, label) for i in range(n)]
        start += n
    if not rows:
        return
    df = spark.createDataFrame(rows, "row_id long, is_fraud int")
    out = sampling.stratified_split(df, test_size=test_size, seed=seed, buckets=buckets).collect()
    assert sorted(r.row_id for r in out) == [r[0] for r in rows]
    for label, n in enumerate(sizes):
        tests = sum(1 for r in out if r.is_fraud == label and r.split == "test")
        assert tests == int(n * test_size + 0.5)
