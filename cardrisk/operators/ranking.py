"""Running totals and exact ranks without a single-partition window.

A global ``ORDER BY`` window moves every row into one task. Instead rows are
cut into ordered buckets by a monotone bucket expression; each bucket is
ranked in its own window partition, and the totals of all earlier buckets --
a table of at most ``buckets`` rows, so its size is bounded by construction
-- are broadcast back as offsets.

When the ordering key is a uniform hash the bucket is computed from the hash
itself. For other keys (scores) the bucket edges are approximate quantiles,
so every bucket holds about the same number of rows however the values
cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096

_BUCKET = "_bucket"


def hash_bucket(h: Column, buckets: int) -> Column:
    """Bucket of a signed 64-bit hash, non-decreasing in the hash value."""
    unit = (h.cast("double") / F.lit(2.0 ** 64)) + F.lit(0.5)
    return F.least(F.floor(unit * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def quantile_bucketed(df: DataFrame, column: str, buckets: int = DEFAULT_BUCKETS,
                      relative_error: float = 1e-4) -> DataFrame:
    """Add ``_bucket``, ordered like ``column``, with edges at approximate quantiles."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.approxQuantile(column, probs, relative_error) if buckets > 1 else []
    splits = sorted({float(e) for e in edges if e == e})
    splits = [float("-inf"), *splits, float("inf")]
    if len(splits) < 3:
        return df.withColumn(_BUCKET, F.lit(0))
    return (Bucketizer(splits=splits, inputCol=column, outputCol=_BUCKET, handleInvalid="keep")
            .transform(df).withColumn(_BUCKET, F.col(_BUCKET).cast("int")))


#: Rows one window partition is sized for when buckets come from quantiles.
ROWS_PER_BUCKET = 200_000


def running_totals(df: DataFrame, order: Sequence[str], values: Sequence[str],
                   bucket: Column | None = None, groups: Sequence[str] = (),
                   descending: bool = False, buckets: int = DEFAULT_BUCKETS,
                   suffix: str = "_running", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Inclusive running sums of ``values`` in the order of ``order``, per ``groups``.

    ``order`` must identify rows uniquely within a group. ``bucket`` must be
    non-decreasing in ``order``; when omitted, quantile buckets of the first
    ordering column are used, as many as the row count needs at about
    ``rows_per_bucket`` rows each (at most ``buckets``), so ``df`` should be
    a materialised table. Adds ``<value><suffix>`` for every value column.
    """
    if bucket is not None:
        keyed = df.withColumn(_BUCKET, bucket)
    else:
        needed = max(1, min(buckets, -(-df.count() // rows_per_bucket)))
        keyed = quantile_bucketed(df, order[0], needed)
    keys = [*groups, _BUCKET]
    totals = keyed.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    before = (Window.partitionBy(*groups).orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}")
                                     for v in values])
    row_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    within = (Window.partitionBy(*keys).orderBy(*row_order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = keyed.join(F.broadcast(offsets), keys)
    out = joined.select(*df.columns, *[(F.sum(v).over(within) + F.col(f"_off_{v}")).alias(f"{v}{suffix}")
                                       for v in values])
    return out


def earlier_totals(df: DataFrame, at: str, slot: int, sums: Sequence[str] = (), maxima: Sequence[str] = (),
                   groups: Sequence[str] = ()) -> DataFrame:
    """Sums and maxima over all rows of a group whose ``at`` is strictly smaller, as ``<column>_before``.

    ``at`` is a whole number. Rows are windowed in slots of that width, so a
    group that holds a large share of the rows spreads over as many tasks as it
    has slots; what came before a slot is taken from a table of slot totals. A sum
    over no rows is 0, a maximum null. Groups must not be null. ``df`` is read
    twice, so it should be a written table.
    """
    combined = [(name, F.sum) for name in sums] + [(name, F.max) for name in maxima]
    keyed = df.withColumn(_BUCKET, F.floor(F.col(at) / slot))
    keys = [*groups, _BUCKET]
    totals = keyed.groupBy(*keys).agg(*[total(name).alias(name) for name, total in combined])
    slots_before = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[total(name).over(slots_before).alias(f"_off_{name}") for name, total in combined])
    in_slot = Window.partitionBy(*keys).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    running = keyed.select("*", *[total(name).over(in_slot).alias(f"_in_{name}") for name, total in combined])
    parts = {name: (F.col(f"_off_{name}"), F.col(f"_in_{name}")) for name, _ in combined}
    return running.join(offsets, keys).select(
        *df.columns, *[sum(F.coalesce(part, F.lit(0)) for part in parts[name]).alias(f"{name}_before") for name in sums],
        *[F.greatest(*parts[name]).alias(f"{name}_before") for name in maxima])


def hashed_order(key: Column | Sequence[Column], seed: int) -> Column:
    """A seeded 64-bit pseudo-random sort key derived only from the key column(s)."""
    keys = [key] if isinstance(key, Column) else list(key)
    return F.xxhash64(F.lit(seed), *keys)


def unit_uniform(key: Column, seed: int) -> Column:
    """A seeded uniform draw in [0, 1) derived only from ``key``."""
    return F.shiftrightunsigned(hashed_order(key, seed), 11).cast("double") / F.lit(float(2 ** 53))
