"""Seeded splits, seeded orders and dense positions that do not depend on partitioning.

Randomness comes from ``xxhash64`` of key columns and a seed, so a row's side or place
is a function of its key and the seed only: the same on every run, after a lost
executor is recomputed, and under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT_BUCKETS = 1 << 30


def unit_hash(keys: Sequence[str | Column], seed: int) -> Column:
    """A value in [0, 1) that is uniform over keys and fixed by the keys and the seed."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(_UNIT_BUCKETS)) / F.lit(float(_UNIT_BUCKETS))


def keyed_split_flag(keys: Sequence[str | Column], share: float, seed: int) -> Column:
    """True for about ``share`` of the distinct keys; all rows of a key agree."""
    return unit_hash(keys, seed) < F.lit(share)


def keyed_split(
    df: DataFrame, keys: Sequence[str], share: float = 0.2, seed: int = 1, flag: str = "is_test"
) -> DataFrame:
    """Adds a boolean ``flag`` column marking about ``share`` of the keys."""
    return df.withColumn(flag, keyed_split_flag(keys, share, seed))


def seeded_positions(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = 1,
    name: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``name``: 0 to n-1 in the order of ``xxhash64(keys, seed)`` (ties by the keys).

    ``keys`` must identify rows.  A distributed ``zipWithIndex`` in which every step is a
    function of the data: each row's bucket is a monotone function of its hash, rows are
    numbered inside their bucket, and each bucket is shifted by the row counts of the
    buckets before it.  Because nothing depends on sampling or on partition numbers,
    recomputing any part (after a lost executor, say) gives the same positions.  Hash
    buckets are balanced whatever the key distribution; only one row per bucket is
    combined on a single task.
    """
    n_buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    # Maps the signed 64-bit hash monotonically onto 0 .. n_buckets-1.
    bucket = F.least(
        F.floor((h.cast("double") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(n_buckets)).cast("int"),
        F.lit(n_buckets - 1),
    )
    hashed = df.withColumn("_h", h).withColumn("_bucket", bucket)
    order = [F.col("_h")] + [F.col(k) for k in keys]
    numbered = hashed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    )
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_h", "_bucket", "_local", "_offset")
    )


def seeded_order(df: DataFrame, key: str, seed: int = 1, name: str = "position") -> DataFrame:
    """A seeded random permutation: ``name`` numbers the rows 0..n-1 by hash of key and seed."""
    return seeded_positions(df, [key], seed, name)


def first_n(df: DataFrame, order: Sequence[str | Column], n: int = 100) -> DataFrame:
    """The first n rows by a given order (a bounded top-k, not the first file partition)."""
    return df.orderBy(*order).limit(n)
