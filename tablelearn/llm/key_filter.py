"""Summaries of key sets with a fixed size, to leave out rows before a join shuffles them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.text_udfs import let_workers_import

#: Bits of a summary, as a power of two: 8 MB, whatever the number of keys.
BITS = 26


def summary(keys: DataFrame) -> np.ndarray:
    """One bit per leading bits of the 64-bit hashes in column ``key``.

    Spark sets the bits; the driver receives one number for each word of 64 bits at most.
    """
    high = F.shiftrightunsigned("key", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) % 64 as int))")
    words = keys.groupBy(F.shiftright(high, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def may_hold(summed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those summed up; never false for one that is."""
    slots = keys.view(np.uint64) >> np.uint64(64 - BITS)
    return (summed[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def may_match(keys: DataFrame, key: Column) -> Column:
    """A condition that is true for every row whose ``key`` is in ``keys``, and for few others."""
    shared = keys.sparkSession.sparkContext.broadcast(summary(keys))

    def check(column: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, column.to_numpy(np.int64)))

    let_workers_import()
    return F.pandas_udf(check, "boolean")(key)


def split_rows(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` is in column ``key`` of ``keys``, and all others.

    Rows that the summary rules out skip the join, so long texts aren't moved to drop a few
    of them.  A null key is in no set.
    """
    tagged = rows.select(F.struct("*").alias("row"), key.alias("key"))
    maybe = may_match(keys.select(F.xxhash64("key").alias("key")), F.xxhash64("key"))
    suspects, others = tagged.where(maybe), tagged.where(~maybe)
    inside, outside = (suspects.join(keys.select("key"), "key", how) for how in ("left_semi", "left_anti"))
    return inside.select("row.*"), others.select("row.*").unionByName(outside.select("row.*"))
