"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that models never learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def bounded(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """About ``most`` rows at most, picked by a hash of ``keys``: the same ones in every run.

    Each task filters its own rows, so nothing is sorted or moved.
    """
    total = rows.count()
    if total <= most:
        return rows
    space = 1 << 31
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(space)) < int(space * most / total))
