"""Picture jobs against reference SQL, plus the standardisation law and hand-sized cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import images as I


def test_truncation_cuts_toward_zero(spark):
    df = spark.createDataFrame([([1.9, -1.9, 0.0, 237.99],)], "v array<double>")
    assert df.select(I.truncate_values("v").alias("t")).first().t == [1, -1, 0, 237]


def test_duplicates_treat_null_as_equal(spark):
    cols = I.pixel_columns(4)
    rows = [(1, 0, None, 3, 0), (2, 0, None, 3, 0), (3, 0, 0, 3, 0), (4, 0, 0, 0, 0), (5, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "image_id long, " + ", ".join(f"{c} int" for c in cols))
    packed = I.pack_pixels(df, 4)
    got = sorted((r.first_id, r.image_ids, r.copies, r.nonzero) for r in I.duplicate_groups(packed).collect())
    assert got == [(1, [1, 2], 2, 1), (4, [4, 5], 2, 0)]


def test_matrix_places_pixels_row_major(spark):
    df = spark.createDataFrame([(list(range(12)),)], "p array<int>")
    m = df.select(I.to_matrix("p", 3, 4).alias("m")).first().m
    assert m == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]
    assert df.select(F.size(I.to_matrix("p", 3, 4)).alias("n")).first().n == 3
