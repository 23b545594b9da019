"""Operators over scanned pictures stored one per row with one column per pixel.

The wide table (``image_id, px0 … px783``) is packed into one array column straight
after the scan, so later plans carry one column instead of 784.  Reshaping, unfolding
and statistics are array expressions and ordinary aggregations.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Pictures are 28 by 28 grey levels, stored row-major: pixel i is at row i div 28,
# column i mod 28.
HEIGHT = 28
WIDTH = 28
PIXELS = HEIGHT * WIDTH


def pixel_columns(n: int = PIXELS, prefix: str = "px") -> list[str]:
    """Names of the pixel columns in pixel order."""
    return [f"{prefix}{i}" for i in range(n)]


def pack_pixels(df: DataFrame, n: int = PIXELS, name: str = "pixels", keep: tuple[str, ...] = ()) -> DataFrame:
    """``image_id``, ``keep`` and one array of the n pixel values in column order (nulls kept)."""
    return df.select("image_id", *keep, F.array(*[F.col(c) for c in pixel_columns(n)]).alias(name))


def null_pixels(pixels: str | Column = "pixels") -> Column:
    """Number of null entries of a pixel array."""
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.size(F.filter(p, lambda x: x.isNull()))


def out_of_range_pixels(pixels: str | Column = "pixels", low: int = 0, high: int = 255) -> Column:
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.size(F.filter(p, lambda x: (x < low) | (x > high)))


def complete_pictures(df: DataFrame) -> DataFrame:
    """Packed pictures without any null pixel."""
    return pack_pixels(df).filter(null_pixels("pixels") == 0)


def with_features(packed: DataFrame, pixels: str = "pixels", name: str = "features") -> DataFrame:
    """Adds an MLlib vector of the pixel values as doubles."""
    return packed.withColumn(name, array_to_vector(F.transform(F.col(pixels), lambda x: x.cast("double"))))


def pixel_rows(packed: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per picture and pixel: ``image_id, y, x, value`` (null where missing)."""
    return packed.select("image_id", F.posexplode("pixels").alias("i", "value")).select(
        "image_id",
        (F.col("i") / width).cast("int").alias("y"),
        (F.col("i") % width).cast("int").alias("x"),
        "value",
    )


def to_matrix(pixels: str | Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """A row-major array as ``height`` arrays of ``width`` values (matrix[y][x] = pixel y*width+x)."""
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.transform(F.sequence(F.lit(0), F.lit(height - 1)), lambda y: F.slice(p, y * width + 1, width))


def truncate_values(values: str | Column) -> Column:
    """Each element cast to int, which cuts toward zero (1.9 → 1, -1.9 → -1)."""
    v = F.col(values) if isinstance(values, str) else values
    return F.transform(v, lambda x: x.cast("int"))


def duplicate_groups(packed: DataFrame) -> DataFrame:
    """Groups of at least two pictures with identical pixels (null equal to null).

    Two phases keep the shuffle small: first only ``(fingerprint, image_id)`` pairs are
    shuffled to find fingerprints held by several pictures; then only those pictures'
    pixels are shuffled and grouped exactly, so a fingerprint collision cannot merge
    different pictures.  Each group is reduced map-side before its id list is assembled.
    """
    fingerprinted = packed.withColumn("_fp", F.xxhash64("pixels"))
    repeated = (
        fingerprinted.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_fp")
    )
    candidates = fingerprinted.join(repeated, "_fp", "left_semi")
    return (
        candidates.groupBy("_fp", "pixels")
        .agg(
            F.min("image_id").alias("first_id"),
            F.sort_array(F.collect_list("image_id")).alias("image_ids"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_id", "image_ids", "copies", F.size(F.filter("pixels", lambda x: x > 0)).alias("nonzero"))
    )


def column_stats(packed: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per pixel index: position, mean, sample standard deviation and count of values > 0.

    The pictures are unfolded to ``(pixel, value)`` and aggregated with map-side partial
    aggregation, so each task sends at most one partial row per pixel.
    """
    values = packed.select(F.posexplode("pixels").alias("pixel", "value"))
    return (
        values.groupBy("pixel")
        .agg(
            F.avg("value").alias("mean"),
            F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("stddev"),
            F.count_if(F.col("value") > 0).alias("nonzero"),
        )
        .select(
            F.col("pixel").cast("int").alias("pixel"),
            (F.col("pixel") / width).cast("int").alias("y"),
            (F.col("pixel") % width).cast("int").alias("x"),
            "mean",
            "stddev",
            "nonzero",
        )
    )


def standardize(packed: DataFrame) -> DataFrame:
    """``(value - mean) / sample stddev`` per pixel position, 0 where the stddev is 0.

    MLlib's ``StandardScaler`` fits the means and deviations in one distributed pass
    (a mergeable summary) and scales each row in place.
    """
    feats = with_features(packed)
    scaler = StandardScaler(inputCol="features", outputCol="scaled_vec", withMean=True, withStd=True).fit(feats)
    return scaler.transform(feats).select("image_id", vector_to_array("scaled_vec").alias("scaled"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column of any table: ``column_name, position, missing`` in one pass.

    Missing is null, or NaN for float and double columns; other types test null only.
    """
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"m{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.col(f"m{i}").alias("missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    return row.select(F.inline(F.array(*structs)))
