"""Reading raw files with explicit schemas, validating rows and writing clean tables.

Every reader states its schema, so no inference pass scans the data first.  Each
ingest splits the rows into a clean table and a quarantine table with a reason, both
written under an output folder; valid plus quarantined rows always equal input rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.ratings import epoch_to_timestamp, genre_pieces, invalid_rating_reason, title_year
from tablelearn.operators import images as I
from tablelearn.workspace import write_and_read

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"

# RFC 4180 quoting: fields in double quotes, a double quote inside written twice; white
# space is data, never trimmed.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def pixel_schema(n: int = I.PIXELS) -> str:
    """``image_id`` then ``px0 … px{n-1}`` as integers."""
    return ", ".join(["image_id bigint", *(f"{c} int" for c in I.pixel_columns(n))])


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", header).csv(path)


# On reading, only an unquoted empty field is null; a quoted empty field ("") is the empty
# string.  Spark maps a field to null when it equals ``nullValue`` and gives unquoted
# empty fields that value, so a control character that never occurs in text marks them.
_READ_NULL_MARK = "\u0001"


# Holds the raw line of a row with too many or too few fields, or with one that does not parse.
MALFORMED = "malformed_line"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True, line_breaks: bool = False) -> DataFrame:
    """A CSV read with a fixed schema and RFC 4180 quoting, and ``MALFORMED`` as last column.

    Values that do not parse become null.  Fields may only hold line breaks with
    ``line_breaks``, which makes each file one task; otherwise large files are split.
    """
    return (
        spark.read.schema(f"{schema}, {MALFORMED} string")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .options(**CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARK)
        .option("header", header)
        .option("multiLine", line_breaks)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_message_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Text files, one row per line (blank lines kept): ``source_file, value``."""
    parts = [
        spark.read.schema("value string").text(path).select(F.lit(name).alias("source_file"), "value")
        for name, path in files.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _malformed(raw: DataFrame) -> Column:
    """The reason to refuse a row that its file did not hold in full; null for other sources."""
    return F.when(F.col(MALFORMED).isNotNull(), F.lit("malformed_line")) if MALFORMED in raw.columns else F.lit(None)


def split_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``rated_at``, invalid rows with ``reason``)."""
    tagged = raw.withColumn("reason", F.coalesce(invalid_rating_reason("rating"), _malformed(raw)))
    clean = tagged.filter(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", epoch_to_timestamp("rated_epoch").alias("rated_at")
    )
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def ingest_ratings(raw: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``clean`` and ``quarantine`` tables under ``out_dir``; returns the clean table."""
    raw = raw.persist(StorageLevel.DISK_ONLY)  # both tables come from one pass over the files
    clean, quarantine = split_ratings(raw)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = write_and_read(clean, f"{out_dir}/clean")
    raw.unpersist()
    return clean


def ingest_ratings_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Reads a ratings CSV with header and a fixed schema, validates and writes the clean table."""
    return ingest_ratings(read_csv(spark, csv_path, RATINGS_SCHEMA), out_dir)


def ingest_movies(raw: DataFrame, out_dir: str) -> DataFrame:
    """Keeps rows whose movie_id is present and unique, with ``year`` and ``genre_list``.

    Rows with a null id, or an id held by several rows, all go to quarantine.
    """
    counts = raw.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_rows"))
    tagged = raw.join(counts, "movie_id", "left").withColumn(
        "reason",
        F.when(F.col("movie_id").isNull(), F.lit("missing_id"))
        .when(F.col("_rows") > 1, F.lit("repeated_id"))
        .otherwise(_malformed(raw)),
    )
    clean = tagged.filter(F.col("reason").isNull()).select(
        "movie_id",
        "title",
        "genres",
        title_year("title").alias("year"),
        genre_pieces("genres").alias("genre_list"),
    )
    tagged.filter(F.col("reason").isNotNull()).select("movie_id", "title", "genres", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return write_and_read(clean, f"{out_dir}/clean")


def ingest_movies_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Reads a catalogue CSV with header, fixed schema and RFC 4180 quoting; writes the clean table."""
    return ingest_movies(read_csv(spark, csv_path, MOVIES_SCHEMA, line_breaks=True), out_dir)


def ingest_pixels(raw: DataFrame, out_dir: str, n: int = I.PIXELS) -> DataFrame:
    """Packs valid pictures (all pixels present, 0..255) into ``image_id, pixels``.

    Other rows go to quarantine with their numbers of missing and out-of-range values.
    """
    packed = I.pack_pixels(raw.withColumn("_reason", _malformed(raw)), n, keep=("_reason",)).select(
        "image_id",
        "pixels",
        F.col("_reason").isNotNull().alias("malformed"),
        I.null_pixels("pixels").alias("missing"),
        I.out_of_range_pixels("pixels").alias("out_of_range"),
    )
    valid = (F.col("missing") == 0) & (F.col("out_of_range") == 0) & F.col("image_id").isNotNull() & ~F.col("malformed")
    packed = packed.persist(StorageLevel.DISK_ONLY)
    packed.filter(~valid).select("image_id", "missing", "out_of_range", "malformed").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    out = write_and_read(packed.filter(valid).select("image_id", "pixels"), f"{out_dir}/packed")
    packed.unpersist()
    return out


def ingest_pixels_csv(spark: SparkSession, csv_path: str, out_dir: str, n: int = I.PIXELS) -> DataFrame:
    """Reads a headerless CSV of ``image_id`` and n integer pixels, validates and packs it."""
    return ingest_pixels(read_csv(spark, csv_path, pixel_schema(n), header=False), out_dir, n)
