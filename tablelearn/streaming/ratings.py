"""Structured Streaming jobs over rating events arriving as files.

Each job reads a folder of Parquet rating files as a stream with a fixed schema and
processes each micro-batch with ``foreachBatch``.  Progress lives in the checkpoint
folder; every micro-batch is reduced and written to a folder of its own, so that a
replayed one (after a failure or a restart) replaces itself and is not counted twice.  No watermark is used, so late rows count in
their own day or title however late they come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators import ratings as R
from tablelearn.plans.current_ratings import current_ratings, upsert_ratings
from tablelearn.sources.batches import read_batches, write_batch
from tablelearn.sources.files import RATINGS_SCHEMA, split_ratings


def rating_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Rating files of a folder as a stream, a few files per micro-batch, in arrival order."""
    return (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run(
    stream: DataFrame, handle: Callable[[DataFrame, str], None], checkpoint_dir: str, name: str
) -> StreamingQuery:
    """Processes everything available now (in several micro-batches) and returns the query.

    Spark numbers the batches of every checkpoint folder from 0, so the name that ``handle``
    gets also holds the stream's id: it survives restarts, and no other stream has it.
    """

    def named(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        handle(batch, f"{stream_id}-{batch_id}")

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(named)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_rating_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Validates streamed rating rows into ``clean`` and ``quarantine`` tables; returns ``clean``."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        batch.persist()
        clean, quarantine = split_ratings(batch)
        write_batch(clean, f"{table_dir}/clean", batch_name)
        write_batch(quarantine, f"{table_dir}/quarantine", batch_name)
        batch.unpersist()

    _run(rating_stream(spark, source_dir), handle, checkpoint_dir, "rating_ingest")
    return read_clean_ratings(spark, table_dir)


def read_clean_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/clean").select("user_id", "movie_id", "rating", "rated_at")


def stream_current_ratings(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Merges each micro-batch into the current-rating table; returns the table."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        upsert_ratings(batch, table_dir, batch_name)

    _run(rating_stream(spark, source_dir), handle, checkpoint_dir, "current_ratings")
    return current_ratings(spark, table_dir)


def stream_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keeps per (UTC day, user) counts and sums; returns per-day ratings, raters and mean."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        write_batch(R.day_user_totals(batch), table_dir, batch_name)

    _run(rating_stream(spark, source_dir), handle, checkpoint_dir, "daily_counts")
    return R.daily_totals(R.combine_sums(read_batches(spark, table_dir, R.DAY_USER_SCHEMA), "day", "user_id"))


def stream_top_titles(
    spark: SparkSession, source_dir: str, movies: DataFrame, table_dir: str, checkpoint_dir: str, k: int = 10
) -> DataFrame:
    """Keeps per-title counts and sums of streamed ratings joined to a fixed catalogue; top k."""

    def handle(batch: DataFrame, batch_name: str) -> None:
        write_batch(R.title_totals(batch, movies), table_dir, batch_name)

    _run(rating_stream(spark, source_dir), handle, checkpoint_dir, "top_titles")
    return R.top_from_totals(R.combine_sums(read_batches(spark, table_dir, R.TITLE_TOTALS_SCHEMA), "title"), k)
