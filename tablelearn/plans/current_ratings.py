"""Current-rating table: each user's newest valid rating of each movie, kept by upserts.

Rating events are merged into a persistent table keyed by (user_id, movie_id).  The
newest rated_epoch wins, equal times go to the larger rating, late rows never overwrite
newer ones and ``versions`` counts every valid row of the pair.  Batches are reduced to one
row per pair, appended, and combined on reading; one that is merged again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import ratings as R
from tablelearn.sources.batches import read_batches, write_batch
from tablelearn.workspace import new_work_dir, read_table


def upsert_ratings(events: DataFrame, table_dir: str, batch_name: str) -> None:
    """Merges a batch of rating events (any rows; invalid ones are ignored)."""
    write_batch(R.latest_rating_per_pair(events), table_dir, batch_name)


def current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rating of every pair merged so far."""
    latest = R.combine_latest(read_batches(spark, table_dir, R.LATEST_SCHEMA))
    return latest.select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_epoch").alias("rated_at"), "versions"
    )


def latest_ratings_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upserts all rating events into a current-rating table and returns the table."""
    table_dir = table_dir or f"{new_work_dir(spark, 'current_ratings')}/table"
    upsert_ratings(read_table(spark, data_dir, "movie_ratings"), table_dir, "movie_ratings")
    return current_ratings(spark, table_dir)


# Reference SQL (DuckDB): newest valid row per pair, equal times to the larger rating.
LATEST_RATINGS_UPSERT_SQL = """
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2
)
SELECT user_id, movie_id, arg_max(rating, (rated_epoch, rating)) AS rating,
       make_timestamp(max(rated_epoch) * 1000000) AS rated_at, count(*) AS versions
FROM valid GROUP BY user_id, movie_id
"""
