"""Movies that the recommender's model sees as alike: a "more like this" list for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.best_matches import BLOCK, best_matches
from tablelearn.plans.recommender import TOP_K, fit_on_all_ratings
from tablelearn.workspace import read_table, write_and_read

#: Factors have single precision, so similarities that agree to this many decimals are equal.
DECIMALS = 6


def most_similar(factors: DataFrame, work: str, k: int = TOP_K, block: int = BLOCK) -> DataFrame:
    """Returns movie_id, rank, similar_movie_id and similarity: the k movies of the closest direction.

    ``factors`` has movie_id, once each, and an array factors.  Similarity is the cosine, 0 for a
    vector of zeros; ties go to the smaller id.  Movies are compared with ``block`` others at a time.
    """
    values = F.col("factors").cast("array<double>")
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    directions = factors.select("movie_id", values.alias("factors"), length.alias("length")).select(
        F.col("movie_id").alias("id"),
        F.col("movie_id").alias("key"),
        F.transform("factors", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("factors"),
    )
    itself = directions.select("id", "key")
    found = best_matches(directions.drop("key"), directions, k, itself, DECIMALS, block)
    found = write_and_read(found, f"{work}/similar")
    return found.select(
        F.col("id").alias("movie_id"), "rank", F.col("other_id").alias("similar_movie_id"), F.col("score").alias("similarity")
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rated catalogue movie, the ten others that the recommender's model places closest."""
    model, enc, work = fit_on_all_ratings(spark, data_dir, "similar_movies")
    catalogue = read_table(spark, data_dir, "movies").select("movie_id", "title")
    own = enc.movies.join(catalogue, "movie_id", "left_semi")
    factors = model.itemFactors.join(own, F.col("id") == F.col("midx")).select("movie_id", F.col("features").alias("factors"))
    found = most_similar(write_and_read(factors, f"{work}/factors"), work)
    titles = catalogue.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title"))
    return found.join(titles, "similar_movie_id").select("movie_id", "rank", "similar_movie_id", "similar_title", "similarity")
