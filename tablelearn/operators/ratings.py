"""Relational operators over rating events and the movie catalogue.

Shapes: ``ratings`` has ``user_id, movie_id, rating, rated_epoch``; ``movies`` has
``movie_id, title, genres``.  Aggregates are first reduced per movie (map-side partial
aggregation), so a movie or user holding a large share of the rows never reaches a
single task as raw rows; only counts and sums are shuffled and merged, never means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.ratings import (
    epoch_to_timestamp,
    genre_pieces,
    genre_set,
    is_valid_rating,
    substrings,
    title_year,
    utc_day,
    utc_month,
)
from tablelearn.workspace import parts_for

#: Ratings, about, that one task groups where most groups have one rating.
RATINGS_PER_PART = 500_000


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with a valid star value (0.5 to 5.0 in halves), repeats kept."""
    return ratings.filter(is_valid_rating("rating"))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: ``n`` valid ratings and their ``total``; merged later, never averaged."""
    return (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join: every rating row of a catalogue movie with its title and genres."""
    return ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "rated_epoch", "title", "genres"
    )


def movie_raters(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Right outer join of ratings to the catalogue: (movie_id, user_id), null user if unrated.

    Written as an inner join plus the unrated movies (an anti join against the distinct
    rated ids), so a heavily rated movie can be split by skew handling, which an outer
    join with the fact table on its inner side does not allow.
    """
    ids = movies.select("movie_id")
    rated = ratings.select("movie_id", "user_id").join(ids, "movie_id", "inner")
    unrated = ids.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti").select(
        "movie_id", F.lit(None).cast("bigint").alias("user_id")
    )
    return rated.unionByName(unrated)


def title_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per exact title: movies contributing, count_ratings and average_rating of valid rows."""
    per_movie = movie_totals(ratings).join(movies.select("movie_id", "title"), "movie_id")
    return per_movie.groupBy("title").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("n").alias("count_ratings"),
        (F.sum("total") / F.sum("n")).alias("average_rating"),
    )


def top_titles(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated titles: count desc, mean desc, title asc; with a 1-based rank."""
    order = [F.col("count_ratings").desc(), F.col("average_rating").desc(), F.col("title").asc()]
    top = title_stats(ratings, movies).orderBy(*order).limit(k)
    # The window runs over the k rows left by the limit, not over the fact table.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "title",
        "count_ratings",
        "average_rating",
    )


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalogue movie: count, distinct raters, mean and sample spread of valid ratings."""
    stats = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("count_ratings"),
            F.countDistinct("user_id").alias("distinct_users"),
            F.avg("rating").alias("average_rating"),
            F.stddev_samp("rating").alias("stddev_rating"),
        )
    )
    return (
        movies.select("movie_id", "title")
        .join(stats, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            F.coalesce("count_ratings", F.lit(0)).alias("count_ratings"),
            F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
            "average_rating",
            F.when(F.col("count_ratings") >= 2, F.col("stddev_rating")).alias("stddev_rating"),
        )
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): a movie belongs once to each distinct non-empty piece it lists."""
    return movies.select("movie_id", F.explode(genre_set("genres")).alias("genre"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Every piece of the genre strings (empty ones too) with its number of occurrences."""
    return (
        movies.select(F.explode(genre_pieces("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def substring_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) where the genre name is a literal substring of the genre string.

    Genre names are the distinct pieces of all genre strings.  A name holds no ``|``, so
    it occurs in a genre string exactly when it occurs inside one of its pieces.  The
    "is a substring of" relation is therefore built once over the distinct pieces (the
    vocabulary, by generating each piece's substrings of lengths that names have, and joining
    them to the names) and
    then joined to the movies on their pieces: equi-joins only, no pairing of every movie
    with every genre.
    """
    pieces = movies.select("movie_id", F.explode(F.array_distinct(genre_pieces("genres"))).alias("piece"))
    vocabulary = pieces.select("piece").distinct()
    lengths = vocabulary.agg(F.collect_set(F.length("piece")).alias("lengths"))
    parts = vocabulary.crossJoin(F.broadcast(lengths)).select("piece", F.explode(substrings("piece", "lengths")).alias("genre"))
    contains = parts.join(
        vocabulary.select(F.col("piece").alias("genre")), "genre"
    )
    return pieces.join(contains, "piece").select("movie_id", "genre").distinct()


def rank_titles_by_genre(
    membership: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    order: str = "average",
    k: int = 10,
    min_count: int = 0,
) -> DataFrame:
    """Top k titles per genre for a given (movie_id, genre) membership.

    ``order`` is ``average`` (mean desc, title asc), ``count`` (count desc, mean desc,
    title asc) or ``average_count`` (mean desc, count desc, title asc).  Titles with
    fewer than ``min_count`` valid ratings in the genre are not ranked.  Ratings are
    reduced per movie before joining, titles regrouped from counts and sums, and the
    rank filter lets Spark keep only k rows per genre in each task before the shuffle.
    """
    per_movie = movie_totals(ratings).join(movies.select("movie_id", "title"), "movie_id")
    per_title = (
        membership.join(per_movie, "movie_id")
        .groupBy("genre", "title")
        .agg(F.sum("n").alias("count_ratings"), F.sum("total").alias("total"))
        .withColumn("average_rating", F.col("total") / F.col("count_ratings"))
    )
    orders = {
        "average": [F.col("average_rating").desc(), F.col("title").asc()],
        "count": [F.col("count_ratings").desc(), F.col("average_rating").desc(), F.col("title").asc()],
        "average_count": [
            F.col("average_rating").desc(),
            F.col("count_ratings").desc(),
            F.col("title").asc(),
        ],
    }
    if order not in orders:
        raise ValueError(f"unknown order {order!r}; expected one of {sorted(orders)}")
    if min_count > 0:
        per_title = per_title.filter(F.col("count_ratings") >= min_count)
    w = Window.partitionBy("genre").orderBy(*orders[order])
    return (
        per_title.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("genre", "rank", "title", "count_ratings", "average_rating")
    )


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per exact genre: catalogue movies, rated movies, valid ratings, raters and mean."""
    membership = movie_genres(movies)
    valid = valid_ratings(ratings)
    per_movie = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    catalogue = membership.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    rated = (
        membership.join(per_movie, "movie_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("rated_movies"),
            F.sum("n").alias("ratings"),
            F.sum("total").alias("total"),
        )
    )
    users = (
        user_genre_months(ratings, movies)
        .select("genre", "user_id")
        .distinct()
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("distinct_users"))
    )
    return (
        catalogue.join(rated, "genre", "left")
        .join(users, "genre", "left")
        .select(
            "genre",
            "movies",
            F.coalesce("rated_movies", F.lit(0)).alias("rated_movies"),
            F.coalesce("ratings", F.lit(0)).alias("ratings"),
            F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
            (F.col("total") / F.col("ratings")).alias("average_rating"),
        )
    )


def user_genre_months(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, UTC month and exact genre: ``n`` valid ratings and their ``total``.

    Nearly every rating makes groups of its own, so grouping before the shuffle would only fill
    memory.  Ratings are dealt by user and month instead, into more parts the more there are; a
    month also splits a user who gave a large share of them.
    """
    parts = parts_for(ratings, RATINGS_PER_PART)
    rated = valid_ratings(ratings).join(movies.select("movie_id", genre_set("genres").alias("genres")), "movie_id")
    dealt = rated.select("user_id", utc_month("rated_epoch").alias("month"), "rating", "genres").repartition(
        parts, "user_id", "month"
    )
    return (
        dealt.select("user_id", "month", "rating", F.explode("genres").alias("genre"))
        .groupBy("user_id", "month", "genre")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )


def genre_monthly(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per exact genre and UTC month of rating: ratings, distinct raters and mean."""
    return (
        user_genre_months(ratings, movies)
        .groupBy("genre", "month")
        .agg(
            F.sum("n").alias("ratings"),
            F.count("user_id").alias("distinct_users"),
            (F.sum("total") / F.sum("n")).alias("average_rating"),
        )
    )


def movie_monthly(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie and UTC month of rating: ratings, distinct raters and mean.

    Grouped before the catalogue is consulted; the distinct count is planned by Spark as
    a two-level aggregate, so a hot movie's month reaches the final task as one partial
    row per map task, not as raw rows.
    """
    per_month = (
        valid_ratings(ratings)
        .groupBy("movie_id", utc_month("rated_epoch").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.countDistinct("user_id").alias("distinct_users"),
            F.sum("rating").alias("total"),
        )
    )
    return per_month.join(movies.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", "month", "ratings", "distinct_users", (F.col("total") / F.col("ratings")).alias("average_rating")
    )


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and exact genre: valid ratings given to the genre's movies and their mean."""
    return (
        user_genre_months(ratings, movies)
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("average_rating"))
    )


def approx_genre_raters(ratings: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exact genre: HyperLogLog++ estimate of the distinct users who rated it."""
    movie_users = valid_ratings(ratings).select("movie_id", "user_id")
    return (
        movie_genres(movies)
        .join(movie_users, "movie_id")
        .groupBy("genre")
        .agg(F.approx_count_distinct("user_id", rsd).alias("distinct_users"))
    )


def approx_movie_median(ratings: DataFrame, movies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per rated catalogue movie: exact count and an approximate median of its valid ratings.

    ``percentile_approx`` keeps a mergeable quantile sketch per movie, so the rank error
    is at most n / accuracy and no movie's ratings are ever gathered in one place.
    """
    return (
        valid_ratings(ratings)
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        )
    )


def rating_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie and star value: number of valid ratings with that value."""
    return (
        valid_ratings(ratings)
        .groupBy("movie_id", F.col("rating").alias("stars"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    )


def release_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year read from the title (null when absent): catalogue and rating volume."""
    catalogue = movies.select("movie_id", title_year("title").alias("year"))
    return (
        catalogue.join(movie_totals(ratings), "movie_id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.count("n").alias("rated_movies"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
            (F.sum("total") / F.sum("n")).alias("average_rating"),
        )
    )


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles held by at least two catalogue movies, with their ids ascending."""
    return (
        movies.groupBy("title")
        .agg(F.count(F.lit(1)).alias("movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .filter(F.col("movies") >= 2)
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows naming a movie absent from the catalogue, grouped by that movie id."""
    return (
        ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rating_rows"),
            F.countDistinct("user_id").alias("distinct_users"),
            epoch_to_timestamp(F.min("rated_epoch")).alias("first_at"),
            epoch_to_timestamp(F.max("rated_epoch")).alias("last_at"),
        )
    )


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue movies without a valid rating, with their count of invalid rating rows."""
    valid = is_valid_rating("rating")
    per_movie = ratings.groupBy("movie_id").agg(
        F.count_if(valid).alias("valid_rows"), F.count_if(~valid).alias("invalid_rows")
    )
    return (
        movies.select("movie_id", "title", "genres")
        .join(per_movie, "movie_id", "left")
        .filter(F.coalesce("valid_rows", F.lit(0)) == 0)
        .select("movie_id", "title", "genres", F.coalesce("invalid_rows", F.lit(0)).alias("invalid_rows"))
    )


def user_rated_movies(ratings: DataFrame) -> DataFrame:
    """Per user: number and ascending list of distinct movies validly rated.

    Pairs are de-duplicated first (spread over tasks by user and movie), so a heavy
    account's repeats are removed before its list is assembled.
    """
    pairs = valid_ratings(ratings).select("user_id", "movie_id").distinct()
    return pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids")
    )


def user_profile(ratings: DataFrame) -> DataFrame:
    """Per user: all rows, valid rows, distinct movies, mean valid rating and active period."""
    valid = is_valid_rating("rating")
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count_if(valid).alias("valid_ratings"),
        F.countDistinct("movie_id").alias("distinct_movies"),
        F.avg(F.when(valid, F.col("rating"))).alias("average_rating"),
        epoch_to_timestamp(F.min("rated_epoch")).alias("first_at"),
        epoch_to_timestamp(F.max("rated_epoch")).alias("last_at"),
    )


def first_movies(movies: DataFrame, n: int = 100) -> DataFrame:
    """The n catalogue movies with the smallest ids (a bounded, broadcastable result)."""
    return movies.select("movie_id").orderBy("movie_id").limit(n)


def first_movies_user_lists(ratings: DataFrame, movies: DataFrame, n: int = 100) -> DataFrame:
    """For the first n movies: per user (null for unrated movies) the movie ids of its rows.

    Repeated rows stay in the lists.  Rows are first counted per (user, movie) with
    map-side combining, so however many rows a user repeats, its group holds at most n
    (movie, count) entries; the sorted list is then expanded from the counts.
    """
    chosen = F.broadcast(first_movies(movies, n))
    pairs = ratings.select("movie_id", "user_id").join(chosen, "movie_id", "inner")
    counted = pairs.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    # The rated ids are a subset of the n chosen ones.
    rated = F.broadcast(pairs.select("movie_id").distinct())
    unrated = chosen.join(rated, "movie_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("user_id"), "movie_id", F.lit(1).cast("bigint").alias("n")
    )
    return (
        counted.unionByName(unrated)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("movie_id", "n"))).alias("_counts"))
        .select(
            "user_id",
            F.flatten(F.transform("_counts", lambda c: F.array_repeat(c["movie_id"], c["n"].cast("int")))).alias(
                "movie_ids"
            ),
        )
    )


def exact_duplicates(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows (null equals null, NaN equals NaN) with how often each came."""
    cols = ["user_id", "movie_id", "rating", "rated_epoch"]
    return ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def missing_rating_values(ratings: DataFrame) -> DataFrame:
    """Per column of the rating events: nulls, NaNs and (for rating) invalid values, in one pass."""
    r = F.col("rating")
    invalid = r.isNotNull() & ~F.isnan(r) & ~is_valid_rating(r)
    row = ratings.agg(
        F.count_if(F.col("user_id").isNull()).alias("user_id_nulls"),
        F.count_if(F.col("movie_id").isNull()).alias("movie_id_nulls"),
        F.count_if(r.isNull()).alias("rating_nulls"),
        F.count_if(F.isnan(r)).alias("rating_nans"),
        F.count_if(invalid).alias("rating_invalid"),
        F.count_if(F.col("rated_epoch").isNull()).alias("rated_epoch_nulls"),
    )
    zero = F.lit(0).cast("bigint")
    entries: list[tuple[str, Column, Column, Column]] = [
        ("user_id", F.col("user_id_nulls"), zero, zero),
        ("movie_id", F.col("movie_id_nulls"), zero, zero),
        ("rating", F.col("rating_nulls"), F.col("rating_nans"), F.col("rating_invalid")),
        ("rated_epoch", F.col("rated_epoch_nulls"), zero, zero),
    ]
    structs = [
        F.struct(F.lit(name).alias("column_name"), a.alias("nulls"), b.alias("nans"), c.alias("invalid"))
        for name, a, b, c in entries
    ]
    return row.select(F.inline(F.array(*structs)))


def _newest(rows: DataFrame, versions: Column) -> DataFrame:
    """Per (user_id, movie_id): the newest rating, on equal times the larger one.

    Time and half-stars make one whole number that orders by both: stars come in halves from
    0.5 to 5.0, which take 4 bits.  Unlike structs, Spark aggregates numbers by hash, unsorted.
    """
    moment = F.col("rated_epoch") * 16 + (F.col("rating") * 2).cast("long")
    latest = rows.groupBy("user_id", "movie_id").agg(F.max(moment).alias("latest"), versions.alias("versions"))
    return latest.select(
        "user_id",
        "movie_id",
        (F.col("latest").bitwiseAND(15) / 2).alias("rating"),
        F.shiftright("latest", 4).alias("rated_epoch"),
        "versions",
    )


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Per (user_id, movie_id): newest valid rating (ties to the larger), time and row count.

    The maximum is associative and commutative, so batches merge in any order.
    ``rated_epoch`` must not be null.
    """
    return _newest(valid_ratings(ratings), F.count(F.lit(1)))


# Shapes of reduced batches, and how the rows of several batches combine: in any order and
# any grouping of batches to the same result.

LATEST_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint, versions bigint"
DAY_USER_SCHEMA = "day date, user_id bigint, n bigint, total double"
TITLE_TOTALS_SCHEMA = "title string, n bigint, total double"


def combine_latest(rows: DataFrame) -> DataFrame:
    """Newest (epoch, then larger rating) per pair; versions add up."""
    return _newest(rows, F.sum("versions"))


def day_user_totals(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating and user: count and sum of valid ratings."""
    return (
        valid_ratings(ratings)
        .groupBy(utc_day("rated_epoch").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )


def combine_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds ``n`` and ``total`` per key."""
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def daily_totals(day_user: DataFrame) -> DataFrame:
    """Per day: ratings, distinct users and mean rating, from per (day, user) totals."""
    return day_user.groupBy("day").agg(
        F.sum("n").alias("ratings"),
        F.count(F.lit(1)).alias("distinct_users"),
        (F.sum("total") / F.sum("n")).alias("average_rating"),
    )


def title_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per exact title: count and sum of valid ratings of catalogue movies."""
    return (
        movie_totals(ratings)
        .join(movies.select("movie_id", "title"), "movie_id")
        .groupBy("title")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def top_from_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Top k titles (count desc, mean desc, title asc) from per-title counts and sums."""
    stats = totals.select(
        "title", F.col("n").alias("count_ratings"), (F.col("total") / F.col("n")).alias("average_rating")
    )
    order = [F.col("count_ratings").desc(), F.col("average_rating").desc(), F.col("title").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "title", "count_ratings", "average_rating")


def yearly_star_shares(ratings: DataFrame) -> DataFrame:
    """Per UTC year with a valid rating and each of the ten star values: its ratings and share."""
    counts = (
        valid_ratings(ratings)
        .where(F.col("rated_epoch").isNotNull())
        .groupBy(F.year(utc_day("rated_epoch")).alias("year"), F.col("rating").alias("stars"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    values = F.explode(F.array(*[F.lit(i / 2) for i in range(1, 11)])).alias("stars")
    years = counts.groupBy("year").agg(F.sum("n").alias("total")).select("year", "total", values)
    ratings_of = F.coalesce("n", F.lit(0))
    return years.join(counts, ["year", "stars"], "left").select(
        "year", "stars", ratings_of.alias("ratings"), (ratings_of / F.col("total")).alias("share")
    )
