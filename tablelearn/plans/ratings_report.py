"""Ratings exploration jobs: rankings, statistics and lists over a movie catalogue.

Each job takes a ``SparkSession`` and the folder holding ``movie_ratings.parquet`` and
``movies.parquet`` and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over tables named ``movie_ratings`` and ``movies``; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import ratings as R
from tablelearn.workspace import new_work_dir, read_table, write_and_read


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movies")


def top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated titles with their valid-rating count and mean."""
    ratings, movies = _tables(spark, data_dir)
    return R.top_titles(ratings, movies, 10)


def rating_stats_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of valid ratings for every rated title (movies sharing a title merge)."""
    ratings, movies = _tables(spark, data_dir)
    return R.title_stats(ratings, movies).select("title", "movies", "count_ratings", "average_rating")


def rating_stats_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, raters, mean and sample spread of valid ratings for every catalogue movie."""
    ratings, movies = _tables(spark, data_dir)
    return R.movie_stats(ratings, movies)


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row of a catalogue movie with title and genres attached."""
    ratings, movies = _tables(spark, data_dir)
    return R.rated_movies(ratings, movies)


def movie_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue movie paired with each rating row's user; unrated movies get null."""
    ratings, movies = _tables(spark, data_dir)
    return R.movie_raters(ratings, movies)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre piece of the catalogue with its number of occurrences."""
    return R.genre_counts(read_table(spark, data_dir, "movies"))


def genre_top_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre (substring match), the ten best-rated titles."""
    ratings, movies = _tables(spark, data_dir)
    return R.rank_titles_by_genre(R.substring_genres(movies), ratings, movies, "average", 10)


def genre_top_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre (substring match), the ten most-rated titles."""
    ratings, movies = _tables(spark, data_dir)
    return R.rank_titles_by_genre(R.substring_genres(movies), ratings, movies, "count", 10)


# Least number of valid ratings a title needs in a genre to be ranked by its mean there.
MIN_RATINGS_FOR_AVERAGE = 20


def genre_top_by_average_min_count(
    spark: SparkSession, data_dir: str, min_count: int = MIN_RATINGS_FOR_AVERAGE
) -> DataFrame:
    """Per genre (substring match), the ten best-rated titles with at least ``min_count``
    valid ratings in the genre, so that a single top rating cannot head a genre."""
    ratings, movies = _tables(spark, data_dir)
    return R.rank_titles_by_genre(R.substring_genres(movies), ratings, movies, "average", 10, min_count)


def genre_top_by_average_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre (exact piece match), the ten best-rated titles."""
    ratings, movies = _tables(spark, data_dir)
    return R.rank_titles_by_genre(R.movie_genres(movies), ratings, movies, "average_count", 10)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: catalogue movies, rated movies, ratings, raters and mean rating."""
    ratings, movies = _tables(spark, data_dir)
    return R.genre_stats(ratings, movies)


def genre_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and UTC month: ratings, raters and mean rating."""
    ratings, movies = _tables(spark, data_dir)
    return R.genre_monthly(ratings, movies)


def movie_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie and UTC month: ratings, raters and mean rating, to follow a title over time."""
    ratings, movies = _tables(spark, data_dir)
    return R.movie_monthly(ratings, movies)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: number and mean of the user's valid ratings of the genre."""
    ratings, movies = _tables(spark, data_dir)
    return R.user_genre_affinity(ratings, movies)


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, an estimate (about 1% standard error) of its distinct raters."""
    ratings, movies = _tables(spark, data_dir)
    return R.approx_genre_raters(ratings, movies)


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated catalogue movie, the count and an approximate median of its ratings."""
    ratings, movies = _tables(spark, data_dir)
    return R.approx_movie_median(ratings, movies)


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie and star value, the number of valid ratings."""
    ratings, movies = _tables(spark, data_dir)
    return R.rating_histogram(ratings, movies)


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year taken from the title: catalogue size and rating volume."""
    ratings, movies = _tables(spark, data_dir)
    return R.release_year_stats(ratings, movies)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several catalogue movies."""
    return R.duplicate_titles(read_table(spark, data_dir, "movies"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of movies missing from the catalogue, per unknown movie id."""
    ratings, movies = _tables(spark, data_dir)
    return R.orphan_ratings(ratings, movies)


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies with no valid rating."""
    ratings, movies = _tables(spark, data_dir)
    return R.unrated_movies(ratings, movies)


def user_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the ascending list of distinct movies validly rated."""
    return R.user_rated_movies(read_table(spark, data_dir, "movie_ratings"))


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: activity, distinct movies, mean valid rating and active period."""
    return R.user_profile(read_table(spark, data_dir, "movie_ratings"))


def first_movies_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the hundred smallest movie ids, per user the movies rated (null user if unrated)."""
    ratings, movies = _tables(spark, data_dir)
    return R.first_movies_user_lists(ratings, movies, 100)


def ratings_exact_duplicates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rating rows with their number of copies, written as a de-duplicated table."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    path = out_dir or new_work_dir(spark, "ratings_exact_duplicates")
    return write_and_read(R.exact_duplicates(ratings), f"{path}/deduplicated")


def ratings_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and invalid values per column of the rating events, in one pass."""
    return R.missing_rating_values(read_table(spark, data_dir, "movie_ratings"))


def keyed_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with is_test, about 20% of (user, movie) pairs, seed 1."""
    from tablelearn.operators.sampling import keyed_split

    ratings = read_table(spark, data_dir, "movie_ratings")
    return keyed_split(ratings, ["user_id", "movie_id"], share=0.2, seed=1).select(
        "user_id", "movie_id", "rating", "rated_epoch", "is_test"
    )


def with_rated_at(df: DataFrame) -> DataFrame:
    """Replaces ``rated_epoch`` by ``rated_at``, its UTC timestamp."""
    cols = [c for c in df.columns if c != "rated_epoch"]
    return df.select(*cols, F.timestamp_seconds("rated_epoch").alias("rated_at"))


def rating_scale_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of rating and star value: its share, to see whether raters' use of the scale moved."""
    return R.yearly_star_shares(read_table(spark, data_dir, "movie_ratings"))


# --- Reference SQL (DuckDB dialect) over tables movie_ratings and movies -------------

# Valid ratings: not null, not NaN, 0.5 to 5.0 in steps of one half.
VALID_RATINGS_SQL = """valid AS (
  SELECT * FROM movie_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
    AND floor(rating * 2) = rating * 2
)"""

# Exact genre membership: each distinct non-empty piece of the genre string.
MOVIE_GENRES_SQL = """movie_genres AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> ''
)"""

TOP_RATED_TITLES_SQL = f"""
WITH {VALID_RATINGS_SQL},
t AS (SELECT m.title, count(*) AS count_ratings, avg(v.rating) AS average_rating
      FROM valid v JOIN movies m USING (movie_id) GROUP BY m.title)
SELECT CAST(row_number() OVER (ORDER BY count_ratings DESC, average_rating DESC, title) AS INTEGER) AS rank,
       title, count_ratings, average_rating
FROM t QUALIFY rank <= 10
"""

RATING_STATS_BY_TITLE_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT m.title, count(DISTINCT v.movie_id) AS movies, count(*) AS count_ratings, avg(v.rating) AS average_rating
FROM valid v JOIN movies m USING (movie_id) GROUP BY m.title
"""

RATING_STATS_BY_MOVIE_SQL = f"""
WITH {VALID_RATINGS_SQL},
s AS (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS u, avg(rating) AS a, stddev_samp(rating) AS sd
      FROM valid GROUP BY movie_id)
SELECT m.movie_id, m.title, coalesce(s.n, 0) AS count_ratings, coalesce(s.u, 0) AS distinct_users,
       s.a AS average_rating, CASE WHEN s.n >= 2 THEN s.sd END AS stddev_rating
FROM movies m LEFT JOIN s USING (movie_id)
"""

RATED_MOVIES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_epoch, m.title, m.genres
FROM movie_ratings r JOIN movies m USING (movie_id)
"""

MOVIE_RATERS_SQL = """
SELECT m.movie_id, r.user_id FROM movie_ratings r RIGHT JOIN movies m ON r.movie_id = m.movie_id
"""

GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS occurrences
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre
"""

_GENRE_TITLE_TOTALS_SQL = f"""
WITH {VALID_RATINGS_SQL},
names AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies),
member AS (SELECT DISTINCT m.movie_id, n.genre FROM movies m JOIN names n ON contains(m.genres, n.genre)),
t AS (SELECT g.genre, m.title, count(*) AS count_ratings, avg(v.rating) AS average_rating
      FROM valid v JOIN movies m USING (movie_id) JOIN member g ON g.movie_id = v.movie_id
      GROUP BY g.genre, m.title)
"""

GENRE_TOP_BY_AVERAGE_SQL = f"""
{_GENRE_TITLE_TOTALS_SQL}
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, title) AS INTEGER) AS rank,
       title, count_ratings, average_rating
FROM t QUALIFY rank <= 10
"""

GENRE_TOP_BY_AVERAGE_MIN_COUNT_SQL = f"""
{_GENRE_TITLE_TOTALS_SQL}
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, title) AS INTEGER) AS rank,
       title, count_ratings, average_rating
FROM t WHERE count_ratings >= {MIN_RATINGS_FOR_AVERAGE} QUALIFY rank <= 10
"""

GENRE_TOP_BY_COUNT_SQL = f"""
{_GENRE_TITLE_TOTALS_SQL}
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY count_ratings DESC, average_rating DESC, title) AS INTEGER) AS rank,
       title, count_ratings, average_rating
FROM t QUALIFY rank <= 10
"""

GENRE_TOP_BY_AVERAGE_EXACT_SQL = f"""
WITH {VALID_RATINGS_SQL}, {MOVIE_GENRES_SQL},
t AS (SELECT g.genre, m.title, count(*) AS count_ratings, avg(v.rating) AS average_rating
      FROM valid v JOIN movies m USING (movie_id) JOIN movie_genres g ON g.movie_id = v.movie_id
      GROUP BY g.genre, m.title)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY average_rating DESC, count_ratings DESC, title) AS INTEGER) AS rank,
       title, count_ratings, average_rating
FROM t QUALIFY rank <= 10
"""

GENRE_RATING_STATS_SQL = f"""
WITH {VALID_RATINGS_SQL}, {MOVIE_GENRES_SQL},
c AS (SELECT genre, count(*) AS movies FROM movie_genres GROUP BY genre),
r AS (SELECT g.genre, count(DISTINCT v.movie_id) AS rated_movies, count(*) AS ratings,
             count(DISTINCT v.user_id) AS distinct_users, avg(v.rating) AS average_rating
      FROM valid v JOIN movie_genres g USING (movie_id) GROUP BY g.genre)
SELECT c.genre, c.movies, coalesce(r.rated_movies, 0) AS rated_movies, coalesce(r.ratings, 0) AS ratings,
       coalesce(r.distinct_users, 0) AS distinct_users, r.average_rating
FROM c LEFT JOIN r USING (genre)
"""

GENRE_MONTHLY_RATINGS_SQL = f"""
WITH {VALID_RATINGS_SQL}, {MOVIE_GENRES_SQL}
SELECT g.genre,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(v.rated_epoch / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS ratings, count(DISTINCT v.user_id) AS distinct_users, avg(v.rating) AS average_rating
FROM valid v JOIN movie_genres g USING (movie_id) GROUP BY ALL
"""

MOVIE_MONTHLY_RATINGS_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT v.movie_id,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(v.rated_epoch / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS ratings, count(DISTINCT v.user_id) AS distinct_users, avg(v.rating) AS average_rating
FROM valid v WHERE v.movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {VALID_RATINGS_SQL}, {MOVIE_GENRES_SQL}
SELECT v.user_id, g.genre, count(*) AS ratings, avg(v.rating) AS average_rating
FROM valid v JOIN movie_genres g USING (movie_id) GROUP BY ALL
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT v.movie_id, v.rating AS stars, count(*) AS ratings
FROM valid v WHERE v.movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL
"""

RELEASE_YEAR_STATS_SQL = f"""
WITH {VALID_RATINGS_SQL},
y AS (SELECT movie_id,
             CASE WHEN regexp_extract(title, '\\((\\d{{4}})\\)\\z', 1) <> ''
                  THEN CAST(regexp_extract(title, '\\((\\d{{4}})\\)\\z', 1) AS INTEGER) END AS year
      FROM movies),
s AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid GROUP BY movie_id)
SELECT y.year, count(*) AS movies, count(s.n) AS rated_movies, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS ratings,
       sum(s.total) / sum(s.n) AS average_rating
FROM y LEFT JOIN s USING (movie_id) GROUP BY y.year
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS movies, list_sort(list(movie_id)) AS movie_ids
FROM movies GROUP BY title HAVING count(*) >= 2
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS rating_rows, count(DISTINCT user_id) AS distinct_users,
       make_timestamp(min(rated_epoch) * 1000000) AS first_at, make_timestamp(max(rated_epoch) * 1000000) AS last_at
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT m.movie_id, m.title, m.genres,
       (SELECT count(*) FROM movie_ratings r WHERE r.movie_id = m.movie_id) AS invalid_rows
FROM movies m WHERE m.movie_id NOT IN (SELECT movie_id FROM valid)
"""

USER_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_SQL}
SELECT user_id, count(DISTINCT movie_id) AS movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM valid GROUP BY user_id
"""

USER_RATING_PROFILE_SQL = """
SELECT user_id, count(*) AS rating_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
                        AND floor(rating * 2) = rating * 2) AS valid_ratings,
       count(DISTINCT movie_id) AS distinct_movies,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
                           AND floor(rating * 2) = rating * 2) AS average_rating,
       make_timestamp(min(rated_epoch) * 1000000) AS first_at, make_timestamp(max(rated_epoch) * 1000000) AS last_at
FROM movie_ratings GROUP BY user_id
"""

FIRST_MOVIES_USER_LISTS_SQL = """
WITH chosen AS (SELECT movie_id FROM movies ORDER BY movie_id LIMIT 100)
SELECT r.user_id, list_sort(list(c.movie_id)) AS movie_ids
FROM movie_ratings r RIGHT JOIN chosen c ON r.movie_id = c.movie_id GROUP BY r.user_id
"""

RATINGS_EXACT_DUPLICATES_SQL = """
SELECT user_id, movie_id, rating, rated_epoch, count(*) AS copies
FROM movie_ratings GROUP BY ALL
"""

RATINGS_MISSING_COUNTS_SQL = """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS nulls, 0::BIGINT AS nans, 0::BIGINT AS invalid
FROM movie_ratings
UNION ALL
SELECT 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), 0, 0 FROM movie_ratings
UNION ALL
SELECT 'rating', count(*) FILTER (WHERE rating IS NULL), count(*) FILTER (WHERE isnan(rating)),
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                        AND NOT (rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2))
FROM movie_ratings
UNION ALL
SELECT 'rated_epoch', count(*) FILTER (WHERE rated_epoch IS NULL), 0, 0 FROM movie_ratings
"""

RATING_SCALE_DRIFT_SQL = f"""
WITH {VALID_RATINGS_SQL},
v AS (SELECT CAST(date_part('year', make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS year, rating
      FROM valid WHERE rated_epoch IS NOT NULL),
stars AS (SELECT i / 2.0::DOUBLE AS stars FROM range(1, 11) t(i)),
totals AS (SELECT year, count(*) AS total FROM v GROUP BY year)
SELECT t.year, s.stars, count(v.rating) AS ratings, count(v.rating) / any_value(t.total)::DOUBLE AS share
FROM totals t CROSS JOIN stars s LEFT JOIN v ON v.year = t.year AND v.rating = s.stars
GROUP BY t.year, s.stars
"""
