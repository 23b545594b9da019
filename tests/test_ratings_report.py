"""Ratings jobs against their reference SQL in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tablelearn.plans import ratings_report as Q
from tests.conftest import assert_same, duck

CASES = [
    (Q.top_rated_titles, Q.TOP_RATED_TITLES_SQL),
    (Q.rating_stats_by_title, Q.RATING_STATS_BY_TITLE_SQL),
    (Q.rating_stats_by_movie, Q.RATING_STATS_BY_MOVIE_SQL),
    (Q.rated_movies, Q.RATED_MOVIES_SQL),
    (Q.movie_raters, Q.MOVIE_RATERS_SQL),
    (Q.genre_counts, Q.GENRE_COUNTS_SQL),
    (Q.genre_top_by_average, Q.GENRE_TOP_BY_AVERAGE_SQL),
    (Q.genre_top_by_count, Q.GENRE_TOP_BY_COUNT_SQL),
    (Q.genre_top_by_average_min_count, Q.GENRE_TOP_BY_AVERAGE_MIN_COUNT_SQL),
    (Q.genre_top_by_average_exact, Q.GENRE_TOP_BY_AVERAGE_EXACT_SQL),
    (Q.genre_rating_stats, Q.GENRE_RATING_STATS_SQL),
    (Q.genre_monthly_ratings, Q.GENRE_MONTHLY_RATINGS_SQL),
    (Q.movie_monthly_ratings, Q.MOVIE_MONTHLY_RATINGS_SQL),
    (Q.user_genre_affinity, Q.USER_GENRE_AFFINITY_SQL),
    (Q.movie_rating_histogram, Q.MOVIE_RATING_HISTOGRAM_SQL),
    (Q.release_year_stats, Q.RELEASE_YEAR_STATS_SQL),
    (Q.duplicate_titles, Q.DUPLICATE_TITLES_SQL),
    (Q.orphan_ratings, Q.ORPHAN_RATINGS_SQL),
    (Q.unrated_movies, Q.UNRATED_MOVIES_SQL),
    (Q.user_rated_movies, Q.USER_RATED_MOVIES_SQL),
    (Q.user_rating_profile, Q.USER_RATING_PROFILE_SQL),
    (Q.first_movies_user_lists, Q.FIRST_MOVIES_USER_LISTS_SQL),
    (Q.ratings_exact_duplicates, Q.RATINGS_EXACT_DUPLICATES_SQL),
    (Q.ratings_missing_counts, Q.RATINGS_MISSING_COUNTS_SQL),
    (Q.rating_scale_drift, Q.RATING_SCALE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
