"""Hand-sized cases for the rating operators and the current-rating upsert laws."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tablelearn.operators import ratings as R
from tablelearn.plans.current_ratings import current_ratings, upsert_ratings


@pytest.fixture()
def tiny(spark):
    items = spark.createDataFrame(
        [(1, "Alpha", "Action|Drama"), (2, "Beta", "Drama"), (3, "Alpha", "Comedy"), (4, "Gamma", "Live-Action"), (5, "Delta", "Western")],
        "movie_id long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(10, 1, 4.0, 1), (11, 1, 5.0, 2), (10, 2, 3.0, 3), (11, 2, 3.0, 4), (12, 2, 3.0, 5), (12, 3, 1.5, 6), (12, 4, 5.0, 7), (13, 99, 2.0, 8)],
        "user_id long, movie_id long, rating double, rated_epoch long",
    )
    return ratings, items


def test_join_drops_unknown_movies(tiny):
    ratings, items = tiny
    assert R.rated_movies(ratings, items).count() == 7


def test_top_titles_merge_shared_titles(tiny):
    ratings, items = tiny
    got = [(r.title, r.count_ratings, r.average_rating) for r in R.top_titles(ratings, items, 3).orderBy("rank").collect()]
    assert got == [("Alpha", 3, 3.5), ("Beta", 3, 3.0), ("Gamma", 1, 5.0)]


def test_more_ratings_are_grouped_in_more_parts(tiny, monkeypatch):
    ratings, items = tiny
    monkeypatch.setattr(R, "RATINGS_PER_PART", 1)
    found = R.user_genre_months(ratings.unionByName(ratings), items)
    assert found.rdd.getNumPartitions() == 16
    assert {(r.user_id, r.genre): (r.n, r.total) for r in found.collect()} == {
        (10, "Action"): (2, 8.0), (10, "Drama"): (4, 14.0), (11, "Action"): (2, 10.0), (11, "Drama"): (4, 16.0),
        (12, "Drama"): (2, 6.0), (12, "Comedy"): (2, 3.0), (12, "Live-Action"): (2, 10.0),
    }


def test_genre_counts(tiny):
    _, items = tiny
    got = {r.genre: r.occurrences for r in R.genre_counts(items).collect()}
    assert got == {"Drama": 2, "Action": 1, "Comedy": 1, "Live-Action": 1, "Western": 1}


def test_substring_and_exact_membership(tiny):
    ratings, items = tiny
    sub = R.rank_titles_by_genre(R.substring_genres(items), ratings, items, "average")
    exact = R.rank_titles_by_genre(R.movie_genres(items), ratings, items, "average_count")
    action_sub = [(r.title, r.count_ratings, r.average_rating) for r in sub.filter("genre = 'Action'").orderBy("rank").collect()]
    action_exact = [r.title for r in exact.filter("genre = 'Action'").orderBy("rank").collect()]
    assert action_sub == [("Gamma", 1, 5.0), ("Alpha", 2, 4.5)]
    assert action_exact == ["Alpha"]


def test_drama_by_average_and_by_count(tiny):
    ratings, items = tiny
    membership = R.movie_genres(items)
    by_avg = R.rank_titles_by_genre(membership, ratings, items, "average").filter("genre = 'Drama'").orderBy("rank")
    by_cnt = R.rank_titles_by_genre(membership, ratings, items, "count").filter("genre = 'Drama'").orderBy("rank")
    assert [(r.title, r.count_ratings, r.average_rating) for r in by_avg.collect()] == [("Alpha", 2, 4.5), ("Beta", 3, 3.0)]
    assert [r.title for r in by_cnt.collect()] == ["Beta", "Alpha"]


def test_empty_genre_matches_every_movie(spark):
    items = spark.createDataFrame([(1, "A", "Drama|"), (2, "B", "Comedy"), (3, "C", "Music|Musical")], "movie_id long, title string, genres string")
    got = {(r.movie_id, r.genre) for r in R.substring_genres(items).collect()}
    assert {(1, ""), (2, ""), (3, "")} <= got
    assert (3, "Music") in got and (3, "Musical") in got
    assert (1, "Musical") not in got


def test_first_movies_user_lists_keeps_null_user(spark, tiny):
    ratings, items = tiny
    got = {r.user_id: r.movie_ids for r in R.first_movies_user_lists(ratings, items, 100).collect()}
    assert got == {10: [1, 2], 11: [1, 2], 12: [2, 3, 4], None: [5]}


def test_movie_raters_right_join_law(tiny):
    ratings, items = tiny
    rows = R.movie_raters(ratings, items).collect()
    assert {r.movie_id for r in rows} == {1, 2, 3, 4, 5}
    assert [r.user_id for r in rows if r.movie_id == 5] == [None]
    assert len(rows) == 7 + 1


def test_validity_rules(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 5.0, 3.5, 0.0, -1.0, 3.25, 4.7, 5.5, 10.0, None, float("nan")]], "rating double")
    got = [r.ok for r in df.select(R.is_valid_rating("rating").alias("ok")).collect()]
    assert got == [True, True, True] + [False] * 8


def test_approx_median_within_rank_error(spark):
    values = [0.5] * 7 + [3.0] * 5 + [5.0] * 9 + [2.5]
    ratings = spark.createDataFrame([(1, 1, v, i) for i, v in enumerate(values)], "user_id long, movie_id long, rating double, rated_epoch long")
    movies = spark.createDataFrame([(1, "A", "X")], "movie_id long, title string, genres string")
    row = R.approx_movie_median(ratings, movies).first()
    ordered = sorted(values)
    n = len(values)
    target = math.ceil(n / 2)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == row.median_rating]
    assert row.ratings == n
    assert any(abs(rk - target) <= max(1, 0.01 * n) for rk in ranks)


EVENTS = [
    # (user, movie, rating, epoch): made-up events with a late row, a tie on time, repeats
    # and invalid values.
    (1, 1, 3.0, 100),
    (1, 1, 4.0, 200),
    (1, 1, 2.0, 150),
    (1, 1, 5.0, 200),
    (1, 1, 5.0, 200),
    (1, 2, None, 300),
    (1, 2, 1.0, 100),
    (2, 1, float("nan"), 50),
    (2, 1, 7.0, 60),
    (2, 2, 4.5, 10),
]


def test_latest_rating_rules(spark):
    df = spark.createDataFrame(EVENTS, "user_id long, movie_id long, rating double, rated_epoch long")
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_epoch, r.versions) for r in R.latest_rating_per_pair(df).collect()}
    assert got == {(1, 1): (5.0, 200, 5), (1, 2): (1.0, 100, 1), (2, 2): (4.5, 10, 1)}


def test_upsert_any_batches_any_order_and_replay(spark, tmp_path):
    schema = "user_id long, movie_id long, rating double, rated_epoch long"
    whole = spark.createDataFrame(EVENTS, schema)
    expected = sorted(as_output_rows(R.latest_rating_per_pair(whole)))
    splits = [EVENTS[:3], EVENTS[3:7], EVENTS[7:]]
    for n, order in enumerate(itertools.islice(itertools.permutations(range(3)), 3)):
        table = str(tmp_path / f"t{n}")
        assert current_ratings(spark, table).count() == 0
        for i in [*order, order[0]]:
            before = {f: f.stat().st_mtime_ns for f in tmp_path.glob(f"t{n}/*/*.parquet") if f.parent.name != f"batch=b{i}"}
            upsert_ratings(spark.createDataFrame(splits[i], schema), table, f"b{i}")
            # What other batches wrote stays as it is.
            assert before.items() <= {f: f.stat().st_mtime_ns for f in tmp_path.glob(f"t{n}/*/*.parquet")}.items()
        assert sorted(as_output_rows(current_ratings(spark, table))) == expected


def as_output_rows(df):
    return [(r.user_id, r.movie_id, r.rating, r.versions) for r in df.select("user_id", "movie_id", "rating", "versions").collect()]


def test_exact_duplicates_nan_equals_nan(spark):
    rows = [(1, 1, float("nan"), 5), (1, 1, float("nan"), 5), (1, 1, None, 5), (1, 1, None, 5), (1, 1, 3.0, 5)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_epoch long")
    got = R.exact_duplicates(df)
    assert got.count() == 3
    assert got.agg(F.sum("copies")).first()[0] == 5
