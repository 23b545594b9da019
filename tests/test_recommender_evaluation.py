"""Similar movies, hidden ratings and the yearly test of the recommender."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tablelearn.plans.similar_movies import most_similar, similar_movies


@pytest.mark.parametrize("block", [10**6, 40])
def test_similar_movies_equal_brute_force(spark, tmp_path, block):
    rng = np.random.default_rng(3)
    vectors = {int(i) * 7: rng.normal(size=4).round(1).tolist() for i in range(120)}
    # Equal directions tie; a vector of zeros is like nothing.
    vectors |= {2**40: vectors[7], 2**40 + 1: [2 * x for x in vectors[7]], 5000: [0.0] * 4}
    table = spark.createDataFrame([*vectors.items()], "movie_id long, factors array<double>").repartition(3)
    found = defaultdict(list)
    for r in sorted(most_similar(table, str(tmp_path), k=5, block=block).collect()):
        found[r.movie_id].append((r.rank, r.similar_movie_id, r.similarity))

    def cosine(a, b):
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return round(float(np.dot(a, b) / size), 6) + 0.0 if size else 0.0

    for movie, own in vectors.items():
        best = sorted((-cosine(own, v), other) for other, v in vectors.items() if other != movie)[:5]
        assert [(rank, other) for rank, other, _ in found[movie]] == [(i, other) for i, (_, other) in enumerate(best, 1)]
        assert np.allclose([s for *_, s in found[movie]], [-s for s, _ in best], atol=2e-6)


def test_similar_movies_are_rated_catalogue_movies(spark, sf0001):
    rows = similar_movies(spark, sf0001).collect()
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{sf0001}/movies.parquet").collect()}
    rated = {r.movie_id for r in spark.read.parquet(f"{sf0001}/movie_ratings.parquet").where("rating between 0.5 and 5").collect()}
    taking_part = titles.keys() & rated
    assert Counter(r.movie_id for r in rows) == dict.fromkeys(taking_part, min(10, len(taking_part) - 1))
    assert all(r.similar_title == titles[r.similar_movie_id] and r.movie_id != r.similar_movie_id for r in rows)
