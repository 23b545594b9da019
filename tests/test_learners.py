"""Learners on planted data with known structure, hand-computed metrics, and model laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tablelearn.operators import images as I
from tablelearn.plans import digit_clustering as C
from tablelearn.plans import spam_filter as S

# Made-up messages: every third line is an advert, the rest are ordinary notes.
PLANTED_MESSAGES = """
SELECT id AS line_id,
       concat(if(id % 3 = 0, 'WIN a free prize!', 'See you at lunch,'), ' note', id % 7) AS sentence,
       if(id % 3 = 0, 'spam', 'nospam') AS category, id % 5 = 0 AS is_test
FROM range(300)
"""

PLANTED_POINTS = """
SELECT id AS image_id, id % 9 AS label,
       transform(sequence(0, 15), j -> CAST(if(j = id % 9, 200, 0) + pmod(xxhash64(id, j), 20) AS DOUBLE)) AS pixels
FROM range(900)
"""

PLANTED_RATINGS = """
SELECT u.id AS user_id, i.id AS movie_id,
       3 + sin(u.id) * cos(i.id) + cos(u.id) * sin(2 * i.id) AS rating, 0L AS rated_epoch
FROM range(200) u JOIN range(100) i ON true
"""


def test_misclassified_lines_match_confusion_counts(spark, sf001):
    comparison = {r.model: r.fp + r.fn for r in S.spam_filter_comparison(spark, sf001).collect()}
    wrong = S.spam_filter_misclassified(spark, sf001)
    assert wrong.filter(F.col("predicted") == F.col("category")).count() == 0
    counts = {r.model: r.n for r in wrong.groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {m: counts.get(m, 0) for m in comparison} == comparison


def test_saved_chain_predicts_the_same(spark, tmp_path):
    docs = spark.sql(PLANTED_MESSAGES)
    model = S.fit_spam_filter(docs.filter(~F.col("is_test")), ["a"], "svm")
    S.save_spam_filter(model, str(tmp_path / "m"))
    testing = docs.filter(F.col("is_test")).select("line_id", "sentence")
    before = {r.line_id: r.predicted for r in S.classify(model, testing).collect()}
    after = {r.line_id: r.predicted for r in S.classify(S.load_spam_filter(str(tmp_path / "m")), testing).collect()}
    assert before == after


def test_naive_bayes_is_closed_form(spark):
    df = spark.createDataFrame(
        [(Vectors.dense([2.0, 0.0]), 0.0), (Vectors.dense([1.0, 1.0]), 0.0), (Vectors.dense([0.0, 3.0]), 1.0)],
        ["features", "label"],
    )
    model = S.classifier("bayes").fit(df)
    assert np.allclose(np.exp(model.pi.toArray()), [0.6, 0.4])
    assert np.allclose(np.exp(model.theta.toArray()), [[2 / 3, 1 / 3], [0.2, 0.8]])


@pytest.mark.parametrize(
    "points,expected",
    [
        ([(0, 0, 0), (0, 2, 0), (10, 0, 1), (10, 2, 1)], 1 - 4 / 102),
        ([(0, 0, 0), (0, 2, 0), (10, 0, 1)], 0.640513),
    ],
)
def test_silhouette_uses_squared_distance(spark, points, expected):
    df = spark.createDataFrame([(Vectors.dense([x, y]), c) for x, y, c in points], ["features", "cluster"])
    assert C.silhouette(df) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("kind", ["bisecting", "kmeans"])
def test_k_search_finds_planted_clusters(spark, kind):
    points = I.with_features(spark.sql(PLANTED_POINTS)).select("image_id", "features").persist()
    candidates = C.search_k(points, kind)
    best = C.best_candidate(candidates)
    assert best.k == 9
    assert best.silhouette > 0.95
    points.unpersist()


def test_centroids_are_member_means_and_export_truncates(spark, tmp_path):
    points = I.with_features(spark.sql(PLANTED_POINTS)).select("image_id", "features")
    model = C.clusterer("bisecting", 9).fit(points)
    assigned = model.transform(points)
    saved = C.save_centroids(C.member_centroids(assigned), str(tmp_path / "c"))
    rows = {r.cluster: np.array(r.centroid) for r in saved.collect()}
    members = {}
    for r in assigned.select("cluster", "features").collect():
        members.setdefault(r.cluster, []).append(r.features.toArray())
    for c, vs in members.items():
        assert np.allclose(rows[c], np.mean(vs, axis=0))
    C.export_centroids_csv(saved, str(tmp_path / "csv"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "csv")).collect()]
    assert len(lines) == len(rows)
    first = [int(v) for v in lines[0].split(",")]
    assert first == [int(x) for x in rows[0]]


def test_cluster_profile_equals_brute_force(spark):
    rows = [(i, i % 3, float(i % 7) * 0.5) for i in range(50)] + [(50, 3, 0.0)]
    got = {
        r.cluster: (r.members, r.mean_distance, r.max_distance)
        for r in C.cluster_profile(spark.createDataFrame(rows, "image_id long, cluster int, distance double")).collect()
    }
    for c in range(4):
        ds = [d for _, cl, d in rows if cl == c]
        assert got[c][0] == len(ds)
        assert got[c][1] == pytest.approx(sum(ds) / len(ds))
        assert got[c][2] == max(ds)
