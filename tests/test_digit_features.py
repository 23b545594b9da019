"""Clustering on standardised pixels and principal components, against NumPy and planted pictures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F

from tablelearn.operators import images as I
from tablelearn.plans import digit_clustering as C
from tablelearn.plans import digit_components as P
from tests.conftest import read_beside


def pictures(folder: str, spark) -> np.ndarray:
    """The complete pictures of a folder, as rows of pixels."""
    rows = I.complete_pictures(spark.read.parquet(f"{folder}/digit_pixels.parquet")).select("pixels").collect()
    return np.array([r.pixels for r in rows], float)


def test_scaled_clusters_cover_all_pictures_in_grey_levels(spark, sf001):
    raw = pictures(sf001, spark)
    table = C.digit_scaled_select_k(spark, sf001)
    rows = table.collect()
    members = np.array([r.members for r in rows])
    centroids = np.array([r.centroid for r in rows])
    assert members.sum() == len(raw)
    assert np.allclose(members @ centroids / len(raw), raw.mean(axis=0))
    deviation = raw.std(axis=0, ddof=1)
    scaled = (centroids - raw.mean(axis=0))[:, deviation > 0] / deviation[deviation > 0]
    assert members @ (scaled**2).sum(axis=1) / (len(raw) - 1) > 0.15 * (deviation > 0).sum()
    report = read_beside(spark, table, "report").first()
    everything = spark.read.parquet(f"{sf001}/digit_pixels.parquet").count()
    assert report.left_out == everything - len(raw) and report.requested_k in range(7, 13)
    assert report.actual_k == len(rows)


def test_pictures_are_kept_without_their_zeros(spark, sf0001):
    data = C.clustering_input(spark, sf0001)
    rows = data.features.orderBy("image_id").collect()
    data.features.unpersist()
    assert sum(isinstance(r.features, SparseVector) for r in rows) > 0.9 * len(rows)
    assert (sorted(r.features.toArray().tolist() for r in rows)) == sorted(pictures(sf0001, spark).tolist())


def test_no_complete_picture_gives_no_clusters(spark, tmp_path):
    columns = [F.lit(None if i == 5 else i % 256).cast("int").alias(c) for i, c in enumerate(I.pixel_columns())]
    spark.range(3).select(F.col("id").alias("image_id"), *columns).write.parquet(f"{tmp_path}/digit_pixels.parquet")
    assert C.digit_kmeans_assign(spark, str(tmp_path)).collect() == []


def test_scaling_makes_faint_pixels_count(spark):
    # Made-up points: the groups differ only in the faint second value; the first is loud noise.
    rng = np.random.default_rng(1)
    rows = [(i, [float(rng.normal(0, 100)), i % 2 + float(rng.normal(0, 0.01)), 7.0]) for i in range(400)]
    points = I.with_features(spark.createDataFrame(rows, "image_id long, pixels array<double>")).select("image_id", "features")
    found, actual = C.scaled_clusters(points, 2)
    assert actual == 2
    table = {round(r.centroid[1]): r for r in found.collect()}
    assert {k: r.members for k, r in table.items()} == {0: 200, 1: 200} and table[0].centroid[2] == 7.0


def test_components_equal_the_eigenvectors_of_the_covariance(spark, sf001):
    raw = pictures(sf001, spark)
    table = P.digit_principal_components(spark, sf001)
    rows = sorted(table.collect())
    values = np.linalg.eigvalsh(np.cov(raw, rowvar=False))[::-1]
    shares = np.cumsum(values) / values.sum()
    assert len(rows) == np.argmax(shares >= 0.95) + 1
    assert np.allclose([r.variance for r in rows], values[: len(rows)])
    assert np.allclose([r.cumulative_share for r in rows], shares[: len(rows)])
    loadings = np.array([r.loadings for r in rows])
    assert np.allclose(loadings @ loadings.T, np.eye(len(rows)), atol=1e-8)
    placed = np.array([r.coordinates for r in read_beside(spark, table, "coordinates").collect()])
    assert len(placed) == len(raw) and np.allclose(placed.var(axis=0, ddof=1), values[: len(rows)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_components_without_variance(spark, rows):
    points = I.with_features(spark.createDataFrame(rows, "image_id long, pixels array<double>"))
    found = P.principal_components(points)
    assert found.table.count() == found.coordinates.count() == found.kept == 0


def test_scaled_pictures_are_not_cached_before_a_fit(spark, monkeypatch):
    # MLlib keeps plain vectors for its iterations only of a table that isn't cached already.
    levels, clusterer = [], C.clusterer

    def watched(*args, **settings):
        estimator = clusterer(*args, **settings)
        fit = estimator.fit
        estimator.fit = lambda table: levels.append(table.storageLevel) or fit(table)
        return estimator

    monkeypatch.setattr(C, "clusterer", watched)
    rows = [(i, Vectors.dense([i % 2 * 9.0, i % 3])) for i in range(40)]
    features = spark.createDataFrame(rows, ["image_id", "features"])
    C.search_k(features, "bisecting", ks=(2,), scale=True)
    C.scaled_clusters(features, 2)
    assert len(levels) == 2 and not any(level.useMemory for level in levels)
