"""Digit clustering jobs: k-means and bisecting k-means over raw pixel vectors.

Pictures with a null pixel are left out (and counted); repeated pictures stay.  The
features are the 784 grey levels in pixel order (raw, or standardised by one job; the image
id is never a feature), packed into one MLlib vector straight after the scan and cached for
the iterations.  k is chosen by silhouette (squared Euclidean) on a seeded hold-out
split of the pictures, the winner is refitted on all kept pictures, and its centroids
are saved at full precision and exported as headerless integer CSV.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import images as I
from tablelearn.operators.sampling import keyed_split_flag
from tablelearn.workspace import dealt_by_key, fit_partitions, new_work_dir, read_table, write_and_read, write_report

log = logging.getLogger("tablelearn.digit_clustering")

# Search settings: candidate cluster counts 7 to 12, 30 iterations, seed 1, and one
# hold-out split with 20% of the pictures for validation.
K_CANDIDATES = tuple(range(7, 13))
MAX_ITER = 30
SEED = 1
VALIDATION_SHARE = 0.2


@dataclass
class ClusteringInput:
    features: DataFrame
    left_out: int
    kept: int


def clustering_input(spark: SparkSession, data_dir: str) -> ClusteringInput:
    """Pictures without null pixels as ``image_id, features`` (cached), and how many were left out.

    One pass over the wide table fills the cache; the number left out is all rows minus
    the kept ones, and counting all rows reads no pixel column.
    """
    raw = read_table(spark, data_dir, "digit_pixels")
    packed = I.pack_pixels(raw)
    kept = I.with_features(packed.filter(I.null_pixels("pixels") == 0), name="plain").select("image_id", "plain")
    # The assembler keeps a vector of mostly zeros as its other values, which is smaller and faster to compare.
    # It must be told the length, as there may be no picture to take it from.
    sized = VectorSizeHint(inputCol="plain", size=I.PIXELS, handleInvalid="optimistic").transform(kept)
    kept = VectorAssembler(inputCols=["plain"], outputCol="features").transform(sized).select("image_id", "features")
    rows = raw.count()
    kept = dealt_by_key(kept, "image_id", fit_partitions(rows))
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    kept_rows = kept.count()
    left_out = rows - kept_rows
    log.info("pictures left out for null pixels: %d", left_out)
    return ClusteringInput(kept, left_out, kept_rows)


# Output schemas, also used when no picture is complete and there is nothing to cluster.
CENTROIDS_SCHEMA = "cluster int, centroid array<double>"
SCALED_SCHEMA = "cluster int, members bigint, centroid array<double>"
REPORT_SCHEMA = "k int, actual_k int, silhouette double, is_best boolean"
KMEANS_ASSIGN_SCHEMA = "image_id bigint, cluster int, distance double"
BISECTING_ASSIGN_SCHEMA = "image_id bigint, cluster int"


def _nothing_to_cluster(data: ClusteringInput) -> bool:
    if data.kept == 0:
        log.warning("no picture without null pixels: nothing to cluster")
        data.features.unpersist()
        return True
    return False


def clusterer(kind: str, k: int, max_iter: int = MAX_ITER, seed: int = SEED):
    """``kmeans`` (k-means|| start, Lloyd iterations) or ``bisecting`` (divisive) estimator."""
    if kind == "kmeans":
        return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")
    if kind == "bisecting":
        return BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")
    raise ValueError(f"unknown clusterer {kind!r}; expected kmeans or bisecting")


def silhouette(assigned: DataFrame) -> float:
    """Mean silhouette on squared Euclidean distance of ``features`` grouped by ``cluster``."""
    evaluator = ClusteringEvaluator(
        featuresCol="features", predictionCol="cluster", metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(assigned))


def actual_k(model) -> int:
    """Number of non-empty clusters of a fitted model."""
    return sum(1 for size in model.summary.clusterSizes if size > 0)


@dataclass
class Candidate:
    k: int
    actual_k: int
    silhouette: float


def standardised(fitted_on: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """All tables with ``features`` divided by their sample deviation in the first table.

    The unscaled vectors stay as ``raw``; a pixel that is the same everywhere becomes 0.  Means
    aren't subtracted: that would change no distance, but bisecting k-means finds the two halves
    of a cluster by moving its centre in proportion to its length, and can't split one at 0.
    """
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    renamed = [df.withColumnRenamed("features", "raw") for df in (fitted_on, *others)]
    model = scaler.fit(renamed[0])
    return [model.transform(df) for df in renamed]


def search_k(features: DataFrame, kind: str, ks=K_CANDIDATES, seed: int = SEED, scale: bool = False) -> list[Candidate]:
    """Fits each k on the fit part and scores it by silhouette on the validation part.

    With ``scale``, both parts are scaled by the fit part's deviations.
    """
    flagged = features.withColumn("_valid", keyed_split_flag(["image_id"], VALIDATION_SHARE, seed))
    fit_part = flagged.filter(~F.col("_valid")).select("image_id", "features")
    valid_part = flagged.filter(F.col("_valid")).select("image_id", "features")
    if scale:
        # Not cached here: MLlib then keeps plain vectors, and needn't decode cached rows in each iteration.
        fit_part, valid_part = (df.select("image_id", "features") for df in standardised(fit_part, valid_part))
    out = []
    for k in ks:
        model = clusterer(kind, k, seed=seed).fit(fit_part)
        score = silhouette(model.transform(valid_part))
        out.append(Candidate(k, actual_k(model), score))
        log.info("%s k=%d: actual k %d, validation silhouette %.4f", kind, k, out[-1].actual_k, score)
    return out


def best_candidate(candidates: list[Candidate]) -> Candidate:
    """Highest silhouette; ties go to the smaller k."""
    return sorted(candidates, key=lambda c: (-c.silhouette, c.k))[0]


def member_centroids(assigned: DataFrame) -> DataFrame:
    """``cluster, centroid``: the mean vector of each cluster's members, as doubles."""
    return assigned.groupBy("cluster").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centroid"))


def model_centroids(spark: SparkSession, model) -> DataFrame:
    """``cluster, centroid`` from a fitted model's centres (k rows, held by the model)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>")


def save_centroids(centroids: DataFrame, path: str) -> DataFrame:
    """Saves centroids at full precision (Parquet doubles) and returns them read back."""
    return write_and_read(centroids.select(F.col("cluster").cast("int"), "centroid"), path)


def export_centroids_csv(centroids: DataFrame, path: str) -> None:
    """One line per centroid, ordered by cluster: integer values cut toward zero, comma-separated."""
    line = F.concat_ws(",", F.transform(I.truncate_values("centroid"), lambda x: x.cast("string")))
    # At most a dozen rows: one ordered file.
    centroids.orderBy("cluster").select(line.alias("value")).coalesce(1).write.mode("overwrite").text(path)


def _select_k_job(spark: SparkSession, data_dir: str, kind: str) -> tuple[DataFrame, list[Candidate], Candidate | None]:
    data = clustering_input(spark, data_dir)
    if _nothing_to_cluster(data):
        return spark.createDataFrame([], CENTROIDS_SCHEMA), [], None
    try:
        candidates = search_k(data.features, kind)
        best = best_candidate(candidates)
        model = clusterer(kind, best.k).fit(data.features)
        assigned = model.transform(data.features)
        centroids = member_centroids(assigned) if kind == "bisecting" else model_centroids(spark, model)
        work = new_work_dir(spark, f"digit_{kind}_centroids")
        write_report(
            spark, f"{work}/report", left_out=data.left_out, requested_k=best.k, actual_k=actual_k(model),
            silhouette=silhouette(assigned),
        )
        saved = save_centroids(centroids, f"{work}/centroids")
        export_centroids_csv(saved, f"{work}/centroids_csv")
    finally:
        data.features.unpersist()
    return saved, candidates, best


def digit_bisecting_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means with k chosen from 7..12 by silhouette; the winner's centroids."""
    return _select_k_job(spark, data_dir, "bisecting")[0]


def digit_kmeans_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means with k chosen from 7..12 by silhouette; the winner's centres."""
    return _select_k_job(spark, data_dir, "kmeans")[0]


def scaled_clusters(features: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Bisecting k-means on standardised pixels: ``cluster, members, centroid`` and the actual k.

    Centroids are the members' mean grey levels, so they can be looked at like pictures.
    """
    (scaled,) = standardised(features)
    model = clusterer("bisecting", k).fit(scaled)
    centroids = model.transform(scaled).groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("members"), vector_to_array(Summarizer.mean(F.col("raw"))).alias("centroid")
    )
    # At most k rows.
    rows = centroids.collect()
    return features.sparkSession.createDataFrame(rows, SCALED_SCHEMA), actual_k(model)


def digit_scaled_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means on standardised pixels, so that faint pixels at the rim count like strong ones.

    k is chosen from 7..12 by silhouette.  Returns the members of each cluster and their mean picture.
    """
    data = clustering_input(spark, data_dir)
    if _nothing_to_cluster(data):
        return spark.createDataFrame([], SCALED_SCHEMA)
    try:
        best = best_candidate(search_k(data.features, "bisecting", scale=True))
        centroids, found = scaled_clusters(data.features, best.k)
    finally:
        data.features.unpersist()
    work = new_work_dir(spark, "digit_scaled_centroids")
    write_report(spark, f"{work}/report", left_out=data.left_out, requested_k=best.k, actual_k=found)
    return write_and_read(centroids, f"{work}/centroids")


def digit_k_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate k of the bisecting search: actual k, validation silhouette, winner."""
    data = clustering_input(spark, data_dir)
    if _nothing_to_cluster(data):
        return spark.createDataFrame([], REPORT_SCHEMA)
    try:
        candidates = search_k(data.features, "bisecting")
    finally:
        data.features.unpersist()
    best = best_candidate(candidates)
    rows = [(c.k, c.actual_k, c.silhouette, c.k == best.k) for c in candidates]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def digit_kmeans_assign(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each complete picture's nearest k-means centre (k = 10) and its distance to it."""
    data = clustering_input(spark, data_dir)
    if _nothing_to_cluster(data):
        return spark.createDataFrame([], KMEANS_ASSIGN_SCHEMA)
    model = clusterer("kmeans", k).fit(data.features)
    centres = model_centroids(spark, model)
    assigned = model.transform(data.features).select(
        "image_id", F.col("cluster").cast("int").alias("cluster"), vector_to_array("features").alias("v")
    )
    # k centres of 784 values: a bounded table, broadcast to every task.
    joined = assigned.join(F.broadcast(centres), "cluster")
    squared = F.aggregate(
        F.zip_with("v", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    out = joined.select("image_id", "cluster", F.sqrt(squared).alias("distance"))
    result = write_and_read(out, f"{new_work_dir(spark, 'digit_kmeans_assign')}/assigned")
    data.features.unpersist()
    return result


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Per cluster of ``cluster, distance`` rows: members, mean and largest distance.

    Reduced map-side per cluster, so a cluster holding most of the pictures reaches the
    final task as one partial row per map task.
    """
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def digit_cluster_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Size and spread of each of the ten k-means clusters: how tight each group of digits is."""
    return cluster_profile(digit_kmeans_assign(spark, data_dir, k))


def digit_bisecting_assign(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Each complete picture's leaf in a bisecting k-means tree with up to twelve leaves."""
    data = clustering_input(spark, data_dir)
    if _nothing_to_cluster(data):
        return spark.createDataFrame([], BISECTING_ASSIGN_SCHEMA)
    model = clusterer("bisecting", k).fit(data.features)
    out = model.transform(data.features).select("image_id", F.col("cluster").cast("int").alias("cluster"))
    work = new_work_dir(spark, "digit_bisecting_assign")
    write_report(spark, f"{work}/report", left_out=data.left_out, requested_k=k, actual_k=actual_k(model))
    result = write_and_read(out, f"{work}/assigned")
    data.features.unpersist()
    return result
