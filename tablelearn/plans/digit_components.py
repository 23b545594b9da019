"""Principal components of the digit pictures: few directions that hold most of their variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import images as I
from tablelearn.workspace import new_work_dir, read_table, spread, write_and_read, write_report

#: Share of the total variance that the kept components hold together, at least.
MIN_SHARE = 0.95

COMPONENTS_SCHEMA = "component int, variance double, share double, cumulative_share double, loadings array<double>"


@dataclass
class Components:
    table: DataFrame  #: one row per kept component, largest variance first
    coordinates: DataFrame  #: ``image_id, coordinates``: every picture on the kept components
    kept: int


def principal_components(features: DataFrame, min_share: float = MIN_SHARE) -> Components:
    """The fewest eigenvectors of the sample covariance of ``features`` that hold ``min_share`` of its variance.

    MLlib sums the covariance matrix over all tasks; only that matrix, whose size is the number of
    pixels squared, reaches the driver.  Without two rows that differ there are no components.
    Coordinates are those of the raw pictures, not moved to the mean.
    """
    spark = features.sparkSession
    variances = np.zeros(0)
    if features.count() > 1:
        variances = features.agg(Summarizer.variance(F.col("features")).alias("v")).first().v.toArray()
    total = float(variances.sum())
    if total <= 0:
        nothing = features.limit(0).select("image_id", F.array().cast("array<double>").alias("coordinates"))
        return Components(spark.createDataFrame([], COMPONENTS_SCHEMA), nothing, 0)
    model = PCA(k=len(variances), inputCol="features", outputCol="projected").fit(features)
    shares = model.explainedVariance.toArray()
    reached = np.cumsum(shares)
    kept = min(int(np.searchsorted(reached, min_share)) + 1, len(shares))
    loadings = model.pc.toArray()
    rows = [
        (i + 1, float(shares[i] * total), float(shares[i]), float(reached[i]), loadings[:, i].tolist()) for i in range(kept)
    ]
    coordinates = F.slice(vector_to_array("projected"), 1, kept).alias("coordinates")
    return Components(
        spark.createDataFrame(rows, COMPONENTS_SCHEMA), model.transform(features).select("image_id", coordinates), kept
    )


def digit_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directions that hold 95% of the pictures' variance, and every picture's place on them.

    Clustering then needs far fewer numbers for each picture than pixels.  Pictures with a null
    pixel are left out.  The coordinates are written beside the returned table.
    """
    pictures = spread(read_table(spark, data_dir, "digit_pixels"))
    features = I.with_features(I.complete_pictures(pictures)).select("image_id", "features")
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = principal_components(features)
        work = new_work_dir(spark, "digit_components")
        found.coordinates.write.parquet(f"{work}/coordinates")
        write_report(spark, f"{work}/report", pictures=features.count(), components=found.kept)
        return write_and_read(found.table, f"{work}/components")
    finally:
        features.unpersist()
