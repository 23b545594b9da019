"""Classifying message lines as they arrive, with a spam filter fitted beforehand.

The saved filter is loaded once and applied to the stream; MLlib's fitted stages are
row-wise transformations, so the same chain scores batch and streaming input alike.
Predictions go to a Parquet file sink, whose log makes each line appear exactly once
even when the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "line_id bigint, sentence string, category string"


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The chain without its label-indexing stage (new lines need no known label)."""
    return PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])


def classify_stream(
    spark: SparkSession, model_path: str, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Scores every line file of ``source_dir``; returns the predictions written so far."""
    model = scoring_model(PipelineModel.load(model_path))
    lines = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    scored = model.transform(lines).select("line_id", "category", "predicted")
    query = (
        scored.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("line_id bigint, category string, predicted string").parquet(out_dir)
