"""Tables that grow by batches, each in a folder of its own.

A batch is reduced by key before it is written, and the batches are combined by key when the
table is read, so a small batch costs little however large the table is.  A batch that is
written again, for example after a stream restarts, replaces itself and counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, table_dir: str, name: str) -> None:
    """Writes the rows of one batch; ``name`` must be the same whenever the batch is repeated."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={name}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all batches so far, none if nothing has been written."""
    columns = spark.createDataFrame([], schema).columns
    try:
        return spark.read.schema(schema).parquet(table_dir).select(*columns)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
