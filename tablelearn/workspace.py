"""Where jobs read their tables and write what they produce.

Jobs that write tables, models or stream state put them in a fresh folder under the
cluster's shared ``spark.checkpoint.dir``.  That setting is read from the session; only
on a local master with no setting does the library fall back to a new local folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session.

    Falls back to a new local folder only when the master is local and nothing is set,
    and records it in the session so that RDD and stream checkpoints use it as well.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running jobs"
        )
    local = tempfile.mkdtemp(prefix="tablelearn-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder name that no other run uses, under the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base}/tablelearn/{job}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and read it back, cutting the lineage behind it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def release_finished_steps(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and cached data that no table or model in use needs.

    Spark does so when the driver collects garbage.  A driver with memory to spare may not do that
    for many minutes, while a job that fits one model after another fills the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def write_report(spark: SparkSession, path: str, **values: object) -> None:
    """Writes what a job has to tell besides its result as a table of one row; None becomes a null."""
    types = {bool: "boolean", int: "bigint", float: "double", str: "string", type(None): "double"}
    schema = ", ".join(f"{name} {types[type(value)]}" for name, value in values.items())
    spark.createDataFrame([tuple(values.values())], schema).write.parquet(path)


# Rows that a model is fitted on are dealt into at least so many partitions, and into more so that
# none has many more rows than this.  Fits may depend on how rows are dealt, so the number follows
# the rows, and neither the number of cores nor the layout of files.
FIT_PARTITIONS = 8
ROWS_PER_FIT_PARTITION = 50_000


def fit_partitions(rows: int, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> int:
    """Partitions for fitting a model on so many rows."""
    return max(FIT_PARTITIONS, -(-rows // rows_per_partition))


def parts_for(df: DataFrame, rows_per_part: int) -> int:
    """Partitions to deal a table into, so that a task's memory doesn't follow the table's size.

    The rows are counted; for a table straight from Parquet files that reads no column.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_part))


def dealt_by_key(df: DataFrame, key: str, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Rows dealt by their key into a number of sorted partitions, alike on any cluster."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartitions ``df`` only when it has fewer partitions than the cluster has cores.

    Small inputs (one file, one row group) scan as a single partition; before CPU-heavy
    per-row work or iterative training that would run on one core.  Large inputs already
    have enough partitions and pass through untouched, so no shuffle is added at scale.
    Meant for inputs read straight from files (scans, projections, filters): asking a
    plan that contains a shuffle for its partition count would run that shuffle first.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
