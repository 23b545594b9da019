"""tablelearn: Spark jobs for text classification, picture clustering and movie ratings.

Every job is a function from a ``SparkSession`` and a folder of Parquet tables to a
DataFrame.  The heavy lifting is expressed with DataFrame operators and MLlib so that
Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["workspace"]
