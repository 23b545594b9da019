"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.workspace import new_work_dir, write_and_read


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the least of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Returns node and component, the least node it is connected with, for every linked node.

    ``links`` has columns a and b of one orderable type.  The links are rewired in
    alternation until each node hangs on its component's least one; this takes a number of
    passes that grows with the logarithm of the graph's size.  No neighbour list is ever
    gathered, so a node may have any number of links.  Links of a node with itself and
    links with a null are ignored.
    """
    work = new_work_dir(links.sparkSession, "components")
    state, seen, step = links.select("a", "b").where("a <> b").distinct(), None, 0
    while True:
        state = write_and_read(state, f"{work}/{step}")
        size = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, step = size, step + 1
        state = _smaller_to_least(_larger_to_least(state)).distinct()
