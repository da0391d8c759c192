"""Connected components of a large link table, by alternating star contractions.

Every step is a grouped minimum and a join, so no node's links have to fit in
one task, and the number of steps grows with the logarithm of the longest
chain. Each step is checkpointed, which keeps the plan short and lets a lost
executor's work be redone from shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Points the neighbours of every node (only the larger ones, or itself and the smaller ones) to the least of them."""
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Returns `node`, `root` for each node of `links` (columns a, b): the least node reachable from it.

    Links from a node to itself and repeated links change nothing; an empty
    table gives an empty table.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = _toward_minimum(_toward_minimum(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = now
