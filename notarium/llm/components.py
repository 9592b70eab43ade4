"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notarium.session import cut_lineage


def _toward_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest node among itself and its neighbours.

    ``smaller_only`` considers (and moves) only the neighbours below a node, otherwise only those above
    it are moved. Both forms keep the components and shorten the paths.
    """
    if smaller_only:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    lowest = sides.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    moved = sides.join(lowest, "node")
    if smaller_only:
        ends = moved.select(F.col("other").alias("a"), F.col("lowest").alias("b")).union(lowest.toDF("a", "b"))
    else:
        ends = moved.where("other > node").select(F.col("other").alias("a"), F.col("lowest").alias("b"))
    return ends.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two columns of comparable ids) with their component's smallest node.

    Returns (node, component) for every node that has a link to another one. The table of links is
    relinked toward the smallest nodes until it no longer changes, which takes a number of rounds that
    grows with the logarithm of the longest path; each round is written to the checkpoint folder, and
    only two numbers per round reach the driver. Null ends and links of a node to itself are ignored.
    """
    current = cut_lineage(links.toDF("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = cut_lineage(_toward_smallest(_toward_smallest(current, False), True), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
