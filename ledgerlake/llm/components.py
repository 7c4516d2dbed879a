"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to the smallest node
    it can reach, as ``(node, component)``.

    Each pass gives a node the smallest label among its neighbours and then
    that label's own label, so the number of passes grows with the logarithm
    of the longest path.  Labels are minima in a group-by, combined before the
    shuffle, and all state stays in Spark.  Rows with a NULL end are ignored;
    no links give no rows.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = links.union(links.select("b", "a"))
    # A link from each node to itself keeps its own label in the minimum, and
    # brings along the label that it had before.
    arcs = settled(both.union(both.select("a", F.col("a").alias("b"))).distinct())
    labels = settled(arcs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    while True:
        own = F.when(F.col("a") == F.col("b"), F.col("component"))
        near = settled(
            arcs.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"), F.min(own).alias("was"))
        )
        hop = near.select(F.col("node").alias("near"), F.col("near").alias("component"))
        labels = settled(near.join(hop, "near").select("node", "component", "was"))
        if labels.where("component <> was").isEmpty():
            return labels.select("node", "component")
