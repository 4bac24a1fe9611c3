"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with its component's smallest node.

    Returns (node, component).  Every round takes the smallest label among a
    node's neighbours and then that label's own label, so long chains shrink
    by more than half a round.  Labels are written after each round, which
    keeps the plan short and lets lost executors recompute one round only.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    )
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("up"))
        step = materialize(
            lower.join(up, "component").select(
                "node", F.least("component", "up").alias("component"), "was"
            )
        )
        changed = not step.filter("component <> was").isEmpty()
        labels = step.select("node", "component")
        if not changed:
            return labels
