"""Connected components of a graph of links, by hooking nodes to lower labels and shortening the paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the lowest node that it reaches.

    Each round takes the lowest label among a node and its neighbours, then the
    label of that label, so long chains halve each round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = checkpointed(both)
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        hooked = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        moved = checkpointed(hooked.join(ahead, "next").select("node", "old", F.least("next", "ahead").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
