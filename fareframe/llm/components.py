"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareframe.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number reachable from each one: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``.  Every node starts with the smallest of itself and its
    neighbours; in each step it takes the smallest label around it, then that label's own label, so
    that chains shorten by doubling.  A hub costs one aggregated row per task, and each step is
    written to shared storage, so a lost executor repeats one step at most.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = save(both.where("a <> b").distinct(), "links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    labels = save(labels.withColumn("changed", F.lit(True)), "components")
    while not labels.where("changed").isEmpty():
        around = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("around"))
        )
        lower = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "around").alias("lower")
        )
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        labels = save(
            lower.join(onward, "lower").select(
                "node",
                F.least("lower", "onward").alias("component"),
                (F.least("lower", "onward") < F.col("before")).alias("changed"),
            ),
            "components",
        )
    return labels.select("node", "component")
