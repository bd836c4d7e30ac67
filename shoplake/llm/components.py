"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (``a``, ``b``).

    The component is the smallest node reachable. In each round a node takes
    the smallest label among its neighbours, then that label's own label, so
    long chains need few rounds. Labels are written out between rounds; only
    whether any changed comes to the driver. Nulls, loops and repeated edges do
    no harm; an edge with a null end is ignored.
    """
    edges = edges.select("a", "b").dropna()
    pairs = saved(edges.union(edges.select("b", "a")).distinct(), "graph")
    labels = saved(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                   .select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        near = (pairs.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("lower"), F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("beyond"))
        following = saved(lower.join(jump, "lower").select(
            "node", F.least("lower", "beyond").alias("component"), "before"), "labels")
        labels = following.select("node", "component")
        if following.where("component != before").isEmpty():
            return labels
