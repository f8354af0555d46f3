"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of edges (a, b).

    Each round a node takes the smallest label among its neighbours and then that label's own
    label, so paths halve.  Every round is written out; nothing but the number of changes is
    collected.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        of = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        found = written(stepped.join(of, "next").select("node", F.col("beyond").alias("component"), (F.col("beyond") != F.col("component")).alias("changed")), "labels")
        labels = found.drop("changed")
        if found.where("changed").isEmpty():
            return labels
