"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    In each round a node takes the lowest label next door, passes it on to the
    node that it was labelled with, and follows its label one step.  Labels halve
    their distance to the smallest node, so rounds grow with the logarithm of the
    longest path.  Every round is written out.
    """
    both = edges.where("a <> b").select("a", "b")
    both = stage(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")), "labels")
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while before is not None:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
        offers = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "low").alias("low"))
        offers = offers.select("node", "low").unionByName(offers.select(F.col("component").alias("node"), "low"))
        taken = offers.groupBy("node").agg(F.min("low").alias("component"))
        after = taken.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stage(taken.join(after, "component").select("node", F.col("next").alias("component")), "labels")
        now = labels.agg(total).first()[0]
        if now == before:
            break
        before = now
    return labels
