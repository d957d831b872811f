"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``).

    Each round merges every node into the neighbour with the most links, or
    keeps it if it has more itself, and joins the links of merged nodes. A hub
    swallows all its neighbours in one round, and ties are broken by a new
    order each time, so few rounds remain for long chains.
    """
    edges, labels, turn = links.select("a", "b"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        weight = both.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("n"))
        order = F.struct("n", F.xxhash64("b", F.lit(turn)).alias("tie"), "b")
        closed = both.join(weight, "b").unionByName(weight.select("b", F.col("b").alias("a"), "n"))
        step = stored(
            closed.groupBy(F.col("a").alias("node")).agg(F.max(order)["b"].alias("target")), "merged-nodes"
        )
        if labels is None:
            labels = step.select("node", F.col("target").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "target")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("target", "component").alias("component")
            )
        to_a, to_b = (step.select(F.col("node").alias(c), F.col("target").alias(f"to_{c}")) for c in "ab")
        edges = stored(
            edges.join(to_a, "a")
            .join(to_b, "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .filter("a != b")
            .distinct(),
            "links-between-components",
        )
        turn += 1
        if edges.isEmpty():
            return stored(labels, "components")
