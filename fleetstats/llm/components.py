"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b): columns ``node`` and ``component``.

    Each round takes over the smallest label among a node's neighbours and then the
    label of that label, so long chains shrink by half or more. Labels are stored
    after every round. Rows with a NULL end and repeated edges change nothing.
    """
    known = edges.where("a IS NOT NULL AND b IS NOT NULL")
    ties = stored(known.select("a", "b").union(known.select("b", "a")).distinct(), "edges")
    labels = stored(ties.groupBy("a").agg(F.min("b").alias("l")).select("a", F.least("a", "l").alias("l")), "labels")
    while True:
        near = ties.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("l").alias("near"))
        closer = labels.join(near, "a").select("a", "l", F.least("l", "near").alias("m"))
        jump = labels.select(F.col("a").alias("m"), F.col("l").alias("beyond"))
        moved = closer.join(jump, "m").select("a", F.least("m", "beyond").alias("l"), (F.least("m", "beyond") != F.col("l")).alias("new"))
        moved = stored(moved, "labels")
        labels = moved.select("a", "l")
        if not moved.where("new").take(1):
            return labels.select(F.col("a").alias("node"), F.col("l").alias("component"))
