"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.sizes import store


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``label`` for every linked node; nodes share a label exactly if links join them.

    In each round every node points at the neighbour with the lowest hash (or
    at itself) and the links are redrawn between the nodes pointed at, until
    none is left.  Hashes make long chains shrink by a constant factor a
    round.  Each round is stored, so plans stay short and lost executors
    restart from files.
    """
    ranked = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    edges = store(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        up = store(both.groupBy("a").agg(F.min(ranked("b")).alias("low"))
                   .select(F.col("a").alias("from"), F.least("low", ranked("a"))["node"].alias("to")))
        if labels is None:
            labels = up.select(F.col("from").alias("node"), F.col("to").alias("label"))
        else:
            labels = store(labels.join(up, labels["label"] == up["from"], "left")
                           .select("node", F.coalesce("to", "label").alias("label")))
        ends = edges.join(up.toDF("a", "new_a"), "a").join(up.toDF("b", "new_b"), "b")
        edges = store(ends.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a <> b").distinct())
        if edges.isEmpty():
            return labels
