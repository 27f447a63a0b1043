"""Fixity audit of replicated web archives with hash trees.

Every replica of an archive gets a tree: records are hashed, the hashes of
each range of offsets are hashed in order, and so on up to one root.  Where
the roots of two replicas differ, the audit descends into the ranges that
differ and nowhere else, down to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.sizes import store

# Bytes in a lowest range, and ranges under each node; LEVELS trees cover archives of 4 TiB.
RANGE, FANOUT, LEVELS = 1 << 18, 16, 6


def hash_tree(records: DataFrame) -> DataFrame:
    """The nodes of each replica's tree: ``archive``, ``replica``, ``level``, ``node``, ``digest``.

    ``records`` has ``archive``, ``replica``, ``offset`` and ``record`` (binary).
    Level 0 holds the records, with their offsets as nodes; the highest level
    holds the root.  NULL records count as empty, rows without an archive,
    replica or offset are left out, and a record given twice counts once.
    """
    hashed = records.dropna(subset=["archive", "replica", "offset"]).select(
        "archive", "replica", F.lit(0).alias("level"), F.col("offset").cast("long").alias("node"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
    level = store(hashed.distinct())
    nodes = [level]
    for k in range(1, LEVELS + 1):
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("node", "digest"))),
                                          lambda x: F.concat_ws(":", x["node"].cast("string"), x["digest"])), ",")
        level = (level.withColumn("_up", parent(k)).groupBy("archive", "replica", "_up").agg(joined.alias("_all"))
                 .select("archive", "replica", F.lit(k).alias("level"), F.col("_up").alias("node"),
                         F.sha2("_all", 256).alias("digest")))
        nodes.append(level)
    return reduce(DataFrame.unionByName, nodes)


def parent(level: int):
    """The node of ``level`` above a node of the level below; the root is node 0."""
    if level == LEVELS:
        return F.lit(0).cast("long")
    return F.floor(F.col("node") / (RANGE if level == 1 else FANOUT)).cast("long")


def differing(nodes: DataFrame, replicas: DataFrame) -> DataFrame:
    """The nodes on which an archive's replicas disagree or which some replica lacks."""
    found = nodes.groupBy("archive", "node").agg(
        F.count_distinct("replica").alias("n"), F.min("digest").alias("a"), F.max("digest").alias("b"))
    return found.join(replicas, "archive").where("a <> b OR n < replicas").select("archive", "node")


def audit(records: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Damaged records: ``archive``, ``offset``, ``replica`` and ``state``.

    ``expected`` lists the ``archive`` and ``replica`` of every copy that should
    exist; without it, each replica seen in the records should hold every
    archive.  A copy without any record lacks all of them; if no copy of an
    archive is left, each is reported as ``missing`` with a NULL offset.

    A record's true digest is the one that most of the archive's replicas hold.
    ``state`` is ``changed`` or ``missing`` for a replica that departs from it,
    and ``disputed`` for every replica if no digest has a majority.
    """
    tree = store(hash_tree(records))
    at = lambda k: tree.where(F.col("level") == k).drop("level")
    roots = at(LEVELS).select("archive", "replica")
    if expected is None:
        expected = roots.select("archive").distinct().crossJoin(roots.select("replica").distinct())
    holders = store(expected.select("archive", "replica").dropna().union(roots).distinct())
    replicas = holders.groupBy("archive").agg(F.count("*").alias("replicas"))
    wrong = differing(at(LEVELS), replicas)
    for k in range(LEVELS, 0, -1):
        below = at(k - 1).withColumn("_up", parent(k))
        up = wrong.withColumnRenamed("node", "_up")
        wrong = store(differing(below.join(up, ["archive", "_up"], "left_semi"), replicas))
    votes = at(0).join(wrong, ["archive", "node"]).groupBy("archive", "node", "digest").count()
    best = (votes.groupBy("archive", "node").agg(F.max(F.struct("count", "digest")).alias("best"))
            .join(replicas, "archive")
            .withColumn("agreed", F.when(2 * F.col("best.count") > F.col("replicas"), F.col("best.digest"))))
    held = best.join(holders, "archive").join(at(0), ["archive", "node", "replica"], "left")
    state = (F.when(F.col("agreed").isNull(), "disputed").when(F.col("digest").isNull(), "missing")
             .when(F.col("digest") != F.col("agreed"), "changed"))
    damaged = (held.withColumn("state", state).where("state IS NOT NULL")
               .select("archive", F.col("node").alias("offset"), "replica", "state"))
    lost = holders.join(roots.select("archive").distinct(), "archive", "left_anti")
    return damaged.union(lost.select("archive", F.lit(None).cast("long"), "replica", F.lit("missing")))
