"""Placement of rows on shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.sizes import store

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2

# Shard weights by region and rack.
Tree = list[list[list[float]]]


def even_tree(shards: int) -> Tree:
    """Racks of two shards, regions of two racks; shards beyond full regions get a region each.

    Growing from full regions by one shard so adds a region and leaves every
    other weight alone: rows then move to the new shard only.
    """
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    full, rest = divmod(shards, per_region)
    return [[[1.0] * SHARDS_PER_RACK] * RACKS_PER_REGION] * full + [[[1.0]]] * rest


def draw(key: Column, path: list[Column], weights: Column) -> Column:
    """Index of the child that wins ``key``: each draws an exponential time at the rate of its weight.

    A child's draw depends on nothing but the key, the path and its own
    weight, so a changed weight moves rows only from or to that child.
    """
    def score(weight: Column, i: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, *path, i), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / weight).alias("time"), i.alias("i"))

    return F.array_min(F.transform(weights, score))["i"]


def shard_of(docs: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each key, counted from 0 through the tree; equal and NULL keys share one."""
    regions = F.lit([sum(sum(rack) for rack in region) for region in tree])
    racks = F.lit([[sum(rack) for rack in region] for region in tree])
    leaves = F.lit(tree)
    before, starts = 0, []
    for region in tree:
        starts.append([before + sum(map(len, region[:i])) for i in range(len(region))])
        before += sum(map(len, region))
    k, region, rack = F.coalesce(F.xxhash64(key), F.lit(0)), F.col("_region"), F.col("_rack")
    placed = docs.withColumn("_region", draw(k, [], regions))
    placed = placed.withColumn("_rack", draw(k, [region], F.get(racks, region)))
    leaf = draw(k, [region, rack], F.get(F.get(leaves, region), rack))
    return (placed.withColumn(name, (F.get(F.get(F.lit(starts), region), rack) + leaf).cast("int"))
            .drop("_region", "_rack"))


def number_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with a ``slot`` that counts each shard's rows from 0 without gaps.

    The rows are stored with the part they came in.  Each part numbers its own rows of a
    shard, and the parts' counts give where each begins, so a shard of any
    size is numbered by many tasks.
    """
    parts = store(rows.withColumn("_part", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()))
    counts = parts.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    order = Window.partitionBy(shard, "_part").orderBy("_row")
    return (parts.withColumn("_rank", F.row_number().over(order)).join(starts, [shard, "_part"])
            .withColumn("slot", F.col("_start") + F.col("_rank") - 1)
            .drop("_part", "_row", "_start", "_rank"))


def document_shards(spark, folder: str) -> DataFrame:
    """Shard, slot and the shard after growth by one for every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shard_of(shard_of(docs, "doc_id", even_tree(16)), "doc_id", even_tree(17), "grown_shard")
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
