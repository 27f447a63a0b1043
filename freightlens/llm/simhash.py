"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.components import connected_components
from freightlens.llm.sizes import store

SEED = 42
CHUNK = 1 << 16


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` lower-case words (of the whole text if it is shorter)."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = zip(*(found[i:] for i in range(min(size, len(found)))))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def simhash(text: bytes | None, size: int) -> int:
    """The fingerprint as a signed number: a bit is set if most shingle hashes have it; 0 without words."""
    hashes = shingle_hashes(text or b"", size)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str, shingle_words: int) -> Column:
    """The SimHash of a text column, as a bigint of the same 64 bits."""
    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # One text at a time leaves the Arrow buffer.
            yield pa.array(np.fromiter((simhash(x.as_py(), shingle_words) for x in texts), np.int64, len(texts)))

    return run(F.col(text).cast("binary"))


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``fingerprint`` at most ``max_distance`` bits apart.

    Such a pair shares at least ``8 - max_distance`` of its eight bytes, each
    in its own position.  An index on single bytes would put 1/256 of all
    fingerprints into every list; it is therefore kept on every choice of that
    many positions, where only pairs reaching the guaranteed count can meet.
    A list holds at most ``256 ** max_distance`` fingerprints.

    The index is many times longer than the stored fingerprints, from whose
    size Spark would take it for small enough to broadcast: it is sorted instead.
    """
    shared = 8 - max_distance
    masks = [sum(0xFF << 8 * p for p in choice) for choice in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask"))
    index = index.select("positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"), "fingerprint")
    a, b = index.alias("a"), index.hint("merge").alias("b")
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return (a.join(b, (F.col("a.positions") == F.col("b.positions")) & (F.col("a.bytes") == F.col("b.bytes"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (differing <= max_distance))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def group_near(docs: DataFrame, key: str = "doc_id", text: str = "text",
               shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with ``fingerprint``, ``component_id`` and ``first``.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_distance`` differing bits; ``first`` marks one row of each group, that
    with the smallest key.  Texts without words (NULL too) have fingerprint 0
    and form one group.  NULL keys count last: a group of only such rows has a
    NULL ``component_id`` and still one first row.  Repeated rows are members
    like any other.  Columns of ``docs`` with the new names are replaced.
    """
    rows = store(docs.withColumn("fingerprint", fingerprint(text, shingle_words))
                 .withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col("_row").alias("row"))
    prints = store(rows.groupBy("fingerprint").agg(F.min(place).alias("place")))
    labels = connected_components(near_fingerprints(prints, max_distance), "a", "b")
    known = prints.join(labels, prints["fingerprint"] == labels["node"], "left").drop("node")
    linked = known.where(F.col("label").isNotNull())
    lowest = linked.groupBy("label").agg(F.min("place").alias("lowest"))
    groups = (linked.join(lowest, "label").select("fingerprint", F.col("lowest").alias("_place"))
              .union(known.where(F.col("label").isNull()).select("fingerprint", "place")))
    return (rows.join(groups, "fingerprint")
            .withColumn("component_id", F.col("_place.key"))
            .withColumn("first", F.col("_place.row") == F.col("_row"))
            .select(*[c for c in docs.columns if c not in ("fingerprint", "component_id", "first")],
                    "fingerprint", "component_id", "first"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = group_near(docs.withColumn("text", F.col("text"))).drop("text")
    return marked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
