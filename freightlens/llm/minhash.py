"""MinHash fingerprints of documents, their likeness, and copies found through signature bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from freightlens.llm.components import connected_components
from freightlens.llm.sizes import join_small, store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PERMUTATIONS = 128
# Bands of four values: texts at the wanted similarity share one of 32 with a probability of 1 - 5e-8.
BANDS = 32
BLOCK = 2048
# Documents in one group of neighbours by id.
NEIGHBOURS = 2000

RNG = np.random.default_rng(11)
FACTORS = RNG.integers(1 << 31, size=PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = RNG.integers(1 << 32, size=PERMUTATIONS, dtype=np.uint32)
PLACES = RNG.integers(1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """A 32-bit hash for each run of five words; a shorter text is one run, none without words."""
    found = text.split()
    if not found:
        return np.empty(0, np.uint32)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, found), np.uint64, len(found))
    size = min(SHINGLE_WORDS, len(found))
    n = len(found) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed += (hashes[i:i + n] + np.uint64(i + 1)) * PLACES[i]
        mixed ^= mixed >> np.uint64(29)
    return (mixed * PLACES[0] >> np.uint64(32)).astype(np.uint32)


def signature(text: bytes | None) -> np.ndarray:
    """The lowest value of the text's shingles under each permutation, 16 bits of each."""
    values = shingles(text or b"")
    lowest = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), BLOCK):
        np.minimum(lowest, (values[at:at + BLOCK, None] * FACTORS + SHIFTS).min(axis=0), out=lowest)
    return (lowest ^ lowest >> 16).astype("<u2")


@F.pandas_udf(BinaryType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Packed signatures of texts given as bytes; that of a text without words for NULL."""
    for texts in batches:
        yield pd.Series([signature(x).tobytes() for x in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal places in two signatures, an estimate of the texts' Jaccard similarity."""
    if a.empty:
        return pd.Series(dtype=float)
    x, y = (np.frombuffer(b"".join(s), "<u2").reshape(-1, PERMUTATIONS) for s in (a, b))
    return pd.Series((x == y).mean(axis=1))


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """The Jaccard similarity of the shingles of two texts given as bytes; 1 if neither has any."""
    out = []
    for x, y in zip(a, b):
        x, y = np.unique(shingles(x)), np.unique(shingles(y))
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both) if len(x) or len(y) else 1.0)
    return pd.Series(out, dtype=float)


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of ``first`` and ``leader`` with the Jaccard similarity of their texts."""
    return (pairs.join(texts, "first").join(texts.toDF("leader", "other"), "leader")
            .select("first", "leader", jaccard("text", "other").alias("similarity")))


def across(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs that can be alike though one text is like the leader of their band and the other is not.

    Texts that ``labels`` already joins to the leader are left out.  One minus
    the Jaccard similarity is a distance, so by the triangle inequality two
    texts whose similarities to the leader are further apart than a link
    allows cannot be alike.
    """
    allowed = 1 - SIMILARITY + 1e-9
    near = compared.where(F.col("similarity") >= SIMILARITY).select("band", "leader", "first", F.col("similarity").alias("s"))
    far = compared.where((F.col("similarity") < SIMILARITY) & (F.col("similarity") >= 1 - 2 * allowed))
    far = (far.join(labels.toDF("first", "_own"), "first", "left").join(labels.toDF("leader", "_label"), "leader", "left")
           .where(~F.col("_own").eqNullSafe(F.col("_label")))
           .select("band", "leader", F.col("first").alias("_far"), F.col("similarity").alias("t")))
    return (near.join(far, ["band", "leader"]).where(F.col("s") - F.col("t") <= allowed)
            .select("first", F.col("_far").alias("leader")).distinct())


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``group``: documents joined by links of at least 0.8 Jaccard similarity.

    ``group`` is the smallest key in it.  Equal texts are one class from the
    start.  In every band the classes with equal values are compared with the
    first of them; those that are not alike form a new set and go on among
    themselves, so that no set of copies is expanded into all of its pairs.
    Links between the two parts are looked for at the end (``across``).  Rows
    without a key are left out.
    """
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.withColumn("class", F.sha2("text", 256))
    members = store(rows.select("key", "class"))
    classes = members.groupBy("class").agg(F.min("key").alias("first"))
    texts = store(rows.join(classes, "class").where("key = first").dropDuplicates(["first"]).select("first", "text"))
    signed = texts.select("first", F.hex(fingerprint("text")).alias("print"))
    width = 4 * PERMUTATIONS // BANDS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring(F.col("print"), i * width + 1, F.lit(width))))
    waiting = store(signed.select("first", F.explode(bands).alias("band")))
    links = compared = None
    while True:
        leaders = waiting.groupBy("band").agg(F.min("first").alias("leader"), F.count("*").alias("n")).where("n > 1")
        pairs = waiting.join(leaders.drop("n"), "band").where("first <> leader")
        new = store(similarities(pairs.select("first", "leader").distinct(), texts))
        if new.isEmpty():
            break
        alike = new.where(F.col("similarity") >= SIMILARITY).select("first", "leader")
        judged = store(pairs.join(new, ["first", "leader"]).select("band", "leader", "first", "similarity"))
        links = alike if links is None else links.union(alike)
        compared = judged if compared is None else compared.union(judged)
        waiting = judged.where(F.col("similarity") < SIMILARITY).select("first", "band")
    grouped = classes.withColumn("group", F.col("first"))
    if links is not None:
        labels = connected_components(links, "first", "leader")
        found = store(similarities(across(compared, labels), texts).where(F.col("similarity") >= SIMILARITY))
        if not found.isEmpty():
            labels = connected_components(links.union(found.select("first", "leader")), "first", "leader")
        lowest = labels.groupBy("label").agg(F.min("node").alias("low"))
        grouped = (classes.join(labels.join(lowest, "label"), F.col("first") == F.col("node"), "left")
                   .withColumn("group", F.coalesce("low", "first")))
    return members.join(grouped.select("class", "group"), "class").select(F.col("key").alias(key), "group")


def with_next(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Window]:
    """``docs`` dealt into groups of neighbours by key, each closed by the row that follows it.

    Returns the rows with ``_copy`` set on the closing ones, and the window in
    which ``lead`` finds the next row; the first row follows the last.  Keys
    should be spread about evenly over their range; gaps only make some groups
    larger.  Only the groups' first keys, one row for thousands, are put in
    order by a single task.
    """
    span = docs.agg(F.min(key).alias("_low"), F.greatest(F.lit(1), F.ceil(
        (F.max(key) - F.min(key) + 1) * NEIGHBOURS / F.count(key))).alias("_span"))
    placed = docs.crossJoin(F.broadcast(span)).withColumn("_group", F.floor((F.col(key) - F.col("_low")) / F.col("_span")))
    placed = placed.drop("_low", "_span")
    firsts = placed.select(key, "_group").groupBy("_group").agg(F.min(key).alias("_first"))
    in_order = Window.orderBy("_group")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("_group").over(in_order), F.last("_group").over(everything))
    firsts = firsts.select("_first", before.alias("_before"))
    rows = join_small(placed, firsts, F.col(key) == F.col("_first"), "left")
    own = F.struct(F.col("_group").alias("g"), F.lit(False).alias("copy"))
    extra = F.struct(F.col("_before").alias("g"), F.lit(True).alias("copy"))
    rows = rows.withColumn("_at", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, extra))))
    rows = rows.withColumn("_group", F.col("_at.g")).withColumn("_copy", F.col("_at.copy")).drop("_first", "_before", "_at")
    return rows, Window.partitionBy("_group").orderBy("_copy", key)


def edit_likeness(spark, folder: str) -> DataFrame:
    """Fingerprint of every document and of its text with the second half taken from the next document.

    Tells how like the fingerprints of the two texts and of neighbouring documents are.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, window = with_next(docs)
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                      F.substring(F.lead("text").over(window), F.lit(1), half))
    rows = rows.withColumn("edited", F.coalesce(edited, F.lit("")))
    rows = rows.select("doc_id", "_group", "_copy", n.cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint(F.col("text").cast("binary")).alias("a"),
                       fingerprint(F.col("edited").cast("binary")).alias("b"))
    rows = rows.withColumn("next", F.lead("a").over(window)).where(~F.col("_copy"))
    shown = lambda c: F.lower(F.hex(c))
    return rows.select("doc_id", "n_chars", "edited_sha256", shown("a").alias("fingerprint"),
                       shown("b").alias("edited_fingerprint"), likeness("a", "b").alias("near_edited"),
                       likeness("a", "next").alias("near_next"))
