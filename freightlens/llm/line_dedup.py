"""Removal of lines that repeat an earlier line with at most one word changed.

Two lines are near if leaving out at most one word of each makes them equal.
The lines' deletion neighbourhoods find such pairs: every line emits the hash
of itself without each word in turn, and equal hashes meet.  To keep that
affordable, only lines that share a third with another line emit: of two near
lines, the first or the last third is the same, or the middle one is but for
its place, one word further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from freightlens.llm.sizes import join_small, store, store_by

# The word that may differ is at most a fifth of its line; shorter lines must be equal.
MIN_WORDS = 5
CLASS = 4
# Texts whose lines are held in Python at a time.
ROWS = 200
LINE_FIELDS = "`_id` bigint, `_row` bigint, `_no` int, `_hash` bigint, `_thirds` array<bigint>"


def digest(words: list[bytes], mark: bytes = b"") -> int:
    """A signed 64-bit hash of words, apart for different marks."""
    return xxhash.xxh64_intdigest(mark + b" ".join(words)) - (1 << 63)


def thirds(words: list[bytes]) -> list[int]:
    """Keys of which two near lines share one.

    Lines are compared within classes of about ``CLASS`` lengths, which overlap
    so that a line and one a word longer always share a class: there, near lines
    have the same first or last words, up to a third of the class's shortest line.
    If both ends differ, the lines are equally long, one lacks a word of the first
    third and the other one of the last, and what lies between is shifted by one word.
    """
    n, third = len(words), len(words) // 3
    if n < MIN_WORDS:
        return []
    keys = [digest(words[third - shift:n - third - shift], b"middle%d " % n) for shift in (0, 1)]
    for same in {n // CLASS, (n + 1) // CLASS}:
        size = max(1, (same * CLASS - 1) // 3)
        keys += [digest(words[:size], b"first%d " % same), digest(words[-size:], b"last%d " % same)]
    return keys


def few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that little of what is made from them is held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that has a word."""
    for batch in few_at_a_time(batches):
        ids, rows, numbers, hashes, keys = [], [], [], [], []
        for key, row, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            for no, line in enumerate((text.as_py() or b"").split(b"\n")):
                if words := line.split():
                    ids.append(key), rows.append(row), numbers.append(no)
                    hashes.append(digest(words)), keys.append(thirds(words))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, pa.int64()), pa.array(numbers, pa.int32()),
             pa.array(hashes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["_id", "_row", "_no", "_hash", "_thirds"])


def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen lines of each text with the hashes of their deletion variants."""
    for batch in few_at_a_time(batches):
        hashes, texts, variants = [], [], []
        for chosen, text in zip(batch[0].to_pylist(), batch[1]):
            lines = text.as_py().split(b"\n")
            for no in chosen:
                words = lines[no].split()
                hashes.append(digest(words)), texts.append(b" ".join(words))
                variants.append(list({digest(words), *(digest(words[:i] + words[i + 1:]) for i in range(len(words)))}))
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(texts, pa.binary()),
                                          pa.array(variants, pa.list_(pa.int64()))], names=["_hash", "_line", "_variants"])


def is_near(a: bytes, b: bytes) -> bool:
    """Whether leaving out at most one word of each line makes them equal."""
    x, y = a.split(), b.split()
    if abs(len(x) - len(y)) > 1:
        return False
    short = min(len(x), len(y))
    same = next((i for i in range(short) if x[i] != y[i]), short)
    x, y = x[same:], y[same:]
    same = next((i for i in range(min(len(x), len(y))) if x[-1 - i] != y[-1 - i]), min(len(x), len(y)))
    x, y = x[:len(x) - same], y[:len(y) - same]
    if len(x) <= 1 and len(y) <= 1:
        return True
    return len(x) == len(y) and (x[1:] == y[:-1] or x[:-1] == y[1:]) or len(x) == len(y) + 1 and y in (x[1:], x[:-1]) \
        or len(y) == len(x) + 1 and x in (y[1:], y[:-1])


@F.pandas_udf(BooleanType())
def near(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([is_near(x, y) for x, y in zip(a, b)], dtype=bool)


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    parts = []
    for at in range(0, len(texts), ROWS):
        out = texts.slice(at, ROWS).to_pylist()
        for row, numbers in enumerate(removed.slice(at, ROWS).to_pylist()):
            if out[row] is not None and numbers is not None:
                gone = set(numbers)
                out[row] = "\n".join(x for i, x in enumerate(out[row].split("\n")) if i not in gone)
        parts.append(pa.array(out, pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def near_repeats(distinct: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Hashes of the lines that are near to an earlier, different line."""
    keys = distinct.select("_hash", F.explode("_thirds").alias("_key"))
    shared = (keys.groupBy("_key").agg(F.min("_hash").alias("a"), F.max("_hash").alias("b"))
              .where("a <> b").select("_key"))
    paired = keys.join(store(shared), "_key").select("_hash").distinct()
    places = (distinct.select("_hash", "_first").join(paired, "_hash")
              .groupBy(F.col("_first.row").alias("_row")).agg(F.collect_list("_first.no").alias("_chosen")))
    chosen = join_small(docs.select("_row", F.col(text).cast("binary").alias("_text")), places, "_row", "inner")
    lines = store(chosen.select("_chosen", "_text").mapInArrow(
        neighbourhoods, "`_hash` bigint, `_line` binary, `_variants` array<bigint>")
        .join(distinct.select("_hash", "_first"), "_hash"))
    variants = lines.select("_hash", "_first", F.explode("_variants").alias("_variant"))
    # Every other line of a variant is compared with the earliest one.
    earliest = (variants.groupBy("_variant").agg(F.min(F.struct("_first", "_hash")).alias("_low"), F.count("*").alias("n"))
                .where("n > 1").select("_variant", F.col("_low._hash").alias("_earlier")))
    pairs = variants.join(earliest, "_variant").where("_hash <> _earlier").select("_hash", "_earlier").distinct()
    text_of = lines.select(F.col("_hash").alias("_earlier"), F.col("_line").alias("_other"))
    return (pairs.join(lines.select("_hash", "_line"), "_hash").join(text_of, "_earlier")
            .where(near("_line", "_other")).select("_hash").distinct())


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and how many went as ``lines_removed``.

    Lines are compared by their words, upper and lower case apart.  The
    earliest occurrence by key (NULL last), row and position stays; a later one
    goes if it equals an earlier line or differs from one by a word that is at
    most a fifth of it.
    Lines without words always stay, as do NULL and empty texts.  Repeated rows
    are separate documents: the first keeps its lines.
    """
    docs = store_by(docs.withColumn("_row", F.monotonically_increasing_id()), "_row")
    found = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit((1 << 63) - 1)).alias("_id"), "_row",
                        F.col(text).cast("binary").alias("_text"))
    lines = store(found.mapInArrow(lines_of, LINE_FIELDS))
    place = F.struct(F.col("_id").alias("id"), F.col("_row").alias("row"), F.col("_no").alias("no"))
    distinct = store(lines.groupBy("_hash").agg(F.min(place).alias("_first"), F.count("*").alias("_n"),
                                                F.min("_thirds").alias("_thirds")))
    near_lines = near_repeats(distinct, docs, text).withColumn("_near", F.lit(True))
    repeated = (distinct.select("_hash", "_first", "_n").join(near_lines, "_hash", "left")
                .where(F.col("_near") | (F.col("_n") > 1)).drop("_n"))
    removed = (join_small(lines.drop("_thirds"), repeated, "_hash", "inner")
               .where(F.col("_near").isNotNull() | (F.col("_first") != place))
               .groupBy("_row").agg(F.collect_list("_no").alias("_removed")))
    # Spark would copy a deterministic function into every later filter on the text: a second
    # Python process for each task, and all texts sent twice.
    shortened = without_lines.asNondeterministic()(text, "_removed")
    # Stored first, so that the shuffles behind them are freed before the texts are joined.
    return (join_small(docs, removed, "_row", "left")
            .withColumn(text, shortened)
            .withColumn("lines_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .drop("_row", "_removed"))


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """Every document with only the first occurrence of each line."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")
