"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.bpe import encoder, n_tokens, read_definition
from freightlens.llm.sizes import store

CAPACITY = 4096
END_ID = 2
# Pieces packed together by one task; about one sequence in each such group stays part empty.
GROUP = 20_000


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths out of ``counts`` that fills ``room`` best, as counts by length.

    Bit ``s`` of ``sums`` tells whether some of the lengths seen so far add up
    to ``s``.  The bits before each step are kept; walking back through them
    gives the lengths behind the highest sum.
    """
    sums, steps, full = 1, [], (1 << (room + 1)) - 1
    for length, n in counts.items():
        part = 1
        while n and length <= room and not sums >> room & 1:
            take = min(part, n)
            steps.append((length, take, sums))
            sums |= sums << length * take & full
            n, part = n - take, 2 * part
        if sums >> room & 1:
            break
    best, used = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            used[length] = used.get(length, 0) + take
            best -= length * take
    return used


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length: the longest left opens a sequence, ``fill`` closes it."""
    order = np.argsort(-lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for i in order:
        waiting.setdefault(int(lengths[i]), []).append(int(i))
    counts = {length: len(rows) for length, rows in waiting.items()}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        chosen = fill(counts, capacity - longest)
        at = 0
        for length, n in [(longest, 1), *chosen.items()]:
            for _ in range(n):
                row = waiting[length].pop()
                sequence[row], offset[row] = number, at
                at += length
        for length, n in chosen.items():
            counts[length] -= n
        for length in (longest, *chosen):
            if not counts.get(length, 1):
                del counts[length]
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Every length lies between 1 and ``capacity``.  The pieces are stored and
    dealt into even groups that are packed apart, so equal lengths or a common
    key never gather in one task.  Sequence ids are unique, not gapless.
    """
    pieces = store(pieces)
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.withColumn("_group", F.monotonically_increasing_id() % groups)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(group[length].to_numpy(), capacity)
        return group.assign(sequence_id=(group["_group"].to_numpy() << 32) + sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema = f"{fields}, _group bigint, sequence_id bigint, offset bigint"
    return dealt.groupBy("_group").applyInPandas(run, schema).drop("_group")


def cut(docs: DataFrame, ids: str = "ids", capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of at most ``capacity`` tokens, in place of ``ids`` its part as ``piece``."""
    tokens = n_tokens(ids)
    starts = F.when(tokens > 0, F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(capacity).cast("long")))
    cuts = docs.withColumn("doc_tokens", tokens).withColumn("start", F.explode(starts))
    size = F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start"))
    part = F.substring(F.col(ids), (4 * F.col("start") + 1).cast("int"), (4 * size).cast("int"))
    return cuts.withColumn("length", size).withColumn("piece", part).drop(ids)


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Documents are tokenized, closed by the end token and cut only where they
    exceed a sequence.  NULL and empty texts are the end token alone; repeated
    rows are packed one by one.
    """
    spark = docs.sparkSession
    end = F.lit(END_ID.to_bytes(4, "little"))
    ids = docs.select("doc_id", encoder(spark, read_definition(tokenizer))("text").alias("ids"))
    pieces = cut(ids.withColumn("ids", F.concat("ids", end)))
    return pack(pieces.select("doc_id", "start", "length", F.crc32("piece").alias("ids_crc32"), "doc_tokens"))


def document_packing(spark, folder: str) -> DataFrame:
    """Packed sequences over all documents."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
