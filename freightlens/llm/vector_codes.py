"""Vectors compressed to a few bytes: each part becomes the number of its nearest codebook entry.

The search for the nearest entry is exact.  Space is cut into grid cells; for
each cell that occurs, the entries that can be nearest somewhere in it are
worked out once and remembered, and only those are compared with the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.sizes import join_small, store

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
CELL = 32
# Scaled components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 24
BLOCK, REMEMBERED = 512, 1 << 15


class Grid:
    """Exact nearest entry of one codebook, with the candidates of each grid cell remembered."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self.known: dict[bytes, bytes] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Bit sets of the entries that no other entry beats across the whole cell.

        An entry is beaten if even its least distance to the cell exceeds the
        greatest distance of some other entry.
        """
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = np.zeros_like(least)
        for column, entry in zip(cells.T, self.entries.T):
            # Few different values occur in a column, so each is compared with the entries once.
            values, row = np.unique(column, return_inverse=True)
            below = values[:, None] * self.cell - entry
            above = below + self.cell - 1
            least += (np.maximum(np.maximum(below, -above), 0) ** 2)[row]
            most += (np.maximum(np.abs(below), np.abs(above)) ** 2)[row]
        return np.packbits(least <= most.min(axis=1, keepdims=True), axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry (the lower one of equals) and its squared distance."""
        found = [self.nearest_of_block(vectors[i:i + BLOCK]) for i in range(0, len(vectors), BLOCK)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def nearest_of_block(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = np.ascontiguousarray(vectors // self.cell)
        names = cells.view(f"V{cells.shape[1] * cells.itemsize}").ravel().tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {name: row for row, name in enumerate(names) if name not in self.known}
        if new:
            sets = self.candidates(cells[list(new.values())])
            self.known.update(zip(new, map(bytes, sets)))
        sets = np.frombuffer(b"".join([self.known[name] for name in names]), np.uint8).reshape(len(names), -1)
        row, entry = np.nonzero(np.unpackbits(sets, axis=1, count=len(self.entries)))
        distance = ((vectors[row] - self.entries[entry]) ** 2).sum(axis=1)
        every = np.arange(len(vectors))
        least = np.minimum.reduceat(distance, np.searchsorted(row, every))
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], every)]], least


def components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL for a vector that is NULL or not finite throughout."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce((c > float("-inf")) & (c < float("inf")), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(-float(LARGEST))),
                                                     F.lit(float(LARGEST)))).cast("int"))
    return F.when(finite, whole)


def refine(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry moves to the rounded-down mean of its parts."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(b) for b in books]
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(0).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            for p, grid in enumerate(grids):
                nearest, _ = grid.nearest(vectors[:, p])
                count[p] += np.bincount(nearest, minlength=entries)
                np.add.at(total[p], nearest, vectors[:, p])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    sums = (rows.select("_parts").mapInArrow(totals, "part bigint, entry bigint, n bigint, total array<bigint>")
            .groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]))
    books = books.copy()
    for part, entry, n, *total in sums.collect():
        books[part, entry] = np.array(total) // n
    return books


def learn(rows: DataFrame, key: str, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks (part, entry, component) that start from the vectors with the smallest keys; None without any.

    Only the starting vectors and one total for each entry reach the driver.
    """
    size, order = F.size("_parts"), (F.col(key).asc_nulls_last(), F.col("_parts"))
    usable = rows.where((size > 0) & (size % parts == 0))
    first = usable.orderBy(*order).select("_parts").head()
    if first is None:
        return None
    alike = usable.where(size == len(first[0]))
    start = np.array([r[0] for r in alike.orderBy(*order).select("_parts").limit(entries).collect()], np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        books = refine(alike, books)
    return books


def compress(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray | None]:
    """``vectors`` with ``code`` and ``error`` in place of the vector column, and the codebooks.

    ``code`` holds two hex digits for each part and ``error`` the squared
    distance between the scaled vector and its entries.  Vectors that are NULL
    or hold a NULL or infinite component or NaN are left out.  All others must
    be as long as the one with the smallest key (NULL keys come last), a
    multiple of ``parts``; those of other lengths stay with a NULL code and
    error.  Repeated rows count each time.  Scaled components beyond 2^24 are
    taken as 2^24.  Columns named ``code`` or ``error`` are replaced.
    """
    if entries > 256:
        raise ValueError("an entry's number must fit one byte")
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = store(vectors.withColumn("_parts", components(vector, scale)).where("_parts IS NOT NULL")
                 .select(*others, "_parts"))
    books = learn(rows, key, parts, entries, rounds)
    if books is None:
        return rows.select(*others, F.lit(None).cast("string").alias("code"),
                           F.lit(None).cast("bigint").alias("error")), None

    @F.pandas_udf("code string, error bigint")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grids = [Grid(b) for b in books]
        for batch in batches:
            alike = np.flatnonzero(batch.map(len) == books.shape[0] * books.shape[2])
            out = pd.DataFrame({"code": None, "error": None}, index=range(len(batch)))
            if len(alike):
                wide = np.stack(batch.iloc[alike]).astype(np.int64).reshape(len(alike), len(books), -1)
                found = [grid.nearest(wide[:, p]) for p, grid in enumerate(grids)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                out.loc[alike, "code"] = [c.tobytes().hex() for c in codes]
                out.loc[alike, "error"] = sum(f[1] for f in found)
            yield out.astype({"error": "Int64"})

    return (rows.withColumn("_found", encoded("_parts"))
            .select(*others, F.col("_found.code").alias("code"), F.col("_found.error").alias("error"))), books


def digest(books: np.ndarray | None) -> str:
    """SHA-256 of all codebook components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = compress(vectors, "vec_id", "embedding")
    coded = store(coded)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (join_small(coded, by_label, F.col("label").eqNullSafe(F.col("_label")), "inner")
            .select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")))
