"""Stretches of a text whose words repeat with a fixed period, and the text without the repeats.

A run is a stretch of at least ``LEAST`` words and two periods that cannot be
extended.  Every word in it occurs twice there, so a word that a segment of
the text holds only once splits it; in what is left after splitting again and
again, blocks of words are compared with those one period further on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 12
# Texts are worked on together up to this many bytes, comparisons up to this number.
TEXT_BYTES, COMPARISONS = 1 << 20, 1 << 20
PRIME, BASES = (1 << 31) - 1, (1_103_515_245, 69_069_069)

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the segments in which every word occurs at least twice.

    ``words`` numbers the words of several texts, ``text`` names the text of
    each word.  Only segments that were split are looked at again.
    """
    at, segment = np.arange(len(words)), text
    starts, lengths = [], []
    while len(at):
        _, name, times = np.unique(segment * len(words) + words[at], return_inverse=True, return_counts=True)
        often = times[name] > 1
        _, own, size = np.unique(segment, return_inverse=True, return_counts=True)
        stable = (np.bincount(own, often) == size)[own]
        first = np.flatnonzero(stable & np.append(True, segment[1:] != segment[:-1]))
        starts.append(at[first])
        lengths.append(size[own[first]])
        left = often & ~stable
        at, segment = at[left], segment[left]
        segment = np.cumsum(np.append(True, (np.diff(at) > 1) | (np.diff(segment) != 0))[:len(at)])
        long = np.bincount(segment)[segment] >= least if len(at) else np.empty(0, bool)
        at, segment = at[long], segment[long]
    start, length = np.concatenate([*starts, at]), np.concatenate([*lengths, at])
    return start[length >= least], length[length >= least]


class Blocks:
    """Tells whether two blocks of words are equal, by polynomial hashes over two bases."""

    def __init__(self, words: np.ndarray):
        self.hashes = []
        for base in BASES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.append(powers, powers * (int(powers[-1]) * base % PRIME) % PRIME)
            sums = np.append(0, np.cumsum((words + 1) * powers[:len(words)] % PRIME)) % PRIME
            self.hashes.append((powers, sums))

    def repeat(self, at: np.ndarray, size: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Whether the block of ``size`` words at ``at`` comes again ``lag`` words later."""
        same = np.ones(len(at), bool)
        for powers, sums in self.hashes:
            here, there = sums[at + size] - sums[at], sums[at + lag + size] - sums[at + lag]
            same &= (here * powers[lag] - there) % PRIME == 0
        return same

    def reach(self, at: np.ndarray, lag: np.ndarray, room: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) come again ``lag`` words later, ``room`` at most."""
        size = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            longer = size + (1 << bit)
            fits = np.flatnonzero(longer <= room)
            begin = at[fits] if forward else at[fits] - longer[fits]
            fits = fits[self.repeat(begin, longer[fits], lag[fits])]
            size[fits] = longer[fits]
        return size


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit of each count: the index of the count, and the unit's place in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def find_runs(words: np.ndarray, text: np.ndarray, least: int = LEAST) -> np.ndarray:
    """All runs of the numbered words as rows (start, length, period), by start and period."""
    starts, lengths = surviving_segments(words, text, least)
    blocks = Blocks(words) if len(starts) else None
    found = [np.empty((0, 3), np.int64)]
    owner, lag = spread(lengths // 2)
    lag += 1
    # Of a run, this many words in a row come again one period later; so does a
    # whole block of half as many that starts at a multiple of its size.
    repeated = np.maximum(lag, least - lag)
    size = np.maximum(repeated // 2, 1)
    checks = np.maximum((lengths[owner] - lag) // size, 0)
    part = np.cumsum(checks) // COMPARISONS
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for begin, end in zip(edges[:-1], edges[1:]):
        pair, place = spread(checks[begin:end])
        pair += begin
        at = starts[owner[pair]] + place * size[pair]
        same = words[at] == words[at + lag[pair]]
        pair, at = pair[same], at[same]
        same = blocks.repeat(at, size[pair], lag[pair])
        pair, at = pair[same], at[same]
        first, period = starts[owner[pair]], lag[pair]
        before = blocks.reach(at, period, at - first, False)
        after = blocks.reach(at, period, first + lengths[owner[pair]] - period - at, True)
        enough = before + after >= repeated[pair]
        found.append(np.stack([at - before, before + after + period, period], axis=1)[enough])
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats with the multiples of its period, which come right after it.
    again = (np.diff(runs[:, :2], axis=0, prepend=-1) == 0).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def describe(texts: list[bytes], least: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, numbered from its first word, and its words without the repeats."""
    split = [t.split() for t in texts]
    ends = np.cumsum([0, *map(len, split)])
    names: dict[bytes, int] = {}
    number = count()
    words = np.fromiter((names.setdefault(w, i) for s in split for w, i in zip(s, number)), np.int64, ends[-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    runs = find_runs(words, owner, least)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.searchsorted(runs[:, 0], ends)
    own = [runs[a:b] - [at, 0, 0] for a, b, at in zip(bounds[:-1], bounds[1:], ends)]
    left = [b" ".join([s[i] for i in np.flatnonzero(kept[a:b])] if len(r) else s)
            for s, r, a, b in zip(split, own, ends[:-1], ends[1:])]
    return own, left


def together(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``TEXT_BYTES`` bytes; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TEXT_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def runs_of(text: str, least: int = LEAST) -> Column:
    """A struct of ``runs`` (start, length, period; by start, then period) and ``collapsed`` for a text column.

    Words are what ASCII white space separates, numbered from 0.  ``collapsed``
    holds the words that no run contains after its first period, joined by one
    space.  NULL, empty and blank texts have no runs and an empty ``collapsed``.
    """
    result = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

    @F.arrow_udf(f"struct<{result}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, left = [], []
            for group in together([t or b"" for t in batch.to_pylist()]):
                found = describe(group, least)
                runs += found[0]
                left += found[1]
            rows = np.concatenate([*runs, np.empty((0, 3), np.int64)])
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(map(pa.array, rows.T)), fields=list(RUN_TYPE)))
            yield pa.StructArray.from_arrays([lists, pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return run(F.col(text).cast("binary"))


def find_periodic(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` (see ``runs_of``), replacing columns of these names.

    Each row is judged on its own, whatever its other columns hold.
    """
    return (docs.withColumn("_found", runs_of(text, least))
            .select(*[c for c in docs.columns if c not in ("runs", "collapsed")], "_found.runs", "_found.collapsed"))


def summarize(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per text: its number of runs, its longest run, and digests of all runs and the remaining words."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.withColumn("_longest", longest)
            .select(key, F.size("runs").cast("bigint").alias("n_runs"),
                    (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
                    (-F.col("_longest.period")).alias("period"),
                    F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
