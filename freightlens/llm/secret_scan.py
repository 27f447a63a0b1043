"""Secrets in texts: named credentials, access keys and hex strings, and tokens too random to be written text.

The last kind is found by statistical tests.  How written text behaves
(its letters, changes between letters and digits, and neighbouring symbols)
is counted over all texts; a token counts as a secret if it departs from that
towards randomness, with the share of false finds controlled for each length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.sizes import store

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 8

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Encodings from the narrowest to the widest; a token has the first that holds all its letters and digits.
ENCODINGS = {"decimal": "0-9", "lower hex": "0-9a-f", "upper hex": "0-9A-F", "letters": "a-z", "base32": "A-Z2-7",
             "base64": "A-Za-z0-9"}
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Share of written tokens accepted among those reported as random.
FALSE_SHARE = 0.01
STEPS = 10  # steps of the significance scale for each power of ten

FOUND = "spans array<struct<kind: int, start: bigint, end: bigint>>, tokens array<struct<start: bigint, end: bigint, size: int, level: int>>"


def is_change(a: str, b: str) -> bool:
    """Whether the kind of symbol changes; a capital before a small letter is part of its word."""
    kind = lambda c: c.isdigit() + 2 * c.isupper()
    return kind(a) != kind(b) and not (a.isupper() and b.islower())


def plain(token: str) -> str:
    """The letters and digits of a token, with small letters where a capital begins a word."""
    return re.sub(r"[A-Z](?=[a-z])", lambda m: m[0].lower(), re.sub(r"[^A-Za-z0-9]", "", token))


def neighbours(texts: DataFrame, text: str) -> np.ndarray:
    """How often each letter or digit follows each other one, over all texts."""
    width = len(SYMBOLS) + 1
    place = np.full(256, len(SYMBOLS))
    place[list(SYMBOLS.encode())] = range(len(SYMBOLS))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for batch in batches:
            for value in batch.column(0):
                symbols = place[np.frombuffer(value.as_buffer(), np.uint8)] if value.is_valid else place[:0]
                for at in range(0, len(symbols), 1 << 20):
                    part = symbols[at:at + (1 << 20) + 1]
                    total += np.bincount(part[:-1] * width + part[1:], minlength=width * width)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    counts = np.zeros(width * width)
    found = texts.select(F.col(text).cast("binary")).mapInArrow(pairs, "pair bigint, n bigint")
    for pair, n in found.groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return counts.reshape(width, width)[:-1, :-1]


class Battery:
    """Tests of a token's randomness against written text in the same encoding."""

    def __init__(self, counts: np.ndarray):
        changes = np.array([[is_change(a, b) for b in SYMBOLS] for a in SYMBOLS])
        self.encodings = []
        for ranges in ENCODINGS.values():
            own = [i for i, c in enumerate(SYMBOLS) if re.match(f"[{ranges}]", c)]
            pairs = counts[np.ix_(own, own)]
            if not pairs.sum():
                continue
            pairs = pairs / pairs.sum()
            share, value = pairs.sum(axis=1), np.arange(len(own))
            mean, after = share @ value, pairs.sum(axis=0) @ value
            spread = math.sqrt((share @ (value - mean) ** 2) * (pairs.sum(axis=0) @ (value - after) ** 2))
            correlation = ((value - mean) @ pairs @ (value - after)) / spread if spread else 0.0
            written = (share ** 2).sum(), (share ** 3).sum(), (pairs * changes[np.ix_(own, own)]).sum(), correlation
            self.encodings.append((re.compile(f"[{ranges}]*"), {SYMBOLS[i]: k for k, i in enumerate(own)}, written))

    def significance(self, token: str) -> tuple[int, float]:
        """Number of symbols, and how rarely written text looks as random (as a probability).

        Three deviations in units of their spread are averaged, which holds
        however they depend on each other.
        """
        token = plain(token)
        n = len(token)
        fitting = next((e for e in self.encodings if e[0].fullmatch(token)), None)
        if n < 3 or fitting is None:
            return n, 1.0
        _, value, (twice, thrice, change, correlation) = fitting
        # Chi-squared statistic for an even use of the alphabet, and what written text gives.
        chi = lambda equal_pairs: len(value) * (2 * equal_pairs + n) / n - n
        pairs = n * (n - 1) / 2
        spread = math.sqrt(pairs * (twice - twice ** 2 + 2 * (n - 2) * (thrice - twice ** 2)) + 1)
        even = (chi(pairs * twice) - chi(sum(c * (c - 1) / 2 for c in Counter(token).values()))) / (2 * len(value) / n * spread)
        runs = sum(map(is_change, token, token[1:]))
        mixed = (runs - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change) + 1)
        x = np.array([value[c] for c in token], float)
        a, b = x[:-1] - x[:-1].mean(), x[1:] - x[1:].mean()
        scale = math.sqrt((a @ a) * (b @ b))
        serial = math.copysign(1, correlation) * (correlation - (a @ b / scale if scale else 1.0)) * math.sqrt(n - 1)
        return n, math.erfc((even + mixed + serial) / 3 / math.sqrt(2)) / 2


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the patterns, by start and kind; each kind from left to right without overlap."""
    spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    spans += [(kind, *m.span()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def other_tokens(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Long tokens that touch none of the spans."""
    rest = iter(spans)
    span, covered = next(rest, None), 0
    for token in TOKEN.finditer(text):
        while span and span[1] < token.end():
            covered, span = max(covered, span[2]), next(rest, None)
        if covered <= token.start():
            yield token


def scan(text: str, battery: Battery) -> Column:
    """The known spans of a text column, and its other long tokens with their level of significance."""
    @F.pandas_udf(f"struct<{FOUND}>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                spans = known_spans(value or "")
                tokens = []
                for token in other_tokens(value or "", spans):
                    size, p = battery.significance(token[0])
                    tokens.append((*token.span(), size, int(-STEPS * math.log10(max(p, 1e-300)))))
                rows.append((spans, tokens))
            yield pd.DataFrame(rows, columns=["spans", "tokens"])

    return run(F.col(text))


def least_levels(tokens: DataFrame, false_share: float) -> DataFrame:
    """For each class of lengths, the level from which tokens are reported.

    The longest list is taken in which written tokens are expected to make up
    at most ``false_share`` (Benjamini-Hochberg).  Short tokens, of which texts
    hold many, thus need more than long ones.
    """
    counts = tokens.groupBy("length_class", "level").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("length_class")
    as_random = F.sum("n").over(whole.orderBy(F.desc("level")))
    expected = F.sum("n").over(whole) * F.pow(F.lit(10.0), -F.col("level") / STEPS)
    return (counts.select("length_class", "level", (expected <= false_share * as_random).alias("enough"))
            .where("enough").groupBy("length_class").agg(F.min("level").alias("least")))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` without its texts but with ``spans``: kind, start and end (code points, end exclusive) of each secret.

    ``kind`` numbers ``KINDS``; spans are ordered by start and kind.  Those of
    kind ``random`` touch no other.  NULL and empty texts have none; repeated
    rows count each time.  A column named ``spans`` is replaced.
    """
    battery = Battery(neighbours(docs, text))
    others = [c for c in docs.columns if c not in (text, "spans")]
    rows = store(docs.withColumn("_found", scan(text, battery)).select(*others, "_found")
                 .withColumn("_row", F.monotonically_increasing_id()))
    length_class = F.floor(2 * F.log2(F.col("token.size") + F.lit(1)))
    tokens = (rows.select("_row", F.explode("_found.tokens").alias("token"))
              .select("_row", "token.start", "token.end", "token.level", length_class.alias("length_class")))
    # One row for each class of lengths, of which there are at most 62.
    random = (tokens.join(F.broadcast(least_levels(tokens, false_share)), "length_class").where("level >= least")
              .groupBy("_row").agg(F.collect_list(F.struct(F.lit(KINDS.index("random")).alias("kind"), "start", "end")).alias("_random")))
    spans = F.concat("_found.spans", F.coalesce("_random", F.array().cast("array<struct<kind: int, start: bigint, end: bigint>>")))
    by_place = F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
                           lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.join(random, "_row", "left").select(*others, by_place.alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return find_secrets(docs).select(
        "doc_id", *[of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])],
        F.sha2(described(known), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"))
