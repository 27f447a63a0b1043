"""Byte-pair encoding and decoding with a word-based vocabulary.

Instead of merging pairs again and again, the encoder lists all tokens that
occur in a word (Aho-Corasick) and takes the longest at each place, provided
it is compatible with the token before it; where none is, it goes one token
back.  A sequence whose neighbours are all compatible is the one that merging
gives.  Two tokens are compatible if no merge across the border between them
comes up while they grow from their letters.  This holds for vocabularies whose
merges are listed in the order of training.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+")
ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
# Encoded words and token pairs kept by each Python process.
MAX_STRINGS = 200_000
MAX_PAIRS = 400_000
ROWS = 128  # texts coded together
PACK = [struct.Struct(f"<{n}I") for n in range(32)]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Decoder:
    """The texts of all tokens of a tokenizer file, in one table."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        texts = {i: t.encode() for t, i in spec["model"]["vocab"].items()}
        texts |= {x["id"]: x["content"].encode() for x in spec["added_tokens"]}
        table = [texts.get(i, b"") + b" " for i in range(max(texts, default=-1) + 1)]
        self.blob = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.cumsum([0, *map(len, table)])

    def decode(self, packed: bytes) -> str:
        """The tokens' texts with spaces between, copied out of the table by their offsets."""
        ids = np.frombuffer(packed, "<u4")
        out = []
        for part in (ids[i:i + (1 << 18)] for i in range(0, len(ids), 1 << 18)):
            start, length = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            shift = np.repeat(start - np.cumsum(length) + length, length)
            out.append(self.blob[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)[:-1].decode()


class Encoder:
    """Encoder built from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = regex.compile("|".join(f"({regex.escape(x)})" for x in self.added) or r"(?!)")
        self.letters = byte_letters()
        # The end of a word is one more letter, so that tokens match plain strings.
        close = lambda t: t.replace(WORD_END, "\n")
        ids = {close(t): i for t, i in vocab.items()}
        size = max(ids.values()) + 1
        # Of each token the rank of the merge that makes it and that merge's parts; letters have none.
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.ranks = {}
        for rank, (a, b) in enumerate(merges):
            a, b = close(a), close(b)
            token, x, y = ids[a + b], ids[a], ids[b]
            self.ranks[(x << 17) + y] = rank
            self.made[token], self.left[token], self.right[token] = rank, x, y
        self.matcher = ahocorasick.Automaton()
        # Of each token its length and the longest token that it begins with.
        self.lengths, self.shorter = [0] * size, [-1] * size
        for t, i in ids.items():
            self.matcher.add_word(t, i)
            self.lengths[i] = len(t)
            self.shorter[i] = next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), -1)
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words = Memory(self.encode_word)

    def compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: begin a word).

        Undoes the merges of both, the latest first, and looks whether the two
        tokens that then meet at the border would have merged before they grew.
        """
        a, b, ranks, made = before, token, self.ranks, self.made
        a_grows = b_grows = len(ranks)
        fits = True
        while a >= 0:
            rank = ranks.get((a << 17) + b)
            if rank is not None and rank < a_grows and rank <= b_grows:
                fits = False
                break
            if made[a] > made[b]:
                a, a_grows = self.right[a], made[a]
            elif made[b] >= 0:
                b, b_grows = self.left[b], made[b]
            else:
                break
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        self.pairs[(before + 1 << 17) + token] = fits
        return fits

    def encode_word(self, piece: str) -> bytes:
        """Packed token ids of one word."""
        plain = piece.isascii() and piece.isprintable()
        word = (piece if plain else "".join([self.letters[b] for b in piece.encode()])) + "\n"
        end, pairs, lengths, shorter = len(word), self.pairs, self.lengths, self.shorter
        longest = [-1] * (end + 1)
        for last, token in self.matcher.iter(word):
            longest[last + 1 - lengths[token]] = token
        path: list[int] = []
        dead = bytearray(end + 1)
        at, before, token = 0, -1, longest[0]
        while at < end:
            while token >= 0:
                if not dead[at + lengths[token]]:
                    fits = pairs.get((before + 1 << 17) + token)
                    if fits or fits is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                at, before, token = at + lengths[token], token, longest[at + lengths[token]]
            else:
                dead[at] = 1
                last = path.pop()
                at, before, token = at - lengths[last], path[-1] if path else -1, shorter[last]
        return PACK[len(path)].pack(*path) if len(path) < len(PACK) else np.array(path, "<u4").tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Packed token ids of text without added tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Each letter is lowered by itself, which only matters for the Greek sigma at the end of a word.
        text = "".join([c.lower() for c in text]) if "Σ" in text else text.lower()
        return b"".join(map(self.words.__getitem__, (ASCII_PIECE if text.isascii() else PIECE).findall(text)))

    def encode(self, text: str | None) -> bytes:
        """Packed token ids (little-endian, 32 bits each) of a whole text."""
        text = text or ""
        if not any(x in text for x in self.added):
            return self.encode_plain(text)
        return b"".join([self.added[part].to_bytes(4, "little") if part in self.added else self.encode_plain(part)
                         for part in self.special.split(text) if part])


class Memory(dict):
    """Packed ids by string, computed on first use.

    When full, the entries become the older half, from which those still in
    use come back; the half before them is dropped.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None:
            packed = self.encode(text)
        if len(self) >= MAX_STRINGS:
            self.older = dict(self)
            self.clear()
        if len(text) < 100:
            self[text] = packed
        return packed


BUILT: dict[tuple, Encoder | Decoder] = {}


def built[T: (Encoder, Decoder)](kind: type[T], definition: str) -> T:
    """The encoder or decoder of a tokenizer file's text, built once in each Python process."""
    key = kind, hash(definition)
    if key not in BUILT:
        BUILT[key] = kind(definition)
    return BUILT[key]


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file on the driver; default: the word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoder(spark, definition: str):
    """A function from a text column to its packed token ids; NULL and empty texts have none."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = built(Encoder, shared.value)
        for texts in batches:
            # One text at a time leaves the Arrow buffer.
            yield pa.array([codec.encode(x.as_py()) for x in texts], pa.binary())

    return run


def n_tokens(ids: Column | str) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")


def tokenize(docs: DataFrame, text: str, definition: str) -> DataFrame:
    """``docs`` with the packed ``ids`` of a text column and ``decoded``, their text, in place of the text.

    NULL and empty texts have no ids.  A few texts at a time are held in coded
    form, so that long ones don't add up.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    rows = docs.select(*others, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = built(Encoder, shared.value), built(Decoder, shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [encoder.encode(x) for x in part.column(len(others)).to_pylist()]
                columns = [*part.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*others, "ids", "decoded"])

    schema = rows.drop("_text").schema.add("ids", "binary").add("decoded", "string")
    return rows.mapInArrow(run, schema)


def document_tokens(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return tokenize(docs, "text", read_definition(tokenizer)).select(
        "doc_id", n_tokens("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
