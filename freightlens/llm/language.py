"""Language of a text from its bytes, by a small convolutional network.

The network reads windows of fixed length.  Filters of several widths slide
over the embedded bytes, the strongest response of each is kept, and a softmax
over the languages closes.  A text's prediction is the average over all of its
windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
EMBEDDING, FILTERS = 8, 16
BLOCK = 128
ROWS = 200  # texts whose windows are held at a time
UNKNOWN = "und"
# Bounds of the training sample: texts of each language, texts in all, and slices of each text.
TEXTS_PER_LANGUAGE, TEXTS, SLICES = 600, 60_000, 4


class Network:
    """The classifier's weights, its training and its predictions."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
                        "out": draw(len(WIDTHS) * FILTERS, len(languages)),
                        "out_bias": np.zeros(len(languages), np.float32)}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = draw(w * EMBEDDING, FILTERS)
            self.weights[f"bias{w}"] = np.zeros(FILTERS, np.float32)

    def patches(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """Each run of ``width`` embedded bytes as one row."""
        n, length, size = embedded.shape
        s = embedded.strides
        return np.lib.stride_tricks.as_strided(
            embedded, (n, length - width + 1, width * size), (s[0], s[1], s[2]))

    def pooled(self, windows: np.ndarray, where: dict | None = None) -> np.ndarray:
        """The strongest response of every filter; ``where`` receives the positions."""
        embedded = self.weights["bytes"][windows]
        best = []
        for w in WIDTHS:
            flat = self.patches(embedded, w).reshape(-1, w * EMBEDDING)
            response = (flat @ self.weights[f"filter{w}"]).reshape(len(windows), -1, FILTERS)
            if where is not None:
                where[w] = response.argmax(axis=1)
            best.append(response.max(axis=1) + self.weights[f"bias{w}"])
        return np.maximum(np.concatenate(best, axis=1), 0)

    def log_odds(self, windows: np.ndarray, where: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of the languages for each window, and the pooled features."""
        features = self.pooled(windows, where)
        z = features @ self.weights["out"] + self.weights["out_bias"]
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True)), features

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        where: dict[int, np.ndarray] = {}
        logs, features = self.log_odds(windows, where)
        d = np.exp(logs)
        d[np.arange(len(labels)), labels] -= 1
        d /= len(labels)
        grads = {"out": features.T @ d, "out_bias": d.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (d @ self.weights["out"].T) * (features > 0)
        rows = np.arange(len(windows))[:, None, None]
        for k, w in enumerate(WIDTHS):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            chosen = windows[rows, where[w][:, :, None] + np.arange(w)]
            inputs = self.weights["bytes"][chosen].reshape(len(windows), FILTERS, -1)
            grads[f"filter{w}"] = np.einsum("nfi,nf->if", inputs, part)
            grads[f"bias{w}"] = part.sum(axis=0)
            down = part[:, :, None] * self.weights[f"filter{w}"].T
            np.add.at(grads["bytes"], chosen.ravel(), down.reshape(-1, EMBEDDING))
        return grads

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 900, batch: int = 64,
              rate: float = 0.01, seed: int = 7) -> Network:
        """Adam on windows drawn from the texts, each language equally often; some are cut short."""
        rng = np.random.default_rng(seed)
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            target = rng.integers(len(self.languages), size=batch)
            windows = np.zeros((batch, WINDOW), np.uint8)
            for row, k in enumerate(target):
                text = texts[rng.choice(members[k])]
                at = rng.integers(max(1, len(text) - WINDOW + 1))
                size = WINDOW if rng.random() < 0.6 else int(rng.integers(12, WINDOW))
                part = np.frombuffer(text[at:at + size], np.uint8)
                windows[row, :len(part)] = part
            speed = rate * (1 - step / (steps + 1))
            for k, g in self.gradients(windows, target).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        return self

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index and probability of the best language of each text, from all its windows."""
        parts = [np.frombuffer(t, np.uint8) for t in texts]
        counts = np.array([max(1, -(-len(p) // WINDOW)) for p in parts])
        starts = np.cumsum(counts) - counts
        windows = np.zeros((counts.sum(), WINDOW), np.uint8)
        flat = windows.ravel()
        for p, at in zip(parts, starts * WINDOW):
            flat[at:at + len(p)] = p
        logs = np.concatenate([self.log_odds(windows[i:i + BLOCK])[0] for i in range(0, len(windows), BLOCK)])
        mean = np.exp(np.add.reduceat(logs, starts, axis=0) / counts[:, None])
        return mean.argmax(axis=1), mean.max(axis=1) / mean.sum(axis=1)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> Network | None:
    """A network trained on a bounded sample of the labelled texts; None without any.

    Every language is learned, from about ``texts_per_language`` different texts
    (fewer where very many languages would pass ``TEXTS`` in all); copies of a
    text count once.  ``SLICES`` slices from anywhere in each text reach the
    driver.
    """
    rows = labelled.where(F.col(lang).isNotNull() & has_letter(text)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).orderBy("lang").collect()
    if not counts:
        return None
    wanted = max(1, min(texts_per_language, TEXTS // len(counts)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], wanted / max(1, r["texts"]))])
    draw = lambda *more: F.pmod(F.xxhash64("text", *map(F.lit, more)), F.lit(1 << 20)) / float(1 << 20)
    size = 2 * WINDOW
    slices = F.concat(*[F.substring(F.col("text"), (F.greatest(F.lit(0), F.length("text") - size) * draw(k) + 1).cast("int"),
                                    F.lit(size)) for k in range(SLICES)])
    sample = (rows.where(draw() < F.element_at(share, F.col("lang"))).select("lang", slices.alias("text"))
              .distinct().collect())
    sample = sorted((r["lang"], r["text"].encode()) for r in sample)
    languages = sorted({x for x, _ in sample})
    if not languages:
        return None
    labels = np.array([languages.index(x) for x, _ in sample])
    return Network(languages).train([t for _, t in sample], labels)


def identify(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    Only the text counts.  NULL texts and texts without a letter are ``und``
    with score 0, as is everything if there was nothing to learn from.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))

    @F.arrow_udf("lang string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(network.languages, pa.string())
        for texts in batches:
            langs, scores = [names.slice(0, 0)], [np.empty(0)]
            for at in range(0, len(texts), ROWS):
                best, score = network.predict([t or b"" for t in texts.slice(at, ROWS).to_pylist()])
                langs.append(names.take(pa.array(best)))
                scores.append(score.astype(float))
            yield pa.StructArray.from_arrays([pa.concat_arrays(langs), pa.array(np.concatenate(scores))], ["lang", "score"])

    found = docs.withColumn("_found", run(F.col(text).cast("binary")))
    found = found.withColumn("_found", F.when(has_letter(text), F.col("_found")).otherwise(unknown))
    return (found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score"))
            .drop("_found"))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, from a network that never saw the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    network = fit(docs.where(~F.col("held_out")))
    return identify(docs, network).select("doc_id", "held_out", "lang_pred", "score")
