"""Document quality rules with a verdict per host.

Each document is judged on its own text first.  The failures are then counted
per host, every host's failure rate is shrunk towards the rate of all hosts by
a beta prior fitted to them, and documents of hosts that certainly fail too
often go as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.sizes import join_small, store
from freightlens.llm.text import words

WINDOW = 3
MEASURES = "measures"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    A host goes if its failure rate lies above ``host_fail_rate`` by at least
    ``host_deviations`` posterior standard deviations.
    """
    min_words: int = 50
    max_repeat_pct: int = 50
    host_fail_rate: float = 0.5
    host_deviations: float = 2.0


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text as a struct; all zero for NULL.

    ``n_repeat_words`` counts the words lying in a window of three words that
    occurs more than once in the text.  To find those windows without leaving
    the row, each window's hash is packed into one number with its position,
    so that sorting the numbers brings equal windows together.
    """
    t, w, n = F.coalesce(F.col(text), F.lit("")), F.col("_words"), F.size("_words")
    bits, hashes, keys, at = F.col("_bits"), F.col("_hashes"), F.col("_keys"), F.col("_repeats")
    left, right = (lambda x, k, f=f: F.call_function(f, x, k) for f in ("shiftleft", "shiftright"))
    same = lambda a, b: F.coalesce(right(a.bitwiseXOR(b), bits) == 0, F.lit(False))
    covered = F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    staged = (docs.withColumn("_words", words(t))
              .withColumn("_lines", F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
              .withColumn("_bits", F.length(F.bin(n)).cast("int"))
              .withColumn("_hashes", F.when(n > WINDOW, F.transform(
                  F.sequence(F.lit(0), n - WINDOW),
                  lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))
              .withColumn("_keys", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
                  F.transform(hashes, lambda h, i: left(h, bits).bitwiseOR(i.cast("long"))))))
              .withColumn("_repeats", F.sort_array(F.transform(
                  F.filter(keys, lambda x, k: same(x, F.get(keys, k - 1)) | same(x, F.get(keys, k + 1))),
                  lambda x: x.bitwiseAND(left(F.lit(1).cast("long"), bits) - 1)))))
    return staged.withColumn(MEASURES, F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )).drop("_words", "_lines", "_bits", "_hashes", "_keys", "_repeats")


def fails(m: Column, rules: Rules) -> Column:
    """True if a document's own measures break a rule."""
    return ((m["n_words"] < rules.min_words)
            | (100 * m["n_repeat_words"] > rules.max_repeat_pct * m["n_words"]))


def rejected_hosts(judged: DataFrame, host: str, failed: str, rules: Rules) -> DataFrame:
    """The hosts whose shrunk failure rate is surely too high.

    The beta prior takes the mean and spread of the hosts' rates (method of
    moments, hosts weighted by their documents).  NULL is no host.
    """
    per_host = (judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"))
                .agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("bad")))
    totals = per_host.agg(F.sum("n").alias("docs"), F.sum("bad").alias("all_bad"), F.count("*").alias("hosts"),
                          F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"))
    mean = (F.col("all_bad") + 0.5) / (F.col("docs") + 1.0)
    # Spread between hosts beyond what single documents explain, as a share of mean * (1 - mean).
    between = F.col("squares") / F.col("docs") - F.pow(F.col("all_bad") / F.col("docs"), 2)
    noise = mean * (1 - mean) * F.col("hosts") / F.col("docs")
    share = F.greatest(F.lit(1e-3), F.least(F.lit(0.5), (between - noise) / (mean * (1 - mean))))
    prior = totals.select(mean.alias("mean"), (1 / share - 1).alias("weight"))
    total = F.col("n") + F.col("weight")
    rate = (F.col("bad") + F.col("mean") * F.col("weight")) / total
    spread = F.sqrt(rate * (1 - rate) / (total + 1))
    return (per_host.crossJoin(prior)
            .where(rate - rules.host_deviations * spread > rules.host_fail_rate).select("_host"))


def judge(docs: DataFrame, rules: Rules = Rules(), text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail.  Repeated rows are judged
    alike, each counting for its host; a document without a host is judged by
    its own text alone.  The measures are stored once in the session's
    checkpoint folder, without the texts.
    """
    judged = store(measure(docs, text).drop(text).withColumn("base_failed", fails(F.col(MEASURES), rules)))
    bad = rejected_hosts(judged, host, "base_failed", rules).withColumn("_rejected", F.lit(True))
    out = join_small(judged, bad, judged[host] == F.col("_host"), "left")
    return (out.withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull())
            .drop("_host", "_rejected"))


def keep_good(docs: DataFrame, rules: Rules = Rules(), text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass their own rules and come from a host that is not rejected, unchanged."""
    judged = store(measure(docs, text).withColumn("_failed", fails(F.col(MEASURES), rules)).drop(MEASURES))
    bad = rejected_hosts(judged, host, "_failed", rules)
    return join_small(judged.where(~F.col("_failed")), bad, judged[host] == F.col("_host"), "left_anti").drop("_failed")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", "measures.*", "base_failed", "kept")
