"""Client accounts that belong together: duplicates by tax id, and accounts behind mistyped names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.text import fold
from freightlens.operators.changes import ChangeResult
from freightlens.operators.skew import skew_safe_join
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.session import new_run_dir
from freightlens.sources.schemas import columns
from freightlens.sources.snapshots import current_tables, publish
from freightlens.sources.tables import Tables

# Names this many characters apart still count as the same, typing errors included.
MAX_EDITS = 2


def merge_duplicates(t: Tables) -> ChangeResult:
    """Merge accounts whose tax ids hold the same digits into the one with the lowest id.

    Shipments and subclients of the merged accounts move to the account that
    stays; nothing else changes.  Tax ids without digits match none.
    """
    digits = F.regexp_replace("tax_id", "[^0-9]", "")
    accounts = t.clients.select("id", digits.alias("_digits")).where("_digits <> ''")
    kept = accounts.groupBy("_digits").agg(F.min("id").alias("kept_id"))
    merged = accounts.join(kept, "_digits").where("id <> kept_id").select(F.col("id").alias("_merged"), "kept_id")
    report, result = merged, ChangeResult(merged, {"client_accounts": t.base("client_accounts").join(merged, F.col("id") == F.col("_merged"), "left_anti")},
                                          removed={"client_accounts": [merged.select(F.col("_merged").alias("id"))]})
    for table in ("shipments", "subclients"):
        moved = skew_safe_join(t.base(table), merged, "client_id", "_merged", "inner")
        moved = moved.withColumn("client_id", F.col("kept_id")).select(*columns(table), "_merged")
        counts = moved.groupBy("_merged").agg(F.count(F.lit(1)).alias(table))
        report = report.join(counts, "_merged", "left")
        rows = moved.select(columns(table))
        result.tables[table] = t.base(table).join(rows.select("id"), "id", "left_anti").unionByName(rows)
        result.appended[table], result.removed[table] = rows, [rows.select("id")]
    result.output = report.select(F.col("_merged").alias("client_id"), "kept_id",
                                  *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shipments", "subclients")])
    return result


def merge_duplicate_clients_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge over the latest snapshot in ``warehouse`` (default: a fresh one), publish and return the merged accounts."""
    place = warehouse or new_run_dir(spark, "warehouse")
    t, current = current_tables(spark, root, place)
    manifest = publish(merge_duplicates(t), place, "merge-clients", current["tables"], current["applied"])
    return spark.read.parquet(manifest["report"])


def plain_name(name: str) -> Column:
    """A name in lower case without Spanish accents, with single spaces between words."""
    return F.trim(F.regexp_replace(fold(name), r"(?U)\s+", " "))


def part_starts(length: Column) -> list[Column]:
    """Where each of ``MAX_EDITS + 1`` nearly equal parts of a text starts, and its end, counted from 0."""
    return [F.floor(length * k / (MAX_EDITS + 1)).cast("int") for k in range(MAX_EDITS + 2)]


def close_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of different ``asked`` and ``known`` texts at most ``MAX_EDITS`` edits apart, with their ``distance``.

    A known text is cut into one part more than there may be edits, so that one
    part is free of them and appears in the asked text, shifted by at most the
    number of edits.  Only texts sharing such a part are compared.
    """
    part = lambda text, start, end: F.substring(text, start + 1, end - start)
    size, cuts = F.length("known"), part_starts(F.length("known"))
    parts = F.array(*[F.struct(F.lit(k).alias("k"), part(F.col("known"), cuts[k], cuts[k + 1]).alias("text"))
                      for k in range(MAX_EDITS + 1)])
    index = known.select("known", size.alias("size"), F.explode(parts).alias("p")).select("known", "size", "p.*")
    other = F.length("asked") + F.col("longer")
    cuts = part_starts(F.col("size"))
    shifts = F.array(*[F.lit(i) for i in range(-MAX_EDITS, MAX_EDITS + 1)])
    places = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), cuts[k].alias("start"), cuts[k + 1].alias("end"))
                                 for k in range(MAX_EDITS + 1)]))
    probes = (asked.withColumn("longer", F.explode(shifts)).select("asked", other.alias("size")).where("size >= 0")
              .select("asked", "size", places.alias("p")).select("asked", "size", "p.*", F.explode(shifts).alias("shift"))
              .where("start + shift >= 0 AND end + shift <= length(asked)")
              .select("asked", "size", "k", part(F.col("asked"), F.col("start") + F.col("shift"), F.col("end") + F.col("shift")).alias("text"))
              .distinct())
    return (probes.join(index, ["size", "k", "text"]).select("asked", "known").distinct()
            .withColumn("distance", F.levenshtein("asked", "known", MAX_EDITS)).where("distance >= 0"))


def match_loose_invoices(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The account behind each invoice that reaches none through a shipment, by its typed customer name.

    ``distance`` is that of the nearest account names (NULL beyond
    ``MAX_EDITS``), ``candidates`` the number of accounts with such a name and
    ``client_id`` the account if there is just one.  Each different name is
    looked up once.
    """
    owned = (t.shipments.select(F.col("id").alias("shipment_id"), "client_id")
             .join(t.clients.select(F.col("id").alias("client_id")), "client_id", "left_semi").select("shipment_id"))
    loose = (t.invoices.join(owned, "shipment_id", "left_anti")
             .select(F.col("id").alias("invoice_id"), plain_name("customer").alias("asked")))
    accounts = (t.clients.select("id", plain_name("business_name").alias("known")).where("known <> ''")
                .groupBy("known").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")))
    names = loose.select("asked").where("asked <> ''").distinct()
    near = close_names(names, accounts.select("known")).join(accounts, "known")
    best = (near.groupBy("asked", "distance").agg(F.sum("n").alias("candidates"), F.min("id").alias("id"))
            .groupBy("asked").agg(F.min(F.struct("distance", "candidates", "id")).alias("best")))
    found = skew_safe_join(loose, best.withColumnRenamed("asked", "_name"), "asked", "_name", "left", salt_from="invoice_id")
    return found.select("invoice_id", F.col("best.distance").alias("distance"),
                        F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
                        F.when(F.col("best.candidates") == 1, F.col("best.id")).alias("client_id"))


match_loose_invoices_job = as_job(match_loose_invoices)
