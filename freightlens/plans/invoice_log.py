"""All invoice requests of a log, applied in the order of their ``seq``.

Creates, status changes, links to the accounting system and deletes share one
timeline: a request reaches an invoice only while it exists, and the number
of a new invoice counts those that exist when it is created.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.changes import ChangeResult, latest_by_seq, materialize, quarantine, request_batch, with_errors
from freightlens.operators.claims import before_each
from freightlens.operators.lifespans import exists_at, log_lifespans
from freightlens.plans.invoice_changes import SETTABLE, checked_settings, ingest_invoice_changes, invoice_number
from freightlens.sources.schemas import columns
from freightlens.sources.tables import Tables


def numbers_in_turn(stored: DataFrame, new: DataFrame, removed: DataFrame) -> DataFrame:
    """``id`` and ``_number`` of new invoices: one plus the invoices of the year existing at that time."""
    year = F.year("created_at").alias("_year")
    before_log = stored.groupBy(year).agg(F.count(F.lit(1)).alias("_stored"))
    moves = (new.select("id", "seq", year, F.lit(1).alias("_more"))
             .unionByName(stored.select("id", year).unionByName(new.select("id", year)).join(removed, "id")
                          .select("id", F.col("end").alias("seq"), "_year", F.lit(-1).alias("_more"))))
    counted = before_each(moves, "_year", sums=("_more",)).where("_more > 0").join(before_log, "_year", "left")
    n = F.coalesce("_stored", F.lit(0)) + F.col("before__more") + 1
    return counted.select("id", invoice_number(F.col("_year"), n).alias("_number"))


def apply_invoice_log(t: Tables, shipment_spans: DataFrame | None = None) -> ChangeResult:
    """Apply all invoice requests; the report has the outcome of each create request."""
    made = ingest_invoice_changes(t, shipment_spans)
    outcome = materialize(made.output)
    new = made.appended["invoices"].join(outcome.select(F.col("invoice_id").alias("id"), "seq"), "id")
    new = materialize(new)
    deletes = with_errors(request_batch(t.change_requests, "invoice", ["delete"]), F.array())
    spans = materialize(log_lifespans(new, deletes.where("accepted")))
    removed = spans.where("end IS NOT NULL").select("id", "end")
    numbers = materialize(numbers_in_turn(t.base("invoices"), new, removed))
    rows = (t.base("invoices").unionByName(new.select(columns("invoices"))).join(numbers, "id", "left")
            .withColumn("invoice_number", F.coalesce("_number", "invoice_number")).drop("_number")
            .join(removed, "id", "left_anti"))
    checked, times = [], []
    for action, field in SETTABLE.items():
        requests = materialize(checked_settings(t, action))
        reached = materialize(exists_at(requests.where("accepted"), "target_id", t.invoices, spans, "_exists").where("_exists")
                              .select(F.col("target_id").alias("id"), "seq", "received_at", F.col("b_value").alias("_value")))
        rows = (rows.join(latest_by_seq(reached, "id", ["_value"]), "id", "left")
                .withColumn(field, F.coalesce("_value", field)).drop("_value"))
        checked.append(requests)
        times.append(reached.select("id", "seq", F.col("received_at").alias("_time")))
    last = latest_by_seq(reduce(DataFrame.unionByName, times), "id", ["_time"])
    rows = rows.join(last, "id", "left").withColumn("updated_at", F.coalesce("_time", "updated_at"))
    lines = (t.base("invoice_items").unionByName(made.appended["invoice_items"])
             .join(removed.select(F.col("id").alias("invoice_id")), "invoice_id", "left_anti"))
    report = (outcome.join(numbers.withColumnRenamed("id", "invoice_id"), "invoice_id", "left")
              .withColumn("invoice_number", F.col("_number")).select(outcome.columns))
    rejected = reduce(DataFrame.unionByName, [made.rejected, *map(quarantine, [*checked, deletes])])
    gone = removed.select(F.col("id").alias("invoice_id"))
    result = ChangeResult(report, {"invoices": rows.select(columns("invoices")), "invoice_items": lines.select(columns("invoice_items"))},
                          rejected, {"invoice_items": made.appended["invoice_items"].join(gone, "invoice_id", "left_anti")},
                          removed={"invoice_items": [gone]})
    return result.touching("invoices", new.select("id"), removed.select("id"), last.select("id"))
