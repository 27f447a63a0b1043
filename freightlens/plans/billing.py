"""The billing run, and an audit of what was billed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.changes import ChangeResult, assign_dense_ids, one_value
from freightlens.operators.filters import ts_literal
from freightlens.operators.rollups import CANCELLED, DELIVERED, INV_CANCELLED, INV_PENDING
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.invoice_changes import invoice_number
from freightlens.session import new_run_dir
from freightlens.sources.schemas import MONEY, columns
from freightlens.sources.snapshots import current_tables, publish
from freightlens.sources.tables import Tables

BILLING_TIME = "2026-02-01 00:00:00"
PAYMENT_DAYS = 30
SERVICE = "Servicio de transporte"
DIFFERENCE = "decimal(22,2)"


def bill_delivered(t: Tables, as_of: str = BILLING_TIME) -> ChangeResult:
    """Invoice every delivered shipment that no invoice other than a cancelled one names.

    Each gets its own invoice of one line over its shipping cost (0 too),
    issued at ``as_of`` and due ``PAYMENT_DAYS`` later.  Ids and numbers rise
    with the shipment's id; numbers continue from the invoices created in that
    year.  A second run over the result bills nothing.
    """
    at = ts_literal(as_of)
    billed = t.invoices.where(~F.col("status").eqNullSafe(INV_CANCELLED)).select(F.col("shipment_id").alias("id"))
    due = t.shipments.where(F.col("status") == DELIVERED).join(billed, "id", "left_anti").select(
        F.col("id").alias("shipment_id"), "customer", F.col("shipping_cost").alias("subtotal"))
    top = one_value(t.invoices, F.coalesce(F.max("id"), F.lit(0)), "_top")
    numbered = assign_dense_ids(due, ["shipment_id"], top, "_top", "id")
    this_year = t.invoices.agg(F.count_if(F.year("created_at") == F.year(at)).alias("_issued"))
    n = F.col("id") - F.col("_top") + F.col("_issued")
    new = (numbered.crossJoin(top).crossJoin(this_year)
           .withColumns({"invoice_number": invoice_number(F.year(at), n), "tax": F.lit(0).cast(MONEY),
                         "total": F.col("subtotal"), "issue_date": at.cast("date"),
                         "due_date": F.date_add(at.cast("date"), PAYMENT_DAYS), "status": F.lit(INV_PENDING),
                         "created_at": at, "updated_at": at,
                         **{c: F.lit(None).cast("string") for c in ("customer_email", "customer_phone", "customer_address", "quickbooks_id")}})
           .select(columns("invoices")))
    lines = (assign_dense_ids(new.select(F.col("id").alias("invoice_id"), "subtotal"), ["invoice_id"],
                              one_value(t.invoice_items, F.max("id"), "_base"), "_base", "id")
             .select("id", "invoice_id", F.lit(SERVICE).alias("description"), F.lit(1).alias("quantity"),
                     F.col("subtotal").alias("unit_price"), F.col("subtotal").alias("amount")))
    report = new.select("shipment_id", F.col("id").alias("invoice_id"), "invoice_number", "customer", "subtotal", "tax", "total")
    appended = {"invoices": new, "invoice_items": lines}
    return ChangeResult(report, {name: t.base(name).unionByName(rows) for name, rows in appended.items()}, appended=appended)


def bill_delivered_shipments_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the billing over the latest snapshot in ``warehouse`` (default: a fresh one), publish it and return the new invoices."""
    place = warehouse or new_run_dir(spark, "warehouse")
    t, current = current_tables(spark, root, place)
    manifest = publish(bill_delivered(t), place, "billing", current["tables"], current["applied"])
    return spark.read.parquet(manifest["report"])


def reconcile_billing(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per invoice and finding, with the difference in money where there is one.

    ``line_amount``: a line's amount is not quantity x unit price; ``subtotal``
    is not the sum of the lines; ``total`` is not subtotal + tax;
    ``repeated_number``: another invoice has the same number; ``billed_twice``:
    another invoice that is not cancelled names the same shipment;
    ``cancelled_shipment``: the shipment is cancelled but the invoice is not;
    ``no_invoice``: lines of an invoice that does not exist.
    """
    off = F.col("amount") - F.col("quantity") * F.col("unit_price")
    lines = t.invoice_items.groupBy("invoice_id").agg(
        F.sum("amount").alias("lines"), F.sum(off).alias("off"), F.max(off != 0).alias("wrong_line"))
    own = t.invoices.select(F.col("id").alias("invoice_id"), "subtotal", "tax", "total")
    sums = own.join(lines, "invoice_id", "full")
    exists = F.col("total").isNotNull()
    sum_off = F.col("subtotal") - F.coalesce("lines", F.lit(0))
    total_off = F.col("total") - F.col("subtotal") - F.col("tax")
    finding = lambda name, difference, found: F.when(found, F.struct(
        F.lit(name).alias("finding"), difference.cast(DIFFERENCE).alias("difference")))
    amounts = sums.select("invoice_id", F.explode(F.array_compact(F.array(
        finding("line_amount", F.col("off"), exists & F.col("wrong_line")), finding("subtotal", sum_off, exists & (sum_off != 0)),
        finding("total", total_off, exists & (total_off != 0)), finding("no_invoice", F.col("lines"), ~exists)))).alias("f")
    ).select("invoice_id", "f.*")

    valid = t.invoices.where(F.col("status") != INV_CANCELLED)
    cancelled = t.shipments.where(F.col("status") == CANCELLED).select(F.col("id").alias("shipment_id"))
    links = [("repeated_number", repeated(t.invoices, F.col("invoice_number"))),
             ("billed_twice", repeated(valid.where("shipment_id IS NOT NULL"), F.col("shipment_id"))),
             ("cancelled_shipment", valid.join(cancelled, "shipment_id", "left_semi").select("id"))]
    named = [ids.select(F.col("id").alias("invoice_id"), F.lit(name).alias("finding"), F.lit(None).cast(DIFFERENCE).alias("difference"))
             for name, ids in links]
    return reduce(DataFrame.unionByName, named, amounts)


def repeated(rows: DataFrame, value: Column) -> DataFrame:
    """``id`` of the rows whose value another row has too.

    The repeated values are found first, so only they take part in the join.
    """
    keyed = rows.select("id", value.alias("_value"))
    again = keyed.groupBy("_value").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_value")
    return keyed.join(again, "_value", "left_semi").select("id")


reconcile_billing_job = as_job(reconcile_billing)
