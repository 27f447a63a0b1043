"""Invoice batch changes from the request log.

Creation (pricing, numbering and lines), status changes, links to the
external accounting system and deletes.  As for shipments, each
``*_changes`` function returns a :class:`ChangeResult`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions import jsonbody as jb
from freightlens.operators.changes import (ChangeResult, assign_dense_ids, latest_by_seq, materialize, one_value,
                                           overlay, quarantine, request_batch, with_errors)
from freightlens.operators.lifespans import exists_at
from freightlens.operators.rollups import INVOICE_STATUSES
from freightlens.operators.validation import (FieldRules, bad_email, compile_rules, not_in,
                                              too_long, too_short)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_change_job
from freightlens.plans.cleansing import is_calendar_date
from freightlens.sources.schemas import columns
from freightlens.sources.tables import Tables

MONEY = "decimal(12,2)"
CREATE_FIELDS = ("customer", "customer_email", "customer_phone", "customer_address", "issue_date",
                 "due_date", "shipment_id", "items")


def price_lines(items: DataFrame) -> DataFrame:
    """Line amount = quantity x unit price, as money."""
    return items.withColumn("amount", (F.col("quantity") * F.col("unit_price")).cast(MONEY))


def invoice_number(year: F.Column, n: F.Column) -> F.Column:
    """``F-<year>-<n>`` with ``n`` zero-padded to at least four digits."""
    return F.format_string("F-%d-%04d", year, n)


def _explode_lines(r: DataFrame) -> DataFrame:
    e = r.select("seq", F.posexplode_outer(jb.elements(F.col("b_items"))).alias("pos", "e"))
    e = e.where(F.col("e").isNotNull())
    e = jb.with_members(e, "e", ("description", "quantity", "unit_price"))
    k, t = F.col, F.col
    return e.select(
        "seq", "pos",
        F.when(jb.present_kind(k("k_description")), t("t_description")).alias("description"),
        F.when(t("t_quantity").rlike(jb.INTEGER_TEXT) & k("k_quantity").isin("number", "string"),
               F.trim(t("t_quantity")).try_cast("int")).alias("quantity"),
        jb.number_from(k("k_unit_price"), t("t_unit_price"), MONEY).alias("unit_price"))


def ingest_invoice_changes(t: Tables, shipment_spans: DataFrame | None = None) -> ChangeResult:
    """Validate invoice create requests; price, number and append the accepted ones with their lines.

    The number is ``F-<year>-<n>``: ``n`` is one plus the invoices already
    created in the request's year, counting earlier accepted requests.
    ``shipment_spans`` has the lifespans of shipments that the same log creates
    or deletes; an invoice may name a shipment only while it exists.
    """
    r = request_batch(t.change_requests, "invoice", ["create"])
    r = jb.with_members(r, "v", CREATE_FIELDS)
    k, tx = (lambda n: F.col(f"k_{n}")), (lambda n: F.col(f"t_{n}"))
    ship_num = jb.number_from(k("shipment_id"), tx("shipment_id"), "decimal(38,6)")
    r = r.withColumns({
        "b_customer": jb.string_from(k("customer"), tx("customer")),
        "b_email": tx("customer_email"),
        "b_issue": jb.string_from(k("issue_date"), tx("issue_date")),
        "b_due": jb.string_from(k("due_date"), tx("due_date")),
        "b_ship_value": ship_num,
        "b_shipment_id": F.when(ship_num == F.floor(ship_num), ship_num.cast("long")),
        "b_items": jb.array_from(k("items"), F.col("m_items"), tx("items")),
    }).drop(*[f"m_{n}" for n in CREATE_FIELDS])
    lines = _explode_lines(r)
    line_stats = lines.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_n_lines"),
        F.count_if(F.col("description").isNull() | F.col("quantity").isNull()
                   | F.col("unit_price").isNull()).alias("_bad_lines"),
        F.sum((F.col("quantity") * F.col("unit_price")).cast(MONEY)).alias("_subtotal"))
    r = r.join(line_stats, "seq", "left")
    r = exists_at(r, "b_shipment_id", t.shipments, shipment_spans, "_ship_known")
    present = jb.present_kind
    rules = [
        FieldRules("customer", True, present=present(k("customer")))
        .add("type", k("customer") != "string").add("min", too_short("b_customer", 3))
        .add("max", too_long("b_customer", 100)),
        FieldRules("issue_date", True, present=present(k("issue_date")))
        .add("date", ~F.coalesce(is_calendar_date(F.col("b_issue")), F.lit(False))),
        FieldRules("due_date", True, present=present(k("due_date")))
        .add("date", ~F.coalesce(is_calendar_date(F.col("b_due")), F.lit(False))),
        FieldRules("items", True, present=present(k("items")))
        .add("type", F.col("b_items").isNull())
        .add("min", F.coalesce(F.col("_n_lines"), F.lit(0)) < 1)
        .add("item", F.coalesce(F.col("_bad_lines"), F.lit(0)) > 0),
        FieldRules("customer_email", False, present=present(k("customer_email")))
        .add("email", bad_email("b_email")),
        FieldRules("shipment_id", False, present=present(k("shipment_id")))
        .add("type", ~jb.numeric_from(k("shipment_id"), tx("shipment_id")))
        .add("min", F.col("b_ship_value") < 1)
        .add("exists", (F.col("b_ship_value") >= 1) & ~F.coalesce(F.col("_ship_known"), F.lit(False))),
    ]
    r = materialize(with_errors(r, compile_rules(rules)))
    lines = materialize(lines.join(r.select("seq"), "seq", "left_semi"))
    acc = r.where("accepted").withColumn("_year", F.year("received_at"))
    base = one_value(t.invoices, F.max("id"), "_base")
    numbered = assign_dense_ids(acc.select("seq"), ["seq"], base, "_base", "invoice_id")
    per_year = (t.invoices.groupBy(F.year("created_at").alias("_year"))
                .agg(F.count(F.lit(1)).alias("_year_base")))
    seq_n = assign_dense_ids(acc.select("seq", "_year"), ["seq"], per_year, "_year_base", "_n",
                             partition=["_year"])
    priced = (acc.join(numbered, "seq").join(seq_n, ["seq", "_year"])
              .withColumn("invoice_number", invoice_number(F.col("_year"), F.col("_n")))
              .withColumn("subtotal", F.col("_subtotal").cast(MONEY))
              .withColumn("tax", F.lit(0).cast(MONEY))
              .withColumn("total", (F.col("subtotal") + F.col("tax")).cast(MONEY)))
    report = (r.select("seq", "accepted")
              .join(priced.select("seq", "invoice_id", "invoice_number", "subtotal", "tax", "total"), "seq", "left"))
    new_invoices = priced.select(
        F.col("invoice_id").alias("id"), "invoice_number", F.col("b_customer").alias("customer"),
        F.col("b_email").alias("customer_email"), F.col("t_customer_phone").alias("customer_phone"),
        F.col("t_customer_address").alias("customer_address"),
        F.to_date("b_issue").alias("issue_date"), F.to_date("b_due").alias("due_date"),
        "subtotal", "tax", "total", F.lit("pendiente").alias("status"),
        F.col("b_shipment_id").alias("shipment_id"), F.lit(None).cast("string").alias("quickbooks_id"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    acc_lines = price_lines(lines.join(numbered, "seq"))
    line_base = one_value(t.invoice_items, F.max("id"), "_base")
    new_lines = assign_dense_ids(acc_lines, ["seq", "pos"], line_base, "_base", "id").select(
        "id", F.col("invoice_id"), "description", "quantity", "unit_price", "amount")
    tables = {"invoices": t.base("invoices").unionByName(new_invoices),
              "invoice_items": t.base("invoice_items").unionByName(new_lines)}
    return ChangeResult(report, tables, quarantine(r), {"invoices": new_invoices, "invoice_items": new_lines})


# The one field that each of these requests sets.
SETTABLE = {"set_status": "status", "link_accounting": "quickbooks_id"}



def checked_settings(t: Tables, action: str) -> DataFrame:
    """The requests of one ``SETTABLE`` action with ``b_value`` and their errors."""
    field = SETTABLE[action]
    rule = FieldRules(field, True, present=F.col("b_value").isNotNull())
    if field == "status":
        rule.add("allowed", not_in("b_value", INVOICE_STATUSES))
    else:
        rule.add("min", F.length("b_value") < 1)
    r = jb.with_members(request_batch(t.change_requests, "invoice", [action]), "v", (field,))
    r = r.withColumn("b_value", jb.string_from(F.col(f"k_{field}"), F.col(f"t_{field}"))).drop(f"m_{field}")
    return with_errors(r, compile_rules([rule]))


def _last_passing(t: Tables, action: str) -> tuple[DataFrame, DataFrame]:
    r, field = checked_settings(t, action), SETTABLE[action]
    existing = t.invoices.select(F.col("id").alias("target_id"))
    passing = r.where("accepted").join(existing, "target_id", "left_semi").select(
        "target_id", "seq", F.col("b_value").alias(field), F.col("received_at").alias("updated_at"))
    return r, passing


def invoice_status_changes(t: Tables) -> ChangeResult:
    """Status changes (the four statuses only); the highest passing ``seq`` wins and stamps ``updated_at``."""
    r, passing = _last_passing(t, "set_status")
    report = latest_by_seq(passing, "target_id", ["status", "updated_at"], count_as="changes") \
        .withColumnRenamed("target_id", "id")
    rows = overlay(t.invoices, report.select("id", "status", "updated_at"))
    return ChangeResult(report, {"invoices": rows}, quarantine(r)).touching("invoices", report.select("id"))


def accounting_link_changes(t: Tables) -> ChangeResult:
    """Store the external accounting id (a non-empty string) on invoices; no remote call."""
    r, passing = _last_passing(t, "link_accounting")
    report = latest_by_seq(passing, "target_id", ["quickbooks_id", "updated_at"]).withColumnRenamed("target_id", "id")
    return (ChangeResult(report, {"invoices": overlay(t.invoices, report)}, quarantine(r))
            .touching("invoices", report.select("id")))


def invoice_delete_changes(t: Tables) -> ChangeResult:
    """Delete invoices with their lines; report each invoice's number and removed line count."""
    r = with_errors(request_batch(t.change_requests, "invoice", ["delete"]), F.array())
    targets = (r.where("accepted").select(F.col("target_id").alias("id")).distinct()
               .join(t.invoices.select("id"), "id", "left_semi"))
    gone_lines = t.invoice_items.join(targets.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    line_counts = gone_lines.groupBy(F.col("invoice_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"))
    report = (t.invoices.join(targets, "id", "left_semi").select("id", "invoice_number")
              .join(line_counts, "id", "left")
              .select("id", "invoice_number", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))
    tables = {"invoices": t.invoices.join(targets, "id", "left_anti").select(*columns("invoices")),
              "invoice_items": t.invoice_items.join(targets.select(F.col("id").alias("invoice_id")),
                                                    "invoice_id", "left_anti")}
    return ChangeResult(report, tables, quarantine(r), removed={
        "invoices": [targets], "invoice_items": [targets.select(F.col("id").alias("invoice_id"))]})


def ingest_invoice_requests(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per invoice create request: accepted, new id, number, subtotal, tax and total."""
    return ingest_invoice_changes(t).output


def apply_invoice_status_changes(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per changed invoice: the winning status, its time and the number of passing changes."""
    return invoice_status_changes(t).output


def link_accounting_ids(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per linked invoice: the stored accounting id and its time."""
    return accounting_link_changes(t).output


def delete_invoices(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The deleted invoices with the number of lines removed."""
    return invoice_delete_changes(t).output


ingest_invoice_requests_job = as_change_job(ingest_invoice_changes, "ingest_invoice_requests")
apply_invoice_status_changes_job = as_change_job(invoice_status_changes, "apply_invoice_status_changes")
link_accounting_ids_job = as_change_job(accounting_link_changes, "link_accounting_ids")
delete_invoices_job = as_change_job(invoice_delete_changes, "delete_invoices")
