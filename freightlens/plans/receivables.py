"""What clients owe: open invoices by age, and monthly account statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.rollups import INV_CANCELLED, INV_OVERDUE, INV_PAID, INV_PENDING
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.sources.tables import Tables

TOTAL = "decimal(22,2)"
# Days overdue: name and bounds, both included.
AGES = (("not_due", None, 0), ("days_1_30", 1, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_over_90", 91, None))


def per_client(t: Tables, amounts: DataFrame, keys: list[str], merge: dict[str, Column]) -> DataFrame:
    """Amounts per shipment summed up by the client account that the shipment names.

    ``amounts`` has one row per ``shipment_id`` and ``keys``; ``merge`` combines
    its columns.  Amounts that reach no account share the ``client_id`` NULL.
    They are combined before each join, so a client with very many shipments, or
    all invoices without one, shuffle as a few rows.
    """
    merged = [c.alias(name) for name, c in merge.items()]
    ships = t.shipments.select(F.col("id").alias("shipment_id"), "client_id")
    by_client = amounts.join(ships, "shipment_id", "left").groupBy("client_id", *keys).agg(*merged)
    accounts = t.clients.select(F.col("id").alias("client_id"), F.col("id").alias("_known"))
    return (by_client.join(accounts, "client_id", "left").drop("client_id").withColumnRenamed("_known", "client_id")
            .groupBy("client_id", *keys).agg(*merged))


def receivables_aging(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per client with open invoices: their number, amount, amount by days overdue at ``as_of``, and earliest due date."""
    late = F.datediff(F.lit(p.as_of_date).cast("date"), "due_date")
    total = F.col("total")
    within = lambda low, high: (late >= low if low is not None else F.lit(True)) & (late <= high if high is not None else F.lit(True))
    amounts = {"total_due": total} | {name: F.when(within(low, high), total).otherwise(0) for name, low, high in AGES}
    per_shipment = (t.invoices.where(F.col("status").isin(INV_PENDING, INV_OVERDUE)).groupBy("shipment_id")
                    .agg(F.count(F.lit(1)).alias("open_invoices"), *[F.sum(c).cast(TOTAL).alias(n) for n, c in amounts.items()],
                         F.min("due_date").alias("oldest_due_date")))
    merge = {"open_invoices": F.sum("open_invoices")} | {n: F.sum(n).cast(TOTAL) for n in amounts}
    merge["oldest_due_date"] = F.min("oldest_due_date")
    names = t.clients.select(F.col("id").alias("client_id"), "business_name")
    return (per_client(t, per_shipment, [], merge).join(names, "client_id", "left")
            .select("client_id", "business_name", *merge))


def client_statements(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per client and month, from its first entry to ``as_of``: opening balance, invoiced, paid, closing balance.

    An invoice counts in the month of its issue and, once paid, in the month
    of its payment; cancelled ones do not.  Months without entries have rows.
    """
    as_of = F.lit(p.as_of_date).cast("date")
    entry = lambda day, invoiced, paid: F.struct(day.alias("day"), invoiced.alias("invoiced"), paid.alias("paid"))
    nothing, total = F.lit(0).cast("decimal(12,2)"), F.col("total")
    entries = F.array(entry(F.col("issue_date"), total, nothing),
                      entry(F.when(F.col("status") == INV_PAID, F.col("updated_at").cast("date")), nothing, total))
    per_shipment = (t.invoices.where(F.col("status") != INV_CANCELLED).select("shipment_id", F.explode(entries).alias("e"))
                    .where(F.col("e.day") <= as_of)
                    .groupBy("shipment_id", F.trunc("e.day", "month").alias("month"))
                    .agg(F.sum("e.invoiced").alias("invoiced"), F.sum("e.paid").alias("paid")))
    months = per_client(t, per_shipment, ["month"], {c: F.sum(c).cast(TOTAL) for c in ("invoiced", "paid")})
    in_order = Window.partitionBy("client_id").orderBy("month")
    last = F.coalesce(F.date_sub(F.lead("month").over(in_order), 1), as_of)
    change = F.col("invoiced") - F.col("paid")
    balance = (months.withColumn("closing", F.sum(change).over(in_order).cast(TOTAL)).withColumn("_last", last)
               .select("client_id", F.explode(F.expr("sequence(month, _last, interval 1 month)")).alias("_month"), "month",
                       "invoiced", "paid", "closing"))
    own = F.col("_month") == F.col("month")
    invoiced, paid = (F.when(own, F.col(c)).otherwise(0).cast(TOTAL) for c in ("invoiced", "paid"))
    return balance.select("client_id", F.col("_month").alias("month"), (F.col("closing") - invoiced + paid).cast(TOTAL).alias("opening"),
                          invoiced.alias("invoiced"), paid.alias("paid"), "closing")


YEAR_END = {"as_of": "2025-12-31 00:00:00"}
receivables_aging_job = as_job(receivables_aging, **YEAR_END)
client_statements_job = as_job(client_statements, **YEAR_END)
