"""When invoices are expected to be paid, learned from how earlier ones were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.operators.rollups import INV_PAID
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.sources.tables import Tables

# Payment terms that are learned on their own: up to a year, with at least this many paid invoices.
LONGEST_TERMS = 365
LEAST_PAID = 20


def middle(days: Column) -> Column:
    """The median as whole days; its memory grows with the distinct values only."""
    return F.floor(F.median(days) + 0.5).cast("int")


def forecast_payments(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The expected payment day of every invoice created at or after ``as_of``.

    Customers mostly pay by their terms, the days from issue to due date.  So an
    invoice is expected after the median time that invoices with the same terms
    took, counted over those created and paid before ``as_of``.  Rare, missing
    or negative terms take the due date and the median lateness of all of them,
    but never a day before the issue.  Without paid invoices it is the due date.
    Only what is fixed when an invoice is created is used to forecast it.
    """
    as_of = F.lit(p.as_of).cast("timestamp_ntz")
    terms = F.datediff("due_date", "issue_date")
    paid = t.invoices.where((F.col("status") == INV_PAID) & (F.col("created_at") < as_of) & (F.col("updated_at") < as_of))
    # One row for each of at most 366 terms, so it can be sent to every task.
    usual = F.broadcast(paid.where(terms.between(0, LONGEST_TERMS)).groupBy(terms.alias("_terms"))
                        .agg(middle(F.datediff("updated_at", "issue_date")).alias("_taken"), F.count("*").alias("_paid"))
                        .where(F.col("_paid") >= LEAST_PAID).drop("_paid"))
    overall = paid.agg(middle(F.datediff("updated_at", "due_date")).alias("_late"))
    by_due = F.when(F.col("_late").isNotNull() & F.col("due_date").isNotNull(),
                    F.greatest("issue_date", F.date_add("due_date", F.col("_late"))))
    return (t.invoices.where(F.col("created_at") >= as_of).withColumn("_terms", terms)
            .join(usual, "_terms", "left").crossJoin(F.broadcast(overall))
            .select(F.col("id").alias("invoice_id"),
                    F.coalesce(F.date_add("issue_date", F.col("_taken")), by_due, "due_date", "issue_date",
                               F.col("created_at").cast("date")).alias("expected_on")))


forecast_payments_job = as_job(forecast_payments, as_of="2025-07-01 00:00:00")
