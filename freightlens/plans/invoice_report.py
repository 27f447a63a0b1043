"""Invoice report: period invoices by status, month, weekday and customer, plus timing.

Filters: the period on ``issue_date`` plus an optional status.  Seven result
sets.  ``updated_at`` of a paid invoice is its payment time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.rollups import (INV_CANCELLED, INV_OVERDUE, INV_PAID, INV_PENDING,
                                           count_when, money_when, month_of, status_is, top,
                                           weekday_name, weekday_number)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.scope import invoices_in_period
from freightlens.sources.tables import Tables


def _scope(t: Tables, p: ReportParams) -> DataFrame:
    return invoices_in_period(t, p, status=True)


def invoice_status_summary(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row: counts per status with billed, paid and pending amounts (NULLs but total on empty input)."""
    return _scope(t, p).agg(
        F.count(F.lit(1)).alias("total"),
        count_when(status_is(INV_PENDING)).alias("pendientes"),
        count_when(status_is(INV_PAID)).alias("pagadas"),
        count_when(status_is(INV_OVERDUE)).alias("vencidas"),
        count_when(status_is(INV_CANCELLED)).alias("canceladas"),
        F.sum("total").alias("total_amount"),
        money_when(status_is(INV_PAID), "total").alias("total_paid"),
        money_when(status_is(INV_PENDING), "total").alias("total_pending"))


def invoices_by_month(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Count, billed and paid amounts per issue month, newest first."""
    return (_scope(t, p).groupBy(month_of("issue_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("total").alias("total_amount"),
                 money_when(status_is(INV_PAID), "total").alias("paid_amount"))
            .orderBy(F.desc("month")))


def invoices_by_status(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Count and billed amount per status."""
    return (_scope(t, p).groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("total").alias("total_amount"))
            .orderBy("status"))


def invoice_top_customers(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` customer texts (as stored) with the largest billed amount."""
    r = _scope(t, p).groupBy("customer").agg(
        F.count(F.lit(1)).alias("count"), F.sum("total").alias("total_amount"),
        money_when(status_is(INV_PAID), "total").alias("paid_amount"),
        money_when(status_is(INV_PENDING), "total").alias("pending_amount"))
    return top(r, k, F.desc("total_amount"), F.asc("customer"))


def invoices_by_weekday(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Count and billed amount per weekday of issue (Sunday 1 to Saturday 7)."""
    return (_scope(t, p)
            .groupBy(weekday_number("issue_date").alias("day_number"),
                     weekday_name("issue_date").alias("day_name"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("total").alias("total_amount"))
            .orderBy("day_number"))


def invoice_amount_stats(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Mean, smallest and largest total and the mean payment term in days (issue to due)."""
    return _scope(t, p).agg(
        F.avg("total").alias("average_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.avg(F.datediff(F.col("due_date"), F.col("issue_date"))).cast("double").alias("avg_payment_term"))


def invoice_payment_timing(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Paid invoices paid on time or late, and the mean lateness in days.

    Lateness is calendar days from ``due_date`` to the payment date; paying
    on the due day is on time, and on-time invoices enter the mean as 0.
    """
    paid = _scope(t, p).where(status_is(INV_PAID))
    late = F.datediff(F.to_date(F.col("updated_at")), F.col("due_date"))
    return paid.agg(
        F.count(F.lit(1)).alias("total_paid"),
        count_when(late <= 0).alias("paid_on_time"),
        count_when(late > 0).alias("paid_late"),
        F.avg(F.greatest(late, F.lit(0))).cast("double").alias("avg_days_late"))


def invoice_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """All seven result sets of the invoice report, by name."""
    return {
        "status_summary": invoice_status_summary(t, p),
        "by_month": invoices_by_month(t, p),
        "by_status": invoices_by_status(t, p),
        "top_customers": invoice_top_customers(t, p),
        "by_weekday": invoices_by_weekday(t, p),
        "amount_stats": invoice_amount_stats(t, p),
        "payment_timing": invoice_payment_timing(t, p),
    }


invoice_status_summary_job = as_job(invoice_status_summary)
invoices_by_month_job = as_job(invoices_by_month)
invoices_by_status_job = as_job(invoices_by_status)
invoice_top_customers_job = as_job(invoice_top_customers)
invoices_by_weekday_job = as_job(invoices_by_weekday)
invoice_amount_stats_job = as_job(invoice_amount_stats)
invoice_payment_timing_job = as_job(invoice_payment_timing)
