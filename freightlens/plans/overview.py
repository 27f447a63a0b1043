"""Overview report: one page of period KPIs across shipments and invoices.

Shipment figures use the period on ``created_at``, invoice figures the
period on ``issue_date``.  Each table is scanned once per result set with a
single conditional aggregate, and one-row aggregates are combined by cross
joins.  The monthly sets also look back six months from the ``as_of``
instant.  Ten result sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.numeric import ratio
from freightlens.functions.text import person_name
from freightlens.operators.filters import filter_trailing_months
from freightlens.operators.rollups import (CANCELLED, DELIVERED, INV_PAID, INV_PENDING, IN_TRANSIT,
                                           PENDING, count_if, drivers, money_if, money_when,
                                           month_of, status_is, top, weekday_name, weekday_number)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.general import general_top_clients, general_top_drivers
from freightlens.plans.scope import invoices_in_period, shipments_in_period
from freightlens.sources.tables import Tables


def overview_counts(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Period shipment and invoice counts, plus all active clients and drivers; never NULL."""
    s = shipments_in_period(t, p).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_if(status_is(PENDING)).alias("pending_shipments"),
        count_if(status_is(IN_TRANSIT)).alias("in_transit_shipments"),
        count_if(status_is(DELIVERED)).alias("delivered_shipments"),
        count_if(status_is(CANCELLED)).alias("cancelled_shipments"))
    i = invoices_in_period(t, p).agg(
        F.count(F.lit(1)).alias("total_invoices"),
        count_if(status_is(INV_PENDING)).alias("pending_invoices"),
        count_if(status_is(INV_PAID)).alias("paid_invoices"))
    c = t.clients.agg(count_if(F.col("status") == F.lit("active")).alias("active_clients"))
    d = drivers(t.users, active_only=True).agg(F.count(F.lit(1)).alias("active_drivers"))
    return s.crossJoin(i).crossJoin(c).crossJoin(d)


def overview_financials(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoiced, collected, pending and shipping revenue; a sum over no rows is NULL."""
    i = invoices_in_period(t, p).agg(
        F.sum("total").alias("total_invoiced"),
        money_if(status_is(INV_PAID), "total").alias("total_collected"),
        money_if(status_is(INV_PENDING), "total").alias("total_pending"))
    s = shipments_in_period(t, p).agg(F.sum("shipping_cost").alias("total_shipping_revenue"))
    return i.crossJoin(s)


def overview_recent_shipments(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """The ``k`` newest period shipments, then the assignee's name (any role) for just those."""
    recent = top(shipments_in_period(t, p).select(
        "id", "ref_code", "customer", "origin_address", "destination_address", "status",
        "created_at", "driver_id"), k, F.desc("created_at"), F.desc("id"))
    names = t.users.select(F.col("id").alias("_uid"), person_name().alias("driver_name"))
    joined = recent.join(names, recent["driver_id"] == names["_uid"], "left")
    return (joined.select("id", "ref_code", "customer", "origin_address", "destination_address",
                          "status", "created_at", "driver_name")
            .orderBy(F.desc("created_at"), F.desc("id")))


def overview_recent_invoices(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """The ``k`` period invoices with the latest issue date (ties: higher id first)."""
    return top(invoices_in_period(t, p).select(
        "id", "invoice_number", "customer", "total", "status", "issue_date", "due_date"),
        k, F.desc("issue_date"), F.desc("id"))


def overview_monthly_activity(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Shipments and revenue per month within the period and the six months before ``as_of``."""
    s = filter_trailing_months(shipments_in_period(t, p), "created_at", p.as_of, 6)
    return (s.groupBy(month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipment_count"),
                 F.sum("shipping_cost").alias("total_revenue"))
            .orderBy("month"))


def overview_monthly_revenue(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoiced and paid amounts per issue month within the period and the six months before ``as_of``.

    The issue date counts as midnight, so the first day of the window is out
    when ``as_of`` is later than midnight.
    """
    i = filter_trailing_months(invoices_in_period(t, p), "issue_date", p.as_of, 6)
    return (i.groupBy(month_of("issue_date").alias("month"))
            .agg(F.sum("total").alias("total_amount"),
                 money_when(status_is(INV_PAID), "total").alias("paid_amount"))
            .orderBy("month"))


def overview_weekday_counts(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Period shipments per day of the week (Sunday 1 to Saturday 7)."""
    return (shipments_in_period(t, p)
            .groupBy(weekday_number("created_at").alias("day_number"),
                     weekday_name("created_at").alias("day_name"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("day_number"))


def overview_kpis(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Delivery and payment success rates (unrounded, NULL on no rows) and mean values."""
    s = shipments_in_period(t, p).agg(
        (ratio(count_if(status_is(DELIVERED)), F.count(F.lit(1))) * 100.0).alias("delivery_success_rate"),
        F.avg("shipping_cost").alias("avg_shipment_value"))
    i = invoices_in_period(t, p).agg(
        (ratio(count_if(status_is(INV_PAID)), F.count(F.lit(1))) * 100.0).alias("payment_success_rate"),
        F.avg("total").alias("avg_invoice_value"))
    return s.crossJoin(i).select("delivery_success_rate", "payment_success_rate",
                                 "avg_shipment_value", "avg_invoice_value")


def overview_top_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The five clients with the most period shipments (as in the general report)."""
    return general_top_clients(t, p)


def overview_top_drivers(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The five drivers, active or not, with the most period shipments (as in the general report)."""
    return general_top_drivers(t, p)


def overview_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """All ten result sets of the overview report, by name."""
    return {
        "counts": overview_counts(t, p),
        "financials": overview_financials(t, p),
        "recent_shipments": overview_recent_shipments(t, p),
        "recent_invoices": overview_recent_invoices(t, p),
        "top_clients": overview_top_clients(t, p),
        "top_drivers": overview_top_drivers(t, p),
        "monthly_activity": overview_monthly_activity(t, p),
        "monthly_revenue": overview_monthly_revenue(t, p),
        "weekday_counts": overview_weekday_counts(t, p),
        "kpis": overview_kpis(t, p),
    }


overview_counts_job = as_job(overview_counts)
overview_financials_job = as_job(overview_financials)
overview_recent_shipments_job = as_job(overview_recent_shipments)
overview_recent_invoices_job = as_job(overview_recent_invoices)
overview_monthly_activity_job = as_job(overview_monthly_activity)
overview_monthly_revenue_job = as_job(overview_monthly_revenue)
overview_weekday_counts_job = as_job(overview_weekday_counts)
overview_kpis_job = as_job(overview_kpis)
overview_top_clients_job = as_job(overview_top_clients)
overview_top_drivers_job = as_job(overview_top_drivers)
