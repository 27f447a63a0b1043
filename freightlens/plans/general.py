"""General report: a period overview across shipments, invoices, clients and staff.

Nine result sets.  Shipment figures use the period on ``created_at``,
invoice figures on ``issue_date``; client and staff counts are unfiltered.
The monthly trend ignores the period and looks back six months from
``as_of`` instead (rows after ``as_of`` included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.filters import filter_trailing_months
from freightlens.operators.rollups import (CANCELLED, DELIVERED, INV_PAID, INV_PENDING, IN_TRANSIT,
                                           PENDING, client_rollup, completion_rate, count_when,
                                           driver_rollup, money_when, month_of, status_is, top)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.scope import invoices_in_period, shipments_in_period
from freightlens.sources.tables import Tables


def general_shipments_by_status(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Period shipments counted per status, grouped as stored."""
    return (shipments_in_period(t, p).groupBy("status")
            .agg(F.count(F.lit(1)).alias("count")).orderBy("status"))


def shipment_status_counts(s: DataFrame, *extra) -> DataFrame:
    """Total and per-status counts in one row; the status counts are NULL on empty input."""
    return s.agg(
        F.count(F.lit(1)).alias("total"),
        count_when(status_is(PENDING)).alias("pendientes"),
        count_when(status_is(IN_TRANSIT)).alias("en_transito"),
        count_when(status_is(DELIVERED)).alias("entregados"),
        count_when(status_is(CANCELLED)).alias("cancelados"),
        *extra)


def general_shipment_totals(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row: period shipments in total and in each of the four statuses."""
    return shipment_status_counts(shipments_in_period(t, p))


def general_invoices_by_status(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Period invoices counted per status."""
    return (invoices_in_period(t, p).groupBy("status")
            .agg(F.count(F.lit(1)).alias("count")).orderBy("status"))


def general_clients_by_status(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """All clients counted per status text exactly as stored (no period)."""
    return t.clients.groupBy("status").agg(F.count(F.lit(1)).alias("count")).orderBy("status")


def general_users_by_role(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Active staff users counted per role (no period)."""
    return (t.users.where(F.col("active")).groupBy("role")
            .agg(F.count(F.lit(1)).alias("count")).orderBy("role"))


def general_financials(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoiced, collected (paid) and pending amounts of the period's invoices.

    Overdue and cancelled invoices are in the total only.  A status without
    rows gives 0; no period invoices at all gives NULLs.
    """
    return invoices_in_period(t, p).agg(
        F.sum("total").alias("total_invoiced"),
        money_when(status_is(INV_PAID), "total").alias("total_collected"),
        money_when(status_is(INV_PENDING), "total").alias("total_pending"))


def general_top_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """The ``k`` clients with the most period shipments (unmatched shipments drop out)."""
    r = client_rollup(shipments_in_period(t, p), t.clients)
    return top(r.select("id", "business_name", "shipment_count", "total_revenue"),
               k, F.desc("shipment_count"), F.asc("id"))


def general_top_drivers(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """The ``k`` drivers (active or not) with the most period shipments, with completion rate."""
    r = driver_rollup(shipments_in_period(t, p), t.users, active_only=False)
    r = r.select("id", "driver_name", "shipment_count", "completed_count", "total_revenue",
                 completion_rate().alias("completion_rate"))
    return top(r, k, F.desc("shipment_count"), F.asc("id"))


def general_monthly_trend(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Shipments and revenue per month since midnight six months before ``as_of``.

    The period is ignored and there is no upper bound; empty months are absent.
    """
    s = filter_trailing_months(t.shipments, "created_at", p.as_of, 6, from_midnight=True)
    return (s.groupBy(month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipment_count"),
                 F.sum("shipping_cost").alias("total_revenue"))
            .orderBy("month"))


def general_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """All nine result sets of the general report, by name."""
    return {
        "shipments_by_status": general_shipments_by_status(t, p),
        "shipment_totals": general_shipment_totals(t, p),
        "invoices_by_status": general_invoices_by_status(t, p),
        "clients_by_status": general_clients_by_status(t, p),
        "users_by_role": general_users_by_role(t, p),
        "financials": general_financials(t, p),
        "top_clients": general_top_clients(t, p),
        "top_drivers": general_top_drivers(t, p),
        "monthly_trend": general_monthly_trend(t, p),
    }


general_shipments_by_status_job = as_job(general_shipments_by_status)
general_shipment_totals_job = as_job(general_shipment_totals)
general_invoices_by_status_job = as_job(general_invoices_by_status)
general_clients_by_status_job = as_job(general_clients_by_status)
general_users_by_role_job = as_job(general_users_by_role)
general_financials_job = as_job(general_financials)
general_top_clients_job = as_job(general_top_clients)
general_top_drivers_job = as_job(general_top_drivers)
general_monthly_trend_job = as_job(general_monthly_trend)
