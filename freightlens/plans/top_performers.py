"""Top performers: ranked clients, drivers, routes and shipments for the period.

Every result set holds at most ten rows.  Drivers count whether active or
not.  Billing ranks by invoices *issued* in the period, whatever the
shipment's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.rollups import (client_billing, driver_rollup, revenue_per_shipment, top)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.general import general_top_clients, general_top_drivers
from freightlens.plans.scope import invoices_in_period, shipments_in_period
from freightlens.sources.tables import Tables

K = 10


def top_clients_by_shipments(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The ten clients with the most period shipments."""
    return general_top_clients(t, p, k=K)


def top_clients_by_billing(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The ten clients billed most on invoices issued in the period."""
    b = client_billing(t.shipments, invoices_in_period(t, p), t.clients)
    r = b.select("id", "business_name", "invoice_count", "total_billed", "total_paid", "total_pending")
    return top(r, K, F.desc("total_billed"), F.asc("id"))


def top_drivers_by_shipments(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The ten drivers, active or not, with the most period shipments."""
    return general_top_drivers(t, p, k=K)


def top_drivers_by_revenue(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The ten drivers, active or not, with the highest period revenue."""
    r = driver_rollup(shipments_in_period(t, p), t.users, active_only=False)
    r = r.select("id", "driver_name", "total_revenue", "shipment_count",
                 revenue_per_shipment().alias("avg_revenue_per_shipment"))
    return top(r, K, F.desc("total_revenue"), F.asc("id"))


def top_routes(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The ten most frequent directed routes with total and mean revenue."""
    r = (shipments_in_period(t, p).groupBy("origin_address", "destination_address")
         .agg(F.count(F.lit(1)).alias("count"), F.sum("shipping_cost").alias("total_revenue"),
              F.avg("shipping_cost").alias("avg_revenue")))
    return top(r, K, F.desc("count"), F.asc("origin_address"), F.asc("destination_address"))


def top_shipments_by_value(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The ten period shipments with the highest shipping cost (ties: lower id first)."""
    return top(shipments_in_period(t, p).select(
        "id", "ref_code", "customer", "origin_address", "destination_address", "shipping_cost",
        "created_at"), K, F.desc("shipping_cost"), F.asc("id"))


def top_performers_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """All six ranked result sets, by name."""
    return {
        "clients_by_shipments": top_clients_by_shipments(t, p),
        "clients_by_billing": top_clients_by_billing(t, p),
        "drivers_by_shipments": top_drivers_by_shipments(t, p),
        "drivers_by_revenue": top_drivers_by_revenue(t, p),
        "routes": top_routes(t, p),
        "shipments_by_value": top_shipments_by_value(t, p),
    }


top_clients_by_shipments_job = as_job(top_clients_by_shipments)
top_clients_by_billing_job = as_job(top_clients_by_billing)
top_drivers_by_shipments_job = as_job(top_drivers_by_shipments)
top_drivers_by_revenue_job = as_job(top_drivers_by_revenue)
top_routes_job = as_job(top_routes)
top_shipments_by_value_job = as_job(top_shipments_by_value)
