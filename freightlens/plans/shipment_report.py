"""Shipment report: period shipments by status, month, weekday, assignee, client and route.

Filters: the period on ``created_at`` plus optional client, driver and
status.  Eight result sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.text import person_name
from freightlens.operators.rollups import (completion_rate, month_of, per_client,
                                           per_driver, top, weekday_name, weekday_number)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.general import shipment_status_counts
from freightlens.plans.scope import shipments_in_period
from freightlens.sources.tables import Tables


def _scope(t: Tables, p: ReportParams) -> DataFrame:
    return shipments_in_period(t, p, party=True, status=True)


def shipment_status_summary(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row: total, the four status counts and revenue (NULLs but total on empty input)."""
    return shipment_status_counts(_scope(t, p), F.sum("shipping_cost").alias("total_revenue"))


def shipments_by_month(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Count and revenue per calendar month, newest month first."""
    return (_scope(t, p).groupBy(month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("shipping_cost").alias("total_revenue"))
            .orderBy(F.desc("month")))


def shipments_by_status(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Count and revenue per status."""
    return (_scope(t, p).groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("shipping_cost").alias("total_revenue"))
            .orderBy("status"))


def shipment_top_drivers(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` assignees with the most shipments; NULL ``driver_id`` is its own group.

    No role or active test: the name is that of whichever user has the id.
    """
    agg = per_driver(_scope(t, p))
    names = t.users.select(F.col("id").alias("_uid"), person_name().alias("driver_name"))
    joined = agg.join(names, agg["driver_id"] == names["_uid"], "left")
    r = joined.select(
        "driver_id", "driver_name", F.col("shipment_count").alias("count"), "completed_count",
        "total_revenue", completion_rate("completed_count", "shipment_count").alias("completion_rate"))
    return top(r, k, F.desc("count"), F.asc_nulls_first("driver_id"))


def shipment_top_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` client ids with the most shipments; walk-ins (NULL) are one group."""
    agg = per_client(_scope(t, p))
    names = t.clients.select(F.col("id").alias("_cid"), F.col("business_name").alias("client_name"))
    joined = agg.join(names, agg["client_id"] == names["_cid"], "left")
    r = joined.select("client_id", "client_name", F.col("shipment_count").alias("count"),
                      "total_revenue")
    return top(r, k, F.desc("count"), F.asc_nulls_first("client_id"))


def shipments_by_weekday(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Count and revenue per day of the week (Sunday 1 to Saturday 7)."""
    return (_scope(t, p)
            .groupBy(weekday_number("created_at").alias("day_number"),
                     weekday_name("created_at").alias("day_name"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("shipping_cost").alias("total_revenue"))
            .orderBy("day_number"))


def shipment_top_routes(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed (origin, destination) pairs, text as stored."""
    r = (_scope(t, p).groupBy("origin_address", "destination_address")
         .agg(F.count(F.lit(1)).alias("count")))
    return top(r, k, F.desc("count"), F.asc("origin_address"), F.asc("destination_address"))


def shipment_revenue_stats(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Total, mean, largest and smallest shipping cost (cancelled included)."""
    return _scope(t, p).agg(
        F.sum("shipping_cost").alias("total_revenue"),
        F.avg("shipping_cost").alias("avg_revenue"),
        F.max("shipping_cost").alias("max_revenue"),
        F.min("shipping_cost").alias("min_revenue"))


def shipment_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """All eight result sets of the shipment report, by name."""
    return {
        "status_summary": shipment_status_summary(t, p),
        "by_month": shipments_by_month(t, p),
        "by_status": shipments_by_status(t, p),
        "top_drivers": shipment_top_drivers(t, p),
        "top_clients": shipment_top_clients(t, p),
        "by_weekday": shipments_by_weekday(t, p),
        "top_routes": shipment_top_routes(t, p),
        "revenue_stats": shipment_revenue_stats(t, p),
    }



shipment_status_summary_job = as_job(shipment_status_summary)
shipments_by_month_job = as_job(shipments_by_month)
shipments_by_status_job = as_job(shipments_by_status)
shipment_top_drivers_job = as_job(shipment_top_drivers)
shipment_top_clients_job = as_job(shipment_top_clients)
shipments_by_weekday_job = as_job(shipments_by_weekday)
shipment_top_routes_job = as_job(shipment_top_routes)
shipment_revenue_stats_job = as_job(shipment_revenue_stats)
