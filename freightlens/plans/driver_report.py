"""Driver report: load, completion and revenue of drivers in the period.

An active driver is a user with role ``transportista`` and ``active`` true.
Filters: the period on ``created_at`` and an optional ``driver_id``.  The
per-assignee sets (status distribution, monthly performance, top clients)
exist only when a driver id is given and apply no role test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.numeric import half_up_ratio
from freightlens.operators.filters import filter_party
from freightlens.operators.rollups import (DELIVERED, client_rollup, completion_rate, count_if,
                                           driver_rollup, drivers, month_of, per_driver,
                                           revenue_per_shipment, status_is, top, user_names)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.scope import shipments_in_period
from freightlens.sources.tables import Tables


def _scope(t: Tables, p: ReportParams) -> DataFrame:
    return filter_party(shipments_in_period(t, p), driver_id=p.driver_id)


def _one_driver(t: Tables, p: ReportParams) -> DataFrame:
    if p.driver_id in (None, "", 0, "0"):
        raise ValueError("this result set needs a driver_id")
    return _scope(t, p)


def driver_summary(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Active drivers in total, and the mean/max load and mean completion rate of those who drove.

    The mean completion rate is the unweighted, unrounded mean of each
    driver's ``100 * delivered / shipments``.
    """
    active = drivers(t.users, active_only=True)
    total = active.agg(F.count(F.lit(1)).alias("total_active_drivers"))
    agg = per_driver(_scope(t, p).where(F.col("driver_id").isNotNull()))
    drove = agg.join(active.select("id"), agg["driver_id"] == active["id"], "inner")
    stats = drove.agg(
        F.avg("shipment_count").cast("double").alias("avg_shipments_per_driver"),
        F.max("shipment_count").alias("max_shipments_by_driver"),
        F.avg(F.col("completed_count") * 100.0 / F.col("shipment_count")).cast("double")
        .alias("avg_completion_rate"))
    return total.crossJoin(stats)


def driver_performance(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every active driver with period counts by status, revenue and completion rate.

    Idle drivers appear with zero counts, NULL revenue and a rate of 0.
    """
    agg = per_driver(_scope(t, p).where(F.col("driver_id").isNotNull()))
    population = user_names(drivers(t.users, active_only=True))
    joined = population.join(agg, population["id"] == agg["driver_id"], "left")
    zero = F.lit(0).cast("long")
    r = joined.select(
        "id", "driver_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("shipment_count", "completed_count", "in_transit_count", "pending_count", "cancelled_count")],
        "total_revenue")
    r = r.withColumn("completion_rate",
                     F.coalesce(completion_rate(), F.lit(0).cast("decimal(6,2)")))
    return r.orderBy(F.desc("shipment_count"), F.asc("id"))


def driver_top_volume(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` active drivers with the most period shipments."""
    r = driver_rollup(_scope(t, p), t.users, active_only=True)
    r = r.select("id", "driver_name", "shipment_count", "completed_count", "total_revenue",
                 completion_rate().alias("completion_rate"))
    return top(r, k, F.desc("shipment_count"), F.asc("id"))


def driver_status_distribution(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One assignee's period shipments and revenue per status."""
    return (_one_driver(t, p).groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("shipping_cost").alias("total_revenue"))
            .orderBy("status"))


def driver_monthly_performance(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One assignee's shipments, deliveries, revenue and completion rate per month."""
    r = (_one_driver(t, p).groupBy(month_of("created_at").alias("month"))
         .agg(F.count(F.lit(1)).alias("shipment_count"),
              count_if(status_is(DELIVERED)).alias("completed_count"),
              F.sum("shipping_cost").alias("total_revenue")))
    return r.withColumn("completion_rate", completion_rate()).orderBy("month")


def driver_top_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """The ``k`` clients one assignee carried most in the period."""
    r = client_rollup(_one_driver(t, p), t.clients)
    r = r.select("id", F.col("business_name").alias("client_name"), "shipment_count", "total_revenue")
    return top(r, k, F.desc("shipment_count"), F.asc("id"))


def driver_top_revenue(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` active drivers with the highest period revenue and revenue per shipment."""
    r = driver_rollup(_scope(t, p), t.users, active_only=True)
    r = r.select("id", "driver_name", "total_revenue", "shipment_count",
                 revenue_per_shipment().alias("avg_revenue_per_shipment"))
    return top(r, k, F.desc("total_revenue"), F.asc("id"))


def driver_efficiency(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` active drivers with the most shipments per working day (distinct dates).

    Shipments collapse to (driver, day) first, so the distinct-day count is a
    second small aggregate rather than a per-driver set of dates.
    """
    s = _scope(t, p).where(F.col("driver_id").isNotNull())
    per_day = s.groupBy("driver_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    per_drv = per_day.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("working_days"), F.sum("n").cast("long").alias("total_shipments"))
    population = user_names(drivers(t.users, active_only=True))
    r = per_drv.join(population, per_drv["driver_id"] == population["id"], "inner")
    r = r.select("id", "driver_name", "working_days", "total_shipments",
                 half_up_ratio(F.col("total_shipments"), F.col("working_days"), 2, 12)
                 .alias("shipments_per_day"))
    return top(r, k, F.desc("shipments_per_day"), F.asc("id"))


def driver_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The driver report's result sets; the per-assignee ones only with a driver id."""
    out = {
        "summary": driver_summary(t, p),
        "performance": driver_performance(t, p),
        "top_volume": driver_top_volume(t, p),
        "top_revenue": driver_top_revenue(t, p),
        "efficiency": driver_efficiency(t, p),
    }
    if p.driver_id not in (None, "", 0, "0"):
        out["status_distribution"] = driver_status_distribution(t, p)
        out["monthly_performance"] = driver_monthly_performance(t, p)
        out["top_clients"] = driver_top_clients(t, p)
    return out


# The per-assignee sets run for driver 3 in the standard schedule.
STANDARD_DRIVER_ID = 3

driver_summary_job = as_job(driver_summary)
driver_performance_job = as_job(driver_performance)
driver_top_volume_job = as_job(driver_top_volume)
driver_status_distribution_job = as_job(driver_status_distribution, driver_id=STANDARD_DRIVER_ID)
driver_monthly_performance_job = as_job(driver_monthly_performance, driver_id=STANDARD_DRIVER_ID)
driver_top_clients_job = as_job(driver_top_clients, driver_id=STANDARD_DRIVER_ID)
driver_top_revenue_job = as_job(driver_top_revenue)
driver_efficiency_job = as_job(driver_efficiency)
