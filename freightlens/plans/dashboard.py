"""The live statistics dashboard and the selector lists next to it.

The dashboard answers "how is the period going": shipment counts per status,
revenue and delivery rate, status shares, the five busiest drivers and the
five busiest clients.  Counts and arrays come from aggregates over the one
filtered shipments frame; each part is a single row, so the parts are
combined with cross joins of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.numeric import pct
from freightlens.functions.text import fold, person_name
from freightlens.operators.filters import default_period
from freightlens.operators.rollups import (CANCELLED, DELIVERED, IN_TRANSIT, PENDING,
                                           ROLE_DRIVER, UNASSIGNED_NAME, count_if, drivers,
                                           status_is, top)
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job, as_json_job
from freightlens.plans.scope import shipments_in_period
from freightlens.sources.tables import Tables

MONEY_SUM = "decimal(22,2)"


def dashboard_params(p: ReportParams) -> ReportParams:
    """Missing dates default to the month before ``as_of`` (see ``default_period``)."""
    lo, hi = default_period(p.as_of, p.date_from, p.date_to)
    return p.but(date_from=lo, date_to=hi)


def _period(t: Tables, p: ReportParams) -> DataFrame:
    return shipments_in_period(t, dashboard_params(p), party=True, status=True)


def active_client_count(t: Tables) -> DataFrame:
    return t.clients.agg(count_if(F.col("status") == F.lit("active")).alias("active_clients"))


def period_groups(t: Tables, p: ReportParams) -> DataFrame:
    """Period shipments collapsed to (status, driver, client, customer text): count and revenue.

    Every dashboard part is derived from this one aggregate, so the
    shipments table is scanned and shuffled once; the parts' identical
    subplans share that exchange.
    """
    return (_period(t, p).groupBy("status", "driver_id", "client_id", "customer")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("shipping_cost").alias("rev")))


def _n_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def dashboard_counts(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row of period counts, revenue and delivery rate (zeros on empty input).

    ``active_clients`` is the global count of clients whose status is exactly
    ``active``; ``period_clients``/``period_drivers`` are the distinct client
    and driver ids seen in the period.
    """
    g = period_groups(t, p)
    counts = g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_shipments"),
        _n_if(status_is(PENDING)).alias("pending_shipments"),
        _n_if(status_is(IN_TRANSIT)).alias("in_transit_shipments"),
        _n_if(status_is(DELIVERED)).alias("delivered_shipments"),
        _n_if(status_is(CANCELLED)).alias("cancelled_shipments"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("client_id").alias("period_clients"),
        F.count_distinct("driver_id").alias("period_drivers"))
    counts = counts.withColumn(
        "delivery_success_rate",
        F.coalesce(pct(F.col("delivered_shipments"), F.col("total_shipments"), 1, 5),
                   F.lit(0).cast("decimal(5,1)")))
    return counts.crossJoin(active_client_count(t))


def dashboard_status_share(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per status present: count and its share of the period total (one decimal)."""
    g = period_groups(t, p)
    per_status = g.groupBy("status").agg(F.sum("n").cast("long").alias("count"))
    total = g.agg(F.sum("n").cast("long").alias("_total"))
    return (per_status.crossJoin(total)
            .select("status", "count", pct(F.col("count"), F.col("_total"), 1, 5).alias("percentage")))


def dashboard_top_drivers(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """Top ``k`` assignees by shipment count.

    Shipments whose ``driver_id`` is NULL or not a driver's id pool as
    driver 0, ``Sin asignar``; inactive drivers still count.
    """
    per_id = period_groups(t, p).groupBy("driver_id").agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"))
    d = drivers(t.users, active_only=False).select(
        F.col("id").alias("_uid"), person_name().alias("_uname"))
    joined = per_id.join(d, per_id["driver_id"] == d["_uid"], "left")
    pooled = joined.groupBy(
        F.coalesce(F.col("_uid"), F.lit(0).cast("long")).alias("driver_id"),
        F.when(F.col("_uid").isNull(), F.lit(UNASSIGNED_NAME)).otherwise(F.col("_uname")).alias("driver_name"),
    ).agg(F.sum("n").cast("long").alias("shipment_count"),
          F.sum("rev").cast(MONEY_SUM).alias("total_revenue"))
    return top(pooled, k, F.desc("shipment_count"), F.asc("driver_id"), F.asc_nulls_first("driver_name"))


def dashboard_top_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 5) -> DataFrame:
    """Top ``k`` clients by shipment count; unmatched shipments use id 0 and their customer text."""
    per_pair = (period_groups(t, p).groupBy("client_id", "customer")
                .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))
    c = t.clients.select(F.col("id").alias("_cid"), F.col("business_name").alias("_cname"))
    joined = per_pair.join(c, per_pair["client_id"] == c["_cid"], "left")
    grouped = joined.groupBy(
        F.coalesce(F.col("_cid"), F.lit(0).cast("long")).alias("id"),
        F.when(F.col("_cid").isNull(), F.col("customer")).otherwise(F.col("_cname")).alias("business_name"),
    ).agg(F.sum("n").cast("long").alias("shipment_count"),
          F.sum("rev").cast(MONEY_SUM).alias("total_revenue"))
    return top(grouped, k, F.desc("shipment_count"), F.asc("id"), F.asc_nulls_first("business_name"))


def _ranked_array(df: DataFrame, order: list, fields: list[str], name: str) -> DataFrame:
    """Fold a small, already limited frame into one array column in rank order."""
    ranked = df.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_rank", *fields))),
            lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name))


def live_dashboard(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The whole dashboard as one row: counts, status shares and both top-five lists."""
    counts = dashboard_counts(t, p).select(
        "total_shipments", "pending_shipments", "in_transit_shipments", "delivered_shipments",
        "cancelled_shipments", "active_clients", "total_revenue", "delivery_success_rate")
    # The share's revenue rides along inside the array and is dropped by a
    # transform, so this branch needs the same aggregate (revenue included)
    # as the others and all of them reuse one shuffle of the shipments.
    per_status = (period_groups(t, p).groupBy("status")
                  .agg(F.sum("n").cast("long").alias("count"), F.sum("rev").alias("_rev")))
    totals = counts.select(F.col("total_shipments").alias("_total"), F.col("total_revenue").alias("_all_rev"))
    shares = (per_status.crossJoin(totals)
              .withColumn("percentage", pct(F.col("count"), F.col("_total"), 1, 5))
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("status", "count", "percentage", "_rev", "_all_rev"))),
                               lambda e: F.struct(e["status"].alias("status"), e["count"].alias("count"),
                                                  e["percentage"].alias("percentage"))).alias("status_share")))
    drivers_arr = _ranked_array(
        dashboard_top_drivers(t, p), [F.desc("shipment_count"), F.asc("driver_id"), F.asc_nulls_first("driver_name")],
        ["driver_id", "driver_name", "shipment_count", "total_revenue"], "top_drivers")
    clients_arr = _ranked_array(
        dashboard_top_clients(t, p), [F.desc("shipment_count"), F.asc("id"), F.asc_nulls_first("business_name")],
        ["id", "business_name", "shipment_count", "total_revenue"], "top_clients")
    return counts.crossJoin(shares).crossJoin(drivers_arr).crossJoin(clients_arr)


def live_dashboard_json(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The dashboard row serialised as one JSON object, NULL fields kept."""
    from freightlens.sources.sinks import to_json_column
    return to_json_column(live_dashboard(t, p))


def client_options(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Active clients (status exactly ``active``) for a selector, by folded name then id."""
    return (t.clients.where(F.col("status") == F.lit("active"))
            .select("id", "business_name")
            .orderBy(fold("business_name").asc_nulls_first(), F.asc("id")))


def driver_options(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Active drivers for a selector: id and full name, by folded name (NULL first) then id."""
    return (t.users.where((F.col("role") == F.lit(ROLE_DRIVER)) & F.col("active"))
            .select("id", person_name().alias("name"))
            .orderBy(fold("name").asc_nulls_first(), F.asc("id")))


live_dashboard_job = as_json_job(live_dashboard, "dashboard")
client_options_job = as_job(client_options)
driver_options_job = as_job(driver_options)
dashboard_counts_job = as_job(dashboard_counts)
dashboard_status_share_job = as_job(dashboard_status_share)
dashboard_top_drivers_job = as_job(dashboard_top_drivers)
dashboard_top_clients_job = as_job(dashboard_top_clients)
