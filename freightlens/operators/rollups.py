"""Aggregation kernels shared by the reports.

Facts are always aggregated by their key *before* they meet a dimension:
shipments collapse to one row per driver, client, month or route with a
map-side partial aggregate, so a hot key (one client may own a large share
of all shipments) is combined inside each task and never shuffles as raw
rows.  The few aggregated rows then join the dimension, and adaptive
execution picks the join strategy from their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.numeric import half_up_ratio, pct
from freightlens.functions.text import person_name
from freightlens.sources.schemas import MONEY

# Stored status values (data, kept in Spanish).
PENDING, IN_TRANSIT, DELIVERED, CANCELLED = "pendiente", "en_transito", "entregado", "cancelado"
SHIPMENT_STATUSES = (PENDING, IN_TRANSIT, DELIVERED, CANCELLED)
INV_PENDING, INV_PAID, INV_OVERDUE, INV_CANCELLED = "pendiente", "pagada", "vencida", "cancelada"
INVOICE_STATUSES = (INV_PENDING, INV_PAID, INV_OVERDUE, INV_CANCELLED)
ROLE_DRIVER = "transportista"
USER_ROLES = ("admin", "transportista", "contable")
UNASSIGNED_NAME = "Sin asignar"

DAY_NUMBER = "day_number"


def status_is(value: str, col: str = "status") -> Column:
    return F.col(col) == F.lit(value)


def count_when(cond: Column) -> Column:
    """Rows matching ``cond``; NULL when the input has no rows at all."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def count_if(cond: Column) -> Column:
    """Rows matching ``cond``; 0 on empty input."""
    return F.count_if(cond).cast("long")


def money_when(cond: Column, col: str) -> Column:
    """Sum of ``col`` over matching rows, 0 when none match; NULL on empty input."""
    return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0).cast(MONEY)))


def money_if(cond: Column, col: str) -> Column:
    """Sum of ``col`` over matching rows; NULL when none match."""
    return F.sum(F.when(cond, F.col(col)))


def month_of(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def weekday_number(col: str) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(F.col(col))


def weekday_name(col: str) -> Column:
    """Full English day name."""
    return F.date_format(F.col(col), "EEEE")


def top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered top-k)."""
    return df.orderBy(*order).limit(k)


def drivers(users: DataFrame, active_only: bool) -> DataFrame:
    """Users with the driver role, optionally only active ones."""
    pred = F.col("role") == F.lit(ROLE_DRIVER)
    if active_only:
        pred = pred & F.col("active")
    return users.where(pred)


def user_names(users: DataFrame, id_alias: str = "id", name_alias: str = "driver_name") -> DataFrame:
    return users.select(F.col("id").alias(id_alias), person_name().alias(name_alias))


def per_driver(shipments: DataFrame) -> DataFrame:
    """One row per ``driver_id`` (NULL included) with volume, status counts and revenue."""
    return shipments.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        count_if(status_is(DELIVERED)).alias("completed_count"),
        count_if(status_is(IN_TRANSIT)).alias("in_transit_count"),
        count_if(status_is(PENDING)).alias("pending_count"),
        count_if(status_is(CANCELLED)).alias("cancelled_count"),
        F.sum("shipping_cost").alias("total_revenue"))


def per_client(shipments: DataFrame) -> DataFrame:
    """One row per ``client_id`` (NULL included) with volume, revenue and latest shipment."""
    return shipments.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("shipping_cost").alias("total_revenue"),
        F.max("created_at").alias("last_shipment"))


def completion_rate(done: str = "completed_count", total: str = "shipment_count") -> Column:
    return pct(F.col(done), F.col(total), 2, 6)


def revenue_per_shipment(revenue: str = "total_revenue", count: str = "shipment_count") -> Column:
    return half_up_ratio(F.col(revenue), F.col(count), 2, 14, num_places=2)


def driver_rollup(shipments: DataFrame, users: DataFrame, active_only: bool) -> DataFrame:
    """Per-driver measures for drivers that have shipments (inner join to the driver population)."""
    agg = per_driver(shipments.where(F.col("driver_id").isNotNull()))
    population = user_names(drivers(users, active_only))
    return agg.join(population, agg["driver_id"] == population["id"], "inner").drop("driver_id")


def client_rollup(shipments: DataFrame, clients: DataFrame) -> DataFrame:
    """Per-client measures for clients that have shipments (inner join on ``client_id``)."""
    agg = per_client(shipments.where(F.col("client_id").isNotNull()))
    dim = clients.select("id", "business_name")
    return agg.join(dim, agg["client_id"] == dim["id"], "inner").drop("client_id")


def invoices_per_shipment(invoices: DataFrame) -> DataFrame:
    """Billing measures per ``shipment_id`` (invoices without a shipment drop out).

    Collapsing invoices to one row per shipment first means the later join
    with shipments is one-to-one and the per-client aggregate stays small.
    """
    paid = status_is(INV_PAID)
    pending = status_is(INV_PENDING)
    pay_days = F.datediff(F.to_date(F.col("updated_at")), F.col("issue_date"))
    return (invoices.where(F.col("shipment_id").isNotNull())
            .groupBy("shipment_id").agg(
                F.count(F.lit(1)).alias("invoice_count"),
                F.sum("total").alias("total_billed"),
                money_when(paid, "total").alias("total_paid"),
                money_when(pending, "total").alias("total_pending"),
                count_if(paid).alias("paid_count"),
                count_if(pending).alias("pending_count"),
                F.max("due_date").alias("next_due_date"),
                F.sum(F.when(paid, pay_days)).cast("long").alias("paid_days")))


def client_billing(shipments: DataFrame, invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Billing per client through the chain clients -> shipments -> invoices (all inner)."""
    per_ship = invoices_per_shipment(invoices)
    ships = shipments.where(F.col("client_id").isNotNull()).select(
        F.col("id").alias("shipment_id"), "client_id")
    joined = ships.join(per_ship, "shipment_id", "inner")
    per_client_billing = joined.groupBy("client_id").agg(
        F.sum("invoice_count").cast("long").alias("invoice_count"),
        F.sum("total_billed").cast("decimal(22,2)").alias("total_billed"),
        F.sum("total_paid").cast("decimal(22,2)").alias("total_paid"),
        F.sum("total_pending").cast("decimal(22,2)").alias("total_pending"),
        F.sum("paid_count").cast("long").alias("paid_count"),
        F.sum("pending_count").cast("long").alias("pending_count"),
        F.max("next_due_date").alias("next_due_date"),
        F.sum("paid_days").cast("long").alias("paid_days"))
    dim = clients.select("id", "business_name")
    return (per_client_billing.join(dim, per_client_billing["client_id"] == dim["id"], "inner")
            .drop("client_id"))


def spread_null_keys(col: str, salt_from: str = "id", buckets: int = 1024) -> Column:
    """A join key whose NULLs become distinct negative numbers.

    Rows without a partner (NULL key) would otherwise all hash to a single
    shuffle partition of an outer join; spreading them over ``buckets``
    values that can never match a real (positive) id keeps the partitions
    balanced without changing the result.
    """
    return F.coalesce(F.col(col), (F.lit(-1) - F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets))))
