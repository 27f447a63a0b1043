"""CSV extracts of the period's shipments, clients, drivers and the general listing.

Each extract is a DataFrame with snake_case columns in the file's row order;
:func:`write_export` applies the Spanish headers and the dated file name.
Filters match the live dashboard's: the period on ``created_at`` (missing
dates default to the month before ``as_of``), client, driver and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.text import person_name
from freightlens.operators.rollups import (client_rollup, driver_rollup, spread_null_keys)
from freightlens.operators.skew import skew_safe_join
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.dashboard import dashboard_params
from freightlens.plans.scope import shipments_in_period
from freightlens.session import new_run_dir
from freightlens.sources.sinks import money_text, write_csv
from freightlens.sources.tables import Tables

# File stem and column headers of each extract kind.
EXPORTS = {
    "shipments": ("estadisticas_envios", {
        "ref_code": "Código de Referencia", "customer": "Cliente", "day": "Fecha",
        "origin_address": "Origen", "destination_address": "Destino", "shipping_cost": "Costo",
        "status": "Estado"}),
    "clients": ("estadisticas_clientes", {
        "business_name": "Cliente", "shipment_count": "Total Envíos",
        "total_revenue": "Ingresos Total", "last_shipment": "Último Envío"}),
    "drivers": ("estadisticas_transportistas", {
        "driver_name": "Transportista", "shipment_count": "Total Envíos",
        "total_revenue": "Ingresos Total", "completed_count": "Envíos Completados"}),
    "general": ("estadisticas_generales", {
        "id": "ID", "ref_code": "Código", "customer": "Cliente", "driver_name": "Transportista",
        "origin_address": "Origen", "destination_address": "Destino", "shipping_cost": "Costo",
        "status": "Estado", "created_day": "Fecha Creación"}),
}

MONEY_COLUMNS = {"shipping_cost", "total_revenue"}


def _scope(t: Tables, p: ReportParams) -> DataFrame:
    return shipments_in_period(t, dashboard_params(p), party=True, status=True)


def export_shipments(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The period's shipments, newest first (ties: higher id first), text unchanged."""
    return (_scope(t, p).orderBy(F.desc("created_at"), F.desc("id"))
            .select("ref_code", "customer", F.to_date("created_at").alias("day"), "origin_address",
                    "destination_address", "shipping_cost", "status"))


def export_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per client: period shipments, revenue and latest shipment; busiest first."""
    r = client_rollup(_scope(t, p), t.clients)
    return (r.select("id", "business_name", "shipment_count", "total_revenue", "last_shipment")
            .orderBy(F.desc("shipment_count"), F.asc("id")))


def export_drivers(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per driver (active or not): period shipments, revenue and deliveries; busiest first."""
    r = driver_rollup(_scope(t, p), t.users, active_only=False)
    return (r.select("id", "driver_name", "shipment_count", "total_revenue", "completed_count")
            .orderBy(F.desc("shipment_count"), F.asc("id")))


def export_general(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every period shipment with its assignee's name (any role), newest first.

    The name lookup is a row-level join, so a driver owning a large share
    of the shipments is salted (see :mod:`freightlens.operators.skew`) and
    unassigned shipments get spread-out keys instead of one NULL partition.
    """
    s = _scope(t, p).withColumn("_driver_key", spread_null_keys("driver_id"))
    names = t.users.select(F.col("id").alias("_uid"), person_name().alias("driver_name"))
    joined = skew_safe_join(s, names, "_driver_key", "_uid", "left")
    return (joined.orderBy(F.desc("created_at"), F.desc("id"))
            .select("id", "ref_code", "customer", "driver_name", "origin_address",
                    "destination_address", "shipping_cost", "status",
                    F.to_date("created_at").alias("created_day")))


def write_export(df: DataFrame, kind: str, out_dir: str, as_of: str,
                 single_file: bool = True) -> str:
    """Write an extract as ``<stem>_<as_of date>.csv`` with its Spanish headers.

    Money is written with two decimals and no thousands separator; NULL is
    an empty field; an empty extract gives a header-only file.
    """
    if kind not in EXPORTS:
        raise ValueError(f"unknown export kind: {kind}")
    stem, headers = EXPORTS[kind]
    cols = [c for c in df.columns if c in headers]
    out = df.select([money_text(c).alias(c) if c in MONEY_COLUMNS else F.col(c) for c in cols])
    return write_csv(out, out_dir, f"{stem}_{as_of[:10]}", headers, single_file=single_file)


def as_export_job(plan, kind: str):
    """Wrap an extract as ``job(spark, root, out_dir=None)`` that writes the named CSV and returns its rows.

    The file goes to ``out_dir``, by default a fresh folder under the session's checkpoint root.
    """

    def job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
        rows = plan(Tables(spark, root), DEFAULT_PARAMS)
        write_export(rows, kind, out_dir or new_run_dir(spark, "exports"), DEFAULT_PARAMS.as_of)
        return rows

    job.__doc__ = plan.__doc__
    return job


export_shipments_job = as_export_job(export_shipments, "shipments")
export_clients_job = as_export_job(export_clients, "clients")
export_drivers_job = as_export_job(export_drivers, "drivers")
export_general_job = as_export_job(export_general, "general")
