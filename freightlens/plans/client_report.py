"""Client report: activity, billing, payment behaviour and new clients.

The period applies to the *shipment's* ``created_at``, also for billing
figures: invoices reach a client only through the chain
``client_accounts.id = shipments.client_id`` and
``invoices.shipment_id = shipments.id``, so invoices without a shipment or
client drop out.  Six result sets, seven with a start date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.numeric import pct
from freightlens.operators.filters import filter_period
from freightlens.operators.rollups import client_billing, per_client, top
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job
from freightlens.plans.general import general_clients_by_status
from freightlens.plans.scope import shipments_in_period
from freightlens.sources.tables import Tables


def billing_by_shipment_period(t: Tables, p: ReportParams) -> DataFrame:
    """Per-client billing over the invoices of the client's period shipments."""
    return client_billing(shipments_in_period(t, p), t.invoices, t.clients)


def client_most_active(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` active clients (status exactly ``active``) with the most period shipments.

    With a period set, clients without period shipments drop out; with no
    date bound at all, idle active clients take part with a count of 0.
    """
    active = t.clients.where(F.col("status") == F.lit("active")).select("id", "business_name")
    agg = per_client(shipments_in_period(t, p).where(F.col("client_id").isNotNull()))
    how = "inner" if (p.date_from or p.date_to) else "left"
    joined = active.join(agg, active["id"] == agg["client_id"], how)
    r = joined.select("id", "business_name",
                      F.coalesce(F.col("shipment_count"), F.lit(0)).cast("long").alias("shipment_count"),
                      "total_revenue", F.col("last_shipment").alias("last_shipment_date"))
    return top(r, k, F.desc("shipment_count"), F.asc("id"))


def client_top_billing(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` clients billed most through their period shipments' invoices."""
    b = billing_by_shipment_period(t, p)
    r = b.select("id", "business_name", "invoice_count", "total_billed", "total_paid", "total_pending")
    return top(r, k, F.desc("total_billed"), F.asc("id"))


def client_payment_rate(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10,
                        min_invoices: int = 3) -> DataFrame:
    """Among clients with more than ``min_invoices`` invoices, the ``k`` with the highest paid share."""
    b = billing_by_shipment_period(t, p).where(F.col("invoice_count") > min_invoices)
    r = b.select("id", "business_name", "invoice_count", "paid_count",
                 pct(F.col("paid_count"), F.col("invoice_count"), 2, 6).alias("payment_rate"),
                 "total_billed")
    return top(r, k, F.desc("payment_rate"), F.asc("id"))


def client_pending_payments(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest pending amount.

    ``next_due_date`` is the latest due date over all of the client's joined
    invoices, paid ones included.
    """
    b = billing_by_shipment_period(t, p).where(F.col("total_pending") > 0)
    r = b.select("id", "business_name", F.col("total_pending").alias("pending_amount"),
                 "pending_count", "next_due_date")
    return top(r, k, F.desc("pending_amount"), F.asc("id"))


def client_payment_speed(t: Tables, p: ReportParams = DEFAULT_PARAMS, k: int = 10,
                         min_paid: int = 3) -> DataFrame:
    """Among clients with at least ``min_paid`` paid invoices, the ``k`` paying fastest.

    ``avg_payment_days`` is the mean of calendar days from issue to payment.
    """
    b = billing_by_shipment_period(t, p).where(F.col("paid_count") >= min_paid)
    r = b.select("id", "business_name", F.col("paid_count").alias("paid_invoices"),
                 (F.col("paid_days").cast("double") / F.col("paid_count").cast("double"))
                 .alias("avg_payment_days"))
    return top(r, k, F.asc("avg_payment_days"), F.asc("id"))


def client_status_counts(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """All clients per status text (same as the general report's)."""
    return general_clients_by_status(t, p)


def client_new(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Clients whose own ``created_at`` lies in the period, newest first."""
    c = filter_period(t.clients, "created_at", p.date_from, p.date_to)
    return c.select("id", "business_name", "created_at").orderBy(F.desc("created_at"), F.desc("id"))


def client_report(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The client report's result sets; ``new_clients`` only when a start date is set."""
    out = {
        "most_active": client_most_active(t, p),
        "top_billing": client_top_billing(t, p),
        "payment_rate": client_payment_rate(t, p),
        "status_counts": client_status_counts(t, p),
        "pending_payments": client_pending_payments(t, p),
        "payment_speed": client_payment_speed(t, p),
    }
    if p.date_from:
        out["new_clients"] = client_new(t, p)
    return out


client_most_active_job = as_job(client_most_active)
client_top_billing_job = as_job(client_top_billing)
client_payment_rate_job = as_job(client_payment_rate)
client_pending_payments_job = as_job(client_pending_payments)
client_payment_speed_job = as_job(client_payment_speed)
client_new_job = as_job(client_new)
client_status_counts_job = as_job(client_status_counts)
