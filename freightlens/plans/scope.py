"""The filtered fact frames each report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlens.operators.filters import filter_party, filter_period, filter_status
from freightlens.params import ReportParams
from freightlens.sources.tables import Tables


def shipments_in_period(t: Tables, p: ReportParams, party: bool = False,
                        status: bool = False) -> DataFrame:
    """Shipments whose ``created_at`` lies in the period, optionally also by client/driver and status."""
    df = filter_period(t.shipments, "created_at", p.date_from, p.date_to)
    if party:
        df = filter_party(df, p.client_id, p.driver_id)
    if status:
        df = filter_status(df, p.status)
    return df


def invoices_in_period(t: Tables, p: ReportParams, status: bool = False) -> DataFrame:
    """Invoices whose ``issue_date`` lies in the period, optionally also by status."""
    df = filter_period(t.invoices, "issue_date", p.date_from, p.date_to)
    if status:
        df = filter_status(df, p.status)
    return df
