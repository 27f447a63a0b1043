"""Batch changes over the stored request log equal one-request-at-a-time application."""

import pytest

from freightlens.plans import invoice_changes, party_changes
from freightlens.sources.tables import Tables
from tests import serial


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def t(spark, folder):
    return Tables(spark, folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_invoice_status(t, folder):
    want = serial.last_status(folder, "invoice", "invoices", ("pendiente", "pagada", "vencida", "cancelada"))
    assert rows(invoice_changes.apply_invoice_status_changes(t)) == want


def test_subclients(t, folder):
    assert rows(party_changes.insert_subclients(t)) == sorted(serial.insert_subclients(folder))


def test_invoice_intake(t, folder):
    assert rows(invoice_changes.ingest_invoice_requests(t)) == sorted(serial.ingest_invoices(folder))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_item_descriptions(spark, data_dir, scale):
    import os
    root = os.path.join(data_dir, scale)
    got = rows(party_changes.apply_item_description_changes(Tables(spark, root)))
    assert got == sorted(serial.item_descriptions(root))


def test_client_changes(t, folder):
    cols = ("id", "business_name", "tax_id", "country", "credit_limit", "status", "created_at", "updated_at")
    assert rows(party_changes.apply_client_changes(t).select(*cols)) == serial.client_changes(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_user_changes(spark, data_dir, scale):
    import os
    root = os.path.join(data_dir, scale)
    assert rows(party_changes.apply_user_changes(Tables(spark, root))) == serial.user_changes(root)
