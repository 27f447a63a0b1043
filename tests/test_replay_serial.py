"""Whole request logs replayed as batches and one request at a time."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from freightlens.plans.replay import replay_log
from freightlens.plans.shipment_log import shipment_status_history_job
from freightlens.sources.schemas import SCHEMAS
from freightlens.sources.snapshots import snapshot_tables
from tests import serial, serial_log
from tests.batches import log, table

T0 = dt.datetime(2026, 1, 1)


def random_log(draw: random.Random, n: int) -> list[tuple]:
    """Made-up requests that often name rows created or deleted earlier in the log."""
    items = lambda: [{"description": f"Caja {draw.randrange(9)}", "quantity": 1, "weight": 2, "value": "3.5"}
                     for _ in range(draw.randrange(3))]
    documents = lambda: [{"name": "a.PDF", "path": f"uploads/{draw.randrange(99)}.pdf", "mime_type": "application/pdf"}
                         for _ in range(draw.randrange(3))]
    shipment = lambda: {"ref_code": "REF-1", "customer": "Acme", "origin_address": "Depot A", "destination_address": "Street C",
                        "shipping_cost": draw.randrange(99), "driver_id": draw.randrange(6, 12),
                        "items": draw.choice([None, items(), items()]), "documents": documents()}
    status = lambda: draw.choice(["pendiente", "en_transito", "entregado", "unknown"])
    person = lambda: {"email": f"{draw.choice('abcdef')}@x.test", "firstname": "Ana", "lastname": "Paz", "password": "secret1",
                      "role": "transportista"}
    client = lambda: {"business_name": "Acme SA", "tax_id": f"3000000000{draw.randrange(6)}"}
    line = {"description": "Flete", "quantity": 2, "unit_price": "10.5"}
    forms = [
        ("user", "create", person), ("client", "create", client), ("client", "delete", dict),
        ("subclient", "create", lambda: {"client_id": draw.randrange(1, 7), "business_name": "Acme Sur"}),
        *[("shipment", "create", shipment)] * 3, *[("shipment", "update", lambda: shipment() | {"status": draw.choice([None, status()])})] * 3,
        *[("shipment", "set_status", lambda: {"status": status()})] * 4, ("shipment", "delete", dict),
        ("shipment", "attach_documents", lambda: {"documents": documents()}),
        ("shipment", "attach_pod", lambda: {"documents": documents()}), *[("document", "delete", dict)] * 2,
        *[("invoice", "create", lambda: {"customer": "Acme", "issue_date": "2026-01-02", "due_date": "2026-02-01",
                                         "shipment_id": draw.randrange(1, 12), "items": [line]})] * 3,
        ("invoice", "set_status", lambda: {"status": draw.choice(["pagada", "vencida"])}),
        ("invoice", "link_accounting", lambda: {"quickbooks_id": f"qb-{draw.randrange(9)}"}), ("invoice", "delete", dict)]
    rows = []
    for seq in range(1, n + 1):
        entity, action, make = draw.choice(forms)
        rows.append((seq, entity, action, None if action == "create" else draw.randrange(1, 12), make()))
    return rows


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    at = {"created_at": T0, "updated_at": T0}
    rows = {
        "app_users": [{"id": 7, "email": "a@x.test", "firstname": "Dan", "lastname": "Paz", "role": "admin", "active": True, "created_at": T0}],
        "client_accounts": [{"id": i, "business_name": "Acme SA", "tax_id": f"3000000000{i}", "country": "Argentina",
                             "credit_limit": Decimal("0.00"), "status": "active", **at} for i in (1, 2)],
        "subclients": [{"id": 1, "client_id": 1, "name": "S", "business_name": "Sur", **at}],
        "item_descriptions": [{"id": 1, "description": "Caja", "is_default": True}],
        "shipments": [{"id": i, "ref_code": "REF", "customer": "Acme", "origin_address": "Depot A", "destination_address": "Street B",
                       "status": "pendiente", "shipping_cost": Decimal("10.00"), "driver_id": 7, "lift_gate": "NO",
                       "appointment": "NO", "pallet_jack": "NO", **at} for i in (1, 2, 3)],
        "shipment_items": [{"id": i, "shipment_id": i, "description": "Caja", "quantity": 1, "weight": Decimal(1), "value": Decimal(1)} for i in (1, 2)],
        "shipment_documents": [{"id": i, "shipment_id": 1, "name": "x.pdf", "file_content": "uploads/x.pdf",
                                "document_type": "pod", "created_at": T0} for i in (1, 2)],
        "invoices": [{"id": i, "invoice_number": f"F-2026-000{i}", "customer": "Acme", "issue_date": T0.date(), "due_date": T0.date(),
                      "subtotal": Decimal(1), "tax": Decimal(0), "total": Decimal(1), "status": "pendiente", "shipment_id": 1, **at} for i in (1, 2)],
        "invoice_items": [{"id": 1, "invoice_id": 1, "description": "Flete", "quantity": 1, "unit_price": Decimal(1), "amount": Decimal(1)}],
    }
    for name in SCHEMAS:
        rows_of = log(spark, random_log(random.Random(8), 260)) if name == "change_requests" else table(spark, name, rows.get(name, []))
        rows_of.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(params=["made up", "sf0.001", "odd"])
def root(request, made_up, data_dir):
    return made_up if request.param == "made up" else os.path.join(data_dir, request.param)


def test_replay_and_history_equal_serial_application(spark, root, scratch_dir):
    t = snapshot_tables(spark, replay_log(spark, root, os.path.join(scratch_dir, "wh")))
    office = serial_log.replay(root)
    for name, rows in office.tables.items():
        names = [c for c in t.get(name).columns if all(c in r for r in rows.values())]
        assert {r.id: tuple(r[c] for c in names) for r in t.get(name).collect()} == {
            i: tuple(r[c] for c in names) for i, r in rows.items()}, name
    assert sorted(r.id for r in t.users.collect()) == sorted(u[0] for u in serial.user_changes(root))
    assert sorted(r.id for r in t.clients.collect()) == sorted(c[0] for c in serial.client_changes(root))

    periods = sorted(map(tuple, shipment_status_history_job(spark, root).collect()), key=str)
    assert periods == sorted(((i, k, *p) for i, own in office.periods.items() for k, p in enumerate(own, 1)), key=str)
    final = {r.id: r.status for r in t.shipments.collect()}
    assert {p[0]: p[2] for p in periods if p[5] is None} == final
