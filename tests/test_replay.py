"""Replaying a whole (made-up) request log: cross-entity order and resuming after a stop."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from freightlens.plans import replay
from freightlens.sources.schemas import SCHEMAS
from freightlens.sources.snapshots import snapshot_tables
from tests.batches import log, table

T0 = dt.datetime(2025, 1, 1)
BODY = {"ref_code": "REF-9", "customer": "Acme", "origin_address": "Depot A",
        "destination_address": "Street C", "shipping_cost": 5, "driver_id": 7}


@pytest.fixture()
def root(spark, scratch_dir):
    rows = {
        "app_users": [{"id": 7, "email": "d@x.test", "firstname": "Dan", "lastname": "Paz",
                       "role": "transportista", "active": True, "created_at": T0}],
        "client_accounts": [{"id": 1, "business_name": "Acme SA", "tax_id": "30000000001",
                             "country": "Argentina", "credit_limit": Decimal("0.00"), "status": "active",
                             "created_at": T0, "updated_at": T0}],
        "shipments": [{"id": i, "ref_code": f"REF-{i}", "customer": "Acme", "client_id": 1,
                       "origin_address": "Depot A", "destination_address": "Street B", "status": "pendiente",
                       "shipping_cost": Decimal("10.00"), "driver_id": 7, "lift_gate": "NO",
                       "appointment": "NO", "pallet_jack": "NO", "created_at": T0, "updated_at": T0}
                      for i in (1, 2, 3)],
    }
    requests = log(spark, [
        (1, "shipment", "set_status", 1, {"status": "en_transito"}),
        (2, "shipment", "update", 1, {**BODY, "status": "entregado"}),     # later update's status wins
        (3, "shipment", "update", 2, BODY),
        (4, "shipment", "set_status", 2, {"status": "cancelado"}),         # later status change wins
        (5, "invoice", "create", None, {"customer": "Acme", "issue_date": "2026-01-02",
                                        "due_date": "2026-02-01", "shipment_id": 3,
                                        "items": [{"description": "Flete", "quantity": 2, "unit_price": "10.5"}]}),
        (6, "shipment", "delete", 3, {}),                                  # after the invoice: it stays valid
        (7, "shipment", "attach_documents", 3, {"documents": [{"name": "a.pdf", "path": "uploads/a.pdf"}]}),
        (8, "subclient", "create", None, {"client_id": 1, "business_name": "Acme Sur"}),
        (9, "client", "delete", 1, {}),                                    # after the subclient
        (10, "subclient", "create", None, {"client_id": 1, "business_name": "Acme Norte"}),  # parent gone
    ])
    folder = os.path.join(scratch_dir, "tables")
    for name, schema in SCHEMAS.items():
        if name == "change_requests":
            df = requests
        else:
            df = table(spark, name, rows.get(name, []))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_cross_entity_order_follows_seq(spark, root, scratch_dir):
    manifest = replay.replay_log(spark, root, os.path.join(scratch_dir, "wh"))
    t = snapshot_tables(spark, manifest)
    status = {r.id: r.status for r in t.shipments.collect()}
    assert status == {1: "entregado", 2: "cancelado"}
    inv = t.invoices.collect()
    assert len(inv) == 1 and inv[0].shipment_id == 3 and inv[0].total == Decimal("21.00")
    assert t.shipment_documents.count() == 0
    assert [r.business_name for r in t.subclients.collect()] == ["Acme Sur"]
    assert t.clients.count() == 0


def test_resume_after_a_stop_gives_the_same_snapshot(spark, root, scratch_dir, monkeypatch):
    full = replay.replay_log(spark, root, os.path.join(scratch_dir, "once"))
    wh = os.path.join(scratch_dir, "twice")
    monkeypatch.setattr(replay, "STEPS", replay.STEPS[:4])
    replay.replay_log(spark, root, wh)
    monkeypatch.undo()
    resumed = replay.replay_log(spark, root, wh)
    a, b = snapshot_tables(spark, full), snapshot_tables(spark, resumed)
    for name in full["tables"]:
        assert sorted(map(tuple, a.get(name).collect())) == sorted(map(tuple, b.get(name).collect())), name


def test_a_batch_only_rewrites_the_tables_it_changes(spark, root, scratch_dir):
    log = spark.read.parquet(os.path.join(root, "change_requests.parquet"))
    only_status = log.where("entity = 'shipment' AND action = 'set_status'")
    manifest = replay.replay_log(spark, root, os.path.join(scratch_dir, "partial"), requests=only_status)
    assert manifest["tables"]["invoices"] == os.path.join(root, "invoices.parquet")
    assert manifest["tables"]["app_users"] == os.path.join(root, "app_users.parquet")
    assert manifest["tables"]["shipments"] != os.path.join(root, "shipments.parquet")
    status = {r.id: r.status for r in snapshot_tables(spark, manifest).shipments.collect()}
    assert status == {1: "en_transito", 2: "cancelado", 3: "pendiente"}
