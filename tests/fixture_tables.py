"""A hand-sized set of tables (made up for the tests) that pins the reports' edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from freightlens.sources import schemas
from freightlens.sources.tables import Tables


def _rows(schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def fixture_tables(spark) -> Tables:
    users = [
        {"id": 1, "email": "ana@x.test", "firstname": "Ana", "lastname": "Ruiz", "role": "transportista", "active": True},
        {"id": 2, "email": "luis@x.test", "firstname": "Luis", "lastname": "Paz", "role": "transportista", "active": False},
        {"id": 3, "email": "eva@x.test", "firstname": "Eva", "lastname": "Sol", "role": "admin", "active": True},
        {"id": 4, "email": "noa@x.test", "firstname": "Noa", "lastname": "Rey", "role": "transportista", "active": True},
    ]
    for u in users:
        u["created_at"] = ts("2023-01-01 00:00:00")
    clients = [
        {"id": 1, "business_name": "Acme", "status": "active"},
        {"id": 2, "business_name": "Boreal", "status": "inactive"},
        {"id": 3, "business_name": "Cumbre", "status": "active"},
    ]
    for c in clients:
        c.update(tax_id=f"3000000000{c['id']}", country="Argentina", credit_limit=Decimal("0.00"),
                 created_at=ts("2023-06-01 00:00:00"), updated_at=ts("2023-06-01 00:00:00"))
    ships = [
        (1, "Acme", 1, 1, "entregado", "100.00", "2024-01-01 00:00:00"),
        (2, "Acme", 1, 1, "entregado", "50.50", "2024-01-01 09:00:00"),
        (3, "Acme", 1, 1, "pendiente", "20.00", "2024-01-07 12:00:00"),
        (4, "Boreal", 2, 2, "en_transito", "80.00", "2024-01-15 08:00:00"),
        (5, "Walk-in", None, 3, "cancelado", "10.00", "2024-01-20 10:00:00"),
        (6, "Walk-in", None, None, "entregado", "40.00", "2024-01-31 00:00:00"),
        (7, "Acme", 1, 1, "entregado", "999.00", "2024-01-31 00:00:01"),
    ]
    shipments = [{"id": i, "ref_code": f"REF-{i}", "customer": cust, "client_id": cid, "driver_id": drv,
                  "status": st, "shipping_cost": Decimal(cost), "origin_address": "Depot A",
                  "destination_address": "Street B", "lift_gate": "NO", "appointment": "NO",
                  "pallet_jack": "NO", "created_at": ts(at), "updated_at": ts(at)}
                 for i, cust, cid, drv, st, cost, at in ships]
    invs = [
        (1, 1, "pagada", "100.00", "2024-01-02", "2024-01-12", "2024-01-12 23:00:00"),
        (2, 2, "pagada", "50.50", "2024-01-02", "2024-01-12", "2024-01-18 08:00:00"),
        (3, 2, "pagada", "5.00", "2024-01-03", "2024-02-02", "2024-01-04 08:00:00"),
        (4, 3, "pendiente", "20.00", "2024-01-08", "2024-01-18", "2024-01-08 08:00:00"),
        (5, None, "vencida", "70.00", "2024-01-09", "2024-01-19", "2024-01-25 08:00:00"),
    ]
    invoices = [{"id": i, "invoice_number": f"F-2024-{i:04d}", "customer": "Acme", "shipment_id": sid,
                 "status": st, "total": Decimal(total), "subtotal": Decimal(total), "tax": Decimal("0.00"),
                 "issue_date": d(issue), "due_date": d(due), "created_at": ts(issue + " 00:00:00"),
                 "updated_at": ts(upd)} for i, sid, st, total, issue, due, upd in invs]
    frames = {
        "app_users": spark.createDataFrame(_rows(schemas.APP_USERS, users), schemas.APP_USERS),
        "client_accounts": spark.createDataFrame(_rows(schemas.CLIENT_ACCOUNTS, clients), schemas.CLIENT_ACCOUNTS),
        "shipments": spark.createDataFrame(_rows(schemas.SHIPMENTS, shipments), schemas.SHIPMENTS),
        "invoices": spark.createDataFrame(_rows(schemas.INVOICES, invoices), schemas.INVOICES),
    }
    return Tables(spark, None, **frames)
