"""Billing runs, merged accounts and name matching on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

from freightlens.plans import billing, client_matching, haulage, receivables
from freightlens.sources.schemas import SCHEMAS
from freightlens.sources.snapshots import current_tables
from tests.batches import bundle, table

T0 = dt.datetime(2026, 1, 5)


def shipment(i: int, status: str = "entregado", client: int | None = None, **other) -> dict:
    return {"id": i, "status": status, "client_id": client, "customer": f"Acme {i}", "shipping_cost": Decimal(i), "created_at": T0, **other}


def invoice(i: int, shipment_id: int | None, status: str = "pendiente", **other) -> dict:
    return {"id": i, "shipment_id": shipment_id, "status": status, "invoice_number": f"F-2026-{i:04d}", "total": Decimal(10),
            "subtotal": Decimal(10), "tax": Decimal(0), "created_at": T0, "updated_at": T0, "issue_date": T0.date(), "due_date": T0.date(), **other}


def stored(spark, folder: str, **rows) -> str:
    for name in SCHEMAS:
        table(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_second_billing_run_bills_nothing(spark, scratch_dir):
    root = stored(spark, f"{scratch_dir}/tables", shipments=[shipment(0), shipment(3), shipment(2), shipment(5, "Entregado"), shipment(7), shipment(8)],
                  invoices=[invoice(4, 3), invoice(9, 7, "cancelada"), invoice(6, 8, "Cancelada"), invoice(5, None)])
    first = billing.bill_delivered_shipments_job(spark, root, f"{scratch_dir}/wh").collect()
    assert [tuple(r)[:3] for r in sorted(first)] == [(0, 10, "F-2026-0005"), (2, 11, "F-2026-0006"), (7, 12, "F-2026-0007")]
    assert billing.bill_delivered_shipments_job(spark, root, f"{scratch_dir}/wh").count() == 0
    t, _ = current_tables(spark, root, f"{scratch_dir}/wh")
    assert t.invoices.count() == 7 and t.invoice_items.count() == 3
    assert all(r.total == r.subtotal == r.shipment_id and r.status == "pendiente" for r in t.invoices.where("id > 9").collect())


def test_merged_accounts_leave_nothing_to_merge(spark, scratch_dir):
    client = lambda i, tax: {"id": i, "business_name": f"C{i}", "tax_id": tax}
    root = stored(spark, f"{scratch_dir}/tables", shipments=[shipment(i, client=c) for i, c in enumerate([5, 5, 2, 9, None, 3])],
                  subclients=[{"id": 1, "client_id": 5}, {"id": 2, "client_id": 2}],
                  client_accounts=[client(2, "30-12345678-9"), client(5, "30123456789"), client(3, " 3012345678 9"), client(6, "--"), client(7, "")])
    first = client_matching.merge_duplicate_clients_job(spark, root, f"{scratch_dir}/wh").collect()
    assert sorted(map(tuple, first)) == [(3, 2, 1, 0), (5, 2, 2, 1)]
    assert client_matching.merge_duplicate_clients_job(spark, root, f"{scratch_dir}/wh").count() == 0
    t, _ = current_tables(spark, root, f"{scratch_dir}/wh")
    assert {r.id: r.client_id for r in t.shipments.collect()} == {0: 2, 1: 2, 2: 2, 3: 9, 4: None, 5: 2}
    assert sorted(r.id for r in t.clients.collect()) == [2, 6, 7] and {r.client_id for r in t.subclients.collect()} == {2}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_close_names_equal_a_comparison_of_all(spark):
    draw = random.Random(2)
    make = lambda: "".join(draw.choice("ab ç") for _ in range(draw.randrange(1, 9)))
    asked, known = sorted({make() for _ in range(150)}), sorted({make() for _ in range(150)})
    frame = lambda names, column: spark.createDataFrame([(n,) for n in names], f"{column} string")
    got = {(r.asked, r.known): r.distance for r in client_matching.close_names(frame(asked, "asked"), frame(known, "known")).collect()}
    assert got == {(a, b): edits(a, b) for a in asked for b in known if edits(a, b) <= 2}


def test_distances(spark):
    at = lambda i, *c: shipment(i, origin_lat=c[0], origin_lng=c[1], destination_lat=c[2], destination_lng=c[3])
    rows = [at(1, "0", "0", "0", "90"), at(2, " -34,5\t", "+180", "-34.5", "-180"), at(3, "90.1", "0", "0", "0"), at(4, "1.", "0", "0", "0"),
            at(5, None, "0", "0", "0"), at(6, "1e1", "0", "0", "0"), at(7, "90", "5", "-90", "99")]
    got = {r.id: r.distance_km for r in haulage.haul_distances(bundle(spark, None, shipments=table(spark, "shipments", rows))).collect()}
    quarter = 6371 * 3.141592653589793 / 2
    assert abs(got[1] - quarter) < 1e-6 and got[2] < 1e-6 and abs(got[7] - 2 * quarter) < 1e-6
    assert all(got[i] is None for i in (3, 4, 5, 6))


def test_statement_fills_months_without_entries(spark):
    paid = invoice(1, None, "pagada", issue_date=dt.date(2025, 9, 3), updated_at=dt.datetime(2025, 11, 2))
    rows = [paid, invoice(2, None, issue_date=dt.date(2026, 1, 1)), invoice(3, None, "cancelada", issue_date=dt.date(2025, 1, 1))]
    t = bundle(spark, None, invoices=table(spark, "invoices", rows))
    p = receivables.DEFAULT_PARAMS.but(as_of="2025-12-31")
    got = [tuple(map(str, r)) for r in receivables.client_statements(t, p).orderBy("month").collect()]
    assert got == [("None", f"2025-{m:02d}-01", *x) for m, *x in [
        (9, "0.00", "10.00", "0.00", "10.00"), (10, "10.00", "0.00", "0.00", "10.00"),
        (11, "10.00", "0.00", "10.00", "0.00"), (12, "0.00", "0.00", "0.00", "0.00")]]
