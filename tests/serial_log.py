"""A whole request log applied to plain Python tables, one request at a time."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests import serial
from tests.serial import as_list, body, is_num, load

CENTS = Decimal("0.01")
STATUSES = {"shipment": ("pendiente", "en_transito", "entregado", "cancelado"),
            "invoice": ("pendiente", "pagada", "vencida", "cancelada")}


def money(v) -> Decimal | None:
    return Decimal(str(v).strip()).quantize(CENTS, ROUND_HALF_UP) if is_num(v) else None


class Office:
    """The tables of shipments and invoices, and what every request does to them."""

    def __init__(self, root: str):
        self.tables = {name: {r["id"]: r for r in load(root, name)} for name in (
            "shipments", "shipment_items", "shipment_documents", "invoices", "invoice_items", "subclients")}
        self.top = {name: max(rows, default=0) for name, rows in self.tables.items()}
        self.users = {u["id"] for u in load(root, "app_users")}
        self.clients = {c["id"] for c in load(root, "client_accounts")}
        self.periods = defaultdict(list)
        for s in self.tables["shipments"].values():
            self.periods[s["id"]].append([s["status"], None, None, None, None])

    def add(self, table: str, **row) -> int:
        self.top[table] += 1
        self.tables[table][self.top[table]] = {"id": self.top[table], **row}
        return self.top[table]

    def drop(self, table: str, key: str, value: int) -> None:
        self.tables[table] = {i: r for i, r in self.tables[table].items() if r[key] != value}

    def hold(self, r: dict, shipment: int, status: str | None) -> None:
        """Start a period of ``status`` (None: the shipment is gone)."""
        last = self.periods[shipment][-1] if self.periods[shipment] else None
        if last and last[0] == status:
            return
        if last:
            last[3:] = r["seq"], r["received_at"]
        if status is not None:
            self.periods[shipment].append([status, r["seq"], r["received_at"], None, None])

    def shipment_columns(self, b: dict) -> dict:
        row = {c: b.get(c) for c in ("ref_code", "customer", "origin_address", "destination_address", "origin_lat",
                                     "origin_lng", "destination_lat", "destination_lng")}
        row |= {c: serial._text_or_json(b.get(c)) for c in ("subclient", "comments")}
        row |= {c: serial._whole(b.get(c)) for c in ("client_id", "subclient_id", "driver_id")}
        row |= {c: "NO" if b.get(c) is None else b[c] for c in ("lift_gate", "appointment", "pallet_jack")}
        return row | {"shipping_cost": money(b["shipping_cost"])}

    def bring_items(self, shipment: int, items: list) -> None:
        self.drop("shipment_items", "shipment_id", shipment)
        for e in items:
            if not isinstance(e, dict):
                continue
            text, quantity, weight, value = (e.get(en) if e.get(en) is not None else e.get(es) for en, es in (
                ("description", "descripcion"), ("quantity", "cantidad"), ("weight", "peso"), ("value", "valor")))
            if None not in (text, quantity, weight, value):
                self.add("shipment_items", shipment_id=shipment, description=serial._text_or_json(text),
                         quantity=int(Decimal(str(quantity).strip())) if is_num(quantity) else None,
                         weight=money(weight), value=money(value))

    def bring_documents(self, r: dict, shipment: int, documents, pod: bool = False) -> None:
        for e in as_list(documents) or []:
            if not isinstance(e, dict):
                continue
            name, path, mime = (e.get(k) if isinstance(e.get(k), str) else None for k in ("name", "path", "mime_type"))
            if mime == "application/pdf" if pod else name and path and name.lower().endswith(".pdf"):
                self.add("shipment_documents", shipment_id=shipment, name=name, file_content=path,
                         document_type="pod" if pod else "shipment_doc", created_at=r["received_at"])

    def on_shipment(self, r: dict, b: dict) -> None:
        at, target, action, ships = r["received_at"], r["target_id"], r["action"], self.tables["shipments"]
        if action == "create":
            if not serial.shipment_errors(b, self.users, True):
                new = self.add("shipments", **self.shipment_columns(b), status="pendiente", created_at=at, updated_at=at)
                self.hold(r, new, "pendiente")
                self.bring_items(new, as_list(b.get("items")) or [])
                self.bring_documents(r, new, b.get("documents"))
        elif target not in ships:
            return
        elif action == "update" and not serial.shipment_errors(b, self.users, False):
            ships[target] |= self.shipment_columns(b) | {"updated_at": at}
            if b.get("status") is not None:
                ships[target]["status"] = serial._text_or_json(b["status"])
                self.hold(r, target, ships[target]["status"])
            items = as_list(b.get("items"))
            if items is not None:
                self.bring_items(target, items)
        elif action == "set_status" and b.get("status") in STATUSES["shipment"]:
            ships[target] |= {"status": b["status"], "updated_at": at}
            self.hold(r, target, b["status"])
        elif action in ("attach_documents", "attach_pod"):
            self.bring_documents(r, target, b.get("documents"), action == "attach_pod")
        elif action == "delete":
            del ships[target]
            self.hold(r, target, None)
            self.drop("shipment_items", "shipment_id", target)
            self.drop("shipment_documents", "shipment_id", target)

    def on_invoice(self, r: dict, b: dict) -> None:
        at, target, invoices = r["received_at"], r["target_id"], self.tables["invoices"]
        if r["action"] == "create":
            lines = serial.invoice_lines(b, self.tables["shipments"])
            if lines is None:
                return
            n = 1 + sum(i["created_at"].year == at.year for i in invoices.values())
            total = sum((x[3] for x in lines), Decimal("0.00"))
            new = self.add("invoices", invoice_number=f"F-{at.year}-{n:04d}", subtotal=total, tax=Decimal("0.00"),
                           total=total, status="pendiente", shipment_id=serial._whole(b.get("shipment_id")),
                           quickbooks_id=None, created_at=at, updated_at=at)
            for text, quantity, price, amount in lines:
                self.add("invoice_items", invoice_id=new, description=serial._text_or_json(text), quantity=quantity,
                         unit_price=price, amount=amount)
        elif target not in invoices:
            return
        elif r["action"] == "set_status" and b.get("status") in STATUSES["invoice"]:
            invoices[target] |= {"status": b["status"], "updated_at": at}
        elif r["action"] == "link_accounting" and isinstance(b.get("quickbooks_id"), str) and b["quickbooks_id"]:
            invoices[target] |= {"quickbooks_id": b["quickbooks_id"], "updated_at": at}
        elif r["action"] == "delete":
            del invoices[target]
            self.drop("invoice_items", "invoice_id", target)

    def on_subclient(self, r: dict, b: dict) -> None:
        name, client = b.get("business_name"), serial._whole(b.get("client_id"))
        if client in self.clients and isinstance(name, str) and 3 <= serial.nbytes(name) <= 100:
            self.add("subclients", client_id=client, name=str(b["name"]) if b.get("name") is not None else name,
                     business_name=name, tax_id=None if b.get("tax_id") is None else str(b["tax_id"]),
                     created_at=r["received_at"], updated_at=r["received_at"])


def replay(root: str) -> Office:
    """The state after the whole log, each request seeing exactly what those before it left."""
    office = Office(root)
    users, clients = [], []
    serial.user_changes(root, users)
    serial.client_changes(root, clients)
    moves = {seq: (office.users, i, there) for seq, i, there in users}
    moves |= {seq: (office.clients, i, there) for seq, i, there in clients}
    seen = set()
    for r in sorted(load(root, "change_requests"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["seq"] in moves:
            rows, row, there = moves[r["seq"]]
            (rows.add if there else rows.discard)(row)
        b = body(r)
        if b is None:
            continue
        if r["entity"] == "shipment":
            office.on_shipment(r, b)
        elif r["entity"] == "document" and r["action"] == "delete":
            office.tables["shipment_documents"].pop(r["target_id"], None)
        elif r["entity"] == "invoice":
            office.on_invoice(r, b)
        elif r["entity"] == "subclient":
            office.on_subclient(r, b)
    return office
