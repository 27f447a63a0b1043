"""Plain-Python, one-request-at-a-time versions of some batch changes, for comparison."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
EMAIL = re.compile(r"^[A-Za-z0-9._%+\-]+@([A-Za-z0-9\-]+\.)+[A-Za-z]{2,}$")


def load(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def requests(root: str, entity: str, actions: tuple[str, ...]) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load(root, "change_requests"), key=lambda r: r["seq"]):
        if r["entity"] == entity and r["action"] in actions and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def body(r: dict):
    try:
        b = json.loads(r["body"])
    except (ValueError, TypeError):
        return None
    return b if isinstance(b, dict) else None


def is_num(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and bool(NUMERIC.match(v))


def nbytes(s: str) -> int:
    return len(s.encode("utf-8"))


def as_list(v):
    if isinstance(v, list):
        return v
    if isinstance(v, str):
        try:
            p = json.loads(v)
        except ValueError:
            return None
        return p if isinstance(p, list) else None
    return None


def shipment_errors(b: dict, user_ids: set, check_items: bool) -> list[str]:
    errs = []
    for name, lo, hi in (("ref_code", 3, 20), ("customer", 3, 100), ("origin_address", 5, None),
                         ("destination_address", 5, None)):
        v = b.get(name)
        if v is None or not isinstance(v, str) or nbytes(v) < lo or (hi and nbytes(v) > hi):
            errs.append(name)
    cost = b.get("shipping_cost")
    if cost is None or not is_num(cost) or float(cost) < 0:
        errs.append("shipping_cost")
    drv = b.get("driver_id")
    if drv is None or not is_num(drv) or float(drv) < 1:
        errs.append("driver_id")
    elif not float(drv).is_integer() or int(float(drv)) not in user_ids:
        errs.append("driver_id")
    for f in ("lift_gate", "appointment", "pallet_jack"):
        if b.get(f) is not None and b[f] not in ("YES", "NO"):
            errs.append(f)
    for c in ("origin_lat", "origin_lng", "destination_lat", "destination_lng"):
        if b.get(c) is not None and not isinstance(b[c], str):
            errs.append(c)
    if check_items and b.get("items") is not None and as_list(b["items"]) is None:
        errs.append("items")
    return errs


def usable_items(b: dict | None) -> int:
    items = as_list(b.get("items")) if b else None
    n = 0
    for e in items or []:
        if not isinstance(e, dict):
            continue
        if all((e.get(en) if e.get(en) is not None else e.get(es)) is not None
               for en, es in (("description", "descripcion"), ("quantity", "cantidad"),
                              ("weight", "peso"), ("value", "valor"))):
            n += 1
    return n


def usable_documents(b: dict | None) -> int:
    docs = as_list(b.get("documents")) if b else None
    n = 0
    for e in docs or []:
        if isinstance(e, dict) and isinstance(e.get("name"), str) and isinstance(e.get("path"), str) \
                and e["name"] and e["path"] and e["name"].lower().endswith(".pdf"):
            n += 1
    return n


def ingest_shipments(root: str) -> list[tuple]:
    user_ids = {u["id"] for u in load(root, "app_users")}
    next_id = max(s["id"] for s in load(root, "shipments"))
    out = []
    for r in requests(root, "shipment", ("create",)):
        b = body(r)
        ok = b is not None and not shipment_errors(b, user_ids, True)
        sid = None
        if ok:
            next_id += 1
            sid = next_id
        out.append((r["seq"], r["request_id"], ok, sid, usable_items(b), usable_documents(b)))
    return out


def last_status(root: str, entity: str, table: str, allowed: tuple[str, ...]) -> list[tuple]:
    ids = {x["id"] for x in load(root, table)}
    state = {}
    for r in requests(root, entity, ("set_status",)):
        b = body(r)
        if b is None or not isinstance(b.get("status"), str) or b["status"] not in allowed:
            continue
        if r["target_id"] in ids:
            _, _, n = state.get(r["target_id"], (None, None, 0))
            state[r["target_id"]] = (b["status"], r["received_at"], n + 1)
    return sorted((k, *v) for k, v in state.items())


def insert_subclients(root: str) -> list[tuple]:
    clients = {c["id"] for c in load(root, "client_accounts")}
    next_id = max(s["id"] for s in load(root, "subclients"))
    out = []
    for r in requests(root, "subclient", ("create",)):
        b = body(r)
        if b is None:
            continue
        cid, bn = b.get("client_id"), b.get("business_name")
        if cid is None or not is_num(cid) or not float(cid).is_integer() or int(float(cid)) not in clients:
            continue
        if not isinstance(bn, str) or not 3 <= nbytes(bn) <= 100:
            continue
        next_id += 1
        name = b.get("name") if b.get("name") is not None else bn
        tax = b.get("tax_id")
        out.append((next_id, int(float(cid)), str(name), bn, None if tax is None else str(tax),
                    r["received_at"], r["received_at"]))
    return out


def attach_documents(root: str) -> list[tuple]:
    ships = {s["id"] for s in load(root, "shipments")}
    next_id = max(d["id"] for d in load(root, "shipment_documents"))
    out = []
    for r in requests(root, "shipment", ("attach_documents", "attach_pod")):
        b = body(r)
        if b is None or r["target_id"] not in ships:
            continue
        for e in as_list(b.get("documents")) or []:
            if not isinstance(e, dict):
                continue
            name, path, mime = (e.get(k) if isinstance(e.get(k), str) else None for k in ("name", "path", "mime_type"))
            if r["action"] == "attach_pod":
                keep, kind = mime == "application/pdf", "pod"
            else:
                keep, kind = bool(name) and bool(path) and name.lower().endswith(".pdf"), "shipment_doc"
            if keep:
                next_id += 1
                out.append((next_id, r["target_id"], name, path, kind, r["received_at"]))
    return out


INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")


def _valid_date(v) -> bool:
    import datetime as dt
    if not isinstance(v, str):
        return False
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").strftime("%Y-%m-%d") == v
    except ValueError:
        return False


def invoice_lines(b: dict | None, shipments) -> list[tuple] | None:
    """The lines (text, quantity, price, amount) of an invoice create request, or None if it breaks a rule."""
    from decimal import ROUND_HALF_UP, Decimal
    money = lambda v: Decimal(str(v).strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if b is None:
        return None
    c = b.get("customer")
    ok = isinstance(c, str) and 3 <= nbytes(c) <= 100
    ok &= _valid_date(b.get("issue_date")) and _valid_date(b.get("due_date"))
    items = as_list(b.get("items")) if b.get("items") is not None else None
    ok &= bool(items)
    lines = []
    for e in items or []:
        q = e.get("quantity") if isinstance(e, dict) else None
        p = e.get("unit_price") if isinstance(e, dict) else None
        good = isinstance(e, dict) and e.get("description") is not None and is_num(p) and (
            (isinstance(q, int) and not isinstance(q, bool)) or (isinstance(q, str) and INTEGER.match(q)))
        ok &= bool(good)
        if good:
            quantity = int(str(q).strip())
            lines.append((e["description"], quantity, money(p), money(quantity * money(p))))
    email = b.get("customer_email")
    if email is not None:
        ok &= isinstance(email, str) and bool(EMAIL.match(email))
    sid = b.get("shipment_id")
    if sid is not None:
        ok &= is_num(sid) and float(sid) >= 1 and float(sid).is_integer() and int(float(sid)) in shipments
    return lines if ok else None


def ingest_invoices(root: str) -> list[tuple]:
    from collections import Counter
    from decimal import Decimal
    ships = {s["id"] for s in load(root, "shipments")}
    invoices = load(root, "invoices")
    next_id = max(i["id"] for i in invoices)
    per_year = Counter(i["created_at"].year for i in invoices)
    out = []
    for r in requests(root, "invoice", ("create",)):
        lines = invoice_lines(body(r), ships)
        if lines is None:
            out.append((r["seq"], False, None, None, None, None, None))
            continue
        next_id += 1
        year = r["received_at"].year
        per_year[year] += 1
        sub = sum(x[3] for x in lines)
        out.append((r["seq"], True, next_id, f"F-{year}-{per_year[year]:04d}", sub, Decimal("0.00"), sub))
    return out


def fold_text(s: str) -> str:
    return s.lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))


def item_descriptions(root: str) -> list[tuple]:
    entries = {e["id"]: (e["description"], e["is_default"]) for e in load(root, "item_descriptions")}
    next_id = max(entries)
    out = []
    for r in requests(root, "item_description", ("create", "delete")):
        b = body(r)
        if r["action"] == "create":
            d = b.get("description") if b else None
            if not isinstance(d, str) or not 2 <= nbytes(d) <= 100:
                out.append((r["seq"], "create", False, None, False))
                continue
            same = sorted(i for i, (text, _) in entries.items() if fold_text(text) == fold_text(d))
            if same:
                out.append((r["seq"], "create", True, same[0], False))
            else:
                next_id += 1
                entries[next_id] = (d, False)
                out.append((r["seq"], "create", True, next_id, True))
        else:
            tid = r["target_id"]
            if b is not None and tid in entries and not entries[tid][1]:
                del entries[tid]
                out.append((r["seq"], "delete", True, tid, False))
            else:
                out.append((r["seq"], "delete", False, None, False))
    return out


CLIENT_TEXT = ("business_name", "tax_id", "email", "phone", "address", "city", "state", "postal_code",
               "contact_person", "contact_phone", "contact_email", "payment_terms", "tax_condition", "notes")


def _client_values(b: dict) -> dict:
    from decimal import ROUND_HALF_UP, Decimal
    row = {c: (None if b.get(c) is None else (b[c] if isinstance(b[c], str) else json.dumps(b[c])))
           for c in CLIENT_TEXT}
    cl = b.get("credit_limit")
    row["credit_limit"] = (Decimal(str(cl).strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
                           if is_num(cl) else Decimal("0.00"))
    row["country"] = b["country"] if b.get("country") is not None else "Argentina"
    row["status"] = b["status"] if b.get("status") is not None else "active"
    return row


def client_changes(root: str, moves: list | None = None) -> list[tuple]:
    """The client table after applying the requests one at a time.

    ``moves`` receives (seq, id, whether it exists from then on) for each create and delete.
    """
    clients = {c["id"]: c for c in load(root, "client_accounts")}
    next_id = max(clients)
    for r in requests(root, "client", ("create", "update", "delete")):
        b = body(r)
        if b is None:
            continue
        if r["action"] == "delete":
            clients.pop(r["target_id"], None)
            if moves is not None:
                moves.append((r["seq"], r["target_id"], False))
            continue
        bn, tax = b.get("business_name"), b.get("tax_id")
        if not (isinstance(bn, str) and 3 <= nbytes(bn) <= 100 and isinstance(tax, str) and 8 <= nbytes(tax) <= 20):
            continue
        own = r["target_id"] if r["action"] == "update" else None
        if any(c["tax_id"] == tax and cid != own for cid, c in clients.items()):
            continue
        if r["action"] == "create":
            next_id += 1
            clients[next_id] = {"id": next_id, **_client_values(b), "created_at": r["received_at"],
                                "updated_at": r["received_at"]}
            if moves is not None:
                moves.append((r["seq"], next_id, True))
        elif own in clients:
            clients[own] = {"id": own, **_client_values(b), "created_at": clients[own]["created_at"],
                            "updated_at": r["received_at"]}
    cols = ("id", "business_name", "tax_id", "country", "credit_limit", "status", "created_at", "updated_at")
    return sorted(tuple(c[k] for k in cols) for c in clients.values())


def normalize_name(s: str) -> str:
    s = s.replace(",", "").lower()
    out = []
    for i, ch in enumerate(s):
        start = i == 0 or s[i - 1] in " \t\n\x0b\f\r"
        out.append(ch.upper() if start and "a" <= ch <= "z" else ch)
    return "".join(out)


def user_changes(root: str, moves: list | None = None) -> list[tuple]:
    """The user table after applying the requests one at a time; ``moves`` as in :func:`client_changes`."""
    users = {u["id"]: dict(u) for u in load(root, "app_users")}
    next_id = max(users)
    roles = ("admin", "transportista", "contable")

    def name_ok(v):
        return isinstance(v, str) and 3 <= nbytes(v) <= 50

    def email_ok(v, own):
        return isinstance(v, str) and bool(EMAIL.match(v)) and not any(
            u["email"].lower() == v.lower() and uid != own for uid, u in users.items())

    for r in requests(root, "user", ("create", "patch", "deactivate")):
        b = body(r)
        if b is None:
            continue
        tid = r["target_id"]
        if r["action"] == "create":
            pw = b.get("password")
            if (email_ok(b.get("email"), None) and name_ok(b.get("firstname")) and name_ok(b.get("lastname"))
                    and isinstance(pw, str) and 6 <= nbytes(pw) <= 20 and b.get("role") in roles):
                next_id += 1
                users[next_id] = {"id": next_id, "email": b["email"], "firstname": normalize_name(b["firstname"]),
                                  "lastname": normalize_name(b["lastname"]), "role": b["role"], "active": True,
                                  "created_at": r["received_at"]}
                if moves is not None:
                    moves.append((r["seq"], next_id, True))
        elif r["action"] == "deactivate":
            if tid in users:
                users[tid]["active"] = False
        else:
            if tid not in users:
                continue
            given = {k: b[k] for k in ("email", "firstname", "lastname", "role", "active") if b.get(k) is not None}
            if not given:
                continue
            if "email" in given and not email_ok(given["email"], tid):
                continue
            if any(k in given and not name_ok(given[k]) for k in ("firstname", "lastname")):
                continue
            if "role" in given and given["role"] not in roles:
                continue
            if "active" in given and not isinstance(given["active"], bool):
                continue
            for k in ("firstname", "lastname"):
                if k in given:
                    given[k] = normalize_name(given[k])
            users[tid].update(given)
    cols = ("id", "email", "firstname", "lastname", "role", "active", "created_at")
    return sorted(tuple(u[k] for k in cols) for u in users.values())


def _text_or_json(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def _whole(v):
    return int(float(v)) if is_num(v) and float(v).is_integer() else None


def shipment_updates(root: str) -> tuple[list[tuple], list[tuple]]:
    """Shipments and items after applying the update requests one at a time."""
    from decimal import ROUND_HALF_UP, Decimal
    cents = Decimal("0.01")
    user_ids = {u["id"] for u in load(root, "app_users")}
    ships = {s["id"]: dict(s) for s in load(root, "shipments")}
    items = {i["id"]: dict(i) for i in load(root, "shipment_items")}
    next_item = max(items)
    for r in requests(root, "shipment", ("update",)):
        b = body(r)
        tid = r["target_id"]
        if b is None or shipment_errors(b, user_ids, False) or tid not in ships:
            continue
        s = ships[tid]
        for c in ("ref_code", "customer", "origin_address", "destination_address", "origin_lat", "origin_lng",
                  "destination_lat", "destination_lng"):
            s[c] = b.get(c)
        s["subclient"], s["comments"] = _text_or_json(b.get("subclient")), _text_or_json(b.get("comments"))
        s["client_id"], s["subclient_id"] = _whole(b.get("client_id")), _whole(b.get("subclient_id"))
        s["shipping_cost"] = Decimal(str(b["shipping_cost"]).strip()).quantize(cents, ROUND_HALF_UP)
        s["driver_id"] = int(float(b["driver_id"]))
        for f in ("lift_gate", "appointment", "pallet_jack"):
            s[f] = b[f] if b.get(f) is not None else "NO"
        if b.get("status") is not None:
            s["status"] = _text_or_json(b["status"])
        s["updated_at"] = r["received_at"]
        new = as_list(b.get("items")) if b.get("items") is not None else None
        if new is not None:
            for iid in [i for i, it in items.items() if it["shipment_id"] == tid]:
                del items[iid]
            for e in new:
                if not isinstance(e, dict):
                    continue
                vals = [e.get(en) if e.get(en) is not None else e.get(es)
                        for en, es in (("description", "descripcion"), ("quantity", "cantidad"),
                                       ("weight", "peso"), ("value", "valor"))]
                if any(v is None for v in vals):
                    continue
                next_item += 1
                num = [Decimal(str(v).strip()).quantize(cents, ROUND_HALF_UP) if is_num(v) else None for v in vals[2:]]
                qty = int(Decimal(str(vals[1]).strip())) if is_num(vals[1]) else None
                items[next_item] = {"id": next_item, "shipment_id": tid, "description": _text_or_json(vals[0]),
                                    "quantity": qty, "weight": num[0], "value": num[1]}
    cols = ("id", "ref_code", "customer", "subclient", "client_id", "subclient_id", "origin_address", "origin_lat",
            "destination_address", "status", "shipping_cost", "driver_id", "lift_gate", "appointment",
            "pallet_jack", "comments", "created_at", "updated_at")
    icols = ("id", "shipment_id", "description", "quantity", "weight", "value")
    return (sorted(tuple(s[c] for c in cols) for s in ships.values()),
            sorted(tuple(i[c] for c in icols) for i in items.values()))
