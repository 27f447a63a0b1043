"""Declared schemas of the domain tables (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()
L = T.LongType()

SHIPMENTS = _schema(
    ("id", L), ("ref_code", S), ("customer", S), ("subclient", S),
    ("subclient_id", L), ("client_id", L), ("origin_address", S),
    ("origin_lat", S), ("origin_lng", S), ("destination_address", S),
    ("destination_lat", S), ("destination_lng", S), ("status", S),
    ("shipping_cost", MONEY), ("driver_id", L), ("lift_gate", S),
    ("appointment", S), ("pallet_jack", S), ("comments", S),
    ("created_at", TS), ("updated_at", TS))

SHIPMENT_ITEMS = _schema(
    ("id", L), ("shipment_id", L), ("description", S), ("quantity", T.IntegerType()),
    ("weight", T.DecimalType(12, 2)), ("value", MONEY))

SHIPMENT_DOCUMENTS = _schema(
    ("id", L), ("shipment_id", L), ("name", S), ("file_content", S),
    ("document_type", S), ("created_at", TS))

STORED_FILES = _schema(("path", S), ("length", L), ("modified_at", TS))

INVOICES = _schema(
    ("id", L), ("invoice_number", S), ("customer", S), ("customer_email", S),
    ("customer_phone", S), ("customer_address", S), ("issue_date", T.DateType()),
    ("due_date", T.DateType()), ("subtotal", MONEY), ("tax", MONEY), ("total", MONEY),
    ("status", S), ("shipment_id", L), ("quickbooks_id", S),
    ("created_at", TS), ("updated_at", TS))

INVOICE_ITEMS = _schema(
    ("id", L), ("invoice_id", L), ("description", S), ("quantity", T.IntegerType()),
    ("unit_price", MONEY), ("amount", MONEY))

CLIENT_ACCOUNTS = _schema(
    ("id", L), ("business_name", S), ("tax_id", S), ("email", S), ("phone", S),
    ("address", S), ("city", S), ("state", S), ("country", S), ("postal_code", S),
    ("contact_person", S), ("contact_phone", S), ("contact_email", S),
    ("credit_limit", MONEY), ("payment_terms", S), ("tax_condition", S),
    ("notes", S), ("status", S), ("created_at", TS), ("updated_at", TS))

SUBCLIENTS = _schema(
    ("id", L), ("client_id", L), ("name", S), ("business_name", S), ("tax_id", S),
    ("created_at", TS), ("updated_at", TS))

APP_USERS = _schema(
    ("id", L), ("email", S), ("firstname", S), ("lastname", S), ("role", S),
    ("active", T.BooleanType()), ("created_at", TS))

ITEM_DESCRIPTIONS = _schema(("id", L), ("description", S), ("is_default", T.BooleanType()))

CHANGE_REQUESTS = _schema(
    ("request_id", S), ("seq", L), ("received_at", TS), ("entity", S), ("action", S),
    ("target_id", L), ("actor_id", L), ("body", S))

SCHEMAS: dict[str, T.StructType] = {
    "shipments": SHIPMENTS,
    "shipment_items": SHIPMENT_ITEMS,
    "shipment_documents": SHIPMENT_DOCUMENTS,
    "stored_files": STORED_FILES,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "client_accounts": CLIENT_ACCOUNTS,
    "subclients": SUBCLIENTS,
    "app_users": APP_USERS,
    "item_descriptions": ITEM_DESCRIPTIONS,
    "change_requests": CHANGE_REQUESTS,
}

# Tables that a batch change may replace, in publishing order.
MUTABLE_TABLES = (
    "client_accounts", "subclients", "app_users", "item_descriptions",
    "shipments", "shipment_items", "shipment_documents",
    "invoices", "invoice_items",
)


def columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
