"""Listings and lookups: nested shipments and invoices, clients, subclients, users, vocabulary.

Text searches and name sorts compare folded text (lower case, Spanish
accents removed).  Lookups take the ids asked for in the change-request
log; unknown ids yield no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.text import fold
from freightlens.operators.filters import filter_period, filter_search, filter_status
from freightlens.operators.nesting import nest_children
from freightlens.operators.rollups import ROLE_DRIVER, spread_null_keys
from freightlens.operators.skew import skew_safe_join
from freightlens.params import DEFAULT_PARAMS, ReportParams
from freightlens.plans.base import as_job, as_json_job
from freightlens.sources.schemas import columns
from freightlens.sources.tables import Tables

ITEM_FIELDS = ("id", "description", "quantity", "weight", "value")
DOCUMENT_FIELDS = ("id", "name", "file_content", "document_type", "created_at")
INVOICE_ITEM_FIELDS = ("id", "description", "quantity", "unit_price", "amount")


def requested_ids(t: Tables, entity: str, actions: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct non-NULL ``target_id`` values of requests for ``entity`` (and ``actions``)."""
    r = t.change_requests.where(F.col("entity") == F.lit(entity))
    if actions:
        r = r.where(F.col("action").isin(*actions))
    return r.where(F.col("target_id").isNotNull()).select(F.col("target_id").alias("id")).distinct()


def nest_shipments(t: Tables, shipments: DataFrame) -> DataFrame:
    """Shipments with their driver's names (any role), items and documents."""
    s = shipments.withColumn("_driver_key", spread_null_keys("driver_id"))
    users = t.users.select(F.col("id").alias("_uid"), F.col("firstname").alias("driver_firstname"),
                           F.col("lastname").alias("driver_lastname"))
    s = skew_safe_join(s, users, "_driver_key", "_uid", "left").drop("_driver_key", "_uid")
    s = nest_children(s, t.shipment_items, "shipment_id", ITEM_FIELDS, "items")
    s = nest_children(s, t.shipment_documents, "shipment_id", DOCUMENT_FIELDS, "documents")
    return s.select(*columns("shipments"), "driver_firstname", "driver_lastname", "items", "documents")


def nest_invoices(t: Tables, invoices: DataFrame) -> DataFrame:
    """Invoices with their shipment's customer and addresses and their lines."""
    i = invoices.withColumn("_ship_key", spread_null_keys("shipment_id"))
    # Only the shipments these invoices name: a semi join against their
    # (usually few) ids reads the shipments table without shuffling all of it.
    named = invoices.where(F.col("shipment_id").isNotNull()).select(F.col("shipment_id").alias("id")).distinct()
    ships = (t.shipments.join(named, "id", "left_semi")
             .select(F.col("id").alias("_sid"), F.col("customer").alias("shipment_customer"),
                     "origin_address", "destination_address"))
    i = i.join(ships, i["_ship_key"] == ships["_sid"], "left").drop("_ship_key", "_sid")
    i = nest_children(i, t.invoice_items, "invoice_id", INVOICE_ITEM_FIELDS, "items")
    return i.select(*columns("invoices"), "shipment_customer", "origin_address", "destination_address",
                    "items")


def list_shipments(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Period shipments matching the search (customer, destination or reference code), nested, newest first.

    Filters: period on ``created_at``, status, driver; no client filter.
    """
    s = filter_period(t.shipments, "created_at", p.date_from, p.date_to)
    s = filter_status(s, p.status)
    if p.driver_id not in (None, "", 0, "0"):
        s = s.where(F.col("driver_id") == F.lit(int(p.driver_id)).cast("long"))
    s = filter_search(s, ("customer", "destination_address", "ref_code"), p.search)
    return nest_shipments(t, s).orderBy(F.desc("created_at"), F.desc("id"))


def lookup_shipments(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Full nested shipments for the shipment ids named in the request log."""
    s = t.shipments.join(requested_ids(t, "shipment"), "id", "left_semi")
    return nest_shipments(t, s)


def list_invoices(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Period invoices (by ``issue_date``) matching the search (customer or number), nested, newest first."""
    i = filter_period(t.invoices, "issue_date", p.date_from, p.date_to)
    i = filter_status(i, p.status)
    i = filter_search(i, ("customer", "invoice_number"), p.search)
    return nest_invoices(t, i).orderBy(F.desc("created_at"), F.desc("id"))


def lookup_invoices(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Full nested invoices for the invoice ids named in the request log."""
    i = t.invoices.join(requested_ids(t, "invoice"), "id", "left_semi")
    return nest_invoices(t, i)


def documents_for(t: Tables, ids: DataFrame, by: str = "shipment") -> DataFrame:
    """Document rows by shipment id (``by="shipment"``) or by document id (``by="document"``)."""
    key = {"shipment": "shipment_id", "document": "id"}[by]
    wanted = ids.select(F.col(ids.columns[0]).alias(key))
    return t.shipment_documents.join(wanted, key, "left_semi").select(*columns("shipment_documents"))


def lookup_documents(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Document rows of the shipments named by document-attach requests."""
    return documents_for(t, requested_ids(t, "shipment", ("attach_documents", "attach_pod")), "shipment")


def lookup_document_rows(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Document rows named by document delete requests (looked up by document id)."""
    return documents_for(t, requested_ids(t, "document"), "document")


def lookup_shipment_items(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Item rows of the shipments named in the request log."""
    wanted = requested_ids(t, "shipment").withColumnRenamed("id", "shipment_id")
    return t.shipment_items.join(wanted, "shipment_id", "left_semi").select(*columns("shipment_items"))


def lookup_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Client rows named by client requests; unknown ids give no row."""
    return t.clients.join(requested_ids(t, "client"), "id", "left_semi").select(*columns("client_accounts"))


def lookup_users(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """User rows (active or not) named by user requests, without any credential column."""
    return (t.users.join(requested_ids(t, "user"), "id", "left_semi")
            .select("id", "email", "firstname", "lastname", "role", "active", "created_at"))


CLIENT_LIST_COLUMNS = ("id", "business_name", "tax_id", "email", "phone", "city", "country",
                       "credit_limit", "status", "created_at")


def list_clients(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Clients whose name or tax id contains the search term, by folded name then id."""
    c = filter_status(t.clients, p.status)
    c = filter_search(c, ("business_name", "tax_id"), p.search)
    return c.select(*CLIENT_LIST_COLUMNS).orderBy(fold("business_name").asc_nulls_first(), F.asc("id"))


def list_subclients(t: Tables, p: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Subclients whose parent client exists, by folded business name, then name, then id."""
    parents = t.clients.select(F.col("id").alias("client_id"))
    s = t.subclients.join(parents, "client_id", "left_semi")
    return (s.select("id", "client_id", "name", "business_name", "tax_id")
            .orderBy(fold("business_name").asc_nulls_first(), fold("name").asc_nulls_first(), F.asc("id")))


def list_users(t: Tables, p: ReportParams = DEFAULT_PARAMS, role: str | None = ROLE_DRIVER) -> DataFrame:
    """Staff users by folded last then first name; naming a role also drops inactive users."""
    u = t.users
    if role:
        u = u.where((F.col("role") == F.lit(role)) & F.col("active"))
    return (u.select("id", "email", "firstname", "lastname", "role", "active", "created_at")
            .orderBy(fold("lastname").asc_nulls_first(), fold("firstname").asc_nulls_first(), F.asc("id")))


def list_item_descriptions(t: Tables, p: ReportParams = DEFAULT_PARAMS,
                           ids: DataFrame | None = None) -> DataFrame:
    """The item vocabulary (optionally only ``ids``): default entries first, then by folded text, then id."""
    d = t.item_descriptions
    if ids is not None:
        d = d.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return (d.select("id", "description", "is_default")
            .orderBy(F.desc("is_default"), fold("description").asc_nulls_first(), F.asc("id")))


# Search terms of the standard listing runs.
SHIPMENT_SEARCH = "cordillera"
CLIENT_SEARCH = "andina"

list_shipments_job = as_json_job(list_shipments, "shipments", search=SHIPMENT_SEARCH)
lookup_shipments_job = as_job(lookup_shipments)
list_invoices_job = as_json_job(list_invoices, "invoices", search=CLIENT_SEARCH)
lookup_invoices_job = as_job(lookup_invoices)
lookup_documents_job = as_job(lookup_documents)
lookup_document_rows_job = as_job(lookup_document_rows)
lookup_shipment_items_job = as_job(lookup_shipment_items)
lookup_clients_job = as_job(lookup_clients)
lookup_users_job = as_job(lookup_users)
list_clients_job = as_job(list_clients, search=CLIENT_SEARCH)
list_subclients_job = as_job(list_subclients)
list_users_job = as_job(list_users)
list_item_descriptions_job = as_job(list_item_descriptions)
