"""All shipment and document requests of a log, applied in the order of their ``seq``.

Creates, updates, status changes, attached documents and deletes share one
timeline: a request reaches a shipment only while it exists, a driver counts
from the request that created the user, and new items and documents are
numbered together, whichever request brings them.  The result equals
applying the requests one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions import jsonbody as jb
from freightlens.operators.changes import (ChangeResult, assign_dense_ids, latest_by_seq, materialize, one_value,
                                           quarantine, request_batch, with_errors)
from freightlens.operators.claims import BEFORE_ALL
from freightlens.operators.lifespans import exists_at, log_lifespans
from freightlens.operators.validation import FieldRules, compile_rules
from freightlens.plans.party_changes import user_changes
from freightlens.plans.shipment_changes import (FLAGS, REPLACED, checked_attachments, checked_status_changes,
                                                explode_documents, explode_items, new_shipments, parse_shipment_body,
                                                shipment_body_rules)
from freightlens.sources.schemas import columns
from freightlens.sources.tables import Tables

FIRST_STATUS = "pendiente"


@dataclass
class ShipmentLog:
    """The checked requests of a log and what they reach."""

    requests: list[DataFrame]  # all checked requests, in batches of one form
    created: DataFrame         # accepted creates with the new shipment's ``id``
    updates: DataFrame         # accepted updates of shipments existing at the time
    statuses: DataFrame        # the same for status changes: target_id, seq, received_at, status
    attachments: DataFrame     # the same for attached documents
    spans: DataFrame           # lifespans of the shipments created or deleted


def read_shipment_log(t: Tables, user_spans: DataFrame | None = None) -> ShipmentLog:
    """Check every shipment request and find the shipments that exist when its turn comes.

    ``user_spans`` has the lifespans of users created by the same log.
    """
    writes = parse_shipment_body(request_batch(t.change_requests, "shipment", ["create", "update"]))
    writes = exists_at(writes, "b_driver_id", t.users, user_spans, "_driver_known")
    create = F.col("action") == "create"
    items = (FieldRules("items", False, present=create & jb.present_kind(F.col("k_items")))
             .add("type", F.col("b_items").isNull()))
    writes = materialize(with_errors(writes, compile_rules([*shipment_body_rules(check_items=False), items])))
    created = materialize(assign_dense_ids(writes.where(create & F.col("accepted")), ["seq"],
                                           one_value(t.shipments, F.max("id"), "_base"), "_base", "id"))
    deletes = with_errors(request_batch(t.change_requests, "shipment", ["delete"]), F.array())
    spans = materialize(log_lifespans(created, deletes.where("accepted")))
    statuses, attachments = checked_status_changes(t), checked_attachments(t)
    reached = lambda r: exists_at(r.where("accepted"), "target_id", t.shipments, spans, "_exists").where("_exists").drop("_exists")
    return ShipmentLog(
        [writes, statuses, attachments, deletes], created, materialize(reached(writes.where(~create))),
        materialize(reached(statuses).select("target_id", "seq", "received_at", F.col("b_status").alias("status"))),
        reached(attachments), spans)


def status_events(log: ShipmentLog) -> DataFrame:
    """Every request that gives a shipment a status: target_id, seq, received_at, status."""
    first = log.created.select(F.col("id").alias("target_id"), "seq", "received_at", F.lit(FIRST_STATUS).alias("status"))
    updates = log.updates.where("b_status IS NOT NULL").select("target_id", "seq", "received_at", F.col("b_status").alias("status"))
    return first.unionByName(updates).unionByName(log.statuses)


def final_shipments(t: Tables, log: ShipmentLog, gone: DataFrame) -> DataFrame:
    """The shipments after the log: the last update's columns, the last status, the last request's time."""
    values = {c: F.coalesce(F.col(f"b_{c}"), F.lit("NO")) if c in FLAGS else F.col(f"b_{c}") for c in REPLACED}
    body = F.struct(*[v.alias(c) for c, v in values.items()])
    body = latest_by_seq(log.updates.select("target_id", "seq", body.alias("_body")), "target_id", ["_body"])
    status = latest_by_seq(status_events(log).withColumnRenamed("status", "_status"), "target_id", ["_status"])
    times = log.updates.select("target_id", "seq", "received_at").union(log.statuses.select("target_id", "seq", "received_at"))
    time = latest_by_seq(times.withColumnRenamed("received_at", "_time"), "target_id", ["_time"])
    changes = body.join(status, "target_id", "full").join(time, "target_id", "full")
    rows = t.base("shipments").unionByName(new_shipments(log.created)).join(gone, "id", "left_anti")
    rows = rows.join(changes.withColumnRenamed("target_id", "id"), "id", "left")
    new = {c: F.when(F.col("_body").isNotNull(), F.col(f"_body.{c}")).otherwise(F.col(c)) for c in REPLACED}
    new |= {"status": F.coalesce("_status", "status"), "updated_at": F.coalesce("_time", "updated_at")}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in columns("shipments")])


def new_items(t: Tables, log: ShipmentLog) -> tuple[DataFrame, DataFrame]:
    """The items of the last request that brought some for each shipment, and the ids of these shipments."""
    keys = ["shipment_id", "seq"]
    bodies = (log.created.withColumn("shipment_id", F.col("id"))
              .unionByName(log.updates.withColumn("shipment_id", F.col("target_id")), allowMissingColumns=True))
    brought = bodies.where("b_items IS NOT NULL")
    numbered = assign_dense_ids(explode_items(brought, keys), ["seq", "pos"],
                                one_value(t.shipment_items, F.max("id"), "_base"), "_base", "id")
    last = brought.groupBy("shipment_id").agg(F.max("seq").alias("seq"))
    return numbered.join(last, keys, "left_semi").select(columns("shipment_items")), last.select("shipment_id")


def new_documents(t: Tables, log: ShipmentLog, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that requests brought, and the ids of those (stored ones too) deleted by their own request."""
    keys = ["shipment_id", "seq", "received_at"]
    attached = log.attachments.withColumn("shipment_id", F.col("target_id"))
    is_pod = F.col("action") == "attach_pod"
    brought = [explode_documents(log.created.withColumn("shipment_id", F.col("id")), keys).withColumn("document_type", F.lit("shipment_doc")),
               explode_documents(attached.where(~is_pod), keys).withColumn("document_type", F.lit("shipment_doc")),
               explode_documents(attached.where(is_pod), keys, pod=True).withColumn("document_type", F.lit("pod"))]
    numbered = materialize(assign_dense_ids(reduce(DataFrame.unionByName, brought), ["seq", "pos"],
                                            one_value(t.shipment_documents, F.max("id"), "_base"), "_base", "id"))
    deleted = log_lifespans(numbered, deletes.where("accepted")).where("end IS NOT NULL").select("id")
    new = numbered.select("id", "shipment_id", "name", F.col("path").alias("file_content"), "document_type",
                          F.col("received_at").alias("created_at"))
    return new.join(deleted, "id", "left_anti"), deleted


def apply_shipment_log(t: Tables, user_spans: DataFrame | None = None) -> ChangeResult:
    """Apply all shipment and document requests; the report has one row per applied shipment request."""
    log = read_shipment_log(t, user_spans)
    deletes = with_errors(request_batch(t.change_requests, "document", ["delete"]), F.array())
    gone = log.spans.where("end IS NOT NULL").select("id")
    parents = gone.select(F.col("id").alias("shipment_id"))
    items, replaced = new_items(t, log)
    documents, deleted = new_documents(t, log, deletes)
    appended = {"shipment_items": items.join(parents, "shipment_id", "left_anti"),
                "shipment_documents": documents.join(parents, "shipment_id", "left_anti")}
    removed = {"shipment_items": [replaced.union(parents)], "shipment_documents": [deleted, parents]}
    tables = {name: reduce(lambda rows, keys: rows.join(keys, keys.columns[0], "left_anti"), removed[name], t.base(name))
              .select(columns(name)).unionByName(new.select(columns(name))) for name, new in appended.items()}
    tables["shipments"] = final_shipments(t, log, gone)
    report = log.created.select("seq", "action", F.col("id").alias("shipment_id"))
    for batch, action in ((log.updates, F.col("action")), (log.statuses, F.lit("set_status")), (log.attachments, F.col("action"))):
        report = report.unionByName(batch.select("seq", action.alias("action"), F.col("target_id").alias("shipment_id")))
    report = report.unionByName(log.spans.where("end IS NOT NULL").select(
        F.col("end").alias("seq"), F.lit("delete").alias("action"), F.col("id").alias("shipment_id")))
    rejected = reduce(DataFrame.unionByName, map(quarantine, [*log.requests, deletes]))
    result = ChangeResult(report, tables, rejected, appended, {"lifespans": log.spans}, removed)
    return result.touching("shipments", report.select(F.col("shipment_id").alias("id")))


def status_history(t: Tables, user_spans: DataFrame | None = None) -> DataFrame:
    """The periods in which each shipment held one status, over the whole request log.

    One row per shipment (stored or created by the log) and period, numbered
    from 1 in ``seq`` order.  ``from_seq`` and ``started_at`` are those of the
    request that set the status (NULL for the status stored before the log),
    ``to_seq`` and ``ended_at`` those of the request that changed it or deleted
    the shipment.  Setting the status already held starts no period.
    Shipments that the log leaves alone take no part in the shuffle.
    """
    log = read_shipment_log(t, user_spans)
    events = materialize(status_events(log))
    touched = events.select(F.col("target_id").alias("id")).union(log.spans.select("id")).distinct()
    stored = t.shipments.select("id", "status")
    nothing = F.lit(None)
    before = stored.join(touched, "id", "left_semi").select(
        F.col("id").alias("target_id"), F.lit(BEFORE_ALL).cast("bigint").alias("seq"),
        nothing.cast("timestamp_ntz").alias("received_at"), "status")
    in_order = Window.partitionBy("shipment_id").orderBy("seq")
    steps = before.unionByName(events).withColumnRenamed("target_id", "shipment_id")
    steps = (steps.withColumn("_held", F.lag("status").over(in_order)).withColumn("_n", F.row_number().over(in_order))
             .where((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("_held"))))
    ends = log.spans.where("end IS NOT NULL").select(F.col("id").alias("shipment_id"), "end", "end_at")
    own = F.col("seq") > BEFORE_ALL
    changed = (steps.withColumn("period", F.row_number().over(in_order))
               .withColumn("_next", F.lead(F.struct("seq", "received_at")).over(in_order))
               .join(ends, "shipment_id", "left")
               .select("shipment_id", "period", "status", F.when(own, F.col("seq")).alias("from_seq"),
                       F.col("received_at").alias("started_at"), F.coalesce("_next.seq", "end").alias("to_seq"),
                       F.when(F.col("_next").isNotNull(), F.col("_next.received_at")).otherwise(F.col("end_at")).alias("ended_at")))
    steady = stored.join(touched, "id", "left_anti").select(
        F.col("id").alias("shipment_id"), F.lit(1).alias("period"), "status", nothing.cast("bigint").alias("from_seq"),
        nothing.cast("timestamp_ntz").alias("started_at"), nothing.cast("bigint").alias("to_seq"),
        nothing.cast("timestamp_ntz").alias("ended_at"))
    return changed.unionByName(steady)


def shipment_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The status periods of all shipments over the stored tables and request log."""
    t = Tables(spark, root)
    return status_history(t, user_changes(t).extra["lifespans"])
