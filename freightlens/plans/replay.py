"""Replaying the whole request log onto every table, restartably.

All requests take effect in the order of their ``seq``, whatever they are
about.  Entities depend on each other one way only (shipments name users,
subclients name clients, invoices name shipments), so each entity's requests
are one batch over its own timeline, and later batches are told from which
request to which other one the rows they name exist.  Each step's changed
tables are written as a new snapshot with a manifest, and the next step reads
them back, which both cuts the lineage and makes the run restartable: a rerun
over the same warehouse finds the last finished step and continues after it.
The last manifest names one consistent snapshot of every table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.changes import ChangeResult
from freightlens.plans import party_changes as party
from freightlens.plans.invoice_log import apply_invoice_log
from freightlens.plans.shipment_log import apply_shipment_log
from freightlens.session import checkpoint_root
from freightlens.sources.schemas import MUTABLE_TABLES
from freightlens.sources.snapshots import _list_manifests, _read_text, publish, snapshot_tables
from freightlens.sources.tables import Tables

# Steps in application order: (name, batch change over the tables so far and
# the lifespans that earlier steps found).
Step = Callable[[Tables, dict], ChangeResult]
STEPS: list[tuple[str, Step]] = [
    ("users", lambda t, done: party.user_changes(t)),
    ("clients", lambda t, done: party.client_changes(t)),
    ("subclients", lambda t, done: party.subclient_changes(t, done.get("client_lifespans"))),
    ("item_descriptions", lambda t, done: party.item_description_changes(t)),
    ("shipments", lambda t, done: apply_shipment_log(t, done.get("user_lifespans"))),
    ("invoices", lambda t, done: apply_invoice_log(t, done.get("shipment_lifespans"))),
]

# The entities whose requests each step applies; without any of them the step
# leaves its tables as they are and is not run.
STEP_ENTITIES = {
    "users": ("user",), "clients": ("client",), "subclients": ("subclient",), "item_descriptions": ("item_description",),
    "shipments": ("shipment", "document"), "invoices": ("invoice",),
}


def requested_entities(log: DataFrame) -> set[str]:
    """Which of the known entities a request log is about."""
    known = [e for entities in STEP_ENTITIES.values() for e in entities]
    return {r.entity for r in log.where(F.col("entity").isin(known)).select("entity").distinct().collect()}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def _completed_steps(spark: SparkSession, warehouse: str) -> tuple[int, dict | None]:
    import json
    last, manifest = -1, None
    for path in _list_manifests(spark, warehouse):
        m = json.loads(_read_text(spark, path))
        if m.get("label", "").startswith("replay-step-"):
            k = int(m["label"].split("-")[2])
            if k > last:
                last, manifest = k, m
    return last, manifest


def replay_log(spark: SparkSession, root: str, warehouse: str,
               requests: DataFrame | None = None, start: dict | None = None) -> dict:
    """Apply the request log to the tables under ``root``; returns the final manifest.

    ``requests`` replaces the stored log (a stream's micro-batch, say) and
    ``start`` a manifest to begin from instead of the tables under ``root``.
    Resumes after the last step already published in ``warehouse``.
    """
    base = Tables(spark, root)
    done, manifest = _completed_steps(spark, warehouse)
    if manifest is None and start is not None:
        manifest = start
    if manifest is None:
        locations = {name: base.path(name) for name in MUTABLE_TABLES}
        t = base
    else:
        locations = dict(manifest["tables"])
        t = snapshot_tables(spark, manifest)
    log = requests if requests is not None else base.change_requests
    t = t.replace(change_requests=log)
    present = requested_entities(log)
    carried: dict = {}
    for k, (name, step) in enumerate(STEPS):
        folder = f"{warehouse.rstrip('/')}/_carried/{name}"
        if k > done and not present.intersection(STEP_ENTITIES[name]):
            continue
        if k <= done:
            if _exists(spark, folder):
                for key in _children(spark, folder):
                    carried[f"{name.rstrip('s')}_{key}"] = spark.read.parquet(f"{folder}/{key}")
            continue
        result = step(t, carried)
        for key, frame in result.extra.items():
            frame.write.mode("overwrite").parquet(f"{folder}/{key}")
            carried[f"{name.rstrip('s')}_{key}"] = spark.read.parquet(f"{folder}/{key}")
        manifest = publish(result, warehouse, f"replay-step-{k:02d}-{name}", base_tables=locations)
        locations = dict(manifest["tables"])
        t = snapshot_tables(spark, manifest).replace(change_requests=log)
    if manifest is None:
        manifest = {"run": "unchanged", "label": "replay-unchanged", "tables": locations}
    return manifest


def table_counts(spark: SparkSession, manifest: dict) -> DataFrame:
    """One row per table of a snapshot: name, row count and location."""
    t = snapshot_tables(spark, manifest)
    frames = [t.get(name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows",
                      F.lit(loc if isinstance(loc, str) else ";".join(x if isinstance(x, str) else x["removed"] for x in loc))
                      .alias("location"))
              for name, loc in sorted(manifest["tables"].items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replay_change_log_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replay the whole stored log and describe the published snapshot (table, rows, location).

    Without ``warehouse`` a fresh folder under the session's checkpoint
    root is used; pass the same folder again to resume a stopped run.
    """
    from freightlens.session import new_run_dir
    wh = warehouse or new_run_dir(spark, "replay", checkpoint_root(spark))
    manifest = replay_log(spark, root, wh)
    return table_counts(spark, manifest)
