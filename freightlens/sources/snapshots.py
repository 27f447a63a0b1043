"""Publishing batch-change results as consistent table snapshots.

A snapshot is a set of tables written to fresh folders under a warehouse
root.  Every table (and the quarantine of rejected requests) is written
first; only then is a small manifest naming those folders written, and
readers follow the latest manifest.  A failed or interrupted run therefore
leaves no half-published state, and a rerun simply writes new folders.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators.changes import ChangeResult
from freightlens.sources.layout import PARTITIONED_BY, month_column, with_month, write_by_month
from freightlens.sources.schemas import MUTABLE_TABLES, SCHEMAS
from freightlens.sources.tables import Tables, read_table

# Where a table lies: one folder, or layers (see read_locations).
Layers = str | list[str | dict[str, str]]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(hconf), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _list_manifests(spark: SparkSession, warehouse: str) -> list[str]:
    fs, p = _fs(spark, f"{warehouse.rstrip('/')}/_manifests")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.getPath().getName().endswith(".json"))


def latest_manifest(spark: SparkSession, warehouse: str) -> dict | None:
    names = _list_manifests(spark, warehouse)
    if not names:
        return None
    return json.loads(_read_text(spark, names[-1]))


def publish(result: ChangeResult, warehouse: str, label: str,
            base_tables: dict[str, Layers] | None = None,
            applied: dict[str, list[str]] | None = None) -> dict:
    """Write the result's tables, rejects and report, then a manifest naming them.

    A table for which the result names the rows that go or come is published
    as its previous layers plus a folder with the keys of the rows that go and
    one with the rows that come, so a change leaves all stored files alone; any
    other table is written whole.  :func:`compact` merges the layers of tables
    that changed often.  ``base_tables`` maps table names to their current
    layers, so the manifest describes the whole database.  Returns the manifest.
    """
    spark = result.output.sparkSession
    run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    root = warehouse.rstrip("/")
    locations = dict(base_tables or {})
    for name, df in result.tables.items():
        loc = f"{root}/{name}/snapshot-{run}"
        cols = [f.name for f in SCHEMAS[name].fields]
        previous = locations.get(name)
        if previous is None or not (name in result.appended or name in result.removed):
            df.select(cols).write.mode("errorifexists").parquet(loc)
            locations[name] = loc
            continue
        layers = list(previous) if isinstance(previous, list) else [previous]
        for k, keys in enumerate(result.removed.get(name, [])):
            hidden = f"{root}/{name}/removed-{run}-{k}"
            keys.distinct().write.mode("errorifexists").parquet(hidden)
            layers.append({"removed": hidden, "key": keys.columns[0]})
        if name in result.appended:
            result.appended[name].select(cols).write.mode("errorifexists").parquet(loc)
            layers.append(loc)
        locations[name] = layers
    extra = {}
    if result.rejected is not None:
        loc = f"{root}/_quarantine/{label}-{run}"
        result.rejected.write.mode("errorifexists").parquet(loc)
        extra["quarantine"] = loc
    loc = f"{root}/_reports/{label}-{run}"
    result.output.write.mode("errorifexists").parquet(loc)
    extra["report"] = loc
    manifest = {"run": run, "label": label, "tables": locations, "applied": applied or {}, **extra}
    _write_text(spark, f"{root}/_manifests/{run}.json", json.dumps(manifest, sort_keys=True))
    return manifest


def read_locations(spark: SparkSession, table: str, locations: Layers) -> DataFrame:
    """A table stored in one folder or in layers.

    Layers apply in order: a folder adds its rows, and ``{"removed": folder,
    "key": column}`` hides those rows of earlier layers whose ``column`` the
    folder lists.  If one layer is partitioned by month, all have its month
    column, so that period filters keep skipping months.
    """
    if isinstance(locations, str):
        return read_table(spark, table, locations)
    day = PARTITIONED_BY.get(table)
    frames = [loc if isinstance(loc, dict) else read_table(spark, table, loc) for loc in locations]
    by_month = any(month_column(day) in f.columns for f in frames if not isinstance(f, dict)) if day else False
    out = None
    for layer in frames:
        if isinstance(layer, dict):
            out = out.join(spark.read.parquet(layer["removed"]), layer["key"], "left_anti").select(out.columns)
            continue
        if by_month and month_column(day) not in layer.columns:
            layer = with_month(layer, day)
        cols = [f.name for f in SCHEMAS[table].fields] + [month_column(day)] * by_month
        out = layer.select(cols) if out is None else out.unionByName(layer.select(cols))
    return out


def snapshot_tables(spark: SparkSession, manifest: dict) -> Tables:
    """A table bundle reading the folders a manifest names."""
    frames = {name: read_locations(spark, name, loc) for name, loc in manifest["tables"].items()}
    return Tables(spark, None, **frames)


def current_tables(spark: SparkSession, root: str, warehouse: str) -> tuple[Tables, dict]:
    """The tables of the latest snapshot in ``warehouse``, or those under ``root`` if it has none, and its manifest."""
    base, manifest = Tables(spark, root), latest_manifest(spark, warehouse)
    if manifest is None:
        return base, {"tables": {name: base.path(name) for name in MUTABLE_TABLES}, "applied": {}}
    return snapshot_tables(spark, manifest), manifest


def run_change(spark: SparkSession, root: str, change, warehouse: str, label: str) -> dict:
    """Apply a batch change to the latest snapshot in ``warehouse`` (or the tables under ``root``) and publish.

    ``change`` is one of the ``*_changes`` functions (``Tables -> ChangeResult``).
    The request log is always read from ``root``.  The manifest names the
    ``seq`` values already applied under ``label``, and a later run leaves
    those requests out, so running a job twice adds nothing.
    """
    t, current = current_tables(spark, root, warehouse)
    log = Tables(spark, root).change_requests
    applied, requests = dict(current["applied"]), log
    for folder in applied.get(label, []):
        requests = requests.join(spark.read.parquet(folder), "seq", "left_anti")
    requests = requests.select(log.columns)
    seen = f"{warehouse.rstrip('/')}/_applied/{label}-{uuid.uuid4().hex[:12]}"
    requests.select("seq").distinct().write.mode("errorifexists").parquet(seen)
    applied[label] = [*applied.get(label, []), seen]
    return publish(change(t.replace(change_requests=requests)), warehouse, label, current["tables"], applied)


def compact(spark: SparkSession, warehouse: str) -> dict | None:
    """Write every table that lies in several layers into one folder, and publish a manifest naming it.

    Returns the new manifest, or None for an empty warehouse.
    """
    current = latest_manifest(spark, warehouse)
    if current is None:
        return None
    run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    tables = dict(current["tables"])
    for name, folders in current["tables"].items():
        if isinstance(folders, list) and len(folders) > 1:
            tables[name] = f"{warehouse.rstrip('/')}/{name}/snapshot-{run}"
            rows = read_locations(spark, name, folders)
            if month_column(PARTITIONED_BY.get(name, "")) in rows.columns:
                write_by_month(rows, tables[name], PARTITIONED_BY[name])
            else:
                rows.write.mode("errorifexists").parquet(tables[name])
    manifest = current | {"run": run, "label": "compact", "tables": tables}
    _write_text(spark, f"{warehouse.rstrip('/')}/_manifests/{run}.json", json.dumps(manifest, sort_keys=True))
    return manifest
