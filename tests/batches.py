"""Building small request logs and tables for batch-change tests (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from freightlens.sources import schemas
from freightlens.sources.tables import Tables


def log(spark, rows: list[tuple]):
    """rows: (seq, entity, action, target_id, body) with body a dict, a list or raw text."""
    out = []
    for seq, entity, action, target, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((f"rq-{seq}", seq, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=seq), entity, action,
                    target, 1, text))
    return spark.createDataFrame(out, schemas.CHANGE_REQUESTS)


def table(spark, name: str, rows: list[dict]):
    schema = schemas.SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def bundle(spark, requests, **tables) -> Tables:
    frames = {name: spark.createDataFrame([], schemas.SCHEMAS[name]) for name in schemas.SCHEMAS}
    frames.update(tables)
    frames["change_requests"] = requests
    return Tables(spark, None, **frames)
