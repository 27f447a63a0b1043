"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "freightlens" / "plans" / "sql"

TABLES = ("shipments", "shipment_items", "shipment_documents", "stored_files", "invoices",
          "invoice_items", "client_accounts", "subclients", "app_users", "item_descriptions",
          "change_requests")


def oracle_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def normalise(rows) -> list[str]:
    out = []
    for r in rows:
        vals = list(r.asDict().values()) if hasattr(r, "asDict") else list(r)
        out.append(json.dumps([_norm(v) for v in vals], sort_keys=True, default=str, ensure_ascii=False))
    return out


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], tol) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, sql: str, root: str, ordered: bool = False) -> list[str]:
    """Problems found (empty when the results agree)."""
    problems = []
    s_rows = spark_df.collect()
    d_cols, d_rows = duckdb_rows(sql, root)
    if list(spark_df.columns) != d_cols:
        problems.append(f"columns differ: {spark_df.columns} vs {d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}")
    a = normalise(s_rows)
    b = normalise(d_rows)
    if not ordered:
        a, b = sorted(a), sorted(b)
    for i, (x, y) in enumerate(zip(a, b)):
        xa, ya = json.loads(x), json.loads(y)
        if not close(xa, ya):
            problems.append(f"row {i}: spark {x} vs duckdb {y}")
            if len(problems) > 5:
                break
    return problems
