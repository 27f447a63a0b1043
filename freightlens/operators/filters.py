"""Row filters shared by the reports, exports and listings.

Every bound is turned into a typed literal before it meets the column, so the
predicate is pushed into the Parquet scan (row-group statistics skip data
outside the period).  An absent value adds no predicate.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.text import contains_folded


def _full_ts(value: str) -> str:
    value = value.strip()
    return value if len(value) > 10 else value + " 00:00:00"


def ts_literal(value: str) -> Column:
    """A zone-less timestamp literal; a bare date means midnight."""
    return F.lit(_full_ts(value)).cast("timestamp_ntz")


def date_literal(value: str) -> Column:
    return F.lit(value.strip()[:10]).cast("date")


def period_predicate(df: DataFrame, col: str, date_from: str | None,
                     date_to: str | None) -> Column | None:
    """``col >= from AND col <= to`` (each optional); both bounds inclusive."""
    dtype = df.schema[col].dataType
    target = F.col(col)
    preds = []
    for bound, op in ((date_from, "ge"), (date_to, "le")):
        if not bound:
            continue
        if isinstance(dtype, T.DateType) and len(bound.strip()) <= 10:
            lit = date_literal(bound)
            side = target
        elif isinstance(dtype, T.DateType):
            lit = ts_literal(bound)
            side = target.cast("timestamp_ntz")
        else:
            lit = ts_literal(bound)
            side = target
        preds.append(side >= lit if op == "ge" else side <= lit)
    month = f"{col}_month"
    if month in df.columns:
        # A yyyy-MM partition column of the same date: prune whole months.
        if date_from:
            preds.append(F.col(month) >= F.lit(_full_ts(date_from)[:7]))
        if date_to:
            preds.append(F.col(month) <= F.lit(_full_ts(date_to)[:7]))
    if not preds:
        return None
    pred = preds[0]
    for extra in preds[1:]:
        pred = pred & extra
    return pred


def filter_period(df: DataFrame, col: str, date_from: str | None,
                  date_to: str | None) -> DataFrame:
    """Inclusive period on ``col``; a bare ``date_to`` is midnight of that day."""
    pred = period_predicate(df, col, date_from, date_to)
    return df if pred is None else df.where(pred)


def default_period(as_of: str, date_from: str | None = None,
                   date_to: str | None = None) -> tuple[str, str]:
    """Fill a missing start with ``as_of`` minus one month and a missing end with ``as_of``'s date.

    "Minus one month" keeps the day number and lets it overflow into the next
    month, as calendar arithmetic on (year, month - 1, day) does: 31 March
    gives 2 March in a leap year.  Each bound defaults on its own.
    """
    day = dt.date.fromisoformat(as_of.strip()[:10])
    if not date_from:
        year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
        start = dt.date(year, month, 1) + dt.timedelta(days=day.day - 1)
        date_from = start.isoformat()
    if not date_to:
        date_to = day.isoformat()
    return date_from, date_to


def filter_party(df: DataFrame, client_id: int | None = None,
                 driver_id: int | None = None) -> DataFrame:
    """Equality on ``client_id`` and/or ``driver_id``; ``None``, empty or 0 means absent."""
    if client_id not in (None, "", 0, "0"):
        df = df.where(F.col("client_id") == F.lit(int(client_id)).cast("long"))
    if driver_id not in (None, "", 0, "0"):
        df = df.where(F.col("driver_id") == F.lit(int(driver_id)).cast("long"))
    return df


def filter_status(df: DataFrame, status: str | None, col: str = "status") -> DataFrame:
    """Exact status match unless empty or ``todos`` (any status)."""
    if status in (None, "", "todos"):
        return df
    return df.where(F.col(col) == F.lit(status))


def filter_search(df: DataFrame, cols: Sequence[str], term: str | None) -> DataFrame:
    """Keep rows where any column contains ``term`` after accent and case folding."""
    if not term:
        return df
    pred = None
    for c in cols:
        p = F.coalesce(contains_folded(c, term), F.lit(False))
        pred = p if pred is None else (pred | p)
    return df.where(pred)


def months_before(as_of: str, months: int, from_midnight: bool) -> str:
    """``as_of`` minus ``months`` calendar months, the day clamped to the month's end."""
    stamp = dt.datetime.fromisoformat(_full_ts(as_of))
    total = stamp.year * 12 + (stamp.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(stamp.day, calendar.monthrange(year, month)[1])
    moved = stamp.replace(year=year, month=month, day=day)
    if from_midnight:
        moved = moved.replace(hour=0, minute=0, second=0, microsecond=0)
    return moved.strftime("%Y-%m-%d %H:%M:%S")


def filter_trailing_months(df: DataFrame, col: str, as_of: str, months: int = 6,
                           from_midnight: bool = False) -> DataFrame:
    """Lower bound only (later rows pass): ``col >= as_of - months``.

    Anchored at midnight of that day or at the instant itself.  A date column
    is compared as midnight of its day.
    """
    start = months_before(as_of, months, from_midnight)
    bound = ts_literal(start)
    target = F.col(col)
    if isinstance(df.schema[col].dataType, T.DateType):
        target = target.cast("timestamp_ntz")
    pred = target >= bound
    if f"{col}_month" in df.columns:
        pred = pred & (F.col(f"{col}_month") >= F.lit(start[:7]))
    return df.where(pred)
