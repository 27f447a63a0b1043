"""When rows exist in the course of a request log.

A row exists from the request that creates it (stored rows: from before the
log) until its first later delete request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.claims import BEFORE_ALL


def log_lifespans(created: DataFrame, deletes: DataFrame) -> DataFrame:
    """``id``, ``start``, ``end`` and ``end_at`` of the rows that a log creates or deletes.

    ``created`` has the ``id`` and ``seq`` of new rows, ``deletes`` the
    ``target_id``, ``seq`` and ``received_at`` of delete requests.  ``start`` is
    below every ``seq`` for stored rows; ``end`` is NULL for rows that stay.
    The size of the result follows the log, not the stored tables.
    """
    new = created.select("id", F.col("seq").alias("start"))
    ends = (deletes.select(F.col("target_id").alias("id"), "seq", "received_at").join(new, "id", "left")
            .where("start IS NULL OR seq > start").groupBy("id")
            .agg(F.min(F.struct(F.col("seq").alias("end"), F.col("received_at").alias("end_at"))).alias("_end")))
    return (new.join(ends, "id", "full").where("id IS NOT NULL")
            .select("id", F.coalesce("start", F.lit(BEFORE_ALL)).cast("bigint").alias("start"), "_end.end", "_end.end_at"))


def exists_at(events: DataFrame, key: str, stored: DataFrame, spans: DataFrame | None, flag: str) -> DataFrame:
    """``events`` with ``flag``: the row that ``key`` names exists at the event's ``seq``.

    ``spans`` has the lifespans of the rows that the log touches; all others
    exist throughout if ``stored`` holds their ``id``.  Only ids that events
    name are looked up.
    """
    asked = events.select(F.col(key).alias("_id")).where("_id IS NOT NULL").distinct()
    rows = (stored.select(F.col("id").alias("_id")).join(asked, "_id", "left_semi").distinct()
            .withColumn("_stored", F.lit(True)))
    inside = F.coalesce(F.col("_stored"), F.lit(False))
    if spans is not None:
        touched = spans.select(F.col("id").alias("_id"), F.struct("start", "end").alias("_span")).join(asked, "_id", "left_semi")
        rows = rows.join(touched, "_id", "full")
        later, ended = F.col("seq") > F.col("_span.start"), F.col("seq") >= F.col("_span.end")
        inside = F.when(F.col("_span").isNotNull(), later & ~F.coalesce(ended, F.lit(False))).otherwise(inside)
    found = events.join(rows, events[key] == rows["_id"], "left")
    return found.withColumn(flag, inside).select(*events.columns, flag)
