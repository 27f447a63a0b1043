"""Batch-change helpers: request batches, dense id assignment, last-writer-wins.

The request log is applied as whole batches instead of one request at a
time.  Results must equal applying the requests one by one in ``seq``
order, so every helper here is defined by that serial order while running
as ordinary joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import jsonbody
from freightlens.operators.validation import ERROR_TYPE

# Requests are grouped into buckets of this many consecutive ``seq`` values
# when numbering; each bucket is numbered by its own task.
SEQ_BUCKET = 1 << 20


def request_batch(requests: DataFrame, entity: str, actions: Sequence[str]) -> DataFrame:
    """Requests for ``entity``/``actions``, one row per ``seq``, with the body parsed.

    Rows sharing a ``seq`` are copies of one request and count once; a
    client retry under a new ``seq`` stays a separate request.  Adds ``v``
    (the body as a variant) and ``body_ok`` (the body is one JSON object).
    """
    r = (requests.where((F.col("entity") == F.lit(entity)) & F.col("action").isin(*actions))
         .dropDuplicates(["seq"]))
    v = jsonbody.parse("body")
    return r.withColumn("v", v).withColumn("body_ok", F.coalesce(jsonbody.is_object(F.col("v"), "body"),
                                                                F.lit(False)))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the session's checkpoint folder.

    A validated request batch feeds many branches (the report, every new
    table, the quarantine); checkpointing it once keeps each branch's plan
    shallow and lets lost executors recover from the checkpoint files rather
    than by recomputing the parse and validation.
    """
    from freightlens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def body_error() -> Column:
    """The error entry of a body that is not a JSON object."""
    return F.struct(F.lit("body").alias("field"), F.lit("json").alias("rule"))


def with_errors(df: DataFrame, errors: Column) -> DataFrame:
    """Add ``errors`` (body errors first) and ``accepted`` (no errors)."""
    errs = F.when(~F.col("body_ok"), F.array(body_error())).otherwise(errors)
    return (df.withColumn("errors", errs.cast(ERROR_TYPE))
            .withColumn("accepted", F.size("errors") == 0))


def one_value(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """A one-row frame holding an aggregate of ``df`` (always exactly one row)."""
    return df.agg(expr.alias(name))


def assign_dense_ids(df: DataFrame, order: Sequence[str], base: DataFrame, base_col: str,
                     out_col: str, partition: Sequence[str] = (),
                     bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in ``order`` (within ``partition``).

    ``order[0]`` must be an integral column (the request ``seq``).  Rows are
    bucketed by ``order[0] div bucket_width``; per-bucket counts give each
    bucket's offset (a running sum over the small count table) and a
    row_number inside the bucket gives the position, so no single task ever
    sees all rows.  ``base`` is a one-row frame (e.g. the current max id),
    or one row per ``partition`` value.
    """
    part = list(partition)
    first = order[0]
    b = df.withColumn("_bucket", F.floor(F.col(first) / F.lit(bucket_width)).cast("long"))
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    numbered = b.join(offsets, [*part, "_bucket"], "inner")
    w_pos = Window.partitionBy(*part, "_bucket").orderBy(*order)
    numbered = numbered.withColumn("_pos", F.row_number().over(w_pos))
    if part:
        numbered = numbered.join(base, part, "left")
    else:
        numbered = numbered.crossJoin(base)
    return (numbered.withColumn(out_col, (F.coalesce(F.col(base_col), F.lit(0)) + F.col("_offset")
                                          + F.col("_pos")).cast("long"))
            .drop("_bucket", "_offset", "_pos", base_col))


def latest_by_seq(df: DataFrame, key: str, fields: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Per ``key``, the ``fields`` of the row with the highest ``seq`` (and optionally a row count).

    ``max_by`` is a combinable aggregate, so a key hit by very many requests
    is reduced inside each task before the shuffle.
    """
    aggs = [F.max_by(F.struct(*fields), F.col("seq")).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_last.{f}").alias(f) for f in fields]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def overlay(table: DataFrame, changes: DataFrame, key: str = "id",
            table_key: str = "id") -> DataFrame:
    """``table`` with the columns present in ``changes`` replaced for matching keys."""
    changed = [c for c in changes.columns if c != key and c in table.columns]
    ch = changes.select(F.col(key).alias("_ckey"), *[F.col(c).alias(f"_new_{c}") for c in changed]) \
        .withColumn("_hit", F.lit(True))
    joined = table.join(ch, table[table_key] == ch["_ckey"], "left")
    cols = []
    for c in table.columns:
        if c in changed:
            cols.append(F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def request_columns() -> list[str]:
    return ["request_id", "seq", "received_at", "entity", "action", "target_id", "actor_id", "body"]


def quarantine(df: DataFrame) -> DataFrame:
    """Rejected requests with their errors, in the request log's columns."""
    return df.where(~F.col("accepted")).select(*request_columns(), "errors")


@dataclass
class ChangeResult:
    """What a batch change produces: its report, the new tables and the rejects.

    For a table in ``removed`` or ``appended`` only the difference is stored:
    the keys of rows that go (frames of one column, ``id`` or a parent's id) and
    the rows that come, which may be new versions of rows that go.
    """

    output: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None
    appended: dict[str, DataFrame] = field(default_factory=dict)
    extra: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, list[DataFrame]] = field(default_factory=dict)

    def touching(self, table: str, *ids: DataFrame) -> "ChangeResult":
        """Note that only rows of ``table`` with these ids changed, came or went."""
        touched = reduce(DataFrame.union, ids).distinct()
        self.removed[table] = [touched]
        self.appended[table] = self.tables[table].join(touched, "id", "left_semi")
        return self
