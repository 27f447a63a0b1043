"""Streaming change log: keep every table current as requests arrive.

The log holds new requests of any entity.  What arrived up to the end of the
log, in whatever order, is one batch, without requests applied before.  It is
replayed onto the snapshot the previous epoch published (see
:mod:`freightlens.plans.replay`), into a folder of its own epoch, so a retried
epoch resumes its own steps instead of applying anything twice.  The applied
``seq`` values are then recorded for the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.replay import _completed_steps, replay_log, table_counts
from freightlens.session import checkpoint_root, new_run_dir
from freightlens.streaming.intake import request_stream
from freightlens.streaming.ledger import apply_in_order, completed_epochs, write_epoch


def _last_manifest(spark: SparkSession, state: str, epoch: int) -> dict | None:
    earlier = [e for e in completed_epochs(spark, f"{state}/applied") if e < epoch]
    for e in reversed(earlier):
        _, manifest = _completed_steps(spark, f"{state}/epochs/{e:010d}")
        if manifest is not None:
            return manifest
    return None


def _apply_epoch(spark: SparkSession, root: str, state: str, batch: DataFrame, epoch: int) -> None:
    start = _last_manifest(spark, state, epoch)
    replay_log(spark, root, f"{state}/epochs/{epoch:010d}", requests=batch, start=start)
    write_epoch(batch.select("seq"), f"{state}/applied", epoch)


def run_change_log(spark: SparkSession, root: str, state: str, source: str | None = None,
                   max_files: int | None = None) -> dict | None:
    """Apply every available request; returns the latest published manifest."""
    src = source or f"{root.rstrip('/')}/change_requests.parquet"
    checkpoint_root(spark)
    apply_in_order(spark, request_stream(spark, src, max_files), state, f"{state}/applied",
                   lambda df, epoch: _apply_epoch(spark, root, state, df, epoch))
    return _last_manifest(spark, state, 1 << 62)


def stream_change_log_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the change-log stream over the stored log and describe the current tables."""
    st = state or new_run_dir(spark, "change-log", checkpoint_root(spark))
    manifest = run_change_log(spark, root, st)
    if manifest is None:
        raise RuntimeError("the change log produced no snapshot")
    return table_counts(spark, manifest)
