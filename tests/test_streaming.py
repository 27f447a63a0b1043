"""The intake stream reports each request once, also when restarted over a growing log."""

import os

import pytest
from pyspark.sql import functions as F
from freightlens.sources.snapshots import snapshot_tables
from freightlens.sources.tables import Tables
from freightlens.streaming import change_log, intake
from freightlens.streaming.ledger import apply_in_order, write_epoch
from tests.batches import log as made_up_log


def test_late_file_does_not_override_a_later_request(spark, data_dir, scratch_dir):
    root, source = os.path.join(data_dir, "sf0.001"), os.path.join(scratch_dir, "log")
    target = Tables(spark, root).shipments.agg(F.min("id")).first()[0]
    os.makedirs(source)
    for age, (seq, status) in enumerate([(4, "entregado"), (3, "en_transito")], start=1):
        folder = os.path.join(scratch_dir, f"file{seq}")
        made_up_log(spark, [(seq, "shipment", "set_status", target, {"status": status})]).coalesce(1).write.parquet(folder)
        (part,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.link(os.path.join(folder, part), os.path.join(source, part))
        os.utime(os.path.join(source, part), (100 * age, 100 * age))
    state = os.path.join(scratch_dir, "state")
    manifest = change_log.run_change_log(spark, root, state, source=source, max_files=1)
    assert [r.status for r in snapshot_tables(spark, manifest).shipments.where(F.col("id") == target).collect()] == ["entregado"]
    assert change_log.run_change_log(spark, root, state, source=source, max_files=1) == manifest


def test_waiting_requests_are_stored_before_they_are_applied(spark, scratch_dir):
    # A made-up log with a request that came twice.
    log = made_up_log(spark, [(seq, "shipment", "set_status", 1, {"status": "entregado"}) for seq in (1, 2, 2, 3)])
    log.write.parquet(f"{scratch_dir}/log")
    done, seen = f"{scratch_dir}/state/applied", []

    def apply(batch, epoch):
        seen.append((batch._jdf.queryExecution().executedPlan().toString(), sorted(r.seq for r in batch.collect())))
        write_epoch(batch.select("seq"), done, epoch)

    apply_in_order(spark, intake.request_stream(spark, f"{scratch_dir}/log"), f"{scratch_dir}/state", done, apply)
    ((plan, seqs),) = seen
    assert seqs == [1, 2, 3] and "Exchange" not in plan
