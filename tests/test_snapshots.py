"""Publishing batch changes: every table written, then one manifest; reruns add nothing."""

import json
import os

from freightlens.plans import dashboard, party_changes
from freightlens.sources.snapshots import latest_manifest, run_change, snapshot_tables
from freightlens.sources.tables import Tables


def test_publish_then_rerun_adds_nothing(spark, sf001, scratch_dir):
    wh = os.path.join(scratch_dir, "warehouse")
    first = run_change(spark, sf001, party_changes.item_description_changes, wh, "vocabulary")
    assert set(first["tables"]) >= {"item_descriptions", "shipments", "invoices"}
    assert os.path.isdir(first["quarantine"]) and os.path.isdir(first["report"])
    after_first = snapshot_tables(spark, first).item_descriptions.count()
    second = run_change(spark, sf001, party_changes.item_description_changes, wh, "vocabulary")
    assert latest_manifest(spark, wh)["run"] == second["run"]
    assert snapshot_tables(spark, second).item_descriptions.count() == after_first
    report = spark.read.parquet(second["report"])
    assert report.where("created").count() == 0


def test_dashboard_json_keeps_nulls(spark, sf001):
    text = dashboard.live_dashboard_json(Tables(spark, sf001)).first().json
    row = json.loads(text)
    assert set(row) >= {"total_shipments", "status_share", "top_drivers", "top_clients"}
