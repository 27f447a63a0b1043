"""Changes published as layers: stored files stay as they are, and period filters still skip months."""

import os

import pytest
from freightlens.plans import invoice_changes, party_changes
from freightlens.sources.layout import PARTITIONED_BY, write_by_month
from freightlens.sources.schemas import SCHEMAS
from freightlens.sources.snapshots import run_change, snapshot_tables
from freightlens.sources.tables import Tables


@pytest.fixture(scope="module")
def by_month(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("months"))
    t = Tables(spark, sf001)
    for name in SCHEMAS:
        place = os.path.join(root, f"{name}.parquet")
        write_by_month(t.get(name), place, PARTITIONED_BY[name]) if name in PARTITIONED_BY else t.get(name).write.parquet(place)
    return root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("change", [
    
    
    invoice_changes.invoice_status_changes, invoice_changes.accounting_link_changes, invoice_changes.invoice_delete_changes,
    party_changes.client_changes, party_changes.user_changes])
def test_layers_give_the_changed_tables(spark, by_month, scratch_dir, change):
    manifest = run_change(spark, by_month, change, scratch_dir, "change")
    expected = change(Tables(spark, by_month)).tables
    after = snapshot_tables(spark, manifest)
    for name, whole in expected.items():
        layers = manifest["tables"][name]
        assert layers[0] == os.path.join(by_month, f"{name}.parquet") and len(layers) > 1
        assert rows(after.base(name)) == rows(whole.select([f.name for f in SCHEMAS[name].fields])), name
