"""Month-partitioned fact tables give the same reports and prune folders."""

import os
import shutil

import pytest

from freightlens.sources.layout import PARTITIONED_BY, write_by_month
from freightlens.sources.tables import read_table
from tests.jobs import job_for


@pytest.fixture(scope="module")
def partitioned_root(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run-layout"))
    for name in os.listdir(sf001):
        table = name.rsplit(".", 1)[0]
        if table in PARTITIONED_BY:
            write_by_month(read_table(spark, table, os.path.join(sf001, name)), os.path.join(root, name),
                           PARTITIONED_BY[table])
        else:
            shutil.copytree(os.path.join(sf001, name), os.path.join(root, name)) \
                if os.path.isdir(os.path.join(sf001, name)) else shutil.copy(os.path.join(sf001, name), root)
    return root


@pytest.mark.parametrize("name", ["shipments_by_month", "invoice_status_summary", "client_top_billing",
                                  "overview_monthly_revenue", "general_monthly_trend", "list_shipments",
                                  "ingest_invoice_requests", "export_general"])
def test_same_result(spark, sf001, partitioned_root, name):
    job = job_for(name)
    a = sorted(map(str, job(spark, sf001).collect()))
    b = sorted(map(str, job(spark, partitioned_root).collect()))
    assert a == b


def test_months_are_pruned(spark, partitioned_root):
    df = job_for("shipments_by_month")(spark, partitioned_root)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(created_at_month" in plan
