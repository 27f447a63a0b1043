"""Plan shape: no Python in the hot path, top-k as take-ordered, filters pushed into the scan."""

import pytest

from tests.jobs import job_for


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["general_top_drivers", "top_shipments_by_value", "shipment_top_routes"])
def test_top_k_is_take_ordered(spark, sf001, name):
    df = job_for(name)(spark, sf001)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf001):
    df = job_for("shipments_by_month")(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2024-01-01T00:00)" in text
    assert "ReadSchema: struct<status:string,shipping_cost:decimal(12,2),created_at:timestamp_ntz>" in text \
        or "ReadSchema: struct<shipping_cost:decimal(12,2),created_at:timestamp_ntz>" in text


def test_dashboard_reads_shipments_once(spark, sf001):
    df = job_for("live_dashboard")(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.split("\n") if "FileScan" in line and "shipments.parquet" in line]
    assert len(scans) == 1, "\n".join(s[:160] for s in scans)
