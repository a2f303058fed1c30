"""Physical plans: pushed filters, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import os

import pytest

from pingflow.plans import jobs

PYTHON_ALLOWED = {"od_pagerank"}
CHECKED = [
    "hybrid_home_counts",
    "first_ping_home_counts",
    "night_dwell_home_counts_8h",
    "od_flows_daily",
    "od_node_metrics_daily",
    "monthly_visit_network",
    "visit_share_by_zone",
    "contact_network_all_zones",
    "ping_quality_report",
    "activation_split_report",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_location_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.first_ping_home_counts(spark, os.path.join(data_dir, "sf0.001")))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(cve_ent)" in pushed and "IsNotNull(cve_mun)" in pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.activation_split_report(spark, os.path.join(data_dir, "sf0.001")))
    assert "cvegeo" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_allow_list_is_broadcast(spark, data_dir):
    plan = plan_of(jobs.allowlisted_pings(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
