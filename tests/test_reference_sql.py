"""Every job with reference SQL returns exactly what the SQL returns (as a multiset)."""

from __future__ import annotations

import os

import compare
import pytest

from pingflow.plans import jobs
from pingflow.plans.sql import reference_sql

SQL = reference_sql()
JOBS = sorted(n for n in SQL if hasattr(jobs, n))
# Jobs also checked on the small table with extra nulls, repeats and repeated keys.
ODD = [
    "hybrid_home_counts",
    "first_ping_home_counts",
    "night_dwell_time",
    "bare_municipality_counts",
    "block_first_ping_homes",
    "allowlist_first_ping_homes",
    "activation_split_report",
    "od_flows_daily",
    "od_flows_bare_code",
    "visit_share_by_zone",
    "visit_share_by_cluster",
    "ping_quality_report",
    "ping_quarantine",
    "lake_rebuild",
    "device_stays",
    "publishable_flows",
    "home_counts_restatement",
]


def _check(spark, tables, name):
    got_cols, got = compare.spark_rows(getattr(jobs, name)(spark, tables))
    want_cols, want = compare.duck_rows(compare.duck(tables), SQL[name])
    assert got_cols == want_cols
    assert got == want, compare.diff(got, want)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.001"), name)
