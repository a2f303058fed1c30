"""Contact jobs against their reference SQL, with homes small enough for the test tables to have some."""

from __future__ import annotations

import os

import compare
import pytest
from pingflow.plans import jobs
from pingflow.plans.sql import reference_sql

JOBS = [
    "cell_occupancy",
    "contact_network_all_zones",
    "contact_network_allowlist",
    "contact_network_distinct_devices",
    "contact_network_full_day",
    "contact_totals_by_home",
    "large_home_devices",
    "single_day_run",
]


def test_components_join_all_linked_homes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    found = {(r["date"], r["home"]): r["component"] for r in jobs.contact_components(spark, tables, min_devices=3).collect()}
    links = jobs.contact_network_all_zones(spark, tables, min_devices=3).collect()
    assert links
    assert all(found[r["date"], r["home1"]] == found[r["date"], r["home2"]] for r in links)
    assert all(component <= home for (_, home), component in found.items())
