"""Publishable flows, balanced mixing, shared devices and restated counts against plain versions.

All devices, zones and pings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pingflow.operators import balance, disclosure, overlap, quality
from pingflow.plans import jobs
from pingflow.sources.pings import PING_SCHEMA, canonical_pings, read_pings, table_path

DAY = 1584230400  # 2020-03-15 00:00 UTC


def pings_of(spark, rows):
    return canonical_pings(spark.createDataFrame(rows, PING_SCHEMA))


def test_small_cells_roll_up_until_enough_devices_share_them(spark):
    """12 devices share one pair of blocks, 6 and 5 two pairs of one pair of municipalities, 3 go elsewhere."""
    routes = [("0100100000001", "0100200000001")] * 12
    routes += [("0100100000001", "0200100000001")] * 6 + [("0100100000002", "0200100000002")] * 5
    routes += [("0300100000001", "0400100000001")] * 3
    rows = []
    for n, route in enumerate(routes):
        for step, block in enumerate(route):
            rows.append((f"d{n}", DAY + 60 * step, block[:2], block[2:5], block, 2020, 3, 15))
    got = disclosure.publishable_flows(pings_of(spark, rows + rows[:7])).drop("date").collect()
    assert sorted(map(tuple, got)) == [
        ("block", "0100100000001", "0100200000001", 12, 12),
        ("municipality", "01001", "02001", 11, 11),
    ]
    few = disclosure.publishable_flows(pings_of(spark, rows), min_devices=3)
    assert few.agg(F.sum("peso")).first()[0] == len(routes)
    every = disclosure.publishable_flows(pings_of(spark, rows), min_devices=14).collect()
    assert [tuple(r)[1:] for r in every] == [("country", None, None, 26, 26)]
    assert disclosure.publishable_flows(pings_of(spark, rows).where("false")).count() == 0


def test_mixing_adds_up_to_the_residents(spark):
    draw, visits = random.Random(5), {}
    zones = [f"{z:05d}" for z in range(12)]
    for a, b in combinations(zones, 2):
        if draw.random() < 0.5:
            visits[a, b] = visits[b, a] = draw.randrange(1, 400) / 2
    visits |= {(z, z): float(draw.randrange(1, 300)) for z in zones}
    table = spark.createDataFrame([(a, b, f) for (a, b), f in visits.items()], "zone_a string, zone_b string, f double")
    got = {(r["zone_a"], r["zone_b"]): r["mixing"] for r in balance.balance(table.withColumn("date", F.lit("2020-03-15").cast("date"))).collect()}
    assert got.keys() == visits.keys()
    total = defaultdict(float)
    for (a, b), m in got.items():
        total[a] += m
        assert m == pytest.approx(got[b, a])
        # One factor per zone explains every cell.
        own = [got[z, z] / visits[z, z] for z in (a, b)]
        assert m == pytest.approx(visits[a, b] * (own[0] * own[1]) ** 0.5)
    assert total == pytest.approx({z: visits[z, z] for z in zones}, rel=1e-5)
    with pytest.raises(RuntimeError, match="residents"):
        balance.balance(table.withColumn("date", F.lit("2020-03-15").cast("date")), max_steps=1)


def test_home_visits_count_devices_in_both_directions(spark):
    """d1 and d2 live in 01001 and d3 in 02001; d1 also goes to 02001, d3 to 03001, where nobody lives."""
    places = {"d1": ["001", "002"], "d2": ["001"], "d3": ["002", "003"]}
    rows = [
        (caid, DAY + 3600 * n, "01", mun, None, 2020, 3, 15) for caid, where in places.items() for n, mun in enumerate(where) for _ in range(2)
    ]
    pings = pings_of(spark, rows)
    homes = spark.createDataFrame([("d1", "01001"), ("d2", "01001"), ("d3", "01002")], "caid string, home string")
    got = balance.home_visits(pings, homes.withColumn("date", F.lit("2020-03-15").cast("date"))).drop("date").collect()
    assert sorted(map(tuple, got)) == [("01001", "01001", 2.0), ("01001", "01002", 0.5), ("01002", "01001", 0.5), ("01002", "01002", 1.0)]


def test_shared_devices_stay_near_the_exact_number(spark, data_dir):
    pings = read_pings(spark, table_path(os.path.join(data_dir, "sf0.01"), "pings"))
    seen = defaultdict(set)
    for date, caid in pings.select("date", "caid").distinct().collect():
        seen[date].add(caid)
    for log_size, bound in ((overlap.LOG_SIZE, 0.03), (9, 0.25)):
        got = {(r[0], r[1]): r[2] for r in overlap.shared_devices(overlap.day_summaries(pings, log_size)).collect()}
        assert got.keys() == set(combinations(sorted(seen), 2))
        for (a, b), estimate in got.items():
            assert abs(estimate - len(seen[a] & seen[b])) <= bound * len(seen[a] | seen[b])


def test_balanced_mixing_of_the_test_tables(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    mixing = jobs.balanced_mixing_matrix(spark, tables).groupBy("date", "zone_a").agg(F.sum("mixing").alias("total"))
    residents = jobs.hybrid_home_counts(spark, tables)
    both = residents.join(mixing.withColumnRenamed("zone_a", "cve_mun_full"), ["date", "cve_mun_full"], "full")
    assert both.where("total IS NULL OR num_dispositivos IS NULL OR abs(total - num_dispositivos) > 1e-5 * num_dispositivos").isEmpty()


def test_each_ping_is_moved_once_to_be_compared_and_written(spark):
    # Made-up pings of two days, some resent.
    rows = [(f"d{k % 7}", 1584230400 + 86400 * (k % 2) + k % 20, "01", "1", None, 2020, 3, 16) for k in range(60)]
    once = quality.one_row_per_ping(canonical_pings(spark.createDataFrame(rows, PING_SCHEMA)), slice_rows=10)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = once.select("caid", "utc_timestamp", "cve_mun", "n").collect()
    assert sum(r["n"] for r in got) == len(rows)
    assert {(r["caid"], r["utc_timestamp"], r["cve_mun"]) for r in got} == {(c, t, "001") for c, t, *_ in rows} and len(got) == len({r[:2] for r in rows})
