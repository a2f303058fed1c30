"""Hand-worked examples: one device per trap of the home, flow and visit methods."""

from __future__ import annotations

from collections import Counter

import fixtures
import pytest
from pyspark.sql import functions as F

from pingflow.operators import counts, flows, homes

A, B, C = "02004", "09005", "19004"
GA, GB, GC = (fixtures.ZONES[z][2] for z in "ABC")


@pytest.fixture(scope="module")
def pings(spark):
    return fixtures.trajectory_pings(spark)


def tally(df, key, value="num_dispositivos"):
    return {r[key]: r[value] for r in df.collect()}


def test_first_ping_block_homes_keep_nulls(pings):
    got = Counter(r["home"] for r in homes.first_ping_home(pings, key="block").collect())
    assert got == {GA: 2, GB: 2, GC: 1, None: 1}


def test_first_ping_counts_skip_unlocated_pings(pings):
    assert tally(counts.home_counts(homes.first_ping_home(pings, key="full")), "cve_mun_full") == {
        A: 3, B: 2, C: 1,
    }


def test_bare_code_merges_states(pings):
    got = counts.home_counts(homes.first_ping_home(pings, key="municipality"), "cve_mun")
    assert tally(got, "cve_mun") == {"004": 3, "005": 2, None: 1}


@pytest.mark.parametrize("end_hour,expected", [(5, {A: 3, B: 1}), (8, {A: 2, B: 2})])
def test_dwell_counts(pings, end_hour, expected):
    got = counts.home_counts(homes.dwell_home(pings, end_hour=end_hour))
    assert tally(got, "cve_mun_full") == expected


@pytest.mark.parametrize("end_hour,expected", [(5, {A: 3, B: 2, C: 1}), (8, {A: 2, B: 3, C: 1})])
def test_hybrid_counts(pings, end_hour, expected):
    got = counts.home_counts(homes.hybrid_home(pings, end_hour=end_hour))
    assert tally(got, "cve_mun_full") == expected


def test_dwell_time_rows(pings):
    got = {(r["caid"], r["zone"]): r["tiempo_total"] for r in homes.dwell_time(pings, end_hour=8).collect()}
    assert got == {
        ("d1", B): 7200,
        ("d2", A): 600,
        ("d2", B): 9000,
        ("d5", A): 7200,
        ("d6", B): 3600,
        ("d6", A): 3600,
    }


def test_activation_split_cutoff_is_after(pings):
    row = counts.activation_split(pings).collect()[0]
    assert (row["antes_08"], row["despues_08"]) == (5, 1)


def test_od_matrix_full_and_bare(pings):
    od = {(r["origen"], r["destino"]): r["peso"] for r in flows.od_matrix(pings, "underscore").collect()}
    assert od == {("02_004", "09_005"): 2, ("09_005", "02_004"): 2, ("19_004", "02_004"): 1}
    bare = {(r["origen"], r["destino"]): r["peso"] for r in flows.od_matrix(pings, "municipality").collect()}
    assert bare == {("004", "005"): 2, ("005", "004"): 2}


def test_node_metrics(pings):
    m = flows.node_metrics(flows.od_matrix(pings, "underscore"))
    got = {
        r["cve_mun"]: (r["grado_entrante"], r["grado_saliente"], r["fuerza_entrante"], r["fuerza_saliente"])
        for r in m.collect()
    }
    assert got == {"02_004": (2, 1, 3, 2), "09_005": (1, 1, 2, 2), "19_004": (0, 1, 0, 1)}


@pytest.fixture(scope="module")
def clusters(spark):
    # Made-up labels: blocks A and B in cluster 1, listed twice.
    return spark.createDataFrame([(GA, "1"), (GB, "1"), (GA, "1")], "cvegeo string, cluster string")


def test_hybrid_ignores_input_order_and_partitioning(spark, pings):
    base = counts.home_counts(homes.hybrid_home(pings)).collect()
    shuffled = pings.repartition(7, F.rand(seed=3))
    assert sorted(base) == sorted(counts.home_counts(homes.hybrid_home(shuffled)).collect())
