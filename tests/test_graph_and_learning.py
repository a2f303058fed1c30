"""Graph algorithms against brute force, and the label model against held-out blocks."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingflow.operators import graph
from pingflow.session import checkpoint_root

# Made-up weighted edges of two days; "e" has no out-edge on day 1.
EDGES = [
    ("2020-03-23", "a", "b", 3), ("2020-03-23", "b", "c", 1), ("2020-03-23", "c", "a", 2),
    ("2020-03-23", "a", "c", 1), ("2020-03-23", "d", "e", 5), ("2020-03-23", "c", "e", 1),
    ("2020-03-24", "x", "y", 1), ("2020-03-24", "y", "x", 4), ("2020-03-24", "z", "w", 2),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "date string, src string, dst string, weight long")


def power_iteration(rows, damping=0.85):
    nodes = sorted({r[1] for r in rows} | {r[2] for r in rows})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for _, a, b, w in rows:
        m[ix[a], ix[b]] += w
    out = m.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (r[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        r = (1 - damping) / n + damping * (flow + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


@pytest.mark.parametrize("method", [graph.pagerank, graph.pagerank_by_graph])
def test_pagerank_matches_power_iteration(edges, method):
    got = {(r["date"], r["node"]): r["rank"] for r in method(edges).collect()}
    for day in ("2020-03-23", "2020-03-24"):
        want = power_iteration([e for e in EDGES if e[0] == day])
        assert sum(v for (d, _), v in got.items() if d == day) == pytest.approx(1.0)
        for node, v in want.items():
            assert got[(day, node)] == pytest.approx(v, abs=1e-9)


def test_connected_components(edges, spark):
    extra = spark.createDataFrame([("2020-03-24", "q")], "date string, node string")
    got = {(r["date"], r["node"]): r["component"] for r in graph.connected_components(edges, nodes=extra).collect()}
    assert got == {
        ("2020-03-23", "a"): "a", ("2020-03-23", "b"): "a", ("2020-03-23", "c"): "a",
        ("2020-03-23", "d"): "a", ("2020-03-23", "e"): "a",
        ("2020-03-24", "x"): "x", ("2020-03-24", "y"): "x",
        ("2020-03-24", "w"): "w", ("2020-03-24", "z"): "w", ("2020-03-24", "q"): "q",
    }


def test_long_path_components(spark):
    rows = [("d", f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(rows, "date string, src string, dst string")
    comps = {r["component"] for r in graph.connected_components(df).collect()}
    assert comps == {"n000"}


@pytest.mark.parametrize("find", [graph.connected_components, graph.core_numbers])
def test_links_are_computed_once(spark, find):
    read = spark.sparkContext.accumulator(0)
    links = spark.sparkContext.parallelize([("d", "a", "b"), ("d", "b", "c"), ("d", "x", "x")]).map(lambda r: (read.add(1), r)[1])
    found = find(spark.createDataFrame(links, "date string, src string, dst string"))
    assert {r["node"] for r in found.collect()} == {"a", "b", "c", "x"}
    assert read.value == 3


@pytest.mark.parametrize("find", [graph.connected_components, graph.core_numbers])
def test_links_take_little_room_in_the_checkpoint_folder(spark, find):
    root = checkpoint_root(spark).removeprefix("file:")

    def size():
        return sum(os.path.getsize(os.path.join(d, name)) for d, _, names in os.walk(root) for name in names)

    nodes = spark.range(300).selectExpr("lpad(id, 13, '0') AS src")
    links = nodes.crossJoin(nodes.withColumnRenamed("src", "dst")).where("src > dst").withColumn("date", F.lit("2020-03-15"))
    before = size()
    assert find(links).count() == 300
    assert size() - before < 30 * (300 * 299 // 2)
