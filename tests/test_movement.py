"""Regions, distances, stays, chains and cores against plain versions.

All zones, devices and flows here are made up for the tests.
"""

from __future__ import annotations

import heapq
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pingflow.operators import chains, flows, graph, regions, stays
from pingflow.plans import jobs
from pingflow.sources.pings import PING_SCHEMA


@pytest.fixture(scope="module")
def edges():
    """Flows between 40 zones of 4 states; the last digit, not the state, says where people go."""
    draw, found = random.Random(3), defaultdict(int)
    zones = [f"{s:02d}{z:03d}" for s in range(1, 5) for z in range(10)]
    for _ in range(3000):
        a, b = draw.choice(zones), draw.choice(zones)
        if a != b and (int(a) % 3 == int(b) % 3 or draw.random() < 0.2):
            found[a, b] += draw.randrange(1, 9)
    return dict(found)


def table(spark, edges):
    return spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "origen string, destino string, peso long")


def quality(edges, region):
    total, inside, strength = sum(edges.values()), 0, defaultdict(int)
    for (a, b), w in edges.items():
        inside += w * (region[a] == region[b])
        strength[region[a]] += w
        strength[region[b]] += w
    return inside / total - sum((s / (2 * total)) ** 2 for s in strength.values())


def test_no_single_move_improves_the_regions(spark, edges):
    run = [
        {r["zone"]: r["region"] for r in regions.mobility_regions(table(spark, edges).repartition(n), F.substring("zone", 1, 2)).collect()}
        for n in (1, 5)
    ]
    assert run[0] == run[1] and set(run[0]) == {z for pair in edges for z in pair}
    found, best = run[0], quality(edges, run[0])
    assert all(r == min(z for z in found if found[z] == r) for r in found.values())
    assert best >= quality(edges, {z: z[:2] for z in found}) and best > 0.3
    for zone in found:
        for other in {*found.values(), "own"}:
            assert quality(edges, found | {zone: other}) <= best + 1e-6
    assert regions.mobility_regions(table(spark, edges).where("false"), F.lit("x")).count() == 0


def test_distances_equal_a_shortest_path_search(spark, edges):
    edges = edges | {("lost", "01000"): 4}
    out = defaultdict(int)
    for (a, _), w in edges.items():
        out[a] += w
    source = min(out, key=lambda z: (-out[z], z))
    want, queue = {}, [(0.0, source)]
    while queue:
        far, zone = heapq.heappop(queue)
        if zone not in want:
            want[zone] = far
            for (a, b), w in edges.items():
                if a == zone:
                    heapq.heappush(queue, (far + 1 - math.log(w / out[a]), b))
    got = {r["zone"]: r["distance"] for r in flows.effective_distance(table(spark, edges)).collect()}
    assert got == pytest.approx(want) and "lost" not in got
    assert flows.effective_distance(table(spark, edges), "lost").count() == len(want) + 1
    assert flows.effective_distance(table(spark, edges), "nowhere").count() == 0
    assert flows.effective_distance(table(spark, edges).where("false")).count() == 0
    with pytest.raises(RuntimeError):
        flows.effective_distance(table(spark, edges), max_steps=1)


@pytest.mark.parametrize("chunk", [7, 50, 10_000])
def test_stays_equal_a_plain_loop(spark, chunk):
    draw = random.Random(chunk)
    rows = [(f"d{draw.randrange(3)}", draw.randrange(400), draw.choice("aaab")) for _ in range(300)]
    want = []
    for device in {r[0] for r in rows}:
        held = []
        for t, zone in sorted({(t, z) for d, t, z in rows if d == device}):
            if held and held[-1][0] == zone:
                held[-1][1].append(t)
            else:
                held.append((zone, [t]))
        after = [*((z, t[0]) for z, t in held[1:]), (None, None)]
        want += [(device, z, t[0], t[-1], len(t), *n) for (z, t), n in zip(held, after, strict=True)]
    located = spark.createDataFrame(rows, "caid string, utc_timestamp long, zone string")
    assert sorted(map(str, map(tuple, stays.device_stays(located, chunk).collect()))) == sorted(map(str, want))


def test_chains_equal_a_walk_through_the_windows(spark):
    draw = random.Random(8)
    rows = [(f"d{draw.randrange(60):02d}", draw.randrange(40) * 300 + draw.randrange(300), f"b{draw.randrange(12)}") for _ in range(260)]
    home = {d: min((t, b) for e, t, b in rows if e == d)[1] for d, _, _ in rows}
    source = min(set(home.values()), key=lambda h: (-list(home.values()).count(h), h))
    when = {d: -1 for d in home if home[d] == source}
    for window in range(40):
        cells = defaultdict(set)
        for d, t, b in rows:
            if t // 300 == window:
                cells[b].add(d)
        for members in cells.values():
            if any(when.get(d, window) < window for d in members):
                for d in members:
                    when.setdefault(d, window)
    want = {}
    for h in set(home.values()):
        times = [when[d] for d in home if home[d] == h and d in when]
        later = [300 * t for t in times if t >= 0]
        want[h] = (list(home.values()).count(h), len(times), min(later, default=None))
    pings = spark.createDataFrame([*rows, rows[0], ("x", 5, None)], "caid string, utc_timestamp long, cvegeo string")
    got = {r["home"]: (r["devices"], r["reached"], r["first_reached"]) for r in chains.exposure_chains(pings).collect()}
    assert got == want and sum(r for _, r, _ in want.values()) > 10
    assert chains.exposure_chains(pings.where("false")).count() == 0


def test_core_numbers_equal_plain_peeling(spark):
    draw, rows = random.Random(5), [("2020-03-30", "alone", "alone")]
    for day in ("2020-03-30", "2020-03-31"):
        rows += [(day, f"n{int(draw.random() ** 2 * 30):02d}", f"n{draw.randrange(30):02d}") for _ in range(120)]
    want = {}
    for day in {r[0] for r in rows}:
        near = defaultdict(set)
        for d, a, b in rows:
            if d == day:
                near[a].add(b)
                near[b].add(a)
        left, k = {n: near[n] - {n} for n in near}, 0
        while left:
            low = min(left, key=lambda n: len(left[n] & left.keys()))
            k = max(k, len(left[low] & left.keys()))
            want[day, low] = k
            del left[low]
    got = graph.core_numbers(spark.createDataFrame(rows, "date string, src string, dst string")).collect()
    assert {(r["date"], r["node"]): r["core"] for r in got} == want


def test_a_clock_in_microseconds_ends_no_job(spark, data_dir, out_dir):
    """The smallest tables with a few pings whose clocks are far off."""
    tables = os.path.join(data_dir, "sf0.001")
    far = [("far-off", t, "09", "004", "0900400010001", 2020, 3, 30) for t in (1_585_526_400_000_000, -(1 << 63), (1 << 63) - 1)]
    pings = spark.read.schema(PING_SCHEMA).parquet(f"{tables}/pings.parquet").unionByName(spark.createDataFrame(far, PING_SCHEMA))
    pings.write.parquet(f"{out_dir}/pings.parquet")
    for name in ("hourly_zone_presence", "od_flows_by_hour", "device_stays", "lake_rebuild", "ping_quality_report", "ping_quarantine",
                 "activation_split_report", "night_pings", "exposure_chains"):
        assert getattr(jobs, name)(spark, out_dir).count(), name
