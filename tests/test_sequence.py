"""The chunked successor computation equals a single window over each device-day."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pingflow.operators.sequence import next_groups


def brute_force(df):
    w = Window.partitionBy("date", "caid").orderBy("utc_timestamp", "zone")
    grouped = df.groupBy("date", "caid", "utc_timestamp", "zone").agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(
        "*", F.lead("utc_timestamp").over(w).alias("next_ts"), F.lead("zone").over(w).alias("next_zone")
    )


def random_pings(spark, seed):
    rng = random.Random(seed)
    rows = []
    # Made-up devices: one very active device, several sparse ones, repeated
    # rows, equal timestamps in different zones and far-off broken clocks.
    for _ in range(3000):
        caid = "hot" if rng.random() < 0.4 else f"dev{rng.randint(0, 30)}"
        t = rng.choice([0, 2_000_000_000]) if rng.random() < 0.01 else 1_585_000_000 + rng.randint(0, 86_400)
        zone = rng.choice(["a", "b", "c"])
        rows.append((caid, t, zone))
        if rng.random() < 0.05:
            rows.append((caid, t, zone))
        if rng.random() < 0.05:
            rows.append((caid, t, rng.choice(["a", "b", "c"])))
    return spark.createDataFrame(rows, "caid string, utc_timestamp long, zone string").withColumn(
        "date", F.lit("2020-03-23").cast("date")
    )


@pytest.mark.parametrize("busy_rows", [0, 1000, 200_000])
@pytest.mark.parametrize("seed,chunk", [(1, 60), (2, 1), (3, 3600), (4, 86_400 * 365)])
def test_next_groups_equals_single_window(spark, seed, chunk, busy_rows):
    df = random_pings(spark, seed)
    got = next_groups(df, chunk_seconds=chunk, busy_rows=busy_rows)
    want = brute_force(df).select(*got.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
