"""Small hand-made ping tables with known answers.

All device ids and blocks here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingflow.sources.pings import PING_SCHEMA, canonical_pings

DAY = 1584230400  # 2020-03-15 00:00 UTC

ZONES = {
    "A": ("02", "004", "0200400010001"),
    "B": ("09", "005", "0900500010001"),
    "C": ("19", "004", "1900400010001"),
    "-": (None, None, None),
}

TRAJECTORIES = {
    "d1": [("00:10", "A"), ("01:00", "B"), ("03:00", "B"), ("09:00", "A")],
    "d2": [("04:00", "A"), ("04:10", "A"), ("05:00", "B"), ("07:30", "B")],
    "d3": [("02:00", "C"), ("03:00", "A")],
    "d4": [("08:00", "B")],
    "d5": [("00:05", "-"), ("01:00", "A"), ("02:00", "-"), ("03:00", "A")],
    "d6": [("01:00", "B"), ("02:00", "B"), ("03:00", "A"), ("04:00", "A")],
}


def clock(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return DAY + int(h) * 3600 + int(m) * 60


def raw_rows(trajectories=TRAJECTORIES, year=2020, month=3, day=15):
    rows = []
    for caid, pings in trajectories.items():
        for hhmm, z in pings:
            ent, mun, geo = ZONES[z]
            rows.append((caid, clock(hhmm), ent, mun, geo, year, month, day))
    return rows


def trajectory_pings(spark: SparkSession, rows=None) -> DataFrame:
    raw = spark.createDataFrame(rows if rows is not None else raw_rows(), PING_SCHEMA)
    return canonical_pings(raw)


def contact_pings(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Pings and homes of the co-presence example: a1, a2 live in U, b1 in V."""
    t0 = DAY
    x, y = "X000000000001", "Y000000000001"
    events = [
        ("a1", 0, x), ("a1", 10, x), ("a2", 20, x), ("b1", 299, x),
        ("b1", 300, y),
        ("a1", 600, x), ("b1", 650, x),
        ("a2", 900, y), ("a2", 950, y),
        ("a1", 86100, y), ("b1", 86150, y),
    ]
    rows = [(c, t0 + s, "09", "002", geo, 2020, 3, 15) for c, s, geo in events]
    pings = canonical_pings(spark.createDataFrame(rows, PING_SCHEMA))
    homes = spark.createDataFrame(
        [("a1", "U"), ("a2", "U"), ("b1", "V")], "caid string, home string"
    ).selectExpr("DATE'2020-03-15' AS date", "caid", "home")
    return pings, homes
