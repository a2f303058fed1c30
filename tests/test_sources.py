"""Round trips of the readers and writers, and restartable backfills."""

from __future__ import annotations

import os
from pathlib import Path

import fixtures
import pytest
from pyspark.sql import functions as F
from pingflow.sources import files
from pingflow.sources.pings import available_dates, read_lookup, read_pings


def _snapshot(folder: str) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in Path(folder).rglob("*")
        if p.is_file() and not p.name.startswith((".", "_"))
    }


def test_read_pings_range_and_list(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "pings.parquet")
    all_days = read_pings(spark, path)
    one = read_pings(spark, path, start="2020-03-30", end="2020-03-30")
    assert {r["date"].isoformat() for r in one.select("date").distinct().collect()} == {"2020-03-30"}
    some = read_pings(spark, path, dates=["2020-03-23", "2020-04-05"])
    assert some.count() == all_days.where(F.col("date").isin(["2020-03-23", "2020-04-05"])).count()
    assert read_pings(spark, path, start="2021-01-01").count() == 0
    assert one.columns == ["date", "caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo"]


def test_read_pings_prunes_partition_folders(spark, out_dir):
    raw = spark.createDataFrame(fixtures.raw_rows(), "caid string, utc_timestamp long, cve_ent string, "
                                "cve_mun string, cvegeo string, year int, month int, day int")
    raw.write.partitionBy("year", "month", "day").parquet(f"{out_dir}/lake")
    df = read_pings(spark, f"{out_dir}/lake", start="2020-03-15", end="2020-03-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan
    assert df.count() == len(fixtures.raw_rows())


def test_schema_is_enforced(spark, out_dir):
    bad = spark.createDataFrame([("x", "not a number", 2020, 3, 15)], "caid string, utc_timestamp string, "
                                "year int, month int, day int")
    bad.write.parquet(f"{out_dir}/bad")
    with pytest.raises(Exception):
        read_pings(spark, f"{out_dir}/bad").collect()


def test_available_dates(spark):
    pings = fixtures.trajectory_pings(spark)
    assert [r["date"].isoformat() for r in available_dates(pings, "2020-03-01", "2020-04-30").collect()] == [
        "2020-03-15"
    ]
    assert available_dates(pings, "2020-04-01", "2020-04-30").count() == 0


def test_lookup_csv_keeps_strings(spark, out_dir):
    # Made-up lookup rows: a leading zero, a trailing blank, a repeat and an empty label.
    rows = [("0900200010011", "1"), ("0900200010011", "1"), ("1500100010012 ", ""), ("0100100010010", "07")]
    path = f"{out_dir}/clusters.csv"
    Path(path).write_text("CVEGEO,cluster\n" + "".join(f"{a},{b}\n" for a, b in rows))
    got = read_lookup(spark, path)
    assert got.columns == ["cvegeo", "cluster"]
    assert dict(got.dtypes) == {"cvegeo": "string", "cluster": "string"}
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("0900200010011", "1"), ("0900200010011", "1"), ("1500100010012 ", None), ("0100100010010", "07")]
    )


def test_parquet_overwrites_only_written_days(spark, out_dir):
    df = spark.createDataFrame([("2020-03-30", "a"), ("2020-03-31", "b")], "date string, v string").withColumn(
        "date", F.col("date").cast("date")
    )
    files.write_parquet(df, out_dir)
    files.write_parquet(df.where("v = 'b'").withColumn("v", F.lit("c")), out_dir)
    assert sorted((r["date"].isoformat(), r["v"]) for r in spark.read.parquet(out_dir).collect()) == [
        ("2020-03-30", "a"),
        ("2020-03-31", "c"),
    ]
