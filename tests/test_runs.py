"""Runs that write files: what they write is read back and compared with the jobs."""

from __future__ import annotations

import glob
import os

import compare
import pytest
from pyspark.sql import functions as F

from pingflow.operators import  counts, graph
from pingflow.plans import jobs
from pingflow.sources import files
from pingflow.sources.pings import read_pings


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def pings(spark, tables):
    return read_pings(spark, f"{tables}/pings.parquet")


def same(a, b):
    assert compare.spark_rows(a) == compare.spark_rows(b)


def csv(spark, path, like):
    return spark.read.schema(like.schema).options(**files.CSV_OPTIONS).csv(path).select(*like.columns)


def test_named_files_keep_all_rows_and_blanks(spark, out_dir):
    rows = [(f" z{i} ", i) for i in range(25)]
    table = spark.createDataFrame(rows, "zone string, n int").withColumn("date", F.lit("2020-03-30").cast("date"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        written = files.write_named_daily_csv(table, out_dir, "t")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(written) == 3
    got = files.read_daily_csv(spark, f"{out_dir}/*.csv", table.drop("date").schema)
    assert sorted((r["zone"], r["n"]) for r in got.collect()) == sorted(rows)
    files.write_named_daily_csv(table.limit(1), out_dir, "one")
    with pytest.raises(FileExistsError):
        files.write_named_daily_csv(table.limit(1), out_dir, "one")


def test_graph_steps_finish_or_fail(spark):
    path = spark.range(40).selectExpr("1 AS date", "lpad(id, 3, '0') AS src", "lpad(id + 1, 3, '0') AS dst", "1 AS weight")
    assert graph.connected_components(path).select("component").distinct().count() == 1
    with pytest.raises(RuntimeError):
        graph.connected_components(path, max_iter=2)
    with pytest.raises(RuntimeError):
        graph.pagerank(path, max_iter=1, block=1)
    with pytest.raises(Exception, match="still change"):
        graph.pagerank_by_graph(path, max_iter=1).collect()


def test_a_bad_day_fails_the_run(spark):
    days = spark.sql("SELECT * FROM VALUES (DATE'2020-03-30', true), (DATE'2020-03-31', false) AS t(date, ok)")
    with pytest.raises(ValueError, match="2020-03-31"):
        counts.require_all(days, "ok", "check")
    assert counts.require_all(days.where("ok"), "ok", "check").count() == 1
