"""The ping lake and the zone lookups.

The lake holds one row per observation with ``year``, ``month`` and ``day``
naming the partition (observation) day, either as partition folders
(``year=2020/month=3/day=23``) or as columns of the files.  ``read_pings``
enforces one schema and turns the three values into a ``date`` column, so a
filter on ``date`` prunes partition folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingflow.functions.clock import partition_day

PING_SCHEMA = T.StructType(
    [
        T.StructField("caid", T.StringType()),
        T.StructField("utc_timestamp", T.LongType()),
        T.StructField("cve_ent", T.StringType()),
        T.StructField("cve_mun", T.StringType()),
        T.StructField("cvegeo", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

PING_COLUMNS = ["date", "caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo"]

DateLike = dt.date | str


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def _as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def restrict_days(
    df: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    dates: Iterable[DateLike] | None = None,
) -> DataFrame:
    """Keep rows whose ``date`` lies in the inclusive range and/or the list."""
    if start is not None:
        df = df.where(F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(_as_date(end)))
    if dates is not None:
        df = df.where(F.col("date").isin([_as_date(d) for d in dates]))
    return df


def read_pings(
    spark: SparkSession,
    path: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    dates: Iterable[DateLike] | None = None,
) -> DataFrame:
    """Scan the ping lake for a day, an inclusive range or a list of days.

    Returns ``date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo``.  The
    schema is fixed, so a file whose columns cannot be read as these types
    fails the scan instead of being coerced; extra columns are ignored.
    """
    raw = spark.read.schema(PING_SCHEMA).parquet(path)
    return restrict_days(canonical_pings(raw), start, end, dates)


def canonical_pings(raw: DataFrame) -> DataFrame:
    """Lake rows (with ``year, month, day``) as ``date, caid, utc_timestamp, cve_ent, cve_mun, cvegeo``."""
    return raw.select(partition_day().alias("date"), *PING_COLUMNS[1:])


def available_dates(
    pings: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """The distinct partition days of the range that hold at least one row."""
    return restrict_days(pings, start, end).select("date").distinct()


def read_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a zone lookup with every value as a string.

    CSV lookups are read with a header and without type inference, so keys
    keep their leading zeros and labels stay strings; an empty cell is null.
    Column names are lower-cased, so ``CVEGEO`` and ``cvegeo`` are one column.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select([F.col(c).cast("string").alias(c.lower()) for c in df.columns])
