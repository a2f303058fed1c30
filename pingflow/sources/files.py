"""Daily result files: headed CSV and Parquet per day, and restartable runs.

Daily jobs write one folder per partition day (``date=YYYY-MM-DD``) with
dynamic partition overwrite, so a run replaces exactly the days it computed
and leaves every other day untouched.  ``backfill`` builds on that: it
computes only the days of a range that have pings but no output yet.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingflow.sources.pings import DateLike, available_dates

_DAY_DIR = re.compile(r"^date=(\d{4}-\d{2}-\d{2})$")
_DAY_IN_NAME = r"(\d{4})_(\d{2})_(\d{2})"

# Keys are written as they are, blanks at either end included.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def write_daily_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    date_col: str = "date",
    files_per_day: int = 1,
) -> None:
    """Write headed CSV, one folder per day, rows sorted within each file.

    With ``files_per_day=1`` each day is one file; larger tables (per-device
    homes) can spread a day over several files with a higher value.
    """
    if files_per_day > 1:
        spread = F.pmod(F.xxhash64(*[c for c in df.columns if c != date_col]), F.lit(files_per_day))
        out = df.repartition(date_col, spread)
    else:
        out = df.repartition(date_col)
    out = out.sortWithinPartitions(F.col(date_col), *_order(order_by))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(date_col)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ("date",)) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing only those partitions.

    The ``rebalance`` hint lets adaptive execution size the write tasks: a
    large day is split over several tasks and files, small days are merged,
    so no single task writes a whole day of a large table.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table (home panel, visit table)."""
    return spark.read.parquet(path)


def read_daily_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    date_col: str = "date",
) -> DataFrame:
    """Read per-day headed CSVs whose file names carry ``YYYY_MM_DD``.

    Values are read with ``schema`` (keys as strings); ``date_col`` is taken
    from each row's file name.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    name = F.col("_metadata.file_name")
    day = F.make_date(
        F.regexp_extract(name, _DAY_IN_NAME, 1).cast("int"),
        F.regexp_extract(name, _DAY_IN_NAME, 2).cast("int"),
        F.regexp_extract(name, _DAY_IN_NAME, 3).cast("int"),
    )
    return df.select(day.alias(date_col), *schema.fieldNames())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


def written_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Days that already have an output folder ``date=YYYY-MM-DD`` under ``path``."""
    fs, root, _ = _fs(spark, path)
    if not fs.exists(root):
        return []
    days = []
    for status in fs.listStatus(root):
        m = _DAY_DIR.match(status.getPath().getName())
        if status.isDirectory() and m:
            days.append(dt.date.fromisoformat(m.group(1)))
    return sorted(days)


def write_named_daily_csv(
    df: DataFrame,
    folder: str,
    prefix: str,
    order_by: Sequence[Column | str] = (),
    date_col: str = "date",
    files_per_day: int = 1,
) -> list[str]:
    """Write headed CSVs named ``<prefix>_YYYY_MM_DD.csv`` in ``folder``; return their paths.

    The day itself is not a column of the files; it lives in the name, as the
    daily hand-off files expect.  A day that takes several files numbers them
    (``<prefix>_YYYY_MM_DD_1.csv``, ...).  A file that exists already is an
    error; the staging folder goes only when every file has its name.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    write_daily_csv(df, staging, order_by=order_by, date_col=date_col, files_per_day=files_per_day)
    fs, stage_root, jvm = _fs(spark, staging)
    written = []
    for day in written_days(spark, staging):
        day_dir = jvm.org.apache.hadoop.fs.Path(stage_root, f"date={day.isoformat()}")
        parts = sorted(s.getPath().toString() for s in fs.listStatus(day_dir) if s.getPath().getName().endswith(".csv"))
        for number, part in enumerate(parts, 1):
            suffix = f"_{number}" if len(parts) > 1 else ""
            target = f"{folder.rstrip('/')}/{prefix}_{day.strftime('%Y_%m_%d')}{suffix}.csv"
            to = jvm.org.apache.hadoop.fs.Path(target)
            if fs.exists(to) or not fs.rename(jvm.org.apache.hadoop.fs.Path(part), to):
                raise FileExistsError(f"{part} can't be moved to {target}")
            written.append(target)
    if written:
        fs.delete(stage_root, True)
    return written


def backfill(
    pings: DataFrame,
    out: str,
    compute: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, str], None],
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> list[dt.date]:
    """Compute a daily operator only for days of the range with no output yet.

    ``compute`` maps pings to the daily result; ``write`` stores it under
    ``out`` one folder per day.  Days that already have output are not read,
    recomputed or rewritten.  A day whose result is empty writes nothing and
    is therefore tried again by the next run.  Returns the days computed.
    """
    spark = pings.sparkSession
    done = set(written_days(spark, out))
    have = [r["date"] for r in available_dates(pings, start, end).collect()]
    todo = sorted(d for d in have if d not in done)
    if todo:
        write(compute(pings.where(F.col("date").isin(todo))), out)
    return todo

