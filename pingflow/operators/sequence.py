"""Consecutive pings of a device-day, computed without hot partitions.

Dwell times and transitions both need each ping's successor in
``(utc_timestamp, zone)`` order within a device and day.  A plain window over
``(date, caid)`` would put every ping of a very active device -- such as a
collapsed, opted-out advertising id that holds a large share of all rows --
into one task.  Devices are therefore counted first, many to a cell of a small
table, and the device-days in cells with very many rows are cut by time:

1. Pings are collapsed to distinct ``(date, caid, t, zone)`` groups with a
   multiplicity ``n``; repeated rows and equal-time pings in one zone become
   one group.  The groups are hash-partitioned on ``(date, caid, chunk)``;
   ``chunk`` is ``floor(t / chunk_seconds)`` for busy device-days and null for
   all others.  A window inside each chunk gives every group its successor.
2. On busy device-days, the last group of a chunk takes as successor the first
   group of the next non-empty chunk.  Only one summary row per chunk takes part
   in that second window, so a device active all day adds at most
   ``86400 / chunk_seconds`` rows per day to it.

Chunks are contiguous time ranges, so the concatenation of the chunks in
order is the order of the whole device-day: the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 60
CELLS = 1 << 16
BUSY_ROWS = 200_000


def next_groups(
    df: DataFrame,
    keys: Sequence[str] = ("date", "caid"),
    ts: str = "utc_timestamp",
    zone: str = "zone",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Distinct ``(keys, ts, zone)`` groups, each with its successor group.

    Returns ``keys..., ts, zone, n, next_ts, next_zone``: ``n`` is the number
    of input rows of the group and ``next_*`` the next group in ``(ts, zone)``
    order within ``keys``, null for the last group.  ``zone`` must be non-null.
    Within a group, the ``n`` rows are consecutive to each other.  ``keys`` whose
    cell holds more than ``busy_rows`` rows are cut into chunks.
    """
    keys = list(keys)
    cell = F.pmod(F.xxhash64(*keys), F.lit(CELLS)).alias("_cell")
    busy = df.groupBy(cell).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > busy_rows)
    chunk = F.when(F.col("_rows").isNotNull(), F.floor(F.col(ts) / F.lit(chunk_seconds))).alias("_chunk")
    grouped = (
        df.select(*keys, ts, zone, cell)
        .join(F.broadcast(busy), "_cell", "left")
        .select(*keys, ts, zone, chunk)
        .repartition(*keys, "_chunk")
        .groupBy(*keys, "_chunk", ts, zone)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(ts, zone)
    stepped = grouped.select(
        *keys,
        "_chunk",
        ts,
        zone,
        "n",
        F.lead(ts).over(in_chunk).alias("next_ts"),
        F.lead(zone).over(in_chunk).alias("next_zone"),
    )
    inner = stepped.where(F.col("next_ts").isNotNull() | F.col("_chunk").isNull()).drop("_chunk")

    # The filter looks at a result of the aggregation, so both branches share one shuffle.
    summary = grouped.groupBy(*keys, "_chunk").agg(
        F.min(F.struct(F.col(ts).alias("t"), F.col(zone).alias("z"))).alias("_first"),
        F.max(F.struct(F.col(ts).alias("t"), F.col(zone).alias("z"), F.col("n"))).alias("_last"),
        F.count("_chunk").alias("_cut"),
    ).where(F.col("_cut") > 0)
    across = Window.partitionBy(*keys).orderBy("_chunk")
    tails = summary.select(
        *keys,
        F.col("_last.t").alias(ts),
        F.col("_last.z").alias(zone),
        F.col("_last.n").alias("n"),
        F.lead("_first").over(across).alias("_next"),
    ).select(
        *keys,
        ts,
        zone,
        "n",
        F.col("_next.t").alias("next_ts"),
        F.col("_next.z").alias("next_zone"),
    )
    return inner.unionByName(tails)
