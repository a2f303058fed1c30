"""Home inference: one zone per device and partition day.

Three methods are offered:

* **first ping** -- the zone of the device's earliest ping of the day;
* **night dwell** -- the zone where the device spent most time between
  consecutive night pings that stay in one zone;
* **hybrid** -- night dwell where it gives a home, else the first ping.

Ties in time or dwell go to the smaller zone.  All results carry ``date`` so
that any number of days runs in one plan.  Per-device minima are plain
aggregations with map-side partial aggregation, so a device with a huge
number of pings never lands in one task; consecutive-ping steps come from
``pingflow.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.functions.clock import day_start_epoch
from pingflow.operators.prepare import (
    NULL_DROPPING_KEYS,
    located_zones,
    restrict_to_zones,
    with_zone,
    within_hours,
)
from pingflow.operators.sequence import DEFAULT_CHUNK_SECONDS, next_groups
from pingflow.sources.pings import DateLike, restrict_days


def earliest_zone(
    df: DataFrame, zone: str = "zone", keys=("date", "caid"), with_time: bool = False
) -> DataFrame:
    """Per ``keys``, the zone of the row with the smallest ``utc_timestamp``.

    Ties go to the smaller zone, a null zone last.  Returns ``keys..., home``
    and, with ``with_time``, ``first_ts``, the smallest timestamp itself, and
    ``first_day_ts``, the smallest at or after 00:00 UTC of ``date``.
    Each task first reduces its rows to one per ``keys``, so only those are
    shuffled, once, however many pings a device has.
    """
    keys = list(keys)
    t = F.col("utc_timestamp")
    first = F.min(F.struct(t.alias("t"), F.col(zone).isNull().alias("z_null"), F.col(zone).alias("z")))
    in_day = [F.min(F.when(t >= day_start_epoch("date"), t)).alias("first_day_ts")] if with_time else []
    out = df.groupBy(*keys).agg(first.alias("_first"), *in_day)
    extra = [F.col("_first.t").alias("first_ts"), "first_day_ts"] if with_time else []
    return out.select(*keys, F.col("_first.z").alias("home"), *extra)


def first_ping_home(
    pings: DataFrame,
    key: str = "block",
    zones: DataFrame | None = None,
    drop_null: bool | None = None,
    with_time: bool = False,
) -> DataFrame:
    """Zone of each device's earliest ping of the day: ``date, caid, home``.

    ``key`` is one of ``full``, ``underscore``, ``municipality``, ``block``.
    With ``zones`` (an allow-list of blocks) only allow-listed pings take
    part; that filter comes first.  ``drop_null`` defaults to dropping null
    keys for the composite keys and keeping them (so ``home`` can be null)
    for the block and bare municipality keys.  ``with_time`` adds
    ``first_ts``, the timestamp of that first ping, and ``first_day_ts``, the
    first timestamp at or after 00:00 UTC of the day.
    """
    if zones is not None:
        pings = restrict_to_zones(pings, zones)
    if drop_null is None:
        drop_null = key in NULL_DROPPING_KEYS
    if drop_null:
        df = located_zones(pings, key)
    else:
        df = with_zone(pings, key).select("date", "caid", "utc_timestamp", "zone")
    return earliest_zone(df, with_time=with_time)


def home_summary(homes: DataFrame) -> DataFrame:
    """Per day: ``devices`` with a home row and distinct non-null ``zones``."""
    return homes.groupBy("date").agg(
        F.count_distinct("caid").alias("devices"),
        F.count_distinct("home").alias("zones"),
    )


def dwell_time(
    pings: DataFrame,
    end_hour: int = 8,
    start_hour: int = 0,
    tz: str = "UTC",
    key: str = "full",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Night dwell per device, day and zone: ``date, caid, zone, tiempo_total``.

    Night pings are located pings in ``[D start_hour:00, D end_hour:00)``.
    Every two consecutive night pings in the same zone add the later minus
    the earlier timestamp to that zone; a gap across zones counts for
    neither, gaps are uncapped, and a zero gap (equal timestamps, repeated
    rows) still gives the zone a row.
    """
    night = located_zones(within_hours(pings, start_hour, end_hour, tz), key)
    steps = next_groups(night, chunk_seconds=chunk_seconds)
    same = F.col("next_zone") == F.col("zone")
    paired = steps.where(same | (F.col("n") >= 2))
    gap = F.when(same, F.col("next_ts") - F.col("utc_timestamp")).otherwise(F.lit(0).cast("long"))
    return paired.groupBy("date", "caid", "zone").agg(F.sum(gap).alias("tiempo_total"))


def top_dwell_zone(dwell: DataFrame) -> DataFrame:
    """Per device-day, the zone with most dwell, ties to the smaller zone."""
    best = F.min(F.struct((-F.col("tiempo_total")).alias("d"), F.col("zone").alias("z")))
    return dwell.groupBy("date", "caid").agg(best.alias("_best")).select(
        "date", "caid", F.col("_best.z").alias("home")
    )


def dwell_home(
    pings: DataFrame,
    end_hour: int = 8,
    start_hour: int = 0,
    tz: str = "UTC",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Night-dwell home per device-day; devices without a same-zone pair get no row."""
    return top_dwell_zone(dwell_time(pings, end_hour, start_hour, tz, chunk_seconds=chunk_seconds))


def hybrid_home(
    pings: DataFrame,
    end_hour: int = 5,
    start_hour: int = 0,
    tz: str = "UTC",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    with_parts: bool = False,
) -> DataFrame:
    """Night-dwell home where one exists, else the first located ping.

    Exactly one row per device with a located ping on the day.  The dwell
    branch reads only night pings; the first-ping branch is an aggregation
    with map-side combine.  Both results are hash-partitioned on
    ``(date, caid)``, so their join adds no shuffle.  With ``with_parts`` the
    result also carries ``first_home`` and ``dwell_home``.
    """
    first = first_ping_home(pings, key="full").withColumnRenamed("home", "first_home")
    dwell = dwell_home(pings, end_hour, start_hour, tz, chunk_seconds).withColumnRenamed(
        "home", "dwell_home"
    )
    joined = first.join(dwell, on=["date", "caid"], how="left")
    home = F.coalesce(F.col("dwell_home"), F.col("first_home")).alias("home")
    if with_parts:
        return joined.select("date", "caid", home, "first_home", "dwell_home")
    return joined.select("date", "caid", home)


def home_panel(
    homes: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Stack daily homes of an inclusive range: ``date, year, month, day, caid, ageb``.

    Days without homes are simply absent.
    """
    return restrict_days(homes, start, end).select(
        "date",
        F.date_format("date", "yyyy").alias("year"),
        F.date_format("date", "MM").alias("month"),
        F.date_format("date", "dd").alias("day"),
        "caid",
        F.col("home").alias("ageb"),
    )


def large_homes(homes: DataFrame, min_devices: int = 50) -> DataFrame:
    """``date, home`` pairs whose non-null home has at least ``min_devices`` devices."""
    return (
        homes.where(F.col("home").isNotNull())
        .groupBy("date", "home")
        .agg(F.count(F.lit(1)).alias("devices"))
        .where(F.col("devices") >= min_devices)
        .select("date", "home")
    )


def filter_small_homes(homes: DataFrame, min_devices: int = 50) -> DataFrame:
    """Keep devices whose home holds at least ``min_devices`` devices that day.

    The list of large homes is small (one row per large home and day); the
    join lets adaptive execution broadcast it once its real size is known.
    """
    kept = homes.join(large_homes(homes, min_devices), on=["date", "home"], how="left_semi")
    return kept.select("date", "caid", "home", *(c for c in ("first_ts", "first_day_ts") if c in homes.columns))
