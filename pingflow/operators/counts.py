"""Resident counts per zone, method comparisons and count invariants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.functions.clock import clock_epoch, hour_of_day
from pingflow.functions.devices import with_short_ids
from pingflow.functions.zones import five_char_key, full_key
from pingflow.operators.homes import dwell_home, first_ping_home, hybrid_home
from pingflow.operators.prepare import located
from pingflow.session import cut_lineage

# The three home methods compared side by side, in output column order.
COMPARED_METHODS = ("home_00_08", "home_00_05", "home_primero")


def home_counts(homes: DataFrame, name: str = "cve_mun_full") -> DataFrame:
    """Devices per day and home: ``date, <name>, num_dispositivos``.

    A null home is a group of its own.
    """
    return (
        homes.groupBy("date", "home")
        .agg(F.count(F.lit(1)).alias("num_dispositivos"))
        .select("date", F.col("home").alias(name), "num_dispositivos")
    )


def first_located_times(pings: DataFrame) -> DataFrame:
    """``date, caid, t``: each device's smallest located timestamp of the day."""
    return located(pings).groupBy("date", "caid").agg(F.min("utc_timestamp").alias("t"))


def split_by_cutoff(first_times: DataFrame, cutoff_hour: int = 8, tz: str = "UTC") -> DataFrame:
    """Count devices whose first time ``t`` is before / at-or-after the cutoff per day."""
    before = F.col("t") < clock_epoch("date", cutoff_hour, tz)
    return first_times.groupBy("date").agg(
        F.count_if(before).alias(f"antes_{cutoff_hour:02d}"),
        F.count_if(~before).alias(f"despues_{cutoff_hour:02d}"),
    ).withColumnRenamed("date", "fecha")


def activation_split(pings: DataFrame, cutoff_hour: int = 8, tz: str = "UTC") -> DataFrame:
    """Devices whose first located ping is before / at-or-after the cutoff.

    Returns ``fecha, antes_HH, despues_HH``.  There is no lower bound, so late
    rows and broken clocks count; exactly ``HH:00:00`` is "after".
    """
    return split_by_cutoff(first_located_times(pings), cutoff_hour, tz)


def compare_methods(
    counts: dict[str, DataFrame],
    key: str = "cve_mun_full",
) -> DataFrame:
    """Full outer merge of per-method counts on the five-character key.

    ``counts`` maps a method name to its ``date, <key>, num_dispositivos``
    table.  One row per day and key found in any method, one
    ``num_dispositivos_<method>`` column per method, 0 where a method has no
    row.  Only days on which the first method has rows appear.
    """
    names = list(counts)
    counts = {names[0]: cut_lineage(counts[names[0]]), **{n: counts[n] for n in names[1:]}}  # also lists the days
    tagged = [
        df.select(
            "date",
            five_char_key(key).alias(key),
            F.lit(name).alias("_method"),
            F.col("num_dispositivos").cast("long").alias("_n"),
        )
        for name, df in counts.items()
    ]
    merged = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("date", key)
        .pivot("_method", names)
        .agg(F.sum("_n"))
        .fillna(0, subset=names)
    )
    days = counts[names[0]].select("date").distinct()
    merged = merged.join(F.broadcast(days), on="date", how="left_semi")
    return merged.select(
        "date", key, *[F.col(n).alias(f"num_dispositivos_{n}") for n in names]
    )


def method_comparison(pings: DataFrame) -> DataFrame:
    """Counts by 08:00 dwell, 05:00 dwell and first located ping, side by side."""
    return compare_methods(
        {
            "home_00_08": home_counts(dwell_home(pings, end_hour=8)),
            "home_00_05": home_counts(dwell_home(pings, end_hour=5)),
            "home_primero": home_counts(first_ping_home(pings, key="full")),
        }
    )


def zone_presence(pings: DataFrame) -> DataFrame:
    """Per day and padded municipality: distinct ``devices`` and ``pings`` present."""
    return (
        located(pings)
        .groupBy("date", full_key().alias("cve_mun_full"))
        .agg(F.count_distinct("caid").alias("devices"), F.count(F.lit(1)).alias("pings"))
    )


def hourly_presence(pings: DataFrame) -> DataFrame:
    """Per day, hour (0 to 23 UTC) and padded municipality: distinct ``devices``.

    Pings stamped outside their partition day are left out.
    """
    return (
        located(pings)
        .groupBy("date", hour_of_day("utc_timestamp").alias("hour"), full_key().alias("cve_mun_full"))
        .agg(F.count_distinct("caid").alias("devices"))
        .where(F.col("hour").isNotNull())
    )


def stay_home(pings: DataFrame, end_hour: int = 5) -> DataFrame:
    """Per day and hybrid home: residents, those seen nowhere else, and the share a week earlier.

    One minimum and maximum per device tell whether all its pings are in its home.
    """
    seen = located(pings).groupBy("date", "caid").agg(F.min(full_key()).alias("low"), F.max(full_key()).alias("high"))
    stayed = (F.col("low") == F.col("home")) & (F.col("high") == F.col("home"))
    days = cut_lineage(
        hybrid_home(pings, end_hour=end_hour)
        .join(seen, ["date", "caid"])
        .groupBy("date", F.col("home").alias("cve_mun_full"))
        .agg(F.count(F.lit(1)).alias("residents"), F.count_if(stayed).alias("stayed"))
        .withColumn("stay_share", F.col("stayed") / F.col("residents"))
    )
    before = days.select(F.date_add("date", 7).alias("date"), "cve_mun_full", F.col("stay_share").alias("share_week_before"))
    return days.join(before, ["date", "cve_mun_full"], "left").select(*days.columns, "share_week_before")


def method_agreement(pings: DataFrame, end_hour: int = 5) -> DataFrame:
    """Per day: devices, devices with a dwell home, agreement of hybrid and first-ping homes."""
    homes = hybrid_home(pings, end_hour=end_hour, with_parts=True)
    return homes.groupBy("date").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count("dwell_home").alias("dwell_homes"),
        F.count_if(F.col("home") == F.col("first_home")).alias("agree"),
    ).withColumn("share", F.col("agree") / F.col("devices"))


def home_moves(homes: DataFrame) -> DataFrame:
    """Devices whose home on day ``D`` differs from their home on ``D - 1``.

    Returns ``date, from_home, to_home, devices``; a device absent on
    ``D - 1`` never moves.
    """
    previous = homes.select(
        F.date_add("date", 1).alias("date"), "caid", F.col("home").alias("from_home")
    )
    current = homes.select("date", "caid", F.col("home").alias("to_home"))
    return (
        current.join(previous, on=["date", "caid"], how="inner")
        .where(F.col("from_home") != F.col("to_home"))
        .groupBy("date", "from_home", "to_home")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def modal_home(homes: DataFrame) -> DataFrame:
    """Per month and device, the home held on most days (ties to the smaller zone)."""
    per_home = homes.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "caid", "home").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("home").alias("h")))
    return per_home.groupBy("month", "caid").agg(
        F.sum("n").alias("days"), best.alias("_best")
    ).select(
        "month",
        "caid",
        F.col("_best.h").alias("home"),
        "days",
        (-F.col("_best.neg")).alias("home_days"),
    )


def _day_total(counts: DataFrame, name: str) -> DataFrame:
    return counts.groupBy("date").agg(F.sum("num_dispositivos").alias(name))


def count_invariants(pings: DataFrame) -> DataFrame:
    """Per day, totals of the home methods and whether they agree as they must.

    ``ok`` holds when first-ping, hybrid and activation totals are equal and
    the dwell totals are nested: ``dwell_05 <= dwell_08 <= antes_08``.
    """
    pings = with_short_ids(pings)
    split = activation_split(pings).withColumnRenamed("fecha", "date")
    totals = [
        _day_total(home_counts(first_ping_home(pings, key="full")), "first_ping"),
        _day_total(home_counts(hybrid_home(pings, end_hour=5)), "hybrid"),
        split,
        _day_total(home_counts(dwell_home(pings, end_hour=5)), "dwell_05"),
        _day_total(home_counts(dwell_home(pings, end_hour=8)), "dwell_08"),
    ]
    joined = reduce(lambda a, b: a.join(b, on="date", how="left"), totals)
    c = {n: F.coalesce(F.col(n), F.lit(0)).cast("long") for n in ("dwell_05", "dwell_08")}
    ok = (
        (F.col("first_ping") == F.col("hybrid"))
        & (F.col("hybrid") == F.col("antes_08") + F.col("despues_08"))
        & (c["dwell_05"] <= c["dwell_08"])
        & (c["dwell_08"] <= F.col("antes_08"))
    )
    return joined.select(
        "date",
        F.col("first_ping").cast("long").alias("first_ping"),
        F.col("hybrid").cast("long").alias("hybrid"),
        "antes_08",
        "despues_08",
        c["dwell_05"].alias("dwell_05"),
        c["dwell_08"].alias("dwell_08"),
        ok.alias("ok"),
    )


def require_all(df: DataFrame, flag: str, what: str) -> DataFrame:
    """Fail the run when any row has ``flag`` false; return the checked rows otherwise."""
    df = cut_lineage(df)
    bad = df.where(~F.col(flag)).select("date").limit(5).collect()
    if bad:
        days = ", ".join(str(r["date"]) for r in bad)
        raise ValueError(f"{what} failed on: {days}")
    return df
