"""Preparation of pings: zone keys, location and allow-list filters, clock windows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.functions.clock import clock_epoch
from pingflow.functions.zones import five_char_key, full_key, underscore_key, zone_key
from pingflow.sources.pings import DateLike, restrict_days

# Keys whose nulls are dropped before any per-device ordering by default.
NULL_DROPPING_KEYS = ("full", "underscore")


def with_zone(pings: DataFrame, key: str, name: str = "zone") -> DataFrame:
    """Add column ``name`` holding the chosen zone key of each ping."""
    return pings.withColumn(name, zone_key(key))


def with_all_keys(pings: DataFrame) -> DataFrame:
    """Every ping with its four zone keys: ``full, underscore, municipality, block``."""
    return pings.select(
        "date",
        "caid",
        "utc_timestamp",
        full_key().alias("full"),
        underscore_key().alias("underscore"),
        F.col("cve_mun").alias("municipality"),
        F.col("cvegeo").alias("block"),
    )


def located(pings: DataFrame) -> DataFrame:
    """Pings whose state and municipality are both known."""
    return pings.where(F.col("cve_ent").isNotNull() & F.col("cve_mun").isNotNull())


# Raw columns that must be non-null for each key to be non-null; filtering on
# them (rather than on the derived key) lets the filter reach the Parquet scan.
KEY_PARTS = {
    "full": ("cve_ent", "cve_mun"),
    "underscore": ("cve_ent", "cve_mun"),
    "municipality": ("cve_mun",),
    "block": ("cvegeo",),
}


def located_zones(pings: DataFrame, key: str = "full") -> DataFrame:
    """``date, caid, utc_timestamp, zone`` for pings with a non-null key."""
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in KEY_PARTS[key]])
    return with_zone(pings.where(known), key).select("date", "caid", "utc_timestamp", "zone")


def restrict_to_zones(pings: DataFrame, zones: DataFrame, column: str = "cvegeo") -> DataFrame:
    """Keep pings whose block equals, as an exact string, an allow-listed block.

    ``zones`` holds the list in column ``cvegeo``; repeats in it change nothing
    and null blocks never match.  The list is broadcast after a size check.
    """
    allowed = zones.select(F.col("cvegeo").alias(column)).where(F.col(column).isNotNull()).distinct()
    return pings.join(allowed, on=column, how="left_semi")


def within_hours(
    pings: DataFrame, start_hour: int = 0, end_hour: int = 5, tz: str = "UTC"
) -> DataFrame:
    """Pings in ``[D start_hour:00, D end_hour:00)`` of their own partition day ``D``.

    Bounds are epoch seconds computed in ``tz``, never in the session zone.
    """
    t = F.col("utc_timestamp")
    return pings.where((t >= clock_epoch("date", start_hour, tz)) & (t < clock_epoch("date", end_hour, tz)))


def normalize_zone_key(col: str = "cve_mun_full"):
    """Five-character municipality key: padded with leading zeros or cut to five."""
    return five_char_key(col)


def zone_key_normalization(pings: DataFrame) -> DataFrame:
    """Each distinct raw ``cve_ent || cve_mun`` with its five-character form."""
    raw = F.concat(F.col("cve_ent"), F.col("cve_mun"))
    return (
        located(pings)
        .select(raw.alias("raw_key"))
        .distinct()
        .select("raw_key", five_char_key("raw_key").alias("key5"))
    )


def zone_catalog(
    pings: DataFrame,
    dates: Iterable[DateLike] | None = None,
) -> DataFrame:
    """Distinct non-null block keys, optionally only on the given days.

    The result serves as a new allow-list for ``restrict_to_zones``.
    """
    return (
        restrict_days(pings, dates=dates)
        .select("cvegeo")
        .where(F.col("cvegeo").isNotNull())
        .distinct()
    )
