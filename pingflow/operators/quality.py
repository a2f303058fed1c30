"""Data quality of the ping lake: a per-day defect report and a quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.functions.clock import SECONDS_PER_DAY, day_start_epoch
from pingflow.functions.zones import full_key
from pingflow.session import cut_lineage
from pingflow.sources.pings import PING_COLUMNS

# Timestamps below this (before September 2001) come from broken clocks.
MIN_PLAUSIBLE_EPOCH = 1_000_000_000
# Rows of a day that are compared and written together.
SLICE_ROWS = 1_000_000


def broken_clock():
    """Whether a ping is stamped long ago or after its partition day."""
    t = F.col("utc_timestamp")
    return (t < MIN_PLAUSIBLE_EPOCH) | (t >= day_start_epoch("date") + F.lit(SECONDS_PER_DAY))


def quality_report(pings: DataFrame) -> DataFrame:
    """Per partition day, counts of the lake's known defects.

    Rows are first collapsed to distinct rows with their multiplicity, which
    gives ``repeated_rows`` and lets every other count weigh each distinct row
    by how often it occurs.
    """
    distinct_rows = pings.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    t = F.col("utc_timestamp")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    unlocated = F.col("cve_ent").isNull() | F.col("cve_mun").isNull()
    unpadded = F.col("cve_mun").isNotNull() & (F.length("cve_mun") != 3)
    all_keys = F.col("cve_ent").isNotNull() & F.col("cve_mun").isNotNull() & F.col("cvegeo").isNotNull()
    mismatch = all_keys & (F.substring("cvegeo", 1, 5) != full_key())
    late = (t < day_start_epoch("date")) & (t >= MIN_PLAUSIBLE_EPOCH)
    return distinct_rows.groupBy("date").agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_distinct("caid").alias("devices"),
        weighted(unlocated).alias("unlocated"),
        weighted(F.col("cvegeo").isNull()).alias("no_block"),
        weighted(unpadded).alias("unpadded_mun"),
        weighted(mismatch).alias("block_mismatch"),
        weighted(late).alias("late"),
        weighted(broken_clock()).alias("broken_clock"),
    )


def one_row_per_ping(pings: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Pings with a sound clock, each once, on the UTC day of its timestamp, with its number of rows (``n``).

    Municipality codes are padded to three digits before rows are compared; rows
    filed under different days are one ping if all else is equal.  Rows are moved once,
    by their day and, for days of more than ``slice_rows`` rows, a part of it, so that
    few tasks hold rows of a day and the result can be written by day as it is.
    """
    mun = F.when(F.length("cve_mun") < 3, F.lpad("cve_mun", 3, "0")).otherwise(F.col("cve_mun"))
    day = F.date_from_unix_date(F.floor(F.col("utc_timestamp") / SECONDS_PER_DAY).cast("int"))
    sound = pings.where(~broken_clock()).select(day.alias("date"), "caid", "utc_timestamp", "cve_ent", mun.alias("cve_mun"), "cvegeo")
    # A row per day of the calendar.
    sizes = cut_lineage(sound.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("slices")))
    tasks = 2 * (sizes.agg(F.sum("slices")).first()[0] or 1)
    part = F.pmod(F.xxhash64("caid", "utc_timestamp"), F.col("slices")).alias("slice")
    once = (
        sound.join(F.broadcast(sizes), "date")
        .select("date", part, *PING_COLUMNS[1:])
        .repartition(tasks, "date", "slice")
        .groupBy("date", "slice", *PING_COLUMNS[1:])
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return once.select(*PING_COLUMNS, "n")


def quarantine_reason():
    """The first defect of a row, or null for a clean row.

    Nulls alone never quarantine a row, and late rows are kept.
    """
    ent, mun, geo = F.col("cve_ent"), F.col("cve_mun"), F.col("cvegeo")
    return (
        F.when(broken_clock(), F.lit("clock"))
        .when(ent.isNotNull() & ~ent.rlike(r"^[0-9]{2}\z"), F.lit("ent_format"))
        .when(mun.isNotNull() & ~mun.rlike(r"^[0-9]{3}\z"), F.lit("mun_format"))
        .when(geo.isNotNull() & ~geo.rlike(r"^[0-9]{12}[0-9A]\z"), F.lit("block_format"))
        .when(
            ent.isNotNull() & mun.isNotNull() & geo.isNotNull() & ~geo.startswith(F.concat(ent, mun)),
            F.lit("block_mismatch"),
        )
    )


def with_quarantine_reason(pings: DataFrame) -> DataFrame:
    """Every ping with ``reason`` (null when clean)."""
    return pings.select(*PING_COLUMNS, quarantine_reason().alias("reason"))


def quarantined(pings: DataFrame) -> DataFrame:
    """The quarantined rows with their reason, repeats kept."""
    return with_quarantine_reason(pings).where(F.col("reason").isNotNull())

