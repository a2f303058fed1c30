"""Home counts of a day as they stood after each arrival of late pings.

A ping belongs to the UTC day of its timestamp and is known from its partition
day on.  A device's home can only change when pings of that device arrive, so
only those states are computed; counts between them are carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.devices import with_short_ids
from pingflow.operators.homes import hybrid_home
from pingflow.operators.prepare import located

# Timestamps before this one (September 2001) come from broken clocks.
FIRST_CLOCK = 1_000_000_000


def by_clock_day(pings: DataFrame) -> DataFrame:
    """Located pings with ``date``, the UTC day of their timestamp, and ``arrived``, their partition day.

    Pings with a broken clock or from after their partition day are left out.
    """
    day = F.floor(F.col("utc_timestamp") / 86400)
    sound = (F.col("utc_timestamp") >= FIRST_CLOCK) & (F.col("utc_timestamp") < (F.unix_date("date").cast("long") + 1) * 86400)
    return located(pings).where(sound).select(
        F.date_from_unix_date(day.cast("int")).alias("date"), F.col("date").alias("arrived"), "caid", "utc_timestamp", "cve_ent", "cve_mun"
    )


def home_count_history(known: DataFrame) -> DataFrame:
    """Hybrid home counts per day and arrival: ``date, as_of, cve_mun_full, num_dispositivos``.

    ``known`` comes from ``by_clock_day``.  There are counts for each arrival day
    that brought the day a ping, from all pings known by then.
    """
    known = with_short_ids(known)
    arrivals = known.select("date", "caid", F.col("arrived").alias("as_of")).distinct()
    so_far = known.join(arrivals, ["date", "caid"]).where(F.col("arrived") <= F.col("as_of"))
    # Each state of a device is followed like a device of its own.
    states = so_far.withColumn("caid", F.struct("caid", "as_of"))
    homes = hybrid_home(states).select("date", F.col("caid.caid").alias("caid"), F.col("caid.as_of").alias("as_of"), "home")
    before = F.lag("home").over(Window.partitionBy("date", "caid").orderBy("as_of"))
    moved = homes.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("home")))
    change = F.explode(F.array(F.struct(F.col("home").alias("zone"), F.lit(1).alias("n")), F.struct(F.col("before").alias("zone"), F.lit(-1).alias("n"))))
    changes = (
        moved.select("date", "as_of", change.alias("c"))
        .where(F.col("c.zone").isNotNull())
        .groupBy("date", "as_of", F.col("c.zone").alias("cve_mun_full"))
        .agg(F.sum("c.n").alias("n"))
    )
    # A zone has a row for every arrival of its day, also for those that changed nothing in it.
    every = changes.select("date", "cve_mun_full").distinct().join(arrivals.select("date", "as_of").distinct(), "date")
    total = F.sum("n").over(Window.partitionBy("date", "cve_mun_full").orderBy("as_of"))
    counts = every.join(changes, ["date", "as_of", "cve_mun_full"], "left").withColumn("num_dispositivos", F.coalesce(total, F.lit(0)))
    return counts.where(F.col("num_dispositivos") > 0).select("date", "as_of", "cve_mun_full", "num_dispositivos")
