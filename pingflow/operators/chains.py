"""How far an exposure could travel from device to device through shared places.

Devices meet when they ping in the same block in the same window of time.  A meeting
passes the exposure on if one of them had it before that window.  Every round takes
the chains one meeting further: the places where newly reached devices were later
light up, each once, and reach everyone there.  So nobody is ever paired.  Who was
where is kept on disk by device and by place, so a round shuffles only its news.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.session import cut_lineage, store

WINDOW_SECONDS = 300


def first_reached(presence: DataFrame, sources: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Devices that chains from ``sources`` (``caid``) reach, with the first ``window``; -1 for the sources.

    ``presence`` has a row for each device, block and window number (``caid, cvegeo,
    window``).  Chains that still grow after ``max_rounds`` meetings are an error.
    """
    spark = presence.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_device = presence.repartition(tasks, "caid").persist(StorageLevel.DISK_ONLY)
    by_place = presence.repartition(tasks, "cvegeo", "window").persist(StorageLevel.DISK_ONLY)
    try:
        return _follow(by_device, by_place, sources, max_rounds)
    finally:
        by_device.unpersist()
        by_place.unpersist()


def _follow(by_device: DataFrame, by_place: DataFrame, sources: DataFrame, max_rounds: int) -> DataFrame:
    reached = cut_lineage(sources.select("caid", F.lit(-1).cast("long").alias("window"), F.lit(True).alias("nearer")))
    lit = by_place.sparkSession.createDataFrame([], "cvegeo string, window long")
    for done in range(1, max_rounds + 1):
        news = reached.where("nearer").select("caid", F.col("window").alias("since"))
        places = by_device.join(news.hint("shuffle_hash"), "caid").where(F.col("window") > F.col("since")).select("cvegeo", "window").distinct()
        places = cut_lineage(places.join(lit, ["cvegeo", "window"], "left_anti"))
        lit = lit.unionByName(places) if done % 10 else cut_lineage(lit.unionByName(places))
        met = by_place.join(places.hint("shuffle_hash"), ["cvegeo", "window"]).groupBy("caid").agg(F.min("window").alias("met"))
        both = reached.select("caid", "window").join(met, "caid", "full")
        nearer = F.coalesce(F.col("met") < F.col("window"), F.col("window").isNull())
        reached = cut_lineage(both.select("caid", F.least("window", "met").alias("window"), nearer.alias("nearer")))
        if reached.where("nearer").isEmpty():
            return reached.select("caid", "window")
    raise RuntimeError(f"chains still grow after {max_rounds} meetings")


def exposure_chains(pings: DataFrame, source: str | None = None) -> DataFrame:
    """Per home block, how many of its devices an exposure in ``source`` could reach: ``home, devices, reached, first_reached``.

    A device's home is the block of its first ping, ties to the smaller.  ``source``
    is by default the home with most devices, ties to the smaller.  ``first_reached``
    is the start of the earliest window in epoch seconds, null for the source and
    where none is reached.  Pings without a block are left out.
    """
    window = F.floor(F.col("utc_timestamp") / WINDOW_SECONDS).alias("window")
    held = pings.where(F.col("cvegeo").isNotNull())
    homes = held.groupBy("caid").agg(F.min(F.struct("utc_timestamp", "cvegeo"))["cvegeo"].alias("home"))
    # Devices go by a number from here on, which is much shorter than their id.
    homes = store(homes.withColumn("device", F.monotonically_increasing_id()), "homes")
    presence = held.select("caid", "cvegeo", window).join(homes, "caid").select(F.col("device").alias("caid"), "cvegeo", "window")
    presence = store(presence.distinct(), "presence")
    homes = homes.select(F.col("device").alias("caid"), "home")
    if source is None:
        largest = homes.groupBy("home").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "home").first()
        source = largest["home"] if largest else ""
    found = first_reached(presence, homes.where(F.col("home") == source).select("caid"))
    return homes.join(found, "caid", "left").groupBy("home").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count("window").alias("reached"),
        (F.min(F.when(F.col("window") >= 0, F.col("window"))) * WINDOW_SECONDS).alias("first_reached"),
    )
