"""Stays of devices in zones, across day borders.

A device's pings are cut into chunks of time, and the runs of one zone are found
inside each chunk.  Only the first and the last run of a chunk can go on in the next
one, so just these meet in one place for each device: at most two rows for each
chunk of time, however many pings the device has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.devices import packed_id, plain_id

CHUNK_SECONDS = 3600


def device_stays(located: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Longest runs of pings in one zone: ``caid, zone, start_ts, end_ts, pings, next_zone, next_start``.

    ``located`` has ``caid, utc_timestamp, zone``; equal times go by zone.  ``pings``
    counts the times, each once; ``next_*`` describe the device's next stay.
    """
    chunk = F.floor(F.col("utc_timestamp") / chunk_seconds).alias("chunk")
    times = located.select(packed_id().alias("caid"), chunk, F.col("utc_timestamp").alias("ts"), "zone").distinct().repartition("caid", "chunk")
    inside = Window.partitionBy("caid", "chunk").orderBy("ts", "zone")
    changed = F.coalesce(F.lag("zone").over(inside) != F.col("zone"), F.lit(True)).cast("int")
    runs = times.withColumn("changed", changed).withColumn("run", F.sum("changed").over(inside))
    runs = runs.groupBy("caid", "chunk", "run", "zone").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pings")
    )
    order = Window.partitionBy("caid", "chunk").orderBy("run")
    begin = F.struct("zone", "start_ts")
    runs = runs.withColumn("next", F.lead(begin).over(order)).withColumn("last", F.col("next").isNull())
    inner = runs.where((F.col("run") > 1) & ~F.col("last"))
    across = Window.partitionBy("caid").orderBy("chunk", "run")
    before = F.lag(F.struct("zone", "last")).over(across)
    goes_on = F.coalesce((F.col("run") == 1) & before["last"] & (before["zone"] == F.col("zone")), F.lit(False))
    edges = runs.where((F.col("run") == 1) | F.col("last")).select(
        "*", F.when(goes_on, 0).otherwise(1).alias("new"), F.coalesce("next", F.lead(begin).over(across)).alias("following")
    )
    whole = (
        edges.withColumn("stay", F.sum("new").over(across))
        .groupBy("caid", "stay", "zone")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("pings").alias("pings"),
            F.max_by("following", F.struct("chunk", "run")).alias("next"),
        )
    )
    columns = [plain_id().alias("caid"), "zone", "start_ts", "end_ts", "pings", F.col("next.zone").alias("next_zone"), F.col("next.start_ts").alias("next_start")]
    return inner.select(*columns).unionByName(whole.select(*columns))
