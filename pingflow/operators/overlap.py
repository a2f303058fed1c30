"""Devices that two days share, from one stored summary per day.

A summary is a theta sketch: up to ``2 ** LOG_SIZE`` hashes of device ids, exact
below that.  Summaries of two days intersect without their pings, so a new day
costs one pass over its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard error of an overlap: at most 0.6% of the devices of both days together.
LOG_SIZE = 15


def day_summaries(pings: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """One sketch of the device ids of each partition day: ``date, devices``."""
    return pings.groupBy("date").agg(F.theta_sketch_agg(F.xxhash64("caid"), log_size).alias("devices"))


def shared_devices(summaries: DataFrame) -> DataFrame:
    """Estimated devices on both of any two days: ``date, other_date, shared_est``, the earlier day first.

    Only the list of days, not their sketches, is brought together to form the pairs.
    """
    later = F.collect_list("date").over(Window.orderBy("date").rowsBetween(1, Window.unboundedFollowing))
    pairs = summaries.select("date").select("date", later.alias("later")).select("date", F.explode("later").alias("other_date"))
    others = summaries.select(F.col("date").alias("other_date"), F.col("devices").alias("others"))
    both = F.theta_sketch_estimate(F.theta_intersection("devices", "others")).cast("double")
    return pairs.join(summaries, "date").join(others, "other_date").select("date", "other_date", both.alias("shared_est"))
