"""Structured Streaming over the landing folder of the ping lake.

Ping files arrive in a landing folder in upload order.  A streaming query
reads them with the lake's fixed schema and, for every micro-batch:

1. reduces the batch to what the result needs (``StreamJob.land``) and lands
   it in a table partitioned by ``date`` and ``batch``; the batch id is part
   of the partition, and dynamic partition overwrite makes a retried batch
   replace its own rows, never add them twice;
2. finds the partition days the batch touched (one row per day);
3. recomputes those days of the result from the landed rows of those days
   only (partition pruning on ``date``) and overwrites exactly those days of
   the result table.

Dwell homes and transitions depend on the order of a device's pings, so a
late ping can change a day's result in either direction; those jobs land the
located rows and recompute the touched days exactly.  The activation split
lands one minimum per device, day and batch, and zone presence one ping count
per device, zone, day and batch, so their recomputation reads far fewer rows
than the raw pings.  Progress
(which files were consumed) lives in the query's checkpoint, so a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.functions.zones import full_key
from pingflow.operators import counts, flows, homes
from pingflow.operators.prepare import located
from pingflow.sources.files import write_parquet
from pingflow.sources.pings import PING_SCHEMA, canonical_pings

def _located_rows(p: DataFrame) -> DataFrame:
    return located(p).select("date", "caid", "utc_timestamp", "cve_ent", "cve_mun")


def _activation(landed: DataFrame) -> DataFrame:
    first = landed.groupBy("date", "caid").agg(F.min("t").alias("t"))
    return counts.split_by_cutoff(first, cutoff_hour=8)


def _zone_pings(p: DataFrame) -> DataFrame:
    return (
        located(p)
        .groupBy("date", full_key().alias("cve_mun_full"), "caid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _presence(landed: DataFrame) -> DataFrame:
    return landed.groupBy("date", "cve_mun_full").agg(
        F.count_distinct("caid").alias("devices"), F.sum("n").cast("long").alias("pings")
    )


@dataclass(frozen=True)
class StreamJob:
    """How one daily result is kept current.

    ``land`` reduces a batch's canonical pings to what ``build`` needs (one
    row per device-day for the activation split, one per device and zone for
    presence, located rows for the order-dependent results); ``build`` turns
    the landed rows of some days into the result rows of those days.
    """

    land: Callable[[DataFrame], DataFrame]
    build: Callable[[DataFrame], DataFrame]
    day_col: str = "date"


DAILY_STREAM_JOBS: dict[str, StreamJob] = {
    "hybrid_home_counts": StreamJob(
        _located_rows, lambda p: counts.home_counts(homes.hybrid_home(p, end_hour=5))
    ),
    "od_flows": StreamJob(_located_rows, lambda p: flows.od_matrix(p, "underscore")),
    "activation_split": StreamJob(counts.first_located_times, _activation, "fecha"),
    "zone_presence": StreamJob(_zone_pings, _presence),
}


def _process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    landed_path: str,
    sink: str,
    job: StreamJob,
) -> None:
    rows = job.land(canonical_pings(batch)).withColumn("batch", F.lit(batch_id).cast("long"))
    write_parquet(rows, landed_path, partition_by=("date", "batch"))
    touched = [r["date"] for r in rows.select("date").distinct().collect()]
    if not touched:
        return
    landed = spark.read.parquet(landed_path).where(F.col("date").isin(touched)).drop("batch")
    write_parquet(job.build(landed), sink, partition_by=(job.day_col,))


def run_daily_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    job: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Consume every file now in ``landing`` and bring the result under ``out`` up to date.

    ``job`` names a daily result of ``DAILY_STREAM_JOBS``.  ``out`` holds the
    query checkpoint (``_checkpoint``), the landed rows (``_bronze``) and the
    result table (``result``).  Runs with an ``availableNow`` trigger, so each
    call processes what has arrived since the last call and stops; schedule it
    or switch to a processing-time trigger for a continuously running query.
    Returns the result table.
    """
    spec = DAILY_STREAM_JOBS[job]
    landed, sink = f"{out}/_landed", f"{out}/result"
    stream = (
        spark.readStream.schema(PING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: _process_batch(spark, df, bid, landed, sink, spec)
        )
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = spark.read.parquet(sink)
    cols = [spec.day_col] + [c for c in result.columns if c != spec.day_col]
    return result.select(*cols)
