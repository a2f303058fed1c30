"""Origin-destination flows between zones and their graph metrics.

A transition is two consecutive pings of one device on one partition day, in
``(utc_timestamp, zone)`` order, whose zones differ.  Pings with a null key
are dropped first, so they never break a sequence.  Transitions never cross
days and have no time limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.clock import hour_of_day
from pingflow.functions.devices import with_short_ids
from pingflow.operators.prepare import located_zones
from pingflow.operators.sequence import DEFAULT_CHUNK_SECONDS, next_groups
from pingflow.session import cut_lineage


def transitions(
    pings: DataFrame, key: str = "underscore", chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Every move between zones: ``date, caid, origen, destino`` (a multiset).

    Equal-time pings in one zone are one group in the sequence; only the step
    from one group to the next can change zone, so each such step is one
    transition.
    """
    steps = next_groups(located_zones(pings, key), chunk_seconds=chunk_seconds)
    return steps.where(F.col("next_zone") != F.col("zone")).select(
        "date", "caid", F.col("zone").alias("origen"), F.col("next_zone").alias("destino")
    )


def od_matrix(
    pings: DataFrame, key: str = "underscore", chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Transitions per directed pair and day: ``date, origen, destino, peso``.

    ``key`` is ``underscore`` (state_municipality as stored), ``full`` (padded)
    or ``municipality`` (bare code, which merges equal codes of different
    states).  Counts transitions, not devices; there are no self-loops.
    """
    return (
        transitions(with_short_ids(pings), key, chunk_seconds)
        .groupBy("date", "origen", "destino")
        .agg(F.count(F.lit(1)).alias("peso"))
    )


def od_by_hour(pings: DataFrame, key: str = "underscore") -> DataFrame:
    """Transitions by the hour of their second ping: ``date, hour, origen, destino, peso``.

    ``hour`` is null when that ping is stamped outside its partition day.
    """
    steps = next_groups(located_zones(with_short_ids(pings), key)).where(F.col("next_zone") != F.col("zone"))
    return steps.groupBy(
        "date", hour_of_day("next_ts").alias("hour"), F.col("zone").alias("origen"), F.col("next_zone").alias("destino")
    ).agg(F.count(F.lit(1)).alias("peso"))


def od_monthly(od: DataFrame) -> DataFrame:
    """Daily flows summed per calendar month: ``month, origen, destino, peso``."""
    return od.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "origen", "destino").agg(
        F.sum("peso").cast("long").alias("peso")
    )


def node_metrics(od: DataFrame, zone_col: str = "cve_mun") -> DataFrame:
    """In and out degree and strength of every endpoint, per day.

    Each edge is exploded to its two ends in one pass and summed once:
    ``date, <zone_col>, grado_entrante, grado_saliente, fuerza_entrante,
    fuerza_saliente``; 0 for an absent side, no rows for a day without edges.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    peso = F.col("peso").cast("long")
    ends = F.explode(
        F.array(
            F.struct(F.col("destino").alias("z"), one.alias("gi"), zero.alias("go"), peso.alias("fi"), zero.alias("fo")),
            F.struct(F.col("origen").alias("z"), zero.alias("gi"), one.alias("go"), zero.alias("fi"), peso.alias("fo")),
        )
    ).alias("e")
    return (
        od.select("date", ends)
        .groupBy("date", F.col("e.z").alias(zone_col))
        .agg(
            F.sum("e.gi").alias("grado_entrante"),
            F.sum("e.go").alias("grado_saliente"),
            F.sum("e.fi").alias("fuerza_entrante"),
            F.sum("e.fo").alias("fuerza_saliente"),
        )
    )


def node_universe(od: DataFrame) -> DataFrame:
    """Every zone that is an origin or a destination on any day: ``zone``."""
    return od.select(F.explode(F.array("origen", "destino")).alias("zone")).distinct()


def edge_frames(od: DataFrame, width_divisor: float = 10.0) -> DataFrame:
    """Animation data: ``frame, date, origen, destino, peso, width``.

    ``frame`` is the 0-based position of the day among the days with edges.
    The numbering runs over the distinct days only (one row per day) and is
    broadcast back to the edges.
    """
    days = od.select("date").distinct()
    numbered = days.select(
        "date", (F.row_number().over(Window.orderBy("date")) - 1).cast("long").alias("frame")
    )
    return od.join(F.broadcast(numbered), on="date").select(
        "frame",
        "date",
        "origen",
        "destino",
        "peso",
        (F.col("peso") / F.lit(width_divisor)).alias("width"),
    )


def top_pairs(od: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` heaviest pairs, ties to the smaller origin then destination."""
    w = Window.partitionBy("date").orderBy(F.desc("peso"), "origen", "destino")
    return (
        od.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "origen", "destino", "peso")
    )


def od_balance(od: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Per day: edges, transitions and the four metric sums, with ``balanced``.

    In every directed graph the in- and out-degree sums both equal the edge
    count and the strength sums both equal the total weight.
    """
    if metrics is None:
        metrics = node_metrics(od)
    edges = od.groupBy("date").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("peso").cast("long").alias("transitions")
    )
    sums = metrics.groupBy("date").agg(
        F.sum("grado_entrante").alias("sum_in_degree"),
        F.sum("grado_saliente").alias("sum_out_degree"),
        F.sum("fuerza_entrante").alias("sum_in_strength"),
        F.sum("fuerza_saliente").alias("sum_out_strength"),
    )
    balanced = (
        (F.col("sum_in_degree") == F.col("edges"))
        & (F.col("sum_out_degree") == F.col("edges"))
        & (F.col("sum_in_strength") == F.col("transitions"))
        & (F.col("sum_out_strength") == F.col("transitions"))
    )
    return edges.join(sums, on="date", how="full").select(
        "date",
        "edges",
        "transitions",
        "sum_in_degree",
        "sum_out_degree",
        "sum_in_strength",
        "sum_out_strength",
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )


def effective_distance(od: DataFrame, source: str | None = None, max_steps: int = 200) -> DataFrame:
    """How far each zone lies from ``source`` in terms of movement: ``source, zone, distance``.

    A step from one zone to another is ``1 - ln(p)`` long, ``p`` being the share of
    the first zone's outgoing flow that goes to the second, over all days of ``od``.
    The distance is that of the shortest path.  Every round takes all paths one step
    further from the zones that came nearer in the round before, so its work is that
    of their flows.  Zones out of reach have no row.  By default ``source`` is the
    zone with the largest outgoing flow, ties to the smaller key; without flows the
    result is empty.  A search that isn't over after ``max_steps`` is an error.
    """
    spark = od.sparkSession
    pairs = od.where(F.col("origen") != F.col("destino")).groupBy("origen", "destino").agg(F.sum("peso").alias("peso"))
    pairs = cut_lineage(pairs)
    totals = pairs.groupBy("origen").agg(F.sum("peso").alias("total"))
    length = 1 - F.ln(F.col("peso") / F.col("total"))
    steps = cut_lineage(pairs.join(totals, "origen").select(F.col("origen").alias("zone"), "destino", length.alias("length")))
    if source is None:
        busiest = totals.orderBy(F.desc("total"), "origen").first()
        if busiest is None:
            return spark.createDataFrame([], "source string, zone string, distance double")
        source = busiest["origen"]
    elif pairs.where((F.col("origen") == source) | (F.col("destino") == source)).isEmpty():
        return spark.createDataFrame([], "source string, zone string, distance double")
    reached = spark.createDataFrame([(source, 0.0, True)], "zone string, distance double, nearer boolean")
    for _ in range(max_steps):
        further = reached.where("nearer").join(steps, "zone").select(F.col("destino").alias("zone"), (F.col("distance") + F.col("length")).alias("distance"))
        both = reached.select("zone", "distance", F.col("distance").alias("known")).unionByName(further, allowMissingColumns=True)
        found = both.groupBy("zone").agg(F.min("distance").alias("distance"), F.min("known").alias("known"))
        reached = cut_lineage(found.select("zone", "distance", (F.col("known").isNull() | (F.col("distance") < F.col("known"))).alias("nearer")))
        if reached.where("nearer").isEmpty():
            return reached.select(F.lit(source).alias("source"), "zone", "distance")
    raise RuntimeError(f"distances still shrink after {max_steps} steps")
