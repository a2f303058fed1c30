"""Mixing between the residents of zones, balanced to their numbers.

Epidemic models need contacts that agree in both directions and add up to each
zone's residents.  The flows between homes and visited zones are scaled by one
factor per zone until they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingflow.functions.devices import with_short_ids
from pingflow.operators.homes import hybrid_home
from pingflow.operators.prepare import located_zones
from pingflow.session import cut_lineage

# Steps in one Spark plan before its result is stored and looked at.
STEPS = 5
# A factor that moves by less than this share in a step is final.
SETTLED = 1e-7
# How far a zone's total may be from its residents, as a share of them.
TOLERANCE = 1e-5


def home_visits(pings: DataFrame, homes: DataFrame) -> DataFrame:
    """Symmetric visits between home zones: ``date, zone_a, zone_b, f``.

    ``f`` is the mean of the devices that live in one zone and were seen in the
    other, for both directions.  A zone's visits to itself are its residents.
    """
    seen = located_zones(pings, "full").select("date", "caid", F.col("zone").alias("b")).distinct()
    visits = seen.join(homes, ["date", "caid"]).groupBy("date", F.col("home").alias("a"), "b").agg(F.count(F.lit(1)).alias("n"))
    lived_in = homes.select("date", F.col("home").alias("b")).distinct()
    ends = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba")]
    both = visits.join(lived_in, ["date", "b"], "left_semi").select("date", "n", F.explode(F.array(*ends)).alias("e"))
    return both.groupBy("date", F.col("e.a").alias("zone_a"), F.col("e.b").alias("zone_b")).agg((F.sum("n") / 2).alias("f"))


def balance(visits: DataFrame, max_steps: int = 500) -> DataFrame:
    """Scale symmetric visits to the residents: ``date, zone_a, zone_b, mixing``.

    ``mixing`` is ``u(a) * f(a, b) * u(b)`` with a positive factor per zone and day,
    such that the rows of each ``zone_a`` add up to ``f(a, a)``, its residents.
    Every step solves each zone's own equation for its factor, given those of the
    others, and takes the geometric mean with the factor before, which settles
    from any start.  A total that misses the residents is an error.
    """
    visits = cut_lineage(visits)
    own = F.col("zone_a") == F.col("zone_b")
    residents = F.max(F.when(own, F.col("f")))
    others = F.coalesce(F.sum(F.when(~own, F.col("f") * F.col("u"))), F.lit(0.0))
    solved = 2 * F.col("r") / (F.col("s") + F.sqrt(F.col("s") * F.col("s") + 4 * F.col("r") * F.col("r")))
    factors = visits.where(own).select("date", F.col("zone_a").alias("zone_b"), F.lit(1.0).alias("u"))
    for _ in range(0, max_steps, STEPS):
        for _ in range(STEPS):
            sums = visits.join(factors.select("date", "zone_b", "u"), ["date", "zone_b"]).groupBy("date", "zone_a")
            sums = sums.agg(residents.alias("r"), others.alias("s"), F.max(F.when(own, F.col("u"))).alias("before"))
            factors = sums.select("date", F.col("zone_a").alias("zone_b"), F.sqrt(solved * F.col("before")).alias("u"), "before")
        factors = cut_lineage(factors)
        if factors.where(F.abs(F.col("u") / F.col("before") - 1) > SETTLED).isEmpty():
            break
    of_a = factors.select("date", F.col("zone_b").alias("zone_a"), F.col("u").alias("u_a"))
    scaled = visits.join(factors.select("date", "zone_b", "u"), ["date", "zone_b"]).join(of_a, ["date", "zone_a"])
    mixing = cut_lineage(scaled.select("date", "zone_a", "zone_b", (F.col("u_a") * F.col("f") * F.col("u")).alias("mixing"), "f"))
    totals = mixing.groupBy("date", "zone_a").agg(F.sum("mixing").alias("total"), residents.alias("r"))
    missed = totals.where(F.abs(F.col("total") - F.col("r")) > TOLERANCE * F.col("r")).first()
    if missed is not None:
        raise RuntimeError(f"mixing of {missed['zone_a']} on {missed['date']} adds up to {missed['total']}, not to its {missed['r']} residents")
    return mixing.drop("f")


def balanced_mixing(pings: DataFrame) -> DataFrame:
    """Daily balanced mixing between municipalities, from hybrid homes and located pings."""
    pings = with_short_ids(pings)
    return balance(home_visits(pings, cut_lineage(hybrid_home(pings))))
