"""Mobility regions: zones grouped so that movement stays inside more than chance would have it.

The quality of a grouping is its modularity: for every region the share of all
movement inside it, less the share expected from the movement at its zones.  All
zones are tried in every round at once.  Moves made together can undo each other, most of
all when two zones change places, so a round only weighs sets of moves that all go
towards regions of larger names, or all of smaller ones, and makes the set that
raises the quality most.  The best move alone is one of the sets and always raises
it, so the search ends, at a grouping that no single move improves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.session import cut_lineage

# Sets of moves: those in one direction that gain at least this share of the best move.
SHARES = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 0)
# A move must raise the quality by more than this.
LEAST_GAIN = 5e-7


def _best_moves(both: DataFrame, placed: DataFrame, total: int, fresh: str) -> DataFrame:
    """``placed`` with each zone's best other region (``target``) and what the move there gains."""
    strength = placed.groupBy("region").agg(F.sum("s").alias("held"))
    near = both.join(placed.select(F.col("zone").alias("b"), "region"), "b").groupBy(F.col("a").alias("zone"), "region").agg(F.sum("w").alias("k"))
    # A region of its own is always possible.
    alone = placed.select("zone", F.concat("zone", F.lit(fresh)).alias("region"), F.lit(0).cast("long").alias("k"))
    own = placed.select("zone", "s", F.col("region").alias("from")).join(strength.withColumnRenamed("region", "from"), "from").withColumnRenamed("held", "left")
    inside = near.select("zone", F.col("region").alias("from"), F.col("k").alias("stay"))
    options = near.unionByName(alone).join(strength, "region", "left").join(own, "zone").where(F.col("region") != F.col("from"))
    options = options.join(inside, ["zone", "from"], "left").fillna(0, ["stay", "held"])
    gain = (F.col("k") - F.col("stay")) / F.lit(total) - F.col("s") / F.lit(2 * total) * ((F.col("held") - F.col("left") + F.col("s")) / F.lit(total))
    best = options.groupBy("zone").agg(F.max(F.struct(gain.alias("gain"), F.col("region").alias("target"))).alias("move"))
    return placed.join(best, "zone").select("zone", "s", "region", "move.target", "move.gain")


def _qualities(edges: DataFrame, moves: DataFrame, sets: list[Column], total: int) -> list[int]:
    """Quality of the grouping after each set of moves, times the square of twice the total; exact."""
    after = [F.when(chosen, F.col("target")).otherwise(F.col("region")).alias(f"r{i}") for i, chosen in enumerate(sets)]
    regions = moves.select("zone", "s", F.array(*after).alias("r"))
    ends = edges.join(regions.select(F.col("zone").alias("a"), F.col("r").alias("ra")), "a").join(regions.select(F.col("zone").alias("b"), F.col("r").alias("rb")), "b")
    inside = [F.sum(F.when(F.get("ra", F.lit(i)) == F.get("rb", F.lit(i)), F.col("w")).otherwise(0)) for i in range(len(sets))]
    kept = ends.agg(*inside).first()
    held = regions.select("s", F.posexplode("r").alias("i", "region")).groupBy("i", "region").agg(F.sum("s").alias("s"))
    exact = F.col("s").cast("decimal(19,0)")
    squares = {r["i"]: int(r["q"]) for r in held.groupBy("i").agg(F.sum(exact * exact).alias("q")).collect()}
    return [4 * total * int(kept[i]) - squares[i] for i in range(len(sets))]


def mobility_regions(flows: DataFrame, start: Column, src: str = "origen", dst: str = "destino", weight: str = "peso", max_rounds: int = 500) -> DataFrame:
    """Every zone with any flow and its ``region``, named after its smallest zone.

    ``flows`` are whole numbers and count in both directions; those from a zone to
    itself, or without one end, are left out.  ``start`` is the first grouping, as an
    expression over ``zone``; the result is at least as good.  Without flows the
    result is empty.  A search that isn't over after ``max_rounds`` is an error.
    """
    pair = flows.where(F.col(src) != F.col(dst)).groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
    edges = cut_lineage(pair.agg(F.sum(weight).cast("long").alias("w")))
    both = cut_lineage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "w")))
    zones = both.groupBy(F.col("a").alias("zone")).agg(F.sum("w").alias("s"))
    placed = cut_lineage(zones.select("zone", "s", F.concat(F.lit("="), start).alias("region")))
    total = edges.agg(F.sum("w")).first()[0] or 1
    for number in range(max_rounds):
        moves = cut_lineage(_best_moves(both, placed, total, f"+{number}"))
        top = moves.agg(F.max(F.struct("gain", "zone")).alias("top")).first()["top"]
        if top is None or top["gain"] <= LEAST_GAIN:
            smallest = placed.groupBy("region").agg(F.min("zone").alias("name"))
            return placed.join(smallest, "region").select("zone", F.col("name").alias("region"))
        directions = (F.col("target") > F.col("region"), F.col("target") < F.col("region"))
        sets = [F.col("zone") == top["zone"], *(way & (F.col("gain") > top["gain"] * share) for way in directions for share in SHARES)]
        quality = _qualities(edges, moves, sets, total)
        chosen = sets[quality.index(max(quality))]
        placed = moves.select("zone", "s", F.when(chosen, F.col("target")).otherwise(F.col("region")).alias("region"))
    raise RuntimeError(f"regions still change after {max_rounds} rounds")
