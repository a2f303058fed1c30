"""Flows that are safe to publish: no cell that few devices share.

A move counts at the finest level where enough devices share its cell.  Cells
that are too small pass all their moves on to the next level, so no move is in two
rows, and subtracting published rows from each other never uncovers a small cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingflow.functions.devices import with_short_ids
from pingflow.operators.flows import transitions
from pingflow.session import cut_lineage

MIN_DEVICES = 10
# Each level with the number of leading characters of a block key that name its zones.
LEVELS = {"block": None, "municipality": 5, "state": 2, "country": 0}
# Levels with so few cells that a list of them fits every task.
FEW_CELLS = ("state", "country")


def publishable_flows(pings: DataFrame, min_devices: int = MIN_DEVICES) -> DataFrame:
    """Daily moves between blocks: ``date, level, origen, destino, devices, peso``.

    ``devices`` share the cell and made ``peso`` moves.  Above ``block`` a move may
    stay within one zone.  ``country`` has one cell without zones; moves that are
    too few even there are withheld.

    Moves are summed for each device and pair of zones, so a device counts once in a
    cell at every level, and each level reads only what the one before left over.
    Where cells are many, moves go to their cell once, and are summed, counted and
    passed on there.  States and the country have few cells, which can be large, so
    those are counted where the moves are.
    """
    moves = transitions(with_short_ids(pings), "block").withColumn("n", F.lit(1).cast("long"))
    cell, published = ["date", "origen", "destino"], []
    enough = F.col("devices") >= min_devices
    for level, length in LEVELS.items():
        if length is not None:
            ends = [F.substring(c, 1, length) if length else F.lit(None).cast("string") for c in cell[1:]]
            moves = moves.select("date", "caid", *(e.alias(c) for e, c in zip(ends, cell[1:], strict=True)), "n")
        if level in FEW_CELLS:
            moves = cut_lineage(moves.groupBy("date", "caid", *cell[1:]).agg(F.sum("n").alias("n")))
            found = cut_lineage(moves.groupBy(*cell).agg(F.count(F.lit(1)).alias("devices"), F.sum("n").alias("peso")))
            moves = moves.join(F.broadcast(found.where(~enough)), cell, "left_semi")
        else:
            here = Window.partitionBy(*cell)
            counted = moves.repartition(*cell).groupBy("date", "caid", *cell[1:]).agg(F.sum("n").alias("n"))
            counted = counted.select("*", F.row_number().over(here.orderBy("caid")).alias("place"), F.count(F.lit(1)).over(here).alias("devices"), F.sum("n").over(here).alias("peso"))
            # Of a published cell one row is left.
            held = cut_lineage(counted.where(~enough | (F.col("place") == 1)))
            found, moves = held.where(enough), held.where(~enough)
        published.append(found.where(enough).select("date", F.lit(level).alias("level"), "origen", "destino", "devices", "peso"))
    return reduce(DataFrame.unionByName, published)
