"""Interleave sources so that each has its target share of any stretch of the output.

Every source is cut into blocks of equal size.  Block ``i`` of a source with
weight ``w`` may not come before slot ``(i - 1) / w`` and is due by slot ``i / w``;
of the blocks that may come, the one due first does.  While all sources last,
none is ever a whole block ahead of or behind its weight.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 20
# Weights are rounded to whole slots of so many, far more than there are blocks.
CYCLE = 1 << 40
# The schedule is handed to Spark in rows of so many blocks.
ROW_BLOCKS = 1000
# Documents of a source are numbered in so many independent groups.
GROUPS = 4096
# Default weights are the sources' sizes to this power, which favours small sources.
TEMPER = 0.5


def whole_slots(weights: dict[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """Slots of each source in a cycle, at least one, in proportion to the weights."""
    total, cycle = sum(weights.values()), max(cycle, len(weights))
    slots = {s: max(1, int(cycle * w / total)) for s, w in weights.items()}
    left = sorted(weights, key=lambda s: (slots[s] - cycle * weights[s] / total, s))
    for s in left[: max(0, cycle - sum(slots.values()))]:
        slots[s] += 1
    return slots


def timetable(slots: dict[str, int], blocks: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """Source, number and slot of every block, earliest deadline first among released blocks.

    ``slots`` are the sources' weights in whole numbers, so that no rounding adds up.
    Slots that only sources without further blocks could fill stay empty.
    """
    cycle, now = sum(slots.values()), 0
    later = [(0, s, 0) for s in sorted(slots) if blocks.get(s)]  # release, source, block
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    while later or ready:
        if not ready:
            now = max(now, later[0][0])
        while later and later[0][0] <= now:
            _, s, i = heapq.heappop(later)
            heapq.heappush(ready, (-(-(i + 1) * cycle // slots[s]), s, i))
        _, s, i = heapq.heappop(ready)
        yield s, i, now
        now += 1
        if i + 1 < blocks[s]:
            heapq.heappush(later, ((i + 1) * cycle // slots[s], s, i + 1))


def schedule(slots: dict[str, int]) -> list[str]:
    """The source of each slot when every source has as many blocks as slots."""
    return [s for s, _, _ in timetable(slots, slots)]


def _source_key(source_col: str) -> Column:
    """The source's name; a missing source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    cycle: int = CYCLE,
) -> DataFrame:
    """``documents`` with their place in the mixture: ``slot`` of the block, then ``place`` in it.

    ``weights`` maps sources to positive weights; without it they follow the
    sources' sizes to the power ``TEMPER``.  Every document stays, once.  When a
    source has no block left, the others go on in the same order; sources
    without a weight come after all others (null ``slot``).  Documents of a
    source are in random but repeatable order.  A block holds the documents that
    begin in its ``block_chars`` characters; a null text has none.

    The schedule holds one number per block and is built in one place, so sources
    must be few enough to list, and blocks large enough for the length of the text.
    """
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    held = documents.withColumns(
        {
            "_source": _source_key(source_col),
            "_order": order,
            "_group": F.shiftrightunsigned(order, 52).cast("int"),
            "_size": F.coalesce(F.length(text_col), F.lit(0)).cast("long"),
        }
    )
    sizes = held.groupBy("_source", "_group").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("_source", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_begin"))
    totals = {r["_source"]: r["n"] for r in sizes.groupBy("_source").agg(F.sum("_sum").alias("n")).collect()}
    if weights is None:
        shares = {s: max(n, 1) ** TEMPER for s, n in totals.items()}
    else:
        shares = {"" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
    slots = whole_slots(shares, cycle) if shares else {}
    # Texts of no length at the very end begin one block further.
    turns: dict[str, list[int]] = {s: [] for s in slots}
    for s, _, slot in timetable(slots, {s: n // block_chars + 1 for s, n in totals.items()}):
        turns[s].append(slot)
    rows = [(s, i, t[i : i + ROW_BLOCKS]) for s, t in turns.items() for i in range(0, len(t), ROW_BLOCKS)]
    table = documents.sparkSession.createDataFrame(rows, "_source string, _first long, _slots array<long>")
    table = table.select("_source", "_first", F.posexplode("_slots").alias("_at", "_slot"))
    table = table.select("_source", (F.col("_first") + F.col("_at")).alias("_block"), "_slot")

    inside = Window.partitionBy("_source", "_group").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("_begin") + F.coalesce(F.sum("_size").over(inside), F.lit(0))
    placed = held.join(begins, ["_source", "_group"]).withColumn("place", at)
    placed = placed.withColumn("_block", F.floor(F.col("place") / block_chars)).join(table, ["_source", "_block"], "left")
    names = [c for c in documents.columns if c not in ("slot", "place")]
    return placed.select(*names, F.col("_slot").alias("slot"), (F.col("place") - F.col("_block") * block_chars).alias("place"))


def in_order(mixed: DataFrame) -> DataFrame:
    """The result of ``mix_sources`` in the order of ``slot`` and ``place``, partition after partition."""
    return mixed.repartitionByRange(F.col("slot").asc_nulls_last(), "place").sortWithinPartitions(F.col("slot").asc_nulls_last(), "place")


def mixed_documents(documents: DataFrame, weights: dict[str | None, float] | None = None, **columns: str) -> DataFrame:
    """The documents in the order of the mixture, partition after partition; columns as given."""
    return in_order(mix_sources(documents, weights, **columns)).select(*documents.columns)
