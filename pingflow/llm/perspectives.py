"""Chat training texts from every participant's point of view.

Each participant of a dialogue in turn is the assistant; the others speak as
named users.  Only the assistant's own words, with the mark that ends them, are
to be learned, and the mask says where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Their turns set the scene for everybody; nobody speaks as them.
NARRATORS = ("system",)
START, END = "<|im_start|>", "<|im_end|>"


def _header(speaker: Column) -> Column:
    """How a turn opens for everybody but its speaker."""
    named = F.concat(F.lit("user name="), F.regexp_replace(speaker, r"[\s<>|]+", "_"))
    return F.concat(F.lit(START), F.when(speaker.isin(*NARRATORS), speaker).otherwise(named), F.lit("\n"))


def _in_parts(said: DataFrame, part_turns: int) -> DataFrame:
    """Number the turns of each dialogue into parts, and repeat its opening narration in the later ones."""
    order = Window.partitionBy("dialogue").orderBy("turn", "speaker", "said")
    told = F.col("speaker").isin(*NARRATORS)
    placed = said.withColumn("at", F.row_number().over(order) - 1)
    spoken = F.min(F.when(~told, F.col("at"))).over(Window.partitionBy("dialogue"))
    placed = placed.withColumn("opening", F.col("at") < spoken).withColumn("part", F.floor(F.col("at") / part_turns))
    last = placed.groupBy("dialogue").agg(F.max("part").alias("last"))
    opening = placed.where("opening").drop("part").join(last, "dialogue")
    repeated = opening.select("*", F.explode(F.sequence(F.floor(F.col("at") / part_turns), "last")).alias("part"))
    columns = ["dialogue", "part", "turn", "speaker", "said"]
    return placed.where("opening is null or not opening").select(*columns).unionByName(repeated.select(*columns))


def rotate_perspectives(
    turns: DataFrame,
    dialogue_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    part_turns: int | None = None,
) -> DataFrame:
    """One row per dialogue and participant: the whole dialogue from that participant's point of view.

    Columns: ``dialogue_col``, ``perspective``, ``part``, ``n_turns``, ``text`` and
    ``mask``, the spans (``begin``, ``end`` in characters) that the participant said.

    Turns are in order of their number; equal numbers by speaker and text, a
    missing number first.  A missing speaker is the participant ``unknown``, a
    missing text is empty, repeated rows stay, and a dialogue of narrators alone
    has no row.  Special marks inside a text are broken up, so that no speaker
    can forge a turn.

    With ``part_turns``, a dialogue is cut into parts of so many turns, a row each
    for everybody who speaks in the dialogue.  What narrators say before anyone else
    speaks is repeated at the head of every part.
    """
    said = turns.select(
        F.struct(F.col(dialogue_col).alias("id")).alias("dialogue"),  # a missing id is equal to itself
        F.lit(0).cast("long").alias("part"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("said"),
    )
    if part_turns:
        said = _in_parts(said, part_turns)
    opens = F.lit(f"{START}assistant\n")
    shown = said.select("dialogue", "part", "turn", "speaker", "said", _header(F.col("speaker")).alias("head"), F.concat("said", F.lit(END)).alias("body"))
    order = Window.partitionBy("dialogue", "part").orderBy("turn", "speaker", "said")
    size = F.length("head") + F.length("body") + 1
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size
    shown = shown.select("dialogue", "part", "speaker", "head", "body", F.row_number().over(order).alias("at"), before.cast("int").alias("before"))
    turn = F.struct("at", "speaker", "head", "body")
    parts = shown.groupBy("dialogue", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    own = F.struct("before", F.length("head").alias("head"), F.length("body").alias("body"))
    masks = shown.where(~F.col("speaker").isin(*NARRATORS)).groupBy("dialogue", "part", F.col("speaker").alias("perspective"))
    masks = masks.agg(F.sort_array(F.collect_list(own)).alias("own"))

    def span(turn: Column, earlier: Column) -> Column:
        """Each earlier turn of their own opens otherwise for its speaker than for the rest."""
        begin = turn["before"] + F.length(opens) + earlier * (F.length(opens) - turn["head"])
        return F.struct(begin.alias("begin"), (begin + turn["body"]).alias("end"))

    if part_turns:
        people = masks.select("dialogue", "perspective").distinct()
        views = parts.join(people, "dialogue").join(masks, ["dialogue", "part", "perspective"], "left")
    else:
        views = parts.join(masks, ["dialogue", "part"])
    pieces = F.transform("turns", lambda t: F.concat(F.when(t["speaker"] == F.col("perspective"), opens).otherwise(t["head"]), t["body"], F.lit("\n")))
    return views.select(
        F.col("dialogue.id").alias(dialogue_col),
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(pieces, "").alias("text"),
        F.coalesce(F.transform("own", span), F.array().cast("array<struct<begin:int,end:int>>")).alias("mask"),
    )
