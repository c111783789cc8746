"""Rendering conversations for training from every participant's point of view.

Each speaker of a conversation gets a rendering in which that speaker is the assistant and all
others are named users. Only the assistant's turns are to be learned; their character ranges
come with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _carried_turns(said: DataFrame, turns_per_part: int, context_turns: int, system: str) -> DataFrame:
    """Earlier turns that later parts of a conversation open with, under the number of the later part."""
    parts = said.groupBy("conv", "part").agg(F.bool_or(F.coalesce(F.col("role") == system, F.lit(False))).alias("told"))
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    told = F.when(F.col("told"), F.col("part"))
    sources = parts.select("conv", F.col("part").alias("later"), F.array(F.min(told).over(before), F.max(told).over(before)).alias("of"))
    sources = sources.select("conv", "later", F.explode(F.array_distinct("of")).alias("part"))
    instructions = said.where(F.col("role") == system).join(sources, ["conv", "part"]).withColumn("part", F.col("later")).drop("later")
    recent = said.where(F.col("turn") >= (F.col("part") + 1) * turns_per_part - context_turns).withColumn("part", F.col("part") + 1)
    recent = recent.join(parts.drop("told"), ["conv", "part"], "left_semi")
    return instructions.select(*said.columns).unionByName(recent.select(*said.columns)).distinct()


def perspectives(turns: DataFrame, turns_per_part: int = 1_000, context_turns: int = 20, system: str = "system") -> DataFrame:
    """One row per conversation, speaker and part: conv_id, speaker, part, n_turns, text, learn.

    ``turns`` has conv_id, turn, role and text. ``learn`` lists the ranges of ``text`` (start and end
    in characters, end exclusive) that the speaker says. Long conversations are cut by turn number
    into parts of ``turns_per_part`` turns, so that no row grows without bound; parts in which the
    speaker is silent are kept as context. Every later part opens with what it needs from before: the
    system turns of the first and of the latest part that has any, and the last ``context_turns`` turns. They are
    not learned again, and ``n_turns`` doesn't count them. System turns are given to everybody and are no speaker.
    Turns without a role are said by the user "unknown", who gets no rendering. Null texts are
    empty, null turn numbers come first, repeated turns are said once, and markup inside texts is
    broken up so that it can't pass for a turn. Other columns are ignored.
    """
    said = turns.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        "role",
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    ).distinct()
    said = said.withColumn("part", F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)))
    speakers = said.where(F.col("role").isNotNull() & (F.col("role") != system)).select("conv", F.col("role").alias("speaker")).distinct()
    carried = _carried_turns(said, turns_per_part, context_turns, system)
    heard = said.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
    own = F.col("role").eqNullSafe(F.col("speaker"))
    name = F.replace(F.coalesce("role", F.lit("unknown")), F.lit("|"), F.lit(" "))
    opening = F.when(own, "<|assistant|>\n").when(F.col("role") == system, "<|system|>\n").otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n")))
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), opening.alias("opening"), F.concat("text", F.lit("<|end|>\n")).alias("text"),
        (own & ~F.col("carried")).alias("own"), "carried",
    )
    parts = heard.join(speakers, "conv").groupBy("conv", "speaker", "part").agg(F.array_sort(F.collect_list(turn)).alias("said"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))

    def place(done, turn):
        start = done["at"] + F.length(turn["opening"])
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(done["learn"], span)).otherwise(done["learn"]).alias("learn"))

    return parts.select(
        "conv.conv_id",
        "speaker",
        "part",
        F.size(F.filter("said", lambda t: ~t["carried"])).alias("n_turns"),
        F.array_join(F.transform("said", lambda t: F.concat(t["opening"], t["text"])), "").alias("text"),
        F.aggregate("said", empty, place, lambda done: done["learn"]).alias("learn"),
    )
