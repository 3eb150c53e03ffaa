"""Render a dialogue once from the point of view of each of its speakers.

In a speaker's rendering their own turns are the assistant's and are trained
on; everyone else is a named user; system turns stay system turns. A mask
tells the trained characters from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acadstar.llm.text import let

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NARRATOR = "system"
NAMELESS = "unknown"


def plain(text: Column) -> Column:
    """Text that can't open or close a turn: a space parts the characters of every '<|'."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render(turns: Column, speaker: Column) -> Column:
    """Struct of `text` and `trained` (array of start and end, in characters) for turns with fields role and text."""
    own = lambda t: t["role"] == speaker
    head = lambda t: F.when(own(t), F.lit(f"{OPEN}assistant\n")).when(
        t["role"] == NARRATOR, F.lit(f"{OPEN}system\n")).otherwise(F.concat(F.lit(f"{OPEN}user name="), t["role"], F.lit("\n")))
    made = F.transform(turns, lambda t: F.struct(
        own(t).alias("own"), F.length(head(t)).alias("head"),
        F.concat(head(t), t["text"], F.lit(CLOSE)).alias("text")))

    def masked(m: Column) -> Column:
        # Each turn but the last is followed by a line break.
        start = lambda i: F.aggregate(F.slice(m, F.lit(1), i), F.lit(0), lambda a, t: a + F.length(t["text"]) + 1)
        spans = F.transform(m, lambda t, i: F.when(t["own"], let(start(i), lambda s: F.struct(
            (s + t["head"]).alias("start"), (s + F.length(t["text"])).alias("end")))))
        return F.struct(F.array_join(F.transform(m, lambda t: t["text"]), "\n").alias("text"),
                        F.filter(spans, lambda s: s.isNotNull()).alias("trained"))
    return let(made, masked)


def perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """conv_id, speaker, part, n_turns, text and trained for every speaker of every dialogue.

    Takes conv_id, turn, role and text. A dialogue is rendered whole, as part 0.
    With `part_turns` it is cut into parts that cover so many turn numbers
    each, for rows of bounded size; each part has all system turns. Repeated rows count
    once; turns with the same number follow in the order of role and text. A
    turn without a conv_id or a number is a dialogue of its own. A null role is
    the speaker "unknown", a null text is empty. A dialogue of system turns
    alone has no speaker and is rendered once, with a null speaker.
    """
    alone = F.col("conv_id").isNull() | F.col("turn").isNull()
    said = turns.select(
        "conv_id", "turn", plain(F.coalesce("role", F.lit(NAMELESS))).alias("role"), plain(F.col("text")).alias("text"),
        F.when(alone, F.xxhash64("conv_id", "turn", "role", "text")).otherwise(F.xxhash64("conv_id")).alias("_talk"),
    ).distinct()
    if part_turns:
        said = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long"))
        told = said.where(F.col("role") == NARRATOR).drop("part")
        said = said.unionByName(told.join(said.select("_talk", "part").distinct(), "_talk")).distinct()
    else:
        said = said.withColumn("part", F.lit(0).cast("long"))
    speakers = said.where(F.col("role") != NARRATOR).select("_talk", F.col("role").alias("speaker")).distinct()
    parts = said.groupBy("_talk", "conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return (parts.join(speakers, "_talk", "left")
            .withColumn("_made", render(F.col("turns"), F.coalesce("speaker", F.lit(""))))
            .select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), "_made.*"))
