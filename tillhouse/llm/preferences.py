"""Preference pairs for training on chosen and rejected conversations.

The turns that both conversations begin with are rendered once as the prompt. What follows
in each is a completion, with a mask of the characters that the assistant wrote: only those
count in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn reads ``BEGIN role LINE text END``; the end mark is learned with the assistant's text.
BEGIN, LINE, END = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations: its prompt and two masked completions.

    ``turns`` needs ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and ``text``; other
    columns, other sides and rows without ``pair_id`` are ignored. Turns are ordered by number; equal rows count
    once, and different ones of one number follow each other by role and text. A null role or text is rendered
    as an empty one, and differs from it.

    Returns ``pair_id``, ``n_prompt_turns``, ``prompt``, ``chosen`` and ``rejected`` (completions), and
    ``chosen_mask`` and ``rejected_mask``: arrays of ``start`` and ``end`` in code points of the completion, end
    exclusive. A conversation that is absent, or is the beginning of the other, has an empty completion.
    """
    sides = ("chosen", "rejected")
    turn = F.struct("turn", F.struct("role", "text").alias("said"))
    known = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(*sides))
    pairs = known.groupBy("pair_id").agg(*(F.array_sort(F.collect_set(F.when(F.col("side") == s, turn))).alias(s) for s in sides))
    pairs = pairs.select("pair_id", *(F.transform(s, lambda t: t["said"]).alias(s) for s in sides))

    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter), lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("n_prompt_turns", F.when(first_difference > 0, first_difference - 1).otherwise(shorter))
    after = {s: F.slice(s, F.col("n_prompt_turns") + 1, F.size(s)) for s in sides}
    return pairs.select(
        "pair_id",
        "n_prompt_turns",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("n_prompt_turns")), _rendered), "").alias("prompt"),
        *(F.array_join(F.transform(after[s], _rendered), "").alias(s) for s in sides),
        *(_mask(after[s]).alias(f"{s}_mask") for s in sides),
    )


def _opening(said: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.coalesce(said["role"], F.lit("")), F.lit(LINE))


def _rendered(said: Column) -> Column:
    return F.concat(_opening(said), F.coalesce(said["text"], F.lit("")), F.lit(END))


def _mask(turns: Column) -> Column:
    """Where the trained role's texts and end marks lie in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, said: Column) -> Column:
        end = state["at"] + F.length(_rendered(said))
        span = F.struct((state["at"] + F.length(_opening(said))).alias("start"), end.alias("end"))
        trained = said["role"].eqNullSafe(F.lit(TRAINED_ROLE))
        return F.struct(end.alias("at"), F.when(trained, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda s: s["spans"])
