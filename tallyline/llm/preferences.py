"""Preference pairs as training examples: one prompt, two completions.

The turns that a chosen and a rejected conversation share at the start are
rendered once, as the prompt. What follows in each is its completion, with the
ranges of characters that the model is trained on: what the assistant says,
with the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, AFTER_ROLE, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's (role, text) in turn order.

    A null role or text is empty. Turns with equal numbers are ordered by role
    and text, and rows equal in all of them count once; rows without a
    ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(
                t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(TURN_END))), "")


def _trained_ranges(turns: Column) -> Column:
    """(start, end) code points of the rendered ``turns`` to train on."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["role"]) + len(TURN_START) + len(AFTER_ROLE)
        end = start + F.length(t["text"]) + len(TURN_END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            t["role"] == TRAINED_ROLE, F.concat(state["out"], own))
            .otherwise(state["out"]).alias("out"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("out")), add,
                       lambda state: state["out"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """``pair_id, shared_turns, prompt, chosen, chosen_mask, rejected,
    rejected_mask`` from ``pair_id, chosen, rejected`` (arrays of role, text).

    Equal conversations give two empty completions, and conversations that
    differ from the first turn on an empty prompt. A null conversation has no
    turns. Every row gives one row; other columns are ignored.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    pairs = pairs.select("pair_id", F.coalesce("chosen", none).alias("a"),
                         F.coalesce("rejected", none).alias("b"))
    # Past the end of the shorter one a turn is null, and equal to nothing.
    same = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & x.eqNullSafe(y))
    first = F.array_position(F.concat(same, F.array(F.lit(False))), False)
    pairs = pairs.withColumn("shared_turns", (first - 1).cast("int"))
    after = {side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in "ab"}
    return pairs.select(
        "pair_id", "shared_turns", _rendered(F.slice("a", 1, F.col("shared_turns"))).alias("prompt"),
        _rendered(after["a"]).alias("chosen"), _trained_ranges(after["a"]).alias("chosen_mask"),
        _rendered(after["b"]).alias("rejected"), _trained_ranges(after["b"]).alias("rejected_mask"))
