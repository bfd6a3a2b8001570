"""Preference pairs for training on comparisons, in DataFrame operations only.

Two conversations of one pair, the preferred and the other, usually open with
the same turns.  These are rendered once as the prompt; what follows on either
side becomes a completion whose pieces say which text carries loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _pieces(turns: Column) -> Column:
    """Two pieces a turn: its header, never trained, and its text with the end mark, trained for the assistant."""
    piece = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(_head(t), F.lit(False)), piece(_body(t), F.coalesce(t["role"] == "assistant", F.lit(False))))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conv_id of two turn tables (conv_id, turn, role, text).

    Returns conv_id, n_prompt_turns, prompt, and chosen and rejected as lists of
    (text, train); joined, a list's texts are the completion.  The prompt is the
    longest run of opening turns with equal role and text on both sides.  A side
    that ends with the prompt, or is missing, has an empty completion.  Turns
    are ordered by turn, then role and text; a null text counts as empty, a null
    role is rendered as "unknown", and turns with a null conv_id form one pair.
    Other columns are ignored, and empty tables give an empty result.
    """
    turns = lambda df, first: df.select("conv_id", F.lit(first).alias("first"), F.struct(
        "turn", "role", F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    side = lambda first: F.array_sort(F.collect_list(F.when(F.col("first") == first, F.col("t"))))
    both = turns(chosen, True).union(turns(rejected, False)).groupBy("conv_id").agg(
        side(True).alias("c"), side(False).alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    same = F.zip_with(F.slice("c", F.lit(1), shorter), F.slice("r", F.lit(1), shorter),
                      lambda a, b: a["role"].eqNullSafe(b["role"]) & (a["text"] == b["text"]))
    first_change = F.array_position(same, False)
    both = both.withColumn("n", F.when(first_change > 0, first_change - 1).otherwise(shorter).cast("int"))
    after = lambda c: _pieces(F.slice(c, F.col("n") + 1, F.size(c)))
    return both.select(
        "conv_id", F.col("n").alias("n_prompt_turns"),
        F.array_join(F.transform(F.slice("c", F.lit(1), F.col("n")), lambda t: F.concat(_head(t), _body(t))), "").alias("prompt"),
        after("c").alias("chosen"), after("r").alias("rejected"))
