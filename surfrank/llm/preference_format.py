"""Formats pairs of a chosen and a rejected conversation for preference training.

The turns that both share from the start are rendered once, as the prompt. What follows is
rendered for each side as a completion whose parts say whether they are trained on: the
assistant's own words and turn ends are, role headers and other speakers are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _conversations(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row for each conversation, with its turns in order; repeated rows count once."""
    clean = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))  # text can't forge a turn
    role = F.coalesce("role", F.lit("user"))
    rows = turns.select(F.col(key), F.struct("turn", role.alias("role"), clean.alias("text")).alias("t")).distinct()
    said = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(key).agg(said.alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _end(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(CLOSE))


def _completion(turns: Column) -> Column:
    """The parts of the turns in order, each with ``train``."""
    part = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    parts = F.transform(
        turns,
        lambda t: F.array(part(_head(t), F.lit(False)), part(_end(t), t["role"] == "assistant"), part(F.lit("\n"), F.lit(False))),
    )
    return F.flatten(parts)


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Returns (key, n_prompt_turns, prompt, chosen, rejected, usable), one row for each key in both tables.

    Both tables hold turns: key, turn, role, text. Turns are ordered by number, then role and
    text; a null number comes first, a null role is the user, a null text is empty. The
    completions are arrays of (text, train), and ``prompt`` followed by their texts is the
    whole conversation. ``usable`` is false if a side has nothing left to train on.
    """
    pairs = _conversations(chosen, key, "yes").join(_conversations(rejected, key, "no"), key)
    same = F.zip_with("yes", "no", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("yes")).cast("int")
    rest = lambda side: F.slice(F.col(side), F.col("n_prompt_turns") + 1, F.size(side))
    turns = F.transform(F.slice("yes", F.lit(1), F.col("n_prompt_turns")), lambda t: F.concat(_head(t), _end(t), F.lit("\n")))
    trained = lambda side: F.exists(F.col(side), lambda part: part["train"])
    return (
        pairs.withColumn("n_prompt_turns", shared)
        .select(
            key,
            "n_prompt_turns",
            F.array_join(turns, "").alias("prompt"),
            _completion(rest("yes")).alias("chosen"),
            _completion(rest("no")).alias("rejected"),
        )
        .withColumn("usable", trained("chosen") & trained("rejected"))
    )
