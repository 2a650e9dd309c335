"""Preference pairs as one prompt and two completions, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, pair: str, turn: str, role: str, text: str, name: str) -> DataFrame:
    """The ordered turns of each conversation as one array."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    return turns.groupBy(F.col(pair).alias("pair")).agg(F.transform(
        F.array_sort(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def _completion(turns: Column, common: Column, trained_role: str) -> Column:
    """The turns after the prompt: their text, and whether a model is trained on it."""
    return F.transform(F.slice(turns, common + 1, F.size(turns)), lambda t: F.struct(
        _rendered(t).alias("text"), (t["role"] == trained_role).alias("trained")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "pair_id", turn: str = "turn",
                       role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per pair of conversations: a common prompt and two masked completions.

    ``chosen`` and ``rejected`` have a row per turn.  The turns that both conversations start with
    are rendered once, as ``prompt``.  ``chosen`` and ``rejected`` hold the turns after it as
    segments of ``text`` and ``trained``: false masks the segment in the loss.  ``prompt_turns``
    counts the common turns.

    Turns are ordered by ``turn`` (null first), then role and text, so repeated turn numbers and
    rows have a defined place.  Null roles and texts count as empty.  A conversation without a
    partner under its pair id, null ids included, gives no row.  Equal conversations have empty
    completions.
    """
    both = _conversations(chosen, pair, turn, role, text, "good") \
        .join(_conversations(rejected, pair, turn, role, text, "bad"), "pair")
    shorter = F.least(F.size("good"), F.size("bad"))
    differs = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), False)
    common = F.when(differs > 0, differs.cast("int") - 1).otherwise(shorter)
    both = both.withColumn("common", common)
    n = F.col("common")
    return both.select(
        F.col("pair").alias(pair), n.alias("prompt_turns"),
        F.array_join(F.transform(F.slice("good", 1, n), _rendered), "").alias("prompt"),
        _completion(F.col("good"), n, trained_role).alias("chosen"),
        _completion(F.col("bad"), n, trained_role).alias("rejected"))
