"""Training rows from pairs of a preferred and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, LEARNED_ROLE = "<|im_start|>", "<|im_end|>\n", "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), _body(turn))), "")


def _learned(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what assistants say."""
    def step(done: Column, turn: Column) -> Column:
        start = done["end"] + F.length(_head(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        own = F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False))
        return F.struct(end.alias("end"), F.when(own, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("end"), none.alias("spans")), step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render the turns that both conversations share once, and each one's rest as a completion.

    Takes ``pair_id``, ``chosen`` and ``rejected``: arrays of ``(role, text)`` in
    order; other columns are ignored.  Returns ``pair_id``, ``shared_turns``,
    ``prompt``, ``chosen``, ``rejected``, and ``chosen_mask`` and
    ``rejected_mask``: the spans of the completions to learn from, which are the
    assistants' words with their end mark.  Turns are equal when role and text
    are, null equalling null.  A null conversation has no turns.  Equal
    conversations give two empty completions.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    rows = pairs.select("pair_id", F.coalesce("chosen", none).alias("a"), F.coalesce("rejected", none).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(
        x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]) & x.isNotNull() & y.isNotNull(), F.lit(False)))
    differs = F.array_position(F.concat(same, F.array(F.lit(False))), False).cast("int")
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    return (rows.withColumn("shared_turns", differs - 1)
            .select("pair_id", "shared_turns", F.slice("a", 1, F.col("shared_turns")).alias("shared"), rest("a").alias("a"), rest("b").alias("b"))
            .select("pair_id", "shared_turns", _render(F.col("shared")).alias("prompt"), _render(F.col("a")).alias("chosen"),
                    _render(F.col("b")).alias("rejected"), _learned(F.col("a")).alias("chosen_mask"), _learned(F.col("b")).alias("rejected_mask")))
