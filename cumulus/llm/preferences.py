"""Renders chosen and rejected conversations as one prompt with two completions.

The turns that both conversations begin with are the prompt and are rendered once. What follows in
each is its completion, with the places in it that a model should learn: the answers of the
assistant, not what others say in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render_turn(turn: Column) -> Column:
    """One turn as text: its role in a header, its words, and an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render_turn), "")


def trained_spans(turns: Column) -> Column:
    """(start, end) in characters of the trained parts of ``render(turns)``, with their end marks."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(render_turn(turn))
        header = F.length(F.coalesce(turn["role"], F.lit("unknown"))) + 5
        span = F.array(F.struct((state["at"] + header).cast("int").alias("start"), (end - 1).cast("int").alias("end")))
        trained = turn["role"].eqNullSafe(F.lit(TRAINED_ROLE))
        return F.struct(end.cast("int").alias("at"), F.when(trained, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def gather_turns(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``id`` and ``turns``, an array of (role, text) by turn number.

    Repeated rows are kept once. Turns with the same number are ordered by role and text, null first.
    Rows without an id belong to no conversation and are left out.
    """
    turns = turns.filter(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("said"))
    said = F.array_sort(F.collect_set("said"))
    return turns.groupBy("id").agg(F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).withColumnRenamed("id", id)


def format_preferences(pairs: DataFrame, id: str = "conv_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Every pair as ``prompt``, ``chosen`` and ``rejected`` texts and the trained spans of both.

    ``chosen`` and ``rejected`` are arrays of (role, text). ``prompt_turns`` says how many turns they
    share from the start; the last turn of the shorter one is never shared, so both completions have
    text. Turns are equal if role and text are, where null equals null.

    A null conversation counts as one without turns; its completion is empty and there is no prompt.
    Equal conversations differ in nothing a model could prefer and are returned with ``prompt_turns``
    one below their length. Repeated rows and null ids are rendered like any other row. Other columns
    of ``pairs`` are not read.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select(F.col(id), F.coalesce(F.col(chosen), empty).alias("a"), F.coalesce(F.col(rejected), empty).alias("b"))
    shorter = F.greatest(F.least(F.size("a"), F.size("b")) - 1, F.lit(0))
    same = F.zip_with(F.slice("a", 1, shorter), F.slice("b", 1, shorter), lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    cut = sides.withColumn("n", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = [F.slice(c, F.col("n") + 1, F.size(c)) for c in ("a", "b")]
    split = cut.select(id, F.col("n").alias("prompt_turns"), F.slice("a", 1, F.col("n")).alias("shared"), rest[0].alias("a"), rest[1].alias("b"))
    return split.select(
        id,
        "prompt_turns",
        render(F.col("shared")).alias("prompt"),
        render(F.col("a")).alias("chosen"),
        render(F.col("b")).alias("rejected"),
        trained_spans(F.col("a")).alias("chosen_spans"),
        trained_spans(F.col("b")).alias("rejected_spans"),
    )
