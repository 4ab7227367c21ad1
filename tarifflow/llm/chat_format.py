"""Conversations as one training string each, built from Spark expressions only.

A conversation's turns are collected as structs and sorted; neighbouring turns
of one role form a block; blocks and their texts are joined by array functions:

    <|turn user|>text<|end|><|turn assistant|>text<|more assistant|>next text<|end|>

``<|more ...|>`` separates texts of the same block.  Markers begin with ``<|``,
and inside texts every ``<|``, ``<&|``, ``<&&|`` ... gets one more
``&``, so no text can forge a marker and ``unescaped`` gives it back exactly.
In roles ``&`` and ``|`` become ``&a`` and ``&p``.

``segments`` is the same string in parts with a flag: only assistant texts are
trained on, not markers.  A conversation is one value of the result and must
fit into a task's memory; different conversations are independent.

Defined results: rows with equal turn numbers are ordered by role and text,
null first, and all kept; a null text is an empty one, a null role an empty
role; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(&*)\|", r"<&$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<&(&*)\|", r"<$1|")


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, formatted and segments from rows of conv_id, turn, role and text."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", filled("role"), filled("text")))).alias("turns"))
    # Each turn beside its neighbours' roles: a block begins and ends where the role changes.
    roles, none = F.col("turns.role"), F.array(F.lit(None).cast("string"))
    beside = turns.select("conv_id", F.arrays_zip(
        roles.alias("role"), F.col("turns.text").alias("text"),
        F.slice(F.concat(none, roles), F.lit(1), F.size("turns")).alias("before"),
        F.slice(F.concat(roles, none), F.lit(2), F.size("turns")).alias("after")).alias("turns"))

    def parts(t: Column) -> Column:
        part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        name = F.replace(F.replace(t["role"], F.lit("&"), F.lit("&a")), F.lit("|"), F.lit("&p"))
        opening = F.concat(F.when(t["before"].eqNullSafe(t["role"]), "<|more ").otherwise("<|turn "), name, F.lit("|>"))
        closing = F.when(t["after"].eqNullSafe(t["role"]), "").otherwise("<|end|>")
        return F.array(part(opening, F.lit(False)), part(escaped(t["text"]), t["role"] == TRAINED_ROLE),
                       part(closing, F.lit(False)))

    segments = beside.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted string, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|"), lambda p: (p != "") & (p != "end|>"))

    def turn(piece: Column) -> Column:
        name = F.substring_index(piece, "|>", 1)
        role = F.replace(F.replace(F.substr(name, F.lit(6)), F.lit("&p"), F.lit("|")), F.lit("&a"), F.lit("&"))
        return F.struct(role.alias("role"), unescaped(F.substr(piece, F.length(name) + 3)).alias("text"))

    return F.transform(pieces, turn)


def trained_text(segments: Column) -> Column:
    """All text that is trained on, as it was before formatting, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")
