r"""Chat transcripts as training text, with a mask of the text to learn.

A conversation's turns are sorted, adjacent turns of one role are merged into
one block, and the blocks are joined by this template:

    <s>[role]⏎first text[+]second text</s>

Control strings inside texts and roles are made harmless by putting a backslash
after every ``<``, ``[``, ``]`` and backslash, which ``read_turns`` undoes. So a
text that contains ``</s>`` or ``[role]`` can neither end its block nor open one.

Nulls and odd rows: a null text or role counts as empty. Turns sort by number,
null numbers first, then by role and text. Repeated rows are turns of their own.
Extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, BETWEEN, CLOSE = "<s>[", "]\n", "[+]", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[\]])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[\]])\\", "$1")


def _segments(turns: Column, learn: str) -> Column:
    """The pieces of a conversation in order, each marked as learned or not.

    A turn whose role differs from the one before closes that block and opens its
    own; the others continue the block. So each turn is looked at once.
    """
    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def fixed(text: Column) -> Column:
        return piece(text, F.lit(False))

    def of_turn(turn: Column, i: Column) -> Column:
        text = piece(turn["text"], turn["role"] == learn)
        header = fixed(F.concat(F.lit(OPEN), turn["role"], F.lit(AFTER_ROLE)))
        return F.when(i == 0, F.array(header, text)) \
            .when(turn["role"] == F.get(turns, i - 1)["role"], F.array(fixed(F.lit(BETWEEN)), text)) \
            .otherwise(F.array(fixed(F.lit(CLOSE)), header, text))

    return F.concat(F.flatten(F.transform(turns, of_turn)), F.array(fixed(F.lit(CLOSE))))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, segments)`` for every conversation.

    ``segments`` are the pieces of ``formatted`` in order as ``(text,
    learned)``. Those of role ``learn`` are learned, without the template's
    own strings.
    """
    def clean(name: str) -> Column:
        return escape(F.coalesce(F.col(name), F.lit(""))).alias(name)

    gathered = (turns.select("conv_id", F.struct("turn", clean("role"), clean("text")).alias("t"))
                .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    pieces = gathered.select("conv_id", _segments(F.col("turns"), learn).alias("segments"))
    return pieces.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``."""
    blocks = F.split(formatted, CLOSE)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)  # nothing follows the last close

    def turns(block: Column) -> Column:
        header = F.split(block, r"\]\n", 2)
        role = unescape(F.substring(header[0], len(OPEN) + 1, 1 << 30))
        return F.transform(F.split(header[1], r"\[\+\]"), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the mask, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
