"""Format conversations for training, with a mask of the text to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_break|>"


def escape(text: Column) -> Column:
    """Put a backslash into everything that looks like a control string, so that ``<|`` only occurs in real ones."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation with its turns as one string.

    Turns are sorted by number; neighbours of one role share a block
    ``<|im_start|>role``, newline, texts with ``<|im_next|>`` between them,
    ``<|im_end|>``, newline.  Control strings inside texts and roles are escaped,
    and a newline in a role becomes ``<|im_break|>``, so ``read_turns`` gives the
    turns back.

    Returns the id, ``formatted`` and ``segments``: the same string in parts,
    each with ``learn`` true if it is text of the role ``learn``.  A NULL role or
    text counts as empty.  Turns with equal numbers are sorted by role and text,
    repeated rows stay repeated, and NULL is a conversation like any other.
    The conversation is the unit of the result, so it must fit in memory.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_column).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def parts(turn: Column, place: Column) -> Column:
        role = F.regexp_replace(escape(turn["role"]), "\n", BREAK)
        joined = (place > 0) & (F.get("turns", place - 1)["role"] == turn["role"])
        last = F.coalesce(F.get("turns", place + 1)["role"] != turn["role"], F.lit(True))
        head = F.when(joined, F.lit(NEXT)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learn"))
        return F.array(part(head, F.lit(False)), part(escape(turn["text"]), turn["role"] == learn),
                       part(F.when(last, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(False)))

    return (sorted_turns.select("id", F.flatten(F.transform("turns", parts)).alias("segments"))
            .select(F.col("id").alias(id_column), F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text`` in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.regexp_extract(block, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)
        name = unescape(F.regexp_replace(role, r"<\|im_break\|>", "\n"))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: str | Column) -> Column:
    """The text under the mask, unescaped and joined without anything between."""
    learned = F.filter(segments, lambda segment: segment["learn"])
    return F.array_join(F.transform(learned, lambda segment: unescape(segment["text"])), "")
