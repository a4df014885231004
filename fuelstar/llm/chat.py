"""Chat transcripts as training text with a loss mask, in Spark expressions only.

Turns of a conversation are collected as structs and sorted. Adjacent turns of
one role share a block::

    <|im_start|>role<|im_sep|>text<|im_sep|>text<|im_end|>

A control string inside a role or text gets one backslash more between ``<``
and ``|``, so no text can open or close a block, and reading removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_START, SEPARATOR, BLOCK_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; reversed by ``unescape``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``formatted`` is the text to train on and ``segments`` the same text in pieces of
    ``text`` and ``learned``: the loss covers the pieces marked as learned, which are the
    assistant's texts. Turns are sorted by ``turn`` (nulls first), then role, then text, so
    ties have one order, and repeated rows stay. Null roles and texts count as empty; a null
    ``conv_id`` is a conversation of its own. Further columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Positions at which another role starts to speak, and where the last block ends.
    starts = F.expr("filter(sequence(0, size(turns) - 1), "
                    "i -> i = 0 or turns[i].role != turns[greatest(i - 1, 0)].role)")
    blocks = F.expr("transform(starts, (s, k) -> struct(turns[s].role as role, "
                    "transform(slice(turns, s + 1, coalesce(get(starts, k + 1), size(turns)) - s),"
                    " t -> t.text) as texts))")

    def pieces(block: Column) -> Column:
        learned = block["role"] == LEARNED_ROLE
        texts = F.flatten(F.transform(block["texts"], lambda text: F.array(
            piece(F.lit(SEPARATOR), F.lit(False)), piece(escape(text), learned))))
        head = piece(F.concat(F.lit(BLOCK_START), escape(block["role"])), F.lit(False))
        return F.concat(F.array(head), texts, F.array(piece(F.lit(BLOCK_END), F.lit(False))))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    return sorted_turns.withColumn("starts", starts).withColumn("blocks", blocks) \
        .select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments")) \
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted conversation holds, as an array of ``role, text``."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2_000_000_000)

    def block_turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|im_end\|>\z", ""), r"<\|im_sep\|>")
        return F.transform(F.slice(parts, 2, 2_000_000_000), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turn and loss-mask digests of each formatted conversation, read back from the output,
    to prove that formatting loses nothing."""
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]),
                                       lambda s: unescape(s["text"])), "")
    return read.withColumn("loss_text", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
