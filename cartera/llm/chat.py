"""Chat conversations as training text.

A conversation becomes one string in which marks open, separate and close the
turns.  Neighbouring turns of one role share an opening and a closing mark.
Strings in the texts that look like marks, of this template or of other common
ones, get a backslash after their first character, which reading takes out
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows the first character of a control string: <|, <s>, </s>, [INST],
# [/INST], <<SYS>> and <</SYS>>.
_CONTROL_REST = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Mark control strings within a text as ordinary text."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL_REST})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id, formatted`` and ``pieces``, an array of ``text, loss``
    whose texts make up ``formatted``; ``loss`` is true for the assistant's own
    texts, which a model is trained to produce.  NULL texts and roles count as
    empty.  Turns with equal numbers are ordered by role and text, those without
    a number come first.  One conversation is held in one task.
    """
    kind = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", kind.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role_at = lambda i: F.get("turns", i)["role"]
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(t: Column, i: Column) -> Column:
        opens = (i == 0) | (role_at(i - 1) != t["role"])
        closes = (i == F.size("turns") - 1) | (role_at(i + 1) != t["role"])
        opening = F.when(opens, F.concat(F.lit(OPEN), escape(t["role"]), F.lit(BETWEEN))).otherwise(BETWEEN)
        return F.array(
            piece(opening, F.lit(False)),
            piece(escape(t["text"]), t["role"] == TRAINED_ROLE),
            piece(F.when(closes, F.lit(CLOSE)).otherwise(""), F.lit(False)),
        )

    return ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces")).select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of ``role, text``."""
    block = r"\Q" + CLOSE + r"\E"
    part = r"\Q" + BETWEEN + r"\E"
    blocks = F.filter(F.split(formatted, block), lambda b: b != "")

    def turns(b: Column) -> Column:
        parts = F.split(F.substring(b, len(OPEN) + 1, 2**31 - 1), part)
        return F.transform(
            F.slice(parts, F.lit(2), F.size(parts) - 1),
            lambda t: F.struct(unescape(F.element_at(parts, 1)).alias("role"), unescape(t).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def summarize_formatted(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line
    feed for each turn), ``loss_chars`` and ``loss_sha256`` (of the texts to be
    learnt, as they were before formatting) and ``formatted_chars``.
    """
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    learnt = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    read = conversations.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learnt, "").alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
