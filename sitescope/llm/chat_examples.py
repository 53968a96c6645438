"""Training examples from conversations, by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
the reply bears loss.  Turns are framed as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``.  Inside texts the opening ``<|`` of any control string gets a backslash in its
middle (one more if it has some), so that only the template's own marks are control strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations`` (conv_id, turn, role, text): conv_id, example, text, loss_start, loss_length.

    ``loss_start`` (0-based) and ``loss_length`` mark the reply in code points of ``text``.  Turns
    that no reply follows make a last example without loss, so that no turn is lost.  Rows count in
    order of turn, then role, then text, missing values first; repeated rows are repeated turns.  A
    missing role or text is empty.  Other columns are ignored, and an empty table gives no rows.
    Examples repeat their context, so a conversation's output grows with the square of its turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    framed = turns.select("conv_id", F.transform("turns", _framed).alias("turns"))
    example = framed.select("conv_id", "turns", F.posexplode("turns").alias("example", "last"))
    example = example.where(F.col("last.reply") | (F.col("example") == F.size("turns") - 1))
    text = F.array_join(F.transform(F.slice("turns", 1, F.col("example") + 1), lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
    loss = F.when(F.col("last.reply"), F.length("last.body")).otherwise(0)
    return example.select("conv_id", "example", text.alias("text"), loss.alias("loss_length")).select(
        "conv_id", "example", "text", (F.length("text") - len(TURN_END) - F.col("loss_length")).alias("loss_start"), "loss_length"
    )


def _framed(turn: Column) -> Column:
    head = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
    return F.struct(head.alias("head"), escaped(turn["text"]).alias("body"), (turn["role"] == "assistant").alias("reply"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example's text."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        body = F.substring(part, line + 1, F.length(part) - line - len(TURN_END))
        return F.struct(F.url_decode(F.substring(part, F.lit(1), line - 1)).alias("role"), unescaped(body).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Number and SHA-256 of the turns, length and SHA-256 of all text that bears loss, and the length
    of all examples.
    """
    reply = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select("conv_id", "example", "text", F.when(F.col("loss_length") > 0, reply).otherwise("").alias("reply"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = whole.select("conv_id", "loss", "formatted_chars", read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
