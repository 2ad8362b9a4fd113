"""Chat training examples: one per assistant reply, with everything before it as context.

A turn is written ``<turn ROLE>TEXT</turn>`` and a line break. Inside roles and
texts ``&``, ``<`` and ``>`` are written as entities, so no text can imitate a
mark, and reading the output back gives the turns exactly.

Each assistant turn yields an example that ends with this turn; only its text
is trainable, from ``loss_start`` over ``loss_chars`` characters. A
conversation that does not end with an assistant turn also yields one example
of all its turns without a trainable part, so no turn is lost.

Turns are ordered by turn number, then role, then text; repeated rows stay.
Null roles and texts count as empty. The examples of a conversation grow with
the square of its number of turns: that is what prefix expansion means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def _format(turn: Column) -> Column:
    return F.concat(F.lit("<turn "), escape(turn["role"]), F.lit(">"), escape(turn["text"]), F.lit(_END))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, n_turns, example, loss_start, loss_chars.

    ``loss_start`` counts characters from 0 and is null without a trainable part.
    """
    turns = (
        conversations.select(
            "conv_id",
            F.struct(
                "turn",
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            ).alias("t"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .select("conv_id", F.col("turns.role").alias("roles"), F.transform("turns", _format).alias("turns"))
    )
    last = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), last), lambda k: (F.get("roles", k - 1) == "assistant") | (k == last))
    each = turns.select("conv_id", "roles", "turns", F.explode(targets).alias("n_turns"))
    is_reply = F.element_at("roles", F.col("n_turns")) == "assistant"
    loss_chars = F.length(F.element_at("turns", F.col("n_turns"))) - len("<turn assistant>" + _END)
    return each.select(
        "conv_id",
        "n_turns",
        F.array_join(F.slice("turns", 1, F.col("n_turns")), "").alias("example"),
        F.when(is_reply, loss_chars).otherwise(0).alias("loss_chars"),
        is_reply.alias("is_reply"),
    ).select(
        "conv_id",
        "n_turns",
        "example",
        F.when(F.col("is_reply"), F.length("example") - len(_END) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
    )


def read_turns(example: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.filter(F.split(example, _END), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substr(F.substring_index(p, ">", 1), F.lit(len("<turn ") + 1))).alias("role"),
            unescape(F.substr(p, F.instr(p, ">") + 1)).alias("text"),
        ),
    )


def read_loss(example: Column, start: Column, chars: Column) -> Column:
    """The trainable text of an example."""
    return F.when(start.isNull(), "").otherwise(unescape(F.substr(example, start + 1, chars)))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples hold, to verify them against the source."""
    turns = read_turns(F.col("example"))
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id",
        "n_turns",
        F.sha2(spoken, 256).alias("turns_sha256"),
        read_loss(F.col("example"), F.col("loss_start"), F.col("loss_chars")).alias("loss"),
        F.length("example").alias("chars"),
    )
    trained = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n_turns", "loss"))), lambda x: x["loss"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max_by("turns_sha256", "n_turns").alias("turns_sha256"),
            trained.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
