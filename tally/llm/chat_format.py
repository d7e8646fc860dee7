"""Conversations with typed content parts as training text with a loss mask.

A turn is written as ``<|im_start|>role``, a line feed, its content and
``<|im_end|>`` with a line feed. Control strings start with ``<|``. In a text every
``<`` is followed by a backslash, so no text can spell one, even across two parts,
and taking the backslashes out gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Kinds of parts that stand for something outside the text.
ATTACHMENTS = ("image", "audio", "document")


def escape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def escape_role(role: Column) -> Column:
    """As in a text; besides, a role must not hold the line feed that ends it."""
    return F.replace(escape_text(role), F.lit("\n"), F.lit("<n"))


def unescape_role(role: Column) -> Column:
    return unescape_text(F.replace(role, F.lit("<n"), F.lit("\n")))


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.cast("string").alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(0).cast("long").alias("tokens"),
        )
    )


def _visit(part: Column) -> Column:
    """A part as it stands in the formatted text."""
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
    return F.when(part["kind"].isin(*ATTACHMENTS), placeholder).otherwise(
        escape_text(F.coalesce(part["text"], F.lit("")))
    )


def format_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    learned_role: str = "assistant",
) -> DataFrame:
    """Writes each conversation as one text, in order of its turns.

    ``parts`` is an array of structs ``kind, text, ref, tokens``. Text parts are
    escaped; image, audio and document parts become placeholders in their place, and
    any other kind counts as text. Returns a row per conversation: its id,
    ``segments`` (an array of ``text`` and ``loss``, which is true for what the
    ``learned_role`` says; joined they are the formatted text), ``formatted``,
    ``attachments`` (kind, reference and tokens in order of their placeholders) and
    ``attachment_tokens`` (tokens that all placeholders expand to).

    Null roles and texts are empty, null parts are left out, turns without a number
    come last, and equal turn numbers are ordered by role and content. Rows without a
    conversation id form one conversation. A conversation is one value of the result,
    so it must fit into a task.
    """
    parts = F.filter(F.coalesce(parts_col, F.expr("array()").cast(turns.schema[parts_col].dataType)), lambda p: p.isNotNull())
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    turn = F.struct(
        F.col(turn_col).isNull().alias("unnumbered"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(
            F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENTS)),
            lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")),
        ).alias("attachments"),
    )
    said = turns.groupBy(F.col(conversation_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(t["content"], t["role"] == learned_role),
            segment(F.lit(END), F.lit(False)),
        )

    return (
        said.withColumn("segments", F.flatten(F.transform("turns", written)))
        .withColumn("attachments", F.flatten(F.transform("turns", lambda t: t["attachments"])))
        .select(
            conversation_col,
            "segments",
            F.array_join("segments.text", "").alias("formatted"),
            "attachments",
            F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))
            ).alias("attachment_tokens"),
        )
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        begin = F.length(role) + 2
        text = F.substring(piece, begin, F.length(piece) - begin + 1 - len(END))
        return F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_text(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats text-only turns and sums up what can be read back from the result.

    ``turns`` has the columns ``conv_id, turn, role, text``. The digests cover role and
    text of every turn, each followed by a line feed, and all text under the loss mask.
    """
    formatted = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    read = formatted.withColumn("turns", parse_conversation(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("segments"))
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
