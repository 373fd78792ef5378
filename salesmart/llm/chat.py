"""Chat transcripts as training text, one example for every assistant reply.

Each assistant turn becomes an example of its own: all turns before it are
context and only that reply counts for the loss.  Turns after the last reply
are kept in one more example without a trainable part, so that the whole
conversation can be read back.

A turn is written as `### role`, a new line, the text and `</turn>`.  Where a
text holds the closing mark itself, one backslash more is put before its
slash, and taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)/turn>", r"<$1\\/turn>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\/turn>", r"<$1/turn>")


def _role_line(role: Column) -> Column:
    """A role on one line; backslashes and line breaks in it are spelled out."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: `conv_id, example, formatted, loss_start, loss_chars`.

    `formatted` holds the conversation up to and including the reply, whose
    escaped text lies at `loss_start` (from 0) and is `loss_chars` long.  NULL
    roles and texts count as empty.  Turns are ordered by `turn`, NULL first,
    and turns of equal number by role and text; repeated rows stay.  A
    conversation that does not end with a reply gets a last example with a
    `loss_chars` of 0 and a NULL `loss_start`.
    """
    turns = conversations.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("line"),
    )
    dialogs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    written = dialogs.select(
        "conv_id",
        F.transform(
            "lines",
            lambda line: F.struct(
                (line["role"] == "assistant").alias("reply"),
                F.concat(F.lit("### "), _role_line(line["role"]), F.lit("\n")).alias("head"),
                escape(line["text"]).alias("body"),
            ),
        ).alias("lines"),
    )
    numbered = written.select("conv_id", "lines", F.explode(F.sequence(F.lit(1), F.size("lines"))).alias("example"))
    last = F.element_at("lines", F.col("example"))
    context = F.concat_ws(
        "",
        F.transform(
            F.slice("lines", F.lit(1), F.col("example") - 1),
            lambda line: F.concat(line["head"], line["body"], F.lit(TURN_END)),
        ),
    )
    return (
        numbered.where(last["reply"] | (F.col("example") == F.size("lines")))
        .select("conv_id", "example", context.alias("context"), last.alias("last"))
        .select(
            "conv_id",
            "example",
            F.concat("context", "last.head", "last.body", F.lit(TURN_END)).alias("formatted"),
            F.when(F.col("last.reply"), F.length("context") + F.length("last.head")).alias("loss_start"),
            F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).alias("loss_chars"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(formatted, TURN_END, -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            _role(F.substring_index(part, "\n", 1).substr(F.lit(5), F.length(part))).alias("role"),
            unescape(part.substr(F.instr(part, "\n") + 1, F.length(part))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Returns `conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars`: the turns of the longest example, the trainable texts of
    all examples in order, and the length of all examples together.
    """
    trained = examples.select(
        "conv_id",
        "example",
        "formatted",
        F.coalesce(
            unescape(F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_chars"))), F.lit("")
        ).alias("reply"),
    )
    gathered = trained.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum(F.length("formatted").cast("long")).alias("formatted_chars"),
    )
    turns = gathered.select(
        "conv_id",
        read_turns(F.col("whole")).alias("turns"),
        F.concat_ws("", F.col("replies.reply")).alias("loss"),
        "formatted_chars",
    )
    spelled = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", spelled), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
