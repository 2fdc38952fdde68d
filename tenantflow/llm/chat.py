"""Formatting conversations for training: one example per assistant turn.

Each assistant turn becomes an example of its own with all turns before it as context, and only the
reply's text is trained on. Turns after the last reply form an example that trains nothing, so the
examples hold whole conversations.

A turn is written as ``<s>role``, a line feed, the text, ``</s>``. Where a text holds such a mark,
a backslash goes after its ``<``, one more than it may already have; roles are written URL-encoded.
Both can be undone. Null texts and roles are empty. Turns are ordered by number, nulls first;
repeated rows are turns each, ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
REPLY = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", "<$1$2")


def reply_examples(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``<conversation>, example, text, loss_start, loss_end`` from rows of turn, role and text.

    The loss bounds count characters of ``text`` from 0; the end is not included.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n"), escape(t.text), F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1).role == REPLY) | (i == F.size("turns")))
    examples = talks.select(conversation, "turns", written.alias("written"), F.posexplode(ends).alias("example", "last")).select(
        conversation,
        "example",
        F.array_join(F.slice("written", F.lit(1), F.col("last")), "").alias("text"),
        F.get("turns", F.col("last") - 1).alias("target"),
    )
    stop = F.length("text") - len(END)
    trained = F.when(F.col("target.role") == REPLY, F.length(escape(F.col("target.text")))).otherwise(0)
    return examples.select(conversation, "example", "text", (stop - trained).alias("loss_start"), stop.alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns that an example's text was written from: an array of role and text."""
    marked = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            F.url_decode(F.substring_index(t.substr(F.lit(len(START) + 1), F.length(t)), "\n", 1)).alias("role"),
            unescape(t.substr(F.instr(t, "\n") + 1, F.length(t))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their texts alone."""
    loss = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy(conversation).agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda e: e.loss), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.withColumn("turns", read_turns(F.col("text"))).select(
        conversation,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
