"""Training text from logs of chat events.

A chat service logs what happens to each message: streamed deltas, edits, regenerated
answers. The log is folded into the final messages, and each conversation is rendered
with a template that marks its turns. Control strings inside a text are escaped, so no
text can end its turn or pose as another; the escape can be undone exactly. A loss mask
names the characters to train on: the assistant's texts and nothing between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
#: Strings that a tokenizer or reader of the template takes for marks.
CONTROL = ("<s>", END, HEAD, BODY)
_CONTROL = r"([<\[])(?=/?s>|/?INST\])"

EVENTS_DDL = "conv_id long, seq long, message long, role string, kind string, text string"


def escape(text: Column) -> Column:
    """Double each backslash and put one after the first character of control strings."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: what each message finally says.

    ``events`` has ``conv_id, seq, message, role, kind, text``. In the order of ``seq``, a
    'delta' adds its text, an 'edit' replaces all text so far by its own, and
    'regenerate' discards all text so far. A null text adds nothing, a null role counts
    as an empty one. Superseded events are dropped before anything is put together."""
    starts = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    last = F.max(starts).over(Window.partitionBy("conv_id", "message"))
    live = events.withColumn("last", last).where(F.col("last").isNull() | (F.col("seq") >= F.col("last")))
    said = F.struct("seq", F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"))
    return live.groupBy("conv_id", "message").agg(
        F.coalesce(F.max("role"), F.lit("")).alias("role"),
        F.array_join(F.array_sort(F.collect_list(said))["text"], "").alias("text"),
    )


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_mask`` for each conversation, messages in order.

    ``loss_mask`` lists ``start, end`` (end exclusive, in characters of ``formatted``) of
    each non-empty text of ``trained_role``. A conversation becomes one value, so it must
    fit in memory."""
    before = F.concat(F.lit(HEAD), escape(F.col("role")), F.lit(BODY))
    parts = messages.select("conv_id", "message", "role", before.alias("head"), escape(F.col("text")).alias("body"))
    length = F.length("head") + F.length("body") + len(END)
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(length).over(so_far) - len(END)
    turn = F.struct("message", F.concat("head", "body", F.lit(END)).alias("piece"), "role", (F.col("end") - F.length("body")).alias("start"), "end")
    turns = parts.withColumn("end", end).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    trained = F.filter("turns", lambda t: (t["role"] == trained_role) & (t["end"] > t["start"]))
    return turns.select(
        "conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_mask"),
    )


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    pieces = F.split(formatted, END)
    turn = lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(HEAD) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, BODY) + len(BODY), F.length(p))).alias("text"),
    )
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def masked_text(formatted: str, mask: str) -> Column:
    """All text under the loss mask, unescaped."""
    under = lambda m: unescape(F.substring(F.col(formatted), (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int")))
    return F.array_join(F.transform(mask, under), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format all conversations and report what their formatted text holds, read back
    from it: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    out = format_conversations(final_messages(events))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = out.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns("formatted").alias("turns"), masked_text("formatted", "loss_mask").alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
