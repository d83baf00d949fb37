"""Rebuilds conversations from their event logs and renders them for training.

A log has streamed pieces of messages, edits and regenerations. Only DataFrame functions are used,
so everything runs inside the JVM.

In the rendered text a turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts a
backslash is put before each backslash and between the two characters ``<|``, so no text can
imitate the template's own marks, and the original comes back by dropping these backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\\n"))


def final_messages(events: DataFrame) -> DataFrame:
    """One row per conversation and message: conv_id, message_id, seq, role, text.

    ``events`` has conv_id, message_id, seq (of any type that can be sorted), kind, role and text.
    A ``delta`` adds its text to the message; an ``edit`` replaces the text so far with its own; a
    ``regenerate`` drops the text so far and starts with its own. A message stands where its first
    event stands. Null texts count as empty, a null or unknown kind as a delta, a null role as the
    empty role; a repeated event counts again. Events of one message with equal seq go by kind and
    text.
    """
    restart = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    event = F.struct("seq", restart.alias("restart"), F.coalesce("text", F.lit("")).alias("text"))
    # A long conversation is spread over tasks by its messages; only finished messages meet again.
    grouped = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("seq"), F.min(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"))).alias("first"),
        F.sort_array(F.collect_list(event)).alias("log"))
    places = F.filter(F.transform("log", lambda e, i: F.when(e["restart"], i + 1).otherwise(0)), lambda i: i > 0)
    last = F.coalesce(F.array_max(places), F.lit(1))
    text = F.array_join(F.transform(F.slice("log", last, F.size("log")), lambda e: e["text"]), "")
    return grouped.select("conv_id", "message_id", "seq", F.col("first.role").alias("role"), text.alias("text"))


def render_chats(events: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted (the rendered text) and pieces, an array of structs
    text and loss whose texts add up to it; ``loss`` marks what a model is trained on, the texts of
    the roles in ``learn_from``.

    See :func:`final_messages` for the events. Messages go by seq, then role and text. A conversation
    becomes one value, so it has to fit into memory; an empty log gives no rows.
    """
    turn = F.struct("seq", "role", "text")
    chats = final_messages(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), _escaped_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(t["text"]).alias("text"), t["role"].isin(*learn_from).alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))))
    chats = chats.select("conv_id", pieces.alias("pieces"))
    return chats.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")


def parsed_turns(formatted: Column) -> Column:
    """The turns of a rendered text, as an array of structs role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    role = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*)\n"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescaped(F.regexp_extract(t, role, 1)).alias("role"), unescaped(F.regexp_replace(t, role, "")).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader finds in rendered conversations: conv_id, n_turns, turns_sha256 (of role, newline,
    text, newline for each turn), loss_chars and loss_sha256 (of the texts to learn from, without a
    separator) and formatted_chars."""
    turns = chats.withColumn("turns", parsed_turns(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
