"""Chats for training, rebuilt from logs of events with DataFrame operations only.

A log has one row per event: ``conv_id``, ``message`` (its place in the
conversation), ``seq`` (order of events), ``kind``, ``role`` and ``text``.  Kinds:

* ``delta`` adds text to the end of the message, as streamed replies arrive,
* ``edit`` replaces the message's text,
* ``regenerate`` empties the message, so that a new reply can stream in.

Events of a message are folded in order into its final text.  Then the messages
of a conversation are rendered one after another as::

    <turn>role
    text
    </turn>

Inside texts, a backslash goes in front of every ``<turn>`` and ``</turn>`` and
of the backslashes before it.  The template's own marks follow a line break, so
they never have a backslash in front, and taking one away again restores
every text exactly.  Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn>)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn>)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id, message, role, text``.

    Events with the same ``seq`` are taken in the order of kind, role and text.
    A null text is empty, a null kind is a ``delta``, and the role is that of
    the message's last event that has one.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0))
    last = F.array_max(resets)
    parts = F.transform(F.slice("log", last + 1, F.size("log")),
                        lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select("conv_id", "message", F.get(roles, F.size(roles) - 1).alias("role"), F.array_join(parts, "").alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``, the segments' texts joined.

    ``segments`` is an array of structs ``text, loss``; ``loss`` marks what the
    model learns to write, the (escaped) texts of the assistant.
    """
    turn = F.struct("message", "role", "text")
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit("<turn>"), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")), F.lit(False)),
        segment(escaped(t["text"]), F.coalesce(t["role"] == "assistant", F.lit(False))),
        segment(F.lit(_END), F.lit(False)))))
    return (turns.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs ``role, text``."""
    turns = F.filter(F.split(formatted, _END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<turn>([^\n]*)\n", 1)).alias("role"),
        unescaped(F.regexp_replace(t, r"^<turn>[^\n]*\n", "")).alias("text")))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Formats conversations and describes the result as read back from it.

    ``conversations`` has a row per turn: ``conv_id, turn, role, text``.  Every
    row becomes a message of its own, also where rows or turn numbers repeat;
    these follow in the order of role and text, and null turns come first.
    """
    same = conversations.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("rows"))
    events = same.select("conv_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("copy"), "turn", "role", "text").select(
        "conv_id", F.struct("turn", "role", F.xxhash64("text").alias("key"), "copy").alias("message"), F.lit(0).alias("seq"),
        F.lit("delta").alias("kind"), "role", "text")
    chats = render_chats(fold_events(events))
    turns = parsed_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return (chats.withColumn("learned", learned)
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
