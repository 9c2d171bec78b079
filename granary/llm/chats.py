"""Chat formatting: conversations rebuilt from their event logs and rendered as marked turns.

A log says what happened to a conversation, in order of ``seq``:

- ``message`` opens a message with a role and the first part of its text;
- ``delta`` adds a streamed part;
- ``edit`` replaces the text;
- ``regenerate`` starts the message anew and drops every later one.

``target`` names the message by its number in the conversation, from 1; null is the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LOG = "conv_id, seq, event, target, role, text"


def as_log(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"),
                        F.lit(None).cast("long").alias("target"), "role", "text")


def final_messages(log: DataFrame) -> DataFrame:
    """The messages that stand at the end of each log: conv_id, message, role, text.

    Null text counts as empty, a null role as ``user``. Events of equal ``seq`` follow each
    other by event, role and text; rows that are equal count each. Events before a
    conversation's first message, or for a message it does not have, are passed over.
    """
    conversation = Window.partitionBy("conv_id")
    order = [F.col(c).asc_nulls_first() for c in ("seq", "event", "role", "text")]
    log = log.select(*LOG.split(", ")).repartition("conv_id")
    opens = F.when(F.col("event") == "message", 1).otherwise(0)
    log = (log.withColumn("step", F.row_number().over(conversation.orderBy(*order)))
           .withColumn("opened", F.sum(opens).over(conversation.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("message", F.when(F.col("event") == "message", F.col("opened")).otherwise(F.coalesce("target", "opened"))))
    anew = F.col("event") != "delta"
    part = F.struct("step", F.coalesce("text", F.lit("")).alias("text"))
    messages = log.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("event") == "message", F.coalesce("role", F.lit("user")))).alias("role"),
        F.min("step").alias("first_step"),
        F.max(F.when(anew, F.col("step"))).alias("from_step"),
        F.collect_list(F.when(F.col("event") == "regenerate", F.col("step"))).alias("cuts"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    ).where("role is not null")
    started_anew = F.when(F.size("cuts") > 0, F.struct("message", "first_step", "cuts"))
    standing = (messages.withColumn("restarts", F.sort_array(F.collect_list(started_anew).over(conversation)))
                .where(~dropped(cuts_that_count(F.col("restarts")), F.col("message"), F.col("first_step"), F.lit(None))))
    text = F.array_join(F.transform(F.filter("parts", lambda p: p["step"] >= F.col("from_step")), lambda p: p["text"]), "")
    return standing.select("conv_id", "message", "role", text.alias("text"))


def dropped(cuts: Column, message: Column, first_step: Column, by: Column) -> Column:
    """Whether an earlier message was started anew after this one began (and before step ``by``, if any)."""
    return F.exists(cuts, lambda c: (c["message"] < message) & (c["step"] > first_step) & F.coalesce(c["step"] < by, F.lit(True)))


def cuts_that_count(restarts: Column) -> Column:
    """The steps at which a message was started anew while it still stood: an array of message and step.

    ``restarts`` has the messages that were, in order, with all such steps. Only earlier
    messages can have dropped one, and theirs are known when its turn comes.
    """
    def add(known: Column, m: Column) -> Column:
        valid = F.filter(m["cuts"], lambda step: ~dropped(known, m["message"], m["first_step"], step))
        return F.concat(known, F.transform(valid, lambda step: F.struct(m["message"].alias("message"), step.alias("step"))))

    return F.aggregate(restarts, F.array().cast("array<struct<message: bigint, step: int>>"), add)


def escaped(text: Column) -> Column:
    r"""A text in which no control string can occur: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    r"""A role on one line: a backslash becomes ``\b``, a line break ``\n``."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(log: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Each conversation as one string with a loss mask: conv_id, formatted, segments.

    ``formatted`` has ``<|im_start|>role``, the text and ``<|im_end|>`` for every turn.
    ``segments`` cuts it into (text, loss); ``loss`` marks the texts of ``learned_role``.
    A conversation of which no message stands has no row.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(
        segment(F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n")), F.lit(False)),
        segment(escaped(F.col("text")), F.col("role") == learned_role),
        segment(F.lit(END), F.lit(False)))
    turns = final_messages(log).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", turn.alias("turn")))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: t["turn"]))
    return (turns.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        return F.struct(
            unescaped_role(F.substring(part, F.lit(len(START) + 1), head - len(START) - 1)).alias("role"),
            unescaped(F.substring(part, head + 1, F.char_length(part))).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(log: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of each
    turn), loss_chars, loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return (format_conversations(log)
            .select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("learned"), F.char_length("formatted").alias("chars"))
            .select("conv_id",
                    F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
