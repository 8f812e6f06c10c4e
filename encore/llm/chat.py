"""Rebuild conversations from their event logs and format them for training.

A log has one row for each event of a message: text that streams in, an edit, or
a regeneration.  Folding it gives the messages as they stand at the end.  They
are then rendered with turn marks, between which control strings of the texts
themselves are escaped, and with a loss mask over what the assistant says.

Everything is DataFrame operations: ordering and folding are windows and grouped
aggregation, rendering and parsing are expressions over arrays and strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What an event does to its message.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

START, STOP = "<|im_start|>", "<|im_end|>"


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into the final messages: ``conv_id``, ``turn``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``turn`` (the message's place in its conversation), ``seq`` (order of the conversation's
    events), ``kind``, ``role`` and ``text``:

    * ``delta`` adds its text to the message (any other or no kind does too);
    * ``edit`` replaces the text that the message has so far;
    * ``regenerate`` starts the message anew, and takes back it and all later turns as they are so far.

    A message whose events are all taken back is gone.  Its role is that of its last event.  A null text is empty, null
    turns and sequence numbers come first, and events that tie are taken in the order of kind, role and text.  Rows
    without a ``conv_id`` form one conversation.
    """
    order = [F.col("seq"), F.col("kind"), F.col("role"), F.col("text")]
    later = Window.partitionBy("conv_id").orderBy(*(column.desc() for column in order)).rowsBetween(Window.unboundedPreceding, -1)
    later_here = Window.partitionBy("conv_id", "turn").orderBy(*(column.desc() for column in order)).rowsBetween(Window.unboundedPreceding, -1)
    taken_back = F.min(F.when(F.col("kind") == REGENERATE, F.struct("turn"))).over(later) <= F.struct("turn")
    replaced = F.count_if(F.col("kind") == EDIT).over(later_here) > 0
    kept = (events.select("conv_id", "turn", "seq", "kind", "role", "text", taken_back.alias("back"), replaced.alias("replaced"))
            .where(~F.coalesce("back", F.lit(False)) & ~F.coalesce("replaced", F.lit(False))))
    parts = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    return (kept.groupBy("conv_id", "turn").agg(parts.alias("parts"))
            .select("conv_id", "turn", F.element_at("parts", -1)["role"].alias("role"),
                    F.array_join(F.col("parts.text"), "").alias("text")))


def escaped(text: Column) -> Column:
    """The text without ``<|``: a backslash more than there already are stands between the two signs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def formatted(messages: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted`` and ``loss``, the spans to learn from.

    Each message becomes ``<|im_start|>role``, a line feed, its text and ``<|im_end|>`` with another line feed.  ``loss``
    lists start and stop, in code points, of every text that the assistant says.  Messages go by turn and, where turns
    tie, by role and text; repeated rows are repeated turns.  A null role or text is empty.  A role's line feeds become
    ``<|br|>``.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|br|>"))
    turns = messages.select("conv_id", F.struct("turn", role.alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("m"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("m"))
    head = lambda m: F.concat(F.lit(START), m["role"], F.lit("\n"))
    tail = f"{STOP}\n"

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(head(m))
        stop = start + F.length(m["text"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct((stop + len(tail)).alias("at"),
                        F.when(m["role"] == "assistant", F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("loss"))
    return grouped.select("conv_id", F.array_join(F.transform("m", lambda m: F.concat(head(m), m["text"], F.lit(tail))), "").alias("formatted"),
                          F.aggregate("m", nothing, add)["loss"].alias("loss"))


def parsed(text: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def message(block: Column) -> Column:
        end = F.length(block) - len(STOP) - 1
        line = F.instr(block, "\n")
        role = F.replace(F.substring(block, F.lit(1), line - 1), F.lit("<|br|>"), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(block, line + 1, end - line)).alias("text"))

    return F.transform(blocks, message)


def learnt_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, in order and without escapes."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["stop"] - s["start"]))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format messages and read them back: per conversation its turns, learnt text and length, as counts and digests.

    Each message is taken as a log of a single event, so that logs and finished tables go the same way.
    """
    turns = messages.withColumn("seq", F.struct("turn", "role", "text"))
    # Repeated turns are separate messages, so each gets a place of its own.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("seq"))
    events = turns.select("conv_id", place.alias("turn"), place.alias("seq"), F.lit(DELTA).alias("kind"), "role", "text")
    found = formatted(final_messages(events))
    back = F.transform(parsed(F.col("formatted")), lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n")))
    learnt = learnt_text(F.col("formatted"), F.col("loss"))
    return found.select("conv_id", F.size(back).cast("bigint").alias("n_turns"), F.sha2(F.array_join(back, ""), 256).alias("turns_sha256"),
                        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
