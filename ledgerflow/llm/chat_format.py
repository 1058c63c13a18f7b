"""Chat transcripts for training, rebuilt from event logs.

A chat service logs what happened, not what a conversation looks like in the end: an
answer arrives in pieces, is thrown away and written anew, a message is
edited. The events of a message are folded in the order of their sequence
numbers into its final text, and the messages of a conversation into one
formatted text with a loss mask.

A fold goes in two steps, first over spans of adjacent sequence numbers, then over the
results of these, so a task reads few rows even for a conversation that holds
much of the log. Folding works in steps because a span needs to pass on only
the text since its last edit or restart, and whether there was one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1024                # sequence numbers folded together at first
TURN, END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat models take for control marks, after their first character.
CONTROL = r"(?:\|im_(?:start|end)\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS\]|</?SYS>>)"
LEARNED = "assistant"      # role whose texts a model learns to write


def escaped(text: Column) -> Column:
    r"""Text in which no control string is left: a backslash follows the first character of each.

    Where backslashes already stand there, one is added, so nothing is ambiguous."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)(?={CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(?={CONTROL})", "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log leaves: conversation_id, message_id, at, role, text.

    ``events`` has conversation_id, message_id, seq, role, kind and text. A
    ``delta`` adds its text to the message, an ``edit`` replaces all of it so far, and
    so does a ``regenerate``, whose text is often empty, as deltas follow. Other
    kinds are ignored. ``at`` is the message's first sequence number and gives its
    place; the role is that of the first event that names one.

    Repeated events count once. Of different events with one sequence number the
    smaller kind, then the smaller text comes first; events without a number come
    before all others. Null texts are empty. A null conversation or message id is
    an id like any other. Other columns are ignored.
    """
    kind = F.col("kind")
    known = events.where(kind.isin("delta", "edit", "regenerate")).select(
        "conversation_id", "message_id", F.coalesce(F.col("seq").cast("bigint"), F.lit(-1)).alias("at"), "role", "kind",
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    event = F.struct("at", "kind", "text", "role")
    keys = ["conversation_id", "message_id"]
    spans = known.groupBy(*keys, F.floor(F.col("at") / SPAN)).agg(F.sort_array(F.collect_list(event)).alias("events"))
    last = lambda of, restarts: F.size(of) - F.array_position(F.reverse(F.transform(of, restarts)), True) + 1
    since = lambda of, restarts: F.when(F.exists(of, restarts), F.slice(of, last(of, restarts).cast("int"), F.size(of))).otherwise(of)
    joined = lambda of: F.array_join(F.transform(of, lambda e: e["text"]), "")
    role = lambda of: F.get(F.filter(F.transform(of, lambda e: e["role"]), lambda r: r.isNotNull()), 0)

    restarts = lambda e: e["kind"] != "delta"
    part = F.struct(F.get("events", 0)["at"].alias("at"), F.exists("events", restarts).alias("restarted"),
                    joined(since(F.col("events"), restarts)).alias("text"), role(F.col("events")).alias("role"))
    messages = spans.select(*keys, part.alias("part")).groupBy(*keys).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return messages.select(*keys, F.get("parts", 0)["at"].alias("at"), role(F.col("parts")).alias("role"),
                           joined(since(F.col("parts"), lambda p: p["restarted"])).alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Conversations for training: conversation_id, segments.

    ``segments`` holds the formatted text in pieces, each with ``loss``: whether a
    model learns to write it. These are the texts of the assistant, without the
    marks around them; :func:`formatted` joins the pieces. Messages follow one
    another by their first sequence number, then by id. In role names, line feeds become blanks.
    See :func:`final_messages` for the log and its odd cases; an empty log gives no rows.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    name = F.translate(escaped(F.coalesce("role", F.lit(""))), "\n", " ")
    head, text = F.concat(F.lit(TURN), name, F.lit("\n")), escaped(F.col("text"))
    pieces = F.when(F.col("role") == LEARNED, F.array(piece(head, False), piece(text, True), piece(F.lit(END), False))).otherwise(
        F.array(piece(F.concat(head, text, F.lit(END)), False)))
    turns = final_messages(events).select("conversation_id", "at", F.struct("at", "message_id", pieces.alias("pieces")).alias("turn"))
    in_order = lambda turns: F.flatten(F.transform(F.sort_array(F.collect_list(turns)), lambda t: t["pieces"]))
    spans = turns.groupBy("conversation_id", F.floor(F.col("at") / SPAN).alias("span")).agg(in_order(F.col("turn")).alias("pieces"))
    return spans.groupBy("conversation_id").agg(in_order(F.struct("span", "pieces")).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, each as its role, a line feed and the message."""
    ended = F.split(text, END.replace("|", r"\|"), -1)
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda turn: unescaped(F.substring(turn, len(TURN) + 1, 1 << 30)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What is read back from formatted conversations: their turns and learned texts as SHA-256 digests, and sizes in characters."""
    turns, learned = read_turns(formatted()), learned_text()
    return conversations.select(
        F.col("conversation_id").alias("conv_id"), F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length(formatted()).cast("bigint").alias("formatted_chars"))
