"""Chat transcripts as training text, in DataFrame operations only.

A conversation becomes one text. Messages that follow each other in the same role
are merged into one turn, and control strings frame each turn and keep its
messages apart::

    <turn user>
    Hello<turn+>
    Is anyone there?</turn>
    <turn assistant>
    Yes.</turn>

Text that looks like a control string gets one backslash more after its ``<``, so
a message can neither open nor close a turn, and reading back takes that
backslash away again. All other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def format_chats(conversations: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and its ``segments``.

    The segments, joined, are the formatted text; ``train`` marks those that the
    loss counts, the messages of ``trained_role``. Messages are ordered by
    ``turn``, equal turns by role and text. A row given twice is said twice. NULL
    text and NULL roles count as empty; rows without ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    said = F.struct(
        F.col("turn"),
        F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("train"),
    )
    said = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))
    text_of = lambda kind: F.array_join(F.col("segments.text"), "").alias(kind)
    return said.withColumn("turns", merged_turns()).select("conv_id", F.flatten(F.transform("turns", _segments)).alias("segments")).select(
        "conv_id", text_of("formatted"), "segments"
    )


def merged_turns(said: str = "said") -> Column:
    """The array of messages ``said`` as an array of turns, each the array of neighbouring messages of one role.

    A turn is cut out between two changes of the role, so every message is copied
    once, however long the conversation.
    """
    role = lambda i: F.get(said, i)["role"]
    places = F.filter(F.sequence(F.lit(0), F.size(said)), lambda i: ~role(i - 1).eqNullSafe(role(i)))
    turn = lambda start, end: F.slice(said, start + 1, end - start)
    return F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), turn)


def _segments(turn: Column) -> Column:
    """The text of one turn in segments: its frame, its messages and what keeps them apart."""
    segment = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    head = F.concat(F.lit("<turn "), F.get(turn, F.lit(0))["role"], F.lit(">\n"))
    messages = F.transform(
        turn, lambda m, i: F.array(segment(F.when(i == 0, head).otherwise("<turn+>\n"), F.lit(False)), segment(m["text"], m["train"]))
    )
    return F.concat(F.flatten(messages), F.array(segment(F.lit("</turn>\n"), F.lit(False))))


def read_back(formatted: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""

    def messages(turn: Column) -> Column:
        role = F.url_decode(F.substring_index(turn, ">", 1))
        texts = F.split(F.regexp_replace(turn, r"^[^>]*>\n|</turn>\n", ""), r"<turn\+>\n")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    parts = F.split(formatted, "<turn ")
    return F.flatten(F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), messages))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted text says when read back, to compare copies of a dataset.

    ``turns_sha256`` covers role and text of every message, ``loss_sha256`` the
    text that is trained on.
    """
    chats = format_chats(conversations).select(
        "conv_id",
        "formatted",
        read_back(F.col("formatted")).alias("said"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["train"]), lambda s: unescaped(s["text"])), "").alias("loss"),
    )
    spoken = F.array_join(F.transform("said", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
