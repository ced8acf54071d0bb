"""Chat transcripts rebuilt from event logs and formatted for training.

A log row is an event on one message of a conversation: ``message`` (the
whole text), ``delta`` (a streamed piece that is appended), ``edit`` (a new
text), ``regenerate`` (the text starts afresh; deltas follow) or ``turn`` (a
finished message of its own).  The log is partitioned by conversation, sorted
by sequence and folded into final messages as it streams by, so one shuffle
is enough and memory holds one message, not a conversation.

A rendered turn is ``<turn>role</role>text</turn>``.  Where a role or text
holds one of these marks itself, a backslash after its ``<`` breaks the mark,
and every backslash is doubled, so the original can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<turn>", "</role>", "</turn>")
TURN = re.compile(r"<turn>(.*?)</role>(.*?)</turn>", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def turn_events(turns: DataFrame) -> DataFrame:
    """One ``turn`` event per row of a table of finished turns
    (``conv_id``, ``turn``, ``role``, ``text``).

    Rows with the same turn number are turns of their own, in order of role
    and text; a missing number comes first.
    """
    turn = F.col("turn").alias("message")
    return turns.select("conv_id", turn, F.lit(0).alias("seq"), F.lit("turn").alias("kind"), "role", "text")


def fold(events: Iterable[tuple]) -> Iterator[tuple]:
    """``(conv_id, message, role, text)`` of each message, from its events in order."""
    current, last, role, parts = None, None, "", []
    for conv_id, message, *event in events:
        _, kind, new_role, text = event
        if current != (conv_id, message) or kind == "turn":
            if current is not None:
                yield *current, role, "".join(parts)
            current, role, parts = (conv_id, message), "", []
        elif event == last:
            continue
        if kind != "delta":
            parts = []
        parts.append(text or "")
        role = role if new_role is None else new_role
        last = event
    if current is not None:
        yield *current, role, "".join(parts)


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and final ``text`` of each message.

    ``message`` is any sortable value that orders a conversation's messages;
    ``seq`` orders the events.  The text is that of the last event that sets
    it, followed by the deltas after it.  The role is the last one given.  Null
    texts and roles are empty.  An event logged twice under one ``seq`` counts once,
    but each ``turn`` event is a message of its own.

    Each conversation comes out whole, in order, in one partition.
    """

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = []

        def rows() -> Iterator[tuple]:
            for batch in source:
                types[:] = [batch.schema.field(c).type for c in ("conv_id", "message", "role", "text")]
                yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

        def packed(messages: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*messages, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "message", "role", "text"])

        done, chars = [], 0
        for message in fold(rows()):
            done.append(message)
            chars += len(message[-1])
            if len(done) == 5000 or chars > 4_000_000:
                yield packed(done)
                done, chars = [], 0
        if done:
            yield packed(done)

    log = events.select("conv_id", "message", "seq", "kind", F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = log.repartition("conv_id").sortWithinPartitions(*log.columns)
    return ordered.mapInArrow(batches, log.select("conv_id", "message", "role", "text").schema)


def escaped(text: Column) -> Column:
    """``text`` with every backslash doubled and every mark broken by one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in MARKS:
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<", "<\\")))
    return text


def formatted(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Each message as a rendered turn with its loss mask.

    ``formatted`` holds the turn; a conversation's text is its turns in order
    of ``message``.  ``loss_start`` and ``loss_end`` (code points within the
    turn) mark the text to learn, that of ``learned_role``; elsewhere they are equal.
    """
    head = F.concat(F.lit("<turn>"), escaped(F.col("role")), F.lit("</role>"))
    body = escaped(F.col("text"))
    table = messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
    learned = F.when(F.col("role") == learned_role, F.length("body")).otherwise(0)
    return table.select(
        "conv_id",
        "message",
        F.concat("head", "body", F.lit("</turn>")).alias("formatted"),
        F.length("head").alias("loss_start"),
        (F.length("head") + learned).alias("loss_end"),
    )


def read_back(formatted_text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation or a part of whole turns."""
    return [tuple(ESCAPED.sub(r"\1", part) for part in turn) for turn in TURN.findall(formatted_text)]


def digests(turns: DataFrame) -> DataFrame:
    """Checks of each formatted conversation, read back from its text and loss mask.

    ``n_turns``; ``turns_sha256`` of role, newline, text, newline per turn;
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, without
    escapes; ``formatted_chars``.  ``turns`` has each conversation in order in
    one partition, as ``final_messages`` leaves it.  Turns stream through, so
    a long conversation takes no more memory than a short one.
    """

    def batches(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in source:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or conv_id != current["conv_id"]:
                    if current is not None:
                        done.append(finished(current))
                    current = new_digest(conv_id)
                add_turn(current, *turn)
            yield pa.RecordBatch.from_pylist(done, DIGEST)
            done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([finished(current)], DIGEST)

    return turns.select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_end").mapInArrow(
        batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def new_digest(conv_id: int | None) -> dict:
    return {
        "conv_id": conv_id,
        "n_turns": 0,
        "turns_sha256": hashlib.sha256(),
        "loss_chars": 0,
        "loss_sha256": hashlib.sha256(),
        "formatted_chars": 0,
    }


def add_turn(digest: dict, text: str, loss_start: int, loss_end: int) -> None:
    for role, said in read_back(text):
        digest["n_turns"] += 1
        digest["turns_sha256"].update(f"{role}\n{said}\n".encode())
    learned = ESCAPED.sub(r"\1", text[loss_start:loss_end])
    digest["loss_chars"] += len(learned)
    digest["loss_sha256"].update(learned.encode())
    digest["formatted_chars"] += len(text)


def finished(digest: dict) -> dict:
    return {k: v.hexdigest() if k.endswith("sha256") else v for k, v in digest.items()}


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a table of finished turns and return each conversation's checks."""
    return digests(formatted(final_messages(turn_events(conversations))))
