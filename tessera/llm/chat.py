"""Rebuild conversations from event logs and render them as training text.

A chat service logs events: a message starts, deltas stream in, an edit replaces the text, a
regeneration discards it and streams anew. Folding a message's events in sequence gives its final
text. Events are grouped by message, not by conversation, so a very long conversation is folded in
many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log with the columns conv_id, message (its
    order in the conversation), seq, kind (start, delta, edit or regenerate), role and text.

    The text is that of the last edit, or nothing after the last start or regenerate, plus all later
    deltas. The first non-null role counts. Null texts and roles count as empty. Events of one message
    with the same seq are one event: if they differ, an edit, start or regenerate goes before a delta,
    then the text that sorts last, then any role before none. An empty log gives no messages.
    """
    event = F.struct("seq", (F.col("kind") != "delta").alias("resets"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    log = log.withColumn("log", F.filter("log", lambda e, i: ~F.get("log", i + 1)["seq"].eqNullSafe(e["seq"]) | (i == F.size("log") - 1)))
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["resets"], i).otherwise(0)))
    kept = F.slice("log", F.col("last") + 1, F.size("log"))
    return (log.withColumn("last", last)
            .select("conv_id", "message", F.coalesce(F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"], F.lit("")).alias("role"),
                    F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")))


def escape(text: Column) -> Column:
    """Text in which no control string can stand; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def render(messages: DataFrame) -> DataFrame:
    """``messages`` with ``formatted``, the turn as training text, and the code points of it that
    bear loss, from ``loss_start`` up to ``loss_end`` (equal unless the assistant speaks).

    A conversation's training text is its formatted messages in order, with nothing between.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    body = escape(F.col("text"))
    return messages.select("*", F.concat(head, body, F.lit(CLOSE + "\n")).alias("formatted"), F.length(head).alias("loss_start"),
                           F.when(F.col("role") == TRAINED_ROLE, F.length(head) + F.length(body)).otherwise(F.length(head)).alias("loss_end"))


_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*)" + re.escape(CLOSE) + r"\n", re.S)


def read_back(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Per conversation, digests of what the formatted turns say when read back.

    Turns stream through in order, and only running digests are held, whatever the length of a
    conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def finish() -> list:
            turns, said, loss_chars, loss, chars = state
            return [current[0], turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current != (conv_id,):
                    if current:
                        done.append(finish())
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_back(formatted)
                trained = unescape(formatted[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(formatted)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finish()))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ship_package(rendered.sparkSession)
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered final messages of an event log; see ``fold_events`` and ``render``."""
    return render(fold_events(events))
