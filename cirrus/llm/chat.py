"""Conversations rebuilt from their event log and rendered as training text.

A chat service logs what happens to a message: streamed pieces of text, edits and
regenerations. The log is partitioned by conversation, sorted by message and sequence, and
folded message by message, so a task holds one message at a time however long the
conversation is. Each final message is rendered between turn marks; control strings inside
a text are escaped so that the rendering can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings that some chat template reads as a mark. None may appear in a rendered text.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<|eot_id|>",
    "<|begin_of_text|>", "<|end_of_text|>", "<|start_header_id|>", "<|end_header_id|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
LEARNED_ROLE = "assistant"
#: Rendered turns sent back to Spark at a time.
BATCH_CHARS = 1 << 22

_REST = "|".join(re.escape(mark[1:]) for mark in CONTROL_STRINGS)
_PLAIN = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")
_ROLE_ESCAPES = str.maketrans({"\\": r"\\", "\n": r"\n"})


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, escaped ones included."""
    return _PLAIN.sub(r"\1" + r"\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn and the span of its text that the loss covers (empty unless the assistant's)."""
    head = f"{TURN_START}{escape(role.translate(_ROLE_ESCAPES))}\n"
    body = escape(text)
    learned = len(body) if role == LEARNED_ROLE else 0
    return f"{head}{body}{TURN_END}\n", len(head), len(head) + learned


def read_turn(rendered: str) -> tuple[str, str]:
    """Role and text of one marked turn."""
    inner = rendered.removeprefix(TURN_START).removesuffix(f"{TURN_END}\n")
    role, _, text = inner.partition("\n")
    role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))
    return role, unescape(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _folded(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, message, role, text) for each run of events of one message."""
    current = last = None
    role, parts = None, []
    for conversation, message, *event in rows:
        if current != (conversation, message):
            if current:
                yield *current, role or "", "".join(parts)
            current, last, role, parts = (conversation, message), None, None, []
        if event == last:
            continue
        last = event
        _, kind, author, text = event
        role = author if author is not None else role
        if kind in ("edit", "regenerate"):
            parts.clear()
        if text:
            parts.append(text)
    if current:
        yield *current, role or "", "".join(parts)


def render_conversations(events: DataFrame) -> DataFrame:
    """One row per final message: conv_id, message, rendered, loss_start, loss_end.

    ``events`` has conv_id, message (position in the conversation), sequence, event, role and
    text. Events apply in order of sequence: ``delta`` appends its text, ``edit`` replaces
    the text so far, ``regenerate`` starts the text anew; any other event counts as a delta.
    The last role given holds. Loss offsets are characters of ``rendered``.

    Null text adds nothing, a null role is empty. An event delivered twice counts once; events
    that share a sequence number apply in order of name, role and text. Rows without a
    conversation id form one conversation. No events give no rows; other columns are ignored.
    """
    order = ["conv_id", "message", "sequence", "event", "role", "text"]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conversation, message, role, text in _folded(_rows(batches)):
            rendered, start, end = render_turn(role, text)
            out.append((conversation, message, rendered, start, end))
            size += len(rendered)
            if size >= BATCH_CHARS:
                yield _batch(out, RENDERED)
                out, size = [], 0
        yield _batch(out, RENDERED)

    schema = "conv_id bigint, message bigint, rendered string, loss_start int, loss_end int"
    return events.select(order).repartition("conv_id").sortWithinPartitions(order).mapInArrow(render, schema)


RENDERED = pa.schema(
    [("conv_id", pa.int64()), ("message", pa.int64()), ("rendered", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())]
)
SUMMARY = pa.schema(
    [
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What each conversation's rendering holds, read back from it.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (the text under the loss mask, unescaped) and
    formatted_chars. Two tables of renderings agree when their digests do. Digests are
    updated turn by turn; no conversation is held whole.
    """
    order = ["conv_id", "message", "rendered", "loss_start", "loss_end"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, state = [], (), None
        for conversation, _, text, start, end in _rows(batches):
            if current != (conversation,):
                if state:
                    out.append(_summary(current[0], state))
                current, state = (conversation,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, said = read_turn(text)
            learned = unescape(text[start:end])
            state[0] += 1
            state[1].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
            state[2] += len(learned)
            state[3].update(learned.encode("utf-8", "replace"))
            state[4] += len(text)
        if state:
            out.append(_summary(current[0], state))
        yield _batch(out, SUMMARY)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return rendered.select(order).repartition("conv_id").sortWithinPartitions(order).mapInArrow(summarise, schema)


def _summary(conversation: int | None, state: list) -> tuple:
    turns, said, chars, learned, total = state
    return conversation, turns, said.hexdigest(), chars, learned.hexdigest(), total
