"""Training text from chat logs.

A log is a table of events.  Events are dealt out by conversation and message and sorted
by sequence; a single pass folds whole messages, streamed deltas, edits and regenerations into
the final messages and renders each one.  The formatted conversation is the concatenation of its
pieces in order, so that a conversation of any length is never held in memory.

Turn markers are control strings.  Where one stands inside a text it is escaped, reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

PIECES = "conv_id long, position long, part long, formatted string, loss_start long, loss_end long"
REPORT = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)

_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Break up ``<|`` with a backslash, one more than already stands there, so no control string is left."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(role: str, text: str) -> tuple[str, int, int]:
    """One formatted message, and start and end of the part that the loss is computed on."""
    head = f"{TURN_START}{_escape_role(role)}\n"
    body = escape(text)
    trained = len(body) if role == TRAINED_ROLE else 0
    return f"{head}{body}{TURN_END}\n", len(head), len(head) + trained


def read_back(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    role, _, rest = formatted.removeprefix(TURN_START).partition("\n")
    return _unescape_role(role), unescape(rest.removesuffix(f"{TURN_END}\n"))


def _fold(events: Iterator[tuple]) -> Iterator[tuple[int, int | None, int, str, str]]:
    """``conversation, position, part, role, text`` of the final messages, from sorted events.

    An event that begins a message opens a new part; the others change the newest part at their position.
    """
    place, part, role, texts = None, 0, "", None
    for conversation, position, event_role, action, text in events:
        if (conversation, position) != place or action == "message":
            if texts is not None:
                yield *place, part, role, "".join(texts)
            part = part + 1 if (conversation, position) == place and texts is not None else 0
            place, role, texts = (conversation, position), event_role, []
        if action in ("edit", "regenerate"):
            texts = []
        texts.append(text)
    if texts is not None:
        yield *place, part, role, "".join(texts)


def format_chats(events: DataFrame) -> DataFrame:
    """The final messages of chat logs, rendered: ``conv_id, position, part, formatted, loss_start, loss_end``.

    ``events`` has ``conv_id`` (long), ``position`` (of the message in the conversation, long), ``sequence``
    (long), ``role``, ``action`` and ``text``.  Actions are

    * ``message``: a whole message, or the beginning of a streamed one,
    * ``delta``: text to append to it,
    * ``edit``: a text that replaces it,
    * ``regenerate``: discards it; its text, if any, begins the new version.

    A null action counts as ``message``; a null role or text counts as empty.  Two ``message``
    events at one position are two messages, ordered by sequence, then role and text; a null
    position comes first.  ``loss_start`` and ``loss_end`` bound the assistant's own words in ``formatted``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple] = []
        size = 0
        for conversation, position, part, role, text in _fold(rows):
            found.append((conversation, position, part, *render(role, text)))
            size += len(text)
            if size > 1 << 22 or len(found) >= 10_000:
                yield _batch(found, PIECES)
                found, size = [], 0
        if found:
            yield _batch(found, PIECES)

    columns = events.select(
        "conv_id",
        "position",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("action", F.lit("message")).alias("action"),
        F.coalesce("text", F.lit("")).alias("text"),
        "sequence",
    )
    dealt = columns.repartition("conv_id", "position")
    dealt = dealt.sortWithinPartitions("conv_id", "position", "sequence", F.col("action") != "message", "role", "text")
    return dealt.drop("sequence").mapInArrow(run, PIECES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    types = {"long": pa.int64(), "string": pa.string()}
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def check_formatted(pieces: DataFrame) -> DataFrame:
    """Digests of roles, texts and trained text of each conversation, read back from its formatted pieces.

    A conversation is streamed through one task, which holds its running digests only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, turns, trained, counts = None, None, None, [0, 0, 0]

        def row() -> tuple:
            return conversation, counts[0], turns.hexdigest(), counts[1], trained.hexdigest(), counts[2]

        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns is None or conv_id != conversation:
                    if turns is not None:
                        done.append(row())
                    conversation, turns, trained, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text = read_back(formatted)
                turns.update(f"{role}\n{text}\n".encode())
                loss = unescape(formatted[start:end])
                trained.update(loss.encode())
                counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + len(formatted)]
            if done:
                yield _batch(done, REPORT)
        if turns is not None:
            yield _batch([row()], REPORT)

    dealt = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return dealt.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, REPORT)


def format_report(conversations: DataFrame) -> DataFrame:
    """Format a table of ``conv_id, turn, role, text`` and report on each conversation from the output."""
    events = conversations.select(
        "conv_id", F.col("turn").alias("position"), F.col("turn").alias("sequence"), "role", F.lit("message").alias("action"), "text"
    )
    return check_formatted(format_chats(events))
