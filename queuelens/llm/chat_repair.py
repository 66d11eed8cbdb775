"""Finds faults in conversations and the cheapest edits that make user and assistant alternate again.

What matters of a turn for the edits is one symbol: the initial of its role, and whether it must
go or is cut short.  Conversations with equal symbols are solved once.  For the rest the symbols are
compressed by Re-Pair: the most frequent pair of neighbours becomes a new symbol, a rule, again and
again.  Each rule has one matrix with the least cost from each state of the dialogue to each other
one, made from those of its two halves by min-plus multiplication.  An entry also holds its edits as
a rope, which shares the ropes of the halves, so long conversations need no copying.

Edits are written as ``K`` (keep), ``D`` (delete), ``R`` (change the role to user or assistant)
and ``I`` (insert an empty message).
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States of a dialogue: nothing yet, then after a system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What a user or assistant message leads to; only one of the two is legal in each state.
REPLY = (USER, USER, ASSISTANT, USER)
#: The inserted messages that end a dialogue properly.
ENDING = (0, 2, 1, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A turn that must go.  The other symbols are role initials, in upper case when the text is cut short.
GONE = "d"
OTHER = "x"

#: A pair becomes a rule if it occurs this often in a batch, and a batch has no more rules than this.
PAIR_USES = 8
RULES = 500

_WHITE = " \t\n\x0b\x0c\r"
#: The edits that concern one turn; insertions at the end belong to the last one.
_STEPS = re.compile(r"I*[DKR](?:I+$)?")
_FOUND = "conv_id long, symbols string, gaps long, blank long, duplicate long, truncated long, illegal long"
_MESSAGES = "conv_id long, number long, role string, text string"

Rope = str | tuple["Rope", "Rope"]
#: For each pair of states that a stretch of turns can lead from and to: cost and edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += part[::-1]


def _cheapest(options: Iterable[tuple[int, Rope]]) -> tuple[int, Rope]:
    """The cheapest option, of equals the one whose edits come first in the alphabet.

    Different edits of the same turns differ before either ends, as the last letter always concerns a turn.
    """
    best, *others = options
    for option in others:
        if option[0] < best[0]:
            best = option
        elif option[0] == best[0]:
            a, b = next(((a, b) for a, b in zip(_letters(option[1]), _letters(best[1]), strict=False) if a != b), ("", ""))
            if a < b:
                best = option
    return best


def _after(state: int, initial: str) -> int | None:
    """The state after a message of this role, or None where it is out of turn."""
    if initial == "s":
        return SYSTEM if state == START else None
    reply = REPLY[state]
    return reply if ROLES[reply][0] == initial else None


def turn_matrix(symbol: str) -> Matrix:
    """All ways to deal with one turn, with messages inserted before it or not."""
    options: dict[tuple[int, int], list[tuple[int, Rope]]] = {}
    for state in range(4):
        now = state
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            options.setdefault((state, now), []).append((cost + DELETE, f"{edits}D"))
            if symbol != GONE:
                stays = cost + TRUNCATED * symbol.isupper()
                options.setdefault((state, REPLY[now]), []).append((stays + REROLE, f"{edits}R"))
                kept = _after(now, symbol.lower())
                if kept is not None:
                    options.setdefault((state, kept), []).append((stays, f"{edits}K"))
            now = REPLY[now]
    return {way: _cheapest(found) for way, found in options.items()}


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """The matrix of two stretches in a row."""
    options: dict[tuple[int, int], list[tuple[int, Rope]]] = {}
    for (a, b), (cost, edits) in first.items():
        for c in range(4):
            if (b, c) in second:
                more, rest = second[b, c]
                options.setdefault((a, c), []).append((cost + more, (edits, rest)))
    return {way: _cheapest(found) for way, found in options.items()}


def compress(sequences: list[str]) -> tuple[list[np.ndarray], list[str | tuple[int, int]]]:
    """Re-Pair: the sequences as numbers of symbols, and the symbols: a letter, or a rule for two earlier ones."""
    letters = sorted(set("".join(sequences)))
    number = {letter: i + 1 for i, letter in enumerate(letters)}
    symbols: list[str | tuple[int, int]] = ["", *letters]
    text = np.array([number.get(letter, 0) for letter in "\n".join(sequences)], dtype=np.int64)
    for _ in range(RULES):
        size = len(symbols)
        inside = (text[:-1] > 0) & (text[1:] > 0)
        uses = np.bincount((text[:-1] * size + text[1:])[inside], minlength=1)
        pair = int(uses.argmax())
        if uses[pair] < PAIR_USES:
            break
        a, b = divmod(pair, size)
        at = np.flatnonzero((text[:-1] == a) & (text[1:] == b))
        if a == b:
            begins = np.concatenate(([True], np.diff(at) > 1))
            run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        text[at] = size
        text = np.delete(text, at + 1)
        symbols.append((a, b))
    cuts = np.flatnonzero(text == 0)
    return [part[part > 0] for part in np.split(text, cuts)], symbols


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """For each sequence of symbols the least cost and the edits, the first ones in the alphabet of equals."""
    if not sequences:
        return []
    compressed, symbols = compress(sequences)
    matrices: list[Matrix] = [{}]
    for symbol in symbols[1:]:
        matrices.append(turn_matrix(symbol) if isinstance(symbol, str) else multiply(matrices[symbol[0]], matrices[symbol[1]]))
    found = []
    for sequence in compressed:
        best: dict[int, tuple[int, Rope]] = {state: (INSERT * n, "I" * n) for state, n in enumerate(ENDING)}
        for symbol in sequence[::-1].tolist():
            options: dict[int, list[tuple[int, Rope]]] = {}
            for (a, b), (cost, edits) in matrices[symbol].items():
                options.setdefault(a, []).append((cost + best[b][0], (edits, best[b][1])))
            best = {state: _cheapest(ways) for state, ways in options.items()}
        found.append((best[START][0], "".join(_letters(best[START][1]))))
    return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows of longs and strings in batches of a few megabytes."""
    fields = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, schema.split(", "))])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

    waiting: list[tuple] = []
    size = 0
    for row in rows:
        waiting.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size > 1 << 22 or len(waiting) == 10_000:
            yield batch(waiting)
            waiting, size = [], 0
    if waiting:
        yield batch(waiting)


def judge_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``fault``, the first that a turn has, or null.

    ``blank`` has nothing but white space, ``duplicate`` repeats the role and text of an earlier turn, and
    ``truncated`` doesn't end in a full stop, exclamation or question mark.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    inked = F.rtrim("text", F.lit(_WHITE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return turns.select("conv_id", "turn", role, text).withColumn(
        "fault",
        F.when(inked == "", "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.right(inked, F.lit(1)).isin(".", "!", "?"), "truncated"),
    )


def _in_order(judged: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, by turn.  Of equal turns, the repeated one comes last."""
    repeated = F.coalesce(F.col("fault") == "duplicate", F.lit(False))
    return judged.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", F.xxhash64("text"), repeated)


def _read_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The symbols of each conversation and the number of its faults, from its turns in order."""

    def read() -> Iterator[tuple]:
        for conversation, turns in groupby(_rows(batches), key=itemgetter(0)):
            symbols, faults = [], Counter()
            before = first = last = None
            for _, turn, initial, fault in turns:
                if turn is not None and turn != last:
                    first = turn if first is None else first
                    last = turn
                    faults["turns"] += 1
                faults[fault] += 1
                faults["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                symbol = initial if initial in ("s", "u", "a") else OTHER
                symbols.append(GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
            gaps = 0 if first is None else last - first + 1 - faults["turns"]
            yield conversation, "".join(symbols), gaps, *(faults[f] for f in ("blank", "duplicate", "truncated", "illegal"))

    return _batches(read(), _FOUND)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequences = batch["symbols"].to_pylist()
        yield from _batches(((s, *found) for s, found in zip(sequences, cheapest_edits(sequences), strict=True)), "symbols string, cost long, audit string")


def find_edits(judged: DataFrame) -> DataFrame:
    """For each conversation of judged turns its number of faults, and ``cost`` and ``audit`` of the cheapest edits.

    ``gaps`` counts the turn numbers that are missing, and ``illegal`` the neighbours whose roles don't follow each
    other.  After the edits a conversation is empty, or pairs of a user and an assistant message, with at most a system
    message before them.  A kept or changed turn whose text is truncated costs 5; ``audit`` has a letter for each edit.

    One task reads the turns of a conversation, without their texts, and holds a letter for each.
    """
    columns = _in_order(judged).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    found = materialize(columns.mapInArrow(_read_symbols, _FOUND), "chat-symbols")
    solved = found.select("symbols").distinct().mapInArrow(_solve, "symbols string, cost long, audit string")
    return found.join(materialize(solved, "chat-edits"), "symbols").drop("symbols")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The messages of each conversation after its edits, which come before its turns."""
    for conversation, group in groupby(rows, key=itemgetter(0)):
        _, _, _, edits = next(group)
        number, state = 0, START
        for (_, _, role, text), steps in zip(group, _STEPS.findall(edits), strict=True):
            for step in steps:
                if step == "D":
                    continue
                state = _after(state, role[:1]) if step == "K" else REPLY[state]
                yield conversation, number, role if step == "K" else ROLES[state], "" if step == "I" else text
                number += 1


def _with_edits(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, is_turn, role, text``: for each conversation its edits as a text, then its turns."""
    turns = judged.withColumn("is_turn", F.lit(True))
    first = edits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    return _in_order(turns.unionByName(first, allowMissingColumns=True), "is_turn").select("conv_id", "is_turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The messages of repaired conversations: ``conv_id, number, role, text``, numbered from 0.

    ``turns`` has ``conv_id`` (a long that isn't null), ``turn`` (long), ``role`` and ``text``; other columns are ignored.
    A null role or text counts as empty, and a null turn comes first.  Turns of one number are ordered by role and text.
    Where all turns are deleted, a conversation has no rows.
    """
    judged = materialize(judge_turns(turns), "judged-turns")
    return _with_edits(judged, find_edits(judged)).mapInArrow(lambda batches: _batches(_repaired(_rows(batches)), _MESSAGES), _MESSAGES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest() -> Iterator[tuple]:
        for conversation, messages in groupby(_repaired(_rows(batches)), key=itemgetter(0)):
            found = hashlib.sha256()
            for _, number, role, text in messages:
                found.update(f"{'\n' if number else ''}{role}:{text}".encode())
            yield conversation, found.hexdigest()

    return _batches(digest(), "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``find_edits`` for each ``conv_id`` of ``conversations``, with a digest of the repaired messages.

    The digest is taken of ``role:text`` of each message, a line break between two.  A conversation without turns
    has no faults, no edits and the digest of nothing.
    """
    judged = materialize(judge_turns(turns), "judged-turns")
    edits = materialize(find_edits(judged), "edits")
    digests = _with_edits(judged, edits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    report = conversations.select("conv_id").distinct().join(edits, "conv_id", "left").join(digests, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))
