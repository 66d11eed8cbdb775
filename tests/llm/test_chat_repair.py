"""Conversation repair against a search through all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from queuelens.llm import chat_repair
from queuelens.llm.chat_repair import cheapest_edits, compress, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, fault string, audit string"
LEGAL = re.compile(r"(s?(ua)+)?")


def all_edits(symbols: str) -> tuple[int, str]:
    """The cheapest edits by trying every choice for every turn, with up to two insertions at each place."""
    choices = []
    for symbol in symbols:
        late = 5 * symbol.isupper()
        ways = [(2, "D", "")]
        if symbol != "d":
            ways += [(late, "K", symbol.lower()), (1 + late, "R", "u"), (1 + late, "R", "a")]
        choices.append(ways)
    inserts = [(5 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]
    best = None
    for turns in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(symbols) + 1):
            steps = [step for pair in zip(added, (*turns, (0, "", "")), strict=True) for step in pair]
            if LEGAL.fullmatch("".join(roles for _, _, roles in steps)):
                option = sum(cost for cost, _, _ in steps), "".join(edits for _, edits, _ in steps)
                best = option if best is None else min(best, option)
    return best


def test_cheapest_edits():
    rng = random.Random(5)
    sequences = ["".join(p) for n in (1, 2) for p in itertools.product("suaxSUAXd", repeat=n)]
    sequences += ["".join(rng.choices("suaxSUAXd", k=3)) for _ in range(60)] + ["uaSu", "uuuu", "aaua"]
    assert cheapest_edits(sequences) == [all_edits(s) for s in sequences]


def test_rules_spell_the_sequences_and_change_no_result(monkeypatch):
    rng = random.Random(6)
    sequences = ["".join(rng.choices(["ua", "u", "a", "d", "U", "uaua", "s"], k=rng.randint(1, 40))) for _ in range(200)] + ["u" * 1_001, "ua" * 20_000]
    compressed, symbols = compress(sequences)
    assert len(symbols) > 20 and len(compressed[-1]) < 100

    def spell(symbol: int) -> str:
        found = symbols[symbol]
        return found if isinstance(found, str) else spell(found[0]) + spell(found[1])

    assert ["".join(map(spell, s.tolist())) for s in compressed] == sequences
    with_rules = cheapest_edits(sequences)
    monkeypatch.setattr(chat_repair, "RULES", 0)
    assert cheapest_edits(sequences) == with_rules
    assert with_rules[-1] == (0, "K" * 40_000)


@pytest.fixture(scope="module")
def turns():
    chats = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Yes?")],
        2: [(None, "user", "One."), (3, "user", "One."), (3, "assistant", "cut off"), (7, "assistant", " \n\t")],
        3: [(0, None, None)],
        4: [(0, "user", "Only a question?")],
        5: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3_000)],
        6: [(0, "user", "Same."), (0, "user", "Same."), (1, "assistant", "é" * 200_000 + "!")],
    }
    return [(conversation, *turn, "clash", "clash") for conversation, rows in chats.items() for turn in rows]


def test_report(spark, turns):
    frame = spark.createDataFrame(turns, TURNS).repartition(4)
    chats = spark.createDataFrame([(i,) for i in range(8)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_report(frame, chats).collect()}
    assert len(found) == 8

    def row(i: int) -> tuple:
        return tuple(found[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    assert row(0) == row(7) == (0, 0, 0, 0, 0, 0, "")
    assert row(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert row(3) == (0, 1, 0, 0, 0, 2, "D")
    assert row(4) == (0, 0, 0, 0, 0, 2, "D")
    assert row(5) == (0, 0, 0, 0, 0, 0, "K" * 3_000)
    assert row(6) == (0, 0, 1, 0, 1, 2, "KDK")
    # turn 3 has two rows, the assistant's first
    assert row(2) == (3, 1, 1, 1, 0, 8, "DDDD")

    repaired: dict[int, list[tuple]] = {i: [] for i in range(8)}
    for r in sorted(repair_conversations(frame).collect()):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert [role for role, _ in repaired[1]] == ["system", "user", "assistant"] and not repaired[3]
    for i, messages in repaired.items():
        assert LEGAL.fullmatch("".join(role[0] for role, _ in messages))
        text = "\n".join(f"{role}:{text}" for role, text in messages)
        assert found[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair_conversations(empty).collect() == [] and repair_report(empty, empty).collect() == []
