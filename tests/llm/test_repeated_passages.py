"""Repeated passages against a version that looks up every window, on invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuelens.llm.repeated_passages import PASSAGE_BYTES, remove_repeated_passages

DOCS = "doc_id long, text string, row string, spans string, kept string"


def invented(rng: random.Random, n: int) -> str:
    return "".join(rng.choices("abcdefgh é", k=n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    passage, line = invented(rng, 900), invented(rng, 150)
    made: list[str | None] = [None, "", "short", "x" * 199, "x" * 200, "ab" * 700, "-" * 3_000]
    made += [invented(rng, 500) + passage[a : a + n] + invented(rng, 70) for a, n in ((0, 900), (0, 199), (300, 205), (301, 260), (690, 210))]
    made += [invented(rng, 300) + line + invented(rng, 300) for _ in range(20)]
    made += [passage, passage, invented(rng, 300_000) + passage]
    around = invented(rng, 100)
    return made + [around + passage[500:640] + tail for tail in (invented(rng, 90), around[:40], around[:39] + "!")]


def looked_up(texts: list[str | None]) -> dict[int, tuple[int, int, bytes]]:
    """Bytes, gaps and kept bytes by counting every window of every text."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[p : p + PASSAGE_BYTES] for text in data for p in range(len(text) - PASSAGE_BYTES + 1))
    found = {}
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for p in range(len(text) - PASSAGE_BYTES + 1):
            if seen[text[p : p + PASSAGE_BYTES]] > 1:
                gone[p : p + PASSAGE_BYTES] = b"\1" * PASSAGE_BYTES
        gaps = sum(1 for k in range(len(text)) if gone[k] and not (k and gone[k - 1]))
        found[i] = (len(text), gaps, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return found


def test_every_repeated_byte_goes_and_no_other(spark, texts):
    docs = spark.createDataFrame([(i, text, "clash", "clash", "clash") for i, text in enumerate(texts)], DOCS).repartition(6)
    rows = remove_repeated_passages(docs).select("row.doc_id", "row.kept", "n_bytes", "n_spans", F.col("kept").alias("rest")).collect()
    assert len(rows) == len(texts) and {r["kept"] for r in rows} == {"clash"}
    assert {r["doc_id"]: (r["n_bytes"], r["n_spans"], bytes(r["rest"])) for r in rows} == looked_up(texts)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).collect() == []
