"""Vector codes against plain Lloyd rounds on Python integers."""

from __future__ import annotations

import math
import random

import pytest

from queuelens.llm import vector_codes
from queuelens.llm.vector_codes import ENTRIES, PARTS, ROUNDS, compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, vector string, code string"


def plain(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[bytes, int]], list[list[list[int]]]]:
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // PARTS
    parts = {i: [v[p * size : p * size + size] for p in range(PARTS)] for i, v in whole.items()}
    books = [[parts[i][p] for i in list(parts)[:ENTRIES]] for p in range(PARTS)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(ROUNDS):
        for p, book in enumerate(books):
            members: dict[int, list[list[int]]] = {}
            for v in parts.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, found in members.items():
                book[k] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    best = {i: [nearest(v[p], books[p]) for p in range(PARTS)] for i, v in parts.items()}
    return {i: (bytes(k for _, k in found), sum(d for d, _ in found)) for i, found in best.items()}, books


@pytest.mark.parametrize(("count", "spread"), [(700, 0.05), (300, 1.0), (5, 0.3)])
def test_same_as_plain_rounds(spark, monkeypatch, count, spread):
    rng = random.Random(count)
    centres = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(6)]
    vectors = {i: [rng.gauss(x, spread) for x in rng.choice(centres)] for i in range(10, 10 + count)}
    same = vectors[12]
    rows = [(i, v, i % 3, "clash", "clash") for i, v in vectors.items()] + [(5_000 + i, same, None, None, None) for i in range(400)]
    odd = [(1, None, 1, None, None), (2, [None] * 32, 1, None, None), (3, [math.nan] * 32, 1, None, None), (4, [math.inf] * 32, 1, None, None)]
    monkeypatch.setattr(vector_codes, "TREE_POINTS", 256)
    coded, books = compress_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(3))
    stored = {r["vec_id"]: r["embedding"] for r in spark.createDataFrame(rows, VECTORS).collect()}
    expected, expected_books = plain(stored)
    assert books.tolist() == expected_books
    found = coded.select("row.*", coded["code"].alias("bytes"), "error").collect()
    assert {r["vec_id"]: (bytes(r["bytes"]), r["error"]) for r in found} == expected and len(found) == len(rows)


def test_no_vectors_and_uneven_lengths(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", "")], VECTORS))
    assert coded.collect() == [] and books.size == 0
    coded, books = compress_vectors(spark.createDataFrame([(1, [0.5] * 3, 1, "", ""), (2, [0.5] * 9, 1, "", ""), (3, [], 1, "", "")], VECTORS))
    assert books.shape == (8, 3, 2) and {r["error"] for r in coded.collect()} == {0}
