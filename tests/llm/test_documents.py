"""Operators on documents against brute-force versions, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelens.llm import decontamination, exact_dedup, quality_model, similarity_join
from queuelens.llm.id_filter import drop_ids
from queuelens.llm.quotient_filter import QuotientFilter, count_sorted, merge

DOCS = "doc_id long, text string, source string, spans string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies in other cases, near copies, short, empty, null and very long ones."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " .,! ", "one", "One", "two words", "é É", "x" * 50_000]
    for _ in range(30):
        base = words(rng, rng.randint(20, 120))
        texts.append(" ".join(base))
        texts += [" ".join(base).upper()] * rng.randint(0, 2)
        for _ in range(rng.randint(0, 3)):
            near = base[:]
            near[rng.randrange(len(near))] = "changed"
            texts.append(", ".join(near))
    texts.append(" ".join(words(rng, 30_000)))
    return [(i, text, None, "clash") for i, text in enumerate(texts)]


def test_exact_copies(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    groups: dict[str, list[int]] = {}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(lower), []).append(doc_id)
    expected = {
        (i, hashlib.sha256(text.encode()).digest(), max(ids), len(ids)) for text, ids in groups.items() for i in ids
    }
    found = exact_dedup.find_copies(docs).collect()
    assert {(r["doc_id"], bytes(r["digest"]), r["keep_id"], r["group_size"]) for r in found} == expected
    assert len(found) == len(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**64, 500, dtype=np.uint64)
    for skipped, leading in ((0, 0), (3, 5)):
        pool = values if not skipped else values >> np.uint64(3) | np.uint64(leading << 61)
        parts = [np.sort(rng.choice(pool, size)) for size in (1, 40, 700)]
        filters = [QuotientFilter.of(*count_sorted(p, np.ones(len(p), dtype=np.int64)), skipped) for p in parts]
        merged = merge(filters, leading)
        expected = np.unique(np.concatenate(parts), return_counts=True)
        assert (merged.fingerprints(leading) == expected[0]).all()
        assert (merged.counts == expected[1]).all()


def shingles(text: str | None) -> frozenset:
    found = decontamination.words_of(text)
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_near_copies_are_those_of_all_pairs(spark, rows):
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    links: dict[int, set[int]] = {i: set() for i in sets}
    for a, b in itertools.combinations(sets, 2):
        union = len(sets[a] | sets[b])
        if union and len(sets[a] & sets[b]) >= 0.8 * union:
            links[a].add(b)
            links[b].add(a)
    classes = {}
    for i in sets:
        if i not in classes:
            group, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo += new
            classes.update(dict.fromkeys(group, min(group)))
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity_join.find_near_copies(docs).collect()}
    assert found == {i: (classes[i], len(links[i])) for i in sets}
    assert {r["doc_id"] for r in similarity_join.drop_near_copies(docs).collect()} == set(classes.values())


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "NODE_SETS", 20)
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 16)
    base = words(random.Random(1), 200)
    texts = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 200, 2)]
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], DOCS)
    found = similarity_join.find_near_copies(docs).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 99)}


def test_repetitions_grow_with_the_recall():
    runs = [similarity_join.repetitions(0.8, recall) for recall in (0.5, 0.9, 0.999)]
    assert runs == sorted(runs)
    assert runs[0] < runs[-1]


@pytest.mark.parametrize("per_pass", [1_000_000, 7])
def test_benchmark_passages(spark, rows, per_pass):
    rng = random.Random(5)
    long_item, short_item = words(rng, 40), words(rng, 6)
    texts = [
        "Intro. " + " ".join(long_item).upper() + " end",
        " ".join([*words(rng, 400), *long_item[:13]]),
        " ".join(words(rng, 30) + short_item + words(rng, 5) + short_item),
        " ".join(long_item[:12]),
    ]
    docs = [*rows, *((1000 + i, text, None, None) for i, text in enumerate(texts))]
    items = [(1, " ".join(long_item)), (2, " ".join(short_item)), (3, None), (4, "..."), (10, " ".join(long_item[5:30]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        found = decontamination.words_of(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i : i + 13]), set()).add(str(item))
    expected = {}
    for doc_id, text, *_ in docs:
        found, hit, owners = decontamination.words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if item_ids := windows.get(tuple(found[i : i + n])):
                    hit |= set(range(i, i + n))
                    owners |= item_ids
        expected[doc_id] = (len(found), len(hit), sorted(owners))
    table = spark.createDataFrame(docs, DOCS)
    found = decontamination.find_benchmark_passages(table, benchmark, windows_per_pass=per_pass)
    got = found.select("doc_id", "n_words", decontamination.hit_words().alias("hit"), "items").collect()
    assert {r["doc_id"]: (r["n_words"], r["hit"], r["items"]) for r in got} == expected
    clean = {i for i, (n, hit, _) in expected.items() if not (hit and 20 * hit >= n)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(table, benchmark).collect()} == clean


def test_several_passes_keep_rows_with_null_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", 7)
    passage, clean = (" ".join(words(random.Random(seed), 30)) for seed in (3, 4))
    docs = spark.createDataFrame([(i, t, None, None) for i in (None, 1, 1) for t in (passage, clean)], DOCS)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark, windows_per_pass=7)
    got = found.select("doc_id", decontamination.hit_words().alias("hit")).collect()
    assert sorted((r["doc_id"] or 0, r["hit"]) for r in got) == [(0, 0), (0, 30), (1, 0), (1, 0), (1, 30), (1, 30)]
    kept = decontamination.drop_contaminated(docs, benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, clean), (1, clean), (1, clean)]


def test_cutting_passages_leaves_the_rest(spark):
    passage = words(random.Random(2), 13)
    docs = spark.createDataFrame([(1, f"Before, {' '.join(passage)}! After.", None, None), (2, None, None, None)], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_benchmark_passages(docs, benchmark).collect()}
    assert cut == {1: "Before, ! After.", 2: None}


def noisy(rng: random.Random) -> tuple[str, int]:
    text = words(rng, rng.randint(5, 80))
    kind = rng.randrange(6)
    if kind == 0:
        return " | ".join(text), 0
    if kind == 1:
        return " ".join(w.upper() + "!!" for w in text), 0
    return " ".join(text).capitalize() + ".", 1


def test_quality_scores_held_out_texts(spark):
    rng = random.Random(11)
    made = [noisy(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, text, None, None) for i, (text, _) in enumerate(made)] + [(900, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(made[:400])] + [(900, None)], "doc_id long, quality int")
    scored = quality_model.score(docs, quality_model.train(docs, labels), ["doc_id"]).select("row.doc_id", "score")
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(scores) == 601
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= quality_model.GOOD_SCORE) == bool(good) for i, (_, good) in enumerate(made) if i >= 400]
    assert sum(right) >= 0.97 * len(right)
    assert quality_model.keep_good(docs, labels).columns == docs.columns


def test_quality_without_two_classes_scores_the_mean(spark):
    docs = spark.createDataFrame([(1, "a text", None, None), (2, "", None, None)], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    scores = quality_model.score(docs, quality_model.train(docs, labels), ["doc_id"]).collect()
    assert len({r["score"] for r in scores}) == 1


def test_dropping_ids(spark):
    docs = spark.range(1000).withColumn("word", F.lit("clash")).withColumnRenamed("id", "doc_id")
    ids = docs.filter("doc_id % 7 = 0").select("doc_id")
    kept = drop_ids(docs, ids, "doc_id")
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(1000) if i % 7]
    assert kept.columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.find_copies(docs).count() == 0
    assert similarity_join.find_near_copies(docs).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark).count() == 0
    assert quality_model.keep_good(docs, labels).count() == 0
