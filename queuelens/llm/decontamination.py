"""Removal of benchmark passages from training documents.

The benchmark's word n-grams form a hash set that every task holds.  Each task
slides windows over its documents' words, looks them up, verifies the hits word
for word, and reports which words lie inside a benchmark passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.llm.annotate import annotate
from queuelens.llm.text_blocks import hash_words, text_blocks, window_hashes
from queuelens.session import materialize

WINDOW_WORDS = 13
#: Windows held by a task at once (about 100 bytes each); a larger benchmark is scanned for in several passes.
WINDOWS_PER_PASS = 2_000_000
#: A document is contaminated when benchmark passages make up at least one word in this many.
CONTAMINATED_ONE_IN = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

FINDINGS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def words_of(text: str | None) -> list[str]:
    """The normalised words of a text: A-Z lower-cased, split at ASCII punctuation and white space."""
    return _WORD.findall((text or "").translate(_UPPER_TO_LOWER))


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct ``(item, words)`` windows; an item of fewer words, but not none, is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, windows = [], []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = words_of(text)
                for i in range(max(1, len(words) - window + 1) if words else 0):
                    items.append(item)
                    windows.append(" ".join(words[i : i + window]))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.string())], ["item", "words"])

    columns = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return columns.filter("item IS NOT NULL").mapInArrow(cut, "item string, words string").distinct()


class _Windows:
    """Benchmark windows by text, with the hashes of their word sequences for a first test."""

    def __init__(self, rows: list) -> None:
        self.items: dict[str, set[str]] = {}
        for row in rows:
            self.items.setdefault(row["words"], set()).add(row["item"])
        texts = pa.array(list(self.items), pa.string())
        lengths, hashes = [], []
        for _, data, offsets in text_blocks(texts):
            words, first = hash_words(data, offsets)
            for a, b in zip(first[:-1], first[1:], strict=True):
                lengths.append(int(b - a))
                hashes.append(window_hashes(words[a:b], int(b - a))[0])
        by_length = np.array(lengths, dtype=np.int64)
        all_hashes = np.array(hashes, dtype=np.uint64)
        self.hashes = {int(n): np.sort(all_hashes[by_length == n]) for n in np.unique(by_length)}
        self.filters = {n: _bitmap(hashes) for n, hashes in self.hashes.items()}

    def candidates(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of a block that seem to hold a window."""
        rows = []
        for length, known in self.hashes.items():
            found = window_hashes(words, length)
            at = np.flatnonzero(self.filters[length][found >> np.uint64(64 - _BITMAP_BITS)])
            at = at[np.isin(found[at], known)]
            row = np.searchsorted(first, at, side="right") - 1
            rows.append(row[at + length <= first[row + 1]])
        return np.unique(np.concatenate(rows)) if rows else np.empty(0, dtype=np.int64)

    def verify(self, text: str) -> tuple[list[dict[str, int]], list[str]]:
        """Word ranges inside windows, merged, and the items that the windows belong to."""
        words = words_of(text)
        found: list[tuple[int, int]] = []
        items: set[str] = set()
        for length in self.hashes:
            for i in range(len(words) - length + 1):
                owners = self.items.get(" ".join(words[i : i + length]))
                if owners:
                    found.append((i, i + length))
                    items |= owners
        return merge_spans(found), sorted(items)


_BITMAP_BITS = 22


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """Marks the leading bits of the hashes, to rule most windows out with one look-up."""
    marks = np.zeros(1 << _BITMAP_BITS, dtype=bool)
    marks[hashes >> np.uint64(64 - _BITMAP_BITS)] = True
    return marks


def merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The union of half-open word ranges as ascending, separate ranges."""
    merged: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"first": first, "end": end})
    return merged


def _scan(docs: DataFrame, text_col: str, kept: list[str], rows: list) -> DataFrame:
    """``row`` (a struct of the kept columns) with what the windows in ``rows`` hit in its text."""
    windows = docs.sparkSession.sparkContext.broadcast(_Windows(rows))

    def scan(texts: pa.Array) -> list[pa.Array]:
        known = windows.value
        counts = np.zeros(len(texts), dtype=np.int64)
        spans: list[list] = [[] for _ in range(len(texts))]
        items: list[list] = [[] for _ in range(len(texts))]
        for row, data, offsets in text_blocks(texts):
            words, first = hash_words(data, offsets)
            counts[row : row + len(offsets) - 1] = np.diff(first)
            for i in known.candidates(words, first):
                spans[row + i], items[row + i] = known.verify(texts[row + int(i)].as_py())
        return [pa.array(counts), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))]

    return annotate(docs, text_col, kept, FINDINGS, scan)


def _annotate(
    docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, kept: list[str], window: int, per_pass: int
) -> DataFrame:
    """``row`` (a struct of the kept columns) with its findings, which it carries from pass to pass.

    Each pass but the last is written, so that no task holds the windows of two.
    """
    windows = benchmark_windows(benchmark, item_col, text_col, window)
    passes = max(1, -(-windows.count() // per_pass))
    if passes == 1:
        return _scan(docs, text_col, kept, windows.collect())
    share = F.pmod(F.xxhash64("words"), F.lit(passes))
    none = [F.array().cast(FINDINGS[c].dataType).alias(c) for c in ("spans", "items")]
    found = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"), *none)
    for k in range(passes):
        scanned = _scan(found, "text", ["row", "text", "spans", "items"], windows.filter(share == k).collect())
        found = scanned.select(
            "row.row",
            "row.text",
            "n_words",
            _merged(F.concat("row.spans", "spans")).alias("spans"),
            F.array_sort(F.array_union("row.items", "items")).alias("items"),
        )
        if k < passes - 1:
            found = materialize(found, "benchmark-pass")
    return found.drop("text")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW_WORDS,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """One row per document: its words, the word ranges inside benchmark windows, and the items they come from.

    Returns ``<id_col>, n_words, spans, items``.  Null, empty and wordless texts have no words
    and no hits.  Repeated texts are judged alike, a passage shared by several items counts for
    each, and items with a null id are left out.  An empty benchmark hits nothing.  Only the
    named columns are read.

    The windows are counted first.  As many as ``windows_per_pass`` are sent to the tasks
    at once; for a larger benchmark the documents are scanned once per share of the windows,
    and the findings of each row are united.
    """
    columns = docs.select(id_col, text_col)
    found = _annotate(columns, benchmark, text_col, item_col, [id_col], window, windows_per_pass)
    return found.select("row.*", "n_words", "spans", "items")


def _merged(spans: Column) -> Column:
    """The union of word ranges found in several passes, as ascending, separate ranges."""
    empty = F.array().cast("array<struct<first:long,end:long>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
        touches = F.when(F.size(done) == 0, F.lit(False)).otherwise(span["first"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(touches, joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def hit_words() -> Column:
    """How many words of a document lie inside benchmark passages."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def is_contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (hit_words() > 0) & (hit_words() * CONTAMINATED_ONE_IN >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns; clean ones are left alone."""
    found = _annotate(docs, benchmark, text_col, "item_id", docs.columns, WINDOW_WORDS, WINDOWS_PER_PASS)
    return found.filter(~is_contaminated()).select("row.*")


def cut_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts (a null text stays null).

    A passage goes from its first to its last word; punctuation around it stays.
    """
    found = _annotate(docs, benchmark, text_col, "item_id", docs.columns, WINDOW_WORDS, WINDOWS_PER_PASS)

    def cut(text: str | None, passages: list) -> str | None:
        if not passages:
            return text
        words = [m.span() for m in _WORD.finditer(text.translate(_UPPER_TO_LOWER))]
        kept, at = [], 0
        for passage in passages:
            kept.append(text[at : words[passage["first"]][0]])
            at = words[passage["end"] - 1][1]
        return "".join(kept) + text[at:]

    cleaned = F.udf(cut, "string")(F.col(f"row.{text_col}"), "spans")
    return found.select(*(cleaned.alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns))
