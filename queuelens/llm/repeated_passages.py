"""Passages that stand in a corpus more than once, found and removed byte by byte.

The method is distributed prefix doubling: positions are ranked by the string that begins
there, and ranked again by the pair of that rank and what the string grows by, until a string
is unique or has the length of a passage.  Sorting every byte of a corpus is out of reach, so
neighbouring positions share a row:

* The windows of 200 bytes are dealt into blocks of neighbours.  All windows of a block hold the
  same short string, the one with the lowest hash in them.  Equal windows hold equal ones at the
  same place, so they fall into blocks of equal rank.
* A block whose rank is unique holds no repeated window and is dropped.
* A block that equals another one as a whole holds only repeated windows, and is reported.
* Of the rest, one block of each distinct content is cut into smaller blocks.  These have a longer
  string in common, by which they are ranked next, until a block is a single window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.id_filter import join_found, suspects
from queuelens.llm.text_blocks import BLOCK_BYTES, BYTE_VALUE, mix, span_hasher, text_blocks
from queuelens.session import materialize

PASSAGE_BYTES = 200
#: The most windows in a block, round by round.
BLOCK_WINDOWS = (128, 16, 1)

#: ``start`` is the first window of a block of ``count``; its shared string begins ``shift`` bytes later.
#: ``source`` is where the bytes begin that the block was cut from.
_BLOCKS = "id long, source long, start long, count long, shift long, rank long, whole long"
_PLACE = np.uint64((1 << 20) - 1)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys."""
    have = 1
    while 2 * have <= width:
        keys = np.minimum(keys[:-have], keys[have:])
        have *= 2
    rest = width - have
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _first_blocks(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, before: int) -> pa.RecordBatch:
    """The blocks of all windows in some texts, or in one piece of a text with ``before`` bytes before it."""
    width = BLOCK_WINDOWS[0]
    length = PASSAGE_BYTES - width + 1
    hashes = span_hasher(BYTE_VALUE[data])
    shared = hashes(slice(0, len(data) - length + 1), slice(length, None))
    lowest = _lowest((shared & ~_PLACE) | np.arange(len(shared), dtype=np.uint64), width) & _PLACE
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)]
    windows = np.flatnonzero(np.arange(len(lowest)) + PASSAGE_BYTES <= ends)
    at = lowest[windows].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))[: len(at)])
    count = np.diff(np.concatenate((first, [len(at)])))
    start, at = windows[first], at[first]
    row = np.searchsorted(offsets, start, side="right") - 1
    shift = at - start
    whole = mix(hashes(start, start + count - 1 + PASSAGE_BYTES) + (shift * 256 + count).astype(np.uint64))
    place = pa.array(start - offsets[row] + before)
    columns = [pa.array(ids[row]), place, place, pa.array(count), pa.array(shift), _signed(shared[at]), _signed(whole)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _BLOCKS.split(", ")])


def _sampled_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        for row, data, offsets in text_blocks(batch["text"]):
            if len(data) <= BLOCK_BYTES:
                pieces = [(0, data, offsets)]
            else:
                cuts = range(0, len(data), BLOCK_BYTES)
                pieces = [(a, piece := data[a : a + BLOCK_BYTES + PASSAGE_BYTES - 1], np.array([0, len(piece)])) for a in cuts]
            for before, piece, inner in pieces:
                if len(piece) >= PASSAGE_BYTES:
                    yield _first_blocks(ids[row : row + len(inner) - 1], piece, inner, before)


def _smaller_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Cut blocks that come with their ``bytes`` into blocks of up to ``width`` windows.

    The cuts are at fixed distances from the shared string, so equal windows stay in blocks of equal rank.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["bytes"]):
                part = batch.slice(row, len(offsets) - 1)
                source, start, count, shift = (part[c].to_numpy() for c in ("source", "start", "count", "shift"))
                last = shift // width
                number = last - (shift - count + 1) // width + 1
                of = np.repeat(np.arange(len(shift)), number)
                block = last[of] - (np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number))
                top = np.minimum(shift[of], block * width + width - 1)
                low = np.maximum((shift - count + 1)[of], block * width)
                string = (offsets[:-1] + start - source + shift)[of]
                hashes = span_hasher(BYTE_VALUE[data])
                grown = hashes(string - block * width, string - (block * width + width - 1) + PASSAGE_BYTES)
                rank = mix(mix(part["rank"].to_numpy().view(np.uint64)[of] + block.astype(np.uint64)) ^ grown)
                whole = mix(hashes(string - top, string - low + PASSAGE_BYTES) + (top * 256 + top - low + 1).astype(np.uint64))
                starts = (start + shift)[of] - top
                columns = [part["id"].take(pa.array(of)), *map(pa.array, (source[of], starts, top - low + 1, top)), _signed(rank), _signed(whole)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _BLOCKS.split(", ")])

    return rows.select("id", "source", "start", "count", "shift", "rank", "bytes").mapInArrow(split, _BLOCKS)


def _settle(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stretches of text that repeated blocks cover, and the blocks that must be cut: one of each content."""
    strings = blocks.groupBy("rank", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "source", "start", "count", "shift")).alias("first")
    )
    strings = materialize(strings, "strings")
    repeated = strings.filter("n > 1").select("rank", "whole")
    found = blocks.join(repeated, ["rank", "whole"])
    found = found.select("id", "start", (F.col("start") + F.col("count") - 1 + PASSAGE_BYTES).alias("end"))
    several = materialize(strings.groupBy("rank").agg(F.count("*").alias("contents")).filter("contents > 1"), "ranks")
    return found, strings.join(several, "rank").select("first.*", "rank")


def _with_bytes(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """The blocks with the ``bytes`` that their windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["blocks"]
            of = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            fields = lists.flatten()
            start, count = fields.field("start").to_numpy(), fields.field("count").to_numpy()
            texts = [memoryview(text.as_buffer()) for text in batch["text"].cast(pa.large_binary())]
            pieces = [texts[i][a:b] for i, a, b in zip(of.tolist(), start.tolist(), (start + count - 1 + PASSAGE_BYTES).tolist(), strict=True)]
            columns = [batch["id"].take(pa.array(of)), *(fields.field(c) for c in ("source", "start", "count", "shift", "rank"))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], ["id", "source", "start", "count", "shift", "rank", "bytes"])

    lists = blocks.groupBy("id").agg(F.collect_list(F.struct("source", "start", "count", "shift", "rank")).alias("blocks"))
    lists = materialize(lists, "open-blocks")
    schema = "id long, source long, start long, count long, shift long, rank long, bytes binary"
    return suspects(texts, lists, "id").join(lists, "id").select("id", "text", "blocks").mapInArrow(cut, schema)


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans`` of the texts that hold a repeated passage.

    A passage is any string of 200 bytes of UTF-8 that also begins somewhere else, in the same text or
    another; the two may overlap.  ``spans`` lists stretches of bytes (``start``, ``end`` exclusive) that
    together cover all passages; they may overlap and have no order.

    Ids are unique longs.  A null text counts as empty; a text of under 200 bytes has no passage.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = materialize(texts.mapInArrow(_sampled_blocks, _BLOCKS), "blocks")
    shared = materialize(blocks.groupBy("rank").agg(F.count("*").alias("n")).filter("n > 1").select("rank"), "shared-ranks")
    blocks = materialize(suspects(blocks, shared, "rank").join(shared, "rank"), "shared-blocks")
    found, rest = _settle(blocks)
    cut = sources = materialize(_with_bytes(texts, rest), "block-bytes")
    for width in BLOCK_WINDOWS[1:]:
        more, rest = _settle(_smaller_blocks(cut, width))
        found = found.union(more)
        if width > 1:
            cut = materialize(rest.join(sources.select("id", "source", "bytes"), ["id", "source"]), "smaller-blocks")
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return spans.select(F.col("id").alias(id_col), "spans")


def _without(text: bytes, spans: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, int]:
    """A text without the bytes in any of the spans, and the number of gaps."""
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(edges, spans[0], 1)
    np.add.at(edges, spans[1], -1)
    gone = np.cumsum(edges[:-1]) > 0
    gaps = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), gaps


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, a struct of all columns but the text, ``n_bytes``, ``n_spans`` and ``kept``.

    ``kept`` holds the bytes of the text that belong to no repeated passage (see
    ``find_repeated_passages``), joined; it may begin or end within a character.  ``n_spans``
    counts the stretches taken out, and ``n_bytes`` the bytes of the text before that.
    Every row stays; a null text counts as empty.  An empty table gives no rows.
    """
    spans = materialize(find_repeated_passages(docs, id_col, text_col), "passages")
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = []
            for text, found in zip(batch["text"].cast(pa.large_binary()), batch["spans"], strict=True):
                inner = found.values
                cut.append(_without(text.as_py(), (inner.field("start").to_numpy(), inner.field("end").to_numpy())))
            kept, gaps = zip(*cut, strict=True) if cut else ((), ())
            columns = [batch["row"], batch["n_bytes"], pa.array(gaps, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_bytes", "n_spans", "kept"])

    clear, marked = join_found(docs, spans, id_col)
    columns = [F.struct(*others).alias("row"), F.coalesce(F.octet_length(f"row.{text_col}"), F.lit(0)).cast("long").alias("n_bytes")]
    text = F.coalesce(f"row.{text_col}", F.lit(""))
    clear = clear.select(*columns, F.lit(0).cast("long").alias("n_spans"), text.cast("binary").alias("kept"))
    marked = marked.select(*columns, text.alias("text"), F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"))
    return clear.union(marked.mapInArrow(run, clear.schema))
