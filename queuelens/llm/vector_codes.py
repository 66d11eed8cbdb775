"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's algorithm on cover trees.  A task keeps a few thousand
vectors per tree, one tree for each part position.  A node of a tree knows how far its points lie
from its centre.  When one entry is nearer to the centre than any other by more than twice that,
it is the nearest of all the points below, and cumulative sums give their total without a look at
them.  Only the other nodes are opened, down to exact comparisons in the leaves.

All arithmetic is on integers, so the result is the same however the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.session import materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are counted in units of 1 / SCALE.
SCALE = 4096
#: Larger components are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 28
TREE_POINTS = 4096
LEAF_POINTS = 16


class CoverTree(NamedTuple):
    """Points in the order of the leaves, and the nodes, level by level.

    The points of node ``i`` are ``points[low[i]:high[i]]``, the first being its centre; its
    children are the nodes from ``child[i]`` to ``child_end[i]``.
    """

    points: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_end: np.ndarray


def cover_tree(points: np.ndarray) -> CoverTree:
    """Build a tree in which children lie within half their parent's radius and their centres lie further apart."""
    order = np.arange(len(points))
    reach = float(np.sqrt(((points - points[0]) ** 2).sum(axis=1).max()))
    low, high, radius = [0], [len(points)], [reach]
    child, child_end = [], []
    node = 0
    while node < len(low):
        child.append(len(low))
        a, b = low[node], high[node]
        if b - a > LEAF_POINTS and radius[node] > 0:
            rest, groups, at = order[a:b], [], a
            while len(rest):
                squares = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1)
                near = squares <= (radius[node] / 2) ** 2
                groups.append(rest[near])
                low.append(at)
                at += len(groups[-1])
                high.append(at)
                radius.append(float(np.sqrt(squares[near].max())))
                rest = rest[~near]
            order[a:b] = np.concatenate(groups)
        child_end.append(len(low))
        node += 1
    return CoverTree(points[order], order, *(np.array(x) for x in (low, high, radius, child, child_end)))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)


def assign(tree: CoverTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, the lower one of equals; and each entry's points and their sum."""
    codes = np.zeros(len(tree.points), dtype=np.uint8)
    counts = np.zeros(len(book), dtype=np.int64)
    sums = np.zeros(book.shape, dtype=np.int64)
    until = np.zeros((len(tree.points) + 1, book.shape[1]), dtype=np.int64)
    np.cumsum(tree.points, axis=0, out=until[1:])
    nodes = np.zeros(1, dtype=np.int64)
    while len(nodes):
        low, high = tree.low[nodes], tree.high[nodes]
        squares = _squares(tree.points[low], book)
        nearest = squares.argmin(axis=1)
        if len(book) > 1:
            first, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]).T
            sure = second - first > 2 * tree.radius[nodes] * (1 + 1e-9) + 1e-6 * (1 + first * 1e-6)
        else:
            sure = np.ones(len(nodes), dtype=bool)
        codes[_ranges(low[sure], high[sure])] = np.repeat(nearest[sure], (high - low)[sure])
        np.add.at(counts, nearest[sure], (high - low)[sure])
        np.add.at(sums, nearest[sure], until[high[sure]] - until[low[sure]])
        inner = tree.child[nodes] < tree.child_end[nodes]
        at = _ranges(low[~sure & ~inner], high[~sure & ~inner])
        codes[at] = _squares(tree.points[at], book).argmin(axis=1)
        np.add.at(counts, codes[at], 1)
        np.add.at(sums, codes[at], tree.points[at])
        opened = nodes[~sure & inner]
        nodes = _ranges(tree.child[opened], tree.child_end[opened])
    return codes, counts, sums


def _pack(trees: list[CoverTree]) -> bytes:
    """The arrays of all trees; integers take 32 bits, which hold every component."""
    packed = io.BytesIO()
    arrays = {f"{field}{i}": values for i, tree in enumerate(trees) for field, values in tree._asdict().items()}
    np.savez(packed, **{name: x if x.dtype == np.float64 else x.astype(np.int32) for name, x in arrays.items()})
    return packed.getvalue()


def _unpack(packed: bytes) -> list[CoverTree]:
    with np.load(io.BytesIO(packed)) as arrays:
        trees = [CoverTree(*(arrays[f"{field}{i}"] for field in CoverTree._fields)) for i in range(PARTS)]
    return [tree._replace(points=tree.points.astype(np.int64)) for tree in trees]


def _plant(vectors: DataFrame, size: int) -> DataFrame:
    """One row for every few thousand vectors: ``rows``, their other columns, and their packed ``trees``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_POINTS):
                part = batch.slice(start, TREE_POINTS)
                lists = part["vector"]
                points = np.zeros((part.num_rows, size), dtype=np.int64)
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                at = np.repeat(np.arange(part.num_rows), lengths), _ranges(np.zeros_like(lengths), lengths)
                points[at] = lists.flatten().to_numpy(zero_copy_only=False)
                trees = [cover_tree(x) for x in np.split(points, PARTS, axis=1)]
                rows = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["row"])
                yield pa.RecordBatch.from_arrays([rows, pa.array([_pack(trees)], pa.binary())], ["rows", "trees"])

    rows = T.StructField("rows", T.ArrayType(vectors.schema["row"].dataType))
    return vectors.mapInArrow(run, T.StructType([rows, T.StructField("trees", T.BinaryType())]))


def _move(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: assign every part and replace each entry by the mean of its parts, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(books.shape[:2], dtype=np.int64)
        sums = np.zeros_like(books)
        for batch in batches:
            for packed in batch["trees"]:
                for i, tree in enumerate(_unpack(packed.as_py())):
                    _, n, total = assign(tree, books[i])
                    counts[i] += n
                    sums[i] += total
        values = np.concatenate((counts[:, :, None], sums), axis=2).reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    totals = trees.select("trees").mapInArrow(run, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.array([r["value"] for r in totals.orderBy("place").collect()], dtype=np.int64)
    found = found.reshape(*books.shape[:2], -1)
    counts, sums = found[:, :, :1], found[:, :, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: integers by part, entry and position.

    The first result has ``row``, a struct of all columns but the vector; ``code``, a byte for each of the
    eight parts; and ``error``, the squared distance to the entries, summed, in units of 1 / 4096**2.

    Codebooks start as the vectors with the smallest ids, at most 16; equal ids are ordered by vector.
    Vectors that are null, or hold null, infinite or NaN components, are left out.
    Vectors are filled up with zeros to the length of the longest one, and that to a multiple of eight.
    Components beyond 65,536 count as 65,536.  An empty table gives no rows and empty codebooks.
    """
    columns = [c for c in vectors.columns if c != vector_col]
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))))
    kept = vectors.filter(F.col(vector_col).isNotNull() & finite).select(F.struct(*columns).alias("row"), whole.alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    size = -(-longest // PARTS) * PARTS
    first = [r["vector"] for r in kept.orderBy(f"row.{id_col}", "vector").limit(ENTRIES).select("vector").collect()]
    books = np.array([v + [0] * (size - len(v)) for v in first], dtype=np.int64).reshape(len(first), PARTS, -1 if size else 0)
    books = books.transpose(1, 0, 2)
    trees = materialize(_plant(kept, size), "cover-trees")
    for _ in range(ROUNDS if len(first) else 0):
        books = _move(trees, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, packed in enumerate(batch["trees"]):
                rows = batch["rows"].slice(i, 1).flatten()
                codes = np.zeros((len(rows), PARTS), dtype=np.uint8)
                error = np.zeros(len(rows), dtype=np.int64)
                for part, tree in enumerate(_unpack(packed.as_py())):
                    found = assign(tree, books[part])[0]
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - books[part][found]) ** 2).sum(axis=1)
                code = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([rows, code, pa.array(error)], ["row", "code", "error"])

    row = T.StructField("row", trees.schema["rows"].dataType.elementType)
    schema = T.StructType([row, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return trees.mapInArrow(run, schema), books
