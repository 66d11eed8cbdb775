"""Near-duplicate texts by the chosen-path similarity join.

A text is the set of its runs of five words.  Sets are split recursively: in each node of the
tree a set follows a few of its tokens, chosen by a hash that all sets share, so sets with
many common tokens keep meeting.  Small nodes are compared pair by pair on bit sketches, and
the tree is grown anew as many times as the target recall asks for.  What the sketches
find alike is then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.llm.annotate import annotate
from queuelens.llm.components import connected_components
from queuelens.llm.id_filter import drop_ids, suspects
from queuelens.llm.sorted_groups import map_sorted_groups
from queuelens.llm.text_blocks import hash_words, mix, text_blocks, window_hashes
from queuelens.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.999

#: Tokens of a set, on average, that the tree is grown from; a smaller set gives all of its tokens.
SAMPLED_TOKENS = 64
#: Tokens, on average, that a set follows at each node.
BRANCHES = 2.0
#: A node with more sets is split, or at the last level compared in blocks of this many sets.
NODE_SETS = 2_000
LEVELS = 3
#: Sets compared exactly at once.
BLOCK_SETS = 500
SKETCH_BITS = 64

_SIGNATURE = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("set_check", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("sketch", T.LongType()),
        T.StructField("sample", T.ArrayType(T.LongType())),
    ]
)
_ODD_FACTORS = (mix(np.arange(1, SKETCH_BITS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row of a block, ascending, and where each row's shingles start.

    A text of fewer words, but not none, has one shingle.
    """
    words, first = hash_words(data, offsets)
    counts = np.diff(first)
    hashes = window_hashes(words, length)
    sets = []
    for a, n in zip(first[:-1].tolist(), counts.tolist(), strict=True):
        if n >= length:
            found = np.sort(hashes[a : a + n - length + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(window_hashes(words[a : a + n], n) if n else words[:0])
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    return np.concatenate(sets), starts


def _signatures(texts: pa.Array) -> list[pa.Array]:
    """Identity, size, sketch and token sample of the shingle set of each text."""
    columns: list[list[np.ndarray]] = [[], [], [], []]
    samples = []
    for _, data, offsets in text_blocks(texts):
        tokens, starts = shingle_sets(data, offsets)
        sizes = np.diff(starts)
        filled = np.flatnonzero(sizes)
        at = starts[:-1][filled]
        out = np.zeros((3, len(sizes)), dtype=np.uint64)
        chosen = np.zeros(len(sizes) + 1, dtype=np.int64)
        sample = tokens[:0]
        if len(filled):
            out[0, filled] = np.add.reduceat(mix(tokens), at)
            out[1, filled] = np.add.reduceat(mix(~tokens), at)
            short = (tokens >> np.uint64(32)).astype(np.uint32)
            for bit, factor in enumerate(_ODD_FACTORS):
                least = np.minimum.reduceat(short * factor, at)
                out[2, filled] |= ((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).astype(np.uint64) << np.uint64(bit)
            share = np.repeat(SAMPLED_TOKENS / np.maximum(sizes, 1), sizes)
            taken = (mix(tokens ^ np.uint64(0x5BF03635)) >> np.uint64(11)) * 2.0**-53 < share
            sample = tokens[taken]
            chosen[1:] = np.cumsum(np.bincount(np.repeat(np.arange(len(sizes)), sizes)[taken], minlength=len(sizes)))
        for column, values in zip(columns, (out[0], out[1], sizes, out[2]), strict=True):
            column.append(values.view(np.int64))
        samples.append(pa.ListArray.from_arrays(pa.array(chosen, pa.int32()), pa.array(sample.view(np.int64))))
    if not samples:
        return [pa.array([], f) for f in (pa.int64(),) * 4] + [pa.array([], pa.list_(pa.int64()))]
    return [*(pa.array(np.concatenate(c)) for c in columns), pa.concat_arrays(samples)]


def repetitions(similarity: float, recall: float) -> int:
    """How often the tree must be grown for two sets of the given similarity to meet with the given probability.

    The common tokens that two sets both follow at a node are about Poisson distributed with mean
    ``BRANCHES * 2 s / (1 + s)``; they meet at the last level if some common branch leads there.
    """
    mean = BRANCHES * 2 * similarity / (1 + similarity)
    meet = 1.0
    for _ in range(LEVELS):
        meet = 1 - math.exp(-mean * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _split(sets: DataFrame) -> DataFrame:
    """The child nodes that each set follows from its ``node``: ``node, id, size, sketch``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = batch["sample"]
            lengths = samples.value_lengths().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(batch.num_rows), lengths)
            tokens = samples.flatten().to_numpy().view(np.uint64)
            children = mix(tokens ^ batch["node"].to_numpy().view(np.uint64)[rows])
            follow = (children >> np.uint64(11)) * 2.0**-53 < BRANCHES / lengths[rows]
            kept = pa.array(rows[follow])
            node = pa.array(mix(children[follow]).view(np.int64))
            yield pa.RecordBatch.from_arrays([node, *(batch[c].take(kept) for c in ("id", "size", "sketch"))], ["node", "id", "size", "sketch"])

    return sets.select("node", "id", "size", "sketch", "sample").mapInArrow(split, "node long, id long, size long, sketch long")


def _in_blocks(members: DataFrame, key: str, counts: DataFrame, block: int) -> DataFrame:
    """Deal the members of each group into tiles in which every pair of the group meets once.

    A group of up to ``block`` members is one tile.  A larger one is cut into parts, and each
    pair of parts is a tile, so no task gets more than two parts however large a group is.
    ``side`` is 0 in a tile of one part; in a tile of two only members of different sides are a pair.
    """
    parts = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("id"), parts)
    return (
        members.join(counts, key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("tile", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
        .drop("own", "other", "n")
    )


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of the component of each of ``n`` nodes linked by the pairs ``a, b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _alike(table: pa.Table) -> pa.RecordBatch:
    """Links that connect the sets of each tile whose sizes and sketches allow the wanted similarity."""
    tile, ids, sizes, side = (table[c].to_numpy() for c in ("tile", "id", "size", "side"))
    sketches = table["sketch"].to_numpy().view(np.uint64)
    differ = SKETCH_BITS * (1 - MIN_SIMILARITY) / 2
    most = differ + 4 * math.sqrt(SKETCH_BITS * (1 + MIN_SIMILARITY) / 2 * (1 - MIN_SIMILARITY) / 2)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at, step = np.arange(len(tile)), 1
    while len(at := at[at + step < len(tile)]):
        at = at[tile[at] == tile[at + step]]
        a, b = at, at + step
        near = np.bitwise_count(sketches[a] ^ sketches[b]) <= most
        a, b = a[near], b[near]
        near = np.minimum(sizes[a], sizes[b]) >= MIN_SIMILARITY * np.maximum(sizes[a], sizes[b])
        near &= ((side[a] == 0) | (side[a] != side[b])) & (ids[a] != ids[b])
        found.append((a[near], b[near]))
        step += 1
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (at, at)
    root = _local_roots(a, b, len(tile))
    linked = np.flatnonzero(root != np.arange(len(tile)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between sets that met in the tree and look alike."""
    trees = np.arange(1, repetitions(MIN_SIMILARITY, TARGET_RECALL) + 1, dtype=np.uint64)
    roots = F.array(*(F.lit(int(x)) for x in mix(trees).view(np.int64)))
    sets_at = sets.withColumn("node", F.explode(roots))
    links = None
    for level in range(1, LEVELS + 1):
        nodes = materialize(_split(sets_at), f"nodes-{level}")
        counts = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        if level < LEVELS:
            large = materialize(counts.filter(F.col("n") > NODE_SETS), "large-nodes")
            counts = counts.filter(F.col("n") <= NODE_SETS)
        found = map_sorted_groups(_in_blocks(nodes, "node", counts, NODE_SETS), "tile", _alike, "a long, b long")
        links = found if links is None else links.union(found)
        if level == LEVELS or large.isEmpty():
            return links
        deeper = nodes.join(large, "node").select("node", "id")
        sets_at = sets.join(deeper, "id")
    return links


def _exact(table: pa.Table) -> pa.RecordBatch:
    """For each set of each tile: how many texts have a similar set, and a link to its group within the tile."""
    tile, ids, copies, side = (table[c].to_numpy() for c in ("tile", "id", "copies", "side"))
    texts = table["text"].combine_chunks()
    sets = []
    for _, data, offsets in text_blocks(texts):
        tokens, starts = shingle_sets(data, offsets)
        sets += [tokens[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    links = np.zeros(len(ids), dtype=np.int64)
    root = np.arange(len(ids))
    edges = np.concatenate(([0], np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        common = _common_tokens(sets[a:b])
        sizes = np.diag(common)
        similar = common >= MIN_SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        similar &= (side[a:b, None] == 0) | (side[a:b, None] != side[None, a:b])
        np.fill_diagonal(similar, False)
        links[a:b] = similar @ copies[a:b]
        left, right = np.nonzero(np.triu(similar))
        root[a:b] = a + _local_roots(left, right, b - a)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)], ["id", "near", "links"])


def _common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections, with the set sizes on the diagonal."""
    tokens = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, rows = tokens[order], rows[order]
    number = np.cumsum(np.concatenate(([False], tokens[1:] != tokens[:-1])))
    shared = np.bincount(number)[number] > 1
    number, rows = np.unique(number[shared], return_inverse=True)[1], rows[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = 4096
    cuts = np.searchsorted(number, np.arange(0, number[-1] + step + 1, step)) if len(number) else []
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        present = np.zeros((len(sets), step), dtype=np.float32)
        present[rows[a:b], number[a:b] - k * step] = 1
        common += present @ present.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, class_id, n_links``.

    Two texts are linked when the Jaccard similarity of their sets of five-word runs is 0.8 or
    more.  ``n_links`` counts the other documents that a document is linked to, and
    ``class_id`` is the smallest id that links lead to.  Documents with equal sets are linked,
    without being compared with each other: one of them stands for all.

    Ids are unique longs.  A null, empty or wordless text has no links.  An empty table gives no rows.
    """
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = annotate(columns, "text", ["id"], _SIGNATURE, _signatures).select("row.id", *_SIGNATURE.names)
    signed = materialize(signed, "signatures")
    same = signed.filter("size > 0").groupBy("set_id", "set_check").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    same = materialize(same, "sets")
    sets = signed.join(same.select(F.col("first").alias("id"), "copies"), "id").select("id", "size", "sketch", "sample", "copies")

    alike = materialize(connected_components(_candidate_links(sets.drop("copies"))), "alike")
    counts = alike.groupBy("root").agg(F.count("*").alias("n"))
    members = alike.join(same.select(F.col("first").alias("id"), "copies"), "id")
    tiles = materialize(_in_blocks(members, "root", counts, BLOCK_SETS), "tiles")
    texts = suspects(columns, tiles, "id").join(tiles, "id")
    compared = map_sorted_groups(texts, "tile", _exact, "id long, near long, links long")
    compared = materialize(compared, "compared")
    linked = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("near").alias("b")))

    by_set = same.join(linked.withColumnRenamed("id", "first"), "first", "left").join(
        classes.withColumnRenamed("id", "first"), "first", "left"
    )
    by_set = by_set.select(
        "set_id",
        "set_check",
        F.coalesce("root", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.join(by_set, ["set_id", "set_check"], "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of near copies, the one with the smallest id, columns unchanged."""
    copies = find_near_copies(docs, id_col, text_col).filter(F.col(id_col) != F.col("class_id")).select(id_col)
    return drop_ids(docs, materialize(copies, "near-copies"), id_col)
