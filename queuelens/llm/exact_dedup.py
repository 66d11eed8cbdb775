"""Exact de-duplication of whole texts.

Every partition counts the fingerprints of its texts in a quotient filter; the filters are
merged range by range.  Only documents whose fingerprint occurs more than once go on to
verification, which compares a SHA-256 digest of every byte of the normalised texts, so
that no text itself is ever shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.llm.annotate import annotate
from queuelens.llm.id_filter import drop_ids
from queuelens.llm.quotient_filter import QuotientFilter, count_sorted, merge
from queuelens.llm.text_blocks import LOWER, text_blocks
from queuelens.session import materialize

#: Fingerprints that one merged range of the filter is meant to hold (16 bytes each).
FINGERPRINTS_PER_RANGE = 1_000_000

_FILTER = "range long, quotient_bits int, run_lengths binary, remainders binary, counts binary"


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, digest, fingerprint``: the SHA-256 of each text with A-Z lower-cased, and its first 64 bits."""

    def digests(texts: pa.Array) -> list[pa.Array]:
        found = []
        for _, data, offsets in text_blocks(texts):
            lower = memoryview(LOWER[data])
            found += [hashlib.sha256(lower[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        joined = np.frombuffer(b"".join(found), dtype=">i8").reshape(-1, 4)
        return [pa.array(found, pa.binary()), pa.array(joined[:, 0].astype(np.int64))]

    added = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("fingerprint", T.LongType())])
    rows = annotate(docs, text_col, [id_col], added, digests)
    return rows.select(F.col(f"row.{id_col}").alias("id"), "digest", "fingerprint")


def repeated_fingerprints(fingerprints: DataFrame, range_bits: int) -> DataFrame:
    """The values of the column ``fingerprint`` that occur more than once, each with its count.

    The value range is cut into ``2**range_bits`` ranges.  Each partition sends one filter per range,
    in which a repeated value takes one entry however often it occurs.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches]
        if not sum(map(len, parts)):
            return
        values = np.sort(np.concatenate(parts))
        values, counts = count_sorted(values, np.ones(len(values), dtype=np.int64))
        ranges = values >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(values), dtype=np.uint64)
        present, first = np.unique(ranges, return_index=True)
        rows = []
        for leading, a, b in zip(present, first, [*first[1:], len(values)], strict=True):
            part = QuotientFilter.of(values[a:b], counts[a:b], range_bits)
            arrays = (part.run_lengths, part.remainders, part.counts)
            rows.append((int(leading), part.quotient_bits, *(x.tobytes() for x in arrays)))
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        names = ["range", "quotient_bits", "run_lengths", "remainders", "counts"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def unite(table: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter(
                range_bits,
                row["quotient_bits"],
                np.frombuffer(row["run_lengths"], dtype=np.uint32),
                np.frombuffer(row["remainders"], dtype=np.uint64),
                np.frombuffer(row["counts"], dtype=np.int64),
            )
            for row in table.to_pylist()
        ]
        leading = table["range"][0].as_py()
        merged = merge(filters, leading)
        again = merged.counts > 1
        values = merged.fingerprints(leading)[again].view(np.int64)
        return pa.table({"fingerprint": values, "n": merged.counts[again]})

    filters = fingerprints.select("fingerprint").mapInArrow(build, _FILTER)
    return filters.groupBy("range").applyInArrow(unite, "fingerprint long, n long")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, digest, keep_id, group_size``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty, so all
    null and empty texts form one group.  ``keep_id`` is the largest id of the equal texts.
    A document without a copy keeps itself.  An empty table gives no rows.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "text-digests")
    range_bits = (digests.count() // FINGERPRINTS_PER_RANGE).bit_length()
    repeated = repeated_fingerprints(digests, range_bits).select("fingerprint")
    groups = (
        digests.join(repeated, "fingerprint", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return digests.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        "digest",
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text equals that of a document with a larger id, columns unchanged."""
    copies = find_copies(docs, id_col, text_col).filter(F.col(id_col) != F.col("keep_id")).select(id_col)
    return drop_ids(docs, materialize(copies, "copies"), id_col)
