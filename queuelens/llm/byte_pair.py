"""Byte-pair encoding and decoding with the vocabulary file of a byte-level tokenizer.

A text is split into pieces (words with their leading space, digits, punctuation, white
space).  The symbols of a piece form a doubly linked list, and a priority queue holds the
ranks of the merges that neighbours allow; entries whose symbols have changed since are
skipped.  Pieces repeat a lot, so each task keeps the ids of those it has met.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from queuelens.llm.annotate import annotate

#: Splits a text as byte-level tokenizers of this family do.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered by a task, and the longest piece that is; beyond that number it starts anew.
REMEMBERED_PIECES = 200_000
REMEMBERED_CHARACTERS = 64


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
    """
    own = {b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD}
    others = iter(range(256, 512))
    return {b: chr(b) if b in own else chr(next(others)) for b in range(256)}


@dataclass(frozen=True)
class Vocabulary:
    """Token ids and their bytes, merge ranks by pair of ids, and special tokens matched before splitting."""

    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    tokens: list[bytes]
    special: dict[str, int]


@lru_cache(maxsize=2)
def parse_vocabulary(content: str) -> Vocabulary:
    """Read the JSON content of a byte-level tokenizer file."""
    file = json.loads(content)
    ids = file["model"]["vocab"]
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    characters = byte_characters()
    to_byte = {c: b for b, c in characters.items()}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    merges = {}
    for rank, merge in enumerate(file["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges[ids[left], ids[right]] = rank, ids[left + right]
    return Vocabulary([ids[characters[b]] for b in range(256)], merges, tokens, special)


def encode_piece(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """The token ids of one piece: the lowest-ranked merge first, the leftmost among equals."""
    symbols: list[int | None] = [vocabulary.byte_ids[b] for b in piece]
    merges = vocabulary.merges
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = []
    for i, pair in enumerate(pairwise(symbols)):
        if merge := merges.get(pair):
            queue.append((merge[0], i, pair[0], pair[1], merge[1]))
    heapq.heapify(queue)
    while queue:
        _, i, left, right, merged = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # a stale entry: one of its symbols is gone
        symbols[i], symbols[j] = merged, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if merge := merges.get((merged, symbols[k])):
                heapq.heappush(queue, (merge[0], i, merged, symbols[k], merge[1]))
        h = before[i]
        if h >= 0 and (merge := merges.get((symbols[h], merged))):
            heapq.heappush(queue, (merge[0], h, symbols[h], merged, merge[1]))
    return [s for s in symbols if s is not None]


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids; as a dictionary it holds the ids of pieces met before."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECES)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(encode_piece(piece.encode(), self.vocabulary), dtype="<u4").tobytes()
        if len(piece) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.  Special tokens written in the text get their own ids."""
        if self.special is None or not any(token in text for token in self.vocabulary.special):
            return b"".join(map(self.__getitem__, self.pieces.findall(text)))
        special = self.vocabulary.special
        return b"".join(
            special[part].to_bytes(4, "little") if part in special else b"".join(map(self.__getitem__, self.pieces.findall(part)))
            for part in self.special.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of ids: vocabulary strings put together, bytes that are no valid UTF-8 replaced."""
        tokens = self.vocabulary.tokens
        return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    return Encoder(parse_vocabulary(content))


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, kept: list[str], text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``row`` (a struct of the kept columns) and ``ids``, the token ids of each whole text.

    ``vocabulary`` is the content of a tokenizer file, a few megabytes sent to each executor once.
    ``ids`` is a binary of little-endian unsigned 32-bit integers.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        return [pa.array((encoder.encode(text.as_py() or "") for text in texts), pa.binary())]

    return annotate(docs, text_col, kept, T.StructType([T.StructField("ids", T.BinaryType())]), encode)


TOKEN_REPORT = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def round_trip(docs: DataFrame, kept: list[str], text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``row`` and digests of each text's ids and of the text decoded from them, to check encoded data by."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def report(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        counts, id_digests, text_digests = [], [], []
        for text in texts:
            ids = encoder.encode(text.as_py() or "")
            counts.append(len(ids) // 4)
            id_digests.append(hashlib.sha256(ids).hexdigest())
            text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())]

    return annotate(docs, text_col, kept, TOKEN_REPORT, report)
