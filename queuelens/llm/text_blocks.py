"""Words of whole texts as 64-bit hashes, computed on the UTF-8 bytes of an Arrow column.

Texts are taken in blocks of a quarter of a megabyte, so the working memory does not
depend on how many rows an Arrow batch holds; a longer text is a block of its own.

A word is a run of digits, letters and characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER = _lower_case()
#: Bytes that belong to words: digits, letters and every byte of a character beyond ASCII.
WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUE = BYTE_VALUE[LOWER]


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(_BASE_INVERSE)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    return _power_tables(max(2 * BLOCK_BYTES, 1 << int(n).bit_length()))


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function of starts and ends that gives one hash for each span ``values[start:end]``.

    Equal spans get equal hashes wherever they stand: prefix sums of
    ``value * base**position`` are subtracted and shifted back to position 0.
    """
    forward, back = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * forward[: len(values)], out=sums[1:])
    back = back[: len(sums)]
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``, in time linear in the values."""
    return span_hasher(values)(starts, ends)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of successive rows of a text or binary column; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a row boundary."""
    if not len(inside):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    inner = offsets[(offsets > 0) & (offsets < len(inside))]
    before[inner] = False
    after[inner - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word hashes, first word of each row)`` of a block; the last entry of the second is the word count."""
    starts, ends = runs(WORD_BYTE[data], offsets)
    return span_hashes(_LOWER_VALUE[data], starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, row boundaries ignored."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(len(words) - length + 1)
    return span_hashes(words, starts, starts + length)
