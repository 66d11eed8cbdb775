"""Counting quotient filters: sorted multisets of 64-bit fingerprints that merge without loss.

A fingerprint is cut into a quotient (its leading bits), which names a run, and a remainder,
kept in ascending order inside the run together with its count.  A filter stores one run length
for each quotient, the remainders and the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class QuotientFilter:
    """Counts of fingerprints whose leading bits below ``skipped_bits`` are all the same."""

    skipped_bits: int
    quotient_bits: int
    run_lengths: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @property
    def remainder_bits(self) -> int:
        return 64 - self.skipped_bits - self.quotient_bits

    @staticmethod
    def of(fingerprints: np.ndarray, counts: np.ndarray, skipped_bits: int = 0) -> QuotientFilter:
        """The filter of ascending, distinct fingerprints; it gets about one quotient per fingerprint."""
        quotient_bits = min(max(len(fingerprints) - 1, 1).bit_length(), 32)
        rest = fingerprints << np.uint64(skipped_bits) if skipped_bits else fingerprints
        quotients = (rest >> np.uint64(64 - quotient_bits)).astype(np.int64)
        mask = np.uint64((1 << (64 - skipped_bits - quotient_bits)) - 1)
        lengths = np.bincount(quotients, minlength=1 << quotient_bits).astype(np.uint32)
        return QuotientFilter(skipped_bits, quotient_bits, lengths, fingerprints & mask, counts.astype(np.int64))

    def fingerprints(self, leading: int = 0) -> np.ndarray:
        """The distinct fingerprints, ascending; ``leading`` holds their common skipped bits."""
        quotients = np.repeat(np.arange(len(self.run_lengths), dtype=np.uint64), self.run_lengths)
        top = np.uint64(leading << (64 - self.skipped_bits)) if self.skipped_bits else np.uint64(0)
        return top | quotients << np.uint64(self.remainder_bits) | self.remainders


def count_sorted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of an ascending array, with the sums of their counts."""
    if not len(fingerprints):
        return fingerprints, counts
    first = np.flatnonzero(np.concatenate(([True], fingerprints[1:] != fingerprints[:-1])))
    return fingerprints[first], np.add.reduceat(counts, first)


def merge(filters: list[QuotientFilter], leading: int = 0) -> QuotientFilter:
    """One filter with the summed counts of several over the same range."""
    fingerprints = np.concatenate([f.fingerprints(leading) for f in filters])
    counts = np.concatenate([f.counts for f in filters])
    order = np.argsort(fingerprints, kind="stable")  # merges the sorted runs
    return QuotientFilter.of(*count_sorted(fingerprints[order], counts[order]), filters[0].skipped_bits)
