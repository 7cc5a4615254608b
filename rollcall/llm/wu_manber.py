"""Wu-Manber multi-pattern search for fixed-length word sequences, with words as the alphabet.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.arrays import mix64, concat_ranges, top_bits

_STRIPE_WORDS = 128
_SLOTS_PER_PATTERN = 64
_MAX_SLOT_BITS = 24


class WuManber:
    """A matcher whose patterns are ``words[start : start + length]`` for each of ``starts``."""

    def __init__(
        self, words: pa.Array, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.words = words
        self.starts = starts
        self.length = length
        self.block = 1 if length < 4 else 2 if length < 8 else 3
        self.bits = min((len(starts) * _SLOTS_PER_PATTERN).bit_length(), _MAX_SLOT_BITS)

        # Shift table: how far a window can advance before its last block aligns with an
        # occurrence of that block in a pattern.
        max_shift = length - self.block + 1
        self.shifts = np.full(2**self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._suffix_slots(hashes, starts - shift)] = shift

        keys = self._bucket_keys(hashes, starts)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def find(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in ``words``."""
        positions = self._unskipped(hashes)
        keys = self._bucket_keys(hashes, positions)
        first = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, "right") - first
        positions = np.repeat(positions, counts)
        patterns = self.by_bucket[concat_ranges(first, counts)]
        for n in range(self.length):
            is_match = pc.equal(
                words.take(positions + n), self.words.take(self.starts[patterns] + n)
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            positions = positions[is_match]
            patterns = patterns[is_match]
        return positions, patterns

    def _unskipped(self, hashes: np.ndarray) -> np.ndarray:
        """Return the window starts the shift table cannot rule out, using one cursor per stripe."""
        n_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, n_windows, _STRIPE_WORDS)
        limits = np.minimum(cursors + _STRIPE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix_slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _suffix_slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return top_bits(
            _hash_at(hashes, starts + self.length - self.block, self.block), self.bits
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix slot and prefix hash into one key to avoid scanning a whole bucket."""
        bucket = self._suffix_slots(hashes, starts).view(np.uint64) << np.uint64(
            64 - self.bits
        )
        return bucket | _hash_at(hashes, starts, self.length - self.block) >> np.uint64(
            self.bits
        )


def _hash_at(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for n in range(width):
        combined = mix64(combined + hashes[starts + n])
    return combined
