"""Run-length compressed Burrows-Wheeler transform (BWT) with suffix samples at run boundaries.

See Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (2018), and
Boucher et al., "PHONI: streamed matching statistics with multi-genome references" (2021). Once
built, the index stores neither the texts nor their suffix array, only four integers per run and
one bit per row.
"""

from __future__ import annotations

import numpy as np

from rollcall.llm.arrays import lengths_to_offsets, run_start_mask
from rollcall.llm.texts import Texts, sliding_uint64

#: Two ranks and a position must fit in one sort key.
MAX_SYMBOLS = 2**21 - 1


class RunLengthIndex:
    """Run-length BWT index over ``texts``.

    Positions are offsets into the concatenated texts, each followed by a unique terminator.
    """

    def __init__(self, texts: Texts):
        self.offsets = lengths_to_offsets(texts.lengths + 1)
        shifted_codes = texts.codes.astype(np.min_scalar_type(len(texts) + 255)) + len(
            texts
        )
        symbols = np.insert(shifted_codes, texts.offsets[1:], np.arange(len(texts)))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        is_run_start = run_start_mask(bwt)
        self.first_rows = np.flatnonzero(is_run_start)
        self.run_bits = np.packbits(
            np.pad(is_run_start, (0, -len(symbols) % 64)), bitorder="little"
        )
        self.run_bits = self.run_bits.view("<u8")
        self.runs_before = lengths_to_offsets(np.bitwise_count(self.run_bits))

        # LF mapping: each run maps to contiguous rows, just after the previous run of its symbol.
        run_lengths = np.diff(self.first_rows, append=len(symbols))
        by_symbol = np.argsort(bwt[self.first_rows], kind="stable")
        self.moved_to = np.empty_like(run_lengths)
        self.fallbacks = np.empty_like(run_lengths)
        self.moved_to[by_symbol] = lengths_to_offsets(run_lengths[by_symbol])[:-1]
        head_samples = suffixes[self.first_rows]
        tail_samples = suffixes[self.first_rows + run_lengths - 1]
        self.fallbacks[by_symbol] = (np.roll(tail_samples[by_symbol], 1) - 1) % len(
            symbols
        )
        self.fallback_lengths = self._common_prefixes(
            texts, head_samples - 1, self.fallbacks
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of each suffix's longest match among smaller suffixes.

        All texts are traversed backwards through the BWT in lockstep. Within a run, a match extends
        by one symbol. At the start of a run it cannot be extended, so it falls back to the sample
        at the end of the previous run of the same symbol.
        """
        lengths, positions = np.zeros((2, self.offsets[-1]), np.int64)
        text_lengths = np.diff(self.offsets) - 1
        rows = np.argsort(-text_lengths)
        ends = self.offsets[rows + 1] - 1
        match_pos = self.offsets[rows] - 1
        match_len = np.zeros_like(rows)
        n_active = len(text_lengths) - np.cumsum(np.bincount(text_lengths))[:-1]
        for step, n in enumerate(n_active.tolist(), 1):
            runs = self._runs_of(rows[:n])
            offsets_in_run = rows[:n] - self.first_rows[runs]
            match_len = np.where(
                offsets_in_run, match_len[:n] + 1, self.fallback_lengths[runs]
            )
            match_pos = np.where(
                offsets_in_run, match_pos[:n] - 1, self.fallbacks[runs]
            )
            rows = self.moved_to[runs] + offsets_in_run
            text_pos = ends[:n] - step
            lengths[text_pos], positions[text_pos] = match_len, match_pos
        return lengths, positions

    def repeats(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the windows of ``length`` bytes that also occur earlier.

        Returns the text index, start offset and window count of each consecutive range.
        """
        lengths, positions = self.matching_statistics()
        # Long matches chain all occurrences of a string together, though not in text order.
        matched = np.flatnonzero(lengths >= length)
        all_positions = np.arange(len(lengths))
        roots = all_positions.copy()
        earliest = all_positions.copy()
        parents = positions[matched]
        while (roots[matched] != parents).any():
            roots[matched] = parents
            parents = roots[parents]
        np.minimum.at(earliest, parents, matched)

        is_repeat = earliest[roots] < all_positions
        starts, ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        return rows, starts - self.offsets[rows], ends - starts

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_index = rows >> 6
        prefix_bits = self.run_bits[word_index] << (~rows & 63).view(np.uint64)
        return self.runs_before[word_index] + np.bitwise_count(prefix_bits) - 1

    def _common_prefixes(
        self, texts: Texts, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        words = sliding_uint64(
            np.insert(texts.codes, texts.offsets[1:], 0).tobytes()
        ).copy()
        remaining_bytes = np.repeat(
            self.offsets[1:] - 1, texts.lengths + 1
        ) - np.arange(len(words))
        limits = np.minimum(remaining_bytes[left], remaining_bytes[right])
        lengths = np.zeros_like(limits)
        active_pairs = np.flatnonzero(limits)
        offset = 0
        while len(active_pairs):
            diff_bits = (
                words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
            )
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lengths[active_pairs] += trailing_zeros >> 3
            offset += 8
            active_pairs = active_pairs[
                (diff_bits == 0) & (limits[active_pairs] > offset)
            ]
        return np.minimum(lengths, limits)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = size.bit_length()
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    keys = np.zeros(size, np.int64)
    for i in range(prefix_length):
        keys = keys << symbol_bits | np.roll(symbols, -i)

    suffixes, ranks = np.empty((2, size), np.int64)
    rows = positions = np.arange(size)
    while len(positions):
        packed = keys << position_bits | positions
        packed.sort()
        positions = packed & (2**position_bits - 1)
        is_group_start = run_start_mask(packed >> position_bits)
        groups = np.maximum.accumulate(rows * is_group_start)
        suffixes[rows], ranks[positions] = positions, groups
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, positions = rows[tied], positions[tied]
        keys = groups[tied] << position_bits | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes
