"""A MinHash LSH forest over word shingles, with exact Jaccard verification of candidate pairs.

See Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search" (2005). In
each tree a text has a *label* of eight one-byte digits, each from a separate MinHash. Sorted labels
form an implicit trie in which the texts under each node are contiguous.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
    window_hashes,
)
from rollcall.llm.texts import WHITE_SPACE, Texts, Words, byte_classes

MAX_DEPTH = 8
SIGNATURE_SCHEMA = "node binary, n_shingles bigint, labels array<bigint>"

_WORD_BYTE_CLASSES = byte_classes(bytes(set(range(256)) - set(WHITE_SPACE)))


@dataclass(frozen=True)
class LshForest:
    """A MinHash LSH forest for near-duplicate detection.

    ``recall`` is the minimum probability of finding a pair; the worst case is at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    n_trees: int = 32

    def __post_init__(self):
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.recall}"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    @property
    def min_depth(self) -> int:
        """Shallowest depth a search reaches. Subtries below it can be searched independently."""
        return next(
            depth
            for depth in range(MAX_DEPTH, 0, -1)
            if self.recall_at(depth) >= self.recall
        )

    def sign(self, texts: Texts) -> pa.Array:
        """Compute each text's labels and a ``node`` digest shared by texts with the same words."""
        words = texts.lower().words(_WORD_BYTE_CLASSES)
        hashes, starts, offsets = self._shingles(words, words.hashes())
        shingles = window_hashes(hashes, self.shingle_words)[starts]
        bounds = pairwise(offsets.tolist())
        node_ids = [
            hashlib.blake2b(shingles[a:b], digest_size=16).digest() for a, b in bounds
        ]

        non_empty = np.diff(offsets) > 0
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        text_starts = offsets[:-1][non_empty]
        seeds = mix64(
            mix64(np.arange(1, self.n_trees * MAX_DEPTH + 1, dtype=np.uint64))
        )
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | 1
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint64)
        minhashes[non_empty] = np.array(
            [np.minimum.reduceat(values * m, text_starts) for m in multipliers]
        ).T
        labels = (
            (mix64(minhashes) >> np.uint64(56)).astype(np.uint8).view("<i8").ravel()
        )
        return struct_array(
            node=pa.array(node_ids, pa.binary()),
            n_shingles=np.diff(offsets),
            labels=list_array(np.arange(len(texts) + 1) * self.n_trees, labels),
        )

    def links(
        self, texts: Texts, labels: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Flag the pairs in ``pair_mask`` that are LSH candidates and meet the Jaccard threshold."""
        sizes, bitsets = self._shingle_sets(texts)
        min_jaccard = Fraction(self.threshold).limit_denominator()
        min_sizes = np.minimum.outer(sizes, sizes)
        max_sizes = np.maximum.outer(sizes, sizes)
        eligible = pair_mask & (
            min_sizes * min_jaccard.denominator >= max_sizes * min_jaccard.numerator
        )
        linked = self.candidates(labels, eligible)
        for row in np.flatnonzero(linked.any(axis=1)).tolist():
            neighbors = np.flatnonzero(linked[row])
            intersection = np.bitwise_count(bitsets[neighbors] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[row] + sizes[neighbors] - intersection
            linked[row, neighbors] = (
                intersection * min_jaccard.denominator >= union * min_jaccard.numerator
            )
        return linked

    def central(self, texts: pa.Array, sample: pa.Array) -> np.ndarray:
        """Flag the texts within half the maximum Jaccard distance of the sample's centroid.

        The centroid is the set of shingles found in at least two of the sample's three texts; a
        shorter sample is padded with its first text. Jaccard distance satisfies the triangle
        inequality, so any two flagged texts are near-duplicates.
        """
        padded_sample = sample.take(np.arange(3) % len(sample))
        sizes, bitsets = self._shingle_sets(
            Texts.of(pa.concat_arrays([padded_sample, texts]))
        )
        a, b, c = bitsets[:3]
        centroid = a & b | a & c | b & c
        intersection = np.bitwise_count(bitsets[3:] & centroid).sum(
            axis=1, dtype=np.int64
        )
        union = (
            sizes[3:] + np.bitwise_count(centroid).sum(dtype=np.int64) - intersection
        )
        min_jaccard = (1 + Fraction(self.threshold).limit_denominator()) / 2
        return intersection * min_jaccard.denominator >= union * min_jaccard.numerator

    def candidates(self, labels: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Find candidate pairs by searching all tries bottom-up with ever shorter label prefixes.

        The search for a text stops once all its ``eligible`` pairs are found, as in a cluster of
        near-duplicates, or otherwise at the depth that achieves the target recall.
        """
        order = np.argsort(labels, axis=0)
        sorted_labels = np.take_along_axis(labels, order, axis=0)
        label_diffs = np.vstack(
            [np.zeros_like(sorted_labels[:1]), sorted_labels[1:] ^ sorted_labels[:-1]]
        )
        matched = np.zeros_like(eligible)
        node_ids = np.empty(labels.shape, np.int32)
        for depth in range(MAX_DEPTH, 0, -1):
            active_rows = np.flatnonzero((eligible & ~matched).any(axis=1))
            if not len(active_rows):
                break
            is_node_start = label_diffs >> 8 * (MAX_DEPTH - depth) != 0
            np.put_along_axis(node_ids, order, np.cumsum(is_node_start, axis=0), axis=0)
            matched[active_rows] = (node_ids[active_rows, None] == node_ids).any(axis=2)
            if self.recall_at(depth) >= self.recall:
                break
        return matched & eligible

    def _shingles(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return word values (zero-padded for short texts), shingle starts and per-text offsets."""
        counts = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        padded = np.insert(
            values, np.repeat(words.offsets[1:], counts - words.counts), 0
        )
        n_shingles = np.maximum(counts - self.shingle_words + 1, 0)
        return (
            padded,
            concat_ranges(lengths_to_offsets(counts)[:-1], n_shingles),
            lengths_to_offsets(n_shingles),
        )

    def _shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a bitset of those shared with other texts.

        Shingles are dictionary-encoded rather than hashed, so the result is exact.
        """
        words = texts.lower().words(_WORD_BYTE_CLASSES)
        word_ids = words.to_arrow().dictionary_encode().indices.to_numpy() + 1
        word_ids, starts, offsets = self._shingles(words, word_ids)
        shingle_word_ids = word_ids[starts[:, None] + np.arange(self.shingle_words)]
        byte_width = shingle_word_ids.itemsize * self.shingle_words
        shingles = Texts(
            shingle_word_ids.tobytes(), np.arange(len(starts) + 1) * byte_width
        ).to_arrow()
        row_shingle_keys = np.sort(
            list_parent_indices(offsets) << 32
            | shingles.dictionary_encode().indices.to_numpy()
        )
        rows, shingles = np.divmod(
            row_shingle_keys[run_start_mask(row_shingle_keys)], 2**32
        )

        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        block_index, bit_index = np.divmod(
            np.cumsum(is_shared, dtype=np.uint64)[shingles[shared_mask]], 64
        )
        bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(bitsets, (rows[shared_mask], block_index), np.uint64(1) << bit_index)
        return np.bincount(rows, minlength=len(texts)), bitsets
