"""Vectorised byte-pair encoding using speculation and verification.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap candidate
can therefore be verified pair by pair, and only words that fail need the full merge algorithm.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from rollcall.llm.arrays import (
    list_array,
    lengths_to_offsets,
    list_parent_indices,
    run_start_mask,
)
from rollcall.llm.texts import Texts

_NONE = -1
_MAX_VECTORISED_BYTES = 128

#: Parallel arrays of word indices and token ids, in token order.
Tokens = tuple[np.ndarray, np.ndarray]


class MergeTable:
    """BPE merge rules, built from the bytes of each token id and the merge pairs in rank order."""

    def __init__(self, token_bytes: Sequence[bytes], pairs: Sequence[tuple[int, int]]):
        vocab = {token: token_id for token_id, token in enumerate(token_bytes)}
        self.n_ids = len(token_bytes)
        self.byte_ids = np.array([vocab[bytes([byte])] for byte in range(256)])
        self.left, self.right = np.array(pairs, np.int64).reshape(-1, 2).T
        self.result = np.array(
            [vocab[token_bytes[a] + token_bytes[b]] for a, b in pairs], np.int64
        )
        self.pairs = pd.Index(self.left * self.n_ids + self.right)
        self.never = len(pairs)

        ranks = np.arange(len(pairs))
        self.made_at = np.full(self.n_ids, _NONE)
        self.made_at[self.result] = ranks
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if (self.made_at[self.result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )

        # Exclude tokens that are not the encoding of their own bytes, as no encoding contains them.
        merged_ids = self.result.tolist()
        word_ids, _ = self.merge(Texts.joined([token_bytes[i] for i in merged_ids]))
        reachable = self.result[
            np.bincount(word_ids, minlength=len(merged_ids)) == 1
        ].tolist()
        self.edges, self.token_at = _build_trie(
            {token_bytes[i]: i for i in [*self.byte_ids, *reachable]}
        )

    def encode(self, words: Texts) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        word_ids, tokens = self.propose(words)
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        invalid = np.zeros(len(words), bool)
        invalid[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True

        invalid_ids = np.flatnonzero(invalid)
        verified = ~invalid[word_ids]
        exact_word_ids, exact_tokens = self.merge(words.take(invalid_ids))
        parts = [
            (word_ids[verified], tokens[verified]),
            (invalid_ids[exact_word_ids], exact_tokens),
        ]
        word_ids, tokens = _sort_tokens_by_word(parts)
        offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
        return list_array(offsets, tokens.astype(np.int32))

    def propose(self, words: Texts) -> Tokens:
        """Build a candidate encoding of each word by greedy longest-prefix matching."""
        is_long = words.lengths > _MAX_VECTORISED_BYTES
        matches = [
            self._propose_long(words, i) for i in np.flatnonzero(is_long).tolist()
        ]
        word_ids = np.flatnonzero(~is_long)
        starts = words.offsets[word_ids]
        while len(word_ids):
            ends = words.offsets[word_ids + 1]
            tokens, starts = self._longest_matches(words.codes, starts, ends)
            matches.append((word_ids, tokens))
            word_ids = word_ids[starts < ends]
            starts = starts[starts < ends]
        return _sort_tokens_by_word(matches)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the encoding of its own bytes.

        Undoing the merges in reverse order visits every two tokens that were adjacent across the
        boundary. The pair is incompatible if any of those would have merged before the undone step.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), self.never)
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & ((left_rank != _NONE) | (right_rank != _NONE))
            )
            pending = pending[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            # Merges of equal rank are applied from left to right.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left_rank], left[active])
            right = np.where(undo_left, right[active], self.left[right_rank])
        return is_compatible

    def merge(self, words: Texts) -> Tokens:
        """Run exact BPE, merging every word's leftmost lowest-rank pair on each iteration."""
        is_long = words.lengths > _MAX_VECTORISED_BYTES
        finished = [
            self._merge_long(words, i) for i in np.flatnonzero(is_long).tolist()
        ]
        word_ids = list_parent_indices(words.offsets)
        is_short = ~is_long[word_ids]
        word_ids = word_ids[is_short]
        tokens = self.byte_ids[words.codes[is_short]]
        ranks = self._ranks_at(word_ids, tokens, np.arange(len(tokens)))
        while len(tokens):
            word_starts = np.flatnonzero(run_start_mask(word_ids))
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), word_starts
            )
            can_merge = best >> 32 < self.never
            active = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
            finished.append((word_ids[~active], tokens[~active]))

            positions = best[can_merge] & 0xFFFFFFFF
            tokens[positions] = self.result[ranks[positions]]
            active[positions + 1] = False
            ranks[positions] = ranks[positions - 1] = _NONE
            word_ids = word_ids[active]
            tokens = tokens[active]
            ranks = ranks[active]
            changed = np.flatnonzero(ranks == _NONE)
            ranks[changed] = self._ranks_at(word_ids, tokens, changed)
        return _sort_tokens_by_word(finished)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left * self.n_ids + right)
        return np.where(ranks == _NONE, self.never, ranks)

    def _ranks_at(
        self, word_ids: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(tokens) - 1)
        has_next = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(
            has_next, self._ranks(tokens[positions], tokens[next_positions]), self.never
        )

    def _longest_matches(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each start and its end, using a vectorised trie traversal."""
        tokens = np.empty_like(starts)
        match_ends = np.empty_like(starts)
        pending = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        positions = starts
        while len(pending):
            nodes = self.edges.get_indexer(nodes * 256 + codes[positions]) + 1
            positions = positions + 1
            hits = np.flatnonzero(self.token_at[nodes] != _NONE)
            tokens[pending[hits]], match_ends[pending[hits]] = (
                self.token_at[nodes[hits]],
                positions[hits],
            )
            active = (nodes > 0) & (positions < ends[pending])
            pending = pending[active]
            nodes = nodes[active]
            positions = positions[active]
        return tokens, match_ends

    def _propose_long(self, words: Texts, word_id: int) -> Tokens:
        """Greedily encode a long word, matching all offsets at once to avoid a pass per token."""
        codes = words.codes[words.offsets[word_id] : words.offsets[word_id + 1]]
        size = len(codes)
        tokens, match_ends = self._longest_matches(
            codes, np.arange(size), np.full(size, size)
        )
        token_starts = [0]
        while (pos := match_ends[token_starts[-1]]) < size:
            token_starts.append(pos)
        return np.full(len(token_starts), word_id), tokens[token_starts]

    def _merge_long(self, words: Texts, word_id: int) -> Tokens:
        """Merge a long word with a heap and a linked list; a pass per merge would be quadratic."""
        byte_ids = self.byte_ids[
            words.codes[words.offsets[word_id] : words.offsets[word_id + 1]]
        ]
        size, tokens = len(byte_ids), byte_ids.tolist()
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self.never]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + i for i, rank in enumerate(ranks) if rank < self.never
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                int(self.result[rank]),
                _NONE,
                self.never,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for i in {max(prev_pos[pos], 0), pos}:
                pair = (
                    tokens[i] * self.n_ids + tokens[next_pos[i]]
                    if next_pos[i] < size
                    else _NONE
                )
                ranks[i] = (
                    self.pairs.get_loc(pair) if pair in self.pairs else self.never
                )
                if ranks[i] < self.never:
                    heapq.heappush(heap, ranks[i] * size + i)
        tokens = np.array([token for token in tokens if token != _NONE])
        return np.full(len(tokens), word_id), tokens


def _build_trie(vocab: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its edges and the token id at each node.

    Edges are keyed by ``node * 256 + byte``, and edge n leads to node n + 1.
    """
    edges, node_tokens = {}, [_NONE]
    for token, token_id in vocab.items():
        node = 0
        for byte in token:
            node = edges.setdefault(node * 256 + byte, len(node_tokens))
            if node == len(node_tokens):
                node_tokens.append(_NONE)
        node_tokens[node] = token_id
    return pd.Index(list(edges)), np.array(node_tokens)


def _sort_tokens_by_word(parts: list[Tokens]) -> Tokens:
    empty = np.zeros(0, np.int64)
    word_ids, tokens = map(np.concatenate, zip((empty, empty), *parts))
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], tokens[order]
