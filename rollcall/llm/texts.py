"""Text batches stored in a single UTF-8 buffer for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.arrays import (
    mix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    window_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
#: ASCII letters and digits, plus all bytes of non-ASCII characters.
WORD_BYTES = bytes(byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum())
PUNCTUATION = bytes(byte for byte in range(256) if byte not in WHITE_SPACE + WORD_BYTES)

_LOAD_BYTES = 8
_MASKS = np.array([2 ** (8 * n) - 1 for n in range(_LOAD_BYTES + 1)], np.uint64)


def byte_classes(*classes: bytes) -> bytes:
    """Build a lookup table for :meth:`Texts.words`. A word is a maximal run of same-class bytes."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(_LOAD_BYTES), strides=(1,))


@dataclass(frozen=True)
class Texts:
    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty text."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls.joined([])
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, texts: Sequence[bytes]) -> Texts:
        return cls(
            b"".join(texts), lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, rows: np.ndarray) -> Texts:
        return Texts.of(self.to_arrow().take(rows))

    def lower_ascii(self) -> Texts:
        return Texts(self.data.lower(), self.offsets)

    def lower(self) -> Texts:
        return Texts.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def words(self, class_table: bytes) -> Words:
        class_ids = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[runs]
        return Words(
            self.data,
            starts,
            boundaries[runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-byte n-gram at each offset; see :meth:`has_room` for valid offsets."""
        load_width = min(width, _LOAD_BYTES)
        packed = (
            sliding_uint64(self.data + bytes(width - load_width)) & _MASKS[load_width]
        )
        return window_hashes(packed, width, load_width)

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the offsets where a ``width``-byte window fits within a single text."""
        fits = np.ones(len(self.data), bool)
        tail_lengths = np.minimum(self.lengths, width - 1)
        fits[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return fits

    def pieces(
        self, size: int, overlap: int
    ) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
        """Yield batches of about ``size`` bytes, with each chunk's source row and start offset.

        Longer texts are split every ``size`` bytes, and each chunk extends ``overlap`` bytes into
        the next.
        """
        counts = -(-self.lengths // size)
        rows = np.repeat(np.arange(len(self)), counts)
        chunk_offsets = concat_ranges(0, counts) * size
        starts = self.offsets[rows] + chunk_offsets
        ends = np.minimum(starts + size + overlap, self.offsets[rows + 1])
        for batch in batch_slices(ends - starts, size):
            spans = zip(starts[batch].tolist(), ends[batch].tolist())
            yield Texts.joined([self.data[a:b] for a, b in spans]), rows[
                batch
            ], chunk_offsets[batch]


@dataclass(frozen=True)
class Words:
    """Words stored as ordered byte ranges of ``data``; ``offsets`` groups them by source text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(1, len(boundaries), 2))
        )

    def hashes(self) -> np.ndarray:
        packed = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(packed[self.starts] & _MASKS[np.minimum(lengths, _LOAD_BYTES)])
        long_words = np.flatnonzero(lengths > _LOAD_BYTES)
        n_extra = (lengths[long_words] - 1) // _LOAD_BYTES
        word_idx = np.repeat(long_words, n_extra)
        offset = concat_ranges(1, n_extra) * _LOAD_BYTES
        block_lengths = np.minimum(lengths[word_idx] - offset, _LOAD_BYTES)
        extra_blocks = packed[self.starts[word_idx] + offset] & _MASKS[block_lengths]
        np.add.at(hashes, word_idx, mix64(mix64(extra_blocks) + offset.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
