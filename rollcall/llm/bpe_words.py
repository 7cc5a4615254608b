"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is a run of letters, of digits or of other visible characters, with an optional leading
space; an English contraction; or a run of whitespace, excluding its last character if a visible one
follows. These rules depend only on adjacent characters, so they are vectorised over all positions.
"""

from __future__ import annotations

import numpy as np

from rollcall.llm.texts import Texts, Words

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)
_CLASS_SAMPLE_CHARS = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_N_CODE_POINTS = 0x110000


class WordSplitter:
    def __init__(self):
        self.known_classes = np.full(_N_CODE_POINTS, _UNKNOWN, np.uint8)

    def split(self, texts: Texts) -> Words:
        """Split each text into contiguous words without dropping any characters."""
        code_points = np.frombuffer(texts.data.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(
            np.flatnonzero(texts.codes & 0xC0 != 0x80), len(texts.data)
        )
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True

        classes = self._classes(code_points)
        is_last_blank = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:-1]
        )
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_last_blank
        _split_contractions(code_points, is_word_start, is_text_start)

        bounds = byte_offsets[is_word_start]
        return Words(
            texts.data, bounds[:-1], bounds[1:], np.searchsorted(bounds, texts.offsets)
        )

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        classes = self.known_classes[code_points]
        uncached = np.unique(code_points[classes == _UNKNOWN])
        if not len(uncached):
            return classes
        self.known_classes[uncached] = [
            _classify_character(chr(cp)) for cp in uncached.tolist()
        ]
        return self.known_classes[code_points]


def _classify_character(char: str) -> int:
    """Classify a character with ``tokenizers``, whose Unicode version differs from Python's."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, sample in _CLASS_SAMPLE_CHARS.items()
        if len(split(sample + char)) == 1
    )
    return next(matches, _BLANK)


def _split_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_text_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True
