"""Encode documents to byte-level BPE token ids and decode them back to text.

Both are narrow transformations with no shuffle. Each task splits its texts into words and encodes
each distinct word once, using speculation and verification (see :mod:`rollcall.llm.bpe_merges`).
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from rollcall.llm.bpe_merges import MergeTable
from rollcall.llm.bpe_words import WordSplitter
from rollcall.llm.frames import (
    limit_arrow_batch_size,
    batched_text_udf,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.texts import Texts

_CHUNK_BYTES = 2**21

# Unsupported tokenizer options. They would change the token ids, so none may be enabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Tokenizer:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library.

    Truncation, padding and post-processing are not applied. Any other setting that would change
    the token ids, such as a normaliser, raises ``ValueError``.
    """

    def __init__(self, config: Mapping):
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        token_bytes = [b""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, token_id in vocab.items():
            if char_to_byte.keys() >= set(token):
                token_bytes[token_id] = bytes(map(char_to_byte.get, token))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self.merges = MergeTable(token_bytes, [(vocab[a], vocab[b]) for a, b in pairs])
        for content, token_id in self.added.items():
            token_bytes[token_id] = content
        # Append an empty entry that all out-of-vocabulary ids map to.
        self.spellings = Texts.joined([*token_bytes, b""])
        self.splitter = WordSplitter()

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: Texts) -> pa.Array:
        starts, ends, added_ids = self._added_tokens(texts)
        boundaries = np.unique(np.concatenate([texts.offsets, starts, ends]))
        words = self.splitter.split(Texts(texts.data, boundaries))
        dict_encoded = words.to_arrow().dictionary_encode()
        encodings = self.merges.encode(Texts.of(dict_encoded.dictionary))

        # Map the first word of an added token to its id, and its remaining words to an empty list.
        added_encodings = pa.array([[], *added_ids[:, None].tolist()], encodings.type)
        encoding_indices = dict_encoded.indices.to_numpy().copy()
        start_words, end_words = np.searchsorted(words.starts, [starts, ends])
        encoding_indices[concat_ranges(start_words, end_words - start_words)] = len(
            encodings
        )
        encoding_indices[start_words] = len(encodings) + 1 + np.arange(len(start_words))
        tokens_by_word = pa.concat_arrays([encodings, added_encodings]).take(
            encoding_indices
        )
        word_offsets = np.searchsorted(words.starts, texts.offsets)
        return list_array(
            tokens_by_word.offsets.to_numpy()[word_offsets], tokens_by_word.values
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = Texts(tokens.data, tokens.offsets[row_offsets])
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _added_tokens(self, texts: Texts) -> np.ndarray:
        """Find added tokens, such as end-of-text markers, and return their starts, ends and ids."""
        longest_first = sorted(self.added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        matches = [
            (offset + match.start(), offset + match.end(), self.added[match[0]])
            for offset, text in zip(texts.offsets.tolist(), texts)
            for match in pattern.finditer(text)
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` and add the result as a ``token_ids`` column.

    Null or empty text produces no tokens, long text is never truncated, and duplicate rows are
    preserved. Added tokens found in the text are mapped to their ids; none are inserted.
    """
    token_ids = batched_text_udf(tokenizer.encode, "array<int>", _CHUNK_BYTES)(
        sanitize_text()
    )
    return with_struct_fields(docs, F.struct(token_ids.alias("token_ids")))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``decoded`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    decoded = F.arrow_udf(decode_ids, "string")("token_ids")
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 characters map to their own byte, and U+0100 onwards map to the remaining bytes.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(others)
    }


def _validate_byte_level_config(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, _MODEL_OPTIONS))
        or any(
            token.get(opt)
            for token in config["added_tokens"]
            for opt in _ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
