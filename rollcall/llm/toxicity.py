"""Toxicity scoring based on compression distance.

Each text is split into short windows, which are compressed with two zstandard dictionaries: one
of toxic text and one of non-toxic text. A window's *gain* is the number of bytes saved by the
toxic dictionary. The score is based on how many windows reach each gain threshold, so a short
toxic passage is not diluted in a long document. Scoring is a narrow transformation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    run_start_mask,
)
from rollcall.llm.dictionaries import WORD_END, WORD_START, count_phrases_by_class
from rollcall.llm.frames import (
    batched_text_udf,
    checkpoint_step,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.texts import WORD_BYTES, Texts, byte_classes
from rollcall.llm.training import fit_logistic, labelled_sample, sigmoid

_WORD_BYTE_CLASSES = byte_classes(WORD_BYTES)
# A window contains the words that start within this many bytes. zstandard entropy-codes literals
# once there are 64 or more, so a match that leaves fewer could increase the compressed size.
_WINDOW_BYTES = 48
_GAIN_THRESHOLDS = np.array([1, 2, 4])
_N_FOLDS = 3
_CHUNK_BYTES = 2**20
# Pad each window: zstandard stores a block uncompressed unless compression saves enough, and does
# not search for matches at the end of a block.
_TRAILER = "\1" * 24
# Use a deep hash chain search, since words in the same family share a prefix.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 9,
    "window_log": 14,
    "hash_log": 17,
    "chain_log": 18,
}


@dataclass(frozen=True)
class ToxicityModel:
    #: Contents of the non-toxic and toxic dictionaries, in that order.
    dictionaries: tuple[bytes, bytes]
    #: Weights for :func:`compression_gain_features`, followed by the intercept.
    calibration: np.ndarray

    def scores(self, texts: Texts) -> pa.Array:
        *weights, intercept = self.calibration
        features = compression_gain_features(texts, self.dictionaries)
        has_gain = features[:, 0] > 0
        return pa.array(
            sigmoid((features * weights).sum(axis=1) + intercept) * has_gain
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_phrases: int = 5000,
) -> ToxicityModel:
    """Train a model on a :func:`labelled_sample` of at most ``max_examples`` full documents.

    Examples are deduplicated by text and label. The threshold weights are calibrated on
    out-of-fold gains, from dictionaries built without the document. If either class is missing,
    every score is 0.
    """
    sample = (
        labelled_sample(docs, labels, max_examples).select("label", "text").distinct()
    )
    sample = checkpoint_step(
        sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)))
    )
    phrase_counts = count_phrases_by_class(sample, _N_FOLDS, max_phrases)
    folds = list(range(_N_FOLDS))
    out_of_fold_dicts = [
        phrase_counts.dictionaries([n for n in folds if n != fold]) for fold in folds
    ]

    def compute_out_of_fold_features(text: pa.Array, fold: pa.Array) -> pa.Array:
        features = np.zeros((len(text), len(_GAIN_THRESHOLDS) + 1))
        for n, dictionaries in enumerate(out_of_fold_dicts):
            mask = fold.to_numpy() == n
            features[mask] = compression_gain_features(
                Texts.of(text.filter(mask)), dictionaries
            )
        return list_array(
            np.arange(len(text) + 1) * features.shape[1], features.ravel()
        )

    features = F.arrow_udf(compute_out_of_fold_features, "array<double>")(
        "text", "fold"
    )
    examples = sorted(
        [label, *values] for label, values in sample.select("label", features).collect()
    )
    examples = np.array(examples).reshape(-1, len(_GAIN_THRESHOLDS) + 2)
    return ToxicityModel(
        phrase_counts.dictionaries(folds), fit_logistic(examples[:, 1:], examples[:, 0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic.

    Texts are never truncated. A text scores 0 if none of its windows has a positive gain, which
    includes null and empty text. Duplicate rows get the same score.
    """
    score = batched_text_udf(model.scores, "double", _CHUNK_BYTES)(sanitize_text())
    return with_struct_fields(docs, F.struct(score.alias("score")))


def compression_gain_features(
    texts: Texts, dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's ``log1p`` window counts: one per gain threshold, then the total."""
    words = texts.lower().words(_WORD_BYTE_CLASSES)
    byte_offsets = lengths_to_offsets(
        words.ends - words.starts + len(WORD_START + WORD_END)
    )
    text_start = np.repeat(byte_offsets[words.offsets[:-1]], words.counts)
    window_start = byte_offsets[:-1] - (byte_offsets[:-1] - text_start) % _WINDOW_BYTES
    first_words = np.flatnonzero(run_start_mask(window_start))
    window_words = list_array(
        np.append(first_words, len(words.starts)), words.to_arrow().cast(pa.string())
    )
    joined = pc.binary_join(window_words, WORD_END + WORD_START)
    windows = list(
        Texts.of(
            pc.binary_join_element_wise(WORD_START, joined, WORD_END + _TRAILER, "")
        )
    )

    non_toxic_sizes, toxic_sizes = (
        _compressed_sizes(windows, content) for content in dictionaries
    )
    meets_threshold = (
        (non_toxic_sizes - toxic_sizes)[:, None] >= _GAIN_THRESHOLDS
    ).astype(np.int64)
    text_offsets = np.searchsorted(first_words, words.offsets)
    return np.log1p(
        np.column_stack(
            [list_sums(meets_threshold, text_offsets), np.diff(text_offsets)]
        )
    )


def _compressed_sizes(windows: list[bytes], content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
