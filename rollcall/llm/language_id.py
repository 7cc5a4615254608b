"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a binary linear classifier on
hashed byte n-grams. Decoding selects the codeword with the lowest loss, weighting each bit by its
accuracy for that language (Escalera, Pujol and Radeva, "Loss-weighted decoding for
error-correcting output coding", 2008). This tolerates a few misclassified bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import list_array, list_sums, struct_array, top_bits
from rollcall.llm.frames import (
    limit_arrow_batch_size,
    batched_text_udf,
    checkpoint_step,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.texts import Texts
from rollcall.llm.training import fit_logistic

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_HASH_BITS = 18
_NO_NGRAM_SLOT = 2**_HASH_BITS
_CHUNK_BYTES = 2**16
_MAX_LANGUAGES = 500
_MAX_EXHAUSTIVE_LANGUAGES = 5
_CALIBRATION_ROWS = 20_000
# Additive smoothing for n-gram frequencies and text lengths, to down-weight sparse evidence.
_FREQUENCY_SMOOTHING = 1e-5
_LENGTH_SMOOTHING = 10
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``code`` (+1/-1 codewords) and ``trust`` (decoding weights) have shape (n_languages, n_bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    trust: np.ndarray

    def decode(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best language index and the top two probabilities per row of bit logits."""
        bit_losses = np.logaddexp(0, np.hstack([-logits, logits]))
        weights = np.hstack(
            [self.trust * (self.code > 0), self.trust * (self.code < 0)]
        )
        losses = np.einsum("tb,lb->tl", bit_losses, weights)
        # Two codewords differ in about half their bits.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        probs = np.sort(
            np.pad(odds / odds.sum(axis=1, keepdims=True), ((0, 0), (1, 0)))
        )
        return losses.argmin(axis=1), probs[:, -1], probs[:, -2]


def train_language_model(
    docs: DataFrame, examples_per_language: int = 4000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``examples_per_language`` texts per language.

    Sampled texts are deduplicated and used in full. Rows with no language or no letters are
    skipped; if none remain, the model predicts only ``und``. N-grams are counted on the executors,
    and only the resulting weights are collected to the driver.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_df = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", _padded_text()
    )
    doc_counts = dict(
        valid_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    languages = list(doc_counts) or [UNDETERMINED]
    code = build_codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(
            languages, code, np.zeros((_NO_NGRAM_SLOT + 1, 0)), np.zeros(0), code
        )

    lang_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    indexed_df = valid_df.select(lang_index.alias("lang"), "text")
    sample_df = checkpoint_step(
        _sample_per_language(
            indexed_df, list(doc_counts.values()), examples_per_language
        ).distinct()
    )
    log_ratios = _log_ratios(sample_df, code)

    def compute_margins(texts: Texts) -> pa.Array:
        return list_array(
            np.arange(len(texts) + 1) * code.shape[1],
            _margins(texts, log_ratios).ravel(),
        )

    calibration_set = _sample_per_language(
        sample_df, list(doc_counts.values()), _CALIBRATION_ROWS // len(languages)
    )
    margins = batched_text_udf(compute_margins, "array<double>")("text").alias(
        "margins"
    )
    calibration_set = calibration_set.select(
        "lang", F.xxhash64("text", "lang").alias("draw"), margins
    ).toArrow()
    calibration_set = calibration_set.sort_by("draw")
    margins = (
        calibration_set["margins"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, code.shape[1])
    )
    return _calibrate_model(
        languages, code, log_ratios, calibration_set["lang"].to_numpy(), margins
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Exact
    ties are broken alphabetically. Only ``text`` is read, without truncation. Texts that are null
    or have no letters get ``und``, score 0 and the ambiguous flag. Duplicate rows get the same
    result.
    """

    def predict_batch(texts: Texts) -> pa.Array:
        best_index, best_prob, second_prob = model.decode(
            _margins(texts, model.weights) + model.biases
        )
        is_known = (texts.lengths > 0) & (model.languages != [UNDETERMINED])
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            (best_index + 1) * is_known
        )
        is_ambiguous = ~is_known | (best_prob - second_prob < min_score_gap)
        return struct_array(
            lang_pred=predictions, score=best_prob * is_known, ambiguous=is_ambiguous
        )

    predict_udf = batched_text_udf(
        predict_batch, "lang_pred string, score double, ambiguous boolean"
    )
    return with_struct_fields(docs, predict_udf(F.when(_has_letter(), _padded_text())))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or else pick the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(8 * math.log2(n_languages))
    balanced_splits = np.resize([1, -1], n_languages)[:, None].repeat(n_bits, axis=1)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _padded_text() -> Column:
    return F.concat(F.lit(" "), sanitize_text(), F.lit(" ")).alias("text")


def _sample_per_language(
    examples: DataFrame, doc_counts: list[int], n_per_language: int
) -> DataFrame:
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    return examples.where(
        hash_fraction
        < F.lit([n_per_language / count for count in doc_counts])[F.col("lang")]
    )


def _iter_ngram_slots(
    texts: Texts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, offsets and each byte's n-gram hash slot, in size-limited chunks."""
    normalized = Texts(texts.data.translate(_LETTERS_ONLY), texts.offsets)
    for order in _NGRAM_ORDERS:
        for chunks, rows, _ in normalized.pieces(_CHUNK_BYTES, order - 1):
            slots = top_bits(chunks.gram_hashes(order), _HASH_BITS)
            is_space = chunks.codes == ord(" ")
            skip_mask = ~chunks.has_room(order)
            skip_mask[:-1] |= is_space[:-1] & is_space[1:]
            slots[skip_mask] = _NO_NGRAM_SLOT
            yield rows, chunks.offsets, slots


def _margins(texts: Texts, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for rows, offsets, slots in _iter_ngram_slots(texts):
        np.add.at(sums, rows, list_sums(weights.take(slots, axis=0), offsets))
        np.add.at(
            ngram_counts,
            rows,
            list_sums((slots != _NO_NGRAM_SLOT).astype(np.int32), offsets),
        )
    return sums / (ngram_counts[:, None] + _LENGTH_SMOOTHING)


def _log_ratios(sample_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """Compute Naive Bayes weights per bit, weighting languages equally within each binary class."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = Texts.of(
                    batch["text"].filter(batch["lang"].to_numpy() == lang.as_py())
                )
                counts = np.zeros(_NO_NGRAM_SLOT + 1, np.int64)
                for _, _, slots in _iter_ngram_slots(texts):
                    np.add.at(counts, slots, 1)
                (slots,) = counts[:_NO_NGRAM_SLOT].nonzero()
                columns = [pa.repeat(lang, len(slots)), slots, counts[slots]]
                yield pa.record_batch(columns, ["lang", "slot", "count"])

    lang = F.col("lang")
    bytes_by_lang = dict(
        sample_df.groupBy(lang).agg(F.sum(F.octet_length("text"))).collect()
    )
    frequency = (
        F.col("count")
        / F.lit([float(bytes_by_lang.get(i, 1)) for i in range(len(code))])[lang]
    )

    def mean_frequency(class_mask: np.ndarray) -> Column:
        return (
            F.sum(frequency * F.lit((class_mask / class_mask.sum()).tolist())[lang])
            + _FREQUENCY_SMOOTHING
        )

    log_ratios = (
        F.log(mean_frequency(bit > 0) / mean_frequency(bit < 0)) for bit in code.T
    )
    counts_df = sample_df.mapInArrow(
        count_ngrams, "lang int, slot bigint, count bigint"
    )
    weights_df = counts_df.groupBy("slot").agg(
        F.array(*log_ratios).cast("array<float>")
    )
    slots, slot_weights = weights_df.toArrow().columns
    weights = np.zeros((_NO_NGRAM_SLOT + 1, code.shape[1]), np.float32)
    weights[slots] = (
        slot_weights.combine_chunks().flatten().to_numpy().reshape(-1, code.shape[1])
    )
    return weights


def _calibrate_model(
    languages: list[str],
    code: np.ndarray,
    log_ratios: np.ndarray,
    lang_indices: np.ndarray,
    margins: np.ndarray,
) -> LanguageModel:
    """Calibrate each bit's margins to logits and weight the bits by per-language accuracy."""
    targets = code[lang_indices] > 0
    scales, biases = np.array(
        [fit_logistic(*bit_data) for bit_data in zip(margins.T, targets.T)]
    ).T
    n_correct = np.ones(code.shape)
    np.add.at(n_correct, lang_indices, (margins * scales + biases > 0) == targets)
    decoding_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        code,
        log_ratios * scales.astype(np.float32),
        biases,
        decoding_weights,
    )
