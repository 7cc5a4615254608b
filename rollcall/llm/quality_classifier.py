"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). Training runs on the
executors. Each shard of the sample updates its own copy of the learner, and the copies are averaged
between rounds. Scoring is a narrow transformation: one sparse dot product per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    batch_slices,
    top_bits,
    window_hashes,
)
from rollcall.llm.frames import (
    CHUNK_BYTES,
    batched_text_udf,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.texts import PUNCTUATION, WORD_BYTES, Texts, byte_classes
from rollcall.llm.training import labelled_sample, sigmoid

_TOKEN_BYTE_CLASSES = byte_classes(WORD_BYTES, PUNCTUATION)
_NGRAM_ORDERS = (1, 2)
_HASH_BITS = 18
_SHARD_BYTES = 2**23

# Feature layout: hashed n-grams, bias, repeat ratio per n-gram order, then length buckets.
_BIAS_SLOT = 2**_HASH_BITS
_FIRST_LENGTH_SLOT = _BIAS_SLOT + 1 + len(_NGRAM_ORDERS)
_N_SLOTS = _FIRST_LENGTH_SLOT + 32


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The state array has two rows: ``z`` and the squared gradient sums."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.001
    rounds: int = 2
    sweeps: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, grad_sq_sum = state
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, grad_sq_sum = active_state = state.take(indices, axis=1)
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        state[0, indices] = (
            z
            + gradient
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[1, indices] = new_grad_sq_sum


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def scores(self, texts: Texts) -> pa.Array:
        offsets, indices, values = extract_features(texts)
        return pa.array(sigmoid(list_sums(self.weights[indices] * values, offsets)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit the model on a :func:`labelled_sample` of at most ``max_examples`` full documents.

    With no training examples, every score is 0.5. The model does not depend on row order.
    """
    sample = labelled_sample(docs, labels, max_examples)
    n_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / _SHARD_BYTES)
    shards = sample.groupBy(F.pmod("draw", F.lit(n_shards)))
    state = np.zeros((2, _N_SLOTS))
    for _ in range(learner.rounds):

        def compute_state_delta(shard: pa.Table) -> pa.Table:
            delta = _train_on_shard(learner, state, shard.sort_by("draw")) - state
            (indices,) = delta[1].nonzero()
            return pa.table(
                {"slot": indices, "z": delta[0, indices], "squares": delta[1, indices]}
            )

        deltas = shards.applyInArrow(
            compute_state_delta, "slot bigint, z double, squares double"
        )
        # Sum as decimals so the result does not depend on aggregation order.
        sum_exprs = (
            F.sum(F.col(c).cast("decimal(28, 14)")).cast("double")
            for c in ("z", "squares")
        )
        indices, *sums = map(
            np.array, deltas.groupBy("slot").agg(*sum_exprs).toArrow().columns
        )
        state[:, indices] += np.array(sums) / n_shards
    return QualityModel(learner.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability that ``text`` has label 1.

    Null and empty texts are scored using only the bias and their length bucket. Long texts are not
    truncated, and duplicate rows get the same score.
    """
    score = batched_text_udf(model.scores, "double")(sanitize_text())
    return with_struct_fields(docs, F.struct(score.alias("score")))


def extract_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in CSR form: offsets, feature indices and values.

    Tokenization is case-sensitive and includes punctuation tokens.
    """
    rows, indices, values = map(np.concatenate, zip(*_iter_feature_groups(texts)))
    order = np.argsort(rows, kind="stable")
    return (
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        indices[order],
        values[order],
    )


def _iter_feature_groups(
    texts: Texts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    tokens = texts.words(_TOKEN_BYTE_CLASSES)
    all_rows = np.arange(len(texts))
    ones = np.ones(len(texts))
    yield all_rows, np.full(len(texts), _BIAS_SLOT), ones
    yield all_rows, _FIRST_LENGTH_SLOT + np.log2(tokens.counts + 1).astype(
        np.int64
    ), ones / 4
    hashes = tokens.hashes()
    for i, order in enumerate(_NGRAM_ORDERS, 1):
        starts, offsets = tokens.window_starts(order)
        indices = top_bits(window_hashes(hashes, order)[starts], _HASH_BITS)
        packed_keys, counts = np.unique(
            list_parent_indices(offsets) << _HASH_BITS | indices, return_counts=True
        )
        rows = packed_keys >> _HASH_BITS
        n_ngrams = np.diff(offsets)
        # Square roots of relative frequencies give every text's vector the same L2 norm.
        yield rows, packed_keys & (2**_HASH_BITS - 1), np.sqrt(counts / n_ngrams[rows])
        n_repeats = n_ngrams - np.bincount(rows, minlength=len(texts))
        yield all_rows, np.full(len(texts), _BIAS_SLOT + i), n_repeats / np.maximum(
            n_ngrams, 1
        )


def _train_on_shard(learner: Ftrl, state: np.ndarray, shard: pa.Table) -> np.ndarray:
    state, vectors = state.copy(), []
    for chunk in batch_slices(Texts.of(shard["text"]).lengths, CHUNK_BYTES):
        offsets, indices, values = extract_features(Texts.of(shard["text"][chunk]))
        vectors += zip(
            np.split(indices, offsets[1:-1]), np.split(values, offsets[1:-1])
        )
    for _ in range(learner.sweeps):
        for (indices, values), label in zip(vectors, shard["label"].to_pylist()):
            learner.update(state, indices, values, label)
    return state
