"""Shared training utilities: fold assignment, bounded sampling of labelled data, calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import limit_arrow_batch_size, checkpoint_step, sanitize_text


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a row is in ``fold``, by the CRC-32 of ``doc_id`` as a string; null if no id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. The result has ``draw`` (a hash of the id),
    ``label`` and ``text``, deduplicated by id. Null labels, null ids and ids with conflicting
    labels are dropped.
    """
    limit_arrow_batch_size(docs.sparkSession)
    label = F.col("label").cast("int")
    sampled_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", F.xxhash64("doc_id").alias("draw"), "label")
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return checkpoint_step(
        examples.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression on a few dense features using damped Newton steps.

    Returns the feature weights followed by the intercept.
    """
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (np.logaddexp(0, logits) - labels * logits).sum() + ridge * (
            coefs @ coefs
        ) / 2

    for _ in range(30):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge * weights)
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights - step / 4**n for n in range(4)), key=loss)
    return weights
