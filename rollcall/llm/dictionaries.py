"""Train a pair of zstandard dictionaries that discriminate between two classes of text.

The built-in zstandard trainer selects content by frequency. Toxic text consists mostly of ordinary
language, so two such dictionaries differ far more by noise than by toxicity. Here each dictionary
gets the discriminative *phrases* (words and their prefixes) of its class. Both also get the
*fragments* (substrings) of those phrases that occur in non-toxic words, so that a partial match
compresses equally well with either dictionary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Delimiters added around each word before compression, so that matches capture word boundaries.
WORD_START, WORD_END = " ", "|"

_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_PHRASE_LENGTHS = (6, 7, 8, 9, 24)
_MIN_FRAGMENT_BYTES = 6
# A discriminative phrase is more than this many times as frequent in its class as in the other.
_MIN_RATIO = 10


@dataclass(frozen=True)
class PhraseCounts:
    """Counts of a sample's documents and most discriminative phrases, by fold and label.

    Within a document, a phrase is counted once for each distinct word that starts with it.
    """

    n_docs: np.ndarray
    phrases: list[str]
    counts: np.ndarray
    #: The phrase fragments found in each fold's non-toxic (label 0) words.
    fragments: list[set[str]]

    def dictionaries(self, folds: Sequence[int]) -> tuple[bytes, bytes]:
        """Build the dictionary contents for labels 0 and 1 from the given ``folds``."""
        counts = self.counts[:, folds].sum(axis=1)
        n_docs = self.n_docs[folds].sum(axis=0)
        shared = sorted(set().union(*(self.fragments[fold] for fold in folds)))
        selected = (
            np.flatnonzero(_is_discriminative(counts, n_docs, label))
            for label in (0, 1)
        )
        # Put shared fragments last, where they are cheapest to reference and have the same offsets
        # in both dictionaries.
        parts = (
            [*(self.phrases[i] for i in rows[::-1]), *shared, "\0" * 8]
            for rows in selected
        )
        return tuple("\0".join(entries).encode() for entries in parts)


def count_phrases_by_class(
    sample_df: DataFrame, n_folds: int, max_phrases: int
) -> PhraseCounts:
    """Count phrases on the executors, given a sample with ``fold``, ``label`` and ``text``."""
    n_docs = np.zeros((n_folds, 2), np.int64)
    for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
        n_docs[fold, label] = count
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    delimited = F.transform(
        words, lambda word: F.concat(F.lit(WORD_START), word, F.lit(WORD_END))
    )
    tokenized_df = sample_df.select("fold", "label", delimited.alias("words"))

    phrases, counts = _top_discriminative_phrases(tokenized_df, n_docs, max_phrases)
    totals = counts.sum(axis=1), n_docs.sum(axis=0)
    selected = np.flatnonzero(
        _is_discriminative(*totals, 0) | _is_discriminative(*totals, 1)
    )
    phrases = [phrases[i] for i in selected]
    non_toxic_df = tokenized_df.where(F.col("label") == 0).select(
        "fold", F.explode("words").alias("word")
    )
    return PhraseCounts(
        n_docs,
        phrases,
        counts[selected],
        _find_phrase_fragments(non_toxic_df.distinct(), phrases, n_folds),
    )


def _is_discriminative(
    counts: np.ndarray, n_docs: np.ndarray, label: int
) -> np.ndarray:
    """Return whether each phrase has a strong, statistically significant link to ``label``."""
    expected = counts.sum(axis=1, keepdims=True) * (n_docs + 1) / (n_docs.sum() + 2)
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    rates = counts / (n_docs + 1)
    exceeds_min_ratio = rates[:, label] > _MIN_RATIO * rates[:, 1 - label]
    return exceeds_min_ratio & (log_likelihood_ratio > math.log(4 * n_docs.sum() + 1))


def _top_discriminative_phrases(
    tokenized_df: DataFrame, n_docs: np.ndarray, limit: int
) -> tuple[list[str], np.ndarray]:
    def extract_prefixes(word: Column) -> Column:
        return F.array_distinct(
            F.array(*(F.substring(word, 1, n) for n in _PHRASE_LENGTHS))
        )

    phrase = F.explode(F.flatten(F.transform("words", extract_prefixes))).alias(
        "phrase"
    )
    group_index = F.col("fold") * 2 + F.col("label")
    group_counts = F.array(*(F.count_if(group_index == i) for i in range(n_docs.size)))
    class_sizes = (n_docs.sum(axis=0) + 1).tolist()

    def score(label: int) -> Column:
        """Score a phrase by its count above the minimum ratio, weighting rarer classes higher."""
        class_count, other_count = (
            F.count_if(F.col("label") == i) for i in (label, 1 - label)
        )
        excess = (
            class_count
            - _MIN_RATIO * class_sizes[label] / class_sizes[1 - label] * other_count
        )
        return excess * math.log(sum(class_sizes) / class_sizes[label])

    top_rows = (
        tokenized_df.select("fold", "label", phrase)
        .groupBy("phrase")
        .agg(group_counts.alias("counts"), F.greatest(score(0), score(1)).alias("lead"))
        .where(F.col("lead") > 0)
        .orderBy(F.desc("lead"), "phrase")
        .take(limit)
    )
    counts = np.array([row["counts"] for row in top_rows], np.int64).reshape(
        -1, *n_docs.shape
    )
    return [row["phrase"] for row in top_rows], counts


def _find_phrase_fragments(
    words_df: DataFrame, phrases: list[str], n_folds: int
) -> list[set[str]]:
    """Return, per fold, the substrings of ``phrases`` found in words containing no full phrase."""

    def find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        phrase_set = set(phrases)
        for phrase in phrases:
            for part in (
                phrase[start : end + 1]
                for end in range(len(phrase))
                for start in range(end)
            ):
                if len(part.encode()) >= _MIN_FRAGMENT_BYTES or part == phrase:
                    automaton.add_word(part, part)
        automaton.make_automaton()
        matches_by_fold = [set() for _ in range(n_folds)]
        for batch in batches:
            for fold, word in zip(*batch.to_pydict().values()):
                if phrase_set.isdisjoint(
                    parts := [part for _, part in automaton.iter(word)]
                ):
                    matches_by_fold[fold].update(parts)
        parts = pa.array(map(list, matches_by_fold), pa.list_(pa.string()))
        yield pa.record_batch({"fold": np.arange(n_folds), "parts": parts})

    fragments = [set() for _ in range(n_folds)]
    if phrases:
        matches_df = words_df.mapInArrow(
            find_fragments, "fold bigint, parts array<string>"
        )
        for fold, fragment in (
            matches_df.select("fold", F.explode("parts")).distinct().collect()
        ):
            fragments[fold].add(fragment)
    return [
        parts - {part[1:] for part in parts} - {part[:-1] for part in parts}
        for parts in fragments
    ]
