import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.repeated_spans import remove_repeats
from rollcall.llm.run_length_index import RunLengthIndex
from rollcall.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    records,
    stored,
)


def brute_force_repeated_spans(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = start + length
            else:
                spans.append({"start": start, "end": start + length})
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        yield spans, b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def make_overlapping_texts(seed, n_texts):
    rng = random.Random(seed)
    passages = [make_random_text(n, 60, "abcdé日") for n in range(4)] + [
        "z" * 300,
        "ab " * 90,
        make_random_text(9, 9) * 4,
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[:70],
                passage[rng.randrange(99) :],
                make_random_text(rng.random(), 9),
            ]
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(7)))
        for _ in range(n_texts)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6))
def test_matching_statistics_agree_with_sorted_suffixes(texts):
    index = RunLengthIndex(Texts.joined(texts))
    lengths, match_positions = index.matching_statistics()
    suffixes = sorted(
        (text[n:], offset + n)
        for text, offset in zip(texts, index.offsets)
        for n in range(len(text) + 1)
    )
    for (prev_suffix, prev_position), (suffix, position) in zip(suffixes, suffixes[1:]):
        assert lengths[position] == len(os.path.commonprefix([prev_suffix, suffix]))
        assert match_positions[position] == prev_position or not suffix


def test_duplicate_texts_add_few_index_runs():
    text = make_random_text(1, 200).encode()
    assert len(RunLengthIndex(Texts.joined([text] * 50)).first_rows) < len(text) + 50


@pytest.mark.parametrize(
    ("length", "anchor_length", "max_passages"), [(100, 32, 3), (13, 3, 40)]
)
def test_removal_matches_brute_force(
    spark, many_tasks, length, anchor_length, max_passages
):
    long_text = make_random_text(5, 50_000)
    texts = [
        *make_overlapping_texts(1, 150),
        *EDGE_CASE_TEXTS,
        "q" * 99,
        "q" * 100,
        "q" * 101,
        long_text + long_text[:999],
        "y" * 10**6,
    ]
    docs = documents(spark, texts).repartition(3)
    rows = records(remove_repeats(docs, length, anchor_length, max_passages))
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_repeated_spans(texts, length), strict=True
    ):
        assert (row["removed_spans"], row["kept_bytes"]) == (spans, kept_bytes)
        assert row["n_bytes"] - row["n_removed"] == len(kept_bytes)


def test_null_and_duplicate_ids_are_ordered_deterministically(spark):
    text = make_random_text(1, 50)
    other_text = make_random_text(2, 50)
    texts = [text, text, text, text, other_text + "!", "?" + other_text]
    rows = records(remove_repeats(documents(spark, texts, [None, 7, -2, -2, 3, 3])))
    removals = sorted((row["n_removed"], row["doc_id"] or 0) for row in rows)
    expected_removals = [(len(text), 0), (len(text), 7), (len(other_text), 3)]
    assert removals == sorted([(0, -2), (0, -2), (0, 3), *expected_removals])


def test_job_matches_brute_force(spark, medium_dir):
    texts = [doc["text"] for doc in stored(medium_dir, "documents")]
    rows = records(jobs.repeat_removal(spark, medium_dir))
    for row, text, (spans, kept_bytes) in zip(
        rows, texts, brute_force_repeated_spans(texts, 100), strict=True
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(row.values())[1:] == [
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        ]
