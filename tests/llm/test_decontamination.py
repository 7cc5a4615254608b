import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    make_random_text,
    records,
    stored,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for n in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[n : n + 10])].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for n in range(len(words) - width + 1):
                if (ngram := tuple(words[n : n + width])) in item_ids_by_ngram:
                    hit_positions.update(range(n, n + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return make_dataframe(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("max_shard_bytes", [2**20, 250])
def test_hits_match_brute_force_regardless_of_shard_size(spark, max_shard_bytes):
    rng = random.Random(1)

    def make_text(n):
        return "".join(rng.choice(["a ", "A, ", "é-", "É\n"]) for _ in range(n))

    items = [
        (n, make_text(size))
        for n, size in enumerate([4, 5, 8, 9, 10, 11, 40, 60, 60, 7, 12])
    ]
    items += [
        (3, "x"),
        (3, "x"),
        (None, "çödé 日本語"),
        (20, None),
        (21, "..."),
        (22, items[6][1]),
    ]
    texts = (
        [make_text(rng.randint(0, 900)) for _ in range(40)]
        + EDGE_CASE_TEXTS
        + [items[7][1]] * 2
    )
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), 10, max_shard_bytes
    )
    for row, (n_words, hit_positions, ids) in zip(
        records(result), brute_force_contamination(texts, items), strict=True
    ):
        assert [
            n for span in row["hit_spans"] for n in range(span["start"], span["end"])
        ] == hit_positions
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            ids,
        )
        assert row["contaminated"] == bool(hit_positions)


def test_ngram_matches_at_end_of_long_text_but_not_across_documents(spark):
    words = make_random_text(1, 10).split()
    texts = [
        " ".join(words[:5]),
        " ".join(words[5:]),
        "filler " * 400_000 + "-".join(words).upper(),
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, [(1, " ".join(words))])
    )
    assert [row["n_hit"] for row in records(result.drop("text"))] == [0, 0, 10]


def test_empty_benchmark_produces_no_hits(spark):
    (row,) = records(
        find_contamination(documents(spark, ["two words"]), benchmark(spark, []))
    )
    assert (row["n_words"], row["item_ids"], row["contaminated"]) == (2, [], False)


def test_exact_comparison_rejects_hash_collisions():
    matcher = WuManber(pa.array(list("ab")), np.ones(2, np.uint64), np.array([0]), 2)
    positions, _ = matcher.find(pa.array(list("bbab")), np.ones(4, np.uint64))
    assert positions.tolist() == [2]


def test_job_matches_brute_force(spark, medium_dir):
    items = [
        (item["item_id"], item["text"]) for item in stored(medium_dir, "benchmark")
    ]
    expected = brute_force_contamination(
        [doc["text"] for doc in stored(medium_dir, "documents")], items
    )
    rows = records(jobs.benchmark_overlap(spark, medium_dir))
    assert any(row["contaminated"] for row in rows)
    for row, (n_words, hit_positions, ids) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert list(row.values())[1:] == [
            n_words,
            len(hit_positions),
            len(ids),
            digest,
            bool(hit_positions),
        ]
