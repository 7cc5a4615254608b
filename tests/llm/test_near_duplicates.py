import random
import re
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jobs, near_duplicates
from rollcall.llm.lsh_forest import LshForest
from rollcall.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from rollcall.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    records,
    stored,
)


def brute_force_near_duplicates(texts):
    """Return each text's class ID and link count, using exact Jaccard similarity."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for n, text in enumerate(texts):
        words = re.findall(r"(?a)\S+", (text or "").lower())
        shingle_sets.append(
            {
                tuple(words[k : k + 5])
                for k in range(max(len(words) - 4, 1) if words else 0)
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(n)
    classes, n_links = list(range(len(texts))), []
    for n, shingles in enumerate(shingle_sets):
        overlap_counts = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != n
        )
        linked = [
            k
            for k, overlap in overlap_counts.items()
            if 5 * overlap >= 4 * (len(shingles) + len(shingle_sets[k]) - overlap)
        ]
        merged = {classes[k] for k in [n, *linked]}
        classes = [
            min(merged) if class_id in merged else class_id for class_id in classes
        ]
        n_links.append(len(linked))
    return list(zip(classes, n_links))


def edited(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def collect_classes_and_links(df):
    return [(row["class_id"], row["n_links"]) for row in records(df.drop("text"))]


def test_finds_all_links_in_group_spanning_multiple_blocks(spark):
    chain = [make_random_text(2, 70)]
    for seed in range(12):
        chain.append(edited(chain[-1], seed))
    long_text = make_random_text(3, 100_000)
    at_threshold = [
        make_random_text(4, 14),
        make_random_text(4, 12),
        make_random_text(5, 14),
        make_random_text(5, 11),
    ]
    texts = (
        [edited(make_random_text(1, 85), seed % 70) for seed in range(100)]
        + chain
        + at_threshold
    )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
        long_text,
        edited(long_text, 1),
        long_text[:200_000],
    ]
    linked = link_near_duplicates(documents(spark, texts).repartition(3), block_size=8)
    assert collect_classes_and_links(linked) == brute_force_near_duplicates(texts)


def test_counts_close_duplicates_without_tile_comparisons(spark, monkeypatch):
    tile_counts = []
    original_search = near_duplicates._searched

    def search_spy(tiles, forest):
        tile_counts.append(tiles.count())
        return original_search(tiles, forest)

    monkeypatch.setattr(near_duplicates, "_searched", search_spy)
    base = make_random_text(1, 300)
    texts = [edited(base, seed % 2900) for seed in range(3000)]
    assert (
        collect_classes_and_links(link_near_duplicates(documents(spark, texts)))
        == [(0, 2999)] * 3000
    )
    assert tile_counts == [0]


def test_cliques_retain_links_to_less_similar_duplicates(spark):
    texts = []
    for base in (
        make_random_text(1, 200),
        make_random_text(1, 230),
        make_random_text(2, 200),
    ):
        for n in range(60):
            texts.append(reduce(edited, range(10 * n, 10 * n + n % 6), base))
    linked = link_near_duplicates(documents(spark, texts), block_size=8)
    assert collect_classes_and_links(linked) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("n_samples", [1, 2, 3])
def test_central_uses_half_distance_threshold_regardless_of_block_contents(n_samples):
    sample = pa.array(
        [make_random_text(1, 104), make_random_text(1, 120), make_random_text(1, 60)][
            :n_samples
        ]
    )
    texts = pa.array([make_random_text(1, size) for size in (93, 94, 104, 115, 116)])
    unbatched = [
        LshForest().central(texts[n : n + 1], sample)[0] for n in range(len(texts))
    ]
    assert (
        LshForest().central(texts, sample).tolist()
        == unbatched
        == [False, True, True, True, False]
    )


def test_deduplication_keeps_exactly_one_row_per_class(spark):
    a, b, c = (make_random_text(seed, 80) for seed in range(3))
    rows = [
        (5, a),
        (None, a),
        (2, edited(a, 1)),
        (7, b),
        (7, b),
        (7, c),
        (None, "x"),
        (8, None),
    ]
    ids, texts = map(list, zip(*rows))
    deduplicated = drop_near_duplicates(documents(spark, texts, ids)).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        [rows[2], (7, b), (7, c), (None, "x"), (8, None)]
    )


@pytest.mark.parametrize(("target", "depth"), [(0.75, 8), (0.9, 6), (0.98, 4)])
def test_prefix_depth_decreases_to_meet_target_recall_at_threshold(target, depth):
    forest = LshForest(recall=target, n_trees=8)
    texts = Texts.joined(
        [
            make_random_text(seed, size).encode()
            for seed in range(400)
            for size in (104, 84)
        ]
    )
    labels = (
        forest.sign(texts).field("labels").flatten().to_numpy().reshape(len(texts), -1)
    )
    linked = forest.links(texts, labels, np.triu(np.ones((len(texts),) * 2, bool), 1))
    assert forest.min_depth == depth
    assert linked.sum() / 400 == pytest.approx(forest.recall_at(depth), abs=0.05)


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_near_duplicates(
        [doc["text"] for doc in stored(medium_dir, "documents")]
    )
    assert (
        collect_classes_and_links(jobs.near_duplicate_classes(spark, medium_dir))
        == expected
    )
