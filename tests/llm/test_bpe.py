import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import bpe, jobs
from rollcall.llm.bpe_merges import MergeTable
from rollcall.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    make_random_text,
    records,
    stored,
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "1",
    "½",
    "é",
    "!",
    "aa",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "Ᲊ", "՘", "🙂"]


@pytest.fixture(scope="module")
def ours():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(ours, library, texts):
    ids = ours.encode(Texts.joined([text.encode() for text in texts]))
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in texts]
    assert ours.decode(ids).to_pylist() == texts


def test_edge_case_and_long_texts_round_trip(spark, ours, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_001,
        "=" * 999,
        " " * 5000,
        make_random_text(1, 9000).replace(" ", ""),
    ]
    texts += [make_random_text(2, 400_000)]
    rows = records(bpe.decode(bpe.encode(documents(spark, texts), ours), ours))
    assert [row["token_ids"] for row in rows] == [
        encode_with_reference(library, text) for text in texts
    ]
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, ours, library):
    truncated_ids = encode_with_reference(library, "a🙂")[:-1]
    id_lists = [truncated_ids, None, [], [None, -1, 10**6, 64]]
    df = make_dataframe(
        spark,
        list(enumerate(id_lists)),
        doc_id=pa.int64(),
        token_ids=pa.list_(pa.int32()),
    )
    decoded = [row["decoded"] for row in records(bpe.decode(df, ours))]
    assert decoded == [library.decode(truncated_ids), "", "", "a"]


@pytest.mark.parametrize("seed", range(8))
def test_proposed_tokenization_passes_verification_iff_correct(seed):
    rng = random.Random(seed)
    vocab = [bytes([n]) for n in range(256)]
    pairs = []
    mergeable_ids = [97, 98]
    while len(pairs) < 14:
        a, b = rng.choices(mergeable_ids, k=2)
        if len(merged := vocab[a] + vocab[b]) < 7 and merged not in vocab:
            mergeable_ids.append(len(vocab))
            vocab.append(merged)
            pairs.append((a, b))
    merges = MergeTable(vocab, pairs)
    words = Texts.joined([bytes(word) for word in itertools.product(b"ab", repeat=9)])
    (proposed_word_idx, proposed_ids), (exact_word_idx, exact_ids) = merges.propose(
        words
    ), merges.merge(words)
    for n in range(len(words)):
        proposal = proposed_ids[proposed_word_idx == n]
        is_correct = np.array_equal(proposal, exact_ids[exact_word_idx == n])
        assert merges.compatible(proposal[:-1], proposal[1:]).all() == is_correct


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_job_hashes_token_ids_and_decoded_text(spark, medium_dir, library):
    rows = records(jobs.token_round_trip(spark, medium_dir))
    for row, doc in zip(rows, stored(medium_dir, "documents"), strict=True):
        ids = encode_with_reference(library, doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(row.values()) == [doc["doc_id"], len(ids), *digests]
