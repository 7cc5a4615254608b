"""Evaluate the language ID, quality and toxicity models on held-out data."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)
from rollcall.llm.quality_classifier import Ftrl, score_quality, train_quality_model
from rollcall.llm.toxicity import score_toxicity, train_toxicity_model
from rollcall.llm.training import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    make_random_text,
    records,
    stored,
)


def make_labels(spark, pairs):
    return make_dataframe(spark, list(pairs), doc_id=pa.int64(), label=pa.int32())


def held_out(rows, fold, n_folds):
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        )
        assert 0 <= row["score"] <= 1
    return {row["doc_id"]: row for row in rows if row["held_out"]}


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    rows_by_id = held_out(records(jobs.language_predictions(spark, medium_dir)), 2, 4)
    true_languages = {
        doc["doc_id"]: doc["lang"] for doc in stored(medium_dir, "documents")
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == true_languages[doc_id]
                for doc_id, row in rows_by_id.items()
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize(
    ("job", "label", "rare_value", "folds", "least_f1"),
    [
        (jobs.quality_scores, "quality", 0, (1, 3), 0.97),
        (jobs.toxicity_scores, "toxic", 1, (2, 4), 0.93),
    ],
)
def test_classifier_f1_on_held_out_documents(
    spark, large_dir, job, label, rare_value, folds, least_f1
):
    rows_by_id = held_out(records(job(spark, large_dir)), *folds)
    labelled_rows = [
        (row[label], rows_by_id.get(row["doc_id"]))
        for row in stored(large_dir, "labels")
    ]
    y_true, y_pred = (
        np.array([(value, row["predicted"]) for value, row in labelled_rows if row]).T
        == rare_value
    )
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > least_f1


def test_language_id_handles_many_languages_mixed_and_non_alphabetic_texts(spark):
    # Each synthetic language uses a disjoint three-letter alphabet.
    alphabets = {f"l{n}": string.ascii_lowercase[3 * n : 3 * n + 3] for n in range(7)}
    examples = [
        (lang, make_random_text(n, 40, alphabet))
        for lang, alphabet in alphabets.items()
        for n in range(15)
    ]
    examples += [(None, "abc"), ("l0", None), ("digits", "123")]
    model = train_language_model(
        make_dataframe(spark, examples, lang=pa.string(), text=pa.string())
    )
    texts = [
        make_random_text(99, 20, alphabet).upper() for alphabet in alphabets.values()
    ]
    texts += [
        make_random_text(1, 20_000, "abc") + make_random_text(1, 200_000, "def"),
        None,
        "",
        "12 ?!",
    ]
    mixed_text = " ".join(
        make_random_text(5, 30, alphabet) for alphabet in alphabets.values()
    )
    *rows, mixed_row = records(
        identify_languages(documents(spark, [*texts, mixed_text]), model).drop("text")
    )
    assert [row["lang_pred"] for row in rows] == [*alphabets, "l1", "und", "und", "und"]
    assert [row["ambiguous"] for row in rows[:7]] == [False] * 7
    assert mixed_row["ambiguous"]


@pytest.mark.parametrize("n_languages", [4, 5, 12, 60])
def test_decode_corrects_single_bit_errors(n_languages):
    codewords = build_codewords(n_languages)
    bit_weights = np.ones(codewords.shape) / codewords.shape[1]
    model = LanguageModel(list(range(n_languages)), codewords, None, None, bit_weights)
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert model.decode(4 * codewords * flip_mask)[0].tolist() == model.languages


def test_ftrl_gives_uninformative_features_zero_weight():
    optimizer, state = Ftrl(l1=1.0), np.zeros((2, 3))
    for label in [0, 1] * 50:
        optimizer.update(state, np.array([label, 2]), np.ones(2), label)
    negative_weight, positive_weight, uninformative_weight = optimizer.weights(state)
    assert negative_weight < uninformative_weight == 0 < positive_weight


def test_quality_scores_are_independent_of_partitioning(spark):
    texts = [
        make_random_text(n, 30).replace(" ", " " if n % 2 else " ## ")
        for n in range(60)
    ]
    docs = documents(spark, [*texts, make_random_text(0, 200_000), *EDGE_CASE_TEXTS])
    labels = make_labels(spark, ((n, n % 2) for n in range(40)))
    model, repartitioned_model = (
        train_quality_model(df, labels) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    scores = [row["score"] for row in records(score_quality(docs, model).drop("text"))]
    assert list(map(round, scores[40:61])) == [0, 1] * 10 + [1]
    assert all(0 < score < 1 for score in scores)


def test_detects_toxic_passage_at_end_of_long_text(spark):
    toxic_phrase = "grubnoggin, you Bogwumble!"  # Synthetic test data.
    texts = [
        f"{make_random_text(n, 9 + n)} {toxic_phrase * (n % 4 == 0)} {make_random_text(-n, 9)}"
        for n in range(160)
    ]
    model = train_toxicity_model(
        documents(spark, texts),
        make_labels(spark, ((n, int(n % 4 == 0)) for n in range(160))),
    )
    long_text = make_random_text(999, 100_000)
    toxic_text = f"{long_text} {' '.join(make_random_text(n, 12) + ' ' + toxic_phrase for n in range(6))}"
    rows = records(
        score_toxicity(
            documents(spark, [toxic_text, long_text, *EDGE_CASE_TEXTS]), model
        ).drop("text")
    )
    assert [row["score"] >= jobs.MIN_TOXIC_SCORE for row in rows] == [True] + [
        False
    ] * 8


def test_models_without_training_data_return_defaults(spark):
    docs = documents(spark, ["some text", None])
    empty_labels = make_labels(spark, [])
    quality = score_quality(docs, train_quality_model(docs, empty_labels))
    toxicity = score_toxicity(docs, train_toxicity_model(docs, empty_labels))
    unlabelled_docs = docs.selectExpr("text", "CAST(NULL AS STRING) AS lang")
    languages = identify_languages(docs, train_language_model(unlabelled_docs))
    assert [row["score"] for row in records(quality) + records(toxicity)] == [
        0.5,
        0.5,
        0,
        0,
    ]
    assert [(row["lang_pred"], row["score"]) for row in records(languages)] == [
        ("und", 0)
    ] * 2


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, ["a", "a", None, "both", "null", "no id", "b"], [1, 1, 2, 3, 4, None, 5]
    )
    labels = make_labels(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (9, 1)]
    )
    sample = records(labelled_sample(docs, labels, 10), "label")
    assert [(row["label"], row["text"]) for row in sample] == [(0, ""), (1, "a")]
    assert labelled_sample(docs, labels, 1).count() == 1
