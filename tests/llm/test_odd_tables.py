"""Test every operator with empty input and with column name collisions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import bpe, jobs
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.html_extraction import extract_articles
from rollcall.llm.language_id import identify_languages, train_language_model
from rollcall.llm.near_duplicates import link_near_duplicates
from rollcall.llm.quality_classifier import QualityModel, score_quality
from rollcall.llm.quality_rules import apply_rules
from rollcall.llm.repeated_spans import remove_repeats
from rollcall.llm.secret_scan import find_secrets
from rollcall.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import make_dataframe, make_random_text

INTERNAL_COLUMN_NAMES = "Fields hits marks marks_key link link_row row host cohort data node _key_hash".split()

# Operators, each keyed by one of its output columns.
OPERATORS = {
    "n_hit": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "text": extract_articles,
    "n_removed": remove_repeats,
    "token_ids": lambda docs: bpe.encode(docs, jobs.load_tokenizer()),
    "lang_pred": lambda docs: identify_languages(docs, train_language_model(docs)),
    "class_id": link_near_duplicates,
    "score": lambda docs: score_quality(docs, QualityModel(np.zeros(2**19))),
    "kept": apply_rules,
    "SCORE": lambda docs: score_toxicity(
        docs, ToxicityModel((bytes(8),) * 2, np.zeros(5))
    ),
    "secrets": find_secrets,
}


def make_edge_case_docs(spark, rows):
    docs = make_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs.withColumns(dict.fromkeys(["html", "url", "lang"], F.col("text")))


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result(spark, added):
    assert (
        OPERATORS[added](make_edge_case_docs(spark, [])).select(added).collect() == []
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_rows_and_passthrough_columns_and_overwrites_output_columns(
    spark, added
):
    docs = make_edge_case_docs(
        spark, [(1, make_random_text(1, 40))] * 2 + [(None, None), (2, "")]
    )
    passthrough_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, "a.b"], F.lit("theirs")
    )
    result = OPERATORS[added](
        docs.withColumns(passthrough_columns | {added: F.lit("theirs")})
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.toArrow().sort_by("doc_id").to_pylist()
    assert [row["doc_id"] for row in rows] == [1, 1, 2, None]
    assert rows[0] == rows[1]
    assert all(
        row[name] == "theirs" != row[added.lower()]
        for row in rows
        for name in passthrough_columns
    )
