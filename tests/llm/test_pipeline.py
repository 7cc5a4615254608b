import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import bpe, jobs
from rollcall.llm.frames import checkpoint_step
from tests.llm.corpus import documents, make_dataframe, make_random_text, records

# The toxic words, benchmark item and credential are synthetic test data.
TOXIC_WORDS = "grubnoggin bogwumble"
BENCHMARK_ITEM = make_random_text("item", 12)
CLEAN_TEXTS = [make_random_text(n, 60) for n in range(60)]
TOXIC_TEXTS = [
    f"{make_random_text(-n, 30)} {TOXIC_WORDS} {make_random_text(n / 7, 20)}"
    for n in range(1, 21)
]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} more",
    f"{make_random_text('a', 40)} {BENCHMARK_ITEM}",
    "é token=0123456789abcdef",
    None,
    "",
]
TEXTS = CLEAN_TEXTS + TOXIC_TEXTS + INJECTED_TEXTS


def corpus(spark, texts):
    return documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, int(text in TOXIC_TEXTS))
        for n, text in enumerate(CLEAN_TEXTS + TOXIC_TEXTS)
    ]
    tables = {
        "documents": corpus(spark, TEXTS),
        "labels": make_dataframe(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": make_dataframe(
            spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_cleans_injected_cases_and_keeps_clean_documents(spark, data_dir):
    rows = records(
        bpe.decode(corpus_pipeline.run(spark, data_dir), jobs.load_tokenizer())
    )
    expected = dict(enumerate(CLEAN_TEXTS)) | {83: "é [REDACTED]", 84: "", 85: ""}
    assert {row["doc_id"]: row["decoded"] for row in rows} == expected


def test_stages_preserve_input_columns(spark, data_dir):
    passthrough_columns = dict.fromkeys(
        ["score", "contaminated", "original", "row", "whole_row"], "theirs"
    )
    docs = corpus(spark, [INJECTED_TEXTS[3], None]).withColumns(
        {c: F.lit(v) for c, v in passthrough_columns.items()}
    )
    docs = docs.union(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_step(stage(spark, docs, data_dir))
    redacted_fields = {"text": "é [REDACTED]", "n_chars": 12}
    null_fields = {"text": None, "n_chars": None}
    expected = [{"doc_id": 0} | redacted_fields] + [{"doc_id": 1} | null_fields] * 2
    assert records(docs) == [row | passthrough_columns for row in expected]
    assert docs.columns == ["doc_id", "text", "n_chars", *passthrough_columns]


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, []), data_dir).collect() == []
