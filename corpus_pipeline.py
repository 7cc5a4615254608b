"""Convert raw documents to token ids: filter toxicity, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory that
contains the labels and the benchmark. Every stage except the last preserves its input
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, jobs
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.frames import filter_docs, checkpoint_step, unique_column_name
from rollcall.llm.near_duplicates import drop_near_duplicates
from rollcall.llm.secret_scan import redact_secrets
from rollcall.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``.

    Null, empty and duplicate texts may be retained.
    """
    model = jobs.toxicity_model(spark, sf_dir)
    is_non_toxic = F.col("score") < jobs.MIN_TOXIC_SCORE
    return filter_docs(
        docs, lambda texts: score_toxicity(texts, model).where(is_non_toxic)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Texts without words are retained."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are retained."""
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return filter_docs(
        docs, lambda texts: find_contamination(texts, benchmark).where(is_clean)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the modified rows. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted = redact_secrets(docs.withColumn(original_col, F.col("text")))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
        redacted = redacted.withColumn(
            "n_chars", new_length.otherwise(F.col("n_chars"))
        )
    return redacted.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids``. Null or empty text yields no tokens."""
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return bpe.encode(docs, jobs.load_tokenizer()).select(
        "doc_id", n_tokens, "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
