"""Predefined corpus jobs, each applying one operator to a full table in a data directory.

When an operator's output is as large as the corpus, the job returns counts and SHA-256 digests
instead, which can be used to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.html_extraction import extract_articles
from rollcall.llm.language_id import identify_languages, train_language_model
from rollcall.llm.near_duplicates import link_near_duplicates
from rollcall.llm.quality_classifier import score_quality, train_quality_model
from rollcall.llm.quality_rules import apply_rules
from rollcall.llm.repeated_spans import remove_repeats
from rollcall.llm.secret_scan import BASE_RULES, find_secrets
from rollcall.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from rollcall.llm.training import in_fold
from rollcall.storage import Location

MIN_QUALITY_SCORE = 0.5
MIN_TOXIC_SCORE = 0.3

# (fold held out from training, number of folds) for each model.
_LANGUAGE_HOLD_OUT = (2, 4)
_QUALITY_HOLD_OUT = (1, 3)
_TOXICITY_HOLD_OUT = (2, 4)

# File sizes large enough to be worth repartitioning, but small enough to be one Parquet row group.
_SINGLE_TASK_SIZE_RANGE = range(2**22, 2**27)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single file that would otherwise run as one task."""
    table = Location(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(table.path)
    if table.is_file() and table.n_bytes() in _SINGLE_TASK_SIZE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Tokenizer.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and summarize each document's removed and retained bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = load_tokenizer()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the quarter used for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_HOLD_OUT)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-gram Jaccard >= 0.8)."""
    linked_df = link_near_duplicates(read_table(spark, data_dir, "documents"))
    return linked_df.select("doc_id", "class_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. ``held_out`` flags the third used for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_QUALITY_HOLD_OUT)
    model = train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return _threshold_predictions(
        score_quality(docs, model), held_out, MIN_QUALITY_SCORE
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the held-out quarter."""
    labels = _read_labels(spark, data_dir, "toxic").where(~in_fold(*_TOXICITY_HOLD_OUT))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity. ``held_out`` flags the quarter used for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(spark, data_dir)
    return _threshold_predictions(
        score_toxicity(docs, model), in_fold(*_TOXICITY_HOLD_OUT), MIN_TOXIC_SCORE
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and list all ``spans`` as kind:start:end.

    The counts and digest cover only the kinds in ``BASE_RULES``.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _list_digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans("secrets"), ",").alias("spans"),
    )


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _held_out_flag(held_out: Column) -> Column:
    return held_out.eqNullSafe(True).alias("held_out")


def _threshold_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", _held_out_flag(held_out), "score", predicted)


def _size(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _list_digest(values: Column | str) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
