"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "Ünï çödé 日本語 🙂",
    "a\x00b\r\nc\x0bd e f",
]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    columns = list(zip(*rows)) or [[]] * len(column_types)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=pa.schema(column_types))
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = list(zip(ids or range(len(texts)), texts))
    return make_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())


def records(df: DataFrame, sort_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_column).to_pylist()


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_random_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
