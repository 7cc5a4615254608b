import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs
from tests.llm.corpus import records


@pytest.mark.parametrize(("text_bytes", "is_dealt"), [(10, False), (50_000, True)])
def test_single_row_group_is_repartitioned_only_if_large(
    spark, tmp_path, text_bytes, is_dealt
):
    texts = [random.Random(n).randbytes(text_bytes).hex() for n in range(100)]
    pq.write_table(
        pa.table({"doc_id": range(100), "text": texts}), tmp_path / "documents.parquet"
    )
    docs = jobs.read_table(spark, str(tmp_path), "documents")
    rows = records(docs.withColumn("task", F.spark_partition_id()))
    expected_partitions = (
        min(spark.sparkContext.defaultParallelism, len(texts)) if is_dealt else 1
    )
    assert [row["text"] for row in rows] == texts
    assert len({row["task"] for row in rows}) == expected_partitions
