"""Main-text extraction from web pages using wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size. A wrapper is induced from all
pages in a cohort and then applied to them. Every page is aligned, the HTML is shuffled and parsed
only once, and even a host that makes up a third of the crawl does not cause data skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.llm.frames import batched_text_udf, checkpoint_step, sanitize_text
from rollcall.llm.html_tree import parse
from rollcall.llm.texts import Texts
from rollcall.llm.wrappers import Wrapper
from rollcall.operators.lookups import lookup_join

# When sizing cohorts, a page counts as one extra page for each multiple of this many bytes.
_BYTES_PER_PLACE = 2**14


def extract_articles(pages: DataFrame, cohort_size: int = 256) -> DataFrame:
    """Replace ``html`` with the article ``text``, removing site boilerplate, ads and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document
    order. The host is parsed from ``url``. Null or empty HTML yields an empty string, and long or
    malformed pages are parsed in full. A page with no host, or the only page on its host, is
    extracted from its own structure alone. Duplicate rows and other columns are preserved.
    """
    passthrough = F.struct(pages.colRegex("`(?!(html|text)$).*`")).alias("page")
    html = sanitize_text("html").alias("html")
    page_hash = F.xxhash64(
        *(c for c in pages.columns if c.lower() in ("page_id", "url")), html
    )
    keyed_df = pages.select(
        passthrough, html, _extract_host().alias("host"), page_hash.alias("draw")
    )

    weighted_count = F.sum(F.floor(F.octet_length("html") / _BYTES_PER_PLACE) + 1)
    cohort_counts = keyed_df.groupBy("host").agg(
        F.ceil(weighted_count / cohort_size).alias("n_cohorts")
    )
    joined_df = lookup_join(
        keyed_df,
        checkpoint_step(cohort_counts.where(F.col("n_cohorts") > 1)),
        ["host"],
        "left",
    )
    is_host_missing = F.col("host") == ""
    cohort_id = F.when(is_host_missing, F.col("draw")).otherwise(
        F.pmod("draw", "n_cohorts")
    )

    def extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Alignment order can break ties, so sort to keep the result deterministic.
            batch = batch.sort_by("draw")
            decompress = zstandard.ZstdDecompressor().decompress
            trees = [
                parse(decompress(compressed).decode())
                for compressed in Texts.of(batch["html"])
            ]
            articles = pa.array(map(Wrapper(trees).article, trees), pa.string())
            yield pa.record_batch({"page": batch["page"], "text": articles})

    compressed_df = joined_df.withColumns(
        {"cohort": cohort_id, "html": batched_text_udf(_packed, "binary")("html")}
    )
    cohorts = compressed_df.groupBy("host", "cohort")
    schema = (
        StructType().add("page", keyed_df.schema["page"].dataType).add("text", "string")
    )
    return cohorts.applyInArrow(extract_cohort, schema).select("page.*", "text")


def _packed(pages: Texts) -> pa.Array:
    """Compress pages with zstd. They dominate the shuffle, whose codec favors speed over size."""
    return pa.array(map(zstandard.ZstdCompressor().compress, pages), pa.binary())


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(sanitize_text("url"), host_pattern, 1))
