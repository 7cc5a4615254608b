"""Detect evaluation benchmark contamination in training documents.

The corpus is never shuffled: each task runs a Wu-Manber search over its own partition. The search
tables are built from a size-bounded shard of the benchmark, and a benchmark that needs multiple
shards takes one pass over the corpus per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    list_array,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    struct_array,
    merge_intervals,
)
from rollcall.llm.frames import (
    batched_text_udf,
    checkpoint_step,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.texts import WORD_BYTES, Texts, Words, byte_classes
from rollcall.llm.wu_manber import WuManber

_WORD_BYTE_CLASSES = byte_classes(WORD_BYTES)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_HITS_SCHEMA = f"n_words bigint, hit_spans {_SPANS_SCHEMA}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_shard_bytes: int = 2**23,
) -> DataFrame:
    """Flag the word spans in each document that match a benchmark n-gram.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
    n-gram is ``window`` consecutive words of an item in ``benchmark`` (``item_id``, ``text``), or
    the entire item if it is shorter. Adds ``n_words``, ``hit_spans`` (zero-based, end-exclusive
    word index ranges), ``n_hit`` (the number of matched words), ``item_ids`` (distinct, sorted as
    strings) and ``contaminated``.

    Null text has no words, and an item without words or an empty benchmark matches nothing. An item
    with a null id is matched but omitted from ``item_ids``. Duplicate documents are preserved, and
    texts are never truncated. At most ``max_shard_bytes`` of items, plus one additional item, are
    sent to the executors at a time.
    """
    hits_col = unique_column_name(docs, "hits")
    first_shard, *remaining_shards = _shards(benchmark, max_shard_bytes)
    docs = docs.withColumn(hits_col, _search_shard(first_shard, window))
    for shard in remaining_shards:
        docs = checkpoint_step(docs).withColumn(
            hits_col, _merge_hits(F.col(hits_col), _search_shard(shard, window))
        )
    hits = F.col(hits_col)
    n_hit = F.aggregate(
        hits["hit_spans"],
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    result = F.struct(
        hits["n_words"].alias("n_words"),
        hits["hit_spans"].alias("hit_spans"),
        n_hit.alias("n_hit"),
        F.sort_array(hits["item_ids"]).alias("item_ids"),
        (F.size(hits["hit_spans"]) > 0).alias("contaminated"),
    )
    return with_struct_fields(docs, result).drop(hits_col)


def _shards(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        largest_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.where(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * largest_size // max_bytes + 1


def _search_shard(items: DataFrame, window: int) -> Column:
    return batched_text_udf(
        _BenchmarkShard(items.toArrow(), window).search, _HITS_SCHEMA, 2**20
    )(sanitize_text())


def _merge_hits(left: Column, right: Column) -> Column:
    spans = F.arrow_udf(_merge_spans, _SPANS_SCHEMA)(
        F.concat(left["hit_spans"], right["hit_spans"])
    )
    item_ids = F.array_union(left["item_ids"], right["item_ids"])
    return left.withField("hit_spans", spans).withField("item_ids", item_ids)


def _merge_spans(spans: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    offsets = np.arange(len(spans) + 1) * ends.max(initial=1)
    base_offsets = np.repeat(offsets[:-1], spans.value_lengths())
    return _group_spans_by_text(starts + base_offsets, ends + base_offsets, offsets)


def _group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    starts, ends = merge_intervals(starts, ends)
    row_offsets = np.searchsorted(starts, offsets)
    base_offsets = offsets[list_parent_indices(row_offsets)]
    return list_array(
        row_offsets, struct_array(start=starts - base_offsets, end=ends - base_offsets)
    )


class _BenchmarkShard:
    """A search index over one shard of benchmark items.

    Each n-gram length has its own tables, so short items do not slow down the search for others.
    """

    def __init__(self, items: pa.Table, window: int):
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        words = Texts.of(items["text"]).lower_ascii().words(_WORD_BYTE_CLASSES)
        word_values = words.to_arrow()
        hashes = words.hashes()
        word_ids = word_values.dictionary_encode().indices.to_numpy()
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()
        widths = np.minimum(words.counts, window)
        self.tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            counts = words.counts[rows] - width + 1
            starts = concat_ranges(words.offsets[rows], counts)
            ngram_items = np.repeat(item_indices[rows], counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
            ngram_keys = ngrams.view(f"V{ngrams.itemsize * width}").ravel()
            _, unique_idx, patterns = np.unique(
                ngram_keys, return_index=True, return_inverse=True
            )
            has_id = ngram_items >= 0
            items_by_pattern = _distinct_by_row(
                patterns[has_id], ngram_items[has_id], len(unique_idx)
            )
            self.tables.append(
                (
                    WuManber(word_values, hashes, starts[unique_idx], width),
                    items_by_pattern,
                )
            )

    def search(self, texts: Texts) -> pa.Array:
        words = texts.lower_ascii().words(_WORD_BYTE_CLASSES)
        empty = (np.zeros(0, np.int64),) * 4
        starts, ends, rows, items = map(
            np.concatenate, zip(empty, *self._occurrences(words))
        )
        matched_items = _distinct_by_row(rows, items, len(texts))
        return struct_array(
            n_words=words.counts,
            hit_spans=_group_spans_by_text(starts, ends, words.offsets),
            item_ids=list_array(
                matched_items.offsets, self.item_ids.take(matched_items.values)
            ),
        )

    def _occurrences(self, words: Words):
        """Yield the matched word ranges and (text, item) index pairs for each n-gram length."""
        word_values = words.to_arrow()
        hashes = words.hashes()
        for table, items_by_pattern in self.tables:
            starts, patterns = table.find(word_values, hashes)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + table.length <= words.offsets[rows + 1]
            matches = _distinct_by_row(
                rows[in_bounds], patterns[in_bounds], len(words.counts)
            )
            items = items_by_pattern.take(matches.values)
            rows = np.repeat(
                matches.value_parent_indices().to_numpy(), items.value_lengths()
            )
            yield starts[in_bounds], starts[
                in_bounds
            ] + table.length, rows, items.flatten().to_numpy()


def _distinct_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    rows, values = np.divmod(np.unique(rows * 2**32 + values), 2**32)
    return list_array(lengths_to_offsets(np.bincount(rows, minlength=n_rows)), values)
