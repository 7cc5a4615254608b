"""Exact substring deduplication: remove long strings that already occur earlier in the corpus.

A whole corpus is too large to index in one task, so the index is sharded without losing matches.
A window's *anchor* is its minimizer, the minimum hash of its short substrings, so identical windows
have the same anchor. Consecutive windows with the same anchor form a *passage*, and passages are
partitioned into shards by anchor. Each shard builds a run-length index and uses its matching
statistics to mark long matches.

Three optimizations limit shuffle and shard size:

- Passages whose anchor occurs nowhere else are not shuffled.
- Identical passages are deduplicated before the shuffle, keeping the earliest.
- Skewed anchors with too many distinct passages, such as that of a frequently quoted line, are
  split: each window becomes a separate passage with its own anchor.

Hashes are only used to route passages. Window equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    batch_slices,
    concat_ranges,
    run_start_mask,
    struct_array,
    merge_intervals,
)
from rollcall.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_step,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from rollcall.llm.texts import Texts
from rollcall.operators.lookups import lookup_join

_MAX_PASSAGE_WINDOWS = 128
_SHARD_BYTES = 2**17
_HOT_ANCHOR_SAMPLE_FRACTION = 0.01
_MAX_HOT_ANCHORS = 100_000

# Start position of a text or passage. Sorting by these columns gives corpus order.
_POSITION_COLUMNS = ["doc", "variant", "start"]
_POSITION_SCHEMA = "doc bigint, variant bigint, start bigint"


def remove_repeats(
    docs: DataFrame, length: int = 100, anchor_length: int = 32, max_passages: int = 128
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches are found
    in the original input, may overlap and never span documents. Adds ``n_bytes``, ``removed_spans``
    (maximal byte ranges, end exclusive), ``n_removed`` and ``kept_bytes``, which is binary because
    a span boundary may fall inside a character. ``anchor_length`` and ``max_passages`` (distinct
    passages allowed per anchor before it is split) affect performance but not the result.

    Null texts are treated as empty, and long texts are not truncated. A null ``doc_id`` sorts last.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document, and each row gets that document's result.
    """
    if length < 2 or max_passages * (length + _MAX_PASSAGE_WINDOWS) > MAX_SYMBOLS:
        raise ValueError(
            "length must be at least 2, and max_passages passages must fit one index"
        )
    limit_arrow_batch_size(docs.sparkSession)
    data = sanitize_text().cast("binary")
    texts = docs.select(
        *_doc_key_columns(), F.lit(0).cast("bigint").alias("start"), data.alias("data")
    )

    passages, passage_marks = _deduplicate_passages(
        texts, length, min(anchor_length, length)
    )
    anchor_counts = passages.groupBy("anchor").count()
    skewed_anchors = _checkpoint(
        anchor_counts.where(F.col("count") > max_passages).select("anchor")
    )
    match_marks = _mark_long_matches(
        lookup_join(passages, skewed_anchors, ["anchor"], "left_anti"), length
    )
    skewed_passages = lookup_join(
        passages, skewed_anchors, ["anchor"], "left_semi"
    ).select(texts.columns)
    windows, window_marks = _deduplicate_passages(skewed_passages, length, length)

    marks = [
        passage_marks,
        match_marks,
        window_marks,
        _mark_long_matches(windows, length),
    ]
    marks_col = unique_column_name(docs, "marks")
    marks_by_doc = (
        reduce(DataFrame.unionByName, marks)
        .groupBy(F.struct("doc", "variant").alias(f"{marks_col}_key"))
        .agg(F.flatten(F.collect_list("marks")).alias(marks_col))
    )
    keyed = docs.withColumn(f"{marks_col}_key", F.struct(*_doc_key_columns()))
    marked = lookup_join(keyed, _checkpoint(marks_by_doc), [f"{marks_col}_key"], "left")
    return with_struct_fields(
        marked, _remove_marked_spans(data, F.col(marks_col), length)
    ).drop(marks_col, f"{marks_col}_key")


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint_step(df, compression="zstd")


def _doc_key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return [doc_id.alias("doc"), F.xxhash64(sanitize_text()).alias("variant")]


def _window_mark(start: Column, count: Column, weight: int) -> Column:
    """Mark ``count`` windows from ``start``. A window is a duplicate if its weights sum to one."""
    return F.struct(
        start.alias("start"), count.alias("count"), F.lit(weight).alias("weight")
    )


def _deduplicate_passages(
    texts: DataFrame, length: int, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each candidate passage, and marks for its later duplicates."""
    spans = _checkpoint(_spans_with_shared_anchors(texts, length, anchor_length))
    # Checkpoint so the text and passage shuffle files are not on disk at the same time.
    candidates = _checkpoint(
        _extract_passages(lookup_join(texts, spans, _POSITION_COLUMNS), length)
    )
    earliest = candidates.groupBy("anchor", "data").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    passages = _checkpoint(earliest.select("anchor", "data", "place.*"))

    start = F.col("start")
    n_windows = F.octet_length("data") - length + 1
    positive_marks = F.transform(
        "spans", lambda span: _window_mark(start + span["shift"], span["count"], 1)
    )
    negative_marks = F.array(_window_mark(start, n_windows, -1))
    marks = spans.select("doc", "variant", positive_marks.alias("marks"))
    return passages, marks.union(passages.select("doc", "variant", negative_marks))


def _extract_passages(texts: DataFrame, length: int) -> DataFrame:
    """Extract the passages at each text's ``spans``, deduplicating within each batch."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, rows = (
                Texts.of(batch["data"]),
                batch["spans"].value_parent_indices().to_numpy(),
            )
            anchors, shifts, counts = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            doc, variant, start = (
                batch[name].to_numpy()[rows] for name in _POSITION_COLUMNS
            )
            passages = pa.record_batch(
                [doc, variant, start + shifts, anchors], [*_POSITION_COLUMNS, "anchor"]
            )

            byte_starts = source.offsets[rows] + shifts
            byte_starts, byte_ends, first_seen = (
                byte_starts.tolist(),
                (byte_starts + counts + length - 1).tolist(),
                {},
            )
            for i in np.lexsort([start + shifts, variant, doc]).tolist():
                first_seen.setdefault(source.data[byte_starts[i] : byte_ends[i]], i)
            data = pa.array(list(first_seen), pa.binary())
            yield passages.take(list(first_seen.values())).append_column("data", data)

    return texts.mapInArrow(
        extract_batches, f"{_POSITION_SCHEMA}, anchor bigint, data binary"
    )


def _spans_with_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Find the spans whose anchor occurs more than once.

    Only positions are shuffled. Hot anchors are detected by sampling and salted to avoid skew.
    """
    sample = _passage_spans(
        texts.sample(_HOT_ANCHOR_SAMPLE_FRACTION, seed=0),
        length,
        anchor_length,
        pa.array([], "i8"),
    )
    repeated_anchors = sample.groupBy("anchor").count().where(F.col("count") > 1)
    hot_anchors = (
        repeated_anchors.orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
    )

    spans = _passage_spans(texts, length, anchor_length, hot_anchors.combine_chunks())
    partition_key = F.when(
        F.col("is_hot"), F.xxhash64(*_POSITION_COLUMNS, "shift")
    ).otherwise(F.col("anchor"))
    is_shared = F.count("*").over(Window.partitionBy(partition_key)) > 1
    return (
        spans.withColumn("is_shared", is_shared)
        .where(F.col("is_shared") | F.col("is_hot") | F.col("recurs_within"))
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.collect_set(F.struct("anchor", "shift", "count")).alias("spans"))
    )


def _passage_spans(
    texts: DataFrame, length: int, anchor_length: int, hot_anchors: pa.Array
) -> DataFrame:
    """Return one row per passage: ``count`` windows from byte offset ``shift`` in its text."""

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for chunks, rows, shifts in Texts.of(batch["data"]).pieces(
                _SHARD_BYTES, length - 1
            ):
                starts, *fields = _find_passages(chunks, length, anchor_length)
                chunk_ids = np.searchsorted(chunks.offsets, starts, "right") - 1
                results.append(
                    (
                        rows[chunk_ids],
                        shifts[chunk_ids] + starts - chunks.offsets[chunk_ids],
                        *fields,
                    )
                )
            if results:
                rows, shifts, counts, anchors, anchor_recurs = map(
                    np.concatenate, zip(*results)
                )
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in _POSITION_COLUMNS}
                    | {
                        "shift": shifts.astype(np.int32),
                        "count": counts.astype(np.int32),
                    }
                    | {
                        "anchor": anchors,
                        "is_hot": pc.is_in(anchors, hot_anchors),
                        "recurs_within": anchor_recurs,
                    }
                )

    span_schema = (
        "shift int, count int, anchor bigint, is_hot boolean, recurs_within boolean"
    )
    return texts.mapInArrow(find_passages, f"{_POSITION_SCHEMA}, {span_schema}")


def _find_passages(
    texts: Texts, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's start, window count, anchor, and whether the anchor recurs in it."""
    hashes = min_hashes = texts.gram_hashes(anchor_length)
    width, covered = length - anchor_length + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    in_bounds = texts.has_room(length)[: len(min_hashes)]
    is_new_anchor = run_start_mask(min_hashes)
    run_starts = np.flatnonzero(is_new_anchor | run_start_mask(in_bounds))
    run_lengths = np.diff(run_starts, append=len(min_hashes)) * in_bounds[run_starts]
    n_passages = -(-run_lengths // _MAX_PASSAGE_WINDOWS)
    offsets_in_run = concat_ranges(0, n_passages) * _MAX_PASSAGE_WINDOWS
    starts = np.repeat(run_starts, n_passages) + offsets_in_run
    counts = np.minimum(
        np.repeat(run_lengths, n_passages) - offsets_in_run, _MAX_PASSAGE_WINDOWS
    )

    # Each anchor occurrence is either in the passage's first window or at the end of a later one.
    recurrences = np.flatnonzero((hashes[width - 1 :] == min_hashes) & ~is_new_anchor)
    anchor_recurs = np.searchsorted(recurrences, starts + counts) > np.searchsorted(
        recurrences, starts + 1
    )
    return starts, counts, min_hashes[starts].view(np.int64), anchor_recurs


def _mark_long_matches(passages: DataFrame, length: int) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            rows, shifts, counts = RunLengthIndex(Texts.of(shard["data"])).repeats(
                length
            )
            matches = (
                shard.select(_POSITION_COLUMNS)
                .take(rows)
                .append_column("shift", [shifts])
            )
            yield from matches.append_column(
                "count", [counts.astype(np.int32)]
            ).to_batches()

    sorted_passages = passages.repartition("anchor").sortWithinPartitions(
        "anchor", *_POSITION_COLUMNS
    )
    matches = sorted_passages.mapInArrow(
        search_shards, f"{_POSITION_SCHEMA}, shift bigint, count int"
    )
    mark = _window_mark(F.col("start") + F.col("shift"), F.col("count"), 1)
    return matches.select("doc", "variant", F.array(mark).alias("marks"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted passages into index-sized tables, splitting only at anchor boundaries."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        offsets = np.flatnonzero(run_start_mask(table["anchor"].to_numpy()))
        offsets = np.append(offsets, len(table))
        sizes = list_sums(pc.binary_length(table["data"]).to_numpy(), offsets)
        shards = (
            table[offsets[s.start] : offsets[s.stop]]
            for s in batch_slices(sizes, _SHARD_BYTES)
        )
        *complete_shards, last_shard = shards
        yield from complete_shards
        pending = last_shard.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _remove_marked_spans(data: Column, marks: Column, length: int) -> Column:
    def remove_spans(data: pa.Array, marks: pa.Array) -> pa.Array:
        texts = Texts.of(data)
        # Pad each text by one position so spans in adjacent texts are not merged.
        padded_offsets = lengths_to_offsets(texts.lengths + 1)
        starts, counts, weights = (
            field.to_numpy() for field in marks.flatten().flatten()
        )
        starts = starts + np.repeat(
            padded_offsets[:-1], marks.value_lengths().fill_null(0)
        )
        starts, ends = _removed_runs(starts, counts, weights, length)

        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = list_parent_indices(span_offsets)
        n_removed = list_sums(ends - starts, span_offsets)
        boundaries = np.column_stack([starts - rows, ends - rows]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        kept_bytes = texts.codes[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        spans = struct_array(
            start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
        )
        return struct_array(
            n_bytes=texts.lengths,
            removed_spans=list_array(span_offsets, spans),
            n_removed=n_removed,
            kept_bytes=Texts(
                kept_bytes.tobytes(), lengths_to_offsets(texts.lengths - n_removed)
            ).to_arrow(),
        )

    spans_type = "array<struct<start: bigint, end: bigint>>"
    result_schema = f"n_bytes bigint, removed_spans {spans_type}, n_removed bigint, kept_bytes binary"
    return F.arrow_udf(remove_spans, result_schema)(data, marks)


def _removed_runs(
    starts: np.ndarray, counts: np.ndarray, weights: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.concatenate([starts, starts + counts])
    order = np.argsort(boundaries)
    boundaries = boundaries[order]
    net_weights = np.cumsum(np.concatenate([weights, -weights])[order])
    repeats = np.flatnonzero(
        (net_weights[:-1] > 0) & (boundaries[:-1] < boundaries[1:])
    )
    # Extend each interval by one byte so adjacent intervals are merged too.
    starts, padded_ends = merge_intervals(
        boundaries[repeats], boundaries[repeats + 1] + length
    )
    return starts, padded_ends - 1
