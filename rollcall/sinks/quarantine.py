"""Quarantine sink for rejected records, so that they are neither lost nor treated as deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sinks.batches import BatchFolder
from rollcall.sources.topics import Topic, stack

_MAX_RECHECK_RECORDS = 10_000


def quarantine_rejected(
    topics: Mapping[str, Topic],
    quarantine: BatchFolder,
    *,
    strict: bool = False,
    overtaken: Sequence[DataFrame] = (),
    batch_id: int | None = None,
) -> DataFrame:
    """Write the topics' raw rejected records with their rejection reason, and return them.

    ``overtaken`` holds the key and ``seq`` of late-arriving records that could not be applied and
    are also quarantined. If ``strict``, a malformed payload raises
    :class:`~rollcall.sources.topics.MalformedPayloadError` before anything is written.
    """
    if strict:
        for topic in topics.values():
            topic.require_well_formed()
    rejected = stack({name: topic.rejected() for name, topic in topics.items()})
    if overtaken:
        late_df = reduce(DataFrame.union, overtaken).toDF("msg_key", "seq")
        records = stack({name: topic.with_reason() for name, topic in topics.items()})
        records = records.where(F.col("reason").isNull()).join(
            late_df, late_df.columns, "left_semi"
        )
        rejected = rejected.unionByName(
            records.withColumn("reason", F.lit("overtaken"))
        )
    return quarantine.append(rejected, batch_id)


def skip_revalidation(
    topics: Sequence[Topic],
    rejected: DataFrame,
    max_recheck_records: int = _MAX_RECHECK_RECORDS,
) -> tuple[Topic, ...]:
    """Return ``topics`` set to skip revalidating records that :func:`quarantine_rejected` passed.

    Only payloads that share a ``seq`` with a record in ``rejected`` are revalidated. Above
    ``max_recheck_records`` rejected records, this falls back to full validation. The same records
    are accepted either way.
    """
    rejected_seqs = [
        seq for (seq,) in rejected.select("seq").dropna().take(max_recheck_records + 1)
    ]
    if len(rejected_seqs) > max_recheck_records:
        return tuple(topics)
    return tuple(topic.trusting_all_but(rejected_seqs) for topic in topics)
