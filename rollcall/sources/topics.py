"""Topics of text records, with typed changelog and table views."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollcall.functions.payloads import TEXT, JsonPayload, Payload
from rollcall.operators import tables
from rollcall.operators.slices import Slices
from rollcall.sources.files import read_parquet

RECORD_SCHEMA = (
    "seq bigint, partition_no int, ts timestamp, msg_key string, msg_value string"
)
"""``seq`` is the arrival order and ``ts`` the producer timestamp. A null value is a tombstone."""

_IS_MALFORMED_COLUMN = "_is_malformed"
_BYTES_PER_ENTRY = 8


class MalformedPayloadError(ValueError):
    """Raised in strict mode when a payload does not match its topic's format."""


@dataclass(frozen=True)
class Topic:
    """Raw ``records`` and their payload format."""

    records: DataFrame
    payload: Payload = TEXT

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, payload: Payload = TEXT, **options
    ) -> Topic:
        """Read a topic directory or file; see :func:`~rollcall.sources.files.read_parquet`."""
        records = read_parquet(
            spark, path, RECORD_SCHEMA, recursiveFileLookup=True, **options
        )
        return cls(records, payload)

    def where(self, condition: Column) -> Topic:
        return Topic(self.records.where(condition), self.payload)

    def unparsed(self) -> Topic:
        """Return the same records as a plain-text topic, in which any payload is valid."""
        return Topic(self.records)

    def undecoded(self) -> Topic:
        """Return the valid records as text, for jobs that only check whether a key is live."""
        return Topic(self.accepted())

    def checked(self) -> Topic:
        """Add a malformed-payload flag column so that a cached copy is validated only once."""
        return Topic(
            self.records.withColumn(_IS_MALFORMED_COLUMN, self._is_malformed()),
            self.payload,
        )

    def trusting_all_but(self, seqs_to_validate: Collection[int]) -> Topic:
        """Validate only the payloads at the given ``seq`` values and assume the rest are valid."""
        seq_literals = ", ".join(f"{seq:d}L" for seq in seqs_to_validate)
        needs_validation = (
            F.expr(f"seq IN ({seq_literals})") if seqs_to_validate else F.lit(False)
        )
        is_malformed = needs_validation & self._is_malformed()
        return Topic(
            self.records.withColumn(_IS_MALFORMED_COLUMN, is_malformed), self.payload
        )

    def accepted(self) -> DataFrame:
        """Return the tombstones and well-formed records that have a non-null key and ``seq``."""
        return self.records.where(~self._is_rejected())

    def rejected(self) -> DataFrame:
        """Return the invalid records with their rejection ``reason``."""
        return self.where(self._is_rejected()).with_reason()

    def with_reason(self) -> DataFrame:
        """Return all records with a rejection ``reason`` column, which is null for valid ones."""
        payload_error = F.when(
            self._is_malformed(), self.payload.misfit(F.col("msg_value"))
        )
        reason = F.when(F.col("msg_key").isNull(), "null_key").when(
            F.isnull("seq"), "no_seq"
        )
        return self.records.withColumn("reason", reason.otherwise(payload_error)).drop(
            _IS_MALFORMED_COLUMN
        )

    def require_well_formed(self) -> None:
        """Raise :class:`MalformedPayloadError` if any payload is malformed."""
        reason = self.payload.misfit(F.col("msg_value"))
        for seq, error in (
            self.records.where(self._is_malformed()).select("seq", reason).take(1)
        ):
            raise MalformedPayloadError(
                f"the payload at seq {seq} is malformed: {error}"
            )

    def decoded(self) -> DataFrame:
        """Return all records with a ``status`` and, for valid payloads, the decoded ``value``."""
        raw_value = F.col("msg_value")
        status = F.when(raw_value.isNull(), "tombstone").when(
            self.payload.fits(raw_value), "value"
        )
        classified = self.records.withColumn("status", status.otherwise("malformed"))
        value = F.when(F.col("status") == "value", self.payload.decode(raw_value))
        return classified.withColumn("value", value)

    def changes(self, *extra_columns: str) -> DataFrame:
        """Return the typed changelog of the valid records, including any ``extra_columns``."""
        return self._typed(self.accepted(), *extra_columns)

    def latest(self) -> DataFrame:
        """Return the latest change per key, including tombstones. Only these are decoded."""
        return self._typed(tables.latest(self.accepted(), ["msg_key"], ["seq"]))

    def table(self) -> DataFrame:
        """Return the current value of each key, excluding deleted keys."""
        latest_records = tables.latest(self.accepted(), ["msg_key"], ["seq"])
        return self._typed(latest_records.where(F.col("msg_value").isNotNull()))

    def slices(self, *others: Topic) -> Slices:
        """Sample ``seq`` range slices over this topic and ``others`` without parsing payloads."""
        records = (
            t.records.select("msg_key", "seq", t._weight()) for t in (self, *others)
        )
        records = reduce(DataFrame.union, records)
        return Slices.sample_if_large(records, "seq", key=["msg_key"], weight="weight")

    def key_slices(self, *others: Topic) -> Slices:
        """Return slices for an operator partitioned by record key; empty if there is no hot key."""
        return self.slices(*others).for_sampled_key()

    def _weight(self) -> Column:
        """Estimate how many rows a record expands to: one, plus one per array element."""
        is_array = isinstance(self.payload, JsonPayload) and isinstance(
            self.payload.schema, ArrayType
        )
        n_bytes = F.zeroifnull(F.octet_length("msg_value")) if is_array else F.lit(0)
        return (n_bytes / _BYTES_PER_ENTRY + 1).alias("weight")

    def _is_rejected(self) -> Column:
        return F.col("msg_key").isNull() | F.col("seq").isNull() | self._is_malformed()

    def _is_malformed(self) -> Column:
        if _IS_MALFORMED_COLUMN in self.records.columns:
            return F.col(_IS_MALFORMED_COLUMN)
        return F.col("msg_value").isNotNull() & ~self.payload.fits(F.col("msg_value"))

    def _typed(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        return records.select(
            F.col("msg_key").alias("key"),
            self.payload.decode(F.col("msg_value")).alias("value"),
            "seq",
            F.lit(0).alias("sub"),
            "ts",
            *extra_columns,
        )


def stack(dfs_by_topic: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of several topics, adding the topic name as ``source_table``."""
    tagged_dfs = (
        df.select(F.lit(name).alias("source_table"), "*")
        for name, df in dfs_by_topic.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
