"""Jobs that explode group lists into individual memberships.

Each list record is a full snapshot of a group's membership. These jobs derive the per-member
changes, in particular removals.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import encode
from rollcall.functions.times import utc_day
from rollcall.operators import flat_map as expand
from rollcall.operators.flat_map import ENTRIES, Expansion
from rollcall.session import scratch_dir
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sources.catalog import Catalog
from rollcall.users import USERS_BY_ID, as_mapping, get_association_key_columns


def _tokenize_name(user_id: Column, user: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(user["name"], " "), ""))


NAME_WORDS = Expansion(_tokenize_name)


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each list into one row per entry, keyed by user. Stateless, with no retractions."""
    lists = Catalog(spark, data_dir).topic("user_lists")
    entries = expand.flat_map(lists.changes(), ENTRIES)
    return _to_membership_rows(entries.withColumn("value", F.col("parent")))


def lists_to_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-to-group changelog.

    Each list record emits upserts for all its users, then tombstones for those it removed.
    """
    lists = Catalog(spark, data_dir).topic("user_lists")
    changes = expand.retracting_flat_map(lists.changes(), ENTRIES, lists.key_slices())
    return _to_membership_rows(as_mapping(changes))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade each group delete to every entry in the group's last list."""
    lists = Catalog(spark, data_dir).topic("user_lists")
    parents = lists.changes().withColumn("is_deleted", F.col("value").isNull())
    deletes = expand.retracting_flat_map(parents, ENTRIES, lists.key_slices()).where(
        "is_deleted"
    )
    return deletes.select(
        "seq",
        "sub",
        "ts",
        F.col("parent").alias("group_id"),
        F.col("key").alias("user_id"),
    )


def stateful_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode rosters into a user changelog, retracting users removed from a roster."""
    rosters = Catalog(spark, data_dir).topic("group_rosters")
    return expand.retracting_flat_map(
        rosters.changes(), USERS_BY_ID, rosters.key_slices()
    ).select(
        "seq",
        "sub",
        "ts",
        F.col("key").alias("child_key"),
        encode(F.col("value")).alias("child_value"),
    )


def flat_map_custom(
    spark: SparkSession, data_dir: str, expansion: Expansion = NAME_WORDS
) -> DataFrame:
    """Return the changelog of a word-to-user inverted index, built from user names by default."""
    users = Catalog(spark, data_dir).topic("user_records")
    return expand.retracting_flat_map(
        users.changes(), expansion, users.key_slices()
    ).select(
        "seq",
        F.col("key").alias("word"),
        F.col("parent").alias("user_id"),
        "ts",
        F.col("value").isNull().alias("is_delete"),
    )


def flat_map_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of a name search index that ignores case, accents and character width.

    Spark has no built-in Unicode normalization, so the expansion is a Python function.
    """

    def extract_search_terms(user_id: str, user: Row) -> Iterable[tuple[str, str]]:
        spelling_by_term = {}
        for word in (user["name"] or "").split():
            normalized = unicodedata.normalize("NFKD", word).casefold()
            term = "".join(
                char for char in normalized if not unicodedata.combining(char)
            )
            spelling_by_term.setdefault(term, word)
        return spelling_by_term.items()

    users = Catalog(spark, data_dir).topic("user_records")
    expansion = Expansion.from_python(
        extract_search_terms, key_type="string", value_type="string"
    )
    return expand.retracting_flat_map(
        users.changes(), expansion, users.key_slices()
    ).select(
        "seq",
        F.col("key").alias("term"),
        F.col("parent").alias("user_id"),
        F.col("value.value").alias("spelling"),
    )


def removed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs removed by each list version, with the last version that contained them."""
    lists = Catalog(spark, data_dir).topic("user_lists")
    return expand.compare_child_sets(
        lists.changes(), ENTRIES, lists.key_slices()
    ).select(
        "seq",
        F.explode("dropped").alias("user_id"),
        F.col("key").alias("group_id"),
        "previous_seq",
    )


def composite_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key membership changes by group and user, so a list can delete only its own memberships."""
    lists = Catalog(spark, data_dir).topic("user_lists")
    changes = expand.association_changes(lists.changes(), ENTRIES, lists.key_slices())
    return changes.select(*get_association_key_columns(), "seq", "ts", "op")


def membership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table with one validity interval per continuous membership."""
    lists = Catalog(spark, data_dir).topic("user_lists")
    intervals = expand.association_intervals(
        lists.changes(), ENTRIES, lists.key_slices()
    ).select(
        *get_association_key_columns(),
        F.col("seq").alias("from_seq"),
        F.col("ts").alias("from_ts"),
        "to_seq",
        "to_ts",
        "n_versions",
    )
    return SnapshotFolder(spark, output_dir or scratch_dir(spark, "history")).replace(
        intervals
    )


def daily_group_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and retained members and no-op list updates per group and UTC day."""
    lists = Catalog(spark, data_dir).topic("user_lists")
    n_added = F.size("added")
    n_removed = F.size("dropped")
    n_retained = F.size("kept")
    return (
        expand.compare_child_sets(lists.changes(), ENTRIES, lists.key_slices())
        .groupBy(
            F.col("key").alias("group_id"), utc_day(F.col("ts")).alias("event_day")
        )
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(n_added + n_removed == 0).alias("n_idle"),
            F.sum(n_added).alias("n_joined"),
            F.sum(n_removed).alias("n_left"),
            F.sum(n_retained).alias("n_kept"),
            F.max_by(n_added + n_retained, "seq").cast("bigint").alias("closing_size"),
        )
    )


def _to_membership_rows(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        "seq",
        "sub",
        "ts",
        F.col("key").alias("user_id"),
        F.col("value").alias("group_id"),
    )
