"""Payload formats for the user directory: users, user id lists and user rosters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rollcall.functions.payloads import JsonPayload
from rollcall.operators.flat_map import Expansion

# A user's JSON fields, in serialization order.
USER_TYPE = StructType(
    [StructField(name, StringType()) for name in ("id", "name", "group")]
)

USER_FORMAT = JsonPayload(USER_TYPE)
ID_LIST_FORMAT = JsonPayload(ArrayType(StringType(), containsNull=True))
ROSTER_FORMAT = JsonPayload(ArrayType(USER_TYPE, containsNull=False))

USERS_BY_ID = Expansion(
    lambda group_id, roster: roster, child_key=lambda user: user["id"]
)

# The application's topic names.
USERS_TOPIC = "users"
LISTS_TOPIC = "user-lists"
GROUPS_TOPIC = "user-groups"


def in_group(user: Column, group: Column) -> Column:
    """Return the user struct with its ``group`` field replaced."""
    return F.struct(
        user["id"].alias("id"), user["name"].alias("name"), group.alias("group")
    )


def group_of(user: Column) -> Column:
    return user["group"]


def as_mapping(entries: DataFrame) -> DataFrame:
    """Convert list entry changes to user-to-group mapping changes."""
    return entries.withColumn(
        "value", F.when(F.col("value").isNotNull(), F.col("parent"))
    )


def as_associations(entries: DataFrame) -> DataFrame:
    """Rekey list entries by group (``parent``) and user (``child``), with the group as value."""
    pair = F.struct("parent", F.col("key").alias("child"))
    return as_mapping(entries).withColumn("key", pair).drop("parent")


def user_of(pair: Column) -> Column:
    return pair["child"]


def get_association_key_columns() -> list[Column]:
    """Return an association's composite key as ``group_id`` and ``user_id`` columns."""
    return [F.col("key.parent").alias("group_id"), F.col("key.child").alias("user_id")]
