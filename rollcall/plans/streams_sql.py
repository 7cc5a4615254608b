"""DuckDB SQL equivalents of the plans in :mod:`rollcall.plans.streams`."""

from rollcall.plans.archive_sql import DROP_REDELIVERED
from rollcall.plans.changelogs_sql import conflated
from rollcall.plans.common_sql import (
    BROKER_CTES,
    TOPIC_CTES,
    floor_timestamp,
    latest_live,
    members_json,
    topics,
    user_json,
)
from rollcall.plans.joined_users_sql import TABLE_JOIN_CHANGES
from rollcall.plans.member_groups_sql import COLLECT_GROUP_CHANGES
from rollcall.plans.memberships_sql import LISTS_TO_MEMBERSHIP
from rollcall.plans.races_sql import TIMED_MENTIONS
from rollcall.plans.traffic_sql import COUNT_RECORDS
from rollcall.plans.user_groups_sql import (
    USER_GROUPS,
    USER_GROUPS_CHANGES,
    USER_GROUPS_COMPOSITE,
    exclusive_groups,
)

USER_GROUPS_STREAM = USER_GROUPS
USER_GROUPS_CHANGES_STREAM = USER_GROUPS_CHANGES
USER_GROUPS_COMPOSITE_STREAM = USER_GROUPS_COMPOSITE
STREAM_LISTS_TO_MEMBERSHIP = LISTS_TO_MEMBERSHIP

USER_GROUPS_UNORDERED_STREAM = f"""{TOPIC_CTES}
SELECT group_id, count(*) AS n_members,
       {members_json(user_json("val", "group_id"), "user_id")} AS members_json
FROM (
    SELECT * FROM {TIMED_MENTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY adjusted DESC, group_id DESC, seq DESC) = 1)
JOIN {latest_live("users")} ON msg_key = user_id
WHERE op <> 'remove' GROUP BY group_id
"""


def _first_half(table: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE 2::HUGEINT * seq <= (
            SELECT min(seq)::HUGEINT + max(seq)
            FROM (SELECT seq FROM user_records UNION ALL SELECT seq FROM user_lists)))"""


USER_GROUPS_INCREMENTAL = f"""
SELECT group_id,
       CASE WHEN earlier.n_members IS NULL THEN 'insert' WHEN later.n_members IS NULL THEN 'delete'
            ELSE 'update' END AS op,
       coalesce(later.n_members, 0) AS n_members, later.members_json
FROM ({exclusive_groups(topics(_first_half("user_records"), _first_half("user_lists")))}) earlier
FULL JOIN ({USER_GROUPS}) later USING (group_id)
WHERE earlier.members_json IS DISTINCT FROM later.members_json
"""

MATERIALIZE = f"""{TOPIC_CTES}
SELECT msg_key AS group_id, seq, ts, len(val) AS n_members, to_json(val)::VARCHAR AS members_json
FROM {latest_live("rosters")}
"""

STREAM_TABLE_JOIN = f"SELECT * EXCLUDE ts FROM ({TABLE_JOIN_CHANGES})"

STREAM_FOREIGN_KEY_JOIN = f"""{TOPIC_CTES}
SELECT group_id, user_id, {user_json("val", "group_id")} AS user_json
FROM listed JOIN {latest_live("users")} ON msg_key = user_id
"""

STREAM_COLLECT_GROUPS = f"""
SELECT group_id, seq AS last_seq, n_members, members_json FROM ({COLLECT_GROUP_CHANGES})
QUALIFY seq = max(seq) OVER (PARTITION BY group_id)
"""

STREAM_FOLD_CHANGES = f"""{TOPIC_CTES}
SELECT msg_value AS group_id, count(*) AS n_members, sum(length(msg_key))::BIGINT AS key_chars
FROM {latest_live("assignments")} GROUP BY msg_value
"""

STREAM_CONFLATE_CHANGES = (
    f"SELECT * EXCLUDE n_merged FROM ({conflated('group_rosters')})"
)

STREAM_DROP_UNCHANGED = """
SELECT seq, ts, msg_key, msg_value FROM group_assignments WHERE msg_key IS NOT NULL
QUALIFY msg_value IS DISTINCT FROM lag(msg_value) OVER (PARTITION BY msg_key ORDER BY seq)
"""

STREAM_DROP_REDELIVERED = f"SELECT * EXCLUDE n_copies FROM ({DROP_REDELIVERED})"

STREAM_COUNT_RECORDS = (
    f"SELECT * EXCLUDE n_keyless FROM ({COUNT_RECORDS}) WHERE n_records > 0"
)

STREAM_SEND_RATE = f"""{BROKER_CTES}
SELECT topic, window_start, count(*) AS n_records, count(*) - count(msg_value) AS n_tombstones,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, {floor_timestamp("appended_at", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM records)
GROUP BY topic, window_start
"""

# Split the backlog into four batches in offset order, matching the job's default.
REPLAY_BACKLOG = f"""{BROKER_CTES},
positions AS (
    SELECT * FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition_no
                               ORDER BY committed_at DESC, next_offset DESC NULLS LAST) = 1)
SELECT consumer_group, topic, partition_no, log_offset, ts, msg_key, msg_value,
       (row_number() OVER (ORDER BY log_offset, consumer_group, topic, partition_no) - 1)
       // ((count(*) OVER () + 3) // 4) AS batch_no
FROM records JOIN (SELECT DISTINCT consumer_group, topic FROM consumer_commits) USING (topic)
LEFT JOIN positions USING (consumer_group, topic, partition_no)
WHERE log_offset >= coalesce(next_offset, log_offset)
"""
