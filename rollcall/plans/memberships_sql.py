"""DuckDB SQL equivalents of the plans in :mod:`rollcall.plans.memberships`."""

from rollcall.plans.common_sql import TOPIC_CTES, child_changes, user_json, utc_day

FLAT_MAP = f"""{TOPIC_CTES}
SELECT seq, (generate_subscripts(val, 1) - 1)::INT AS sub, ts, unnest(val) AS user_id,
       msg_key AS group_id
FROM lists
"""

LISTS_TO_MEMBERSHIP = f"""{TOPIC_CTES}
SELECT seq, sub, ts, child_key AS user_id, if(child IS NULL, NULL, parent) AS group_id
FROM mapping_changes
"""

CASCADE_DELETE = f"""{TOPIC_CTES}
SELECT seq, sub, ts, parent AS group_id, child_key AS user_id
FROM mapping_changes WHERE parent_deleted
"""

STATEFUL_FLAT_MAP = f"""{TOPIC_CTES}
SELECT seq, sub, ts, child_key, {user_json("child")} AS child_value
FROM ({child_changes("rosters", "[u FOR u IN val IF u.id IS NOT NULL]", "c.id")})
"""

_NAME_WORDS = "list_distinct([w FOR w IN string_split(val.name, ' ') IF w <> ''])"

FLAT_MAP_CUSTOM = f"""{TOPIC_CTES}
SELECT seq, child_key AS word, parent AS user_id, ts, child IS NULL AS is_delete
FROM ({child_changes("users", _NAME_WORDS, "c")})
"""

REMOVED_KEYS = f"""{TOPIC_CTES}
SELECT seq, user_id, group_id, previous_seq FROM mentions WHERE op = 'remove'
"""

COMPOSITE_MEMBERSHIP = (
    f"{TOPIC_CTES} SELECT group_id, user_id, seq, ts, op FROM mentions"
)

MEMBERSHIP_HISTORY = f"""{TOPIC_CTES}
SELECT group_id, user_id, min(seq) AS from_seq, arg_min(ts, seq) AS from_ts,
       max(seq) FILTER (op = 'remove') AS to_seq, max(ts) FILTER (op = 'remove') AS to_ts,
       count(*) FILTER (op <> 'remove') AS n_versions
FROM (
    SELECT *, count_if(op = 'add') OVER (PARTITION BY group_id, user_id ORDER BY seq) AS stay
    FROM mentions)
GROUP BY group_id, user_id, stay
"""

DAILY_GROUP_CHURN = f"""{TOPIC_CTES}
SELECT group_id, event_day, count(*) AS n_records, count(*) FILTER (joined + gone = 0) AS n_idle,
       sum(joined)::BIGINT AS n_joined, sum(gone)::BIGINT AS n_left, sum(kept)::BIGINT AS n_kept,
       arg_max(joined + kept, seq) AS closing_size
FROM (
    SELECT msg_key AS group_id, {utc_day("lists.ts")} AS event_day, seq,
           count(*) FILTER (op = 'add') AS joined, count(*) FILTER (op = 'remove') AS gone,
           count(*) FILTER (op = 'keep') AS kept
    FROM lists LEFT JOIN mentions USING (seq) GROUP BY ALL)
GROUP BY group_id, event_day
"""
