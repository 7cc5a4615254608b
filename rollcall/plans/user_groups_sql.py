"""DuckDB SQL equivalents of the jobs in :mod:`rollcall.plans.user_groups`."""

from rollcall.plans.common_sql import (
    TOPIC_CTES,
    floor_timestamp,
    latest_live,
    members_json,
    user_json,
)
from rollcall.plans.joined_users_sql import FOREIGN_KEY_JOIN_CHANGES


def exclusive_groups(topic_ctes: str) -> str:
    member_order = "greatest([u.seq, -1], [m.seq, m.sub])"
    return f"""{topic_ctes}
SELECT parent AS group_id, count(*) AS n_members,
       {members_json(user_json("u.val", "parent"), member_order)} AS members_json
FROM (SELECT * FROM mapping_changes
      QUALIFY row_number() OVER (PARTITION BY child_key ORDER BY seq DESC, sub DESC) = 1) m
JOIN {latest_live("users")} u ON u.msg_key = m.child
GROUP BY parent
"""


USER_GROUPS = exclusive_groups(TOPIC_CTES)

USER_GROUPS_COMPOSITE = f"""{TOPIC_CTES}
SELECT group_id, count(*) AS n_members,
       {members_json(user_json("val", "group_id"), "user_id")} AS members_json
FROM listed JOIN {latest_live("users")} ON msg_key = user_id GROUP BY group_id
"""

REPLAY_CTES = f"""{TOPIC_CTES},
events AS (
    SELECT *, row_number() OVER (ORDER BY seq, sub) AS step
    FROM (SELECT seq, -1 AS sub, ts, msg_key AS user_id, [val] AS profile FROM users
          UNION ALL BY NAME
          SELECT seq, sub, ts, child_key AS user_id, [if(child IS NULL, NULL, parent)] AS mapped
          FROM mapping_changes)),
standing AS (
    SELECT step, seq, ts, user_id, lead(step) OVER w AS until,
           (last_value(profile IGNORE NULLS) OVER w)[1] AS val,
           (last_value(mapped IGNORE NULLS) OVER w)[1] AS mapped_to
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY step)),
steps AS (SELECT *, if(val IS NULL, NULL, mapped_to) AS member_of FROM standing),
touches AS (
    SELECT step, seq, ts, unnest(list_distinct([member_of, was_member_of])) AS group_id
    FROM (SELECT *, lag(member_of) OVER (PARTITION BY user_id ORDER BY step) AS was_member_of
          FROM steps)),
states AS (
    SELECT t.*, count(s.step) AS n_members,
           {members_json(user_json("s.val", "group_id"), "s.step")} AS members_json
    FROM touches t LEFT JOIN steps s
      ON s.member_of = t.group_id AND s.step <= t.step AND t.step < coalesce(s.until, t.step + 1)
    GROUP BY t.step, t.seq, t.ts, t.group_id)
"""

USER_GROUPS_CHANGES = f"""{REPLAY_CTES}
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY step) AS version, seq,
       n_members, members_json
FROM states
"""

USER_GROUPS_CONFLATED = f"""{REPLAY_CTES}
SELECT group_id, {floor_timestamp("ts", 1)} AS window_start, seq, n_members, members_json
FROM states
QUALIFY row_number() OVER (PARTITION BY group_id, window_start ORDER BY step DESC) = 1
"""

USER_GROUPS_COMPOSITE_CHANGES = f"""
WITH steps AS (
    SELECT *, lead(step) OVER (PARTITION BY group_id, user_id ORDER BY step) AS until
    FROM (SELECT *, dense_rank() OVER (ORDER BY seq, source_table DESC) AS step
          FROM ({FOREIGN_KEY_JOIN_CHANGES}))),
states AS (
    SELECT t.*, count(s.user_json) AS n_members,
           {members_json("s.user_json", "s.user_id")} AS members_json
    FROM (SELECT DISTINCT group_id, step, seq FROM steps) t JOIN steps s
      ON s.group_id = t.group_id AND s.step <= t.step AND t.step < coalesce(s.until, t.step + 1)
    GROUP BY t.group_id, t.step, t.seq)
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY step) AS version, seq,
       n_members, members_json
FROM (
    SELECT * FROM states
    QUALIFY members_json IS DISTINCT FROM
            lag(members_json) OVER (PARTITION BY group_id ORDER BY step))
"""
