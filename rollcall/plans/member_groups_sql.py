"""DuckDB SQL equivalents of the jobs in :mod:`rollcall.plans.member_groups`.

Each group version is fully recomputed from the records in effect at that sequence number.
"""

from rollcall.plans.common_sql import TOPIC_CTES, latest_live, members_json, user_json
from rollcall.plans.joined_users_sql import TABLE_JOIN

_HISTORY_CTES = f"""{TOPIC_CTES},
steps AS (
    SELECT *, lag(new_group) OVER w AS old_group, lag(new_json) OVER w AS old_json,
           lead(seq) OVER w AS until
    FROM (SELECT seq, ts, msg_key, val."group" AS new_group, val.name AS name,
                 {user_json("val")} AS new_json FROM members)
    WINDOW w AS (PARTITION BY msg_key ORDER BY seq)),
touches AS (SELECT *, unnest(list_distinct([old_group, new_group])) AS group_id FROM steps),
states AS (
    SELECT t.seq, t.ts, t.group_id, t.msg_key AS member_key, count(s.seq) AS n_members,
           coalesce(sum(length(s.name)), 0)::BIGINT AS name_chars,
           {members_json("s.new_json", "s.seq")} AS members_json
    FROM touches t LEFT JOIN steps s
      ON s.new_group = t.group_id AND s.seq <= t.seq AND t.seq < coalesce(s.until, t.seq + 1)
    GROUP BY t.seq, t.ts, t.group_id, t.msg_key)
"""

REKEY = f"""{TOPIC_CTES}
SELECT seq, ts, val."group" AS new_key, msg_key AS old_key, msg_value
FROM members WHERE val."group" IS NOT NULL
"""

REGROUP_CHANGES = f"""{_HISTORY_CTES}
SELECT seq, coalesce(group_id <> old_group, false)::INT AS sub, group_id, msg_key AS member_key,
       if(group_id = old_group, old_json, NULL) AS old_json,
       if(group_id = new_group, new_json, NULL) AS new_json
FROM touches
"""

COLLECT_GROUPS = f"""{TOPIC_CTES}
SELECT val."group" AS group_id, count(*) AS n_members,
       {members_json(user_json("val"), "seq")} AS members_json
FROM {latest_live("members")} WHERE val."group" IS NOT NULL GROUP BY group_id
"""

COLLECT_GROUP_CHANGES = f"""{_HISTORY_CTES}
SELECT seq, group_id, n_members, members_json,
       max(ts) OVER (PARTITION BY group_id, life ORDER BY seq) AS ts
FROM (SELECT *, count_if(n_members = 0) OVER (PARTITION BY group_id ORDER BY seq DESC) AS life
      FROM states)
"""

DELETE_EMPTY_GROUPS = f"""{_HISTORY_CTES}
SELECT seq, ts, group_id, member_key,
       lead(seq) OVER (PARTITION BY group_id ORDER BY seq) AS revived_seq
FROM states QUALIFY n_members = 0
"""

FOLD_CHANGES = (
    f"{_HISTORY_CTES} SELECT seq, group_id, n_members, name_chars FROM states"
)

ASSIGNED_GROUPS_PAGED = f"""
SELECT group_id, place // 50 AS page_no, count(*) AS n_members, min(user_id) AS first_user,
       max(user_id) AS last_user, {members_json("user_json", "user_id")} AS members_json
FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY user_id) - 1 AS place
      FROM ({TABLE_JOIN}))
GROUP BY group_id, page_no
"""

OVERSIZED_RECORDS = f"""
SELECT group_id, count(*) AS n_members,
       strlen(group_id || {members_json("user_json", "user_id")}) AS record_bytes,
       max(strlen(user_json)) AS largest_member_bytes
FROM ({TABLE_JOIN}) GROUP BY group_id HAVING record_bytes > 1024
"""
