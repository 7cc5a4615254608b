"""DuckDB SQL equivalents of the jobs in :mod:`rollcall.plans.joined_users`."""

from rollcall.plans.common_sql import TOPIC_CTES, latest, latest_live, user_json

TABLE_JOIN = f"""{TOPIC_CTES}
SELECT msg_key AS user_id, a.msg_value AS group_id,
       {user_json("u.val", "a.msg_value")} AS user_json, greatest(u.ts, a.ts) AS ts
FROM {latest_live("users")} u JOIN {latest_live("assignments")} a USING (msg_key)
"""

TABLE_JOIN_CHANGES = f"""{TOPIC_CTES}
SELECT 'user_records' AS source_table, u.seq, u.msg_key AS user_id,
       {user_json("u.val", "a.msg_value")} AS user_json, greatest(u.ts, a.ts) AS ts
FROM users u ASOF JOIN assignments a ON u.msg_key = a.msg_key AND u.seq > a.seq
WHERE a.msg_value IS NOT NULL
UNION ALL
SELECT 'group_assignments', a.seq, a.msg_key,
       if(a.msg_value IS NULL, NULL, {user_json("u.val", "a.msg_value")}), greatest(u.ts, a.ts)
FROM assignments a ASOF JOIN users u ON a.msg_key = u.msg_key AND a.seq >= u.seq
WHERE u.msg_value IS NOT NULL
"""

ENRICH_VALUE = f"""{TOPIC_CTES}
SELECT u.seq, u.msg_key AS user_id, a.msg_value AS group_id,
       {user_json("u.val", "a.msg_value")} AS user_json
FROM users u ASOF LEFT JOIN assignments a ON u.msg_key = a.msg_key AND u.seq > a.seq
"""

FOREIGN_KEY_JOIN = f"""{TOPIC_CTES}
SELECT group_id, user_id, val.id AS payload_id, val.name AS name, seq AS user_seq
FROM listed JOIN {latest_live("users")} ON msg_key = user_id
"""

FOREIGN_KEY_JOIN_CHANGES = f"""{TOPIC_CTES}
SELECT 'user_lists' AS source_table, m.seq, group_id, user_id,
       if(op = 'remove', NULL, {user_json("u.val", "group_id")}) AS user_json
FROM mentions m ASOF JOIN users u ON m.user_id = u.msg_key AND m.seq >= u.seq
WHERE u.msg_value IS NOT NULL
UNION ALL
SELECT 'user_records', u.seq, group_id, user_id, {user_json("u.val", "group_id")}
FROM users u JOIN (
    SELECT *, lead(seq) OVER (PARTITION BY group_id, user_id ORDER BY seq) AS until
    FROM mentions WHERE op <> 'keep') m ON m.user_id = u.msg_key
WHERE op = 'add' AND m.seq < u.seq AND u.seq <= coalesce(until, u.seq)
"""

USER_GROUPS_AS_OF = f"""{TOPIC_CTES},
instants AS (
    SELECT unnest(['2025-03-10 00:00:00Z', '2025-03-17 00:00:00Z', '2025-03-24 00:00:00Z'])
           ::TIMESTAMPTZ AS as_of),
lists_then AS (
    SELECT * FROM lists JOIN instants ON ts < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, msg_key ORDER BY seq DESC) = 1),
users_then AS (
    SELECT as_of, msg_key AS user_id, val FROM users JOIN instants ON ts < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, msg_key ORDER BY seq DESC) = 1)
SELECT as_of, group_id, user_id, val.name AS name
FROM (SELECT as_of, msg_key AS group_id, unnest(list_distinct(val)) AS user_id FROM lists_then)
JOIN users_then USING (as_of, user_id)
WHERE val IS NOT NULL
"""

DANGLING_REFERENCES = f"""{TOPIC_CTES}
SELECT coalesce(user_id, msg_key) AS user_id,
       CASE WHEN msg_key IS NULL THEN 'unknown' WHEN n IS NULL THEN 'unlisted'
            ELSE 'deleted' END AS problem,
       coalesce(n, 0) AS n_groups, seq AS user_seq
FROM (SELECT user_id, count(*) AS n FROM listed GROUP BY user_id)
FULL JOIN {latest("users")} ON msg_key = user_id
WHERE (n IS NULL) <> (msg_value IS NULL)
"""
