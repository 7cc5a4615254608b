"""DuckDB SQL equivalents of the plans in :mod:`rollcall.plans.races`."""

from rollcall.plans.common_sql import TOPIC_CTES, latest_live

ORDERING_HAZARDS = f"""{TOPIC_CTES}
SELECT user_id, count(*) AS n_records, count(DISTINCT partition_no) AS n_partitions,
       count(DISTINCT group_id) AS n_groups, count(*) FILTER (partition_no <> prior) AS n_switches
FROM (SELECT *, lag(partition_no) OVER (PARTITION BY user_id ORDER BY seq) AS prior FROM mentions)
GROUP BY user_id HAVING n_partitions > 1
"""

UNSAFE_REMOVALS = f"""{TOPIC_CTES}
SELECT seq, user_id, group_id,
       (count_if(op = 'add') OVER w - count_if(op = 'remove') OVER w)::BIGINT AS n_other_groups,
       min(seq) FILTER (op <> 'remove') OVER (PARTITION BY user_id ORDER BY seq DESC) AS healed_seq
FROM mentions WINDOW w AS (PARTITION BY user_id ORDER BY seq)
QUALIFY op = 'remove' AND n_other_groups > 0
"""

TIMED_MENTIONS = """(
    SELECT * FROM mentions JOIN (
        SELECT seq, max(ts) OVER (PARTITION BY msg_key ORDER BY seq) AS adjusted FROM lists)
    USING (seq))"""

RACE_REPLAY = f"""{TOPIC_CTES}
SELECT user_id, if(a.op = 'remove', NULL, a.group_id) AS arrival_group,
       if(p.op = 'remove', NULL, p.group_id) AS producer_group
FROM last_mentions a JOIN (
    SELECT * FROM {TIMED_MENTIONS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY adjusted DESC, seq DESC) = 1
) p USING (user_id)
WHERE arrival_group IS DISTINCT FROM producer_group
"""

LOST_MEMBERSHIPS = f"""{TOPIC_CTES}
SELECT l.group_id, user_id, if(op = 'remove', 'removed', 'claimed') AS cause,
       m.group_id AS other_group, seq
FROM listed l JOIN last_mentions m USING (user_id)
WHERE m.group_id <> l.group_id AND user_id IN (SELECT msg_key FROM {latest_live("users")})
"""

RECONCILE_TABLES = f"""{TOPIC_CTES}
SELECT user_id,
       CASE WHEN actual_group IS NULL THEN 'missing' WHEN expected_group IS NULL THEN 'unexpected'
            ELSE 'different' END AS status,
       expected_group, actual_group
FROM (SELECT msg_key AS user_id, msg_value AS expected_group FROM {latest_live("assignments")})
FULL JOIN (SELECT user_id, group_id AS actual_group FROM last_mentions WHERE op <> 'remove')
USING (user_id)
WHERE expected_group IS DISTINCT FROM actual_group
"""

ENTANGLED_GROUPS = f"""{TOPIC_CTES},
pairs AS (SELECT DISTINCT group_id, user_id FROM mentions),
links AS (
    SELECT DISTINCT a.group_id AS a, b.group_id AS b FROM pairs a JOIN pairs b USING (user_id)),
clustered AS (
    WITH RECURSIVE lowest(group_id, cluster_id) USING KEY (group_id) AS (
        SELECT DISTINCT msg_key, msg_key FROM lists
        UNION ALL
        SELECT b, min(lowest.cluster_id)
        FROM lowest JOIN links ON a = lowest.group_id
        JOIN recurring.lowest known ON b = known.group_id
        WHERE lowest.cluster_id < known.cluster_id GROUP BY b)
    SELECT * FROM lowest)
SELECT group_id, cluster_id, n_groups, n_partitions
FROM clustered JOIN (
    SELECT cluster_id, count(DISTINCT group_id) AS n_groups,
           count(DISTINCT partition_no) AS n_partitions
    FROM clustered JOIN lists ON msg_key = group_id GROUP BY cluster_id) USING (cluster_id)
"""
