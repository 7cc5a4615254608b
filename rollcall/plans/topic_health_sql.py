"""DuckDB SQL equivalents of the non-approximate plans in :mod:`rollcall.plans.topic_health`."""

from rollcall.plans.common_sql import (
    ALL_RECORDS,
    TOPIC_CTES,
    floor_timestamp,
    latest_live,
)
from rollcall.plans.user_groups_sql import REPLAY_CTES

LATE_RECORDS = f"""
SELECT source_table, seq, msg_key, epoch_us(max(ts) OVER w) - epoch_us(ts) AS behind_us,
       lead(seq) OVER w IS NULL AS is_current
FROM ({ALL_RECORDS}) WHERE msg_key IS NOT NULL
WINDOW w AS (PARTITION BY source_table, msg_key ORDER BY seq)
QUALIFY behind_us > 0
"""

LIVE_STATE_SIZE = f"""
SELECT source_table, partition_no, count(*) AS n_records, sum(bytes)::BIGINT AS log_bytes,
       count(*) FILTER (is_last AND msg_value IS NOT NULL) AS n_live_keys,
       count(*) FILTER (is_last AND msg_value IS NULL) AS n_deleted_keys,
       sum(if(is_last AND msg_value IS NOT NULL, bytes, 0))::BIGINT AS live_bytes
FROM (
    SELECT *, strlen(concat(msg_key, msg_value)) AS bytes,
           msg_key IS NOT NULL AND seq = max(seq) OVER (PARTITION BY source_table, msg_key)
               AS is_last
    FROM ({ALL_RECORDS}))
GROUP BY source_table, partition_no
"""

ROSTER_CONSISTENCY = f"""{TOPIC_CTES},
current AS {latest_live("rosters")},
ids AS (SELECT msg_key, unnest(list_distinct([u.id FOR u IN val])) AS id FROM current),
shared AS (SELECT msg_key FROM ids QUALIFY count(*) OVER (PARTITION BY id) > 1)
SELECT msg_key AS group_id, len(val) = 0 AS is_empty,
       len([u FOR u IN val IF u."group" IS DISTINCT FROM msg_key]) AS n_wrong_group,
       (len([u FOR u IN val IF u.id IS NOT NULL]) - list_unique([u.id FOR u IN val]))::BIGINT
           AS n_repeated,
       coalesce(n, 0) AS n_shared
FROM current LEFT JOIN (SELECT msg_key, count(*) AS n FROM shared GROUP BY msg_key) USING (msg_key)
WHERE is_empty OR n_wrong_group + n_repeated + n_shared > 0
"""

RECORD_GROWTH_FORECAST = f"""{TOPIC_CTES}
SELECT msg_key AS group_id, count(*) AS n_points, arg_max(bytes, seq) AS current_bytes,
       if(min(bytes) = max(bytes), 0, regr_slope(bytes, days)) AS bytes_per_day,
       greatest(regr_intercept(bytes, days) + regr_slope(bytes, days) * 30, 0) AS forecast_bytes
FROM (
    SELECT *, strlen(msg_key || msg_value) AS bytes,
           (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY msg_key))) / 86400e6 AS days
    FROM (SELECT * FROM rosters
          QUALIFY count_if(msg_value IS NULL) OVER (PARTITION BY msg_key ORDER BY seq DESC) = 0))
GROUP BY msg_key HAVING min(days) <= -1
"""

UPDATE_AMPLIFICATION = f"""{REPLAY_CTES}
SELECT group_id, n_lists, coalesce(mapped, 0) AS n_mapping, coalesce(joined, 0) AS n_joined,
       coalesce(published, 0) AS n_published, coalesce(published, 0) / n_lists AS amplification
FROM (SELECT msg_key AS group_id, count(*) AS n_lists FROM lists GROUP BY msg_key)
LEFT JOIN (
    SELECT parent AS group_id, count(*) AS mapped, count(u.msg_value) AS joined
    FROM mapping_changes m ASOF LEFT JOIN users u ON m.child_key = u.msg_key AND m.seq >= u.seq
    GROUP BY parent) USING (group_id)
LEFT JOIN (SELECT group_id, count(*) AS published FROM touches GROUP BY group_id) USING (group_id)
"""

COMMIT_INTERVAL_SAVINGS = " UNION ALL ".join(f"""
SELECT source_table, {seconds}::DOUBLE AS interval_seconds, count(*) AS n_records,
       count(*) FILTER (is_kept) AS n_kept, sum(bytes)::BIGINT AS log_bytes,
       (sum(bytes) FILTER (is_kept))::BIGINT AS kept_bytes
FROM (
    SELECT *, strlen(concat(msg_key, msg_value)) AS bytes, seq = max(seq) OVER w AS is_kept
    FROM ({ALL_RECORDS}) WHERE msg_key IS NOT NULL
    WINDOW w AS (PARTITION BY source_table, msg_key, {floor_timestamp("ts", seconds)}))
GROUP BY source_table
""" for seconds in (1, 30, 3600))
