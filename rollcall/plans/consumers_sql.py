"""DuckDB SQL equivalents of the jobs in :mod:`rollcall.plans.consumers`."""

from rollcall.plans.common_sql import BROKER_CTES

_COMMIT_CTES = f"""{BROKER_CTES},
commits AS (
    SELECT consumer_group, topic, partition_no, committed_at, max(next_offset) AS next_offset
    FROM consumer_commits GROUP BY ALL)
"""

CONSUMER_LAG = f"""{_COMMIT_CTES}
SELECT consumer_group, c.topic, c.partition_no, next_offset, count(log_offset) AS lag_records,
       min(appended_at) AS oldest_unread_at
FROM (
    SELECT * FROM commits
    QUALIFY committed_at = max(committed_at) OVER (PARTITION BY consumer_group, topic, partition_no)
) c
LEFT JOIN records r ON r.topic = c.topic AND r.partition_no = c.partition_no
                   AND log_offset >= coalesce(next_offset, log_offset)
GROUP BY ALL
"""

CONSUMER_LAG_HISTORY = f"""{_COMMIT_CTES}
SELECT *, greatest(n_appended - n_read, 0) AS lag_records
FROM (
    SELECT consumer_group, topic, partition_no, committed_at,
           count(*) FILTER (appended_at <= committed_at) AS n_appended,
           count(*) FILTER (log_offset < next_offset) AS n_read
    FROM commits LEFT JOIN records USING (topic, partition_no) GROUP BY ALL)
"""
