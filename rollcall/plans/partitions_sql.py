"""DuckDB SQL equivalents of the plans in :mod:`rollcall.plans.partitions`."""

from rollcall.plans.common_sql import BROKER_CTES

PARTITION_DRIFT = f"""{BROKER_CTES}
SELECT topic, msg_key, count(*) AS n_records, count(DISTINCT partition_no) AS n_partitions,
       array_to_string(list_sort(list(DISTINCT partition_no)), ',') AS partition_list,
       count(DISTINCT key_bytes) AS n_encodings
FROM records WHERE msg_key IS NOT NULL GROUP BY topic, msg_key HAVING n_partitions > 1
"""

STALE_PARTITION_COPIES = f"""{BROKER_CTES}
SELECT topic, msg_key, partition_no, log_offset, current_partition,
       CASE WHEN current_value IS NULL THEN 'deleted' WHEN current_value = msg_value THEN 'same'
            ELSE 'outdated' END AS verdict
FROM candidates WHERE place > 1 AND msg_value IS NOT NULL
"""

COPARTITION_CHECK = f"""{BROKER_CTES},
placements AS (
    SELECT topic, msg_key, list_sort(list(DISTINCT partition_no)) AS parts
    FROM records GROUP BY topic, msg_key)
SELECT c.topic, c.joins_with, c.partition_count = o.partition_count AS same_partition_count,
       count(b.msg_key) AS n_shared_keys, count(*) FILTER (a.parts <> b.parts) AS n_misplaced_keys
FROM topic_configs c
LEFT JOIN topic_configs o ON o.topic = c.joins_with
LEFT JOIN placements a ON a.topic = c.topic
LEFT JOIN placements b ON b.topic = c.joins_with AND b.msg_key = a.msg_key
WHERE c.joins_with IS NOT NULL GROUP BY ALL
"""

PARTITION_SKEW = f"""{BROKER_CTES}
SELECT topic, partition_no, sum(n)::BIGINT AS n_records,
       sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share, count(msg_key) AS n_keys,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
       max(if(msg_key IS NULL, 0, n)) AS top_key_records
FROM (SELECT topic, partition_no, msg_key, count(*) AS n FROM records GROUP BY ALL)
GROUP BY topic, partition_no
"""
