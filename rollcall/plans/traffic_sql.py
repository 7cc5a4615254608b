"""DuckDB SQL equivalents of the non-approximate plans in :mod:`rollcall.plans.traffic`."""

from rollcall.plans.common_sql import BROKER_CTES, floor_timestamp

COUNT_RECORDS = f"""{BROKER_CTES}
SELECT topic, count(log_offset) AS n_records, count(log_offset) - count(msg_value) AS n_tombstones,
       count(log_offset) - count(key_bytes) AS n_keyless,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM records FULL JOIN topic_configs USING (topic) GROUP BY topic
"""

EXPLOSION_ALERTS = f"""{BROKER_CTES},
hours AS (
    SELECT app_name, {floor_timestamp("appended_at", 3600)} AS hour_start,
           count(*) FILTER (topic_kind = 'input') AS n_in,
           count(*) FILTER (topic_kind = 'output') AS n_out
    FROM records JOIN topic_configs USING (topic)
    WHERE app_name IS NOT NULL AND topic_kind IN ('input', 'output') GROUP BY ALL),
fitted AS (
    SELECT *, n_in * coalesce(sum(n_in * n_out) OVER w / nullif(sum(n_in * n_in) OVER w, 0), 0)
                  AS expected_out
    FROM hours WINDOW w AS (PARTITION BY app_name))
SELECT *, n_out - expected_out > greatest(
              0.5, 3 * sqrt(avg((n_out - expected_out) ** 2) OVER (PARTITION BY app_name)))
          AS is_alert
FROM fitted
"""
