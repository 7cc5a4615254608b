"""DuckDB SQL equivalents of the jobs in :mod:`rollcall.plans.changelogs`."""

from rollcall.plans.common_sql import TOPIC_CTES, floor_timestamp, latest_live
from rollcall.plans.payloads_sql import ENCODE_VALUES

SPLIT_TOMBSTONES = """
SELECT seq, ts, msg_key, msg_value, if(msg_value IS NULL, 'delete', 'upsert') AS op
FROM user_records
"""

TO_TABLE = f"""
SELECT msg_key, seq, ts, msg_value FROM {latest_live("user_records")} WHERE msg_key IS NOT NULL
"""


def conflated(table: str) -> str:
    return f"""
SELECT msg_key, window_start, seq, msg_value, count(*) OVER w AS n_merged
FROM (SELECT *, {floor_timestamp("ts", 1)} AS window_start FROM {table} WHERE msg_key IS NOT NULL)
WINDOW w AS (PARTITION BY msg_key, window_start)
QUALIFY seq = max(seq) OVER w
"""


CONFLATE_CHANGES = conflated("user_records")

DROP_UNCHANGED = f"""{TOPIC_CTES}
SELECT seq, ts, msg_key, msg_value FROM users
QUALIFY val IS DISTINCT FROM lag(val) OVER (PARTITION BY msg_key ORDER BY seq)
"""

TO_CHANGELOG = f"""
WITH exports AS ({ENCODE_VALUES})
SELECT user_id,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete'
            ELSE 'update' END AS op,
       old_value, new_value
FROM (SELECT user_id, msg_value AS old_value FROM exports
      WHERE taken_on = (SELECT min(taken_on) FROM exports))
FULL JOIN (SELECT user_id, msg_value AS new_value FROM exports
           WHERE taken_on = (SELECT max(taken_on) FROM exports)) USING (user_id)
WHERE old_value IS DISTINCT FROM new_value
"""

WRITE_TABLE = f"""
WITH exports AS ({ENCODE_VALUES}),
versions AS (
    SELECT taken_on, lead(taken_on) OVER (ORDER BY taken_on) AS next_on
    FROM (SELECT DISTINCT taken_on FROM exports)),
earlier AS (
    SELECT next_on AS taken_on, user_id, msg_value AS old_value
    FROM exports JOIN versions USING (taken_on) WHERE next_on IS NOT NULL)
SELECT taken_on, user_id AS msg_key, msg_value
FROM exports FULL JOIN earlier USING (taken_on, user_id)
WHERE msg_value IS DISTINCT FROM old_value
"""
