"""DuckDB reference queries for :mod:`rollcall.plans.archive`."""

from rollcall.plans.common_sql import BROKER_CTES

READ_CHANGELOG = f"""{BROKER_CTES}
SELECT topic, partition_no, log_offset, ts, key_schema_id, msg_key, msg_value,
       msg_value IS NULL AS is_tombstone
FROM records
"""

READ_TABLE = f"""{BROKER_CTES}
SELECT topic, msg_key, partition_no, log_offset, ts, msg_value
FROM candidates WHERE place = 1 AND msg_value IS NOT NULL
"""

EXPORT_TOPICS = rf"""{BROKER_CTES}
SELECT topic, partition_no, log_offset,
       (coalesce(msg_key, 'null') || chr(9) || coalesce(msg_value, 'null'))
           .replace(chr(10), '\n').replace(chr(13), '\r') AS line_text
FROM records
"""

COMPACT_TOPICS = f"""{BROKER_CTES}
SELECT topic, partition_no, log_offset, appended_at, msg_value
FROM records LEFT JOIN topic_configs USING (topic)
QUALIFY cleanup_policy IS DISTINCT FROM 'compact' OR (
    key_bytes IS NOT NULL
    AND log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, key_bytes)
    AND (msg_value IS NOT NULL OR epoch_us(max(appended_at) OVER ()) - epoch_us(appended_at)
                                  <= coalesce(delete_retention_ms, 86400000)::HUGEINT * 1000))
"""

DROP_REDELIVERED = f"""{BROKER_CTES}
SELECT topic, partition_no, log_offset, appended_at, msg_value,
       if(is_traced, count(*) OVER w, 1) AS n_copies
FROM (
    SELECT *, origin_topic IS NOT NULL AND origin_partition IS NOT NULL
              AND origin_offset IS NOT NULL AND origin_sub IS NOT NULL AS is_traced
    FROM records)
WINDOW w AS (PARTITION BY topic, origin_topic, origin_partition, origin_offset, origin_sub)
QUALIFY NOT is_traced OR row_number() OVER (w ORDER BY appended_at, partition_no, log_offset) = 1
"""

MERGE_PARTITION_ORDER = f"""{BROKER_CTES}
SELECT *, row_number() OVER (ORDER BY ordered_ts, topic, partition_no, log_offset) - 1 AS global_seq
FROM (
    SELECT topic, partition_no, log_offset,
           max(ts) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS ordered_ts
    FROM records)
"""


def _murmur_multiply(value: str) -> str:
    return f"(({value}) * {0x5BD1E995} % {2**32})"


def _xor_shift(value: str, shift: int) -> str:
    return f"xor({value}, {value} >> {shift})"


REPARTITION_TOPICS = f"""{BROKER_CTES},
worded AS (
    SELECT *, len(bytes) AS size,
           [('0x0' || array_to_string(list_reverse(bytes[n + 1 : n + 4]), ''))::BIGINT
            FOR n IN generate_series(0, size, 4)] AS words
    FROM (
        SELECT *,
               regexp_extract_all(CASE WHEN framed THEN digits[11:] ELSE digits END, '..') AS bytes
        FROM records)),
hashed AS (
    SELECT *, list_reduce(list_prepend(xor({0x9747B28C}, size), words[:-2]), lambda h, w:
                          xor({_murmur_multiply("h")}, {_murmur_multiply(_xor_shift(_murmur_multiply("w"), 24))})) AS body,
           CASE WHEN size % 4 = 0 THEN body ELSE {_murmur_multiply("xor(body, words[-1])")} END AS state,
           coalesce({_xor_shift(_murmur_multiply(_xor_shift("state", 13)), 15)} % {2**31} % 24,
                    (partition_no % 24 + 24) % 24)::INT AS new_partition
    FROM worded)
SELECT topic, partition_no, log_offset, ts, msg_key, msg_value, new_partition,
       row_number() OVER (PARTITION BY topic, new_partition
                          ORDER BY time, partition_no, log_offset) - 1 AS new_offset
FROM (
    SELECT *, max(appended_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS time
    FROM hashed)
"""
