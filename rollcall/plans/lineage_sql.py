"""DuckDB SQL equivalents of the jobs in :mod:`rollcall.plans.lineage`."""

from rollcall.plans.common_sql import BROKER_CTES

_LINEAGE_CTES = f"""{BROKER_CTES},
nodes AS (
    SELECT *, row_number() OVER (ORDER BY topic, partition_no, log_offset) AS id FROM records),
linked AS (
    SELECT n.*, p.id AS parent, epoch_us(n.appended_at) - epoch_us(p.appended_at) AS delay
    FROM nodes n LEFT JOIN nodes p ON p.topic = n.origin_topic
     AND p.partition_no = n.origin_partition AND p.log_offset = n.origin_offset),
ancestry AS (
    SELECT id, id AS ancestor, 0 AS depth, [id] AS seen FROM linked
    UNION ALL
    SELECT a.id, parent, depth + 1, list_append(seen, parent)
    FROM ancestry a JOIN linked ON linked.id = a.ancestor
    WHERE NOT list_contains(seen, parent))
"""

STAGE_FANOUT = f"""{_LINEAGE_CTES}
SELECT origin_topic, topic, count(*) AS n_records,
       count(DISTINCT (origin_partition, origin_offset)) AS n_origins, max(fanout) AS max_fanout,
       count(*) - count(delay) AS n_orphans,
       list_sort(list(delay), 'ASC', 'NULLS LAST')[(count(delay) + 1) // 2] AS median_delay_us,
       max(delay) AS max_delay_us
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, origin_topic, origin_partition, origin_offset)
                  AS fanout
    FROM linked
    WHERE origin_topic IS NOT NULL AND origin_partition IS NOT NULL AND origin_offset IS NOT NULL)
GROUP BY origin_topic, topic
"""

RECORD_LINEAGE = f"""{_LINEAGE_CTES},
roots AS (
    SELECT ancestry.id AS descendant, depth, linked.*
    FROM ancestry JOIN linked ON linked.id = ancestor WHERE parent IS NULL)
SELECT n.topic, n.partition_no, n.log_offset, r.topic AS root_topic,
       r.partition_no AS root_partition, r.log_offset AS root_offset, depth,
       CASE WHEN r.id IS NULL THEN 'loop'
            WHEN r.origin_topic IS NULL AND r.origin_partition IS NULL AND r.origin_offset IS NULL
            THEN 'complete' ELSE 'broken' END AS status
FROM nodes n LEFT JOIN roots r ON r.descendant = n.id
"""

TRACE_INPUT_RECORDS = f"""{_LINEAGE_CTES},
kinds AS (SELECT * FROM nodes LEFT JOIN topic_configs USING (topic))
SELECT i.topic, i.partition_no, i.log_offset, count(*) - 1 AS n_descendants,
       count(*) FILTER (d.topic_kind = 'output') AS n_outputs, max(depth) AS max_depth,
       first(d.topic ORDER BY depth DESC, d.topic) AS last_topic
FROM ancestry a JOIN kinds i ON i.id = a.ancestor JOIN kinds d ON d.id = a.id
WHERE i.topic_kind = 'input'
GROUP BY i.topic, i.partition_no, i.log_offset
"""
