"""DuckDB SQL equivalents of the plans in :mod:`rollcall.plans.payloads`."""

from rollcall.plans.common_sql import (
    JSON_WHITESPACE,
    JSON_STRING,
    decode_lists,
    decode_rosters,
    decode_users,
    user_json,
)

DECODE_RECORDS = f"""
SELECT seq, msg_key, status, val.id AS payload_id, val.name AS name, val."group" AS group_id
FROM {decode_users("user_records")}
"""

DECODE_ID_LISTS = (
    f"SELECT seq, msg_key, status, val AS ids FROM {decode_lists('user_lists')}"
)

DECODE_RECORD_LISTS = f"""
SELECT seq, msg_key, status,
       [{{'id': u.id, 'name': u.name, 'group_id': u."group"}} FOR u IN val] AS members
FROM {decode_rosters("group_rosters")}
"""

ENCODE_VALUES = f"""
SELECT DISTINCT user_id, taken_on, {user_json("user_data", "user_data.group_id")} AS msg_value
FROM user_snapshots
"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them explicitly
# outside string literals.
VALIDATE_PAYLOADS = rf"""
WITH rejected AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND NOT regexp_matches(
                   regexp_replace(msg_value, '{JSON_STRING}', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
              THEN msg_value END AS document
    FROM (
        SELECT 'user_records' AS source_table, * EXCLUDE val FROM {decode_users("user_records")}
        UNION ALL SELECT 'member_records', * EXCLUDE val FROM {decode_users("member_records")}
        UNION ALL SELECT 'user_lists', * EXCLUDE val FROM {decode_lists("user_lists")}
        UNION ALL SELECT 'group_rosters', * EXCLUDE val FROM {decode_rosters("group_rosters")})
    WHERE msg_key IS NULL OR status = 'malformed'),
repeated_fields AS (
    SELECT DISTINCT source_table, seq, true AS repeats_a_field
    FROM rejected, json_tree(document) node
    WHERE node.type = 'OBJECT' AND len(json_keys(node.value)) > list_unique(json_keys(node.value))),
candidates AS (
    SELECT *, CASE WHEN source_table LIKE '%_records' THEN [document::JSON]
                   WHEN source_table = 'group_rosters' AND json_type(document) = 'ARRAY'
                   THEN json_extract(document, '$[*]') END AS entries
    FROM rejected LEFT JOIN repeated_fields USING (source_table, seq))
SELECT source_table, seq, msg_key,
       CASE WHEN msg_key IS NULL THEN 'null_key'
            WHEN document IS NULL OR repeats_a_field THEN 'not_json'
            WHEN len([e FOR e IN entries IF json_type(e) <> 'OBJECT'
                      OR json_type(e, '$.id') NOT IN ('VARCHAR', 'NULL')
                      OR json_type(e, '$.name') NOT IN ('VARCHAR', 'NULL')
                      OR json_type(e, '$.group') NOT IN ('VARCHAR', 'NULL')]) = 0
            THEN 'unknown_field' ELSE 'wrong_shape' END AS reason
FROM candidates
"""

_FIELD_K = rf'"(k|\\u006[bB])"{JSON_WHITESPACE}:{JSON_WHITESPACE}(null|-?(0|[1-9]\d*)){JSON_WHITESPACE}'
_PROPERTIES = rf"{JSON_WHITESPACE}\{{{JSON_WHITESPACE}({_FIELD_K})?\}}{JSON_WHITESPACE}"

# Amount formatting matches Spark's for values between 0.001 and ten million.
TYPED_PAYLOADS = f"""
SELECT event_id, status, CASE WHEN status = 'value' THEN to_json(fields)::VARCHAR END AS msg_value,
       fields.k, fields.amount, fields.is_error
FROM (
    SELECT event_id, regexp_extract(props, '{_PROPERTIES}', 3) AS number,
           CASE WHEN props IS NULL THEN 'tombstone'
                WHEN NOT regexp_full_match(props, '{_PROPERTIES}') THEN 'malformed'
                WHEN number IN ('', 'null') OR try_cast(number AS BIGINT) IS NOT NULL THEN 'value'
                ELSE 'malformed' END AS status,
           CASE WHEN status = 'value' THEN struct_pack(
               k := try_cast(number AS BIGINT), amount := CASE WHEN isfinite(value) THEN value END,
               is_error := event_type = 'error') END AS fields
    FROM events)
"""
