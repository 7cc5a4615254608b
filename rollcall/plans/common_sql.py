"""Shared DuckDB SQL fragments.

``TOPIC_CTES`` starts a ``WITH`` clause defining the validated, decoded topics. ``BROKER_CTES``
starts one defining the deduplicated broker records. DuckDB evaluates only the CTEs a query uses.
"""

# JSON tokens (RFC 8259), as RE2 patterns.
JSON_WHITESPACE = r"[ \t\n\r]*"
_UNICODE_ESCAPE = r"(?i:[0-9a-cef][0-9a-f]{3}|d[0-7][0-9a-f]{2}|d[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2})"
JSON_STRING = rf'"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u{_UNICODE_ESCAPE})*"'

_USER_JSON_SCHEMA = """{"id": "VARCHAR", "name": "VARCHAR", "group": "VARCHAR"}"""


def _comma_separated(item: str) -> str:
    return f"{JSON_WHITESPACE}({item}{JSON_WHITESPACE}(,{JSON_WHITESPACE}{item}{JSON_WHITESPACE})*)?"


_STRING_OR_NULL = f"({JSON_STRING}|null)"
_FLAT_OBJECT = (
    r"\{"
    + _comma_separated(
        f"{JSON_STRING}{JSON_WHITESPACE}:{JSON_WHITESPACE}{_STRING_OR_NULL}"
    )
    + r"\}"
)


def _matches(json_expr: str, pattern: str) -> str:
    return (
        f"regexp_full_match({json_expr}, '{JSON_WHITESPACE}{pattern}{JSON_WHITESPACE}')"
    )


def _has_user_fields(json_expr: str) -> str:
    keys = f"json_keys({json_expr})"
    return f"len({keys}) = len(list_intersect({keys}, ['id', 'name', 'group']))"


def is_user(json_expr: str) -> str:
    return f"CASE WHEN {_matches(json_expr, _FLAT_OBJECT)} THEN {_has_user_fields(json_expr)} ELSE false END"


def is_id_list(json_expr: str) -> str:
    return _matches(json_expr, rf"\[{_comma_separated(_STRING_OR_NULL)}\]")


def is_roster(json_expr: str) -> str:
    is_array = _matches(json_expr, rf"\[{_comma_separated(_FLAT_OBJECT)}\]")
    invalid_elements = f"[e FOR e IN json_extract({json_expr}, '$[*]') IF NOT ({_has_user_fields('e')})]"
    return f"CASE WHEN {is_array} THEN len({invalid_elements}) = 0 ELSE false END"


def user_json(user: str, group: str | None = None) -> str:
    """Build SQL that serializes a user struct to canonical JSON, or NULL for a null struct.

    If given, ``group`` overrides the user's own group.
    """
    group = group or f'({user})."group"'
    fields = f"'id', ({user}).id, 'name', ({user}).name, 'group', {group}"
    return f"CASE WHEN {user} IS NOT NULL THEN json_object({fields})::VARCHAR END"


def members_json(member_json: str, order_by: str) -> str:
    """Build SQL that aggregates encoded members into a JSON array, or NULL if there are none."""
    return f"'[' || string_agg({member_json}, ',' ORDER BY {order_by}) || ']'"


def latest(records: str) -> str:
    return (
        f"(SELECT * FROM {records} "
        "QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) = 1)"
    )


def latest_live(records: str) -> str:
    return f"(SELECT * FROM {latest(records)} WHERE msg_value IS NOT NULL)"


def _decode_records(table: str, is_valid: str, json_schema: str) -> str:
    return f"""(
        SELECT *, from_json(CASE WHEN status = 'value' THEN msg_value END, '{json_schema}') AS val
        FROM (
            SELECT *, CASE WHEN msg_value IS NULL THEN 'tombstone'
                           WHEN {is_valid} THEN 'value' ELSE 'malformed' END AS status
            FROM {table}))"""


def decode_users(table: str) -> str:
    return _decode_records(table, is_user("msg_value"), _USER_JSON_SCHEMA)


def decode_lists(table: str) -> str:
    return _decode_records(table, is_id_list("msg_value"), '["VARCHAR"]')


def decode_rosters(table: str) -> str:
    return _decode_records(table, is_roster("msg_value"), f"[{_USER_JSON_SCHEMA}]")


def _filter_valid(decoded: str) -> str:
    return (
        f"SELECT * FROM {decoded} WHERE msg_key IS NOT NULL AND status <> 'malformed'"
    )


def child_changes(parent_table: str, children_expr: str, child_key_expr: str) -> str:
    """Build SQL for a flat-map that emits retractions for removed children.

    ``children_expr`` derives the children from a parent's ``val``, and ``child_key_expr`` derives
    the key of each child ``c``.
    """
    return f"""
        SELECT seq, (generate_subscripts(emitted, 1) - 1)::INT AS sub, ts, partition_no,
               msg_key AS parent, val IS NULL AS parent_deleted, unnest(emitted) AS child_key,
               unnest(children) AS child
        FROM (
            SELECT *, keys || CASE WHEN val IS NULL THEN earlier ELSE list_sort(list_distinct(
                       [k FOR k IN earlier IF NOT list_contains(keys, k)])) END AS emitted
            FROM (
                SELECT *, lag(keys, 1, []) OVER (PARTITION BY msg_key ORDER BY seq) AS earlier
                FROM (
                    SELECT *, [{child_key_expr} FOR c IN children] AS keys
                    FROM (SELECT *, coalesce({children_expr}, []) AS children FROM {parent_table}))))"""


def topics(users_table: str = "user_records", lists_table: str = "user_lists") -> str:
    return f"""
WITH users AS ({_filter_valid(decode_users(users_table))}),
lists AS ({_filter_valid(decode_lists(lists_table))}),
members AS ({_filter_valid(decode_users("member_records"))}),
rosters AS ({_filter_valid(decode_rosters("group_rosters"))}),
assignments AS (SELECT * FROM group_assignments WHERE msg_key IS NOT NULL),
list_versions AS (
    SELECT *, lag(seq) OVER w AS previous_seq, lead(seq) OVER w AS next_seq,
           row_number() OVER w AS version
    FROM lists WINDOW w AS (PARTITION BY msg_key ORDER BY seq)),
named AS (SELECT seq, next_seq, unnest(list_distinct(val)) AS user_id FROM list_versions),
mentions AS (
    SELECT msg_key AS group_id, user_id, seq, ts, partition_no, previous_seq, version, op
    FROM (
        SELECT seq, user_id,
               CASE WHEN count(*) = 2 THEN 'keep' ELSE any_value(op) END AS op
        FROM (SELECT seq, user_id, 'add' AS op FROM named
              UNION ALL SELECT next_seq, user_id, 'remove' FROM named)
        GROUP BY seq, user_id)
    JOIN list_versions USING (seq)),
last_mentions AS (
    SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
listed AS (
    SELECT msg_key AS group_id, unnest(list_distinct(val)) AS user_id FROM {latest_live("lists")}),
mapping_changes AS ({child_changes("lists", "[k FOR k IN val IF k IS NOT NULL]", "c")})
"""


TOPIC_CTES = topics()

ALL_RECORDS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, * FROM {table}"
    for table in (
        "user_records",
        "user_lists",
        "group_assignments",
        "member_records",
        "group_rosters",
    )
)

BROKER_CTES = """
WITH RECURSIVE records AS (
    SELECT *, try(decode(unhex(CASE WHEN framed THEN digits[11:] ELSE digits END))) AS msg_key,
           CASE WHEN framed THEN ('0x' || digits[3:10])::BIGINT END AS key_schema_id
    FROM (
        SELECT DISTINCT *, hex(key_bytes) AS digits,
               octet_length(key_bytes) >= 5 AND hex(key_bytes) LIKE '00%' AS framed
        FROM broker_log)),
candidates AS (
    SELECT *, row_number() OVER w AS place, first(partition_no) OVER w AS current_partition,
           first_value(msg_value) OVER w AS current_value
    FROM (
        SELECT * FROM records WHERE msg_key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY topic, msg_key, partition_no ORDER BY log_offset DESC) = 1)
    WINDOW w AS (PARTITION BY topic, msg_key ORDER BY appended_at DESC, partition_no DESC))
"""


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Build SQL that rounds a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = seconds * 1_000_000
    return f"({timestamp} - to_microseconds((epoch_us({timestamp}) % {micros} + {micros}) % {micros}))"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"
