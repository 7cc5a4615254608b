"""DuckDB reference queries for :mod:`rollcall.plans.bulk_load`."""

from rollcall.plans.common_sql import latest_live, topics

IMPORT_KEYED_TEXT = """
SELECT file_name, line_no, topic, pipe > 0 AS accepted,
       if(pipe > 0, substr(line_text, 1, pipe - 1), NULL) AS msg_key,
       if(pipe > 0, substr(line_text, pipe + 1), NULL) AS msg_value,
       if(pipe > 0, row_number() OVER w - 1, NULL) AS load_position
FROM (SELECT *, strpos(line_text, '|') AS pipe FROM import_lines)
WINDOW w AS (PARTITION BY topic, pipe > 0 ORDER BY file_name, line_no)
"""


def _loaded_records(topic: str) -> str:
    return f"""(
        SELECT load_position AS seq, 0 AS partition_no, NULL AS ts, msg_key, msg_value
        FROM ({IMPORT_KEYED_TEXT}) WHERE accepted AND topic = '{topic}')"""


USER_GROUPS_FROM_IMPORT = f"""{topics(_loaded_records("users"), _loaded_records("user-lists"))}
SELECT user_id, group_id, val.name AS name
FROM last_mentions JOIN {latest_live("users")} ON msg_key = user_id WHERE op <> 'remove'
"""
