"""DuckDB reference SQL for this package's queries. Tests compare each query against the constant of the same name."""

from logstrata.operators.sql import per_host, totals

_CLEANSED_COLUMN_TYPES = {
    "row_id": "integer",
    "host": "string",
    "timestamp": "timestamp",
    "method": "string",
    "request": "string",
    "status_code": "integer",
    "size": "number",
    "referer": "string",
    "user_agent": "string",
    "referer_present_y_n": "string",
}

SCAN_CSV_INFER = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal,
           CASE WHEN count(*) = 0 THEN 'string' ELSE '{column_type}' END AS kind, count(*) AS filled_rows
    FROM cleansed_requests WHERE "{name}"::VARCHAR <> ''"""
    for ordinal, (name, column_type) in enumerate(_CLEANSED_COLUMN_TYPES.items(), 1)
)

SCAN_TEXT_LOG = "SELECT source_file, value FROM access_log"
SCAN_TABLE_SQL = "SELECT * FROM cleansed_requests"
PREVIEW_LIMIT = "SELECT * FROM raw_requests ORDER BY id LIMIT 10"

TABLE_ROW_COUNT = f"""
SELECT 'perdevicetable' AS table_name, count(*) AS row_count FROM {per_host("cleansed_requests")}
UNION ALL SELECT 'acrossdevicetable', count(*) FROM {totals("cleansed_requests")}"""

SINK_CSV = "SELECT * FROM raw_requests"
SINK_TABLE = "SELECT * EXCLUDE (referer) FROM cleansed_requests"
SINK_SINGLE_FILE = f"SELECT * FROM {totals('cleansed_requests')}"
SINK_WAREHOUSE = "SELECT * FROM cleansed_requests"
