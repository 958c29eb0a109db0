"""DuckDB reference SQL for this package's queries. Tests compare each query against the constant of the same name.

Incremental jobs are expressed as the full rebuild whose result they must match.
"""

from logstrata.functions.sql import DAY_HOUR, FIELDS, TIME
from logstrata.operators.sql import (
    METHOD_COUNTS,
    PARSE_ACCESS_LOG,
    CLEANSED_FIELDS,
    cleansed,
    deduplicated,
    per_host,
    totals,
    nullify_empty_fields,
)

_CLEANSED_LOG = cleansed(f"({PARSE_ACCESS_LOG})")

_ALL_LOADS = nullify_empty_fields(
    """(
    SELECT *, true AS stored FROM raw_requests
    UNION ALL SELECT * EXCLUDE (batch_no), false FROM raw_arrivals WHERE id NOT IN (SELECT id FROM raw_requests))"""
)

# Deduplicate by request key, keeping the lowest id. Flags show whether that row was already stored (stored),
# whether any row with its key was (known), and whether any came from an incremental batch (touched).
_MERGED = f"""(
    SELECT id AS row_id, {CLEANSED_FIELDS}, stored, known, touched
    FROM (
        SELECT *, bool_or(stored) OVER same AS known, bool_or(NOT stored) OVER same AS touched
        FROM {_ALL_LOADS}
        WINDOW same AS (PARTITION BY host, timestamp, method)
        QUALIFY id = min(id) OVER same))"""

RAW_LAYER = PARSE_ACCESS_LOG
CLEANSED_LAYER = f"SELECT * FROM {cleansed('raw_requests')}"
CURATED_LAYER = "SELECT * EXCLUDE (referer) FROM cleansed_requests"
HOURLY_PER_HOST = f"SELECT * FROM {per_host('cleansed_requests')}"
HOURLY_TOTALS = f"SELECT * FROM {totals('cleansed_requests')}"
ALL_LAYERS_RUN = f"SELECT * FROM {totals(_CLEANSED_LOG)}"

RESUME_LAYERS = f"""
WITH requests AS {_CLEANSED_LOG}
SELECT 'rawtable' AS table_name, count(*) AS row_count FROM access_log
UNION ALL SELECT 'cleansedtable', count(*) FROM requests
UNION ALL SELECT 'curatedtable', count(*) FROM requests
UNION ALL SELECT 'perdevicetable', count(*) FROM {per_host("requests")}
UNION ALL SELECT 'acrossdevicetable', count(*) FROM {totals("requests")}"""

QUARANTINE_LOG_LINES = f"""
SELECT line_id, source_file, value,
       CASE WHEN regexp_full_match(value, ' *') THEN 'blank'
            WHEN host IS NULL THEN 'no_host'
            WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN {TIME} IS NULL THEN 'bad_timestamp'
            WHEN request IS NULL THEN 'no_request'
            WHEN status_code IS NULL OR status_code::INT NOT BETWEEN 100 AND 599 THEN 'bad_status' END AS reason
FROM (SELECT *, {FIELDS} FROM access_log)
WHERE reason IS NOT NULL"""

REPLICATE_ROWS = """
SELECT unnest(range(1, 1001)) AS copy_no, line_no, value
FROM (SELECT row_number() OVER (ORDER BY line_id) AS line_no, value FROM base_log)"""

MERGE_CLEANSED_ARRIVALS = f"""
SELECT * EXCLUDE (stored, known, touched),
       CASE WHEN stored THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS outcome
FROM {_MERGED}"""

UPSERT_HOURLY_PER_HOST = f"""
SELECT {DAY_HOUR} AS day_hour, host, count(*) AS count_of_records, {METHOD_COUNTS},
       count(*) FILTER (NOT known) AS added
FROM {_MERGED} GROUP BY 1, 2"""

BACKFILL_TOUCHED_DAYS = f"""
SELECT timestamp::DATE AS day, count(*) FILTER (known) AS rows_before, count(*) AS rows_after,
       bool_or(touched) AS rewritten
FROM {_MERGED} GROUP BY 1"""

RECONCILE_LAYERS = f"""
WITH raw AS (SELECT ({TIME})::DATE AS day, count(*) AS n FROM raw_requests GROUP BY 1),
kept AS (
    SELECT ({TIME})::DATE AS day, count(*) AS n,
           count(*) FILTER (coalesce(method, '') NOT IN ('GET', 'POST', 'HEAD')) AS other_methods
    FROM {deduplicated("raw_requests")} GROUP BY 1)
SELECT raw.day, raw.n AS raw_rows, kept.n AS cleansed_rows, raw.n - kept.n AS dropped_rows,
       kept.n AS per_host_total, kept.n AS hourly_total, other_methods
FROM raw JOIN kept ON raw.day IS NOT DISTINCT FROM kept.day"""

COMPACT_RAW_LAYER = "SELECT * FROM raw_requests"

EXPIRE_OLD_DAYS = """
SELECT timestamp::DATE AS day, count(*) FILTER (NOT expired) AS detail_rows,
       count(DISTINCT hour(timestamp)) FILTER (expired) AS archived_hours,
       count(*) FILTER (expired) AS archived_requests
FROM (
    SELECT timestamp, coalesce(timestamp::DATE < max(timestamp::DATE) OVER () - 13, false) AS expired
    FROM cleansed_requests)
GROUP BY 1"""

VERIFY_COPIES = f"""
SELECT table_name, unnest(['parquet', 'csv', 'warehouse']) AS copy, row_count, true AS matches
FROM (
    SELECT 'curatedtable' AS table_name, count(*) AS row_count FROM cleansed_requests
    UNION ALL SELECT 'perdevicetable', count(*) FROM ({HOURLY_PER_HOST})
    UNION ALL SELECT 'acrossdevicetable', count(*) FROM ({HOURLY_TOTALS}))"""

PURGE_LABELLED_BOTS = """
SELECT timestamp::DATE AS day, count(*) AS rows_before, count(*) FILTER (is_bot IS NOT true) AS rows_after,
       rows_after < rows_before AS rewritten
FROM cleansed_requests LEFT JOIN host_labels USING (host) GROUP BY 1"""

ATTACH_PUBLISHED_TABLES = f"""
WITH requests AS {_CLEANSED_LOG}
SELECT 'rawtable' AS table_name, count(*) AS row_count, count(DISTINCT host) AS hosts,
       count(*) FILTER (method = 'GET') AS no_get
FROM ({PARSE_ACCESS_LOG})
UNION ALL SELECT unnest(['cleansedtable', 'curatedtable']), count(*), count(DISTINCT host),
                 count(*) FILTER (method = 'GET')
FROM requests
UNION ALL SELECT 'perdevicetable', count(*), count(DISTINCT host), coalesce(sum(no_get), 0)::BIGINT
FROM {per_host("requests")}
UNION ALL SELECT 'acrossdevicetable', count(*), NULL, coalesce(sum(no_get), 0)::BIGINT FROM {totals("requests")}"""

MAINTAIN_PUBLISHED_LAYERS = f"""
WITH lines AS (
    SELECT {TIME}::DATE AS day, (host, timestamp, method) AS request,
           host IS NULL OR host NOT IN (SELECT host FROM erasure_requests WHERE host != 'N/A') AS stays,
           day IS NULL OR day > max(day) OVER () - 14 AS recent
    FROM ({PARSE_ACCESS_LOG})
)
SELECT day, count(*) FILTER (stays AND recent) AS raw_rows,
       count(DISTINCT request) FILTER (stays AND recent) AS cleansed_rows, cleansed_rows AS curated_rows,
       count(DISTINCT request) FILTER (stays) AS per_host_total, per_host_total AS hourly_total
FROM lines GROUP BY day"""

LOAD_NEW_LOG_FILES = f"""
WITH lines AS (
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS line_no,
           (dense_rank() OVER (ORDER BY split_part(source_file, '/', -1), source_file) << 36) + line_no AS id, {FIELDS}
    FROM access_log
)
SELECT source_file, line_no, row_id, requests.host, requests.timestamp, requests.method
FROM {cleansed("lines")} requests JOIN lines ON row_id = id"""
