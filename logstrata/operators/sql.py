"""DuckDB reference SQL for this package's queries. Tests compare each query against the constant of the same name."""

from logstrata.functions.sql import DAY_HOUR, FIELDS, KB, CLEANED_REQUEST, TIME

_TEXT_FIELDS = (
    "host",
    "timestamp",
    "method",
    "request",
    "status_code",
    "size",
    "referer",
    "user_agent",
)

METHOD_COUNTS = """
count(*) FILTER (method = 'GET') AS no_get,
count(*) FILTER (method = 'POST') AS no_post,
count(*) FILTER (method = 'HEAD') AS no_head"""

CLEANSED_FIELDS = f"""
coalesce(host, 'N/A') AS host, {TIME} AS timestamp, coalesce(method, 'N/A') AS method,
coalesce({CLEANED_REQUEST}, 'N/A') AS request,
CASE WHEN regexp_full_match(status_code, '[0-9]{{3}}') THEN status_code::INT END AS status_code, {KB} AS size,
coalesce(referer, 'N/A') AS referer, coalesce(user_agent, 'N/A') AS user_agent,
CASE WHEN referer IS NULL THEN 'N' ELSE 'Y' END AS referer_present_y_n"""


def nullify_empty_fields(raw_table: str) -> str:
    """Build a subquery that replaces empty strings in a raw table with null."""
    fields = ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_FIELDS)
    return f"(SELECT * REPLACE ({fields}) FROM {raw_table})"


def deduplicated(raw_table: str, order_by: str = "id") -> str:
    """Build a subquery that deduplicates a raw table, keeping the first row per host, timestamp and method."""
    is_first_row = f"row_number() OVER (PARTITION BY host, timestamp, method ORDER BY {order_by}) = 1"
    return f"(SELECT * FROM {nullify_empty_fields(raw_table)} QUALIFY {is_first_row})"


def cleansed(raw_table: str) -> str:
    """Build a subquery that derives the cleansed layer from a raw table."""
    return f"(SELECT id AS row_id, {CLEANSED_FIELDS} FROM {deduplicated(raw_table)})"


def per_host(cleansed_table: str) -> str:
    """Build a subquery that counts requests per hour and host in a cleansed table."""
    counts = f"count(*) AS count_of_records, {METHOD_COUNTS}"
    return f"(SELECT {DAY_HOUR} AS day_hour, host, {counts} FROM {cleansed_table} GROUP BY 1, 2)"


def totals(cleansed_table: str) -> str:
    """Build a subquery that counts requests per hour in a cleansed table."""
    return f"(SELECT {DAY_HOUR} AS day_hour, count(*) AS no_of_clients, {METHOD_COUNTS} FROM {cleansed_table} GROUP BY 1)"


PARSE_ACCESS_LOG = f"SELECT line_id AS id, {FIELDS} FROM access_log"

ASSIGN_LINE_ID = """
SELECT line_id, source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS line_no,
       row_number() OVER (ORDER BY source_file, line_id) AS id
FROM access_log"""

DEDUP_REQUESTS = f"SELECT * FROM {deduplicated('raw_requests')}"
ASSIGN_ROW_ID = (
    f"SELECT id AS row_id, * EXCLUDE (id) FROM {deduplicated('raw_requests')}"
)
SELECT_COLUMNS = "SELECT row_id, host, timestamp, method FROM cleansed_requests"
DROP_COLUMNS = "SELECT * EXCLUDE (referer) FROM cleansed_requests"

FILL_MISSING = "SELECT id, {} FROM raw_requests".format(
    ", ".join(f"coalesce(nullif({name}, ''), 'N/A') AS {name}" for name in _TEXT_FIELDS)
)

FLAG_REFERER = f"""
SELECT id, referer, CASE WHEN referer IS NULL THEN 'N' ELSE 'Y' END AS referer_present_y_n
FROM {nullify_empty_fields("raw_requests")}"""

METHOD_INDICATORS = """
SELECT row_id, method, CASE method WHEN 'GET' THEN method END AS no_get,
       CASE method WHEN 'POST' THEN method END AS no_post, CASE method WHEN 'HEAD' THEN method END AS no_head
FROM cleansed_requests"""

NULL_PROFILE = "SELECT {} FROM {}".format(
    ", ".join(f"count(*) - count({name}) AS {name}" for name in ("id", *_TEXT_FIELDS)),
    nullify_empty_fields("raw_requests"),
)

DISTINCT_HOSTS = "SELECT count(DISTINCT host) AS distinct_hosts FROM cleansed_requests"

BUSIEST_HOST_HOURS = f"""
SELECT *, row_number() OVER (ORDER BY count_of_records DESC, day_hour NULLS LAST, host) AS place
FROM {per_host("cleansed_requests")}"""

MASK_CLIENTS = r"""
WITH spelled AS (
    SELECT DISTINCT host, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           try_cast(split(host, '.') AS INT[]) AS v4, split(name, ':') AS v6,
           nullif(regexp_extract(name, '\.[a-z0-9-]+\.[a-z]+$'), '') AS domain
    FROM cleansed_requests),
placed AS (
    SELECT host, CASE
        WHEN regexp_full_match(host, '\d{1,3}(\.\d{1,3}){3}') AND list_max(v4) <= 255
        THEN [format('{}.{}.{}.0/24', v4[1], v4[2], v4[3]), format('{}.{}.0.0/16', v4[1], v4[2])]
        WHEN regexp_matches(name, '^([0-9a-f]{1,4}:){3}')
        THEN [format('{}:{}:{}::/48', v6[1], v6[2], v6[3]), format('{}:{}::/32', v6[1], v6[2])]
        ELSE ['*' || domain, '*' || domain] END AS networks
    FROM spelled),
narrowed AS (SELECT *, count(*) OVER (PARTITION BY networks[1]) >= 10 AS crowded FROM placed),
masks AS (
    SELECT host, CASE WHEN crowded THEN networks[1]
                      WHEN count(*) OVER (PARTITION BY networks[2], crowded) >= 10 THEN networks[2] END AS mask
    FROM narrowed)
SELECT row_id, coalesce(mask, 'other') AS network, date_trunc('minute', timestamp) AS minute, method,
       split_part(request, '?', 1) AS path, status_code, size,
       CASE WHEN user_agent = 'N/A' THEN 'unknown'
            WHEN regexp_matches(user_agent, '(?i)bot|crawl|spider') THEN 'crawler'
            WHEN user_agent ILIKE '%mobile%' THEN 'mobile' ELSE 'other' END AS agent_kind
FROM cleansed_requests JOIN masks USING (host)"""
