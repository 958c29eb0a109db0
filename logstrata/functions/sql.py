"""DuckDB reference SQL for this package's queries. Tests compare each query against the constant of the same name.

The statements share no code with the Spark expressions. The reference SQL of other packages also uses these helpers.
"""


def regexp_extract_sql(pattern: str, expr: str = "value") -> str:
    """Build SQL that extracts capture group 1 of the first match; null if there is none."""
    return f"nullif(regexp_extract({expr}, '{pattern}', 1), '')"


def parse_log_time_sql(expr: str) -> str:
    """Build SQL that parses a log timestamp string; null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d\d/[A-Za-z]{{3}}/\d{{4}}(:\d\d){{3}}') "
        f"THEN try_strptime({expr}, '%d/%b/%Y:%H:%M:%S') END"
    )


HOST = regexp_extract_sql(r"^(\S+) \S+ \S+ \[")
TIME_TEXT = regexp_extract_sql(r"\[(\d\d/[A-Za-z]{3}/\d{4}(?::\d\d){3})[ \]]")
METHOD = regexp_extract_sql(r'\] "([^ "]+)[ ]')
REQUEST = regexp_extract_sql(r'\] "[^ "]+ ([^ "]+)')
STATUS = regexp_extract_sql(r'" (\d{3})[ ]')
SIZE = regexp_extract_sql(r'" \d{3} (\d+)')
REFERER = regexp_extract_sql(r'" \d{3} \S+ ("https[^" ]+")')
USER_AGENT = regexp_extract_sql(r'" "(\w+/\d[^"]*\))')
FIELDS = f"""
{HOST} AS host, {TIME_TEXT} AS timestamp, {METHOD} AS method, {REQUEST} AS request,
{STATUS} AS status_code, {SIZE} AS size, {REFERER} AS referer, {USER_AGENT} AS user_agent"""

_TIME_WITH_OFFSET = regexp_extract_sql(
    r"\[(\d\d/[A-Za-z]{3}/\d{4}(?::\d\d){3} [+-](?:0\d|1[0-4])[0-5]\d)\]"
)
UTC_TIME = f"""({parse_log_time_sql(f"{_TIME_WITH_OFFSET}[1:20]")} - to_minutes(
    CASE {_TIME_WITH_OFFSET}[22] WHEN '-' THEN -1 ELSE 1 END * ({_TIME_WITH_OFFSET}[23:24]::INT * 60 + {_TIME_WITH_OFFSET}[25:26]::INT)))"""

TIME = parse_log_time_sql('"timestamp"')
CLEANED_REQUEST = "regexp_replace(request, '%|-|[?]=', '', 'g')"
KB = (
    "CASE WHEN regexp_full_match(size, '[0-9]+') THEN round(size::DOUBLE / 1024, 2) END"
)
DAY_HOUR = "strftime(timestamp, '%Y-%m-%d %-H')"

EXTRACT_HOST = f"SELECT line_id, {HOST} AS host FROM access_log"
EXTRACT_TIMESTAMP = f"SELECT line_id, {TIME_TEXT} AS timestamp FROM access_log"
EXTRACT_METHOD = f"SELECT line_id, {METHOD} AS method FROM access_log"
EXTRACT_REQUEST = f"SELECT line_id, {REQUEST} AS request FROM access_log"
EXTRACT_STATUS = f"SELECT line_id, {STATUS} AS status_code FROM access_log"
EXTRACT_SIZE = f"SELECT line_id, {SIZE} AS size FROM access_log"
EXTRACT_REFERER = f"SELECT line_id, {REFERER} AS referer FROM access_log"
EXTRACT_USER_AGENT = f"SELECT line_id, {USER_AGENT} AS user_agent FROM access_log"
STRIP_REQUEST_CHARS = f"SELECT id, {CLEANED_REQUEST} AS request FROM raw_requests"
BYTES_TO_KB = f"SELECT id, {KB} AS size FROM raw_requests"
PARSE_TIMESTAMP = f"SELECT id, {TIME} AS timestamp FROM raw_requests"
DATE_PARTS = "SELECT row_id, timestamp::DATE AS day, hour(timestamp)::INT AS hour FROM cleansed_requests"
DAY_HOUR_LABEL = f"SELECT row_id, {DAY_HOUR} AS day_hour FROM cleansed_requests"
