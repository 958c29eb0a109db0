"""Reference DuckDB SQL for this package's queries. Tests compare each query with the constant of the same name.

Each statement is the batch equivalent that the streaming job's final table must match.
"""

from logstrata.functions.sql import DAY_HOUR, FIELDS, TIME
from logstrata.operators.sql import (
    CLEANSED_FIELDS,
    cleansed,
    deduplicated,
    per_host,
    totals,
)
from logstrata.reports.sql import HOST_SESSIONS, MESSAGES, TIMED_MESSAGES, TIMELINE

_RAW_FEED = (
    f"(SELECT feed_partition, feed_offset, broker_time, {FIELDS} FROM {MESSAGES})"
)
_CLEANSED_FEED = f"""(
    SELECT feed_partition, feed_offset, {CLEANSED_FIELDS}
    FROM {deduplicated(_RAW_FEED, "broker_time, feed_partition, feed_offset")})"""

STREAM_INGEST = f"SELECT * EXCLUDE (broker_time) FROM {_RAW_FEED}"
FEED_TO_WAREHOUSE = f"SELECT * EXCLUDE (referer) FROM {_CLEANSED_FEED}"
STREAM_LOG_FILES = f"SELECT source_file, {FIELDS} FROM access_log"
STREAM_CLEANSED_LAYER = f"SELECT * FROM {cleansed('raw_requests')}"
STREAM_HOURLY_TOTALS = f"SELECT * FROM {totals(_CLEANSED_FEED)}"
STREAM_HOURLY_PER_HOST = f"SELECT * FROM {per_host('cleansed_requests')}"

FEED_TO_ALL_TABLES = f"""
WITH messages AS (
    SELECT {DAY_HOUR} AS day_hour, count(*) AS raw_rows FROM (SELECT {TIME} AS timestamp FROM {_RAW_FEED}) GROUP BY 1
)
SELECT unnest(['csv', 'catalog', 'warehouse']) AS target, messages.day_hour, raw_rows,
       sum(count_of_records)::BIGINT AS cleansed_rows, cleansed_rows AS curated_rows, cleansed_rows AS no_of_clients,
       count(*) AS host_rows, sum(no_get)::BIGINT AS no_get, sum(no_post)::BIGINT AS no_post,
       sum(no_head)::BIGINT AS no_head
FROM messages JOIN {per_host(_CLEANSED_FEED)} hosts ON messages.day_hour IS NOT DISTINCT FROM hosts.day_hour
GROUP BY messages.day_hour, raw_rows"""

STREAM_FEED_THROUGHPUT = """
SELECT date_trunc('hour', broker_time) AS hour_start, server_name, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM log_feed) GROUP BY 1, 2"""

STREAM_LATE_MESSAGES = f"""
SELECT feed_partition, feed_offset, event_time,
       date_diff('second', event_time, max(event_time) OVER earlier) AS seconds_behind
FROM {TIMED_MESSAGES}
WINDOW earlier AS (PARTITION BY feed_partition ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 3600"""

STREAM_SESSIONS = f"SELECT host, session_start, session_end, requests, total_kb FROM ({HOST_SESSIONS})"

STREAM_ERROR_ALERTS = """
SELECT window_start, count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors,
       errors / requests AS error_rate
FROM (
    SELECT status_code, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM cleansed_requests WHERE timestamp IS NOT NULL)
GROUP BY 1 HAVING errors >= 3 AND 5 * errors >= requests"""

STREAM_HOST_STATE = f"""
SELECT host, count(*) OVER client AS requests, min(timestamp) OVER client AS first_seen, timestamp AS last_seen,
       request AS last_request, status_code AS last_status, is_bot
FROM {TIMELINE} LEFT JOIN host_labels USING (host)
WINDOW client AS (PARTITION BY host)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY timestamp DESC, row_id DESC) = 1"""

STREAM_RETRY_MATCHES = f"""
WITH calls AS (SELECT * FROM {TIMELINE} WHERE request <> 'N/A')
SELECT failure.row_id, failure.host, failure.timestamp, retry.row_id AS retry_row_id,
       date_diff('second', failure.timestamp, retry.timestamp) AS wait_seconds
FROM (SELECT * FROM calls WHERE status_code BETWEEN 500 AND 599) failure
LEFT JOIN (SELECT * FROM calls WHERE status_code BETWEEN 200 AND 399) retry
  ON retry.host = failure.host AND retry.method = failure.method AND retry.request = failure.request
 AND retry.timestamp > failure.timestamp AND retry.timestamp <= failure.timestamp + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY failure.row_id ORDER BY retry.timestamp, retry.row_id) = 1"""
