"""DuckDB reference SQL for this package's queries. Tests compare each query against the constant of the same name.

The SQL favors clarity over scalability: its full-partition windows and self-joins are only suitable for small tables.
"""

from logstrata.functions.sql import (
    HOST,
    METHOD,
    TIME_TEXT,
    UTC_TIME,
    regexp_extract_sql,
)
from logstrata.operators.sql import METHOD_COUNTS, nullify_empty_fields

MESSAGES = "(SELECT DISTINCT * REPLACE (coalesce(try(decode(value)), '') AS value) FROM log_feed)"
TIMED_MESSAGES = (
    f"(SELECT *, {UTC_TIME} AS event_time FROM {MESSAGES} WHERE event_time IS NOT NULL)"
)

_SECTION = f"coalesce({regexp_extract_sql('^(/[^/?]*)', 'request')}, 'N/A')"
_DOMAIN = regexp_extract_sql('^"?https://([^/?#:"]+)', "referer")
_SOURCE = regexp_extract_sql(r'^"https://shop\.example\.com(/[^?#"]*)', "referer")

_REQUESTS = f"""(
    SELECT *, timestamp::DATE AS day, date_trunc('hour', timestamp) AS hour_start, epoch(timestamp)::BIGINT AS t,
           split_part(request, '?', 1) AS path, {_SECTION} AS section,
           translate({_DOMAIN}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS domain,
           translate({_SOURCE}, '%-', '') AS source,
           method = 'GET' AND status_code = 200 AND NOT contains(path, '.') AS is_view
    FROM cleansed_requests)"""
_TIMED = f"(SELECT * FROM {_REQUESTS} WHERE timestamp IS NOT NULL)"
TIMELINE = f"(SELECT * FROM {_TIMED} WHERE host <> 'N/A')"
_VIEWS = f"(SELECT * FROM {TIMELINE} WHERE is_view)"

_HOSTS = "count(DISTINCT nullif(host, 'N/A')) AS hosts"
_TOTAL_KB = "coalesce(sum(size), 0) AS total_kb"
_ERRORS = "count(*) FILTER (status_code BETWEEN 400 AND 599) AS errors"
_FIRST_LAST_SEEN = "min(timestamp) AS first_seen, max(timestamp) AS last_seen"
_HOST_WINDOW = "(PARTITION BY host ORDER BY t, row_id)"

_FILLED_HOURS = f"""(
    SELECT hour_start, count(row_id) AS requests
    FROM (SELECT day + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT day FROM {_TIMED}))
    LEFT JOIN {_TIMED} USING (hour_start) GROUP BY 1)"""


def _sessionize(relation: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (opens) OVER {_HOST_WINDOW} AS session_no
        FROM (SELECT *, coalesce(t - lag(t) OVER {_HOST_WINDOW} > 1800, true) AS opens FROM {relation}))"""


LOG_FILE_QUALITY = f"""
SELECT source_file, count(*) AS line_count, count(*) FILTER ({HOST} IS NULL) AS no_host,
       count(*) FILTER ({TIME_TEXT} IS NULL) AS no_timestamp, count(*) FILTER ({METHOD} IS NULL) AS no_method,
       count(*) FILTER (line_id <> first_line) AS repeated_lines,
       count(*) FILTER (source_file <> first_file) AS from_other_files,
       10 * from_other_files >= 9 * line_count AS reshipped
FROM (
    SELECT *, first(line_id) OVER copies AS first_line, first(source_file) OVER copies AS first_file
    FROM access_log WINDOW copies AS (PARTITION BY value ORDER BY line_id))
GROUP BY 1"""

FEED_OFFSET_AUDIT = """
SELECT feed_partition, sum(n)::BIGINT AS deliveries, count(*) AS messages, min(feed_offset) AS first_offset,
       max(feed_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap, count(*) FILTER (is_null) AS null_messages
FROM (
    SELECT feed_partition, feed_offset, count(*) AS n, bool_or(value IS NULL) AS is_null,
           coalesce(feed_offset - 1 - lag(feed_offset) OVER (PARTITION BY feed_partition ORDER BY feed_offset), 0)
               AS gap
    FROM log_feed GROUP BY 1, 2)
GROUP BY 1"""

FEED_DELIVERY_LAG = f"""
SELECT server_name, broker_time::DATE AS day, count(*) AS messages, min(late) AS min_lag, avg(late) AS mean_lag,
       max(late) AS max_lag, count(*) FILTER (late > 3600) AS over_one_hour
FROM (SELECT *, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS late FROM {TIMED_MESSAGES})
GROUP BY 1, 2"""

DEDUP_LOSS_REPORT = f"""
SELECT host, count(*) AS raw_rows, count(DISTINCT (timestamp, method)) AS kept_default,
       count(DISTINCT (timestamp, method, request)) AS kept_with_request,
       raw_rows - kept_with_request AS true_repeats, kept_with_request - kept_default AS merged_requests
FROM {nullify_empty_fields("raw_requests")} GROUP BY 1"""

UTC_HOURLY_TOTALS = f"""
SELECT date_trunc('hour', utc) AS hour_start, count(*) AS requests, {METHOD_COUNTS}
FROM (SELECT DISTINCT {HOST} AS host, {UTC_TIME} AS utc, {METHOD} AS method FROM access_log)
WHERE utc IS NOT NULL GROUP BY 1"""

HOURLY_DISTINCT_CLIENTS = f"""
SELECT hour_start, count(*) AS requests, {_HOSTS}, count(DISTINCT host) FILTER (method = 'GET') AS get_hosts,
       count(DISTINCT host) FILTER (method = 'POST') AS post_hosts,
       count(DISTINCT host) FILTER (method = 'HEAD') AS head_hosts, max(own) / count(*) AS top_host_share
FROM (SELECT *, count(*) OVER (PARTITION BY hour_start, host) AS own FROM {TIMELINE}) GROUP BY 1"""

HOURLY_SERIES_FILLED = f"""
SELECT *, sum(requests) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)::BIGINT AS last_24h,
       coalesce(sum(requests) OVER (
           ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING
       ), 0)::BIGINT AS week_before
FROM {_FILLED_HOURS}"""

TRAFFIC_ROLLUP = f"""
SELECT grain, period_start, count(*) AS requests, {METHOD_COUNTS}, {_HOSTS}, {_TOTAL_KB}
FROM (
    SELECT *, unnest(['hour', 'day', 'month', 'all']) AS grain,
           unnest([hour_start, day::TIMESTAMP, date_trunc('month', day)::TIMESTAMP, NULL]) AS period_start
    FROM {_TIMED})
GROUP BY 1, 2"""

HOURLY_STATUS_CLASSES = f"""
SELECT hour_start, method, count(*) AS requests,
       count(*) FILTER (status_code BETWEEN 200 AND 299) AS no_2xx,
       count(*) FILTER (status_code BETWEEN 300 AND 399) AS no_3xx,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS no_4xx,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS no_5xx,
       count(*) FILTER (coalesce(status_code, 0) NOT BETWEEN 200 AND 599) AS no_other, no_5xx / requests AS error_rate
FROM {_TIMED} GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT isodow(day)::INT AS weekday, hour(timestamp)::INT AS hour_of_day, count(*) AS requests,
       count(*) / max(dates) AS mean_requests, max(in_hour) AS peak_hour, max(in_minute) AS peak_minute,
       max(in_second) AS peak_second
FROM (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY isodow(day)) AS dates,
           count(*) OVER (PARTITION BY hour_start) AS in_hour,
           count(*) OVER (PARTITION BY date_trunc('minute', timestamp)) AS in_minute,
           count(*) OVER (PARTITION BY t) AS in_second
    FROM {_TIMED})
GROUP BY 1, 2"""

TRAFFIC_ANOMALIES = f"""
SELECT *, CASE WHEN requests - usual > 4 * spread THEN 'spike'
               WHEN usual - requests > 4 * spread THEN 'drop' ELSE 'normal' END AS verdict
FROM (
    SELECT *, median(abs(requests - usual)) OVER (PARTITION BY hour(hour_start)) AS spread
    FROM (SELECT *, median(requests) OVER (PARTITION BY hour(hour_start)) AS usual FROM {_FILLED_HOURS}))"""

HOST_PROFILE = f"""
SELECT host, count(*) AS requests, {METHOD_COUNTS}, {_FIRST_LAST_SEEN}, count(DISTINCT day) AS active_days,
       count(DISTINCT nullif(path, 'N/A')) AS paths, {_ERRORS}, {_TOTAL_KB},
       first(user_agent ORDER BY uses DESC, user_agent) AS top_agent
FROM (SELECT *, count(*) OVER (PARTITION BY host, user_agent) AS uses FROM {_REQUESTS})
WHERE host <> 'N/A' GROUP BY 1"""

HOST_AGENT_HISTORY = f"""
WITH days AS (
    SELECT host, day, user_agent, sum(count(*)) OVER (PARTITION BY host, day) AS requests
    FROM {TIMELINE} GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY host, day ORDER BY count(*) DESC, user_agent) = 1),
changes AS (FROM days QUALIFY user_agent IS DISTINCT FROM lag(user_agent) OVER (PARTITION BY host ORDER BY day)),
versions AS (
    SELECT host, row_number() OVER later AS version, user_agent, day AS valid_from, lead(day) OVER later AS valid_to
    FROM changes WINDOW later AS (PARTITION BY host ORDER BY day))
SELECT versions.*, count(*) AS active_days, sum(requests)::BIGINT AS requests
FROM versions JOIN days ON days.host = versions.host AND day >= valid_from AND (day < valid_to OR valid_to IS NULL)
GROUP BY ALL"""

SUBNET_TRAFFIC = f"""
SELECT network, count(*) AS requests, count(DISTINCT host) AS hosts, {_ERRORS}, {_TOTAL_KB}
FROM (
    SELECT *, unnest(CASE WHEN regexp_full_match(host, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}') AND list_max(parts) <= 255
        THEN [array_to_string(parts[1:2], '.') || '.0.0/16', array_to_string(parts[1:3], '.') || '.0/24']
        ELSE ['other'] END) AS network
    FROM (SELECT *, try_cast(string_split(host, '.') AS INT[]) AS parts FROM cleansed_requests))
GROUP BY 1"""

AGENT_BREAKDOWN = f"""
SELECT day, kind, product, count(*) AS requests, {_HOSTS}, count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share
FROM (
    SELECT *, CASE WHEN user_agent = 'N/A' THEN 'unknown'
                   WHEN regexp_matches(words, 'bot|crawl|spider') THEN 'crawler'
                   WHEN contains(words, 'mobile') THEN 'mobile' ELSE 'other' END AS kind,
           CASE WHEN user_agent = 'N/A' THEN 'N/A' ELSE split_part(user_agent, '/', 1) END AS product
    FROM (SELECT *, lower(regexp_replace(user_agent, '[^A-Za-z]', ' ', 'g')) AS words FROM {_TIMED}))
GROUP BY 1, 2, 3"""

DAILY_ACTIVE_HOSTS = f"""
WITH active AS (SELECT DISTINCT host, day, min(day) OVER (PARTITION BY host) AS first_day FROM {TIMELINE})
SELECT today.day, count(*) FILTER (active.day = today.day) AS active_hosts,
       count(*) FILTER (first_day = today.day) AS new_hosts, active_hosts - new_hosts AS returning_hosts,
       count(DISTINCT host) FILTER (active.day > today.day - 7) AS hosts_7d, count(DISTINCT host) AS hosts_28d
FROM (SELECT DISTINCT day FROM active) today JOIN active ON active.day BETWEEN today.day - 27 AND today.day
GROUP BY 1"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT host, date_trunc('week', day)::DATE AS monday, min(monday) OVER (PARTITION BY host) AS cohort_week
    FROM {TIMELINE})
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, count(DISTINCT host) AS active_hosts, cohort_hosts,
       active_hosts / cohort_hosts AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT host) AS cohort_hosts FROM weeks GROUP BY 1) USING (cohort_week)
GROUP BY 1, 2, 4"""

TOP_PATHS_PER_DAY = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, path)::INT AS place, path,
       count(*) AS requests, {_HOSTS}
FROM {_TIMED} WHERE request <> 'N/A' GROUP BY day, path QUALIFY place <= 10"""

TRENDING_PATHS = f"""
SELECT path, count(*) FILTER (days_back < 7) AS this_week, count(*) FILTER (days_back >= 7) AS last_week,
       this_week - last_week AS gain, gain / nullif(last_week, 0) AS growth
FROM (SELECT path, max(day) OVER () - day AS days_back FROM {_TIMED})
WHERE days_back < 14 AND path <> 'N/A' GROUP BY 1"""

SECTION_BANDWIDTH = f"""
SELECT *, total_kb / nullif(sum(total_kb) OVER (PARTITION BY day), 0) AS day_share,
       sum(total_kb) OVER (PARTITION BY section, date_trunc('month', day) ORDER BY day) AS month_to_date_kb
FROM (SELECT day, section, count(*) AS requests, {_TOTAL_KB} FROM {_TIMED} GROUP BY 1, 2)"""

SIZE_PERCENTILES = f"""
SELECT section, n AS responses, sizes[(50 * n + 99) // 100] AS p50_kb, sizes[(95 * n + 99) // 100] AS p95_kb,
       sizes[(99 * n + 99) // 100] AS p99_kb, list_avg(sizes) AS mean_kb, sizes[n] AS max_kb
FROM (
    SELECT section, count(*) AS n, list(size ORDER BY size) AS sizes
    FROM {_REQUESTS} WHERE status_code = 200 AND size IS NOT NULL GROUP BY 1)"""

REFERER_DOMAINS = f"""
SELECT domain, domain = 'shop.example.com' AS own_site, count(*) AS requests, {_HOSTS},
       count(*) FILTER (contains(path, '.')) AS file_requests,
       coalesce(sum(size) FILTER (contains(path, '.')), 0) AS file_kb, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT * REPLACE (coalesce(domain, 'N/A') AS domain) FROM {_REQUESTS}) GROUP BY 1"""

PAGE_WEIGHT = f"""
SELECT path, views, coalesce(files, 0) AS files, coalesce(own, 0) AS page_kb, coalesce(loaded, 0) AS file_kb,
       (page_kb + file_kb) / views AS kb_per_view
FROM (SELECT path, count(*) AS views, sum(size) AS own FROM {_REQUESTS} WHERE is_view GROUP BY 1)
LEFT JOIN (
    SELECT source, count(*) AS files, sum(size) AS loaded FROM {_REQUESTS}
    WHERE method = 'GET' AND status_code = 200 AND contains(path, '.') GROUP BY 1) ON source = path"""

BROKEN_LINKS = f"""
SELECT path, referer, count(*) AS misses, {_HOSTS}, {_FIRST_LAST_SEEN}, max(worked) AS last_ok
FROM (
    SELECT *, max(timestamp) FILTER (status_code BETWEEN 200 AND 299) OVER (PARTITION BY path) AS worked
    FROM {_REQUESTS})
WHERE status_code IN (404, 410) AND request <> 'N/A' AND referer <> 'N/A' GROUP BY 1, 2"""

QUERY_PARAMETER_USAGE = f"""
SELECT section, param_name, count(*) AS uses, count(DISTINCT id) AS requests,
       count(DISTINCT param_value) AS distinct_values, max(length(param_value))::INT AS longest_value
FROM (
    SELECT *, split_part(piece, '=', 1) AS param_name, piece[length(param_name) + 2:] AS param_value
    FROM (
        SELECT id, {_SECTION} AS section, unnest(string_split(request[strpos(request, '?') + 1:], '&')) AS piece
        FROM raw_requests WHERE contains(request, '?'))
    WHERE piece <> '')
GROUP BY 1, 2"""

REPEAT_FETCHES = f"""
SELECT path, count(*) AS fetches, count(*) FILTER (again) AS repeats, {_TOTAL_KB},
       coalesce(sum(size) FILTER (again), 0) AS repeat_kb
FROM (
    SELECT *, t - lag(t) OVER (PARTITION BY host, request ORDER BY t, row_id) <= 3600 AS again
    FROM {TIMELINE} WHERE method = 'GET' AND status_code = 200)
GROUP BY 1"""

HOST_SESSIONS = f"""
SELECT host, session_no, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS requests,
       {_TOTAL_KB}, first(request ORDER BY t, row_id) AS first_request, last(request ORDER BY t, row_id) AS last_request
FROM {_sessionize(TIMELINE)} GROUP BY 1, 2"""

LANDING_PAGES = f"""
SELECT path, count(*) AS views, count(*) FILTER (step = 1) AS entries, count(*) FILTER (step = steps) AS exits,
       count(*) FILTER (steps = 1) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM (
    SELECT path, row_number() OVER (PARTITION BY host, session_no ORDER BY t, row_id) AS step,
           count(*) OVER (PARTITION BY host, session_no) AS steps
    FROM {_sessionize(_VIEWS)})
GROUP BY 1"""

PAGE_TRANSITIONS = f"""
SELECT from_path, path AS to_path, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS probability, avg(pause) AS mean_seconds
FROM (SELECT path, lag(path) OVER {_HOST_WINDOW} AS from_path, t - lag(t) OVER {_HOST_WINDOW} AS pause FROM {_VIEWS})
WHERE pause <= 1800 GROUP BY 1, 2"""

PEAK_OPEN_SESSIONS = f"""
WITH sessions AS ({HOST_SESSIONS}),
instants AS (SELECT session_start AS instant FROM sessions UNION SELECT day::TIMESTAMP FROM {TIMELINE}),
loads AS (
    SELECT instant, count(*) AS open_now, count(*) FILTER (session_start = instant) AS starting
    FROM instants LEFT JOIN sessions ON instant BETWEEN session_start AND session_end WHERE host IS NOT NULL GROUP BY 1)
SELECT instant::DATE AS day, max(open_now) AS peak_sessions, first(instant ORDER BY open_now DESC, instant) AS peak_at,
       sum(starting)::BIGINT AS sessions_started
FROM loads GROUP BY 1"""

CO_VIEWED_PRODUCTS = f"""
WITH views AS (
    SELECT host, t, regexp_extract(request, '^/product/([0-9]+)', 1) AS product, row_number() OVER {_HOST_WINDOW} AS step
    FROM {TIMELINE} WHERE method = 'GET' AND status_code = 200 AND regexp_matches(request, '^/product/[0-9]'))
SELECT product, row_number() OVER (PARTITION BY product ORDER BY hosts DESC, other_product)::INT AS place,
       other_product, hosts
FROM (
    SELECT a.product, b.product AS other_product, count(DISTINCT a.host) AS hosts
    FROM views a JOIN views b ON a.host = b.host AND b.step BETWEEN a.step - 3 AND a.step + 3
    WHERE abs(a.t - b.t) <= 1800 AND a.product <> b.product GROUP BY 1, 2)
QUALIFY place <= 5"""

ORDER_FUNNEL = f"""
WITH done AS (SELECT host, day, t, method, path FROM {TIMELINE} WHERE status_code BETWEEN 200 AND 399),
viewed AS (SELECT host, day, min(t) AS t1 FROM done WHERE method = 'GET' AND path LIKE '/product/%' GROUP BY 1, 2),
added AS (
    SELECT host, day, min(t) AS t2 FROM done JOIN viewed USING (host, day)
    WHERE method = 'POST' AND path = '/cart/add' AND t > t1 GROUP BY 1, 2),
checked AS (
    SELECT host, day, min(t) AS t3 FROM done JOIN added USING (host, day)
    WHERE method = 'GET' AND path = '/checkout' AND t > t2 GROUP BY 1, 2),
bought AS (
    SELECT host, day, min(t) AS t4 FROM done JOIN checked USING (host, day)
    WHERE method = 'POST' AND path = '/order' AND t > t3 GROUP BY 1, 2)
SELECT day, count(t1) AS viewed, count(t2) AS added, count(t3) AS checked_out, count(t4) AS ordered
FROM viewed LEFT JOIN added USING (host, day) LEFT JOIN checked USING (host, day) LEFT JOIN bought USING (host, day)
GROUP BY 1"""

ORDER_ATTRIBUTION = f"""
SELECT o.row_id, o.host, o.timestamp, r.row_id AS referral_row_id, r.domain
FROM (SELECT * FROM {TIMELINE} WHERE method = 'POST' AND path = '/order' AND status_code BETWEEN 200 AND 399) o
LEFT JOIN (SELECT * FROM {TIMELINE} WHERE domain <> 'shop.example.com') r
  ON r.host = o.host AND r.t < o.t AND r.t >= o.t - 604800
QUALIFY row_number() OVER (PARTITION BY o.row_id ORDER BY r.t DESC, r.row_id DESC) = 1"""

RATE_LIMIT_BREACHES = f"""
SELECT host, count(*) AS breaching_requests, max(recent) AS peak_load, min(timestamp) AS first_breach,
       max(timestamp) AS last_breach
FROM (SELECT *, count(*) OVER (PARTITION BY host ORDER BY t RANGE 59 PRECEDING) AS recent FROM {TIMELINE})
WHERE recent > 30 GROUP BY 1"""

SCANNER_HOSTS = f"""
SELECT host, day, count(*) AS requests, count(*) FILTER (status_code BETWEEN 400 AND 499) AS refused,
       count(DISTINCT nullif(path, 'N/A')) FILTER (status_code = 404) AS missing_paths, {_FIRST_LAST_SEEN}
FROM {TIMELINE} GROUP BY 1, 2 HAVING missing_paths >= 10 AND 2 * refused >= requests"""

LOGIN_GUESSING = f"""
WITH attempts AS (SELECT * FROM {TIMELINE} WHERE method = 'POST' AND path = '/login')
SELECT s.row_id, s.host, s.timestamp, count(*) AS failures, min(f.timestamp) AS first_failure
FROM attempts s JOIN attempts f ON f.host = s.host AND f.t < s.t AND f.t >= s.t - 600
WHERE s.status_code BETWEEN 200 AND 399 AND f.status_code IN (401, 403) GROUP BY 1, 2, 3 HAVING count(*) >= 5"""

ERROR_INCIDENTS = f"""
WITH slotted AS (
    SELECT host, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot, status_code BETWEEN 500 AND 599 AS failed
    FROM {_TIMED}),
bad AS (
    SELECT slot, slot - to_minutes(15 * row_number() OVER (ORDER BY slot)) AS run FROM slotted
    GROUP BY 1 HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*))
SELECT min(slot) AS incident_start, max(slot) + INTERVAL 15 MINUTE AS incident_end, count(*) AS requests,
       count(*) FILTER (failed) AS errors, count(DISTINCT nullif(host, 'N/A')) FILTER (failed) AS hosts_hit
FROM slotted JOIN bad USING (slot) GROUP BY run"""

LOGGING_GAPS = f"""
SELECT lag(timestamp) OVER (ORDER BY t) AS gap_start, timestamp AS gap_end, t - lag(t) OVER (ORDER BY t) AS gap_seconds
FROM (SELECT DISTINCT timestamp, t FROM {_TIMED}) QUALIFY gap_seconds > 900"""

REFERRAL_CHAINS = f"""
WITH RECURSIVE views AS {_VIEWS},
parents AS (
    SELECT v.row_id, last(p.row_id ORDER BY p.t, p.row_id) AS parent
    FROM views v JOIN views p ON p.host = v.host AND p.path = v.source AND p.t BETWEEN v.t - 1800 AND v.t
    WHERE p.t < v.t OR p.row_id < v.row_id GROUP BY 1),
chains AS (
    SELECT row_id, row_id AS root_row_id, path AS root_path, 0::BIGINT AS hops
    FROM views ANTI JOIN parents USING (row_id)
    UNION ALL
    SELECT parents.row_id, root_row_id, root_path, hops + 1 FROM chains JOIN parents ON parent = chains.row_id)
SELECT * FROM chains"""

APPROX_HEAVY_HITTERS = f"""
SELECT kind, item, count(*) AS requests_estimate
FROM (SELECT unnest(['host', 'path']) AS kind, unnest([host, path]) AS item FROM {_REQUESTS})
GROUP BY 1, 2 HAVING 200 * count(*) >= (SELECT count(*) FROM cleansed_requests)"""
