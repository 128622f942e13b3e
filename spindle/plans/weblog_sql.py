"""DuckDB SQL stating what the log queries return.

Used by the test suite to check the Spark jobs.  DuckDB's regular expressions
(RE2) differ from Java's, so the field patterns are spelled out: ASCII
whitespace classes, ``.`` as "not a line terminator", and ``$`` allowing one
final line terminator.
"""

# ASCII whitespace, its complement, "any but a line terminator", and end of line.
_WS = r"[\t\n\x0B\f\r ]"
_NWS = r"[^\t\n\x0B\f\r ]"
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_END = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"

_HOST = rf"^({_NWS}+){_WS}"
_TIME = rf"^{_DOT}*\[(\d{{2}}/\w{{3}}/\d{{4}}(?::\d{{2}}){{3}} [+-]\d{{4}})\]"
_PATH = rf'^{_DOT}*"\w+{_WS}+({_NWS}+){_DOT}*"'
_STATUS = rf'^{_DOT}*"{_WS}+({_NWS}+)'
_BYTES = rf"{_WS}(\d+){_END}"


def _q(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


_FIELDS = f"""
  SELECT line_id, source_file, line_no, line, received_at,
         coalesce(nullif(regexp_extract(line, {_q(_HOST)}, 1), ''), '0') AS host,
         coalesce(nullif(regexp_extract(line, {_q(_TIME)}, 1), ''), '0') AS time_text,
         coalesce(nullif(regexp_extract(line, {_q(_PATH)}, 1), ''), '0') AS path,
         coalesce(CASE WHEN regexp_matches(regexp_extract(line, {_q(_STATUS)}, 1), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(regexp_extract(line, {_q(_STATUS)}, 1) AS INTEGER) END, 0) AS status,
         coalesce(TRY_CAST(nullif(regexp_extract(line, {_q(_BYTES)}, 1), '') AS BIGINT), 0) AS bytes,
         regexp_matches(line, {_q(_HOST)}) AS ok_host,
         regexp_matches(line, {_q(_TIME)}) AS ok_time,
         regexp_matches(line, {_q(_PATH)}) AS ok_path,
         regexp_matches(line, {_q(_STATUS)}) AS ok_status,
         regexp_matches(line, {_q(_BYTES)}) AS ok_bytes
  FROM (SELECT DISTINCT line_id, source_file, line_no, line, received_at FROM access_lines)
"""

_EVENT = """
  SELECT *, CAST(event_time AS DATE) AS event_date FROM (
    SELECT *,
      try_strptime(substr(time_text, 1, 20), '%d/%b/%Y:%H:%M:%S')
        - to_minutes(TRY_CAST((CASE substr(time_text, 22, 1) WHEN '-' THEN -1 ELSE 1 END)
                          * (TRY_CAST(substr(time_text, 23, 2) AS INTEGER) * 60
                             + TRY_CAST(substr(time_text, 25, 2) AS INTEGER)) AS BIGINT)) AS event_time
    FROM parsed_fields
  )
"""

PARSED_LINES_CTE = f"WITH parsed_fields AS ({_FIELDS}), parsed AS ({_EVENT})"

PARSE_ACCESS_LOG_SQL = f"""{PARSED_LINES_CTE}
SELECT line_id, host, time_text, path, status, bytes FROM parsed"""

LOG_LINE_COUNT_SQL = """
SELECT count(DISTINCT line_id) AS lines, count(*) AS delivered_rows FROM access_lines"""

LOG_PREVIEW_SQL = f"""{PARSED_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no, line_id) AS INTEGER) AS rank,
       line_id, source_file, line_no, host, time_text, path, status, bytes
FROM parsed ORDER BY source_file, line_no, line_id LIMIT 5"""

CONTENT_SIZE_STATS_SQL = f"""{PARSED_LINES_CTE}
SELECT min(bytes) AS min_bytes, max(bytes) AS max_bytes, avg(bytes) AS avg_bytes FROM parsed"""

STATUS_HISTOGRAM_SQL = f"""{PARSED_LINES_CTE}
SELECT status, count(*) AS requests FROM parsed GROUP BY status
ORDER BY requests DESC, status LIMIT 100"""

FREQUENT_HOSTS_SQL = f"""{PARSED_LINES_CTE}
SELECT host, count(*) AS requests FROM parsed GROUP BY host HAVING count(*) > 10
ORDER BY host LIMIT 10"""

TOP_ERROR_PATHS_SQL = f"""{PARSED_LINES_CTE}
SELECT path, count(*) AS errors FROM parsed WHERE status <> 200 GROUP BY path
ORDER BY errors DESC, path LIMIT 10"""

UNIQUE_HOST_COUNT_SQL = f"""{PARSED_LINES_CTE}
SELECT count(DISTINCT host) AS hosts FROM parsed"""

NOT_FOUND_COUNT_SQL = f"""{PARSED_LINES_CTE}
SELECT count(*) AS not_found FROM parsed WHERE status = 404"""

DISTINCT_NOT_FOUND_PATHS_SQL = f"""{PARSED_LINES_CTE}
SELECT DISTINCT path FROM parsed WHERE status = 404 ORDER BY path LIMIT 40"""

TOP_NOT_FOUND_PATHS_SQL = f"""{PARSED_LINES_CTE}
SELECT path, count(*) AS not_found FROM parsed WHERE status = 404 GROUP BY path
ORDER BY not_found DESC, path LIMIT 20"""

PARSE_FAILURE_COUNTS_SQL = f"""{PARSED_LINES_CTE}
SELECT field, failures FROM (
  SELECT 'host' AS field, count(*) FILTER (WHERE NOT ok_host) AS failures FROM parsed
  UNION ALL SELECT 'time', count(*) FILTER (WHERE NOT ok_time) FROM parsed
  UNION ALL SELECT 'path', count(*) FILTER (WHERE NOT ok_path) FROM parsed
  UNION ALL SELECT 'status', count(*) FILTER (WHERE NOT ok_status) FROM parsed
  UNION ALL SELECT 'bytes', count(*) FILTER (WHERE NOT ok_bytes) FROM parsed)"""

PARSE_FAILURE_SAMPLES_SQL = f"""{PARSED_LINES_CTE},
failed AS (
  SELECT 'host' AS field, line_id, source_file, line_no, line FROM parsed WHERE NOT ok_host
  UNION ALL SELECT 'time', line_id, source_file, line_no, line FROM parsed WHERE NOT ok_time
  UNION ALL SELECT 'path', line_id, source_file, line_no, line FROM parsed WHERE NOT ok_path
  UNION ALL SELECT 'status', line_id, source_file, line_no, line FROM parsed WHERE NOT ok_status
  UNION ALL SELECT 'bytes', line_id, source_file, line_no, line FROM parsed WHERE NOT ok_bytes)
SELECT field, CAST(rank AS INTEGER) AS rank, line_id, line FROM (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY source_file, line_no, line_id) AS rank
  FROM failed) WHERE rank <= 3"""

NON_OK_REQUESTS_SQL = f"""{PARSED_LINES_CTE}
SELECT line_id, host, time_text, path, status, bytes FROM parsed WHERE status <> 200"""

NOT_FOUND_REQUESTS_SQL = f"""{PARSED_LINES_CTE}
SELECT line_id, host, time_text, path, status, bytes FROM parsed WHERE status = 404"""

HOURLY_TRAFFIC_SQL = f"""{PARSED_LINES_CTE}
SELECT date_trunc('hour', event_time) AS hour, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status <> 200) AS errors,
       count(*) FILTER (WHERE status = 404) AS not_found
FROM parsed GROUP BY 1"""

DAILY_STATUS_COUNTS_SQL = f"""{PARSED_LINES_CTE}
SELECT event_date, status, count(*) AS requests FROM parsed GROUP BY 1, 2"""

HOST_ERROR_RATES_SQL = f"""{PARSED_LINES_CTE}
SELECT host, count(*) AS requests,
       count(*) FILTER (WHERE status <> 200) AS errors,
       count(*) FILTER (WHERE status = 404) AS not_found,
       (count(*) FILTER (WHERE status <> 200)) / count(*) AS error_share
FROM parsed GROUP BY host HAVING count(*) > 10"""

LATE_LINE_COUNTS_SQL = f"""{PARSED_LINES_CTE},
delays AS (
  SELECT event_date, epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(event_time) AS delay_us
  FROM parsed WHERE event_time IS NOT NULL)
SELECT event_date, count(*) AS lines,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY event_date"""

SOURCE_FILE_LINE_AUDIT_SQL = """
SELECT source_file, count(DISTINCT line_no) AS lines, max(line_no) AS max_line_no,
       greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS missing,
       count(*) AS delivered_rows, count(*) - count(DISTINCT line_id) AS replayed_rows
FROM access_lines GROUP BY source_file"""

_SEQUENCE = f"""{PARSED_LINES_CTE},
seq AS (
  SELECT host, line_id, path,
         row_number() OVER (PARTITION BY host ORDER BY event_time, line_id) AS position,
         row_number() OVER (PARTITION BY host ORDER BY event_time DESC, line_id DESC) AS from_end,
         lag(path) OVER (PARTITION BY host ORDER BY event_time, line_id) AS prev_path
  FROM parsed WHERE event_time IS NOT NULL)"""

PENULTIMATE_PATH_BY_HOST_SQL = f"""{_SEQUENCE}
SELECT host, line_id, path FROM seq WHERE from_end = 2"""

COLLAPSE_REPEATED_PATHS_SQL = f"""{_SEQUENCE}
SELECT host, position, line_id, path FROM seq
WHERE position = 1 OR prev_path IS DISTINCT FROM path"""

_GRAMS = f"""{PARSED_LINES_CTE},
chars AS (
  SELECT line_id, path, length(path) AS n, generate_series AS i
  FROM parsed, generate_series(1, length(path))
  WHERE path <> '0'),
grams AS (
  SELECT line_id, CAST(i AS INTEGER) AS position,
         CASE WHEN n < 2 THEN path ELSE substring(path, CAST(i AS INTEGER), 2) END AS gram
  FROM chars WHERE (n < 2 AND i = 1) OR (n >= 2 AND i <= n - 1))"""

PATH_CHAR_KGRAMS_SQL = f"""{_GRAMS}
SELECT line_id, position, gram FROM grams"""

MOST_FREQUENT_PATH_KGRAM_SQL = f"""{_GRAMS}
SELECT gram, count(*) AS occurrences FROM grams GROUP BY gram
ORDER BY occurrences DESC, gram LIMIT 1"""

ACCESS_LOG_INGEST_SQL = f"""{PARSED_LINES_CTE}
SELECT line_id, source_file, line_no, host, time_text, path, status, bytes, event_time, event_date
FROM parsed"""

_REPORT_ITEMS = f"""{PARSED_LINES_CTE},
items AS (
  SELECT 'line_count' AS report, 1 AS rank, NULL AS item, CAST(count(*) AS DOUBLE) AS value FROM parsed
  UNION ALL SELECT 'content_size', 1, 'min', CAST(min(bytes) AS DOUBLE) FROM parsed
  UNION ALL SELECT 'content_size', 2, 'max', CAST(max(bytes) AS DOUBLE) FROM parsed
  UNION ALL SELECT 'content_size', 3, 'avg', avg(bytes) FROM parsed
  UNION ALL SELECT 'status', row_number() OVER (ORDER BY n DESC, status), CAST(status AS VARCHAR), n
    FROM (SELECT status, count(*) AS n FROM parsed GROUP BY status ORDER BY n DESC, status LIMIT 100)
  UNION ALL SELECT 'frequent_host', row_number() OVER (ORDER BY n DESC, host), host, n
    FROM (SELECT host, count(*) AS n FROM parsed GROUP BY host HAVING count(*) > 10 ORDER BY host LIMIT 10)
  UNION ALL SELECT 'error_path', row_number() OVER (ORDER BY n DESC, path), path, n
    FROM (SELECT path, count(*) AS n FROM parsed WHERE status <> 200 GROUP BY path ORDER BY n DESC, path LIMIT 10)
  UNION ALL SELECT 'not_found_count', 1, NULL, count(*) FROM parsed WHERE status = 404
  UNION ALL SELECT 'not_found_path', row_number() OVER (ORDER BY n DESC, path), path, n
    FROM (SELECT path, count(*) AS n FROM parsed WHERE status = 404 GROUP BY path ORDER BY n DESC, path LIMIT 20))"""

WEB_LOG_REPORT_SQL = f"""{_REPORT_ITEMS}
SELECT report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, CAST(value AS DOUBLE) AS value
FROM items"""

HOST_SESSIONS_SQL = f"""{PARSED_LINES_CTE},
ordered AS (
  SELECT host, line_id, event_time, bytes,
         lag(event_time) OVER (PARTITION BY host ORDER BY event_time, line_id) AS prev_time
  FROM parsed WHERE event_time IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR epoch_us(event_time) - epoch_us(prev_time) > 1800000000
                     THEN 1 ELSE 0 END) OVER (PARTITION BY host ORDER BY event_time, line_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered)
SELECT host, CAST(session AS BIGINT) AS session, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds
FROM numbered GROUP BY host, session"""

PATH_TRANSITIONS_SQL = f"""{PARSED_LINES_CTE}
SELECT path AS from_path, next_path AS to_path, count(*) AS transitions, count(DISTINCT host) AS hosts FROM (
  SELECT host, path, event_time, lead(path) OVER w AS next_path, lead(event_time) OVER w AS next_time
  FROM parsed WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY event_time, line_id))
WHERE next_time < event_time + INTERVAL 30 MINUTE GROUP BY path, next_path"""

PATH_PROBING_HOSTS_SQL = f"""{PARSED_LINES_CTE},
missing AS (
  SELECT host, split_part(path, '?', 1) AS path, event_time FROM parsed WHERE status = 404 AND event_time IS NOT NULL),
totals AS (SELECT host, count(*) AS not_found, count(DISTINCT path) AS missing_paths FROM missing GROUP BY host),
spans AS (
  SELECT s.host, s.event_time, count(DISTINCT m.path) AS paths
  FROM (SELECT DISTINCT host, event_time FROM missing) s JOIN missing m
    ON m.host = s.host AND m.event_time >= s.event_time AND m.event_time < s.event_time + INTERVAL 1 HOUR
  GROUP BY ALL)
SELECT host, any_value(not_found) AS not_found, any_value(missing_paths) AS missing_paths,
       max(paths) AS peak_paths, arg_min(event_time, (-paths, event_time)) AS peak_start
FROM totals JOIN spans USING (host) GROUP BY host"""

SECTION_TRANSFER_REPORT_SQL = f"""
WITH stated AS (
  SELECT split_part(nullif(regexp_extract(line, {_q(_PATH)}, 1), ''), '?', 1) AS path,
         TRY_CAST(nullif(regexp_extract(line, {_q(_BYTES)}, 1), '') AS BIGINT) AS bytes
  FROM (SELECT DISTINCT line_id, line FROM access_lines))
SELECT CASE WHEN path IS NULL THEN NULL WHEN regexp_matches(path, '^/[^/]*/') THEN split_part(path, '/', 2) ELSE '/' END AS section,
       count(*) AS requests, count(*) FILTER (bytes IS NULL) AS unsized, sum(bytes) AS total_bytes,
       avg(bytes) AS avg_bytes, max(bytes) AS max_bytes
FROM stated GROUP BY 1"""

HOST_RETENTION_SQL = f"""{PARSED_LINES_CTE},
weeks AS (SELECT DISTINCT host, CAST(date_trunc('week', event_time) AS DATE) AS week FROM parsed WHERE event_time IS NOT NULL),
firsts AS (SELECT *, min(week) OVER (PARTITION BY host) AS first_week FROM weeks),
counts AS (SELECT first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_later, count(*) AS hosts FROM firsts GROUP BY 1, 2)
SELECT *, hosts / max(hosts) FILTER (weeks_later = 0) OVER (PARTITION BY first_week) AS share FROM counts"""
