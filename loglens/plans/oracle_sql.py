"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over views named after the tables
(``log_lines``, ``report_lines``, ``log_files``); tests run it in DuckDB on the
same Parquet files and compare it with the Spark job.  The shared prelude
tokenizes lines the same way the jobs do: copies removed, trailing ASCII
whitespace dropped, split at runs of ASCII whitespace, positions 1-based.
"""

TOKENIZED_LINES = r"""
WITH d AS (SELECT DISTINCT line_id, host, file_name, line_no, ingest_ts, value FROM log_lines WHERE value IS NOT NULL),
t AS (SELECT *, rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tv FROM d),
k AS (SELECT *, regexp_split_to_array(tv, '[\t\n\v\f\r ]+') AS tk FROM t),
f AS (
  SELECT *, len(tk) AS n, tk[1] AS t0, tk[2] AS t1, tk[3] AS t2, tk[4] AS t3, tk[5] AS t4, tk[6] AS t5,
         coalesce(regexp_matches(tk[1], '^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?$'), false) AS vt,
         regexp_extract(tv, '(?s)^[^\t\n\v\f\r ]*[\t\n\v\f\r ]+[^\t\n\v\f\r ]+[\t\n\v\f\r ]+[^\t\n\v\f\r ]+[\t\n\v\f\r ]+[^\t\n\v\f\r ]+[\t\n\v\f\r ]+[^\t\n\v\f\r ]+[\t\n\v\f\r ]+(.*)$', 1) AS msg
  FROM k
),
g AS (
  SELECT *, CASE WHEN vt THEN
      ((CAST(substr(t0, 1, 2) AS BIGINT) * 60 + CAST(substr(t0, 4, 2) AS BIGINT)) * 60
        + CASE WHEN length(t0) >= 8 THEN CAST(substr(t0, 7, 2) AS BIGINT) ELSE 0 END) * 1000000000
      + CASE WHEN length(t0) >= 10 THEN CAST(rpad(substr(t0, 10), 9, '0') AS BIGINT) ELSE 0 END
    END AS time_ns,
    CAST(try_strptime(regexp_extract(file_name, 'app\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.[0-9]+\.log$', 1), '%Y-%m-%d') AS DATE) AS event_date
  FROM f
),
w AS (SELECT * FROM g WHERE n >= 6 AND vt AND starts_with(t1, '[') AND ends_with(t1, ']') AND t4 = '-')
"""

LEVEL_COUNTS_SQL = TOKENIZED_LINES + "SELECT t2 AS level, count(*) AS n_lines FROM g WHERE n >= 3 GROUP BY 1"

INTERVAL_LEVEL_COUNTS_SQL = TOKENIZED_LINES + r"""
SELECT t2 AS level, count(*) AS n_lines FROM g
WHERE n >= 6 AND time_ns > 6812479000000 AND time_ns < 6912339000000 AND regexp_matches(t5, '[0-9]+')
GROUP BY 1
"""

ERROR_SECONDS_SQL = TOKENIZED_LINES + r"""
, s AS (
  SELECT split_part(t0, '.', 1) AS time_second, count(*) AS n_lines FROM g
  WHERE n >= 6 AND time_ns > 6812479000000 AND time_ns < 6912339000000 AND regexp_matches(t5, '[0-9]+')
    AND contains(t2, 'ERROR')
  GROUP BY 1
)
SELECT time_second, n_lines, CAST(row_number() OVER (ORDER BY n_lines DESC, time_second) AS INTEGER) AS position FROM s
"""

LONGEST_MESSAGE_WORDS_SQL = TOKENIZED_LINES + r"""
SELECT t2 AS level, max(length(t5)) AS max_length FROM g WHERE n >= 6 AND regexp_matches(t5, '[0-9]+') GROUP BY 1
"""

COUNT_BY_THREAD_LOGGER_SQL = TOKENIZED_LINES + r"""
SELECT substr(t1, 2, length(t1) - 2) AS thread, t3 AS logger, count(*) AS n_lines FROM w GROUP BY 1, 2
"""

COUNT_PER_SECOND_SQL = TOKENIZED_LINES + "SELECT split_part(t0, '.', 1) AS time_second, count(*) AS n_lines FROM g WHERE vt GROUP BY 1"

MAX_MESSAGE_LENGTH_BY_LEVEL_SQL = TOKENIZED_LINES + "SELECT t2 AS level, count(*) AS n_lines, max(length(msg)) AS max_length FROM w GROUP BY 1"

HOST_LEVEL_COUNTS_SQL = TOKENIZED_LINES + "SELECT host, t2 AS level, count(*) AS n_lines FROM w GROUP BY 1, 2"

DAILY_LEVEL_COUNTS_SQL = TOKENIZED_LINES + r"""
SELECT event_date AS log_date, t2 AS level, count(*) AS n_lines FROM w WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

FILTER_ERROR_LEVEL_SQL = TOKENIZED_LINES + "SELECT line_id, t2 AS level FROM g WHERE n >= 3 AND contains(t2, 'ERROR')"

FILTER_MESSAGE_PATTERN_SQL = TOKENIZED_LINES + "SELECT line_id, t5 AS message_token FROM g WHERE n >= 6 AND regexp_matches(t5, '[0-9]+')"

FILTER_TIME_INTERVAL_SQL = TOKENIZED_LINES + r"""
SELECT line_id, time_ns FROM g WHERE time_ns > 6812479000000 AND time_ns < 6912339000000
"""

DELIVERY_DUPLICATE_STATS_SQL = r"""
SELECT host, CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS n_rows, count(DISTINCT line_id) AS n_lines,
       count(*) - count(DISTINCT line_id) AS n_repeats
FROM log_lines GROUP BY 1, 2
"""

LOGGER_LEVEL_PIVOT_SQL = TOKENIZED_LINES + r"""
SELECT t3 AS logger,
  count(*) FILTER (WHERE t2 = 'ERROR') AS n_error, count(*) FILTER (WHERE t2 = 'WARN') AS n_warn,
  count(*) FILTER (WHERE t2 = 'INFO') AS n_info, count(*) FILTER (WHERE t2 = 'DEBUG') AS n_debug,
  count(*) FILTER (WHERE t2 = 'TRACE') AS n_trace,
  count(*) FILTER (WHERE t2 NOT IN ('ERROR', 'WARN', 'INFO', 'DEBUG', 'TRACE')) AS n_other
FROM w GROUP BY 1
"""

DISTINCT_MESSAGES_PER_LEVEL_SQL = TOKENIZED_LINES + r"""
SELECT t2 AS level, count(*) AS n_lines, count(DISTINCT msg) AS n_distinct_messages FROM w GROUP BY 1
"""

FILE_CATALOG_RECONCILE_SQL = r"""
WITH c AS (SELECT file_name, lower(trim(status)) AS status FROM log_files),
l AS (SELECT file_name, count(DISTINCT line_id) AS n FROM log_lines WHERE file_name IS NOT NULL GROUP BY 1)
SELECT coalesce(c.file_name, l.file_name) AS file_name, c.file_name IS NOT NULL AS in_catalog,
       coalesce(l.n, 0) AS n_lines, c.status,
       CASE WHEN c.file_name IS NULL THEN 'missing_from_catalog'
            WHEN c.status = 'deleted' AND coalesce(l.n, 0) > 0 THEN 'deleted_with_lines'
            WHEN c.status <> 'deleted' AND coalesce(l.n, 0) = 0 THEN 'no_lines'
            ELSE 'ok' END AS finding
FROM c FULL OUTER JOIN l ON c.file_name = l.file_name
"""

SCANNED_REPORT_ROWS = r"""
WITH d AS (SELECT DISTINCT report_id, line_no, rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tv FROM report_lines),
p AS (SELECT *, CASE WHEN strpos(tv, chr(9)) > 0 THEN strpos(tv, chr(9)) ELSE strpos(tv, ',') END AS sp FROM d),
q AS (SELECT report_id, line_no, substr(tv, 1, sp - 1) AS key, trim(substr(tv, sp + 1)) AS rest FROM p WHERE sp > 0),
r AS (SELECT report_id, line_no, key, CAST(rest AS BIGINT) AS n_lines FROM q WHERE regexp_full_match(rest, '[0-9]{1,18}'))
"""

SCAN_REPORT_SQL = SCANNED_REPORT_ROWS + "SELECT * FROM r"

SORT_REPORT_BY_COUNT_SQL = SCANNED_REPORT_ROWS + r"""
SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY n_lines DESC, key COLLATE C, line_no) AS INTEGER) AS position FROM r
"""

SORT_REPORT_BY_KEY_SQL = SCANNED_REPORT_ROWS + r"""
SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY key COLLATE C, line_no) AS INTEGER) AS position FROM r
"""

# Lines of the prelude with their event time (date in the file name plus the time of day).
TIMED_LINES = TOKENIZED_LINES + r"""
, e AS (SELECT *, make_timestamp(epoch_us(CAST(event_date AS TIMESTAMP)) + time_ns // 1000) AS event_ts FROM w WHERE event_date IS NOT NULL)
"""

SCAN_LOG_LINES_SQL = "SELECT DISTINCT line_id, file_name, line_no, value FROM log_lines"

PARSE_LOG_LINES_SQL = TOKENIZED_LINES + r"""
SELECT line_id, t0 AS time_text, time_ns, regexp_replace(t1, '^\[|\]$', '', 'g') AS thread, t2 AS level, t3 AS logger,
       t5 AS message_token, CASE WHEN n >= 6 THEN msg END AS message
FROM g
"""

QUARANTINE_MALFORMED_LINES_SQL = TOKENIZED_LINES + r"""
SELECT line_id, host, file_name, line_no, value, reason FROM (
  SELECT line_id, host, file_name, line_no, value,
         CASE WHEN tv = '' THEN 'empty'
              WHEN regexp_matches(tv, '^[\t\n\v\f\r ]') THEN 'continuation'
              WHEN n < 6 THEN 'short'
              WHEN NOT vt THEN 'bad_time'
              WHEN NOT (starts_with(t1, '[') AND ends_with(t1, ']')) THEN 'bad_thread'
              WHEN t4 <> '-' THEN 'bad_separator' END AS reason
  FROM g
  UNION ALL
  SELECT DISTINCT line_id, host, file_name, line_no, value, 'null' FROM log_lines WHERE value IS NULL
) WHERE reason IS NOT NULL
"""

RENDER_LOG_LINES_SQL = TOKENIZED_LINES + r"""
SELECT line_id, t0 || ' ' || t1 || ' ' || CASE WHEN length(t2) < 5 THEN rpad(t2, 5, ' ') ELSE t2 END || ' ' || t3 || ' - ' || msg AS line
FROM w
"""

FIRST_PATTERN_MATCH_SQL = TOKENIZED_LINES + r"""
SELECT line_id, t5 AS message_token, CASE WHEN regexp_matches(t5, '[0-9]+') THEN regexp_extract(t5, '[0-9]+', 0) END AS first_match
FROM g WHERE n >= 6
"""

THREAD_ACTIVITY_SUMMARY_SQL = TIMED_LINES + r"""
SELECT host, substr(t1, 2, length(t1) - 2) AS thread, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*) AS n_lines, count(*) FILTER (WHERE contains(t2, 'ERROR')) AS n_errors
FROM e GROUP BY 1, 2
"""

ERRORS_PER_MINUTE_SQL = TIMED_LINES + r"""
SELECT host, date_trunc('minute', event_ts) AS minute_ts, count(*) AS n_lines,
       count(*) FILTER (WHERE contains(t2, 'ERROR')) AS n_errors
FROM e GROUP BY 1, 2
"""

TOP_ERROR_SECONDS_SQL = TIMED_LINES + r"""
, s AS (SELECT date_trunc('second', event_ts) AS second_ts, count(*) AS n_errors FROM e WHERE contains(t2, 'ERROR') GROUP BY 1)
SELECT second_ts, n_errors, CAST(row_number() OVER (ORDER BY n_errors DESC, second_ts) AS INTEGER) AS position
FROM s ORDER BY n_errors DESC, second_ts LIMIT 10
"""

LONGEST_MESSAGE_PER_LOGGER_SQL = TOKENIZED_LINES + r"""
, m AS (SELECT t3 AS logger, line_id, length(msg) AS len, max(length(msg)) OVER (PARTITION BY t3) AS best FROM w)
SELECT logger, min(line_id) AS line_id, max(best) AS max_length FROM m WHERE len = best GROUP BY 1
"""

REPEATED_LINE_TEXTS_SQL = TOKENIZED_LINES + r"""
SELECT tv AS text, count(*) AS n_lines, count(DISTINCT file_name) AS n_files FROM t WHERE tv <> '' GROUP BY 1 HAVING count(*) >= 2
"""

MESSAGE_LENGTH_HISTOGRAM_SQL = TOKENIZED_LINES + r"""
SELECT t2 AS level, CAST(10 * floor(length(msg) / 10) AS INTEGER) AS bucket_start, count(*) AS n_lines FROM w GROUP BY 1, 2
"""

LEVEL_ROLLUP_BY_DAY_HOST_SQL = TIMED_LINES + r"""
SELECT CAST(CASE grouping(event_date, host, t2) WHEN 0 THEN 0 WHEN 2 THEN 1 WHEN 6 THEN 2 ELSE 3 END AS INTEGER) AS grouping,
       event_date AS log_date, host, t2 AS level, count(*) AS n_lines
FROM e GROUP BY GROUPING SETS ((event_date, host, t2), (event_date, t2), (t2), ())
"""

LOGGER_HIERARCHY_COUNTS_SQL = TOKENIZED_LINES + r"""
, p AS (SELECT string_split(t3, '.') AS parts, contains(t2, 'ERROR') AS err FROM w),
x AS (SELECT array_to_string(parts[1:k], '.') AS logger_prefix, CAST(k AS INTEGER) AS depth, err
      FROM p, generate_series(1, len(parts)) AS gs(k))
SELECT logger_prefix, min(depth) AS depth, count(*) AS n_lines, count(*) FILTER (WHERE err) AS n_errors FROM x GROUP BY 1
"""

OUT_OF_ORDER_LINES_SQL = TOKENIZED_LINES + r"""
, o AS (SELECT line_id, file_name, line_no, time_ns,
               max(time_ns) OVER (PARTITION BY file_name ORDER BY line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM w WHERE file_name IS NOT NULL)
SELECT line_id, file_name, line_no, prev - time_ns AS behind_ns FROM o WHERE prev > time_ns
"""

ERROR_INCIDENTS_SQL = TIMED_LINES + r"""
, x AS (SELECT host, line_id, event_ts, lag(event_ts) OVER (PARTITION BY host ORDER BY event_ts, line_id) AS prev
        FROM e WHERE contains(t2, 'ERROR')),
y AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host ORDER BY event_ts, line_id) AS inc FROM x)
SELECT host, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_errors FROM y GROUP BY host, inc HAVING count(*) >= 3
"""

ERROR_SPIKE_MINUTES_SQL = TIMED_LINES + r"""
, m AS (SELECT host, event_date, date_trunc('minute', event_ts) AS minute_ts, count(*) AS n_errors FROM e WHERE contains(t2, 'ERROR') GROUP BY 1, 2, 3),
dm AS (SELECT *, sum(n_errors) OVER (PARTITION BY host, event_date) / 1440.0 AS day_mean FROM m)
SELECT host, minute_ts, n_errors, day_mean FROM dm WHERE n_errors >= 3 AND n_errors >= 3 * day_mean
"""

INCIDENT_MINUTE_FEATURES_SQL = TIMED_LINES + r"""
, mf AS (SELECT host, date_trunc('minute', event_ts) AS minute_ts, count(*) AS n_lines,
               count(*) FILTER (WHERE contains(t2, 'ERROR')) AS n_errors, count(*) FILTER (WHERE t2 = 'WARN') AS n_warn,
               count(DISTINCT t1) AS n_threads FROM e GROUP BY 1, 2)
SELECT m.mark_id, m.host, m.minute_ts, m.is_incident, coalesce(mf.n_lines, 0) AS n_lines, coalesce(mf.n_errors, 0) AS n_errors,
       coalesce(mf.n_warn, 0) AS n_warn, coalesce(mf.n_threads, 0) AS n_threads
FROM incident_marks m LEFT JOIN mf ON m.host = mf.host AND m.minute_ts = mf.minute_ts
"""

ARCHIVE_RETENTION_CANDIDATES_SQL = r"""
WITH f AS (SELECT * FROM log_files WHERE lower(trim(status)) <> 'deleted'),
a AS (SELECT file_name, host, log_date, 'age' AS reason FROM f WHERE DATE '2027-02-25' - log_date > 100),
k AS (SELECT *, sum(coalesce(size_bytes, 0)) OVER (PARTITION BY host ORDER BY log_date DESC, roll_index DESC, file_name DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
      FROM f WHERE NOT (DATE '2027-02-25' - log_date > 100)),
s AS (SELECT *, max(CASE WHEN total > 5368709120 THEN 1 ELSE 0 END) OVER (PARTITION BY host ORDER BY log_date DESC, roll_index DESC, file_name DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS over FROM k)
SELECT file_name, host, log_date, reason FROM a
UNION ALL SELECT file_name, host, log_date, 'size' FROM s WHERE over = 1
"""

MULTI_INTERVAL_QUALIFYING = TOKENIZED_LINES + r"""
, rq AS (SELECT r.*, s.time_ns AS start_ns, e2.time_ns AS end_ns FROM interval_requests r,
         LATERAL (SELECT CASE WHEN regexp_matches(r.start_text, '^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?$') THEN
            ((CAST(substr(r.start_text, 1, 2) AS BIGINT) * 60 + CAST(substr(r.start_text, 4, 2) AS BIGINT)) * 60
              + CASE WHEN length(r.start_text) >= 8 THEN CAST(substr(r.start_text, 7, 2) AS BIGINT) ELSE 0 END) * 1000000000
            + CASE WHEN length(r.start_text) >= 10 THEN CAST(rpad(substr(r.start_text, 10), 9, '0') AS BIGINT) ELSE 0 END END AS time_ns) s,
         LATERAL (SELECT CASE WHEN regexp_matches(r.end_text, '^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?$') THEN
            ((CAST(substr(r.end_text, 1, 2) AS BIGINT) * 60 + CAST(substr(r.end_text, 4, 2) AS BIGINT)) * 60
              + CASE WHEN length(r.end_text) >= 8 THEN CAST(substr(r.end_text, 7, 2) AS BIGINT) ELSE 0 END) * 1000000000
            + CASE WHEN length(r.end_text) >= 10 THEN CAST(rpad(substr(r.end_text, 10), 9, '0') AS BIGINT) ELSE 0 END END AS time_ns) e2),
q AS (SELECT rq.request_id, g.line_id, g.t2 AS level, g.t0 FROM g JOIN rq
      ON g.n >= 6 AND g.time_ns > rq.start_ns AND g.time_ns < rq.end_ns AND rq.start_ns < rq.end_ns
     AND regexp_matches(g.t5, rq.pattern)
     AND (rq.level_text IS NULL OR contains(g.t2, rq.level_text))
     AND (rq.host IS NULL OR g.host = rq.host)
     AND (rq.log_date IS NULL OR g.event_date = rq.log_date))
"""

MULTI_INTERVAL_LEVEL_DISTRIBUTION_SQL = MULTI_INTERVAL_QUALIFYING + "SELECT request_id, level, count(*) AS n_lines FROM q GROUP BY 1, 2"

MULTI_INTERVAL_ERROR_SECONDS_SQL = MULTI_INTERVAL_QUALIFYING + r"""
, s AS (SELECT request_id, split_part(t0, '.', 1) AS time_second, count(*) AS n_lines FROM q GROUP BY 1, 2)
SELECT request_id, time_second, n_lines,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY n_lines DESC, time_second) AS INTEGER) AS position FROM s
"""

MULTI_PATTERN_LONGEST_MESSAGE_SQL = TOKENIZED_LINES + r"""
SELECT r.request_id, g.t2 AS level, count(*) AS n_lines, max(length(g.t5)) AS max_length
FROM g JOIN interval_requests r ON g.n >= 6 AND regexp_matches(g.t5, r.pattern) GROUP BY 1, 2
"""

LATE_LINES_SQL = TIMED_LINES + r"""
SELECT line_id, host, event_ts, ingest_ts, (epoch_us(ingest_ts) - epoch_us(event_ts)) // 1000 AS delay_ms
FROM e WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 600000000
"""

ON_TIME_ERRORS_PER_SECOND_SQL = TIMED_LINES + r"""
SELECT host, date_trunc('second', event_ts) AS window_start, count(*) AS n_errors FROM e
WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 600000000 AND contains(t2, 'ERROR') GROUP BY 1, 2
"""

ON_TIME_SLIDING_ERROR_RATE_SQL = TIMED_LINES + r"""
, x AS (SELECT host, contains(t2, 'ERROR') AS err,
               make_timestamp((epoch_us(event_ts) // 10000000) * 10000000 - k * 10000000) AS window_start
        FROM e, generate_series(0, 5) AS gs(k)
        WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 600000000)
SELECT host, window_start, count(*) AS n_lines, count(*) FILTER (WHERE err) AS n_errors,
       count(*) FILTER (WHERE err) / count(*) AS error_rate FROM x GROUP BY 1, 2
"""

ON_TIME_THREAD_SESSIONS_SQL = TIMED_LINES + r"""
, x AS (SELECT host, substr(t1, 2, length(t1) - 2) AS thread, line_id, event_ts,
               lag(event_ts) OVER (PARTITION BY host, substr(t1, 2, length(t1) - 2) ORDER BY event_ts, line_id) AS prev
        FROM e WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 600000000),
y AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 SECOND THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host, thread ORDER BY event_ts, line_id) AS sid FROM x)
SELECT host, thread, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 SECOND AS session_end, count(*) AS n_lines
FROM y GROUP BY host, thread, sid
"""

DEDUP_LINES_SQL = r"""
SELECT line_id, min(ingest_ts) AS first_ingest_ts, any_value(value) AS value, count(*) AS n_deliveries FROM log_lines GROUP BY 1
"""

PARSED_LOG_TABLE_SQL = TOKENIZED_LINES + r"""
SELECT line_id, host, file_name, line_no, ingest_ts, event_date, t0 AS time_text, time_ns,
       substr(t1, 2, length(t1) - 2) AS thread, t2 AS level, t3 AS logger, t5 AS message_token, msg AS message
FROM w
"""

UPSERTED_LOGS_SQL = TOKENIZED_LINES + "SELECT line_id, ingest_ts, time_ns, t2 AS level, msg AS message FROM w"

CSV_REPORT_LINES_SQL = TOKENIZED_LINES + r"""
SELECT CASE WHEN regexp_matches(t2, '[,"\r\n]') THEN '"' || replace(t2, '"', '""') || '"' ELSE t2 END || ',' || CAST(count(*) AS VARCHAR) AS line
FROM g WHERE n >= 3 GROUP BY t2
"""

TSV_REPORT_LINES_SQL = ERROR_SECONDS_SQL.replace(
    "SELECT time_second, n_lines, CAST(row_number() OVER (ORDER BY n_lines DESC, time_second) AS INTEGER) AS position FROM s",
    "SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, time_second) AS INTEGER) AS position, time_second || chr(9) || CAST(n_lines AS VARCHAR) AS line FROM s",
)

SORT_REPORT_BY_COUNT_TEXT_SQL = SCANNED_REPORT_ROWS + r"""
SELECT *, CAST(row_number() OVER (PARTITION BY report_id ORDER BY CAST(n_lines AS VARCHAR) COLLATE C DESC, key COLLATE C, line_no) AS INTEGER) AS position FROM r
"""

MULTILINE_RECORDS_SQL = TOKENIZED_LINES + r"""
, c AS (SELECT DISTINCT line_id, file_name, line_no, value FROM log_lines WHERE file_name IS NOT NULL),
cc AS (SELECT *, rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS ctv,
              coalesce(value IS NOT NULL AND rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
                       AND (regexp_matches(value, '^[\t\n\v\f\r ]') OR starts_with(value, 'Caused by:')), false) AS cont FROM c),
a AS (SELECT *, last_value(CASE WHEN NOT cont THEN line_id END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY line_no NULLS LAST, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor
      FROM cc)
SELECT h.line_id AS head_line_id, h.file_name, CAST(1 + count(*) AS INTEGER) AS n_lines,
       h.tv || chr(10) || string_agg(a.ctv, chr(10) ORDER BY a.line_no NULLS LAST, a.line_id) AS text
FROM w h JOIN a ON a.cont AND a.anchor = h.line_id WHERE h.file_name IS NOT NULL
GROUP BY h.line_id, h.file_name, h.tv
"""

VALIDATE_LEVEL_RANGES_SQL = r"""
WITH n AS (SELECT DISTINCT run_id, upper(trim(level)) AS level,
                  CASE WHEN hi IS NULL THEN lo ELSE least(lo, hi) END AS lo, CASE WHEN hi IS NULL THEN NULL ELSE greatest(lo, hi) END AS hi
           FROM level_ranges),
s AS (SELECT *, max(hi) OVER (PARTITION BY run_id ORDER BY lo, hi NULLS FIRST, level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM n),
o AS (SELECT DISTINCT a.run_id FROM n a JOIN n b ON a.run_id = b.run_id
      AND (a.level, a.lo, a.hi) IS DISTINCT FROM (b.level, b.lo, b.hi)
      AND greatest(a.lo, b.lo) < least(a.hi, b.hi)),
r AS (SELECT run_id, count(*) AS n_ranges, bool_or(hi IS NULL OR lo IS NULL) AS missing,
             sum(CASE WHEN hi IS NOT NULL THEN greatest(least(hi, 1.0) - greatest(greatest(lo, 0.0),
                 CASE WHEN prev IS NULL THEN 0.0 ELSE least(greatest(prev, 0.0), 1.0) END), 0.0) END) AS covered
      FROM s GROUP BY 1)
SELECT r.run_id, CAST(n_ranges AS INTEGER) AS n_ranges, least(coalesce(covered, 0.0), 1.0) AS covered,
       NOT missing AND o.run_id IS NULL AS valid,
       CASE WHEN missing THEN 'missing_bound' WHEN o.run_id IS NOT NULL THEN 'overlap' END AS reason
FROM r LEFT JOIN o ON r.run_id = o.run_id
"""

VALIDATE_GENERATOR_SETTINGS_SQL = r"""
WITH s AS (
  SELECT run_id, rand_init,
         CAST(greatest(coalesce(min_string, 10), 10) AS INTEGER) AS min_len,
         CAST(coalesce(max_string, 50) AS INTEGER) AS len_span,
         coalesce(pattern, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS pattern,
         CASE WHEN frequency IS NULL OR isnan(frequency) THEN 0.05 ELSE frequency END AS frequency,
         CAST(coalesce(time_period_ms, 1000) AS INTEGER) AS period_ms,
         coalesce(max_count, 0) AS mc, coalesce(duration_minutes, 0) AS dur
  FROM synth_runs),
p AS (SELECT *, regexp_full_match(pattern, '^(?:(?:(?:[^\[\](){}|*+?.\\^$]|\\.)|\[(?:[^\]\\\[^]|\\.)(?:[^\]\\\[]|\\.)*\])+|\((?:(?:(?:[^\[\](){}|*+?.\\^$]|\\.)|\[(?:[^\]\\\[^]|\\.)(?:[^\]\\\[]|\\.)*\])+)(?:\|(?:(?:[^\[\](){}|*+?.\\^$]|\\.)|\[(?:[^\]\\\[^]|\\.)(?:[^\]\\\[]|\\.)*\])+)*\))\{[0-9]+(?:,[0-9]+)?\}')
                AND TRY_CAST(regexp_extract(pattern, '\{([0-9]+)(,[0-9]+)?\}$', 1) AS BIGINT)
                    <= coalesce(TRY_CAST(regexp_extract(pattern, ',([0-9]+)\}$', 1) AS BIGINT),
                                TRY_CAST(regexp_extract(pattern, '\{([0-9]+)(,[0-9]+)?\}$', 1) AS BIGINT)) AS ok
      FROM s),
q AS (SELECT *, CASE WHEN period_ms < 0 THEN 'negative_period'
                     WHEN period_ms = 0 AND mc <= 0 AND dur > 0 THEN 'zero_period'
                     WHEN NOT coalesce(ok, false) THEN 'unsupported_pattern'
                     WHEN rand_init IS NULL THEN 'missing_seed' END AS reason FROM p)
SELECT run_id, min_len, len_span, pattern, frequency, period_ms,
       CASE WHEN reason IS NULL THEN CASE WHEN mc > 0 THEN mc WHEN dur > 0 AND period_ms > 0 THEN (dur * 60000) // period_ms ELSE 0 END END AS n_rows,
       reason IS NULL AS valid, reason
FROM q
"""

MALFORMED_REASON_COUNTS_SQL = "SELECT host, reason, count(*) AS n_lines FROM (" + QUARANTINE_MALFORMED_LINES_SQL + ") GROUP BY 1, 2"

THREAD_SESSIONS_SQL = ON_TIME_THREAD_SESSIONS_SQL.replace("FROM e WHERE epoch_us(ingest_ts) - epoch_us(event_ts) <= 600000000)", "FROM e)")

LOST_LINE_RANGES_SQL = r"""
WITH n AS (SELECT DISTINCT file_name, line_no FROM log_lines WHERE file_name IS NOT NULL AND line_no >= 1),
g AS (SELECT *, lag(line_no, 1, 0) OVER (PARTITION BY file_name ORDER BY line_no) AS before FROM n)
SELECT file_name, before + 1 AS first_missing, line_no - 1 AS last_missing FROM g WHERE line_no - before > 1
"""

FLEET_OUTAGES_SQL = "WITH i AS (" + ERROR_INCIDENTS_SQL + r"""),
p AS (SELECT *, max(end_ts) OVER (ORDER BY start_ts, host ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM i),
o AS (SELECT *, sum(CASE WHEN reached >= start_ts THEN 0 ELSE 1 END) OVER (ORDER BY start_ts, host ROWS UNBOUNDED PRECEDING) AS outage FROM p)
SELECT min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(DISTINCT coalesce('h' || host, '')) AS n_hosts, count(*) AS n_incidents,
       CAST(sum(n_errors) AS BIGINT) AS n_errors
FROM o GROUP BY outage HAVING count(DISTINCT coalesce('h' || host, '')) > 1
"""

ERROR_CASCADES_SQL = TIMED_LINES + r"""
, x AS (SELECT line_id, host, event_ts, t3 AS logger FROM e WHERE contains(t2, 'ERROR')),
p AS (SELECT DISTINCT a.line_id, a.logger, b.logger AS next_logger FROM x a JOIN x b
      ON a.host IS NOT DISTINCT FROM b.host AND a.logger <> b.logger AND b.event_ts > a.event_ts AND b.event_ts <= a.event_ts + INTERVAL 60 SECOND),
n AS (SELECT logger, count(*) AS n_errors FROM x GROUP BY 1)
SELECT logger, next_logger, n_errors, count(*) AS n_followed FROM p JOIN n USING (logger) GROUP BY 1, 2, 3
"""

ERROR_GROUP_DIGEST_SQL = TIMED_LINES + r"""
, c AS (SELECT DISTINCT line_id, file_name, line_no, value, rtrim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tv
        FROM log_lines WHERE file_name IS NOT NULL AND line_no IS NOT NULL),
cc AS (SELECT *, coalesce(tv <> '' AND (regexp_matches(value, '^[\t\n\v\f\r ]') OR starts_with(value, 'Caused by:')), false) AS cont FROM c),
a AS (SELECT *, last_value(CASE WHEN NOT cont THEN line_id END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head FROM cc),
r AS (SELECT head AS line_id, regexp_extract(tv, '^[\t\n\v\f\r ]+at ([^(]*)', 1) AS origin FROM a WHERE cont AND regexp_matches(tv, '^[\t\n\v\f\r ]+at ')
      QUALIFY row_number() OVER (PARTITION BY head ORDER BY line_no, a.line_id) = 1),
x AS (SELECT event_date, host, origin, regexp_replace(regexp_replace(msg,
               '\b([0-9]+[a-fA-F]|[a-fA-F]+[0-9])[0-9a-fA-F]*\b', '<HEX>', 'g'), '[0-9]+', '<NUM>', 'g') AS template
      FROM e LEFT JOIN r USING (line_id) WHERE contains(t2, 'ERROR')),
day AS (SELECT event_date, template, origin, count(*) AS n_errors, count(DISTINCT coalesce('h' || host, '')) AS n_hosts FROM x GROUP BY 1, 2, 3)
SELECT *, min(event_date) OVER (PARTITION BY template, origin) AS first_date FROM day
"""
