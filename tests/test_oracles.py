"""Jobs compared with their reference SQL, run in DuckDB over the same Parquet tables."""

import math

import duckdb
import pytest

from loglens.plans import error_analyses, line_analyses, oracle_sql, report_sorting, reports, requests, storage, synthetic, timelines
from loglens.streaming import jobs as streams, result_tables

TABLES = ["log_lines", "log_files", "report_lines", "incident_marks", "interval_requests", "synth_runs", "level_ranges"]

CASES = [
    ("level_count_report", reports.level_count_report, oracle_sql.LEVEL_COUNTS_SQL),
    ("interval_level_report", reports.interval_level_report, oracle_sql.INTERVAL_LEVEL_COUNTS_SQL),
    ("error_seconds_report", reports.error_seconds_report, oracle_sql.ERROR_SECONDS_SQL),
    ("longest_message_report", reports.longest_message_report, oracle_sql.LONGEST_MESSAGE_WORDS_SQL),
    ("count_by_thread_logger", line_analyses.count_by_thread_logger, oracle_sql.COUNT_BY_THREAD_LOGGER_SQL),
    ("count_per_second", line_analyses.count_per_second, oracle_sql.COUNT_PER_SECOND_SQL),
    ("max_message_length_by_level", line_analyses.max_message_length_by_level, oracle_sql.MAX_MESSAGE_LENGTH_BY_LEVEL_SQL),
    ("host_level_counts", line_analyses.host_level_counts, oracle_sql.HOST_LEVEL_COUNTS_SQL),
    ("daily_level_counts", line_analyses.daily_level_counts, oracle_sql.DAILY_LEVEL_COUNTS_SQL),
    ("filter_error_level", line_analyses.filter_error_level, oracle_sql.FILTER_ERROR_LEVEL_SQL),
    ("filter_message_pattern", line_analyses.filter_message_pattern, oracle_sql.FILTER_MESSAGE_PATTERN_SQL),
    ("filter_time_interval", line_analyses.filter_time_interval, oracle_sql.FILTER_TIME_INTERVAL_SQL),
    ("delivery_duplicate_stats", line_analyses.delivery_duplicate_stats, oracle_sql.DELIVERY_DUPLICATE_STATS_SQL),
    ("logger_level_pivot", line_analyses.logger_level_pivot, oracle_sql.LOGGER_LEVEL_PIVOT_SQL),
    ("distinct_messages_per_level", line_analyses.distinct_messages_per_level, oracle_sql.DISTINCT_MESSAGES_PER_LEVEL_SQL),
    ("file_catalog_reconcile", timelines.file_catalog_reconcile, oracle_sql.FILE_CATALOG_RECONCILE_SQL),
    ("scan_report", report_sorting.scan_report, oracle_sql.SCAN_REPORT_SQL),
    ("sort_report_by_count", report_sorting.sort_report_by_count, oracle_sql.SORT_REPORT_BY_COUNT_SQL),
    ("sort_report_by_key", report_sorting.sort_report_by_key, oracle_sql.SORT_REPORT_BY_KEY_SQL),
    ("sort_report_by_count_text", report_sorting.sort_report_by_count_text, oracle_sql.SORT_REPORT_BY_COUNT_TEXT_SQL),
    ("scan_log_lines", line_analyses.scan_log_lines, oracle_sql.SCAN_LOG_LINES_SQL),
    ("parse_log_lines", line_analyses.parse_log_lines, oracle_sql.PARSE_LOG_LINES_SQL),
    ("quarantine_malformed_lines", line_analyses.quarantine_malformed_lines, oracle_sql.QUARANTINE_MALFORMED_LINES_SQL),
    ("malformed_reason_counts", line_analyses.malformed_reason_counts, oracle_sql.MALFORMED_REASON_COUNTS_SQL),
    ("render_log_lines", line_analyses.render_log_lines, oracle_sql.RENDER_LOG_LINES_SQL),
    ("first_pattern_match", line_analyses.first_pattern_match, oracle_sql.FIRST_PATTERN_MATCH_SQL),
    ("thread_activity_summary", line_analyses.thread_activity_summary, oracle_sql.THREAD_ACTIVITY_SUMMARY_SQL),
    ("errors_per_minute", line_analyses.errors_per_minute, oracle_sql.ERRORS_PER_MINUTE_SQL),
    ("top_error_seconds", line_analyses.top_error_seconds, oracle_sql.TOP_ERROR_SECONDS_SQL),
    ("longest_message_per_logger", line_analyses.longest_message_per_logger, oracle_sql.LONGEST_MESSAGE_PER_LOGGER_SQL),
    ("repeated_line_texts", line_analyses.repeated_line_texts, oracle_sql.REPEATED_LINE_TEXTS_SQL),
    ("message_length_histogram", line_analyses.message_length_histogram, oracle_sql.MESSAGE_LENGTH_HISTOGRAM_SQL),
    ("level_rollup_by_day_host", line_analyses.level_rollup_by_day_host, oracle_sql.LEVEL_ROLLUP_BY_DAY_HOST_SQL),
    ("logger_hierarchy_counts", line_analyses.logger_hierarchy_counts, oracle_sql.LOGGER_HIERARCHY_COUNTS_SQL),
    ("out_of_order_lines", timelines.out_of_order_lines, oracle_sql.OUT_OF_ORDER_LINES_SQL),
    ("error_incidents", timelines.error_incidents, oracle_sql.ERROR_INCIDENTS_SQL),
    ("thread_sessions", timelines.thread_sessions, oracle_sql.THREAD_SESSIONS_SQL),
    ("error_spike_minutes", timelines.error_spike_minutes, oracle_sql.ERROR_SPIKE_MINUTES_SQL),
    ("incident_minute_features", timelines.incident_minute_features, oracle_sql.INCIDENT_MINUTE_FEATURES_SQL),
    ("archive_retention_candidates", timelines.archive_retention_candidates, oracle_sql.ARCHIVE_RETENTION_CANDIDATES_SQL),
    ("multi_interval_level_distribution", requests.multi_interval_level_distribution, oracle_sql.MULTI_INTERVAL_LEVEL_DISTRIBUTION_SQL),
    ("multi_interval_error_seconds", requests.multi_interval_error_seconds, oracle_sql.MULTI_INTERVAL_ERROR_SECONDS_SQL),
    ("multi_pattern_longest_message", requests.multi_pattern_longest_message, oracle_sql.MULTI_PATTERN_LONGEST_MESSAGE_SQL),
    ("stream_late_lines", result_tables.stream_late_lines, oracle_sql.LATE_LINES_SQL),
    ("stream_errors_per_second_window", streams.stream_errors_per_second_window, oracle_sql.ON_TIME_ERRORS_PER_SECOND_SQL),
    ("final_errors_per_second", result_tables.final_errors_per_second, oracle_sql.ON_TIME_ERRORS_PER_SECOND_SQL),
    ("stream_sliding_error_rate", streams.stream_sliding_error_rate, oracle_sql.ON_TIME_SLIDING_ERROR_RATE_SQL),
    ("stream_thread_sessions", streams.stream_thread_sessions, oracle_sql.ON_TIME_THREAD_SESSIONS_SQL),
    ("stream_dedup_lines", result_tables.stream_dedup_lines, oracle_sql.DEDUP_LINES_SQL),
    ("stream_level_counts", result_tables.stream_level_counts, oracle_sql.LEVEL_COUNTS_SQL),
    ("ingest_log_lines", streams.ingest_log_lines, oracle_sql.PARSED_LOG_TABLE_SQL),
    ("stream_ingest_log_lines", streams.stream_ingest_log_lines, oracle_sql.PARSED_LOG_TABLE_SQL),
    ("upsert_parsed_logs", storage.upsert_parsed_logs, oracle_sql.UPSERTED_LOGS_SQL),
    ("write_csv_report", reports.write_csv_report, oracle_sql.CSV_REPORT_LINES_SQL),
    ("write_tsv_report", reports.write_tsv_report, oracle_sql.TSV_REPORT_LINES_SQL),
    ("assemble_multiline_records", timelines.assemble_multiline_records, oracle_sql.MULTILINE_RECORDS_SQL),
    ("lost_line_ranges", timelines.lost_line_ranges, oracle_sql.LOST_LINE_RANGES_SQL),
    ("fleet_outages", error_analyses.fleet_outages, oracle_sql.FLEET_OUTAGES_SQL),
    ("error_cascades", error_analyses.error_cascades, oracle_sql.ERROR_CASCADES_SQL),
    ("error_group_digest", error_analyses.error_group_digest, oracle_sql.ERROR_GROUP_DIGEST_SQL),
    ("validate_level_ranges", synthetic.validate_level_ranges, oracle_sql.VALIDATE_LEVEL_RANGES_SQL),
    ("validate_generator_settings", synthetic.validate_generator_settings, oracle_sql.VALIDATE_GENERATOR_SETTINGS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def run_oracle(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    df = job(spark, folder)
    expected, cols = run_oracle(folder, sql)
    got = df.select(*cols).collect()
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("name", ["errors_per_minute", "top_error_seconds", "thread_activity_summary", "error_incidents", "stream_errors_per_second_window"])
def test_time_jobs_ignore_session_zone(spark, data_root, name):
    """Event times are zone-less; a different session zone must not change any result."""
    job, sql = next((c[1], c[2]) for c in CASES if c[0] == name)
    folder = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        expected, cols = run_oracle(folder, sql)
        got = job(spark, folder).select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert _rows(got) == _rows(expected)
