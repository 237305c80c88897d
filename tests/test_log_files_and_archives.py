"""Raw files, the merged log, and the archives, compared with plain computations over the same lines."""

import datetime as dt
import glob
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from loglens.operators import parse
from loglens.plans import archive_search, fleet_log, weekly_stats
from loglens.sources import tables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return tables.read_log_lines(spark, odd_dir).dropDuplicates(["line_id"]).collect()


@pytest.fixture(scope="module")
def parsed(spark, odd_dir):
    return parse.parsed_log_table(tables.read_log_lines(spark, odd_dir)).collect()


def test_lines_are_numbered_across_pieces_of_files(spark, tmp_path):
    """Made-up files with carriage returns, empty lines, no last line feed, and names that URLs encode."""
    texts = {"logs/a+b/app 1.log": "x\r\n\n y\t\n" * 400, "logs/z/app.log": "one\ntwo", "other.log": "é\n" * 300, "logs/z/empty.log": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = tables.read_log_files(spark, str(tmp_path)).collect()
        assert sorted(map(tuple, tables.read_log_files(spark, str(tmp_path)).collect())) == sorted(map(tuple, rows))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(name, k): line for name, text in texts.items() for k, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text}
    assert {(r.file_name, r.line_no): r.value for r in rows} == want and len({r.line_id for r in rows}) == len(rows) == len(want)
    assert {r.file_name: r.host for r in rows} == {"logs/a+b/app 1.log": "a+b", "logs/z/app.log": "z", "other.log": None}


def test_merged_log_is_in_order_and_in_files(spark, odd_dir, lines, parsed, tmp_path):
    times, rows = {r.line_id: r.time_ns for r in parsed}, []
    for file_name in {r.file_name for r in lines if r.file_name}:
        day = re.search(r"app\.(\d{4}-\d\d-\d\d)\.\d+\.log$", file_name)
        now = start = dt.datetime.fromisoformat(day[1])
        own = sorted((r for r in lines if r.file_name == file_name), key=lambda r: (r.line_no is None, r.line_no, r.line_id))
        for place, row in enumerate(own):
            now = start + dt.timedelta(microseconds=times[row.line_id] // 1000) if row.line_id in times else now
            rows.append((now, file_name, place, row))
    rows.sort(key=lambda x: x[:3])
    merged = fleet_log.merge_fleet_log(spark, odd_dir, str(tmp_path / "merged"))
    assert {r.line_id: (r.position, r.event_ts, r.value) for r in merged.collect()} == {x[3].line_id: (k, x[0], x[3].value) for k, x in enumerate(rows, 1)}
    fleet_log.write_merged(merged, str(tmp_path / "small"), 200_000)
    for folder, most in (("merged", 20 << 20), ("small", 200_000)):
        files = sorted(glob.glob(str(tmp_path / folder / "part=*" / "*.txt")))
        assert all(os.path.getsize(f) <= most for f in files) and (len(files) > 5) == (folder == "small")
        assert b"".join(open(f, "rb").read() for f in files) == "".join((x[3].value or "") + "\n" for x in rows).encode()


def test_search_finds_what_a_full_scan_finds(spark, lines, tmp_path):
    texts = (*archive_search.SEARCHES, "é", "at com.", "no such text", "%_\\")
    stored = parse.once(spark.createDataFrame([(r.line_id, r.value) for r in lines if r.value is not None], archive_search.LINES_SCHEMA))
    archive_search.write_searchable(stored, str(tmp_path / "archive"), lines_per_file=1_000)
    found, report = archive_search.search_archive(spark, str(tmp_path / "archive"), texts)
    want = sorted((t, r.line_id, r.value) for t in texts for r in lines if r.value is not None and t in r.value)
    assert sorted(map(tuple, found.collect())) == want
    read = {r.search_text: r.n_read / r.n_files for r in report.collect()}
    assert read["no such text"] == 0 and 0 < read["segment 777"] <= 0.3 and read["é"] == 1


def test_weekly_figures_from_daily_sketches(spark, odd_dir, parsed, tmp_path):
    got = {(r.event_date, r.level): r for r in weekly_stats.weekly_message_stats(spark, odd_dir, str(tmp_path / "sketches")).collect()}
    dated = [r for r in parsed if r.event_date]
    days, want = {r.event_date for r in dated}, {}
    for r in dated:
        for day in days:
            if 0 <= (day - r.event_date).days < 7:
                want.setdefault((day, r.level), []).append(r.message)
    assert set(got) == set(want)
    for key, messages in want.items():
        row, lengths, n = got[key], [len(m) for m in messages], len(messages)
        assert row.n_lines == n and abs(row.est_distinct / len(set(messages)) - 1) < 0.05
        for q, value in ((0.5, row.p50), (0.99, row.p99)):
            assert sum(x < value for x in lengths) <= (q + 0.01) * n and sum(x <= value for x in lengths) >= (q - 0.01) * n


def test_a_new_day_leaves_the_others_alone(spark, odd_dir, tmp_path):
    path, lines = str(tmp_path / "sketches"), tables.read_log_lines(spark, odd_dir)
    early = lines.where("file_name LIKE '%app.2026-11-1%'")
    weekly_stats.store_days(early, path)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/event_date=*/*.parquet")}
    weekly_stats.store_days(lines.where("file_name LIKE '%app.2026-11-20%'"), path)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/event_date=*/*.parquet")}
    assert before.items() < after.items() and len({os.path.dirname(f) for f in after}) == len({os.path.dirname(f) for f in before}) + 1


def test_merged_log_is_stored_once(spark, odd_dir, tmp_path):
    files = fleet_log.merge_fleet_log(spark, odd_dir, str(tmp_path / "merged")).inputFiles()
    assert files and not any("log_lines" in f for f in files)


def test_numbering_raw_lines_moves_no_text(spark, tmp_path):
    (tmp_path / "app.log").write_text("a\nb\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = tables.read_log_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_index_holds_sequences_within_lines():
    places = lambda *values: set(np.flatnonzero(_held(*values)).tolist())
    assert len(places("abc", "de", "", "fg")) == 1 and len(places("abcde")) == 4
    assert places("Zoë was here", "x") == places("Zoë was here") and not places("ab", "cd")


def _held(*values):
    held = np.zeros(archive_search.FILTER_BITS, bool)
    archive_search.mark_places(pa.array(["cut off", *values])[1:], held)
    return held


def test_search_finds_the_end_of_a_long_line(spark, tmp_path):
    """A made-up line of two million characters."""
    stored = spark.createDataFrame([(1, "x" * 2_000_000 + " the end"), (2, "short")], archive_search.LINES_SCHEMA)
    archive_search.write_searchable(stored, str(tmp_path / "archive"), lines_per_file=1)
    found, _ = archive_search.search_archive(spark, str(tmp_path / "archive"), ("the end",))
    assert [r.line_id for r in found.collect()] == [1]
