"""Filters on a clustered log table find what a full scan finds and read few files."""

import datetime as dt

from loglens.operators import parse
from loglens.plans import clustered_log
from loglens.plans.clustered_log import Range
from loglens.sources import tables


def test_filters_find_every_line_in_few_files(spark, sf_small, tmp_path):
    recs = parse.log_records(tables.read_log_lines(spark, sf_small)).where("well_formed")
    recs = parse.once(recs.select("line_id", "host", "event_ts", "level", "message"))
    # Made-up lines without a host or a date.
    extra = spark.createDataFrame([(-1, None, None, "ERROR", "x"), (-2, "a", None, None, None)], recs.schema)
    recs = recs.unionByName(extra)
    path = str(tmp_path / "clustered")
    clustered_log.write_clustered(recs, path, least_files=64)
    rows = recs.collect()
    everything, n_read, n_files = clustered_log.read_clustered(spark, path)
    assert sorted(r.line_id for r in everything.collect()) == sorted(r.line_id for r in rows) and n_read == n_files > 32
    day = max(r.event_ts for r in rows if r.event_ts).replace(hour=0, minute=0, second=0, microsecond=0)
    host = min(r.host for r in rows if r.host and r.host != "a")
    ranges = [Range("host", host, host), Range("event_ts", day, day + dt.timedelta(days=1)), Range("level", "ERROR", "ERROR")]
    for own, share in [(ranges[:1], 0.7), (ranges[1:2], 0.5), (ranges[2:], 0.7), (ranges, 0.2), ([Range("host", "~", "~")], 0)]:
        found, n_read, n_files = clustered_log.read_clustered(spark, path, *own)
        want = {r.line_id for r in rows if all(r[k] is not None and low <= r[k] <= high for k, low, high in own)}
        assert {r.line_id for r in found.collect()} == want
        assert n_read <= share * n_files
