"""Missing line numbers on made-up deliveries."""

from loglens.plans import timelines
from loglens.sources.tables import LOG_LINES


def test_lost_line_ranges(spark, tmp_path):
    far = 3 * timelines.LINE_BUCKET
    numbers = {"a": [1, 2, 2, 5, None, far, far + 2], "whole": [2, 1, 3], "late": [0, -4, 4, 5], "b": [None]}
    rows = [(k, None, name, n, None, None) for name, lines in numbers.items() for k, n in enumerate(lines)]
    spark.createDataFrame([*rows, (9, "h", None, 7, None, "x")], LOG_LINES).write.parquet(str(tmp_path / "log_lines.parquet"))
    got = {tuple(r) for r in timelines.lost_line_ranges(spark, str(tmp_path)).collect()}
    assert got == {("a", 3, 4), ("a", 6, far - 1), ("a", far + 1, far + 1), ("late", 1, 3)}
