"""loglens: log analytics on Spark.

Parses delivered application log lines into typed DataFrames, filters them by
time of day, level and regular expression, reports counts and extremes per
level, second, host, thread and logger, writes delimited reports and
day-partitioned archives, generates reproducible synthetic log data sets and
runs the same parsing continuously over a stream.  Everything is expressed with
the DataFrame API so that Catalyst plans it and the work scales with the
cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
