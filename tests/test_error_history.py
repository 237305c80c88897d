"""Rate changes, root loggers and precursors against brute force on small made-up data."""

import itertools
import os
import random

import numpy as np
import pytest

from loglens.plans import error_analyses, error_history

HALF_HOUR = error_history.LEAD_UP_US


def _cheapest(counts):
    """All divisions of a short series, in the order that decides ties."""
    penalty, options = max(5, -(-sum(counts) // len(counts))), []
    for size in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), size):
            edges = [0, *cuts, len(counts)]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum(abs(x - sorted(p)[len(p) // 2]) for x in p) + penalty for p in parts)
            options.append((cost, len(parts), edges[-2::-1], [(a, b - 1) for a, b in zip(edges, edges[1:])]))
    return min(options)[3]


def test_periods_are_the_cheapest_division():
    draw = random.Random(4)
    for _ in range(150):
        counts = [draw.choice([0, 1, 5, 9, 10, 40]) for _ in range(draw.randrange(1, 10))]
        assert error_history.steady_periods(np.array(counts)) == _cheapest(counts), counts


def test_every_host_and_day_is_in_one_period(spark, data_root):
    rows = error_history.error_rate_shifts(spark, os.path.join(data_root, "odd")).collect()
    for host in {r.host for r in rows}:
        own = sorted((r.first_date, r.last_date) for r in rows if r.host == host)
        assert (own[0][0], own[-1][1]) == (min(r.first_date for r in rows), max(r.last_date for r in rows))
        assert all((b[0] - a[1]).days == 1 for a, b in zip(own, own[1:]))


def _ranks(links):
    names = sorted({x for a, b, _ in links for x in (a, b)})
    at, size = {x: k for k, x in enumerate(names)}, len(names)
    matrix = np.zeros((size, size))
    for a, b, n in links:
        matrix[at[a], at[b]] += n
    matrix = np.where(matrix.sum(axis=0) > 0, matrix / np.maximum(1, matrix.sum(axis=0)), 1 / size)
    return dict(zip(names, np.linalg.solve(np.eye(size) - 0.85 * matrix, np.full(size, 0.15 / size))))


@pytest.mark.parametrize("links", [[("a", "b", 3)], [("a", "b", 1), ("b", "a", 5), ("c", "a", 5)], [(f"l{k}", f"l{k * 7 % 12}", k + 1) for k in range(1, 12) if k != k * 7 % 12]])
def test_root_ranks_solve_their_equation(spark, links):
    got = error_history.rank_roots(spark.createDataFrame(links, "logger string, next_logger string, n_followed long"))
    assert {r.logger: r.root_rank for r in got.collect()} == pytest.approx(_ranks(links), rel=1e-3)


def test_root_ranks_of_the_logs(spark, data_root):
    links = [(r.logger, r.next_logger, r.n_followed) for r in error_analyses.error_cascades(spark, os.path.join(data_root, "odd")).collect()]
    got = error_history.cascade_root_loggers(spark, os.path.join(data_root, "odd"))
    assert {r.logger: r.root_rank for r in got.collect()} == pytest.approx(_ranks(links), rel=1e-3)
    assert error_history.rank_roots(spark.createDataFrame([], "logger string, next_logger string, n_followed long")).count() == 0


def test_precursors_match_a_look_at_every_mark(spark):
    draw = random.Random(6)
    events = {(f"h{draw.randrange(3)}", draw.randrange(0, 8 * HALF_HOUR, HALF_HOUR // 20), draw.choice("abcd")) for _ in range(400)}
    marks = [(k, f"h{k % 3}", draw.randrange(0, 8 * HALF_HOUR, HALF_HOUR // 30), draw.choice([0, 0, 0, 1, None])) for k in range(60)]
    counts, totals = {0: {}, 1: {}}, {0: 0, 1: 0}
    for _, host, us, kind in marks:
        lead_up = lambda t: us - HALF_HOUR <= t < us
        if kind is None or any(h == host and i == 1 and lead_up(t) for _, h, t, i in marks):
            continue
        totals[kind] += 1
        own = [(t, x) for h, t, x in events if h == host and lead_up(t)]
        found = {" ".join(x for _, x in s) for n in (1, 2, 3) for s in itertools.product(own, repeat=n) if all(a[0] < b[0] for a, b in zip(s, s[1:]))}
        for sequence in found:
            counts[kind][sequence] = counts[kind].get(sequence, 0) + 1
    want = {s: (n, counts[0].get(s, 0)) for s, n in counts[1].items() if n >= 0.05 * totals[1] and n / totals[1] > counts[0].get(s, 0) / totals[0]}
    frames = spark.createDataFrame(sorted(events), "host string, us long, logger string"), spark.createDataFrame(marks, "mark_id long, host string, us long, is_incident int")
    assert {r.sequence: (r.n_incident, r.n_normal) for r in error_history.precursor_sequences(*frames).collect()} == want and want


def test_precursors_keep_no_row_for_each_mark_and_sequence(spark, monkeypatch):
    """Twenty hosts with the same twelve loggers, one after the other: 298 sequences, which all marks have."""
    kept, keep = [], error_history.reliable_checkpoint
    monkeypatch.setattr(error_history, "reliable_checkpoint", lambda df: kept.append(keep(df)) or kept[-1])
    events = [(f"h{k}", at, f"l{at}") for k in range(20) for at in range(12)]
    marks = [(k, f"h{k}", 100, 1) for k in range(20)]
    frames = spark.createDataFrame(events, "host string, us long, logger string"), spark.createDataFrame(marks, "mark_id long, host string, us long, is_incident int")
    assert {(r.n_incident, r.n_normal) for r in error_history.precursor_sequences(*frames).collect()} == {(20, 0)}
    assert max(df.count() for df in kept) == 20 * 12
