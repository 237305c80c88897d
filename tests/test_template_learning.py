"""Templates are learned from made-up log messages whose templates are known."""

import random

from loglens.plans import template_learning

NAMES = ["alice", "bob", "chen", "dora", "emil", "fatou", "goran", "hana", "ines", "juri", "kofi", "lena"]
PLANTED = [
    ("user <*> logged in from <NUM>.<NUM>", lambda name, n: f"user {name} logged in from 10.{n}"),
    ("mail of <*> moved to trash", lambda name, n: f"mail of {name} moved to trash"),
    ("disk sd<NUM> is full again today", lambda name, n: f"disk sd{n} is full again today"),
    ("queue <*> holds <NUM> jobs", lambda name, n: f"queue {name}-jobs holds {n} jobs"),
    ("door opened", lambda name, n: "door opened"),
    ("door closed", lambda name, n: "door closed"),
    ("cache <*> cleared by <*>", lambda name, n: f"cache {NAMES[n % 12]} cleared by {name}"),
]


def test_planted_templates_are_found(spark):
    draw, rows = random.Random(4), []
    for template, message in PLANTED:
        rows += [(message(draw.choice(NAMES), draw.randrange(1000)), template) for _ in range(400)]
    # Lines of random characters, all different.
    rows += [(" ".join("".join(draw.choices("abcxyz#;", k=9)) for _ in range(2)), "<*> <*>") for _ in range(300)]
    draw.shuffle(rows)
    lines = spark.createDataFrame([(k, m, t) for k, (m, t) in enumerate([*rows, (None, None), ("", "")])], "line_id long, message string, planted string")
    got = template_learning.line_templates(lines).collect()
    assert len(got) == len(rows) + 2 and len({r.line_id for r in got}) == len(got)
    assert [r for r in got if r.template != r.planted] == []


def test_no_lines_have_no_templates(spark):
    assert template_learning.line_templates(spark.createDataFrame([], "line_id long, message string")).count() == 0


def test_every_line_of_the_table_has_a_template(spark, sf_tiny):
    rows = {r.template: r for r in template_learning.learned_message_templates(spark, sf_tiny).collect()}
    assert None not in rows and {"config reloaded", "heartbeat ok", "queue depth <NUM>", "session <*> expired"} <= set(rows)
