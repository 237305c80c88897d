"""URL rules on odd URLs, and what the trees learn from labelled ones."""

import pytest
from pyspark.sql import functions as F

from loglens.llm import url_filter

SCHEMA = "page_id long, url string, host int, rule int, part string"


def _pages(spark, urls):
    return spark.createDataFrame([(k, u, 1, 2, "x") for k, u in enumerate(urls)], SCHEMA)


@pytest.mark.parametrize(
    "url,host,path,rule",
    [
        ("https://Blog.Example.COM/en/1?a=b", "blog.example.com", "/en/1", "example.com/en/"),
        ("https://www.example.com/en/#top", "www.example.com", "/en/", "www.example.com/en/"),
        ("http://a.www.example.com/en/x", "a.www.example.com", "/en/x", "www.example.com/en/"),
        ("http://myexample.com/en/x", "myexample.com", "/en/x", "com/"),
        ("http://example.com", "example.com", "", None),
        ("http://a.net/es", "a.net", "/es", None),
        ("http://net/fr/\n1", "net", "/fr/\n1", "net/fr/"),
        ("x://y://net/es/", "y:", "//net/es/", None),
        ("//example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_parts_and_rules(spark, url, host, path, rule):
    row = url_filter.with_rule(url_filter.with_parts(_pages(spark, [url]).select("page_id", "url")), url_filter.RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.ruled == {None: None, "com/": "allow", "www.example.com/en/": "allow"}.get(rule, "block")


def test_trees_judge_what_no_rule_decides(spark):
    """Made-up hosts: blocked ones have long numbers and many parameters."""
    good = [f"http://site{k % 7}.com/a/page{k}" for k in range(150)]
    bad = [f"http://x{k * 7919}-{k * 104729}.net/{k * 31337}?a={k}&b={k * 3}&c=1" for k in range(150)]
    new = ["http://other.org/a/page3", "http://x8812731-99128311.org/8812731?a=4&b=12&c=1"]
    got = url_filter.filter_urls(_pages(spark, [*good, *bad, *new, new[0], None]).repartition(3), (("allow", "com/"), ("block", "net/"))).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["allow"] * 150 + ["block"] * 150 + ["allow", "block", "allow"] + [got[-1].verdict]
    assert got[-1].verdict in ("allow", "block") and [r.rule for r in got[300:]] == [None] * 4


def test_examples_of_one_kind_or_none(spark):
    pages = _pages(spark, [f"http://a{k}.com/" for k in range(20)] + ["http://b.org/"])
    verdict = lambda rules, rows=pages: {r.verdict for r in url_filter.filter_urls(rows, rules).collect()}
    assert verdict((("block", "com/"),)) == {"block"} and verdict((("allow", "com/"),)) == {"allow"} == verdict(())
    assert url_filter.filter_urls(pages.filter(F.lit(False))).count() == 0
