"""Allowing and blocking URLs by lists of hosts and paths, and by gradient-boosted trees where no list fits.

A rule names a host and the start of a path.  It fits its host and all subdomains; of several that fit,
the longest decides.  URLs that a rule decides are the labelled examples from which the trees learn what
blocked URLs look like.  They see lexical features only: lengths, depth, share of digits, entropy, number
of parameters, and how often labelled URLs with the same host suffix or first folder are blocked.

Everything runs on built-in functions and Spark's own trees.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.running_totals import broadcast_small, kept, uniform

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
# Parts of a URL whose labelled examples are counted: the last labels of the host, and the first folder.
PARTS = ("last_label", "last_two", "last_three", "folder")
LEXICAL = ("length", "host_length", "depth", "digits", "entropy", "parameters", "labels", "hyphens")


class UrlModel(NamedTuple):
    """``trees`` score assembled features; ``parts`` has the share of blocked URLs for each part of a URL."""

    trees: PipelineModel | None
    parts: DataFrame | None
    verdict: str


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty for a null URL or one without ``://``."""
    after = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    rest = pages.withColumn("_rest", F.coalesce(after, F.lit("")))
    host = F.translate(F.regexp_extract("_rest", "^[^/?#]*", 0), UPPER, LOWER)
    return rest.withColumn("host", host).withColumn("path", F.regexp_extract("_rest", "^[^/?#]*([^?#]*)", 1)).drop("_rest")


def with_rule(pages: DataFrame, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """``pages`` with the longest fitting rule as ``rule`` and what it says as ``ruled``, null where none fits.

    ``rules`` are pairs of a verdict and a host with the start of a path; they are settings, a few hundred at most.
    """
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, ruled = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    return pages.withColumn("rule", rule).withColumn("ruled", ruled)


def _with_features(pages: DataFrame) -> DataFrame:
    """Lexical features of ``url, host, path``, and the parts that labelled examples are counted by."""
    url, last = F.coalesce(F.col("url"), F.lit("")), lambda n: F.substring_index("host", ".", -n)
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda sign: (F.length(url) - F.length(F.replace(url, sign, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    features = {
        "length": F.length(url), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size, "entropy": entropy, "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "labels": F.regexp_count("host", F.lit("[^.]+")), "hyphens": F.regexp_count("host", F.lit("-")),
    }
    # The sign in front keeps a folder apart from a host suffix of the same name.
    parts = [last(1), last(2), last(3), F.concat(F.lit("/"), F.regexp_extract("path", "^/([^/]*)/", 1))]
    return pages.select("*", *[c.cast("double").alias(f"_{n}") for n, c in features.items()], *[c.alias(f"_{n}") for n, c in zip(PARTS, parts)])


def _with_shares(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` with the share of blocked examples for each of their parts, 0.5 for an unknown one."""
    for name in PARTS:
        own = parts.select(F.col("part").alias("_part"), F.col("share").alias(f"_share_{name}"))
        rows = rows.join(own, F.col(f"_{name}") == F.col("_part"), "left").drop("_part").fillna(0.5, [f"_share_{name}"])
    return rows


def learn_urls(labelled: DataFrame, sample: int = 40_000, trees: int = 20, depth: int = 3) -> UrlModel:
    """A model from ``labelled`` (``url, host, path, blocked``, true or false; null ones are left out).

    Shares by part come from one half of all examples, drawn by a hash of the URL.  The trees are fitted on
    about ``sample`` of the other half, so that they don't trust a share that an example made itself.
    With examples of one kind only, every URL gets that verdict; without any, all are allowed.
    """
    rows = _with_features(labelled.filter("blocked IS NOT NULL").select("url", "host", "path", "blocked")).withColumn("_draw", uniform("url"))
    counted, fitted = rows.filter("_draw < 0.5"), rows.filter("_draw >= 0.5")
    parts = counted.select(F.explode(F.array(*[f"_{n}" for n in PARTS])).alias("part"), F.col("blocked").cast("int").alias("blocked"))
    parts = kept(parts.groupBy("part").agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("share")))
    # Two rows at most.
    known = {r["blocked"]: r["n"] for r in fitted.groupBy("blocked").agg(F.count("*").alias("n")).collect()}
    if len(known) < 2:
        return UrlModel(None, None, "block" if True in known else "allow")
    parts = broadcast_small(parts)
    chosen = fitted.filter(F.col("_draw") < 0.5 + 0.5 * min(1.0, sample / sum(known.values())))
    examples = kept(_with_shares(chosen, parts).select(*_columns(), F.col("blocked").cast("double").alias("_label")))
    assembler = VectorAssembler(inputCols=_columns(), outputCol="_features")
    learner = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_blocked", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=6)
    learner = learner.setRawPredictionCol("_raw").setProbabilityCol("_odds")
    return UrlModel(PipelineModel([assembler, learner.fit(assembler.transform(examples))]), parts, "")


def _columns() -> list[str]:
    return [f"_{n}" for n in LEXICAL] + [f"_share_{n}" for n in PARTS]


def judge_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """``pages`` (``url, host, path`` and others) with ``verdict``, ``allow`` or ``block``, from the model alone."""
    if model.trees is None:
        return pages.withColumn("verdict", F.lit(model.verdict))
    scored = model.trees.transform(_with_shares(_with_features(pages), model.parts))
    return scored.select(*pages.columns, F.when(F.col("_blocked") == 1, "block").otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    The verdict is that of the longest fitting rule, else that of trees learned from all URLs that a rule fits.
    A null URL, or one without ``://``, has an empty host and path and is judged by the trees.
    """
    ruled = with_rule(with_parts(pages.select("page_id", "url")), rules)
    model = learn_urls(ruled.withColumn("blocked", F.col("ruled") == "block"))
    return judge_urls(ruled, model).select("page_id", "host", "path", "rule", F.coalesce("ruled", "verdict").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which URLs of ``pages`` a crawl may keep."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
