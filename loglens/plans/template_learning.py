"""Message templates learned from the words of the lines themselves.

Masking numbers is not enough to bring lines of one statement together: user names, paths or queue names
vary, too.  Messages of equally many words start in one group.  Step by step a group is split at the word
position with the fewest distinct words, if these are text: if most of them bring other words along that
occur with no other choice there, or if only very few words ever stand there.  A position that is neither
varies, as user names do.  When no group can be split any more, a group is a template, with a placeholder
wherever its words differ.

Only distinct masked messages with their numbers of lines take part in the steps.  Everything counted is
summed before it is shuffled, so a message that makes up much of the log costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parse
from loglens.plans.learning import template_of
from loglens.session import reliable_checkpoint
from loglens.sources import tables

PLACEHOLDER = "<*>"


def line_templates(lines: DataFrame, least: int = 10, few: int = 3, tries: int = 3) -> DataFrame:
    """``lines`` with the ``template`` of each row's ``message``; null for a null message.

    A word counts as a choice of text from ``least`` lines on; rarer ones stay together.  A position with
    at most ``few`` words, all of them choices, is always text.  A group is left as it is after ``tries``
    positions that vary.  Words that only come together, such as a user and that user's own folder, can't
    be told from text.
    """
    masked = F.trim(F.regexp_replace(template_of(F.col("message")), r"\s+", " "))
    keyed = lines.withColumn("_kind", F.md5(masked))
    kinds = keyed.where("_kind IS NOT NULL").groupBy("_kind").agg(F.count("*").alias("n"), F.any_value(F.split(masked, " ")).alias("words"))
    kinds = kinds.withColumn("group", F.xxhash64(F.size("words"))).withColumn("tried", F.array().cast("array<int>"))
    kinds, done = reliable_checkpoint(kinds), []
    while not kinds.isEmpty():
        kinds, finished = _step(kinds, least, few, tries)
        done.append(finished)
    if not done:
        return lines.withColumn("template", F.lit(None).cast("string"))
    finished = done[0]
    for more in done[1:]:
        finished = finished.unionByName(more)
    places = finished.select("group", F.posexplode("words").alias("at", "word")).groupBy("group", "at").agg(F.min("word").alias("word"), F.max("word").alias("last"))
    places = places.select("group", F.struct("at", F.when(F.col("word") == F.col("last"), F.col("word")).otherwise(PLACEHOLDER).alias("word")).alias("place"))
    templates = places.groupBy("group").agg(F.array_join(F.array_sort(F.collect_list("place"))["word"], " ").alias("template"))
    named = finished.join(templates, "group").select("_kind", "template")
    return keyed.join(named, "_kind", "left").drop("_kind")


def _step(kinds: DataFrame, least: int, few: int, tries: int) -> tuple[DataFrame, DataFrame]:
    """Tries one position of each group: messages whose groups go on, and those of finished groups."""
    words = kinds.select("group", "tried", "n", F.posexplode("words").alias("at", "word")).groupBy("group", "tried", "at", "word").agg(F.sum("n").alias("lines"))
    spots = words.groupBy("group", "tried", "at").agg(F.count("*").alias("values"), F.count_if(F.col("lines") >= least).alias("choices"))
    open_spots = spots.where("values > 1 AND choices > 0 AND NOT array_contains(tried, at)").where(F.size("tried") < tries)
    chosen = open_spots.groupBy("group").agg(F.min(F.struct("values", "at", "choices")).alias("spot")).select("group", "spot.*")
    kinds = reliable_checkpoint(kinds.join(chosen, "group", "left"))
    finished = kinds.where("at IS NULL").select("_kind", "words", "group")

    trying = kinds.where("at IS NOT NULL").withColumn("word", F.col("words")[F.col("at")])
    choices = trying.groupBy("group", "word").agg(F.sum("n").alias("lines")).where(F.col("lines") >= least).select("group", "word", F.col("word").alias("choice"))
    trying = trying.join(choices, ["group", "word"], "left").withColumn("choice", F.coalesce("choice", F.lit("")))
    # Words elsewhere in the message that stand there with a single choice only.
    others = trying.select("group", "choice", "n", "at", F.posexplode("words").alias("other", "with")).where("other != at")
    others = others.groupBy("group", "other", "with").agg(F.sum("n").alias("lines"), F.min("choice").alias("choice"), F.max("choice").alias("last"))
    bound = others.where((F.col("lines") >= least) & (F.col("choice") == F.col("last")) & (F.col("choice") != ""))
    bound = bound.groupBy("group", "choice").count().groupBy("group").agg(F.count("*").alias("bound"))
    is_text = (2 * F.coalesce("bound", F.lit(0)) >= F.col("choices")) | ((F.col("values") <= few) & (F.col("values") == F.col("choices")))
    trying = trying.join(bound, "group", "left").withColumn("is_text", is_text)
    going_on = trying.select(
        "_kind", "n", "words",
        F.when(F.col("is_text"), F.xxhash64("group", "at", "choice")).otherwise(F.col("group")).alias("group"),
        F.when(F.col("is_text"), F.array().cast("array<int>")).otherwise(F.array_append("tried", F.col("at"))).alias("tried"),
    )
    return reliable_checkpoint(going_on), finished


def learned_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates of all well-formed lines, with their lines, hosts, ERROR lines and an example line."""
    recs = parse.log_records(tables.read_log_lines(spark, tables_dir)).where("well_formed")
    recs = reliable_checkpoint(parse.once(recs.select("line_id", "host", "level", "message")))
    return line_templates(recs).groupBy("template").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("host").alias("n_hosts"),
        F.count_if(F.col("level") == "ERROR").alias("n_error_lines"),
        F.min("line_id").alias("example_line_id"),
    )
