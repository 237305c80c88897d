"""Grouping spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Words are indexed by grams of variable length.

1. Grams of three to six letters are counted over all words.  Those that more than ``LONGEST_LIST`` words
   hold form the dictionary: they are too frequent to look a word up by.  Every other gram is rare.
2. A word is decomposed into the shortest rare gram at each letter.
3. An edit affects only the grams that cover its place.  So a near word shares the beginning up to the
   first rare gram if the edit comes after it, and the end from the last rare gram on if it comes before.
   Both are lists that few words are in.  Only for edits in between, where no rare gram is left, the lists
   of all that stands before and after the edit are merged into one key.
4. Words with a common key are compared letter by letter.

A word has two keys and one for each letter between its bounds, and no list is long, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.running_totals import kept

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = range(3, 7)
LONGEST_LIST = 1_000
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


def word_counts(documents: DataFrame, shortest: int, least: int, slip: int) -> DataFrame:
    """``word, n`` of the words with ``shortest`` letters and ``least`` occurrences or more in ``documents``.

    Words are runs of Latin letters, A-Z in lower case.  One in ``slip`` occurrences, drawn by a checksum of
    doc_id and word, loses a letter, as careless typing does; 0 leaves all as they are.
    """
    # A slip never makes a word longer, so shorter runs need no look.
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    words = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(runs).alias("run"))
    words = words.select("doc", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run")).alias("run"))
    if slip:
        words = words.select("run", F.crc32(F.concat("doc", F.lit(":"), "run")).alias("draw"))
        at = (F.col("draw") % F.length("run")).cast("int")
        slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
        words = words.select(F.when(F.col("draw") % slip == 0, slipped).otherwise(F.col("run")).alias("run")).filter(F.length("run") >= shortest)
    return words.groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def frequent_grams(words: DataFrame) -> set[str]:
    """The dictionary: grams that more than ``LONGEST_LIST`` words hold.

    A word has at most four grams for each letter, so the dictionary has at most
    4 x (letters of all words) / ``LONGEST_LIST`` entries, one for some thirty words."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("word") - GRAM_SIZES[0] + 1, F.lit(1)))
    # Cut off by the word's end, a longer gram repeats a shorter one and counts once.
    grams = F.array_distinct(F.flatten(F.array(*[F.transform(starts, lambda at: F.substring(F.col("word"), at, F.lit(size))) for size in GRAM_SIZES])))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().filter(F.col("count") > LONGEST_LIST)
    return {r["gram"] for r in counted.select("gram").collect()}


def gram_keys(word: str, frequent: set[str]) -> set[int]:
    """Hashes of what a word shares with every word that is one edit away."""
    size = len(word)

    def rare_end(start: int) -> int | None:
        return next((start + n for n in GRAM_SIZES if start + n <= size and word[start : start + n] not in frequent), None)

    ends = {start: end for start in range(size) if (end := rare_end(start))}
    first_end, last_start = min(ends.values(), default=size + 1), max(ends, default=-1)
    before, power = [0], [1]
    for letter in word:
        before.append((before[-1] * _BASE + ord(letter)) % _PRIME)
        power.append(power[-1] * _BASE % _PRIME)
    joined = lambda end, start: (before[end] * power[size - start] + before[size] - before[start] * power[size - start]) % _PRIME
    keys = {joined(at, at + 1) * 3 for at in range(max(last_start, 0), min(first_end, size))}
    if last_start + 1 < min(first_end, size + 1):
        # A near word may have one letter more in between.
        keys.add(before[size] * 3)
    if ends:
        keys |= {before[first_end] * 3 + 1, joined(0, last_start) * 3 + 2}
    return {key - (1 << 63) for key in keys}


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two of ``words`` (``word, n``, distinct) that are one edit apart, both ways round."""
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            places, keys = [], []
            for place, word in enumerate(rows.column(0).to_pylist()):
                own = gram_keys(word, shared.value)
                places += [place] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([*rows.take(pa.array(places, pa.int64())).columns, pa.array(keys, pa.int64())], ["word", "n", "key"])

    listed = kept(words.select("word", "n").mapInArrow(index, "word string, n long, key long"))
    others = listed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    one_edit = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = listed.join(others, "key").filter(one_edit).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _rooted(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following forms ends.

    Each step doubles the distance.  A form is much more frequent than its word, so chains are short."""
    roots = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = kept(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if not roots.filter("moved").limit(1).count():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word, n``, distinct).

    A word's form is its most frequent near word (of equal ones the first in code point order), if it
    occurs ``factor`` times as often as the word or more, else null.  The root is the last of forms of forms.
    """
    words = kept(words)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= factor * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    rows = kept(rows)
    roots = _rooted(rows.filter("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents`` with seven letters or more."""
    return group_variants(word_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), shortest=7, least=2, slip=31))
