"""Finding benchmark items in documents by fingerprints of item-sized windows.

Texts are compared as words (runs of letters and digits, in lower case) and their five-word shingles.  In
scripts that set no blanks between words, such as Chinese, each character is a word.  An item of two to
four words is one shingle as a whole.

1. A shingle that a document shares with an item says where the item would start.  The window of the
   item's length at that place is looked at.  Any window as similar as asked for shares shingles.
2. Each item and each different window gets a 64-bit SimHash, a majority vote of its shingles on every bit.
3. Fingerprints are cut into 22 blocks.  Two that differ in at most 21 bits agree in a block, so a join
   on length, block number and block value finds all items within this radius of a window.
4. The similarity of the shingles, weighted by how often each occurs, decides.

Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.running_totals import broadcast_small, kept

SHINGLE_WORDS = 5
RADIUS = 21
BLOCKS = RADIUS + 1
# Scripts without blanks between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _worded(texts: DataFrame, apart: bool) -> DataFrame:
    """``texts`` with column ``words`` in place of ``text``: a hash of each word.  ``apart`` makes each
    character of scripts without blanks a word.

    The array comes out of a generator, so it is made once and not again wherever it is used."""
    text = F.regexp_replace(F.lower("text"), f"[{UNSPACED}]", " $0 ") if apart else F.lower("text")
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return texts.select("*", F.explode(F.array(F.transform(words, lambda w: F.xxhash64(w)))).alias("words")).drop("text")


def _shingles(words: str, size: int) -> Column:
    """A hash for every ``size`` consecutive words, null if there are fewer."""
    at = lambda i: F.xxhash64(*[F.col(words)[i + k] for k in range(size)])
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), at))


def _own_shingles(words: str) -> Column:
    """Shingles of five words, or one of all words if there are two to four."""
    return F.coalesce(*[_shingles(words, size) for size in range(SHINGLE_WORDS, 1, -1)])


def _fingerprint(shingles: str) -> Column:
    """SimHash as 64 bits in a long."""
    votes = lambda bit: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_bits, bit: F.shiftleft(all_bits, 1).bitwiseOR((votes(bit) * 2 > F.size(shingles)).cast("long")))


def _blocks(fingerprint: str) -> Column:
    """One number for each block of the fingerprint, with the block's place in it."""
    starts = [round(k * 64 / BLOCKS) for k in range(BLOCKS + 1)]
    cut = lambda a, b: F.shiftrightunsigned(F.col(fingerprint), a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*[(cut(a, b) * BLOCKS + k).cast("int") for k, (a, b) in enumerate(zip(starts, starts[1:]))])


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity: shingles count as often as they occur."""
    times = lambda shingles, h: F.size(F.filter(shingles, lambda x: x == h))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: where ``documents`` hold items of
    ``benchmark`` (``item_id, text``), one row for each document and item, the most similar window.

    A single word is no passage, so an item of one word finds nothing, as do null texts.  Each of
    repeated rows of a document gets a row.
    """
    # Characters of scripts without blanks can only matter if items hold some.
    apart = benchmark.filter(F.col("text").rlike(f"[{UNSPACED}]")).limit(1).count() > 0
    items = _worded(benchmark.select("item_id", "text"), apart).select("item_id", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("span"), _own_shingles("words").alias("shingles"))
    items = kept(items.filter("shingles IS NOT NULL").withColumn("fingerprint", _fingerprint("shingles")))
    places = broadcast_small(items.select("span", F.size("shingles").alias("length"), F.posexplode("shingles").alias("offset", "shingle")).distinct())
    texts = documents.select(F.xxhash64("text").alias("version"), "text")
    start, windows = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("total") - F.col("length"))), []
    # Four sizes at most; as a rule all items have five words.
    for span in sorted(r["span"] for r in items.select("span").distinct().collect()) or [SHINGLE_WORDS]:
        shingled = _worded(texts, apart).select("version", F.explode(F.array(_shingles("words", span))).alias("shingles"))
        # The size is taken first: used after the explode, it would drag the whole array into every row.
        every = shingled.select("version", F.size("shingles").alias("total"), "shingles").select("version", "total", F.posexplode("shingles").alias("at", "shingle"))
        windows.append(every.join(places.filter(F.col("span") == span), "shingle").select("version", "span", "length", start.alias("start")))
    windows = kept(reduce(DataFrame.unionByName, windows).distinct())

    held = texts.join(broadcast_small(windows.select("version").distinct()), "version", "left_semi").dropDuplicates(["version"])
    windows = windows.join(_worded(held, apart), "version").withColumn("words", F.slice("words", F.col("start") + 1, F.col("length") + F.col("span") - 1))
    windows = kept(windows.withColumn("content", F.xxhash64("words")))
    # Many documents may hold the same passage; it is compared once.
    contents = windows.dropDuplicates(["content"]).select("content", "length", F.explode(F.array(_own_shingles("words"))).alias("shingles"))
    contents = kept(contents.withColumn("fingerprint", _fingerprint("shingles")))
    blocks = contents.select("content", "length", "fingerprint", F.explode(_blocks("fingerprint")).alias("block"))
    others = items.select("item_id", F.size("shingles").alias("length"), F.col("fingerprint").alias("other"), F.explode(_blocks("fingerprint")).alias("block"))
    near = blocks.join(others, ["length", "block"]).filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS)
    pairs = near.select("content", "item_id").distinct().join(contents.select("content", "shingles"), "content")
    pairs = pairs.join(items.select("item_id", F.col("shingles").alias("item")), "item_id").withColumn("similarity", _similarity("shingles", "item"))
    alike = kept(pairs.filter(F.col("similarity") >= similarity).select("content", "item_id", "similarity"))

    found = windows.select("version", "start", "content", F.size("words").alias("n_words")).join(broadcast_small(alike), "content")
    best = F.max_by(F.struct(F.col("start").alias("first_word"), "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    leaks = kept(found.groupBy("version", "item_id").agg(best.alias("best")))
    named = documents.select("doc_id", F.xxhash64("text").alias("version"))
    return named.join(broadcast_small(leaks), "version").select("doc_id", "item_id", "best.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` in all ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
