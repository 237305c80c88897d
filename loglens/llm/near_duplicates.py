"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold.  The steps:

1. one pass over the texts gives each document a fingerprint of its whole shingle set, MinHash
   samples grouped into bands, and an *odd sketch*: the samples folded into a parity bitmap;
2. documents with equal sets are represented by one of them;
3. documents that agree in a band share a bucket; each bucket's members are paired with the
   bucket's smallest member only, never all with all;
4. the number of bits set in the XOR of two odd sketches estimates a high similarity closely, so
   nearly all pairs that go on to the exact comparison of whole sets are links;
5. where a bucket still holds several components, its members are compared across components
   inside tasks, block by block; only what connects two components comes out.

With 40 bands of 5 samples, a pair at exactly 0.8 shares no band with a probability of 1e-7.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import text_arrays as ta
from loglens.llm.components import connected_components
from loglens.llm.running_totals import broadcast_small, kept

BANDS, BAND_ROWS = 40, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
# What a task compares at a time: sketches of a bucket, shingles of a family.
BLOCK_NODES, BLOCK_SHINGLES = 20_000, 4_000_000
_FACTORS = np.random.default_rng(9).integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 2, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents`` (``doc_id, text``).

    Words are runs without ASCII blanks, A-Z in lower case.  A text of fewer than ``shingle_words``
    words is one shingle; a text without words has no shingle and is linked with nothing.
    ``component_id`` is the smallest doc_id reachable over links, ``kept`` tells whether it is the
    row's own.  Repeated rows of a doc_id get equal results.  A row without a doc_id is linked with
    nothing and kept; its component_id is null.
    """
    texts = documents.select("doc_id", "text")
    percent = round(similarity * 100)
    signed = kept(texts.mapInArrow(_signer(shingle_words), "doc_id long, n long, f1 long, f2 long, sketch array<long>, bands array<long>"))
    # Equal sets: one representative; the count per set is summed before the shuffle, so large groups of copies are cheap.
    full = signed.filter("n > 0 AND doc_id IS NOT NULL")
    sets = full.groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("node"))
    nodes = full.withColumnRenamed("doc_id", "node").join(sets.select("node").distinct(), "node").dropDuplicates(["node"])
    nodes = kept(nodes.select("node", "n", "sketch", "bands"))

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    members = kept(members.join(shared, "bucket"))

    tried = _alike(members.select(F.col("first").alias("a"), F.col("node").alias("b")), nodes, percent)
    links = kept(_confirmed(tried, texts, shingle_words, percent))
    components = connected_components(links)
    # What is left: buckets whose members are still in different components.
    placed = members.select("bucket", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    merged = connected_components(_links_across(placed.join(split.select("bucket"), "bucket"), nodes, texts, shingle_words, percent))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    components = components.join(merged, "component", "full").select(F.coalesce("node", "component").alias("node"), F.coalesce("whole", "component").alias("component"))

    member = full.select("doc_id", "n", "f1", "f2").distinct().join(sets, ["n", "f1", "f2"])
    found = member.join(components, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id"))
    # Only a doc_id repeated with different texts has more than one component here.
    found = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    out = signed.select("doc_id", F.col("n").alias("n_shingles")).join(found, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on sets of two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ta.text_slices(batches):
            shingles, bounds = _shingle_sets(rows.column(1), size)
            n = np.diff(bounds)
            empty, starts = n == 0, bounds[:-1][n > 0]
            fingerprints = np.zeros((2, len(n)), np.uint64)
            samples = np.zeros((len(n), SAMPLES), np.uint32)
            if len(starts):
                for k, values in enumerate((shingles, ta.mixed(shingles + np.uint64(1)))):
                    fingerprints[k, ~empty] = np.add.reduceat(values, starts)
                narrow, product = (shingles >> np.uint64(32)).astype(np.uint32), np.empty(len(shingles), np.uint32)
                for k, factor in enumerate(_FACTORS):
                    np.multiply(narrow, factor, out=product)
                    samples[~empty, k] = np.minimum.reduceat(product, starts)
            numbered = ta.mixed(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
            bits = (numbered % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(n))[:, None] * SKETCH_BITS
            sketches = np.packbits(np.bincount(bits.ravel(), minlength=len(n) * SKETCH_BITS) & 1 == 1).view(np.int64)
            bands = ta.mixed(numbered.reshape(len(n), BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64).ravel()
            lists = [pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * (len(x) // len(n)), x) for x in (sketches, bands)]
            columns = [rows.column(0), pa.array(n), *map(pa.array, fingerprints.view(np.int64)), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "f1", "f2", "sketch", "bands"])

    return sign


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ta.utf8(texts)
    data = ta.ASCII_LOWER[data]
    starts, ends, words = ta.word_spans(data, bounds)
    return ta.distinct_sorted(*ta.shingle_hashes(ta.span_hashes(data, starts, ends), words, size))


def _most_differing(percent: int) -> float:
    """Bits in which the odd sketches of two sets at the similarity differ at most.

    At similarity s about 2 * SAMPLES * (1 - s) samples differ.  The limit stands for a similarity
    lower by 0.2, over five standard deviations of the estimate.
    """
    toggled = 2 * SAMPLES * min(1.0, 1.2 - percent / 100)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** toggled)


def _alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a < b`` whose sizes and odd sketches allow the similarity."""
    a, b = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"s{x}")) for x in "ab")
    sizes = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    differing = sum(F.bit_count(F.col("sa")[k].bitwiseXOR(F.col("sb")[k])) for k in range(SKETCH_BITS // 64))
    pairs = pairs.filter("a < b").distinct()
    return kept(pairs.join(b, "b").join(a, "a").filter(sizes & (differing <= _most_differing(percent))).select("a", "b"))


def _sets_of(ids: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` for the doc_ids in column ``node``: the sorted hashes of the whole set."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ta.text_slices(batches):
            shingles, bounds = _shingle_sets(rows.column(1), size)
            sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 8), pa.py_buffer(shingles)])
            yield pa.RecordBatch.from_arrays([rows.column(0), sets.cast(pa.binary())], ["node", "shingles"])

    ids = ids.select(F.col("node").alias("doc_id")).distinct()
    return texts.join(broadcast_small(ids), "doc_id", "left_semi").mapInArrow(gather, "node long, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep = []
            for x, y in zip(rows.column(2), rows.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield rows.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts, size)
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")


def _links_across(placed: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of components that a link connects, from ``placed`` (``bucket, node, component``).

    First the odd sketches of each bucket tell which nodes may have a link into another component,
    and join such components to families.  Then the whole sets of each family are compared.  Both
    steps work on pairs of bounded blocks, so a large bucket or family is spread over many tasks.
    """
    limit = _most_differing(percent)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            node, component, n = (rows.column(k).to_numpy() for k in (1, 2, 3))
            sketches = pc.list_flatten(rows.column(4)).to_numpy().reshape(len(node), -1)

            def alike(i: int) -> np.ndarray:
                near = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1) <= limit
                return near & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))

            touched, roots, _ = _merge(component, alike, every=True)
            yield pa.RecordBatch.from_arrays([pa.array(x[touched]) for x in (node, component, roots)], ["node", "component", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            component, n = rows.column(2).to_numpy(), rows.column(3).to_numpy()
            known, codes = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column(4)]), return_inverse=True)
            starts = np.cumsum(n) - n

            def alike(i: int) -> np.ndarray:
                mine = np.zeros(len(known), bool)
                mine[codes[starts[i] : starts[i] + n[i]]] = True
                common = np.add.reduceat(mine[codes], starts, dtype=np.int64)
                return 100 * common >= percent * (n + n[i] - common)

            _, _, found = _merge(component, alike)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    sketched = placed.join(nodes.select("node", "n", "sketch"), "node")
    blocks = _in_block_pairs(sketched, "bucket", F.count("*"), BLOCK_NODES)
    near = kept(blocks.select("part", "node", "component", "n", "sketch").mapInArrow(screen, "node long, component long, root long").distinct())
    families = connected_components(near.select(F.col("component").alias("a"), F.col("root").alias("b")))
    families = families.select(F.col("node").alias("component"), F.col("component").alias("family"))
    inside = near.select("node", "component").distinct().join(families, "component")
    whole = inside.join(_sets_of(inside, texts, size), "node").withColumn("n", (F.length("shingles") / 8).cast("long"))
    blocks = _in_block_pairs(whole, "family", F.sum("n"), BLOCK_SHINGLES)
    return kept(blocks.select("part", "node", "component", "n", "shingles").mapInArrow(compare, "a long, b long").distinct())


def _in_block_pairs(rows: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """Rows of each group dealt into blocks of about ``limit`` weight; each pair of blocks is one ``part``."""
    totals = rows.groupBy(group).agg(F.ceil(weight / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)))
    return rows.join(totals, group).withColumn("part", F.explode(parts)).repartition("part").sortWithinPartitions("part")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the first column, which is sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
        if held and len(part) and held[0].column(0)[0].as_py() != part[0]:
            yield pa.concat_batches(held)
            held = []
        for start, end in zip(starts[:-1], starts[1:]):
            if start:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _merge(component: np.ndarray, alike: Callable[[int], np.ndarray], every: bool = False) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Merges components along alike rows: which rows have an alike row in another component, the
    merged components by row, and the pairs of components that were merged.  Unless ``every`` row
    has to be looked at, it ends as soon as all are merged."""
    roots, touched, found = component.copy(), np.zeros(len(component), bool), []
    for i in range(len(component)):
        if not every and (roots == roots[0]).all():
            break
        away = (component if every else roots) != (component if every else roots)[i]
        if away.any() and (away := away & alike(i)).any():
            touched[i] = True
            others = np.setdiff1d(roots[away], roots[i])
            found += [(component[i], x) for x in others]
            roots[np.isin(roots, others)] = roots[i]
    return touched, roots, found
