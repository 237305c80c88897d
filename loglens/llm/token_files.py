"""Token ids of a corpus in compressed binary blocks that can be decoded in parallel.

The texts are sorted into ranges of doc_id, tokenized and counted.  One frequency table for the whole
corpus then serves a range asymmetric numeral system.  A token folder holds

* ``table``: the frequency of each token id, summing to 65,536;
* ``blocks``: one row per block of whole documents, in the order of ``part, number``: the documents'
  ids and token counts, the interleaved lanes' states (the checkpoint where decoding starts), the
  coded words, and a CRC-32 of the token ids.

Any block decodes by itself with the table.  Both parts are Parquet, so Spark can read them from any
store; the payload is binary.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import rans
from loglens.llm import text_arrays as ta
from loglens.llm.running_totals import broadcast_small
from loglens.session import fresh_path, reliable_checkpoint

# Lanes of a full block; a block holds the documents of one slice of text.
LANES = 4096
# Distinct pieces of text a worker remembers the ids of.
REMEMBERED = 1_500_000

_CUT_SAFE = np.zeros(256, np.uint8)
_CUT_SAFE[[*range(ord("a"), ord("z") + 1)]] = 1
_CUT_SAFE[[c for c in range(0x21, 0x7F) if not chr(c).isalpha() and chr(c) not in "'<"]] = 2


class PieceTokenizer:
    """Encodes texts with a tokenizer that never joins text across blanks, piece by distinct piece.

    A piece is a run without ASCII blanks, further cut between ASCII letters and other ASCII signs
    unless it holds an apostrophe or ``<``, which may belong to contractions and special tokens.
    Each distinct piece goes through the library once and its ids are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.counts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids back to back and each text's bounds among them."""
        if len(data) > 2 * ta.SLICE_BYTES and len(bounds) == 2:
            ids = np.concatenate([self.encode(piece, np.array([0, len(piece)]))[0] if len(piece) < len(data) else self._encode(piece, bounds)[0] for piece in ta.pieces_at_blanks(data)])
            return ids, np.array([0, len(ids)])
        return self._encode(data, bounds)

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, words = ta.word_spans(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint16), np.zeros(len(bounds), np.int64)
        marks = np.cumsum((data == ord("'")) | (data == ord("<")))
        marked = marks[ends - 1] - marks[starts] + np.isin(data[starts], [ord("'"), ord("<")]) > 0
        whole = np.zeros(len(data) + 1, np.int32)
        np.add.at(whole, starts[marked], 1)
        np.add.at(whole, ends[marked], -1)
        whole = np.cumsum(whole[:-1]) > 0
        data = np.where(whole, data, ta.ASCII_LOWER[data])
        kind = _CUT_SAFE[data]
        cuts = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & ~whole[1:]) + 1
        cuts = np.setdiff1d(cuts, bounds)
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        pieces = np.searchsorted(starts, bounds)
        hashes = ta.span_hashes(data, starts, ends)
        place = self._places(hashes, data, starts, ends)
        counts = self.counts[place]
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.starts[place] - total[:-1], counts) + np.arange(total[-1])
        return self.ids[at], total[pieces]

    def _places(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.hashes) > REMEMBERED:
            self._forget()
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        new = self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        if new.any():
            raw = data.tobytes()
            ids = self._library([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])])
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.uint16, counts.sum())
            order = np.argsort(all_hashes := np.concatenate([self.hashes, distinct[new]]), kind="stable")
            begins = len(self.ids) + np.cumsum(counts) - counts
            self.hashes, self.starts = all_hashes[order], np.concatenate([self.starts, begins])[order]
            self.counts, self.ids = np.concatenate([self.counts, counts])[order], np.concatenate([self.ids, flat])
            at = np.searchsorted(self.hashes, distinct)
        return at[back]

    def _library(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece.  Pieces of plain letters need none of the steps before the model."""
        plain, model = re.compile("[a-z]+").fullmatch, self.tokenizer.model
        ids = [[t.id for t in model.tokenize(p)] if plain(p) else None for p in pieces]
        rest = [k for k, x in enumerate(ids) if x is None]
        for k, encoding in zip(rest, self.tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)):
            ids[k] = encoding.ids
        return ids


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> PieceTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTokenizer(path)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Writes the token ids of all ``documents`` (``doc_id, text``), each followed by ``end_id``.

    ``tokenizer`` is a tokenizers file that every executor can open; it must drop blanks and lower
    the case.  Documents are stored by ascending doc_id, null first; rows of equal doc_id by text.
    A null text has the end id only.  ``folder`` must not exist.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _tokenizer(tokenizer), TaskContext.get().partitionId()
        for number, rows in enumerate(ta.text_slices(batches)):
            ids, bounds = encoder.encode(*ta.utf8(rows.column(1)))
            ids = np.insert(ids, bounds[1:], end_id)
            packed = pa.compress(ids.tobytes(), "zstd", asbytes=True)
            yield _row(_PACKED, part, number, rows.column(0).to_pylist(), np.diff(bounds) + 1, packed)

    def unpacked(packed: pa.Scalar, counts: pa.Scalar) -> np.ndarray:
        size = 2 * pc.sum(counts.values).as_py()
        return np.frombuffer(pa.decompress(packed.as_buffer(), size, "zstd"), np.uint16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for rows in batches:
            for counts, packed in zip(*rows.columns):
                total += np.bincount(unpacked(packed, counts), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packed = reliable_checkpoint(ordered.mapInArrow(tokenize, _PACKED))
    counts = np.zeros(1 << 16, np.int64)
    # One row per token id at most comes to the driver.
    for row in packed.select("counts", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    table = rans.frequency_table(counts[: 1 + int(counts.nonzero()[0].max(initial=0))])
    spark.createDataFrame([(k, int(f)) for k, f in enumerate(table)], "id int, frequency int").coalesce(1).write.parquet(f"{folder}/table")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Coder(table)
        for rows in batches:
            for part, number, doc_ids, counts, packed in zip(*rows.columns):
                ids = unpacked(packed, counts)
                states, words = coder.encode(ids, max(1, min(LANES, len(ids) // 16)))
                yield _row(_BLOCK, part.as_py(), number.as_py(), doc_ids.as_py(), counts.as_py(), states.tobytes(), words.tobytes(), zlib.crc32(ids.astype("<u4")))

    packed.mapInArrow(encode, _BLOCK).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


_PACKED = "part int, number int, doc_ids array<long>, counts array<long>, ids binary"
_BLOCK = "part int, number int, doc_ids array<long>, counts array<long>, states binary, words binary, crc32 long"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}


def _row(schema: str, *values) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], _ARROW[kind]) for v, (_, kind) in zip(values, fields)], [name for name, _ in fields])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from a token folder: ``ids`` holds little-endian unsigned
    32-bit integers, ``start`` counts the ids of all documents before."""
    table = np.array([f for _, f in sorted(map(tuple, spark.read.parquet(f"{folder}/table").collect()))], np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Coder(table)
        for rows in batches:
            for start, doc_ids, counts, states, words, crc in zip(*rows.columns):
                counts = counts.values.to_numpy()
                ids = coder.decode(np.frombuffer(states.as_buffer(), np.uint32), np.frombuffer(words.as_buffer(), np.uint16), int(counts.sum())).astype("<u4")
                if zlib.crc32(ids) != crc.as_py():
                    raise ValueError(f"the block that starts with document {doc_ids[0]} is damaged")
                ends = np.cumsum(counts)
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(counts), raw.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "number", size.alias("size")).select("part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    placed = blocks.join(broadcast_small(starts), ["part", "number"])
    return placed.select("start", "doc_ids", "counts", "states", "words", "crc32").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token files of all ``documents`` below the shared work folder and reads them back:
    each document's place, token count and checksum of its ids.  The tokenizer is
    ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return tokens_through_files(documents, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


def tokens_through_files(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from files written for it."""
    folder = fresh_path(documents.sparkSession, "tokens")
    write_token_files(documents, tokenizer, folder, end_id)
    tokens = read_token_files(documents.sparkSession, folder)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
