"""Language identification by interpolated Kneser-Ney models of characters.

Texts are read as lower-case letters with one mark for each run of other characters.  Spark counts
all four-character sequences of every language.  Each language's model holds, for one to four
characters, sorted arrays of sequences with their probabilities, and the weights that pass what is
left on to the next shorter sequence.  Spark computes these arrays and writes them to the shared
folder, where tasks map them into memory, so a model may be of any size.  A text gets the language of the lowest cross-entropy per
character.  A text that even this language explains much worse than its own training text is not
accepted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loglens.llm import text_arrays as ta
from loglens.llm.folds import held_out
from loglens.llm.running_totals import kept
from loglens.session import fresh_path

ORDER, DISCOUNT = 4, 0.75
# Sequences that one task sorts and writes.
PIECE_ROWS = 1 << 19
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """The 16-bit code of each code point: of its lower-case form, or 0 for anything but a letter."""
    codes = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        if (sign := chr(point)).isalpha():
            codes[point] = ord(sign.lower()[0]) % 0xFFFF or 1
    return codes


def _letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit codes of each text's letters, with 0 for each run of other characters after a letter, and the texts' bounds."""
    parts, bounds = [], [0]
    for text in texts:
        raw, after_letter, size = (text.as_py() or "").encode("utf-32-le", "replace"), False, 0
        for start in range(0, len(raw), 4 * ta.SLICE_BYTES):
            codes = _letters()[np.frombuffer(raw, np.uint32, min(ta.SLICE_BYTES, (len(raw) - start) // 4), start)]
            keep = codes > 0
            keep[1:] |= codes[:-1] > 0
            keep[0] |= after_letter
            after_letter = bool(codes[-1])
            parts.append(codes[keep])
            size += len(parts[-1])
        bounds.append(bounds[-1] + size)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint16), np.array(bounds, np.int64)


def _sequences(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every character packed with the three before it in its text, in pieces, each with its place."""
    for start in range(0, len(codes), ta.SLICE_BYTES):
        end = min(start + ta.SLICE_BYTES, len(codes))
        packed = codes[start:end].astype(np.uint64)
        opens = bounds[(bounds >= start - ORDER) & (bounds < end)]
        for back in range(1, ORDER):
            before = np.zeros(end - start, np.uint64)
            known = codes[max(0, start - back) : max(0, end - back)]
            before[len(before) - len(known) :] = known
            for k in range(back):
                # What ends one text is not before the next.
                at = opens + k - start
                before[at[(at >= 0) & (at < len(before))]] = 0
            packed |= before << np.uint64(16 * back)
        yield start, packed


@cache
def _mapped(path: str) -> pa.Buffer:
    store, path = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


def _suffix(size: int) -> int:
    """The bits of a sequence's last ``size`` characters."""
    return (1 << 16 * size) - 1


class LanguageModel:
    """Log probabilities of a character after up to three others, from sorted arrays in the shared folder.

    Array ``size`` has the sequences of so many characters, array ``-size`` the weights of what stands
    before their last one.  ``pieces`` tell where the parts of the arrays are.
    """

    def __init__(self, pieces: list[Row], entropy: float):
        self.entropy, self.arrays = entropy, {}
        for piece in sorted(pieces, key=lambda p: p["least"]):
            self.arrays.setdefault(piece["part"], []).append((piece["least"], piece["path"], piece["start"], piece["n"]))

    def _found(self, part: int, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, NaN for those that the array lacks."""
        keys, out, pieces = keys.view(np.int64), np.full(len(keys), np.nan), self.arrays[part]
        place = np.searchsorted([p[0] for p in pieces], keys, "right") - 1
        for k in np.flatnonzero(np.bincount(place[place >= 0], minlength=len(pieces))):
            _, path, start, n = pieces[k]
            known, values = (np.frombuffer(_mapped(f"{path}-{name}"), kind, n, start * 8) for name, kind in (("keys", np.int64), ("values", np.float64)))
            own = np.flatnonzero(place == k)
            at = np.minimum(np.searchsorted(known, keys[own]), n - 1)
            out[own] = np.where(known[at] == keys[own], values[at], np.nan)
        return out

    def _log(self, size: int, grams: np.ndarray) -> np.ndarray:
        if not size:
            return np.full(len(grams), -np.log(1 << 16))
        out = self._found(size, grams)
        new = np.isnan(out)
        if new.any():
            rest = grams[new]
            left = np.nan_to_num(self._found(-size, rest >> np.uint64(16)))
            out[new] = left + self._log(size - 1, rest & np.uint64(_suffix(size - 1)))
        return out

    def log_probability(self, sequences: np.ndarray) -> np.ndarray:
        return self._log(ORDER, sequences)


def _written(arrays: DataFrame) -> list[Row]:
    """Writes ``lang, part, key, value`` in order and returns where each array's pieces are."""
    folder = fresh_path(arrays.sparkSession, "languages")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, pieces, done = f"{folder}/{uuid.uuid4().hex}", [], 0
        store, local = fs.FileSystem.from_uri(path)
        store.create_dir(local.rsplit("/", 1)[0])
        with store.open_output_stream(f"{local}-keys") as keys, store.open_output_stream(f"{local}-values") as values:
            for rows in batches:
                keys.write(rows.column(2).to_numpy().tobytes())
                values.write(rows.column(3).to_numpy().tobytes())
                lang, part = rows.column(0).dictionary_encode(), rows.column(1).to_numpy()
                codes = lang.indices.to_numpy()
                changes = np.flatnonzero((np.diff(codes) != 0) | (np.diff(part) != 0)) + 1
                for start, end in zip([0, *changes], [*changes, rows.num_rows]):
                    if start == end:
                        continue
                    name = lang.dictionary[int(codes[start])].as_py(), int(part[start])
                    if not pieces or (pieces[-1]["lang"], pieces[-1]["part"]) != name:
                        pieces.append({"lang": name[0], "part": name[1], "least": rows.column(2)[int(start)].as_py(), "path": path, "start": done + int(start), "n": 0})
                    pieces[-1]["n"] += int(end - start)
                done += rows.num_rows
        yield pa.RecordBatch.from_pylist(pieces, pa.schema([("lang", pa.string()), ("part", pa.int32()), ("least", pa.int64()), ("path", pa.string()), ("start", pa.int64()), ("n", pa.int64())]))

    arrays = kept(arrays)
    ranges = arrays.repartitionByRange(1 + arrays.count() // PIECE_ROWS, "lang", "part", "key").sortWithinPartitions("lang", "part", "key")
    return ranges.mapInArrow(write, "lang string, part int, least long, path string, start long, n long").collect()


def learn_languages(labelled: DataFrame) -> dict[str, LanguageModel]:
    """A model for each value of ``lang`` from all rows of ``labelled`` (``lang, text``); null ones are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ta.text_slices(batches):
            for lang in pc.unique(rows.column(0)):
                for _, packed in _sequences(*_letter_codes(rows.column(1).filter(pc.equal(rows.column(0), lang)))):
                    distinct, counts = np.unique(packed, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)), pa.array(counts)], ["lang", "sequence", "n"])

    rows = labelled.filter("lang IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, sequence long, n long")
    levels = [kept(rows.groupBy("lang", F.col("sequence").alias("key")).agg(F.sum("n").alias("n")))]
    for size in range(ORDER - 1, 0, -1):
        # A shorter sequence counts in how many different longer ones it ends.
        levels.append(levels[-1].groupBy("lang", F.col("key").bitwiseAND(F.lit(_suffix(size))).alias("key")).agg(F.count("*").alias("n")))
    arrays, shorter = [], None
    for size, level in enumerate(reversed(levels), 1):
        level = level.withColumn("before", F.shiftrightunsigned("key", 16))
        contexts = level.groupBy("lang", "before").agg(F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("left"))
        level = level.join(contexts, ["lang", "before"]).withColumn("end", F.col("key").bitwiseAND(F.lit(_suffix(size - 1))))
        level = level.join(shorter, ["lang", "end"]) if shorter is not None else level.withColumn("passed", F.lit(1 / (1 << 16)))
        level = kept(level.select("lang", "key", "n", ((F.col("n") - DISCOUNT) / F.col("total") + F.col("left") * F.col("passed")).alias("share")))
        arrays.append(level.select("lang", F.lit(size).alias("part"), "key", F.log("share").alias("value")))
        arrays.append(contexts.select("lang", F.lit(-size).alias("part"), F.col("before").alias("key"), F.log("left").alias("value")))
        shorter = level.select("lang", F.col("key").alias("end"), F.col("share").alias("passed"))
    entropy = level.groupBy("lang").agg((-F.sum(F.col("n") * F.log("share")) / F.sum("n")).alias("entropy")).collect()
    pieces = _written(reduce(DataFrame.unionByName, arrays)) if entropy else []
    return {r["lang"]: LanguageModel([p for p in pieces if p["lang"] == r["lang"]], r["entropy"]) for r in entropy}


def identify_languages(documents: DataFrame, models: dict[str, LanguageModel], tolerance: float = 1.5) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each row of ``documents``.

    ``score`` is the share of the best language among all by likelihood per character.  A text is
    accepted if its cross-entropy is at most ``tolerance`` times that of the language's training
    text.  A null text or one without a letter gets ``und``, score 0, and isn't accepted.
    """
    names = sorted(models)
    shared = documents.sparkSession.sparkContext.broadcast([models[n] for n in names])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array([m.entropy for m in shared.value])
        for rows in ta.text_slices(batches):
            codes, bounds = _letter_codes(rows.column(1))
            filled = np.flatnonzero(np.diff(bounds) > 0)
            entropy = np.zeros((len(names), rows.num_rows))
            for start, packed in _sequences(codes, bounds):
                distinct, place = _indexed(packed)
                here = np.flatnonzero((bounds[1:] > start) & (bounds[:-1] < start + len(packed)) & (np.diff(bounds) > 0))
                for k, model in enumerate(shared.value):
                    entropy[k, here] -= np.add.reduceat(model.log_probability(distinct)[place], np.maximum(bounds[here] - start, 0))
            entropy[:, filled] /= np.diff(bounds)[filled]
            has = np.zeros(rows.num_rows, bool)
            has[filled] = len(names) > 0
            best = entropy.argmin(axis=0) if names else np.zeros(rows.num_rows, int)
            lowest = entropy.min(axis=0) if names else np.zeros(rows.num_rows)
            score = np.where(has, 1 / np.maximum(1, np.exp(5 * np.clip(lowest - entropy, -300, 0)).sum(axis=0)), 0)
            accepted = has & (lowest <= tolerance * own[best]) if names else has
            pred = pa.array([names[b] if h else UNKNOWN for b, h in zip(best, has)], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), pred, pa.array(score), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, accepted boolean")


def _indexed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and each value's place among them, through a table of hashed slots."""
    distinct = np.unique(values)
    slots = np.zeros(1 << 22, np.int32)
    slot = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
    slots[slot(distinct)] = np.arange(len(distinct))
    place = slots[slot(values)]
    if len(wrong := np.flatnonzero(distinct[place] != values) if len(values) else []):
        place[wrong] = np.searchsorted(distinct, values[wrong])
    return distinct, place


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all ``documents``; a quarter of them is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(documents, learn_languages(documents.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
