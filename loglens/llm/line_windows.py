"""Removing passages that repeat across documents, by windows of lines and of sentences.

Every three consecutive lines of a text are a window, as are all lines of a text that has fewer;
blank lines are passed over.  So is, for each sentence, the shortest run of sentences from it on, and
the shortest one up to it, that has fifty words or more, across line ends, too.  Together these runs
cover any passage of whole sentences with fifty words, whatever stands around it.  A window that
occurs more than once in the corpus stays where it comes first, by doc_id and then by position.
Everywhere else its sentences are covered, and covered sentences are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import text_arrays as ta
from loglens.llm.running_totals import broadcast_small, kept

WINDOW_LINES, PASSAGE_WORDS = 3, 50
BLANKS = " \t\n\v\f\r"
SENTENCE_END = re.compile(r"""[.!?]["'\u201d\u2019)\]]*\s+|[\u3002\uff01\uff1f]+\s*""", re.ASCII)
# The same signs as bytes: those that end a sentence before a blank, those that may stand between, and those that need no blank.
MARKS, CLOSERS = (np.isin(np.arange(256), list(signs)) for signs in (b".!?", b"\"')]"))
WIDE_CLOSERS, WIDE_MARKS = "\u201d\u2019", "\u3002\uff01\uff1f"


def _sentences(text: str | None) -> Iterator[tuple[int, str]]:
    """Line number and text of each sentence; a line end ends a sentence, too, and blank lines have none."""
    for number, line in enumerate((text or "").split("\n")):
        if line.strip(BLANKS):
            start = 0
            for mark in SENTENCE_END.finditer(line):
                yield number, line[start : mark.end()]
                start = mark.end()
            if start < len(line):
                yield number, line[start:]


def _places(data: np.ndarray, signs: str) -> np.ndarray:
    """Where any of ``signs``, each of three bytes in UTF-8, begins."""
    found = [np.zeros(0, np.int64)]
    for first, second, third in (sign.encode() for sign in signs):
        at = np.flatnonzero(data[:-2] == first)
        found.append(at[(data[at + 1] == second) & (data[at + 2] == third)])
    return np.sort(np.concatenate(found))


def _sentence_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sentences of ``_sentences`` for all texts at once: text, line, start and end without blanks, number of words."""
    starts, ends, _ = ta.word_spans(data, bounds)
    wide = _places(data, WIDE_MARKS) + 3
    inner = wide[(ends[np.searchsorted(ends, wide)] != wide) & ~np.isin(wide, wide - 3)]
    closing = CLOSERS[data]
    closing[(_places(data, WIDE_CLOSERS)[:, None] + np.arange(3)).ravel()] = True
    closing = np.flatnonzero(closing)
    # The first of the closing signs that stand together.
    run = closing - np.arange(len(closing))
    opening = closing[np.searchsorted(run, run)]

    if len(inner):
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    last = ends - 1
    if len(closing):
        at = np.minimum(np.searchsorted(closing, last), len(closing) - 1)
        last = np.where(closing[at] == last, opening[at] - 1, last)
    closed = (last >= starts) & MARKS[data[last]] | np.isin(ends, wide)
    source, line = np.searchsorted(bounds, starts, "right") - 1, np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = closed[:-1] | (np.diff(source) != 0) | (np.diff(line) != 0)
    first = np.flatnonzero(fresh)
    after = np.append(first[1:], len(starts)) if len(first) else first
    return source[first], line[first], starts[first], ends[after - 1], after - first


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each window, its text, and its first sentence and the one after its last, counted in the text."""
    data, bounds = ta.utf8(texts)
    source, line, starts, ends, words = _sentence_spans(data, bounds)
    hashes = ta.span_hashes(data, starts, ends)
    opens, closes = np.searchsorted(source, source), np.searchsorted(source, source, "right")

    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(source))
    end = np.searchsorted(total, total[:-1] + PASSAGE_WORDS)
    start = np.searchsorted(total, total[1:] - PASSAGE_WORDS, "right") - 1
    onward, back = end <= closes, start >= opens
    back[back] = end[start[back]] != at[back] + 1
    firsts, lasts = np.concatenate([at[onward], start[back]]), np.concatenate([end[onward], at[back] + 1])

    fresh = np.ones(len(source), bool)
    fresh[1:] = (np.diff(source) != 0) | (np.diff(line) != 0)
    lines = np.append(np.flatnonzero(fresh), len(source))
    owner, k = source[lines[:-1]], np.arange(len(lines) - 1)
    last = np.searchsorted(owner, owner, "right")
    whole = (k + WINDOW_LINES <= last) | (k == np.searchsorted(owner, owner))
    k, last = k[whole], np.minimum(k + WINDOW_LINES, last)[whole]
    by_line = ta.span_hashes(ta.span_hashes(hashes, lines[:-1], lines[1:]), k, last)

    firsts, lasts = np.concatenate([firsts, lines[k]]), np.concatenate([lasts, lines[last]])
    window = np.concatenate([ta.span_hashes(hashes, firsts[: len(firsts) - len(k)], lasts[: len(lasts) - len(k)]), by_line])
    return window, source[firsts], firsts - opens[firsts], lasts - opens[firsts]


def _without(text: str, covered: set[int]) -> tuple[str, list[int]]:
    """``text`` without the sentences ``covered``, and the numbers of the lines of which nothing is left."""
    lines, left = text.split("\n"), {}
    for k, (number, sentence) in enumerate(_sentences(text)):
        left.setdefault(number, []).append("" if k in covered else sentence)
    gone = [number for number, rest in left.items() if not any(rest)]
    for number, rest in left.items():
        if not all(rest):
            lines[number] = "".join(rest).rstrip()
    dropped = set(gone)
    return "\n".join(line for number, line in enumerate(lines) if number not in dropped), gone


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, removed`` for each row of ``documents``: the text without repeated
    passages, its number of lines before, and the numbers of the lines removed as a whole.

    A null text stays null.  Rows that repeat both doc_id and text count as one document.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ta.text_slices(batches):
            hashes, source, first, last = _windows(rows.column(1))
            at = pa.array(source)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), rows.column(0).take(at), rows.column(2).take(at), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["window", "doc_id", "version", "first", "last"],
            )

    # Most windows occur once.  Only their hashes are shuffled; cutting the texts again is cheaper than storing all places.
    windows = texts.mapInArrow(cut, "window long, doc_id long, version long, first int, last int")
    repeated = kept(windows.groupBy("window").count().filter("count > 1").select("window"))
    windows = kept(windows.join(broadcast_small(repeated), "window"))
    place = F.struct("doc_id", "version", "first", "last")
    origins = windows.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).filter("origin != latest")
    later = windows.join(broadcast_small(origins.select("window", "origin")), "window").filter(~place.eqNullSafe(F.col("origin")))
    # A window that overlaps its own first occurrence covers only what lies behind that.
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & F.col("version").eqNullSafe(F.col("origin.version"))
    later = later.withColumn("first", F.when(same, F.greatest("first", "origin.last")).otherwise(F.col("first"))).filter("first < last")
    # A document has at most two covered spans for each sentence and one for each line.
    covered = later.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ta.text_slices(batches):
            out = []
            for text, spans in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                covered = {n for span in spans or () for n in range(span["first"], span["last"])}
                rest, gone = _without(text, covered) if covered else (text, [])
                out.append((rest, 0 if text is None else text.count("\n") + 1, gone))
            columns = [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.string(), pa.int32(), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "text", "n_lines", "removed"])

    joined = texts.join(covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(remove, "doc_id long, text string, n_lines int, removed array<int>")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without passages that occur earlier in the table."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
