"""Texts of an Arrow batch as one byte array, cut into words and hashed without a loop over words.

All functions work on UTF-8 bytes.  ``bounds`` arrays have one entry more than there are texts:
text ``t`` owns the entries ``bounds[t]`` to ``bounds[t + 1]`` of the array they belong to.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at a time; a longer text is handled alone, and what takes many times its size piece by piece.
SLICE_BYTES = 1 << 20

ASCII_BLANK = np.zeros(256, bool)
ASCII_BLANK[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts hold at most ``limit`` bytes (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
        del batch, bounds
        _give_back_memory()


def _give_back_memory() -> None:
    """Returns freed memory to the system.

    A worker lives on after its task; what Arrow and the C library hold in reserve would add up over the stages of a job."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back and their bounds; a null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without ASCII blanks, and each text's bounds among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    blank = ASCII_BLANK[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:], closes[:-1] = blank[:-1], blank[1:]
    opens[bounds[:-1][bounds[:-1] < len(data)]] = True
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(opens & ~blank), np.flatnonzero(closes & ~blank) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (unsigned 64-bit) with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(factor: np.uint64) -> np.ndarray:
    steps = np.full(SLICE_BYTES + 1, factor)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial of each span of at most ``SLICE_BYTES`` entries: a running sum over all gives each as one difference."""
    total = np.zeros(len(data) + 1, np.uint64)
    codes = data if data.dtype == np.uint64 else _BYTE_CODES[data]
    np.cumsum(codes * _powers(_FACTOR)[: len(data)], out=total[1:])
    return (total[ends] - total[starts]) * _powers(_INVERSE)[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal content wherever it stands.

    ``data`` holds bytes, or unsigned 64-bit hashes of parts to be joined.  It may be of any length.
    """
    if len(data) <= SLICE_BYTES:
        return mixed(_span_sums(data, starts, ends))
    out, order = np.zeros(len(starts), np.uint64), np.argsort(starts, kind="stable")
    ordered, at = starts[order], 0
    while at < len(order):
        base = ordered[at]
        stop = int(np.searchsorted(ordered, base + SLICE_BYTES // 2))
        own = order[at:stop]
        short = own[ends[own] <= base + SLICE_BYTES]
        out[short] = _span_sums(data[base : base + SLICE_BYTES], starts[short] - base, ends[short] - base)
        for k in own[ends[own] > base + SLICE_BYTES]:
            for part in range(starts[k], ends[k], SLICE_BYTES):
                piece = data[part : min(part + SLICE_BYTES, ends[k])]
                power = pow(int(_FACTOR), int(part - starts[k]), 1 << 64)
                out[k : k + 1] += _span_sums(piece, np.array([0]), np.array([len(piece)])) * np.uint64(power)
        at = stop
    return mixed(out)


def pieces_at_blanks(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces of about ``SLICE_BYTES`` bytes that begin with an ASCII blank; one without blanks may be longer."""
    start, end = 0, SLICE_BYTES
    while end < len(data):
        blanks = np.flatnonzero(ASCII_BLANK[data[end : end + SLICE_BYTES]])
        if len(blanks):
            yield data[start : end + blanks[0]]
            start = end + blanks[0]
            end = start
        end += SLICE_BYTES
    yield data[start:]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and their bounds.

    A text of fewer words gives one hash of its whole word sequence; one without words gives none.
    """
    counts = np.diff(bounds)
    value, keep = words.copy(), np.repeat(bounds[1:], counts) - np.arange(len(words)) >= size
    short = {}
    for length in range(1, size + 1):
        if length > 1 and len(words) >= length:
            value[: len(words) - length + 1] = value[: len(words) - length + 1] * _FACTOR + words[length - 1 :]
        if length < size:
            at = bounds[:-1][counts == length]
            short[length] = at, value[at]
    for at, whole in short.values():
        value[at], keep[at] = whole, True
    return mixed(value[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1], bounds[1:]):
        values[start:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
