"""Finding secrets in texts by known shapes and by how little a compressor can make of a string.

Known shapes are assignments to names such as ``password``, access key ids and long hexadecimal
strings.  Beyond these, a string with a sensitive word in the text around it is a candidate, and
strings on directly following lines, such as those of a private key, are one block with it.  Zstandard,
primed with a dictionary of common identifiers, compresses the text around the block with and without
the candidate: the bytes it adds are its novelty.  Names and words cost little, random keys cost nearly
their length.

A string under 16 characters costs nearly its length, too, if it is an ordinary word.  So a short one is a
candidate only if it mixes letters and digits and follows a sensitive word closely on the same line.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglens.llm import text_arrays as ta

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# A run that is too short holds no longer one, so the length can stand in the pattern.
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

SENSITIVE = re.compile("(?:auth|bearer|cookie|credential|key|passphrase|private|pwd|secret|session|signature|token|password|passwd)", re.ASCII | re.IGNORECASE)
# In a string such as ``session=...`` the word names what follows.
NAME = re.compile(f"{SENSITIVE.pattern}(?=[+/_=-])", re.ASCII | re.IGNORECASE)
STRING = re.compile("[A-Za-z0-9+/_=-]{16,}")
CANDIDATE = re.compile("(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z]).{16,}")
SHORT = re.compile("(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{6,15}(?![A-Za-z0-9+/_=-])")
# Characters after a sensitive word in which a short string may begin.
CLOSE = 24
NEXT_LINE = re.compile(r"[^\S\n]*\n[^\S\n]*")
CONTEXT = 200
IDENTIFIERS = (
    "access account address admin api app application args array authorization base64 bearer begin boolean branch bucket buffer build cache "
    "callback certificate class client code column commit config connection const container content context cookie count create credential "
    "data database date debug default delete description device directory document domain download email enable encode encrypt end endpoint "
    "environment error event example expires export false file filter float folder format function generate github group handle hash header "
    "height host html http https id identifier image import index information input insert instance integer interface internal item json key "
    "language length level library license list local localhost location login logger main manager master message method model module name "
    "network node null number object option order output package page param parameter parent passphrase password path payload permission "
    "placeholder port position prefix private process production profile project property protocol provider public query queue random record "
    "reference region register release remote repository request resource response result return role root route sample schema script secret "
    "security select send server service session setting signature size source staging start state static status storage string style system "
    "table target task template test text thread time timeout timestamp title token total true type undefined update upload url user username "
    "utf-8 value variable version view width window worker your_api_key your-secret-here"
)


class NoveltyMeter:
    """Compressed bytes that a string adds to the text around it."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        import zstandard

        primer = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False)
        # The parts of a string share their context.
        self._size_of_context = lru_cache(maxsize=1)(self._size)

    def share(self, text: str, start: int, end: int, around: str) -> float:
        """Bytes that ``text[start:end]`` adds to ``around``, per character."""
        return (self._size(around + text[start:end]) - self._size_of_context(around)) / (end - start)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode("utf-8", "replace")))


def _blocks(text: str) -> Iterator[tuple[str, bool, list[tuple[int, int]]]]:
    """Candidates on directly following lines, with the text around them and whether they are named by a sensitive word."""
    block, named = [], False

    def finished() -> tuple[str, bool, list[tuple[int, int]]]:
        before, after = text[max(0, block[0][0] - CONTEXT) : block[0][0]], text[block[-1][1] : block[-1][1] + CONTEXT]
        return before + after, named or bool(SENSITIVE.search(before) or SENSITIVE.search(after)), block

    for string in STRING.finditer(text):
        start, parts = string.start(), []
        names = list(NAME.finditer(text, start, string.end()))
        for end, following in [*(m.span() for m in names), (string.end(), string.end())]:
            if CANDIDATE.fullmatch(text, start, end):
                parts.append((start, end))
            start = following
        if not parts:
            continue
        if block and not NEXT_LINE.fullmatch(text, block[-1][1], parts[0][0]):
            yield finished()
            block, named = [], False
        block += parts
        named |= bool(SENSITIVE.search(text, *string.span()))
    if block:
        yield finished()


def _novel_from(text: str, start: int, end: int, around: str, meter: NoveltyMeter, novelty: float) -> int | None:
    """Where the secret in a string begins: at its start if the whole is novel, else after a sensitive word
    that is joined to it without a sign between them.  Each stretch between such words is measured once."""
    if CANDIDATE.fullmatch(text, start, end) and meter.share(text, start, end, around) >= novelty:
        return start
    at = start
    for low, high in [*(word.span() for word in SENSITIVE.finditer(text, start, end)), (end, end)]:
        if at > start and CANDIDATE.fullmatch(text, at, low) and meter.share(text, at, low, around) >= novelty:
            return at
        at = high
    return None


def secret_spans(text: str, meter: NoveltyMeter, novelty: float = 0.8) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all secrets in order; positions are code points, ``kind`` an index of KINDS."""
    low = text.lower()
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    known = sorted((start, end) for start, _, end in spans)
    starts, reach = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
    free = lambda start, end: reach[bisect_left(starts, end)] <= start
    for around, named, block in _blocks(text):
        for start, end in block if named else ():
            if free(start, end) and (at := _novel_from(text, start, end, around, meter, novelty)) is not None:
                spans.append((at, 3, end))
    short = set()
    for word in SENSITIVE.finditer(text):
        limit = min(len(text), word.end() + CLOSE + 16)
        found = SHORT.search(text, word.end(), limit)
        if found and found.start() <= word.end() + CLOSE and (found.end() < limit or limit == len(text)) and "\n" not in text[word.end() : found.start()]:
            short.add(found.span())
    for start, end in short:
        around = text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]
        if free(start, end) and meter.share(text, start, end, around) >= novelty:
            spans.append((start, 3, end))
    return sorted(spans)


def scan_secrets(documents: DataFrame, novelty: float = 0.8) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans`` for each row of ``documents``.

    ``spans`` lists all secrets as ``kind:start:end``; ``base_sha256`` is the digest of this list
    without novel ones.  A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for rows in ta.text_slices(batches):
            out = []
            for text in rows.column(1):
                spans = secret_spans(text.as_py() or "", meter, novelty)
                shown = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans]
                base = ",".join(s for kind, s in shown if kind < 3)
                out.append([*(sum(k == kind for k, _ in shown) for kind in range(4)), hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in shown)])
            types = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [rows.column(0), *(pa.array([x[k] for x in out], t) for k, t in enumerate(types))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
