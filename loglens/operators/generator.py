"""Reproducible synthetic log rows, generated in parallel from run settings.

A run's rows are a pure function of its random seed (``rand_init``) and the
row's sequence number: every random draw is a 64-bit hash of
``(seed, seq, tag, i, j)`` mapped to [0, 1).  So the same run gives the same
rows under any partitioning, and rows are produced by many tasks at once.

Run settings (a small table) are expanded into chunks of at most
``CHUNK_ROWS`` sequence numbers, the chunks are spread over a fixed number of
partitions, and each task expands its chunks into rows.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_ROWS = 100_000
# Printable ASCII without the blank: codes 33 to 126.
FIRST_SYMBOL = 33
N_SYMBOLS = 94
TWO_POW_53 = float(1 << 53)


def uniform(seed: Column, seq: Column, tag: str, *more: Column) -> Column:
    """A uniform draw in [0, 1) determined by the seed, the row and a tag."""
    h = F.xxhash64(seed, seq, F.lit(tag), *more)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def expand_rows(runs: DataFrame, n_rows: str = "n_rows", partitions: int = 64) -> DataFrame:
    """One row per ``seq`` in ``0 .. n_rows - 1`` of every run row, spread over ``partitions``.

    Every column of ``runs`` is carried along.
    """
    chunks = runs.where(F.col(n_rows) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(n_rows) - 1) / CHUNK_ROWS).cast("long")))
    )
    chunks = chunks.repartition(partitions, "run_id", "_chunk")
    first = F.col("_chunk") * CHUNK_ROWS
    last = F.least(first + CHUNK_ROWS, F.col(n_rows)) - 1
    return chunks.withColumn("seq", F.explode(F.sequence(first, last))).drop("_chunk")


def draw_key(seed: Column, seq: Column, tag: str) -> Column:
    """A row's 64-bit key for one family of draws; project it as a column before :func:`random_text`."""
    return F.xxhash64(seed, seq, F.lit(tag))


def random_text(key: Column, n_chars: Column) -> Column:
    """``n_chars`` independent characters, each uniform on ASCII 33-126.

    Character ``i`` is ``33 + pmod(xxhash64(key, i), 94)``.  ``key`` should be
    a column reference (see :func:`draw_key`): lambda bodies are evaluated per
    element, so a key computed inside would be re-hashed for every character.
    (Measured against drawing several characters per hash and against
    rejection sampling from SHA-512 digests; this is the fastest of the three
    with built-in expressions.)
    """
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n_chars, F.lit(1))),
            lambda i: F.char(F.lit(FIRST_SYMBOL) + F.pmod(F.xxhash64(key, i), F.lit(N_SYMBOLS)).cast("int")),
        ),
        "",
    ).substr(F.lit(1), n_chars)


def with_message_halves(rows: DataFrame, seed: str, seq: str, min_len: str, len_span: str) -> DataFrame:
    """Add ``_left`` and ``_right``: halves of ``L div 2 + 1`` characters, L uniform on min_len .. min_len + span - 1."""
    span = F.greatest(F.col(len_span), F.lit(1))
    length = F.col(min_len) + F.floor(uniform(F.col(seed), F.col(seq), "len") * span).cast("int")
    rows = rows.withColumn("_half", F.floor(length / 2).cast("int") + 1)
    rows = rows.withColumn("_key_left", draw_key(F.col(seed), F.col(seq), "left"))
    rows = rows.withColumn("_key_right", draw_key(F.col(seed), F.col(seq), "right"))
    rows = rows.withColumn("_left", random_text(F.col("_key_left"), F.col("_half")))
    rows = rows.withColumn("_right", random_text(F.col("_key_right"), F.col("_half")))
    return rows.drop("_half", "_key_left", "_key_right")


def pattern_instance(key: Column, shape: Column) -> Column:
    """A random string matching a pattern shape (see :func:`pattern_shape`).

    ``shape`` holds ``prefix`` (character sets emitted once), ``alts``
    (alternative sequences of character sets), ``lo`` and ``hi`` (bounded
    repeat).  ``key`` is the row's key for these draws, projected as a column
    (see :func:`draw_key`); every choice is ``pmod`` of a hash of the key and
    the choice's position.
    """

    def pick(charset: Column, r: Column, j: Column) -> Column:
        return F.substring(charset, F.pmod(F.xxhash64(key, F.lit(2), r, j), F.length(charset)).cast("int") + 1, 1)

    prefix = F.array_join(F.transform(shape["prefix"], lambda cs, j: pick(cs, F.lit(-1), j)), "")
    reps = shape["lo"] + F.pmod(F.xxhash64(key, F.lit(0)), shape["hi"] - shape["lo"] + 1).cast("int")

    def unit(r: Column) -> Column:
        alt = F.get(shape["alts"], F.pmod(F.xxhash64(key, F.lit(1), r), F.size(shape["alts"])).cast("int"))
        return F.array_join(F.transform(alt, lambda cs, j: pick(cs, r, j)), "")

    body = F.array_join(F.transform(F.sequence(F.lit(1), reps), unit), "")
    return F.concat(prefix, F.when(reps > 0, body).otherwise(F.lit("")))


# --- pattern shapes ----------------------------------------------------------------

# A literal character (not a regex metacharacter) or an escaped character.
_LITERAL = r"(?:[^\[\](){}|*+?.\\^$]|\\.)"
# A character set such as [a-c] or [A-F0-9] (not negated).
_SET = r"\[(?:[^\]\\\[^]|\\.)(?:[^\]\\\[]|\\.)*\]"
_ATOM = rf"(?:{_LITERAL}|{_SET})"
_SEQ = rf"{_ATOM}+"
# A sequence, or one group of alternative sequences, then a bounded repeat.
SUPPORTED_PATTERN = rf"^(?:{_SEQ}|\((?:{_SEQ})(?:\|{_SEQ})*\))\{{[0-9]+(?:,[0-9]+)?\}}\z"

_CLASSES = {"d": string.digits, "w": string.ascii_letters + string.digits + "_", "s": " \t\n\v\f\r"}
_CONTROLS = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}


def _escaped(letter: str) -> str:
    """What ``\\letter`` stands for: a class, for its capital the printable ASCII outside it, a control
    character or the sign itself.  Other letters and digits have meanings that aren't supported: none."""
    if letter.lower() in _CLASSES:
        own = _CLASSES[letter.lower()]
        return own if letter.islower() else "".join(c for c in map(chr, range(32, 127)) if c not in own)
    return _CONTROLS.get(letter, "" if letter.isalnum() else letter)


def _expand_set(body: str) -> str:
    chars: list[str] = []
    i = 0
    items: list[str] = []
    while i < len(body):
        if body[i] == "\\" and i + 1 < len(body):
            esc = body[i + 1]
            meant = _escaped(esc)
            if not meant:
                return ""
            chars.extend(meant if len(meant) > 1 else "")
            items.append(meant if len(meant) == 1 else "")
            i += 2
        else:
            items.append(body[i])
            i += 1
    k = 0
    while k < len(items):
        c = items[k]
        if c and k + 2 < len(items) and items[k + 1] == "-" and items[k + 2]:
            lo, hi = ord(c), ord(items[k + 2])
            chars.extend(chr(x) for x in range(lo, hi + 1))
            k += 3
        else:
            if c:
                chars.append(c)
            k += 1
    seen: dict[str, None] = {}
    for c in chars:
        seen.setdefault(c, None)
    return "".join(seen)


def _atoms(seq: str) -> list[str]:
    out = []
    for m in re.finditer(_ATOM, seq):
        tok = m.group(0)
        if tok.startswith("["):
            out.append(_expand_set(tok[1:-1]))
        elif tok.startswith("\\"):
            out.append(_escaped(tok[1]))
        else:
            out.append(tok)
    return out


def pattern_shape(pattern: str | None) -> dict | None:
    """The generation shape of a supported pattern, else None.

    A small per-run helper over the settings table: splits the pattern into
    character sets and its repeat bounds.
    """
    if pattern is None or not re.match(SUPPORTED_PATTERN.replace(r"\z", r"\Z"), pattern):
        return None
    m = re.match(r"^(.*)\{([0-9]+)(?:,([0-9]+))?\}$", pattern, re.S)
    body, lo = m.group(1), int(m.group(2))
    hi = int(m.group(3)) if m.group(3) is not None else lo
    if hi < lo:
        return None
    if body.startswith("(") and body.endswith(")"):
        alts = [_atoms(a) for a in body[1:-1].split("|")]
        prefix: list[str] = []
    else:
        atoms = _atoms(body)
        prefix, alts = atoms[:-1], [atoms[-1:]]
    if any(not cs for alt in alts for cs in alt) or any(not cs for cs in prefix):
        return None
    return {"prefix": prefix, "alts": alts, "lo": lo, "hi": hi}


SHAPE_TYPE = T.StructType(
    [
        T.StructField("prefix", T.ArrayType(T.StringType())),
        T.StructField("alts", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("lo", T.IntegerType()),
        T.StructField("hi", T.IntegerType()),
    ]
)



def with_pattern_shapes(spark, runs: DataFrame, pattern_col: str = "pattern") -> DataFrame:
    """Add a ``shape`` column (null for unsupported patterns) to a settings table.

    The distinct pattern texts of the settings are parsed once on the driver
    (short strings that someone wrote as settings) and joined back as a lookup,
    so no Python runs inside tasks.
    """
    distinct = runs.select(pattern_col).where(F.col(pattern_col).isNotNull()).distinct()
    texts = [r[0] for r in distinct.collect()]
    schema = T.StructType([T.StructField("_pattern", T.StringType()), T.StructField("shape", SHAPE_TYPE)])
    lookup = spark.createDataFrame([(t, pattern_shape(t)) for t in texts], schema)
    return runs.join(lookup, F.col(pattern_col) == F.col("_pattern"), "left").drop("_pattern")
