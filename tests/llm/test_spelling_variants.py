"""Spelling variants against comparing every two words."""

import random
import re
import zlib
from collections import Counter

import pytest

from loglens.llm import spelling_variants

SCHEMA = "doc_id long, text string, word int, n string, key string"


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) - len(b) == 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def _plain(counts):
    near = {a: [b for b in counts if _one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 10 * counts[a] else None for a, b in best.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    return {a: (form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts}


@pytest.mark.parametrize("longest_list", [3, 1_000])
def test_variants_match_all_pairs(spark, monkeypatch, longest_list):
    """Words over few letters, so that they share most grams; short lists leave many words to merged keys."""
    monkeypatch.setattr(spelling_variants, "LONGEST_LIST", longest_list)
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 10))) for _ in range(500)} | {"a" * 300, "a" * 299, "a" * 298 + "b"}
    counts = {w: draw.choice([1, 2, 15, 200, 3000]) for w in words}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _plain(counts)


def test_words_are_counted_with_slips(spark):
    text = "Wanderung wanderung WANDERUNG\u00dcBER x1wanderungen, short \u00c4rzteschaft-\u00c4rzteschaft"
    docs = [(k, text, 1, "a", "b") for k in range(80)] + [(80, None, 1, "a", "b"), (81, "", 1, "a", "b"), (None, "wanderung", 1, "a", "b")]
    want = Counter()
    for doc_id, body, *_ in docs:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", body or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = draw % len(word)
            want[word[:at] + word[at + 1 :] if draw % 5 == 0 else word] += 1
    got = spelling_variants.word_counts(spark.createDataFrame(docs, SCHEMA).repartition(3), 7, 2, 5)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_empty_table(spark):
    words = spelling_variants.word_counts(spark.createDataFrame([], SCHEMA), 7, 2, 31)
    assert spelling_variants.group_variants(words).count() == 0
