"""Collocations against plain counting of every phrase."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxilens.llm import collocations as module
from taxilens.llm.collocations import collocations, frequent_phrases


def expected(docs, least, top=2_000):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p for p, a in f.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:i + 2]) for p in found if len(p) == 4 for i in (1, 2) if 100 * f[p] >= 50 * f[(p[0], *p[i:i + 2])]}
    rows = {}
    for p in found - covered:
        lang, *words = p
        score, _, l, r = min((1_000_000 * f[p] ** 2 // (f[p[:k + 1]] * f[(lang, *p[k + 1:])]), k, f[p[:k + 1]], f[(lang, *p[k + 1:])])
                             for k in range(1, len(words)))
        rows.setdefault(lang, []).append((-score, -f[p], " ".join(words).encode(), l, r))
    return sorted((lang, i, phrase.decode(), -a, l, r, n[lang], -score) for lang, found in rows.items()
                  for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1))


def made_up_docs():
    """Invented texts: frequent words in odd places, a pair with many continuations, and odd rows."""
    rng = np.random.default_rng(5)
    words = ["cab", "Stand", "à", "lake shore", "O'Hare", "x", "of", "the", "air", "port"]
    docs = [(["en", "fr", None][i % 3], "".join(words[w] + [" ", "\t ", ", ", ".\n", "  "][s] for w, s in
                                               zip(rng.zipf(1.4, 300) % 10, rng.choice(5, 300, p=[.8, .05, .05, .05, .05]))))
            for i in range(30)]
    return docs + [("en", "of the w%d" % i) for i in range(400)] + [("en", None), ("en", ""), (None, " ., "), ("de", "ab ab ab ab")]


@pytest.mark.parametrize("most_words, slice_bytes", [(2_000_000, 4 << 20), (4, 500)])
def test_equals_plain_counting(spark, monkeypatch, most_words, slice_bytes):
    monkeypatch.setattr(module, "SLICE", slice_bytes)
    docs = made_up_docs()
    table = spark.createDataFrame([(t, lang, "odd") for lang, t in docs], "text string, lang string, word string")
    for least, top in ((10, 2_000), (2, 7)):
        found = collocations(table, least, top, most_words=most_words)
        assert sorted(map(tuple, found.collect())) == expected(docs, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-2, 3)] * 3, st.integers(1, 5))), st.integers(1, 8))
def test_quicksort_counts_equal_suffixes(rows, least):
    words = np.array([r[:3] for r in rows], np.int64).reshape(-1, 3).T
    at, sums = frequent_phrases(words, np.array([r[3] for r in rows], np.int64), least)
    counts = Counter()
    for *key, n in rows:
        counts[tuple(key)] += n
    assert {tuple(words[:, i].tolist()): int(n) for i, n in zip(at, sums)} == {k: n for k, n in counts.items() if n >= least}
    assert len(at) == len(set(at.tolist()))
