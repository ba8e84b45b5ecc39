"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from optscreen.llm import collocations

WORDS = "of the river Stone, garden lantern; window copper\n meadow the of été thunder. harbour".split(" ")


def expected(rows, least, top):
    times, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            times.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    longer = defaultdict(int)
    for (lang, p), a in times.items():
        if len(p) == 3 and a >= least:
            for part in (p[:2], p[1:]):
                longer[lang, part] = max(longer[lang, part], a)
    found = defaultdict(list)
    for (lang, p), a in times.items():
        if len(p) == 1 or a < least or (len(p) == 2 and 100 * longer[lang, p] >= 50 * a):
            continue
        score, k = min((1000000 * a * a // (times[lang, p[:k]] * times[lang, p[k:]]), k) for k in range(1, len(p)))
        found[lang].append((-score, -a, " ".join(p).encode(), times[lang, p[:k]], times[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for lang, of in found.items() for i, (s, a, p, l, r) in enumerate(sorted(of)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    langs = ["en", "fr", None, "und"]
    rows = [(" ".join(pick.choices(WORDS, k=pick.randint(0, 200))), pick.choice(langs)) for _ in range(80)]
    rows += [(None, "en"), ("", None), (" \t ", "fr"), ("again " * 500, "en"), ("rare pair", "tiny"), ("a.b,c " * 9, "de")]
    return rows + rows[:10]


@pytest.mark.parametrize("shard, top", [(1 << 20, 2000), (300, 2000), (1 << 20, 7)])
def test_collocations_match_plain_counts(spark, rows, shard, top, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    assert {tuple(r) for r in collocations.collocations(docs, top=top).collect()} == expected(rows, 10, top)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_index_extends_phrases_both_ways():
    import numpy as np

    text = np.array([0, 2, 1, 2, 1, 3, 0, 1, 2, 1, 0])
    index = collocations.PhraseIndex(text, 4)
    first, second, n, low = index.pairs()
    pairs = Counter((a, b) for a, b in zip(text, text[1:]) if a and b)
    assert dict(zip(zip(first, second), n)) == pairs
    parent, before, times = index.extended_left(low, n)
    triples = Counter((a, b, c) for a, b, c in zip(text, text[1:], text[2:]) if a and b and c)
    assert {(w, first[p], second[p]): k for p, w, k in zip(parent, before, times)} == triples
