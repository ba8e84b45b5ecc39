"""Suffix arrays and common prefixes against sorting the suffixes themselves."""

import os
import random

import numpy as np

from optscreen.llm import suffix_array


def test_order_and_prefixes_match_sorted_suffixes():
    pick = random.Random(1)
    for turn in range(400):
        text = bytes(pick.choices(b"ab" if turn % 2 else b"abcd\0\xf4", k=pick.randint(0, 60)))
        if turn % 5 == 0:
            text = text[:10] * 4 + b"a" * pick.randint(0, 30)
        data = np.frombuffer(text, np.uint8)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        got = suffix_array.suffix_array(data)
        assert got.tolist() == want
        shared = suffix_array.permuted_prefixes(data, got)
        assert [shared[b] for b in want[1:]] == [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(want, want[1:])]


def test_long_runs_and_copies_are_told_apart():
    text = b"x" * 50_000 + b"river" * 5_000 + b"x" * 300
    kind = suffix_array.string_kinds(np.frombuffer(text, np.uint8), 100)
    assert len({kind[i] for i in range(49_901)}) == 1 and kind[0] == kind[75_000]
    assert kind[50_000] == kind[50_005] != kind[50_001]
