"""Suffix arrays of byte strings by induced sorting, a whole bucket at a time.

A suffix is *smaller* if it sorts before the one that starts a byte later, else
*larger*. The leftmost of each run of smaller suffixes is sorted first; their
order induces that of all larger suffixes, and those the order of all smaller
ones. Each pass visits the buckets (suffixes with one first byte) in order and
moves a bucket's suffixes with array operations, so its work is linear.
"""

from __future__ import annotations

import numpy as np

from optscreen.llm import textbatch as tb

# Long common prefixes are compared so many eight-byte words at a time.
_WORDS = 64


def _induce(text: np.ndarray, begin: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Suffixes that follow from the sorted suffixes ``given``, in order.

    ``begin`` is the start of each position's run of equal bytes. A suffix is
    placed when the one behind it is, if its first byte is greater. In a bucket
    the placed ones come before the given ones.
    """
    first = text[given]
    edge = np.searchsorted(first, np.arange(257))
    ends = np.flatnonzero(text[:-1] > text[1:])
    top = np.r_[0, np.cumsum(np.bincount(text[ends], minlength=256))]
    seeds, filled, out = np.empty(len(ends), np.int64), top[:-1].copy(), []
    for c in np.flatnonzero(np.bincount(text, minlength=256)):
        placed = seeds[top[c] : filled[c]]
        size = placed - begin[placed]
        inside = np.flatnonzero(size)
        if len(inside):
            # Of suffixes that start with a run, those with the shorter run come first.
            run, size = placed[inside], size[inside]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            order = np.argsort(step.astype(np.uint16) if size.max() < 1 << 16 else step, kind="stable")
            placed = np.r_[placed, (np.repeat(run, size) - step - 1)[order]]
        out.append(placed)
        source = np.concatenate([placed, given[edge[c] : edge[c + 1]]])
        source = source[source > 0] - 1
        byte = text[source]
        greater = byte > c
        source, byte = source[greater], byte[greater]
        order = np.argsort(byte, kind="stable")
        source, byte, n = source[order], byte[order], np.bincount(byte, minlength=256)
        seeds[np.arange(len(source)) + (filled - np.cumsum(n) + n)[byte]] = source
        filled += n
    return np.concatenate(out)


def _sorted_suffixes(name: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by the first one, two, four and more names."""
    order = np.argsort(name, kind="stable")
    group = np.r_[True, name[order[1:]] != name[order[:-1]]]
    start = np.flatnonzero(group)
    rank = np.empty(len(name) + 1, np.int64)
    rank[order], rank[-1] = start[np.cumsum(group) - 1], -1
    size, reach = np.diff(np.r_[start, len(name)]), 1
    left = order[np.repeat(size > 1, size)]
    while len(left):
        key = (rank[left] << 32) + rank[np.minimum(left + reach, len(name))] + 1
        order = np.argsort(key)
        left, key = left[order], key[order]
        old, group = np.r_[True, key[1:] >> 32 != key[:-1] >> 32], np.r_[True, key[1:] != key[:-1]]
        start = np.flatnonzero(group)
        rank[left] += start[np.cumsum(group) - 1] - np.flatnonzero(old)[np.cumsum(old) - 1]
        size = np.diff(np.r_[start, len(left)])
        left, reach = left[np.repeat(size > 1, size)], reach * 2
    out = np.empty(len(name), np.int64)
    out[rank[:-1]] = np.arange(len(name))
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` in order. Bytes are those of UTF-8, so 255 doesn't occur."""
    text = np.r_[data + np.uint8(1), np.uint8(0)]
    new = np.r_[True, text[1:] != text[:-1]]
    heads, run = np.flatnonzero(new), np.cumsum(new) - 1
    begin = heads[run]
    smaller = np.r_[text[heads[:-1]] < text[heads[1:]], True]
    leftmost = heads[1:][smaller[1:] & ~smaller[:-1]]
    if not len(data):
        return np.empty(0, np.int64)
    flipped = ~text

    def both(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        larger = _induce(text, begin, order)
        return larger, _induce(flipped, begin, larger[::-1])[::-1]

    # Sort the strings from one leftmost smaller suffix to the next, and name them by rank.
    _, found = both(leftmost[np.argsort(text[leftmost], kind="stable")])
    until = np.zeros(len(text), np.int64)
    until[leftmost] = np.r_[leftmost[1:], len(data)] + 1
    found = np.r_[len(data), found[until[found] > 0]]
    value = tb.word_hashes(text, found, until[found])
    name = np.empty(len(text), np.int64)
    name[found] = np.cumsum(np.r_[True, value[1:] != value[:-1]])
    larger, small = both(leftmost[_sorted_suffixes(name[leftmost])])
    every = np.concatenate([larger, small])
    return every[np.argsort(text[every], kind="stable")]


def permuted_prefixes(data: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``array``.

    Where the bytes in front of both are equal too, the length is that of the
    position before less one, so only the other positions are compared.
    """
    if not len(data):
        return np.empty(0, np.int64)
    before = np.empty(len(data), np.int64)
    before[array[1:]], before[array[0]] = array[:-1], len(data)
    padded = np.r_[data, np.full(8 * _WORDS + 8, 255, np.uint8)]
    own = np.r_[True, (padded[before[1:] - 1] != data[:-1]) | (before[1:] == 0) | (before[1:] == len(data))]
    at = np.flatnonzero(own)
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    shared, left, width = np.zeros(len(at), np.int64), np.flatnonzero(before[at] < len(data)), 1
    while len(left):
        a, b = at[left] + shared[left], before[at[left]] + shared[left]
        step = np.arange(width) * 8
        differ = eight[a[:, None] + step] ^ eight[b[:, None] + step]
        word = np.argmax(differ != 0, axis=1)
        differ = differ[np.arange(len(left)), word]
        low = np.maximum(differ & (~differ + np.uint64(1)), 1).astype(np.float64)
        same = np.where(differ == 0, 8 * width, 8 * word + (np.log2(low).astype(np.int64) >> 3))
        room = len(data) - np.maximum(a, b)
        shared[left] += np.minimum(same, room)
        left = left[(differ == 0) & (room > 8 * width)]
        width = min(2 * width, _WORDS)
    last = np.cumsum(own) - 1
    return shared[last] - (np.arange(len(data)) - at[last])


def string_kinds(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each position, equal where the next ``length`` bytes are; near the end it has no meaning."""
    array = suffix_array(data)
    kind = np.empty(len(data), np.int64)
    kind[array] = np.cumsum(permuted_prefixes(data, array)[array] < length)
    return kind
