"""Vectorised reading of text columns inside Arrow tasks.

Texts are handled as one byte array per piece of a batch with the offsets of
its rows, so words, hashes and n-grams of thousands of rows come from a few
numpy passes. Pieces are bounded in bytes (a single longer text is a piece of
its own), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Words of ASCII letters, digits and all non-ASCII characters; punctuation separates.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces ``(first row, bytes, offsets)`` of a string column; a null reads as an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` for i below n at least, modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        _powers[int(base)] = have
    return have[:n]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    return _power(_BASE, n), _power(_BASE_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the position of each row's first word (one more at the end)."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from one running polynomial over the piece."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data.astype(np.uint64) * _power(_BASE, len(data)), out=running[1:])
    value = (running[ends] - running[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def ngram_hashes(word: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive values; those that cross a row's end are the caller's to skip."""
    if len(word) < n:
        return np.empty(0, np.uint64)
    last = len(word) - n + 1
    value = np.full(last, n, np.uint64)
    for k in range(n):
        value = value * _BASE + word[k : k + last]
    return mix(value)


def list_column(values: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    """An Arrow list column with one numpy array per row."""
    lengths = np.fromiter((len(v) for v in values), np.int64, len(values))
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
