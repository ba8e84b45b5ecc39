"""Remove byte spans of texts that occur earlier in the same table.

Every window of ``length`` bytes is filed under the least hash of the short
strings inside it, so equal windows share a key wherever they stand, and
neighbouring windows mostly share one too. Windows go first if a longer string
around their key occurs once, as they can't be repeats. The few other stretches meet by key, so a task's shard
holds all windows equal to its own. Where a frequent passage meets ever new text,
a key would gather a stretch of every document; the windows of such a key are
filed one by one under a hash of all their bytes. The shard's suffix array and common
prefixes tell which windows are equal, and all but the earliest are marked. Stretches
meet in slices of their keys, one slice after the other, so the disks hold the shuffle
of one slice only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.llm import textbatch as tb
from optscreen.llm.membership import bitmap, passes
from optscreen.llm.suffix_array import string_kinds
from optscreen.sources.scratch import materialize

GRAM = 20
KEY_BITS = 26
KEY_BYTES = 1 << 20
SLICES = 8
_NO_ID = -(1 << 63)


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive bytes."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    power, inverse = tb.powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=running[1:])
    return tb.mix((running[length:] - running[:-length]) * inverse[: len(data) - length + 1])


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` consecutive values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window its key, the least hash of its short strings, and a longer string around that one.

    Returns the keys, the starts of the longer strings, and their hashes by
    start. A longer string lies within its window, so equal windows have it in common.
    """
    size = length - GRAM + 1
    reach = (size - 1) // 2
    gram, around = _rolling(data, GRAM), _rolling(data, GRAM + reach)
    # The leftmost of equal short strings counts, wherever the window stands.
    order = gram & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
    place = (_sliding(np.minimum, order, size) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    late = place - np.arange(len(place)) > reach
    return gram[place], place - reach * late, around


def _anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each longer string that stands for a window, once per place."""
    _, start, around = _anchors(data, length)
    used = np.zeros(len(around), bool)
    used[start] = True
    return around[used]


def _windows(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows that lie within one text."""
    last = max(len(data) - length + 1, 0)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:last]
    return np.flatnonzero(np.arange(last) + length <= ends)


def _recur(value: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(value)
    many = ordered[1:][ordered[1:] == ordered[:-1]]
    slots = np.zeros(1 << 22, bool)
    slots[many >> np.uint64(42)] = True
    found = slots[value >> np.uint64(42)]
    maybe = np.flatnonzero(found)
    if len(maybe):
        found[maybe] = many[np.minimum(np.searchsorted(many, value[maybe]), len(many) - 1)] == value[maybe]
    return found


def _kinds(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each window, equal for equal ones.

    A window whose hash no other one has is the only one of its kind. The
    others are told apart by the suffix array of the bytes they cover.
    """
    kind = np.arange(len(at))
    many = np.flatnonzero(_recur(_rolling(data, length)[at]))
    at = at[many]
    edges = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + length, minlength=len(data) + 1)
    covered = np.cumsum(edges[:-1]) > 0
    kind[many] = len(kind) + string_kinds(data[covered], length)[(np.cumsum(covered) - 1)[at]]
    return kind


def _earliest(window: np.ndarray, place: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Of windows by kind: which are the earliest of their kind, and which have an earlier equal.

    ``place`` is the order of windows: id, text hash, start. Rows of one id and
    text are one document, so windows at one place are no repeats.
    """
    first, later = np.ones(len(window), bool), np.zeros(len(window), bool)
    many = np.flatnonzero(np.bincount(window)[window] > 1)
    order = many[np.lexsort((*[p[many] for p in place[::-1]], window[many]))]
    if len(order):
        new = np.r_[True, window[order[1:]] != window[order[:-1]]]
        lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later[order] = np.any([p[order] != p[lead] for p in place], axis=0)
        first[order] = new
    return first, later


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive starts with equal ``same``."""
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for s in same:
        new[1:] |= s[1:] != s[:-1]
    first = np.flatnonzero(new)
    return first, np.r_[first[1:], len(at)][: len(first)] - 1


OUT = "key long, doc_id long, copy long, start long, until long, stretch binary"


def _batch(key, doc, copy, start, until, stretch) -> pa.RecordBatch:
    kinds = [*[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip((key, doc, copy, start, until, stretch), kinds)], ["key", "doc_id", "copy", "start", "until", "stretch"])


def _recurring(texts: DataFrame, length: int, keys: Callable) -> Broadcast:
    """A bitmap of the keys that occur more than once in the only column of ``texts``."""

    def count(batches):
        for batch in batches:
            for _, data, _ in tb.text_pieces(batch.column(0)):
                key, n = np.unique(keys(data, length), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.minimum(n, 2), pa.int32())], ["key", "n"])

    shared = texts.mapInArrow(count, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    return bitmap(shared, "key", KEY_BITS)


def with_bounded_keys(cuts: DataFrame, length: int, most: int = KEY_BYTES) -> DataFrame:
    """``cuts`` where each key of more than ``most`` bytes is split into its windows.

    Each window gets a hash of all its bytes as key, so equal ones still meet;
    those that occur once go.
    """
    size = F.sum(F.col("until") - F.col("start") + length)
    # Each of these keys stands for ``most`` bytes, so they are few.
    large = F.broadcast(materialize(cuts.groupBy("key").agg(size.alias("size")).where(F.col("size") > most).select("key"), "large-keys"))
    split = cuts.join(large, "key", "left_semi")
    wanted = _recurring(split.select("stretch"), length, _rolling)

    def single(batches):
        for batch in batches:
            doc, copy, start = (batch.column(c).to_numpy() for c in ("doc_id", "copy", "start"))
            # A stretch has up to a hundred times its bytes in windows.
            for top, data, offsets in tb.text_pieces(batch.column("stretch"), 1 << 17):
                at = _windows(data, offsets, length)
                key = _rolling(data, length)[at]
                held = passes(wanted, key)
                at, key = at[held], key[held]
                row = np.searchsorted(offsets, at, "right") - 1
                begin = start[top + row] + at - offsets[row]
                yield _batch(key.view(np.int64), doc[top + row], copy[top + row], begin, begin, [data[i : i + length].tobytes() for i in at])

    return cuts.join(large, "key", "left_anti").unionByName(split.mapInArrow(single, OUT))


def repeated_windows(docs: DataFrame, length: int = 100, most: int = KEY_BYTES, slices: int = SLICES) -> DataFrame:
    """Ranges ``start`` to ``until`` of windows that occur earlier, by ``doc_id, copy``.

    ``docs`` holds ``doc_id, copy, text``. Each task marks repeats among its own
    rows and passes on the earliest window of each kind only, so a passage that
    is everywhere costs one stretch per task. ``slices`` changes the disk space
    needed, not the result.
    """

    wanted = _recurring(docs.select("text"), length, _anchor_hashes)

    def cut(batches):
        for batch in batches:
            ids, copies = (batch.column(i).to_numpy() for i in (0, 1))
            for top, data, offsets in tb.text_pieces(batch.column(2)):
                at = _windows(data, offsets, length)
                key, around, value = _anchors(data, length)
                at = at[passes(wanted, value[around[at]])]
                key = key[at]
                row = np.searchsorted(offsets, at, "right") - 1
                start, doc, copy = at - offsets[row], ids[top + row], copies[top + row]
                first, later = _earliest(_kinds(data, at, length), (doc, copy, start))
                a, b = _runs(at[later], row[later])
                yield _batch([None] * len(a), doc[later][a], copy[later][a], start[later][a], start[later][b], [None] * len(a))
                at, key, row, doc, copy, start = (v[first] for v in (at, key, row, doc, copy, start))
                a, b = _runs(at, key, row)
                yield _batch(key.view(np.int64)[a], doc[a], copy[a], start[a], start[b], [data[i : j + length].tobytes() for i, j in zip(at[a], at[b])])

    cuts = docs.select("doc_id", "copy", "text").mapInArrow(cut, OUT)
    cuts = materialize(cuts.withColumn("slice", F.pmod("key", F.lit(slices))), "stretches", partitionBy="slice", compression="zstd")

    def compare(rows: pa.Table) -> pa.RecordBatch:
        place = doc, copy, start = [rows[c].to_numpy() for c in ("doc_id", "copy", "start")]
        _, data, offsets = next(tb.text_pieces(rows["stretch"].combine_chunks(), 1 << 62))
        # Copies bring equal stretches: all windows of the later ones are repeats, and only the earliest is compared with others.
        same = tb.word_hashes(data, offsets[:-1], offsets[1:])
        lone, repeat = _earliest(np.unique(same, return_inverse=True)[1], tuple(place))
        n = np.diff(offsets) - length + 1
        row = np.repeat(np.flatnonzero(lone), n[lone])
        within = np.arange(len(row)) - np.repeat(np.cumsum(n[lone]) - n[lone], n[lone])
        _, later = _earliest(_kinds(data, offsets[row] + within, length), (doc[row], copy[row], start[row] + within))
        row, within = row[later], within[later]
        a, b = _runs(within, row)
        found = np.r_[np.flatnonzero(repeat), row[a]]
        begin, end = np.r_[start[repeat], start[row[a]] + within[a]], np.r_[(start + n - 1)[repeat], start[row[a]] + within[b]]
        return _batch([None] * len(found), doc[found], copy[found], begin, end, [None] * len(found))

    def meet(batches):
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]) if kept is not None else table
            if not table.num_rows:
                continue
            # The last key may go on in the next batch.
            key = table["key"].to_numpy()
            whole = int(np.searchsorted(key, key[-1]))
            kept = table.slice(whole)
            if whole:
                yield compare(table.slice(0, whole))
        if kept is not None and kept.num_rows:
            yield compare(kept)

    def met(part: int) -> DataFrame:
        own = with_bounded_keys(cuts.where(F.col("slice") == part).drop("slice"), length, most)
        found = own.repartition("key").sortWithinPartitions("key").mapInArrow(meet, OUT)
        return materialize(found.select("doc_id", "copy", "start", "until"), "ranges")

    return reduce(DataFrame.unionByName, map(met, range(slices)), cuts.where("slice is null").select("doc_id", "copy", "start", "until"))


def without_repeated_spans(docs: DataFrame, length: int = 100, most: int = KEY_BYTES, slices: int = SLICES) -> DataFrame:
    """Each text as bytes without those that ``length`` equal bytes cover which also start earlier.

    Earlier means in a document of smaller id, or before in the same one.
    Overlapping repeats count, and all are judged on the input. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_bytes, spans`` (removed ``start, end``) and ``kept``, the bytes left. Null
    texts count as empty and null ids come first. Different texts of one id
    follow by hash; equal rows are one document and share the result. Windows are
    compared in groups of ``most`` bytes or, of larger ones, by equal windows,
    in ``slices`` that follow each other and share the disk space.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    ranges = repeated_windows(own, length, most, slices).distinct().groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "until")).alias("ranges"))

    def remove(batches):
        for batch in batches:
            size, spans, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    np.add.at(edges, ranges.values.field("start").to_numpy(), 1)
                    np.add.at(edges, ranges.values.field("until").to_numpy() + length, -1)
                gone = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
                turn = np.flatnonzero(gone[1:] != gone[:-1])
                size.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in zip(turn[::2], turn[1::2])])
                kept.append(data[~gone[1:-1]].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    marked = own.join(ranges, ["doc_id", "copy"], "left").select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary"), "ranges")
    return marked.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def digest(cleaned: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the SHA-256 of what is kept."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
