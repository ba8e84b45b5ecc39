"""Find documents that hold benchmark items, also with their passages in another order.

Greedy string tiling covers an item with the longest passages that a document
shares with it; the share of the item's words covered decides. Only stretches
of a document whose word n-grams all occur in the benchmark can be covered, so
each task cuts those out and nothing else of a document is moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.llm import textbatch as tb
from optscreen.llm.membership import bitmap, passes
from optscreen.sources.scratch import materialize


def _word_lists(column: pa.Array, size: int):
    """Word hashes of each text and the hashes of its n-grams of ``size`` words."""
    for _, data, offsets in tb.text_pieces(column):
        starts, ends, first = tb.words(data, offsets, tb.ALPHANUMERIC)
        word = tb.word_hashes(data, starts, ends)
        grams = tb.ngram_hashes(word, size)
        for a, b in zip(first[:-1], first[1:]):
            yield word[a:b], grams[a : max(a, b - size + 1)]


def _items(benchmark: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            lists = list(_word_lists(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(tb.list_column([x[i].view(np.int64) for x in lists]) for i in (0, 1))], ["item_id", "item", "grams"])

    return benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).mapInArrow(run, "item_id long, item array<long>, grams array<long>")


def _shared_stretches(docs: DataFrame, seeds: DataFrame, size: int) -> DataFrame:
    """Stretches of documents whose n-grams may all be seeds: ``doc_id, start, words, grams``.

    Seeds go to the tasks as a bitmap of fixed size, whatever their number; the
    join on exact hashes sorts out what it lets through.
    """
    shared = bitmap(seeds, "gram")

    def run(batches):
        for batch in batches:
            rows, starts, words, grams = [], [], [], []
            for row, (word, gram) in enumerate(_word_lists(batch.column(1), size)):
                known = np.r_[False, passes(shared, gram), False]
                edge = np.flatnonzero(known[1:] != known[:-1])
                for a, b in zip(edge[::2], edge[1::2]):
                    rows.append(row)
                    starts.append(a)
                    words.append(word[a : b + size - 1].view(np.int64))
                    grams.append(gram[a:b].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), tb.list_column(words), tb.list_column(grams)], ["doc_id", "start", "words", "grams"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    return texts.mapInArrow(run, "doc_id long, start long, words array<long>, grams array<long>")


def _matches(item: list[int], text: list[int], free_item: list[bool], free_text: list[bool], size: int) -> list[tuple[int, int, int]]:
    """Longest common passages ``(length, item position, text position)`` of ``size`` words or more that are free on both sides."""

    def running(words: list[int], free: list[bool]):
        """Position and Karp-Rabin hash of each free stretch of ``size`` words."""
        base, prime = 1_000_003, (1 << 61) - 1
        top, value, run = pow(base, size, prime), 0, 0
        for i, w in enumerate(words):
            value, run = (value * base + w, run + 1) if free[i] else (0, 0)
            if run > size:
                value -= words[i - size] * top
            value %= prime
            if run >= size:
                yield i - size + 1, value

    places: dict[int, list[int]] = {}
    for i, value in running(item, free_item):
        places.setdefault(value, []).append(i)
    found = []
    for j, value in running(text, free_text):
        for i in places.get(value, ()):
            if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                continue  # part of a longer passage that began before
            n = 0
            while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                n += 1
            if n >= size:
                found.append((n, i, j))
    return sorted(found, key=lambda m: (-m[0], m[1], m[2]))


def tile(item: list[int], text: list[int], least: int) -> list[tuple[int, int, int]]:
    """Cover ``item`` greedily by its longest passages in ``text``, none of them overlapping.

    Returns ``(length, item position, text position)`` of passages of ``least``
    words or more. Long passages are sought first; the length sought halves
    until ``least``. Ties go to the earliest place.
    """
    free_item, free_text, tiles = [True] * len(item), [True] * len(text), []
    size = max(least, len(item) // 2)
    while True:
        left = False
        for n, i, j in _matches(item, text, free_item, free_text, size):
            if all(free_item[i : i + n]) and all(free_text[j : j + n]):
                free_item[i : i + n] = free_text[j : j + n] = [False] * n
                tiles.append((n, i, j))
            else:
                left = True
        if not left:
            if size == least:
                return tiles
            size = max(least, size // 2)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, covered: float = 0.75, least: int = 5) -> DataFrame:
    """Documents that cover ``covered`` of a benchmark item's words with shared passages.

    Words are letters and digits in lower case. Returns ``doc_id, item_id,
    item_words, coverage`` and ``tiles``, the passages as ``length, item_start,
    doc_start`` in words. Items of fewer than ``least`` words match nothing,
    nor do null and empty texts or documents without id. Rows of one id count
    as one document; repeated items are reported once.
    """
    items = materialize(_items(benchmark, least).where(F.size("grams") > 0).dropDuplicates(["item_id"]), "items")
    seeds = materialize(items.select("item_id", F.explode("grams").alias("gram")).distinct(), "seeds")
    stretches = materialize(_shared_stretches(docs, seeds, least), "stretches")
    met = stretches.select("doc_id", "start", "words", F.explode("grams").alias("gram")).join(seeds, "gram").select("item_id", "doc_id", "start", "words").distinct()
    pairs = met.groupBy("item_id", "doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("stretches"), F.sum(F.size("words")).alias("most"))
    pairs = pairs.join(items.select("item_id", "item"), "item_id").where(F.col("most") >= covered * F.size("item"))

    def run(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                text, place = [], []
                for s in r["stretches"]:
                    text += [*s["words"], None]
                    place += range(s["start"], s["start"] + len(s["words"]) + 1)
                # A gap between stretches matches no word.
                text = [-1 - (1 << 63) if w is None else w for w in text]
                tiles = tile(r["item"], text, least)
                out.append({"doc_id": r["doc_id"], "item_id": r["item_id"], "item_words": len(r["item"]), "coverage": sum(t[0] for t in tiles) / len(r["item"]), "tiles": [{"length": n, "item_start": i, "doc_start": place[j]} for n, i, j in tiles]})
            if out:
                yield pa.RecordBatch.from_pylist(out, SCHEMA)

    found = pairs.select("doc_id", "item_id", "item", "stretches").mapInArrow(run, "doc_id long, item_id long, item_words long, coverage double, tiles array<struct<length: long, item_start: long, doc_start: long>>")
    return found.where(F.col("coverage") >= covered)


SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "item_words": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct({"length": pa.int64(), "item_start": pa.int64(), "doc_start": pa.int64()})),
    }
)
