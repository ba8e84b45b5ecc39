"""Score texts by how usual their word pairs are in the whole corpus.

Stupid backoff over two words: a pair that other documents hold too scores its
share of its first word's count; any other word scores its share of all words,
times a constant. Pairs are counted and joined to the documents in slices of
their hash, one after the other, so the disks hold the pairs of one slice only.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.llm import textbatch as tb
from optscreen.sources.scratch import materialize

BACKOFF = 0.4
SLICES = 3
_LOW = (1 << 32) - 1


def _word_hashes(column: pa.Array):
    """Per piece of texts: its first row, a 32-bit hash of each word, and the position of each row's first word."""
    for top, data, offsets in tb.text_pieces(column):
        lower = tb.LOWER[data]
        starts, ends, first = tb.words(lower, offsets)
        yield top, tb.word_hashes(lower, starts, ends) >> np.uint64(32), first


def _words(docs: DataFrame) -> DataFrame:
    """``word, word_total``: how often each word stands in all texts."""

    def run(batches):
        for batch in batches:
            for _, word, _ in _word_hashes(batch.column(0)):
                found, n = np.unique(word, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("word_total"))


def _pairs(docs: DataFrame, part: int, parts: int) -> DataFrame:
    """``doc_id, pair, n``: each pair of neighbouring words of a document, as two 32-bit word hashes in one value.

    Only pairs whose hash falls into slice ``part`` of ``parts``. The first word of a text follows the word 0.
    """

    def run(batches):
        for batch in batches:
            for top, word, first in _word_hashes(batch.column(1)):
                before = np.r_[np.uint64(0), word[:-1]] if len(word) else word
                before[first[:-1][np.diff(first) > 0]] = 0
                pair = before << np.uint64(32) | word
                held = np.flatnonzero(tb.mix(pair) % np.uint64(parts) == part)
                first = np.searchsorted(held, first)
                pair = pair[held].view(np.int64)
                found = [np.unique(pair[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
                row = np.repeat(np.arange(len(found)) + top, [len(p) for p, _ in found])
                flat = [np.concatenate([f[i] for f in found]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int32())], ["doc_id", "pair", "n"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, pair long, n int")


def _slice_scores(pairs: DataFrame, words: DataFrame, every: int) -> DataFrame:
    """``doc_id, n_words, log_score`` over one slice of pairs.

    A pair's score depends on the pair alone, so it is worked out once per pair and then joined.
    """
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("total"), F.count("*").alias("docs"))
    before = F.shiftrightunsigned("pair", 32)
    counts = counts.withColumn("known", (F.col("docs") > 1) & (before != 0))
    counts = counts.withColumn("word", F.when(F.col("known"), before).otherwise(F.col("pair").bitwiseAND(F.lit(_LOW))))
    usual = F.log("total") - F.log("word_total")
    rest = F.log("word_total") + math.log(BACKOFF / every)
    scores = counts.join(words, "word").select("pair", F.when(F.col("known"), usual).otherwise(rest).alias("score"))
    return pairs.join(scores, "pair").groupBy("doc_id").agg(F.sum("n").alias("n_words"), F.sum(F.col("n") * F.col("score")).alias("log_score"))


def scored_documents(docs: DataFrame, slices: int = SLICES) -> DataFrame:
    """``doc_id, n_words, log_score`` and ``mean``, the log score per word.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows of
    one id are one document. A pair that a single row holds counts as unseen, so
    no text vouches for itself. Null, empty and blank texts have no words, score 0
    and a null mean. ``slices`` changes the disk space needed, not the result.
    """
    words = materialize(_words(docs), "words")
    every = words.agg(F.sum("word_total")).first()[0] or 1
    parts = [materialize(_slice_scores(_pairs(docs, part, slices), words, every), "scores") for part in range(slices)]
    scored = reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    ids = docs.select(F.col("doc_id").cast("long").alias("id")).distinct()
    return ids.join(scored, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log_score", F.lit(0.0)).alias("log_score"), (F.col("log_score") / F.col("n_words")).alias("mean")
    )
