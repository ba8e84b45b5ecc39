"""Mine collocations: phrases of two and three words that occur together more than by chance.

Texts are read in shards of bounded size. Each shard gets an index over word
numbers: the word before each suffix, with suffixes in order (the
Burrows-Wheeler transform), and the word behind each prefix likewise. A phrase is
an interval of rows, and the words in the interval are its extensions with their
counts. Pairs come from extending words to the right, and phrases of three words
from extending frequent pairs to the left. The counts of all shards are then summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optscreen.llm import textbatch as tb
from optscreen.llm.membership import bitmap, passes
from optscreen.sources.scratch import materialize

SHARD_WORDS = 1 << 20
UNKNOWN = "und"
MOST_BITS = 28

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


# -- one shard ----------------------------------------------------------------
class PhraseIndex:
    """Counts of the phrases of one shard, whose text is a row of word numbers; 0 parts its pieces and ends it."""

    def __init__(self, text: np.ndarray, words: int):
        self.words = words
        self.counts = np.bincount(text, minlength=words)
        self.first = np.cumsum(self.counts) - self.counts  # first row of each word
        after = np.r_[text[1:], text[:1]]
        order = np.argsort(text.astype(np.int64) * words + after, kind="stable")
        self.before = text[order - 1]
        self.after = after[np.argsort(text, kind="stable")]

    def _extended(self, rows: np.ndarray, low: np.ndarray, count: np.ndarray):
        """Each interval's number, an extending word, how often it does, and how many rows hold smaller words."""
        interval = np.repeat(np.arange(len(low)), count)
        pair, n = np.unique(interval * self.words + rows[np.repeat(low, count) + _counting(count)], return_counts=True)
        parent, word = np.divmod(pair, self.words)
        before = np.cumsum(n) - n
        smaller = before - before[np.searchsorted(parent, parent)] if len(parent) else before
        inside = word > 0
        return parent[inside], word[inside], n[inside], smaller[inside]

    def pairs(self):
        """First and second word of all pairs, their counts, and the first row of each among the suffixes."""
        known = np.flatnonzero(self.counts[1:]) + 1
        parent, second, n, smaller = self._extended(self.after, self.first[known], self.counts[known])
        return known[parent], second, n, self.first[known[parent]] + smaller

    def extended_left(self, low: np.ndarray, count: np.ndarray):
        """For phrases given by their rows: the phrase's number, a word that stands before it, and how often."""
        return self._extended(self.before, low, count)[:3]


def _word_keys(langs: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Row, key, start and end of each word, and whether a new piece begins there; equal words of two languages differ."""
    starts, ends, first = tb.words(data, offsets, _WORD)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    key = np.maximum(tb.mix(tb.word_hashes(data, starts, ends) ^ langs[row].view(np.uint64)), np.uint64(1))
    piece = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
    opens = (np.diff(piece, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
    return row, key, starts, ends, opens


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PhraseIndex, np.ndarray, np.ndarray]]:
    """An index of each shard, with the key and the language of every word number."""
    keys, langs, size = [], [], 0

    def index():
        known, where, text = np.unique(np.concatenate([*keys, np.zeros(1, np.uint64)]), return_index=True, return_inverse=True)
        return PhraseIndex(text, len(known)), known.view(np.int64), np.concatenate([*langs, np.zeros(1, np.int64)])[where]

    for batch in batches:
        lang = batch.column(0).to_numpy()
        for at, data, offsets in tb.text_pieces(batch.column(1)):
            row, key, _, _, opens = _word_keys(lang[at:], tb.LOWER[data], offsets)
            place = np.arange(len(key)) + np.cumsum(opens)
            for values, found, kind in ((keys, key, np.uint64), (langs, lang[at + row], np.int64)):
                spaced = np.zeros(len(key) + int(opens.sum()), kind)
                spaced[place] = found
                values.append(spaced)
            size += len(key)
            if size >= SHARD_WORDS:
                yield index()
                keys, langs, size = [], [], 0
    if size:
        yield index()


def _rows(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, np.int64)) for c in columns], names.split())


# -- all shards ---------------------------------------------------------------
def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64(F.coalesce("lang", F.lit(UNKNOWN))).alias("lang"), "text")


def _common_pairs(texts: DataFrame, least: int) -> DataFrame:
    """``lang, a, b, n``: pairs of words that occur ``least`` times; single words have 0 as ``b``, and the sum of a language as ``a`` too."""

    def count(batches):
        for index, key, lang in _shards(batches):
            first, second, n, _ = index.pairs()
            yield _rows("lang a b n", lang[first], key[first], key[second], n)
            yield _rows("lang a b n", lang[1:], key[1:], np.zeros(len(key) - 1), index.counts[1:])
            spoken, which = np.unique(lang[1:], return_inverse=True)
            none = np.zeros(len(spoken))
            yield _rows("lang a b n", spoken, none, none, np.bincount(which, index.counts[1:]))

    sums = texts.mapInArrow(count, "lang long, a long, b long, n long").groupBy("lang", "a", "b").agg(F.sum("n").alias("n"))
    return sums.where(F.col("n") >= least)


def _pair_slot(a, b):
    """One value per pair of well-mixed keys, by bit operations that numpy and SQL share."""
    return a.bitwiseXOR(F.shiftleft(b, 32).bitwiseOR(F.shiftrightunsigned(b, 32)))


def _common_triples(texts: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``lang, a, b, c, n``: phrases of three words that occur ``least`` times; both of their pairs do so as well."""
    bits = min(MOST_BITS, max(16, (16 * pairs.count()).bit_length()))
    common = bitmap(pairs.select(_pair_slot(F.col("a"), F.col("b")).alias("slot")), "slot", bits)

    def known(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a.view(np.uint64), b.view(np.uint64)
        return passes(common, a ^ (b << np.uint64(32) | b >> np.uint64(32)))

    def count(batches):
        for index, key, lang in _shards(batches):
            second, third, n, low = index.pairs()
            held = known(key[second], key[third])
            second, third = second[held], third[held]
            parent, first, n = index.extended_left(low[held], n[held])
            second, third = second[parent], third[parent]
            held = known(key[first], key[second])
            yield _rows("lang a b c n", *(x[held] for x in (lang[first], key[first], key[second], key[third], n)))

    sums = texts.mapInArrow(count, "lang long, a long, b long, c long, n long").groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n"))
    return sums.where(F.col("n") >= least)


def _spelled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, word`` of the keys in ``wanted``, read from the texts."""
    slots = bitmap(wanted, "key")

    def read(batches):
        for batch in batches:
            lang = batch.column(0).to_numpy()
            for at, data, offsets in tb.text_pieces(batch.column(1)):
                data = tb.LOWER[data]
                _, key, starts, ends, _ = _word_keys(lang[at:], data, offsets)
                held = np.flatnonzero(passes(slots, key))
                found, once = np.unique(key[held], return_index=True)
                whole = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[held[once]], ends[held[once]])]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(whole, pa.string())], ["key", "word"])

    return texts.mapInArrow(read, "key long, word string").groupBy("key").agg(F.min("word").alias("word")).join(wanted, "key", "left_semi")


def _score(l: str, r: str) -> str:
    return f"(1000000 * cast(a as decimal(20,0)) * cast(a as decimal(20,0))) div (cast({l} as decimal(20,0)) * cast({r} as decimal(20,0)))"


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null language
    counts as ``und``; null and empty texts have no words. Words are what spaces and
    tabs separate, with A-Z in lower case; phrases never cross punctuation or line ends.

    A phrase needs ``least`` occurrences ``a``. Cut in two parts that occur ``l`` and
    ``r`` times, it scores ``a * a / (l * r)`` in millionths, at its worst cut. A pair
    leaves if ``covered`` percent of its occurrences are in one frequent longer phrase.
    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` words in the language.
    """
    texts = _texts(docs)
    found = materialize(_common_pairs(texts, least), "pairs")
    words = found.where("a != 0 and b = 0").select(F.col("a").alias("word"), F.col("n").alias("times"))
    pairs = found.where("b != 0")
    triples = materialize(_common_triples(texts, pairs, least), "triples")

    def times(table: DataFrame, word: str, name: str) -> DataFrame:
        return table.join(words.select(F.col("word").alias(word), F.col("times").alias(name)), word)

    inside = triples.select(F.explode(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "n"))).alias("p")).groupBy("p.a", "p.b").agg(F.max("p.n").alias("longer"))
    free = pairs.join(inside, ["a", "b"], "left").where(f"longer is null or 100 * longer < {covered} * n")
    two = times(times(free, "a", "l"), "b", "r").select("lang", F.array("a", "b").alias("words"), F.col("n").alias("a"), "l", "r").withColumn("score", F.expr(_score("l", "r")))

    counted = pairs.select("a", "b", "n")
    three = times(times(triples, "a", "l1"), "c", "r2")
    three = three.join(counted.toDF("a", "b", "l2"), ["a", "b"]).join(counted.toDF("b", "c", "r1"), ["b", "c"])
    three = three.select("lang", F.array("a", "b", "c").alias("words"), F.col("n").alias("a"), "l1", "r1", "l2", "r2").withColumns({"s1": F.expr(_score("l1", "r1")), "s2": F.expr(_score("l2", "r2"))})
    early = F.col("s1") <= F.col("s2")
    three = three.select("lang", "words", "a", *(F.when(early, x).otherwise(F.col(y)).alias(z) for x, y, z in ((F.col("l1"), "l2", "l"), (F.col("r1"), "r2", "r"), (F.col("s1"), "s2", "score"))))

    # Rows that tie with the last one stay until the phrases are spelled out.
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = materialize(two.unionByName(three).withColumn("place", F.rank().over(place)).where(F.col("place") <= top).drop("place"), "best")
    each = best.select("lang", "words", F.posexplode("words").alias("at", "key"))
    spelled = each.join(_spelled(texts, each.select("key").distinct()), "key").groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    names = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("name")).distinct().withColumn("lang", F.xxhash64("name"))
    totals = found.where("a = 0").select("lang", "n")
    ranked = best.join(spelled, "words").withColumn("rank", F.row_number().over(place.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    return ranked.join(names, "lang").join(totals, "lang").select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
