"""A quality classifier taught by overlapping heuristics instead of hand labels.

Each heuristic votes good, bad or nothing on a text. Expectation-maximisation
estimates how accurate each one is from how they agree over all documents.
The resulting label of a bounded sample trains a linear scorer over hashed
features of the text, which then judges every document.

Well-written abuse passes such heuristics. Beginnings of words that mark it are
learned from hand labels, so inflected and compound forms count too. A document
that is more likely abusive than not is not kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optscreen.llm import textbatch as tb
from optscreen.llm.columns import packed
from optscreen.llm.spot_signatures import COMMON
from optscreen.sources.scratch import materialize

BITS = 12
SAMPLE = 10_000
LEAST = 0.4
# Abusive words are learned from so many labelled documents at most, by their first bytes.
LABELLED = 20_000
BEGINNING = 6
# They stand in this share of the toxic texts at least, and make up so many times more
# of their words than of others'.
TOXIC_SHARE = 0.01
TOXIC_LIFT = 20
_WHITE = ~tb.SPACED
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SYMBOL = ~_LETTER & ~_WHITE
_SYMBOL[48:58] = False
_SYMBOL[[ord(c) for c in ".,;:'\"()-?"]] = False

MEASURES = ("symbols", "capitals", "repeated", "echoed", "common", "word_length", "words")


def _measures(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each row, and the hashed word of every word with the position of each row's first."""
    lower = tb.LOWER[data]
    starts, ends, first = tb.words(lower, offsets)
    word = tb.word_hashes(lower, starts, ends)
    n = np.diff(first)

    def per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return sums[at[1:]] - sums[at[:-1]]

    letters = np.maximum(per_row(_LETTER[data], offsets), 1)
    repeated = np.zeros(len(word), bool)
    repeated[1:] = word[1:] == word[:-1]
    repeated[first[:-1][n > 0]] = False
    echoed = np.zeros(len(word), bool)
    echoed[2:] = word[2:] == word[:-2]
    echoed[first[:-1][n > 0]] = echoed[first[:-1][n > 1] + 1] = False
    least = np.maximum(n, 1)
    rows = [
        per_row(_SYMBOL[data], offsets) / least,
        per_row(_UPPER[data], offsets) / letters,
        per_row(repeated, first) / least,
        per_row(echoed, first) / least,
        per_row(np.isin(word, common), first) / least,
        per_row(_LETTER[data], offsets) / least,
        n,
    ]
    return np.stack(rows, 1).astype(np.float64), word, first


def _hashed(listed: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(listed).encode(), np.uint8)
    starts, ends, _ = tb.words(data, np.array([0, len(data)]))
    return tb.word_hashes(data, starts, ends)


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the first bytes of every word, and the position of each row's first word."""
    lower = tb.LOWER[data]
    starts, ends, first = tb.words(lower, offsets, tb.ALPHANUMERIC)
    return tb.word_hashes(lower, starts, np.minimum(ends, starts + BEGINNING)), first


def _slots(measures: np.ndarray, word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashed features per row: the share of words in each slot, and steps of each measure."""
    size = 1 << BITS
    n = np.diff(first)
    row = np.repeat(np.arange(len(n)), n)
    # The last letters of a word carry no meaning here, so words only share slots by their hash.
    out = np.bincount(row * size + (word >> np.uint64(64 - BITS)).astype(np.int64), minlength=len(n) * size).reshape(len(n), size).astype(np.float32)
    out = np.sqrt(out / np.maximum(n, 1)[:, None])
    steps = np.minimum(np.log2(1 + measures * np.array([32, 32, 32, 32, 32, 1, 1])) * 2, 31).astype(np.int64)
    for k in range(measures.shape[1]):
        slot = tb.mix((steps[:, k] + 1000 * (k + 1)).astype(np.uint64)) >> np.uint64(64 - BITS)
        out[np.arange(len(n)), slot.astype(np.int64)] += 1
    return out


def votes() -> dict[str, Column]:
    """What each heuristic says of a text's measures: 1 good, 0 bad, null nothing."""

    def vote(good: str, bad: str) -> Column:
        return F.when(F.expr(bad), 0).when(F.expr(good), 1)

    return {
        "symbols": vote("symbols < 0.05", "symbols > 1 or symbols > 0.4 and words >= 30"),
        "capitals": vote("capitals between 0.005 and 0.2", "capitals > 0.6"),
        "repeated": vote("repeated < 0.02", "repeated > 0.3"),
        "echoed": vote("echoed < 0.05", "echoed > 0.25"),
        "common": vote("common > 0.12", "common < 0.05 and words >= 20"),
        "word_length": vote("word_length between 2.5 and 7", "word_length > 9 or word_length < 1.5"),
        "words": vote("words >= 50 and common > 0.05", "words < 3"),
    }


def label_model(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 100) -> np.ndarray:
    """The chance that a document of each vote pattern is good, by expectation-maximisation.

    ``patterns`` holds each combination of votes and how many documents gave
    it. Heuristics count as independent once the true class is known. Each finds
    one kind of fault, so at the start good texts are taken to be rarely called
    bad and bad ones to pass most heuristics. Without votes the chance is the
    share of good documents.
    """
    vote = np.array([[-1 if v is None else v for v in p] for p, _ in patterns]).reshape(len(patterns), -1)
    weight = np.array([n for _, n in patterns], float)
    good, right = 0.8, np.repeat([[0.3], [0.98]], vote.shape[1], 1)
    belief = np.full(len(patterns), good)
    for _ in range(rounds):
        like = np.stack([np.where(vote < 0, 0, np.log(np.where(vote == c, right[c], 1 - right[c]))).sum(1) for c in (0, 1)])
        odds = np.clip(like[1] - like[0] + np.log(good / (1 - good)), -50, 50)
        belief = 1 / (1 + np.exp(-odds))
        good = np.clip((weight * belief).sum() / max(weight.sum(), 1), 0.01, 0.99)
        for c, share in ((0, 1 - belief), (1, belief)):
            said = (vote >= 0) * (weight * share)[:, None]
            right[c] = np.clip(((vote == c) * said).sum(0) + 8, None, None) / (said.sum(0) + 10)
    return belief


def _train(row: np.ndarray, slot: np.ndarray, value: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 1.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer, by gradient descent with momentum; the last one belongs to every text.

    Only the filled places of the texts' vectors are held: ``value`` in ``slot`` of text ``row``.
    """
    w, speed = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(rounds):
        score = np.bincount(row, value * w[slot], len(y)) + w[-1]
        off = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - y
        pull = np.bincount(slot, value * off[row], len(w))
        pull[-1] += off.sum()
        speed = 0.9 * speed - rate * 0.1 * (pull / max(len(y), 1) + decay * w)
        w += speed
    return w.astype(np.float32)


def fit(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights of the linear scorer.

    All documents count in the label model. The scorer learns from the
    ``sample`` documents of smallest hash, fewer if there are fewer.
    """

    common = _hashed(COMMON)

    def measure(batches):
        for batch in batches:
            rows = [_measures(data, offsets, common)[0] for _, data, offsets in tb.text_pieces(batch.column(0))]
            table = np.concatenate(rows) if rows else np.empty((0, len(MEASURES)))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, table.T)], ["pick", *MEASURES])

    pick = F.xxhash64("text")
    schema = "pick long, " + ", ".join(f"{m} double" for m in MEASURES)
    measured = docs.select("text", pick.alias("pick")).mapInArrow(measure, schema).select("pick", *[v.alias(f"v_{k}") for k, v in votes().items()])
    measured = materialize(measured, "votes")
    names = [f"v_{k}" for k in votes()]
    picked = measured.orderBy("pick").limit(sample).select(F.max("pick")).first()[0]
    if picked is None:
        return np.zeros((1 << BITS) + 1, np.float32)
    patterns = [(tuple(r[:-1]), r[-1]) for r in measured.groupBy(*names).count().collect()]
    belief = {p: b for (p, _), b in zip(patterns, label_model(patterns))}

    def teach(batches):
        for batch in batches:
            for _, data, offsets in tb.text_pieces(batch.column(0), 1 << 20):
                measures, word, first = _measures(data, offsets, common)
                for line, seen in zip(_slots(measures, word, first), measures):
                    at = np.flatnonzero(line)
                    yield pa.RecordBatch.from_arrays([pa.array([seen.tolist()], pa.list_(pa.float64())), tb.list_column([at], pa.int32()), pa.array([line[at].tolist()], pa.list_(pa.float32()))], ["seen", "slots", "weights"])

    taught = docs.where(pick <= picked).dropDuplicates(["text"]).select("text").mapInArrow(teach, "seen array<double>, slots array<int>, weights array<float>")
    taught = taught.select("slots", "weights", *[F.col("seen")[i].alias(m) for i, m in enumerate(MEASURES)]).select("slots", "weights", *[v.alias(f"v_{k}") for k, v in votes().items()])
    rows = taught.toArrow().combine_chunks()
    names = [f"v_{k}" for k in votes()]
    y = np.array([belief.get(p, 0.5) for p in zip(*(rows[v].to_pylist() for v in names))], np.float32)
    slots, parts = rows["slots"].combine_chunks(), rows["weights"].combine_chunks()
    row = np.repeat(np.arange(len(y)), slots.value_lengths().to_numpy())
    return _train(row, slots.flatten().to_numpy(), parts.flatten().to_numpy(), y)


class Abuse(NamedTuple):
    """What tells abuse: hashed word beginnings in order, and the log odds that each use adds.

    A text starts with the log odds ``before``, and each of its words takes
    ``per_word`` off, as a long text uses some such word by accident.
    """

    beginnings: np.ndarray = np.zeros(1, np.uint64)
    adds: np.ndarray = np.zeros(1)
    per_word: float = 0.0
    before: float = -50.0

    def chance(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The chance that each text is abusive."""
        word, first = _beginnings(data, offsets)
        at = np.minimum(np.searchsorted(self.beginnings, word), len(self.beginnings) - 1)
        added = np.r_[0, np.cumsum(np.where(self.beginnings[at] == word, self.adds[at], 0) - self.per_word)]
        return 1 / (1 + np.exp(-np.clip(np.diff(added[first]) + self.before, -50, 50)))


def learn_abuse(docs: DataFrame, labels: DataFrame, sample: int = LABELLED) -> Abuse:
    """Word beginnings that are usual in documents labelled toxic and rare in others.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); the ``sample`` labels of
    smallest hash count, and copies count once. Without toxic documents nothing
    is abusive.
    """

    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            for row, data, offsets in tb.text_pieces(batch.column(0)):
                word, first = _beginnings(data, offsets)
                for i, (start, end) in enumerate(zip(first[:-1], first[1:]), row):
                    # Copies, near ones too, mostly share their smallest five-word hash.
                    least = tb.ngram_hashes(word[start:end], min(5, max(end - start, 1))).min(initial=np.uint64(2**64 - 1))
                    # The value 0 stands for the whole text.
                    found, uses = np.unique(word[start:end], return_counts=True)
                    found, uses = np.r_[np.uint64(0), found].view(np.int64), np.r_[end - start, uses]
                    yield pa.RecordBatch.from_arrays([pa.array([least]).view(pa.int64()), pa.array([toxic[i]], pa.int32()), tb.list_column([found]), tb.list_column([uses])], ["copies", "toxic", "found", "uses"])

    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where("text is not null").join(F.broadcast(labels.withColumnRenamed("toxic", "is_toxic")), "doc_id").select("text", "is_toxic")
    words = texts.mapInArrow(count, "copies long, toxic int, found array<long>, uses array<long>")
    words = words.groupBy("copies").agg(F.max(F.struct("toxic", "found", "uses")).alias("text")).select("text.toxic", F.inline(F.arrays_zip("text.found", "text.uses")))
    is_toxic = F.col("toxic") == 1
    counts = words.groupBy("found").agg(
        F.count(F.when(is_toxic, 1)).alias("texts"),
        F.count(F.lit(1)).alias("all"),
        F.sum(F.when(is_toxic, F.col("uses")).otherwise(0)).alias("toxic"),
        F.sum(F.when(is_toxic, 0).otherwise(F.col("uses"))).alias("other"),
    )
    counts = materialize(counts, "label-words")
    total = counts.where("found = 0").first()
    if total is None or not total.toxic:
        return Abuse()
    # A text has few words that a given share of all toxic ones have too, so the list stays short.
    share, usual = F.col("toxic") / total.toxic, (F.col("other") + 1) / (total.other + 1)
    listed = counts.where((F.col("found") != 0) & (F.col("texts") >= TOXIC_SHARE * total.texts) & (share >= TOXIC_LIFT * usual))
    rows = sorted((r.found % 2**64, r.adds, r.more) for r in listed.select("found", F.log(share / usual).alias("adds"), (share - usual).alias("more")).collect())
    if not rows:
        return Abuse()
    found, adds, more = zip(*rows)
    return Abuse(np.array(found, np.uint64), np.array(adds), sum(more), float(np.log(total.texts / (total["all"] - total.texts + 1))))


def judge(docs: DataFrame, weights: np.ndarray, abuse: Abuse = Abuse()) -> DataFrame:
    """``text``, the other columns as ``rest``, ``quality`` and ``abusive``.

    ``quality`` is the chance that a text is good; one without words has 0.
    ``abusive`` is the chance that it is abusive.
    """
    common = _hashed(COMMON)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        for batch in batches:
            out, abusive = [], []
            for _, data, offsets in tb.text_pieces(batch.column(0), 1 << 20):
                abusive.append(abuse.chance(data, offsets))
                measures, word, first = _measures(data, offsets, common)
                for at in range(0, len(measures), 512):
                    part = first[at : at + 513]
                    x = _slots(measures[at : at + 512], word[part[0] : part[-1]], part - part[0])
                    p = 1 / (1 + np.exp(-np.clip(x @ shared.value[:-1] + shared.value[-1], -30, 30)))
                    out.append(np.where(np.diff(part) > 0, p, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(out) if out else [], pa.float64()), pa.array(np.concatenate(abusive) if abusive else [], pa.float64())], ["text", "rest", "quality", "abusive"])

    table = packed(docs, "text")
    return table.mapInArrow(score, T.StructType([*table.schema, T.StructField("quality", T.DoubleType()), T.StructField("abusive", T.DoubleType())]))


def judged_documents(docs: DataFrame, labels: DataFrame | None = None, least: float = LEAST) -> DataFrame:
    """Quality of every document: ``doc_id, quality, abusive, keep``.

    ``keep`` is false below ``least``, and for abusive texts; what marks abuse
    is learned from ``labels``, and without labels nothing does. Null, empty and blank texts are not
    kept. Equal texts get equal scores; columns besides ``doc_id`` and ``text``
    are ignored.
    """
    abuse = learn_abuse(docs, labels) if labels is not None else Abuse()
    judged = judge(docs.select("doc_id", "text"), fit(docs), abuse)
    return judged.select("rest.doc_id", "quality", "abusive", F.expr(f"quality >= {least} and abusive < 0.5").alias("keep"))
