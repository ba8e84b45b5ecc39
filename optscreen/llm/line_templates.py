"""Drop lines that recur across documents, also where their variable fields differ.

Lines are parsed into a tree of fixed depth: number of words, then the first
words, with fields such as numbers and addresses left open. The lines of a leaf
share one template: the word that most of them hold at each place, or an open
field where they differ. A template recurs if texts hold it that are not near
copies of each other; a sketch of each text's shingles tells that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.llm import textbatch as tb
from optscreen.llm.columns import packed, unpacked
from optscreen.llm.membership import bitmap, passes
from optscreen.sources.scratch import materialize

# A word with one of these varies between otherwise equal lines: numbers, mail and web addresses.
_FIELD = np.zeros(256, bool)
_FIELD[[ord(c) for c in "0123456789@"]] = True
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_OPEN = np.uint64(1)

# Each text is sketched by the least of its word shingles in each of 64 ranges of hash values.
SHINGLE = 5
SKETCH = 64
SAME_TEXT = 0.6  # near copies of one text differ more from each other than from it, so less than their 0.75


def _lines(data: np.ndarray, offsets: np.ndarray, depth: int):
    """Lines with a word of letters: their row, number in the row, hash, leaf, first word and number of words; and all words."""
    starts, ends, first = tb.words(data, offsets)
    word = tb.word_hashes(data, starts, ends)

    def holds(table: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(table[data], dtype=np.int64)]
        return sums[ends] > sums[starts]

    field = holds(_FIELD)
    plain = holds(_LETTER) & ~field
    word[field] = _OPEN
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.r_[offsets[:-1], breaks + 1]) if len(data) else offsets[:0]
    at = np.r_[np.searchsorted(starts, begins), len(starts)]
    n = np.diff(at)
    row = np.searchsorted(offsets, begins, "right") - 1
    number = np.searchsorted(breaks, begins) - np.searchsorted(breaks, offsets[:-1])[np.minimum(row, len(offsets) - 2)]
    some = np.r_[0, np.cumsum(plain)]
    keep = some[at[1:]] > some[at[:-1]]
    at, n, row, number = at[:-1][keep], n[keep], row[keep], number[keep]
    # The position in its line makes each word's hash count once per place.
    line_of = np.searchsorted(at, np.arange(len(word)), "right") - 1
    place = np.arange(len(word)) - (at[np.maximum(line_of, 0)] if len(at) else 0)
    sums = np.r_[np.uint64(0), np.cumsum(tb.mix(word + place.astype(np.uint64)), dtype=np.uint64)]
    whole = tb.mix(sums[at + n] - sums[at] + n.astype(np.uint64))
    head = np.minimum(n, depth)
    leaf = tb.mix(sums[at + head] - sums[at] + n.astype(np.uint64) * np.uint64(7919))
    return row, number, whole, leaf, at, n, word


def _line_table(docs: DataFrame, depth: int) -> DataFrame:
    """One row per line: ``doc_id``, the text's hash ``copy``, ``number``, ``hash`` and ``leaf``."""

    def run(batches):
        for batch in batches:
            for at, data, offsets in tb.text_pieces(batch.column(2)):
                row, number, whole, leaf, *_ = _lines(data, offsets, depth)
                row = pa.array(row + at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(number, pa.int32()), pa.array(whole.view(np.int64)), pa.array(leaf.view(np.int64))],
                    ["doc_id", "copy", "number", "hash", "leaf"],
                )

    return docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("copy"), "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, "doc_id long, copy long, number int, hash long, leaf long")


def _words_of(docs: DataFrame, lines: DataFrame, depth: int) -> DataFrame:
    """``hash, words`` of the lines whose hash is in ``lines``, once each."""
    wanted = bitmap(lines, "hash")

    def run(batches):
        for batch in batches:
            for _, data, offsets in tb.text_pieces(batch.column(0)):
                *_, whole, _, at, n, word = _lines(data, offsets, depth)
                _, once = np.unique(whole, return_index=True)
                once = once[passes(wanted, whole[once])]
                yield pa.RecordBatch.from_arrays([pa.array(whole[once].view(np.int64)), tb.list_column([word[at[i] : at[i] + n[i]].view(np.int64) for i in once])], ["hash", "words"])

    return docs.select("text").mapInArrow(run, "hash long, words array<long>").join(lines, "hash", "left_semi").dropDuplicates(["hash"])


def _sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH`` bytes per text; equal bytes but 0 stand for a shared shingle. Short texts count single words."""
    lower = tb.LOWER[data]
    starts, ends, first = tb.words(lower, offsets)
    word, n = tb.word_hashes(lower, starts, ends), np.diff(first)
    row = np.repeat(np.arange(len(n)), n)
    gram = word.copy()
    long = np.flatnonzero((np.arange(len(word)) + SHINGLE <= first[1:][row]) & (n[row] >= SHINGLE))
    gram[long] = tb.ngram_hashes(word, SHINGLE)[long]
    counts = n[row] < SHINGLE
    counts[long] = True
    none = np.iinfo(np.uint64).max
    least = np.full(len(n) * SKETCH, none, np.uint64)
    np.minimum.at(least, row[counts] * SKETCH + (gram[counts] >> np.uint64(58)).astype(np.int64), gram[counts])
    return np.where(least == none, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(-1, SKETCH)


def _text_sketches(docs: DataFrame) -> DataFrame:
    """``copy, sketch`` of each different text."""

    def run(batches):
        for batch in batches:
            for at, data, offsets in tb.text_pieces(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(offsets) - 1), pa.array([s.tobytes() for s in _sketches(data, offsets)], pa.binary())], ["copy", "sketch"])

    return docs.where("text is not null").select(F.xxhash64("text").alias("copy"), "text").mapInArrow(run, "copy long, sketch binary").dropDuplicates(["copy"])


def _unlike(template: np.ndarray, sketch: np.ndarray, most: int) -> np.ndarray:
    """Positions of up to ``most`` texts per template, none of them like another; every text is like a chosen one until there are ``most``.

    The fullest sketches go first: a short text of common lines only is like many texts that are unlike each other.
    """
    _, group = np.unique(template, return_inverse=True)
    left, chosen = np.argsort(-(sketch > 0).sum(axis=1), kind="stable"), []
    for _ in range(most):
        if not len(left):
            break
        groups, first = np.unique(group[left], return_index=True)
        leader = left[first]
        chosen.append(leader)
        a, b = sketch[left], sketch[leader[np.searchsorted(groups, group[left])]]
        same = ((a == b) & (a > 0)).sum(axis=1) >= SAME_TEXT * ((a > 0) | (b > 0)).sum(axis=1)
        left = left[~same]
    return np.sort(np.concatenate(chosen)) if chosen else left


def _in_unlike_texts(holders: DataFrame, least: int) -> DataFrame:
    """The ``template`` values that ``least`` texts hold of which none is like another.

    ``holders`` has ``template, sketch``. Each task passes on ``least`` texts per
    template and batch at most, so a template that is everywhere stays small.
    """
    kind = "template long, sketch binary"

    def chosen(table: pa.Table) -> tuple[np.ndarray, pa.Table]:
        template = table["template"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        at = _unlike(template, sketch, least)
        return template[at], table.take(pa.array(at))

    def thin(batches):
        for batch in batches:
            yield from chosen(pa.Table.from_batches([batch]))[1].combine_chunks().to_batches()

    def settle(batches):
        open_ = None

        def full(template: np.ndarray) -> pa.RecordBatch:
            found, n = np.unique(template, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[n >= least], pa.int64())], ["template"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            template, table = chosen(pa.concat_tables([open_, table]) if open_ is not None else table)
            # The last template may go on in the next batch.
            whole = int(np.searchsorted(template, template[-1]))
            open_ = table.slice(whole).combine_chunks()
            yield full(template[:whole])
        if open_ is not None:
            yield full(open_["template"].to_numpy())

    return holders.mapInArrow(thin, kind).repartition("template").sortWithinPartitions("template").mapInArrow(settle, "template long")


def recurring_lines(docs: DataFrame, least: int = 5, depth: int = 3, alike: float = 0.7) -> DataFrame:
    """Lines whose template occurs in ``least`` different texts or more, as ``doc_id, copy, number``.

    Copies and near copies of one text count once. Only leaves with several
    forms and enough occurrences get a template. A line belongs to the template
    of its leaf if a share ``alike`` of its words agree, else it counts for itself.
    """
    held = materialize(_line_table(docs, depth), "lines")
    kinds = materialize(held.select("copy", "hash", "leaf").distinct().groupBy("hash", "leaf").agg(F.count("*").alias("docs")), "kinds")

    leaves = kinds.groupBy("leaf").agg(F.sum("docs").alias("all"), F.count("*").alias("forms")).where((F.col("all") >= least) & (F.col("forms") > 1)).select("leaf")
    forms = materialize(kinds.join(leaves, "leaf"), "forms")
    forms = materialize(forms.join(_words_of(docs, forms.select("hash"), depth), "hash"), "forms")
    words = forms.select("leaf", "hash", "docs", F.posexplode("words").alias("at", "word"))
    counts = words.groupBy("leaf", "at", "word").agg(F.sum("docs").alias("n"))
    most = counts.groupBy("leaf", "at").agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("of")).where("2 * top.n > of").select("leaf", "at", F.col("top.word").alias("word"))
    fits = words.join(most, ["leaf", "at", "word"]).groupBy("hash").agg(F.count("*").alias("agree"))
    member = forms.join(fits, "hash").where(F.col("agree") >= alike * F.size("words")).select("leaf", "hash", "docs")
    full = member.groupBy("leaf").agg(F.sum("docs").alias("all")).where(F.col("all") >= least).select("leaf")
    alone = kinds.where(F.col("docs") >= least).select("hash", F.col("hash").alias("template"))
    found = member.join(full, "leaf").select("hash", F.col("leaf").alias("template")).unionByName(alone)
    # A member's own texts are among those of its leaf, so the leaf alone is enough.
    found = found.groupBy("hash").agg(F.coalesce(F.max(F.when(F.col("template") != F.col("hash"), F.col("template"))), F.col("hash")).alias("template"))
    found = materialize(found, "templates")
    lines = materialize(held.select("doc_id", "copy", "number", "hash").join(found, "hash").drop("hash"), "recurring")
    holders = lines.select("copy", "template").distinct().join(_text_sketches(docs), "copy").select("template", "sketch")
    return lines.join(_in_unlike_texts(holders, least), "template").select("doc_id", "copy", "number")


def without_recurring_lines(docs: DataFrame, least: int = 5) -> DataFrame:
    """``docs`` without the lines whose template recurs in ``least`` or more different texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through. The new
    column ``lines_dropped`` tells how many lines went. Near copies count as one
    text, so they keep what only they share and lose what others hold too. A text
    of recurring lines only ends up empty. Null and empty texts and rows without
    id stay as they are.
    """
    drops = recurring_lines(docs, least).groupBy(F.col("doc_id").alias("of"), F.col("copy").alias("of_copy")).agg(F.collect_set("number").alias("drops"))
    own = ("doc_id", "text")
    table = packed(docs, *own)
    marked = table.join(drops, (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("of_copy")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("drops", number)), "\n")
    found = F.col("drops").isNotNull()
    cleaned = marked.select("doc_id", F.when(found, left).otherwise(F.col("text")).alias("text"), "rest", F.when(found, F.size("drops")).otherwise(0).alias("lines_dropped"))
    return unpacked(cleaned, docs.columns, own, F.col("lines_dropped"))
