"""Near-duplicate texts by an exact set-similarity join over word shingles.

Texts become sets of hashed shingles. The join is a grouped prefix join:

1. Texts with equal sets form one class.
2. A class is a candidate only if enough of a fixed share of its shingles
   occur in other classes too. Most texts leave here.
3. Shingles are ordered from rare to common. Two similar sets share a shingle
   among the first few of this order (the prefix). Classes of identical prefix
   and size form one group, and groups that share a prefix shingle meet in the
   family of the least group that holds it.
4. Members of a family are compared exactly, in blocks of bounded size that
   each return only as many links as connect what is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.llm import textbatch as tb
from optscreen.llm.components import connected_components
from optscreen.sources.scratch import materialize

BLOCK_SHINGLES = 100_000


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than ``size`` count as one shingle."""
    for _, data, offsets in tb.text_pieces(column):
        starts, ends, first = tb.words(tb.LOWER[data], offsets)
        word = tb.word_hashes(tb.LOWER[data], starts, ends)
        grams = tb.ngram_hashes(word, size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield tb.ngram_hashes(word[a:b], b - a) if b > a else grams[:0]


def _ceil_share(n, percent: int):
    return -(-n * percent // 100)


def _class_of(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(tb.mix(np.bitwise_xor.reduce(tb.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_classes(docs: DataFrame, percent: int, size: int, extra: int) -> DataFrame:
    """``doc_id, n_shingles, class`` per text and its ``probe``: the first shingles in hash order."""

    def run(batches):
        for batch in batches:
            n, key, probe = [], [], []
            for s in _sets(batch.column(1), size):
                n.append(len(s))
                key.append(_class_of(s) if len(s) else None)
                probe.append(s[: len(s) - _ceil_share(len(s), percent) + _ceil_share(len(s), extra)].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(key, pa.int64()), tb.list_column(probe)], ["doc_id", "n_shingles", "class", "probe"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, class long, probe array<long>")


def _candidates(classes: DataFrame, percent: int, extra: int) -> DataFrame:
    """Classes that hold enough probe shingles of other classes to be similar to any.

    Similar sets of m and n >= m shingles share at least ``extra`` percent of m
    within their probes, and m is at least ``percent`` of n. Each task counts
    what repeats within its own rows and sends such a shingle once, so a
    shingle of every text costs one row per task.
    """

    def run(batches):
        for batch in batches:
            owner = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            offsets = lists.offsets.to_numpy()
            flat = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
            row = np.repeat(np.arange(len(owner)), np.diff(offsets))
            order = np.argsort(flat, kind="stable")
            flat, row = flat[order], row[order]
            new = np.ones(len(flat), bool)
            new[1:] = flat[1:] != flat[:-1]
            group = np.cumsum(new) - 1
            at = np.flatnonzero(new)
            low, high = (f.reduceat(owner[row], at) if len(at) else owner[:0] for f in (np.minimum, np.maximum))
            repeated = low != high
            found = np.bincount(row[repeated[group]], minlength=len(owner)) if len(flat) else np.zeros(len(owner), np.int64)
            need = _ceil_share(_ceil_share(batch.column(1).to_numpy(zero_copy_only=False), percent), extra)
            k = len(at)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.array(flat[at], pa.int64()), pa.nulls(len(owner), pa.int64())]),
                    pa.concat_arrays([pa.array(low, pa.int64(), mask=repeated), pa.array(owner, pa.int64())]),
                    pa.concat_arrays([pa.nulls(k, pa.int32()), pa.array(found, pa.int32())]),
                    pa.concat_arrays([pa.nulls(k, pa.int32()), pa.array(need, pa.int32())]),
                ],
                ["shingle", "class", "found", "need"],
            )

    sent = classes.where("class is not null").select("class", "n_shingles", "probe").mapInArrow(run, "shingle long, class long, found int, need int")
    # A row without a class stands for several classes of one task; one without a shingle tells what a class found there and needs.
    met = "partition by coalesce(shingle, class), shingle is null"
    shared = f"int(count(*) over ({met}) > count(class) over ({met}) or min(class) over ({met}) != max(class) over ({met}))"
    found = sent.selectExpr("class", f"if(shingle is null, found, {shared}) as found", "coalesce(need, 0) as need").where("class is not null")
    return found.groupBy("class").agg(F.sum("found").alias("found"), F.max("need").alias("need")).where("found >= need").select("class")


def _similar_in_block(percent: int):
    """Links within one block of classes: every class to the first one of its similar chain."""

    def run(batches):
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                values = members.values
                ids = values.field("class").to_numpy(zero_copy_only=False)
                n = values.field("n_shingles").to_numpy(zero_copy_only=False)
                lists = values.field("common")
                sizes = np.diff(lists.offsets.to_numpy())
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ids, label = _chains(ids, n, sizes, flat, percent)
                keep = label != np.arange(len(ids))
                left.append(ids[keep])
                right.append(ids[label[keep]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (left, right)], ["a", "b"])

    return run


def _chains(ids: np.ndarray, n: np.ndarray, sizes: np.ndarray, flat: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The position of the first class that each class reaches through similar ones."""
    m = len(ids)
    row = np.repeat(np.arange(m), sizes)
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    held = count[column] > 1
    row, column = row[held], column[held]
    overlap = np.zeros((m, m), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, (1 << 22) // max(m, 1))
    distinct = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    for lo in range(0, int(distinct[-1]) + 1 if len(distinct) else 0, width):
        a, b = np.searchsorted(distinct, (lo, lo + width))
        dense = np.zeros((m, width), np.float32)
        dense[row[a:b], distinct[a:b] - lo] = 1
        overlap += dense @ dense.T
    similar = 100 * overlap.astype(np.int64) >= percent * (n[:, None] + n[None, :] - overlap.astype(np.int64))
    np.fill_diagonal(similar, True)
    label = np.arange(m)
    while True:
        low = np.where(similar, label[None, :], m).min(axis=1)
        low = np.minimum(low, low[low])
        if np.array_equal(low, label):
            return ids, label
        label = low


def similar_classes(docs: DataFrame, classes: DataFrame, percent: int, size: int, extra: int) -> DataFrame:
    """Links ``(a, b)`` between classes that connect all classes of similar sets."""
    # Stored first, so that the shuffles of the search are gone before texts are moved.
    candidates = materialize(_candidates(classes, percent, extra), "candidates")
    chosen = classes.join(candidates, "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    def run(batches):
        for batch in batches:
            sets = list(_sets(batch.column(0), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), tb.list_column([s.view(np.int64) for s in sets])],
                ["class", "n_shingles", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    sets = texts.select("text").mapInArrow(run, "class long, n_shingles long, shingles array<long>")
    # Ids can repeat, so another text of a chosen id may come along; it is a class of its own and does no harm.
    sets = materialize(sets.where("class is not null").dropDuplicates(["class"]), "sets")

    held = sets.select("class", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = held.join(common, "shingle").groupBy("class").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
    ranked = ranked.join(sets.select("class", "n_shingles"), "class")
    # Shingles of one class only come first in the order and match nothing, so the prefix keeps what is left of its length.
    own = F.col("n_shingles") - F.size("common")
    length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 - own
    ranked = ranked.where(length > 0).select("class", "n_shingles", F.col("common.shingle").alias("common"), F.slice("common.shingle", F.lit(1), length.cast("int")).alias("prefix"), own.alias("own"))
    ranked = materialize(ranked.withColumn("group", F.xxhash64("prefix", "n_shingles")), "ranked")

    groups = ranked.groupBy("group").agg(F.first("prefix").alias("prefix"), F.min("own").alias("own"))
    index = groups.select("group", "own", F.explode("prefix").alias("shingle"))
    pivots = index.groupBy("shingle").agg(F.min(F.struct("own", "group")).alias("pivot"))
    families = index.join(pivots, "shingle").select(F.col("pivot.group").alias("family"), "group").distinct()
    members = families.join(ranked.select("group", "class", "n_shingles", "common"), "group").drop("group")
    members = materialize(members, "members")

    blocks = members.groupBy("family").agg(F.count("*").alias("n"), F.ceil(F.greatest(F.sum(F.size("common")) / BLOCK_SHINGLES, F.count("*") / 1000)).cast("int").alias("blocks")).where("n > 1")
    member = F.struct("class", "n_shingles", "common").alias("member")
    dealt = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    dealt = dealt.select("family", "own", member, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.groupBy("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list("member").alias("members"))
    return dealt.where(F.size("members") > 1).select("members").mapInArrow(_similar_in_block(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Group texts whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable through similar texts. Null, empty and blank texts
    have no shingles and stand alone. Repeated ids are grouped by their texts;
    a row without id takes the smallest id of its group, or null.
    """
    extra = 7
    classes = materialize(shingle_classes(docs, percent, size, extra), "classes")
    roots = connected_components(similar_classes(docs, classes, percent, size, extra))
    least = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    rooted = least.join(roots.withColumnRenamed("node", "class"), "class", "left").select("class", "least", F.coalesce("root", "class").alias("root"))
    components = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("class", "component_id")
    found = classes.select("doc_id", "n_shingles", "class").join(components, "class", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
