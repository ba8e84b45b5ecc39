"""Fingerprints from the content words that follow common words, and their likeness.

Common words are spread evenly through prose and rare in menus and lists.
Each one anchors a chain of the next content words; the hashed chains of a text
are its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optscreen.sources.scratch import materialize

# Common words of English, French, German and Spanish.
COMMON = """
a an and are as be by for from in is it of on or that the this to was which with
au avec dans de des du elle en est et la le les ou par pas pour qui se sur un une
auf das dem den der die ein eine ist mit nicht sich und von zu
con del el las los no para por que su y
""".split()
LONG_WORD = 9


def signatures(text: Column, chain: int = 2) -> Column:
    """Sorted distinct hashes of the chains of a text.

    Letters and digits form words, in lower case. A chain also starts at the
    first word and at each long word, so texts of few common words have a
    fingerprint too. Null and empty texts have none.
    """
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    # Each run of common words becomes a mark on the content word after it.
    marked = F.regexp_replace(plain, rf" (?:{'|'.join(COMMON)})(?= )", "\u0001")
    marked = F.regexp_replace(marked, "\u0001+ ", " \u0001")
    marked = F.regexp_replace(marked, rf"^ (?=[^\u0001 ])| (?=\p{{L}}{{{LONG_WORD}}})", " \u0001")
    chains = F.regexp_extract_all(marked, F.lit("\u0001(?=((?:[^ ]+ ){1,%d}))" % chain), F.lit(1))
    hashes = F.transform(chains, lambda c: F.hash(F.translate(c, "\u0001", "")))
    return F.coalesce(F.array_sort(F.array_distinct(hashes)), F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows by ``order``; the last row gets the first one.

    Rows are dealt into ranges of the order column, as many as a range has rows
    on average; only the first row of each range is looked up across ranges.
    """
    low, high, n = rows.agg(F.min(order), F.max(order), F.count("*")).first()
    ranges = max(1, int(n**0.5))
    width = ((high or 0) - (low or 0)) // ranges + 1
    dealt = rows.withColumn("range", F.coalesce(F.floor((F.col(order) - F.lit(low or 0)) / width), F.lit(-1)))
    tied = [order, *columns]
    heads = dealt.groupBy("range").agg(F.min(order).alias("head"))
    following = F.lead(F.struct("range", "head")).over(Window.orderBy("range"))
    first = F.first(F.struct("range", "head")).over(Window.orderBy("range"))
    heads = materialize(heads.select(F.col("range").alias("after"), F.coalesce(following, first).alias("to")).select("after", "to.range", "to.head"), "heads")
    found = dealt.join(heads, (dealt["range"] == heads["range"]) & dealt[order].eqNullSafe(heads["head"])).groupBy("after").agg(F.min(F.struct(*tied)).alias("head"))
    led = dealt.withColumn("next", F.lead(F.struct(*tied)).over(Window.partitionBy("range").orderBy(*tied)))
    return led.join(found, led["range"] == found["after"], "left").withColumn("next", F.coalesce("next", "head")).drop("range", "after", "head")


def compared_fingerprints(docs: DataFrame, edited: Column) -> DataFrame:
    """Fingerprint each text, an edited form of it, and compare both and the next document's.

    ``docs`` needs ``doc_id`` and ``text``; ``edited`` is an expression over
    ``text`` and ``next.text``, the text of the following id. Null texts count
    as empty, rows of one id follow by their texts. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = read.withColumn("spots", signatures(F.col("text")))
    pairs = with_next(signed, "doc_id", ["text", "spots"]).withColumn("edited", edited)
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "spots", signatures(F.col("edited")).alias("edited_spots"), F.col("next.spots").alias("next_spots"))
    return pairs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("spots").cast("string").alias("fingerprint"),
        F.col("edited_spots").cast("string").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
