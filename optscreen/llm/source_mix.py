"""Mix document sources to target shares by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optscreen.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight`` with weights 1 to ``cycle``, repeating, by code point order; the null source is last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select("source", (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Words that each source shall give, one row per source.

    The words of all sources are shared by weight. A source gives ``most``
    times its own words at most; what it can't give goes to the others by
    weight. Sources fill up in the order of their words per weight, so one pass
    over the sorted sources finds those that are full.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    named = totals.join(weights.select(F.col("source").alias("named"), F.col("weight").cast("double")), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    limit = F.col("source_size") * most
    shared = named.withColumns(
        {
            "limit": limit,
            "all": F.sum("source_size").over(every),
            "full_before": F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - limit,
            "weight_left": F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    ).withColumn("full", F.expr("limit * weight_left <= weight * (all - full_before)"))
    left = F.col("all") - F.sum(F.expr("if(full, limit, 0)")).over(every)
    open_weight = F.sum(F.expr("if(full, 0, weight)")).over(every)
    return shared.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * left / open_weight).cast("double")).select("source", "source_size", "docs", "target")


def _ranked(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each document with its certain copies and its rank for one copy more: random odds over inclusion odds."""
    named = targets.withColumnRenamed("source", "named")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    joined = docs.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    return joined.withColumns({"certain": F.floor(ratio + 1e-9).cast("long"), "draw": draw}).withColumn("chance", F.greatest(ratio - F.col("certain"), F.lit(1e-12))).withColumn(
        "rank", (F.col("draw") / (1 - F.col("draw"))) / (F.col("chance") / (1 - F.col("chance")))
    )


def _cut(ranked: DataFrame, whole: bool) -> DataFrame:
    """The rank at which each source's words, summed by rank, reach its ``open`` words.

    Returns ``named, cut, got``: the rank of the last document taken and the
    words taken. The document that crosses the line counts if most of it lies
    before the line, or never if ``whole``. Words are summed per slice of the
    draw first, as many slices as a slice has documents, so no task sees a
    whole source.
    """
    ranked = ranked.withColumn("slice", F.floor(F.col("draw") * F.ceil(F.sqrt("docs"))))
    by_source = Window.partitionBy("source")
    running = by_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("open").alias("open"))
    slices = slices.withColumn("before", F.sum("words").over(running) - F.col("words"))
    met = slices.where("before < open").groupBy("source").agg(F.max(F.struct("slice", "before")).alias("at"))
    met = met.select(F.col("source").alias("named"), F.col("at.slice").alias("at"), "at.before")
    last = ranked.join(met, F.col("source").eqNullSafe(F.col("named")) & (F.col("slice") == F.col("at")))
    last = last.withColumn("reached", F.col("before") + F.sum("size").over(by_source.orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    taken = F.col("reached") - (0 if whole else F.col("size") / 2) <= F.col("open")
    ends = last.groupBy("named").agg(F.max(F.when(taken, F.col("rank"))).alias("cut"), F.min("rank").alias("first"), F.max(F.when(taken, F.col("reached"))).alias("got"), F.max("before").alias("before"))
    return ends.select("named", F.coalesce("cut", F.col("first") * (1 - 1e-12)).alias("cut"), F.coalesce("got", "before").alias("got"))


def sampling_plan(sized: DataFrame, weights: DataFrame, most: int = 3, seed: int = 17) -> DataFrame:
    """Targets, and the ranks up to which each source gives one copy more than its certain ones.

    ``sized`` holds ``doc_id, source, size``. This is Pareto order sampling: the
    documents of smallest rank are taken until the next one would exceed the
    words that certain copies leave open. What is then still open, less than
    that one document, is filled by rank from later documents that fit.
    """
    targets = materialize(source_targets(sized, weights, most), "targets")
    ranked = _ranked(sized, targets, seed).withColumn("open", F.col("target") - F.col("certain") * F.col("source_size"))
    first = materialize(_cut(ranked, True), "cut")
    rest = ranked.join(first, F.col("source").eqNullSafe(F.col("named"))).drop("named").withColumn("open", F.col("open") - F.col("got"))
    second = _cut(rest.where("rank > cut and size <= open").drop("cut", "got"), False).select(F.col("named").alias("again"), F.col("cut").alias("fill_cut"))
    plan = targets.join(first, F.col("source").eqNullSafe(F.col("named")), "left").join(second, F.col("source").eqNullSafe(F.col("again")), "left")
    return materialize(plan.drop("named", "again"), "plan")


def copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs``, with their ``size``, and ``copies``: how often the mix takes each, and its source's size and target."""
    ranked = _ranked(docs, plan, seed)
    still = F.col("target") - F.col("certain") * F.col("source_size") - F.col("got")
    more = (F.col("rank") <= F.col("cut")) | ((F.col("size") <= still) & (F.col("rank") <= F.col("fill_cut")))
    return ranked.withColumn("copies", F.coalesce(F.col("certain") + F.coalesce(more, F.lit(False)).cast("long"), F.lit(0)))


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of each text; a null text has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of each text."""
    return with_size(docs).select("doc_id", "source", "size")


def mixed_documents(docs: DataFrame, most: int = 3, seed: int = 17) -> DataFrame:
    """Words that a mix takes of each document, repeats counted.

    ``docs`` needs ``doc_id, source, text``; other columns are ignored. Returns
    ``doc_id, size, source_size, target, taken, copies``, one row per input row.
    Equal ids share one random draw, so a rerun takes the same documents. Null
    sources form a source, empty texts take nothing, no rows give no rows.
    """
    sized = materialize(sized_documents(docs), "sizes")
    plan = sampling_plan(sized, repeating_weights(sized), most, seed)
    return copies(sized, plan, seed).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
