"""Prepare a training corpus: judge, clean, de-duplicate, decontaminate and mix documents.

Each stage reads what its predecessor wrote, so a stopped run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen.llm import decontamination, jaccard_join, line_templates, quality, source_mix
from optscreen.llm.columns import packed, unpacked
from optscreen.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps: well written and without abuse."""
    abuse = quality.learn_abuse(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    good = quality.judge(docs, quality.fit(docs), abuse).where((F.col("quality") >= quality.LEAST) & (F.col("abusive") < 0.5))
    return unpacked(good, docs.columns, ("text",))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; their length is counted anew."""
    kept = line_templates.without_recurring_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one of smallest id; documents without id stay."""
    groups = jaccard_join.near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = materialize(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by ``copy``."""
    sizes = materialize(source_mix.sized_documents(docs), "sizes")
    plan = source_mix.sampling_plan(sizes, source_mix.repeating_weights(sizes))
    own = ("doc_id", "source", "text")
    taken = source_mix.copies(source_mix.with_size(packed(docs, *own)), plan).where("copies > 0")
    return unpacked(taken, docs.columns, own, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
