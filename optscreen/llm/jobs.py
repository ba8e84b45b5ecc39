"""Jobs that apply the text operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from optscreen.llm import backoff_lm, centroids, collocations, decontamination, jaccard_join, language_id, line_templates, packed_ids, quality, repeated_spans, source_mix


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_mix_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with repeating source weights takes of each document."""
    return source_mix.mixed_documents(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by similar sets of five-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    return language_id.identified_languages(_table(spark, sf_dir, "documents"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document and whether it is kept."""
    return quality.judged_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the passages they share."""
    return decontamination.contaminated_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return line_templates.without_recurring_lines(_table(spark, sf_dir, "documents"))


def without_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps without the 100-byte strings that occur earlier."""
    return repeated_spans.digest(repeated_spans.without_repeated_spans(_table(spark, sf_dir, "documents")))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How usual the word pairs of each document are in all documents."""
    return backoff_lm.scored_documents(_table(spark, sf_dir, "documents"))


def stored_token_ids(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's token ids stand in the packed files, and their checksum.

    ``tokenizer`` is a file of the tokenizers library; by default the byte-level one in the folder TOKENIZER_DIR.
    """
    return packed_ids.stored_ids(_table(spark, sf_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mined_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable vector with its cluster among 40 and the tightness of the clusters."""
    return centroids.centroid_clusters(_table(spark, sf_dir, "embeddings"))
