"""From raw documents to packed training sequences.

Each stage takes the documents the stage before it kept. Results are written as Parquet in the shared
folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, language_id, near_dedup, packing, substring_dedup
from cohortlens.llm.work import read_table, saved


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and short ones that have none of any profile's n-grams."""
    found = language_id.identify(docs, language_id.learn_profiles(docs)).where("score > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_semi")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts; the older half of the documents is the stored snapshot."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    groups = exact_dedup.duplicate_groups(docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id") > middle))
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return docs.join(near_dedup.near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; documents left empty go."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed > 0").select(F.col("doc_id").alias("id"), "text")
    text = F.coalesce("cut.text", "docs.text")
    changed = docs.alias("docs").join(cut.alias("cut"), F.col("docs.doc_id") == F.col("cut.id"), "left").where("cut.id IS NULL OR cut.text != ''")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*(columns.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens with every source in its share, as pieces with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
