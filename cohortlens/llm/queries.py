"""Jobs over the document and page tables of a folder: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    exact_dedup,
    fingerprints,
    html_extraction,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    phrase_mining,
    source_mixing,
    substring_dedup,
    toxicity,
    unigram_pieces,
)
from cohortlens.llm.work import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages an earlier document already holds."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts; the older half of the documents is the stored snapshot, the rest the new batch."""
    documents = read_table(spark, root, "documents")
    middle = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    return exact_dedup.duplicate_groups(documents.where(F.col("doc_id") <= middle), documents.where(F.col("doc_id") > middle))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dedup.near_duplicate_groups(read_table(spark, root, "documents"), words=4, percent=80)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last quarter comes from the next document."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    n_chars = F.length("text")
    moved = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - moved), F.substring("next_text", F.lit(1), moved))
    rows = fingerprints.with_next(read_table(spark, root, "documents"), {"text": text, "sketch": fingerprints.sketch(text)}, ranges)
    rows = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    rows = rows.withColumn("edited_sketch", fingerprints.sketch(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def _held_out() -> Column:
    """A fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by profiles learned from the documents that are not held out."""
    documents = read_table(spark, root, "documents")
    found = language_id.identify(documents, language_id.learn_profiles(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model learned from labelled documents that are not held out."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~_held_out()).select("doc_id", "toxic")
    found = toxicity.score(documents, toxicity.fit(documents.select("doc_id", "text").join(labels, "doc_id")))
    return found.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, each source in its share of the corpus."""
    return packing.pack(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    found = html_extraction.extract_articles(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that occur, exactly or nearly, elsewhere before."""
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as scored pieces, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = unigram_pieces.decode(unigram_pieces.encode(read_table(spark, root, "documents"), model), model)
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "text")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most clearly."""
    return phrase_mining.mine_phrases(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture with weights 1, 2 and 3 takes of every document."""
    plan = source_mixing.plan_mixture(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
