"""Corpus queries: each applies one operator to a whole table of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import collocations, decontamination, fingerprints, html_text, lm_scoring, mixing, ngram_join, pieces, \
    quality, quality_rules, suffix_dedup, toxicity
from tessera.llm.labelled import fold
from tessera.session import read_table


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity(docs, labels, usable=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.train_quality(docs, labels, usable=~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version of it."""
    docs = read_table(spark, tables_dir, "documents")
    return fingerprints.fingerprint_edits(docs, fingerprints.build_lexicon(docs))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return quality_rules.apply_rules(docs, quality_rules.gram_log_ratios(docs, labels))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document reads like trusted documents than like the corpus."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return lm_scoring.score_documents(docs, labels)


def sampled_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled encodings of every document."""
    return pieces.encode_samples(read_table(spark, tables_dir, "documents"), pieces.read_vocabulary())


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), words_each=4, percent=85)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings found elsewhere."""
    return suffix_dedup.removal_report(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    return decontamination.leak_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
