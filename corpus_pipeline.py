"""A training corpus from raw documents: five stages, each written and read again.

1. Toxic documents go.
2. Of each group of near copies, the document with the smallest id stays.
3. Passages of 400 bytes or more that occur elsewhere are cut out.
4. Sources are mixed to their target weights; each copy of a document is a row of its own.
5. The mixed texts are encoded, each in two sampled ways.

Every stage takes ``(spark, docs, tables_dir)`` and works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, ngram_join, pieces, suffix_dedup, toxicity
from tessera.session import fresh_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.7; a model is fitted on the labels of the table folder."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that occur elsewhere."""
    return suffix_dedup.without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two sampled encodings of each text."""
    return pieces.encode_samples(docs, pieces.read_vocabulary())


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeated passages", cut_repeats),
          ("source mix", mix), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs, work = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
    return docs
