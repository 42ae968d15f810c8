"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    rows_per_class: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``rows_per_class`` documents for each of label 0 and 1.

    Documents are picked by a hash of their id, so a rerun picks the same ones.
    Ids with missing or contradicting labels are left out. Only the picked ids,
    whose number is bounded by the parameter, are broadcast.
    """
    known = (labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).alias("_most"))
             .where(F.col("label") == F.col("_most")).select("doc_id", "label"))
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for value in (0, 1)]
    ids = picked[0].unionByName(picked[1])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
