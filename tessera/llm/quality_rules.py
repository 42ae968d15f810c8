"""Quality rules: plain limits on a text, then a likelihood ratio of its n-grams.

The byte 4-grams of a text are hashed into a fixed number of buckets. Two
multinomials over the buckets, one counted on trusted documents and one on the
whole corpus, give each document the mean log ratio of its n-grams: text unlike
the trusted documents scores low. Documents below a fixed threshold are
rejected; nothing is sampled when deciding.

Missing or empty texts have no words and fail the plain limits.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import Block, Words, find_words, map_batches, mix, per_row, shingles, text_blocks
from tessera.llm.labelled import labelled_sample

BUCKETS = 1 << 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def gram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each 4-gram of bytes that lies within one text."""
    d = block.data.astype(np.uint32)
    if len(d) < 4:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = d[:-3] | d[1:-2] << np.uint32(8) | d[2:-1] << np.uint32(16) | d[3:] << np.uint32(24)
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    whole = row[:-3] == row[3:]
    return row[:-3][whole], ((gram * np.uint32(2654435761)) >> np.uint32(16))[whole].astype(np.int64)


def gram_log_ratios(docs: DataFrame, labels: DataFrame, trusted_rows: int = 20000) -> np.ndarray:
    """Log ratio of each bucket's share in trusted documents and in the corpus.

    The corpus counts cover every document. Trusted are up to ``trusted_rows``
    documents whose ``labels.quality`` is 1. With none, all ratios are 0.
    """
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                total += np.bincount(gram_buckets(block)[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    def shares(texts: DataFrame) -> np.ndarray:
        rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
        n = np.full(BUCKETS, 0.5)
        n[rows["bucket"].to_numpy(np.int64)] += rows["n"].to_numpy(float)
        return n / n.sum()

    trusted = shares(labelled_sample(docs, labels.where("quality = 1"), "quality", F.lit(True), trusted_rows))
    return np.zeros(BUCKETS) if np.ptp(trusted) == 0 else np.log(trusted / shares(docs))


def repeated_words(words: Words, rows: int, window: int = 3) -> np.ndarray:
    """Words of each row inside a run of ``window`` words that the row has twice or more."""
    row, key = shingles(words, window)
    if not len(key):
        return np.zeros(rows, np.int64)
    key = mix(key + row.astype(np.uint64))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    twice &= row >= 0
    covered = np.zeros(len(words.key), bool)
    for k in range(window):
        covered[k:k + len(key)] |= twice
    return per_row(rows, words.row[covered])


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = Counter(text.split("\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(" \t\v\f\r"))


def apply_rules(docs: DataFrame, log_ratios: np.ndarray, least_words: int = 50,
                most_repeated_percent: int = 50, least_ratio: float = -0.25) -> DataFrame:
    """Counts and verdict for each row of ``docs``; only ``doc_id`` and ``text`` are read.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than the given percentage of words in repeated three-word runs. ``kept`` is
    true for the others if ``log_ratio``, the mean over the text's 4-grams,
    is at least ``least_ratio``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept", "log_ratio"]

    def run(batch: pa.RecordBatch):
        for block in text_blocks(batch.column("text")):
            n = block.rows
            words, _ = find_words(block)
            n_words = per_row(n, words.row)
            points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            chars = per_row(n, words.row, points[words.start + words.size] - points[words.start]).astype(np.int64)
            symbols = np.concatenate([[0], np.cumsum(SYMBOLS[block.data])])[block.offsets]
            lines = np.array([repeated_lines(block.text(k)) for k in range(n)], np.int64)
            again = repeated_words(words, n)
            failed = (n_words < least_words) | (100 * again > most_repeated_percent * n_words)
            row, bucket = gram_buckets(block)
            ratio = per_row(n, row, log_ratios[bucket]) / np.maximum(per_row(n, row), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, n), pa.array(n_words), pa.array(chars),
                 pa.array(np.diff(symbols)), pa.array(lines), pa.array(again), pa.array(failed),
                 pa.array(~failed & (ratio >= least_ratio)), pa.array(ratio)], names)

    return docs.select("doc_id", "text").mapInArrow(
        map_batches(run), f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                          "n_repeat_words long, base_failed boolean, kept boolean, log_ratio double")
