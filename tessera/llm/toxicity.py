"""Toxicity by multiple-instance learning.

Only whole documents carry labels. Each sentence gets a probability from a
logistic model over its words, and a document is toxic if at least one of its
sentences is: its probability is the noisy-or ``1 - prod(1 - p_sentence)``.
Fitting that to document labels teaches the sentence model, which then also
says where the offending sentences are.

A word's features are the word itself and its first 4, 5 and 6 bytes, with A-Z
folded and punctuation left out, so that inflected forms of a stem share
evidence. Missing or empty texts have no sentence and score 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import PUNCTUATION, Block, find_words, map_batches, mix, text_blocks
from tessera.llm.labelled import labelled_sample

PREFIXES = (4, 5, 6)
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class ToxicityModel(NamedTuple):
    """Weights of known features, sorted by feature, and the weight of every sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sentence of each word; row and first byte of each sentence; the words' features."""
    words, starts = find_words(block, between=PUNCTUATION, lower=True, prefixes=PREFIXES)
    stops = np.concatenate([[0], np.cumsum(SENTENCE_END[block.data])])[words.start]
    new = np.ones(len(stops), bool)
    new[1:] = (np.diff(stops) > 0) | (np.diff(words.row) > 0)
    first = np.flatnonzero(new)
    return np.cumsum(new) - 1, words.row[first], words.start[first], [words.key, *starts]


def _telling(texts: pa.Array, y: np.ndarray, least: float) -> np.ndarray:
    """Features found in more toxic documents than chance explains (log-likelihood ratio test)."""
    docs, keys = [], []
    for block in text_blocks(texts):
        words, starts = find_words(block, between=PUNCTUATION, lower=True, prefixes=PREFIXES)
        for key in (words.key, *starts):
            once = np.unique(mix(key + words.row.astype(np.uint64)), return_index=True)[1]
            keys.append(key[once])
            docs.append((words.row[once] + block.first).astype(np.int32))
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    toxic = np.bincount(at, weights=y[np.concatenate(docs)], minlength=len(known))
    total, share = np.bincount(at, minlength=len(known)), y.mean()
    clean = total - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (total * share)), 0)
                     + np.where(clean > 0, clean * np.log(clean / (total * (1 - share))), 0))
    return known[(ratio >= least) & (toxic > total * share)]


def _hits(features: np.ndarray, sentence: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sentence and position in ``features`` of each known feature, once for each sentence that has it."""
    low = np.uint64((1 << 20) - 1)
    likely = np.zeros(1 << 20, bool)
    likely[(features & low).astype(np.int64)] = True
    found = [np.empty(0, np.int64)]
    for key in keys if len(features) else []:
        words = np.flatnonzero(likely[(key & low).astype(np.int64)])
        at = np.minimum(np.searchsorted(features, key[words]), len(features) - 1)
        hit = features[at] == key[words]
        found.append(sentence[words[hit]] * len(features) + at[hit])
    pairs = np.unique(np.concatenate(found))
    return pairs // max(len(features), 1), pairs % max(len(features), 1)


def fit_toxicity(texts: list[str | None], toxic: list[int], steps: int = 300, rate: float = 0.3,
                 ridge: float = 1e-3, least_ratio: float = 15.0) -> ToxicityModel:
    """Fit sentence weights to document labels by maximum likelihood of the noisy-or.

    Both labels weigh the same in total. Only features whose presence in toxic
    documents is significant take part (``least_ratio``). With no text, or
    labels of one kind only, every sentence gets the same small probability.
    """
    y = np.asarray(toxic, dtype=float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -8.0)
    column = pa.array(texts, pa.string())
    known = _telling(column, y, least_ratio)
    docs, spans, ats, base = [], [], [], 0
    for block in text_blocks(column):
        sentence, row, _, keys = _sentences(block)
        span, at = _hits(known, sentence, keys)
        docs.append(row + block.first)
        spans.append(span + base)
        ats.append(at)
        base += len(row)
    doc, span, at = np.concatenate(docs), np.concatenate(spans), np.concatenate(ats)
    w, bias, gw, gb = np.zeros(len(known)), -5.0, np.full(len(known), 1e-8), 1e-8
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))[doc]
    for _ in range(steps):
        z = np.clip(bias + np.bincount(span, weights=w[at], minlength=base), -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.bincount(doc, weights=np.logaddexp(0, z), minlength=len(y))  # -log of "no sentence is"
        ratio = 1 / np.expm1(np.clip(clean, 1e-9, 500))
        slope = share * p * np.where(y[doc] == 1, -ratio[doc], 1)
        g, b = np.bincount(at, weights=slope[span], minlength=len(known)) + ridge * w / max(len(w), 1), slope.sum()
        gw, gb = gw + g * g, gb + b * b
        w, bias = w - rate * g / np.sqrt(gw), bias - rate * b / np.sqrt(gb)
    return ToxicityModel(known, w, float(bias))


def _logits(model: ToxicityModel, sentences: int, sentence: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    span, at = _hits(model.features, sentence, keys)
    return model.bias + np.bincount(span, weights=model.weights[at], minlength=sentences)


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   rows_per_class: int = 2000) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each kind (``labels.toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, rows_per_class)
    rows = sample.orderBy("doc_id").toPandas()
    return fit_toxicity(rows["text"].tolist(), rows["label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, most: float = 0.7) -> DataFrame:
    """``doc_id, score, spans``: the noisy-or of all sentences, and the first
    code point of each sentence whose own probability reaches ``most``.

    One row for each row of ``docs``; only ``doc_id`` and ``text`` are read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batch: pa.RecordBatch):
        for block in text_blocks(batch.column("text")):
            sentence, row, start, features = _sentences(block)
            z = np.clip(_logits(model, len(row), sentence, features), -30, 30)
            total = -np.expm1(-np.bincount(row, weights=np.logaddexp(0, z), minlength=block.rows))
            bad = np.flatnonzero(z >= np.log(most / (1 - most)))
            points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            where = (points[start[bad]] - points[block.offsets[row[bad]]]).astype(np.int32)
            ends = np.searchsorted(row[bad], np.arange(block.rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.rows), pa.array(total[:block.rows]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(where))], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        map_batches(score), f"doc_id {kind}, score double, spans array<int>")


def keep_clean(docs: DataFrame, model: ToxicityModel, most: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``most``, with all their columns.

    Only texts go to Python, and one number for each comes back.
    """
    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what the batch before took
        scores = [np.empty(0)]
        for block in text_blocks(text):
            sentence, row, _, keys = _sentences(block)
            z = np.clip(_logits(model, len(row), sentence, keys), -30, 30)
            scores.append(-np.expm1(-np.bincount(row, weights=np.logaddexp(0, z), minlength=block.rows)[:block.rows]))
        return pa.array(np.concatenate(scores))

    return docs.where(toxicity("text") < most)
