"""Text quality by positive-unlabelled learning.

The training set is a sample of documents trusted to be good and a sample of
unlabelled web text, which holds good documents too. Given the share of good
documents in the unlabelled text (the class prior), the risk of a classifier
can be estimated without bias from these two sets alone; the part that belongs
to bad documents is kept from going negative, which stops overfitting.

The classifier is additive over simple measures of a text: repeated words and
word runs, kinds of characters, word and line lengths. Each measure is cut
into bins at quantiles of its values, and each bin has a weight. Missing or empty texts
have all measures 0 and get a defined score like any other text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import Block, find_words, map_batches, mix, per_row, shingles, text_blocks
from tessera.llm.labelled import labelled_sample

_CODES = np.arange(256)
#: Classes of bytes whose share of the text is measured.
BYTE_CLASSES = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, list(b".,;:")),
    "symbol": np.isin(_CODES, list(b"#*$%&|<>=_{}[]\\^~@+")),
    "shout": np.isin(_CODES, list(b"!?")),
    "line": _CODES == 10,
}
MEASURES = len(BYTE_CLASSES) + 4


class QualityModel(NamedTuple):
    """Bin edges of each measure, a weight for each bin, and a constant."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float


def measures(block: Block) -> np.ndarray:
    """One row of measures for each text of a block."""
    n = block.rows
    words, _ = find_words(block, lower=True)
    count = np.maximum(per_row(n, words.row), 1)
    text_row = np.repeat(np.arange(n), np.diff(block.offsets))
    size = np.maximum(np.diff(block.offsets), 1)
    out = [per_row(n, text_row[member[block.data]]) / size for member in BYTE_CLASSES.values()]
    out.append(per_row(n, words.row, words.size) / count)
    same = np.flatnonzero((words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1]))
    out.append(per_row(n, words.row[same]) / count)
    for run in (1, 3):
        row, key = shingles(words, run)
        key = mix(key + row.astype(np.uint64))[row >= 0]
        first = np.unique(key, return_index=True)[1]
        out.append(per_row(n, row[row >= 0][first]) / np.maximum(count - run + 1, 1))
    return np.column_stack(out)


def _binned(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Position of each measure's bin in the vector of weights."""
    width = edges.shape[1] + 1
    return np.column_stack([np.searchsorted(e, x[:, k], side="right") + k * width for k, e in enumerate(edges)])


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = 8,
                steps: int = 1000, rate: float = 0.05, ridge: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss.

    ``positive`` and ``unlabelled`` are measures of the two sets, ``prior`` the
    share of good documents among the unlabelled. When the estimated risk on
    bad documents is negative, a step moves only to raise it again.
    """
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((positive.shape[1], 0)), np.zeros(positive.shape[1]), 0.0)
    # Quantiles of distinct values, as some measures are 0 in nearly all good texts.
    both, at = np.concatenate([positive, unlabelled]), np.linspace(0, 1, bins + 1)[1:-1]
    edges = np.stack([np.quantile(np.unique(x), at, method="higher") for x in both.T])
    p, u = _binned(edges, positive), _binned(edges, unlabelled)
    w, bias = np.zeros(edges.shape[0] * bins), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def pull(at: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Gradient of a mean over rows, given the slope at each row."""
        each = np.bincount(at.ravel(), weights=np.repeat(slope, at.shape[1]), minlength=len(w))
        return np.append(each, slope.sum()) / len(slope)

    for step in range(1, steps + 1):
        zp, zu = w[p].sum(1) + bias, w[u].sum(1) + bias
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        g = pull(u, sigmoid(zu)) - prior * pull(p, sigmoid(zp))
        g = prior * pull(p, -sigmoid(-zp)) + g if bad >= 0 else -g
        g[:-1] += ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return QualityModel(edges, w, float(bias))


def predict_quality(model: QualityModel, x: np.ndarray) -> np.ndarray:
    """Probability that each text is good."""
    return 1 / (1 + np.exp(-np.clip(model.weights[_binned(model.edges, x)].sum(1) + model.bias, -30, 30)))


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of each document and its measures as an array."""
    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in keep]

    def run(batch: pa.RecordBatch):
        for block in text_blocks(batch.column("text")):
            x = measures(block)
            ends = pa.array(np.arange(block.rows + 1, dtype=np.int32) * x.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).slice(block.first, block.rows) for name in keep),
                 pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], [*keep, "measures"])

    return docs.select(*keep, "text").mapInArrow(map_batches(run), ", ".join([*kinds, "measures array<double>"]))


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  rows_per_set: int = 16000) -> QualityModel:
    """Fit on trusted positives (``labels.quality`` is 1) and unlabelled text.

    At most ``rows_per_set`` positives and as many unlabelled documents, picked
    by a hash of their id, are used. The class prior is estimated as the share
    of good documents among all usable labels; labels of bad documents serve
    for nothing else. Where every document has a label, the unlabelled set is
    drawn from all usable documents, with their labels hidden.
    """
    usable = F.lit(True) if usable is None else usable
    prior = labels.where(usable).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = labelled_sample(docs, labels.where("quality = 1"), "quality", usable, rows_per_set)
    pool = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id")
    unlabelled = pool.join(labels.select("doc_id"), "doc_id", "left_anti")
    ids = (pool if unlabelled.isEmpty() else unlabelled).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_set)
    web = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = measured(good.select("text", F.lit(True).alias("good")).unionByName(
        web.select("text", F.lit(False).alias("good"))), "good").toPandas()
    good, web = (np.array(rows.loc[rows["good"] == flag, "measures"].tolist()).reshape(-1, MEASURES)
                 for flag in (True, False))
    # Rows arrive in any order; sorting makes reruns add them up alike.
    # A prior of exactly 0 or 1 would leave one class without any risk.
    return fit_quality(good[np.lexsort(good.T)], web[np.lexsort(web.T)],
                       min(max(0.5 if prior is None else prior, 0.02), 0.98))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that the text is good; one row for each row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch):
        for block in text_blocks(batch.column("text")):
            score = predict_quality(model, measures(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.rows), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(map_batches(run), f"doc_id {kind}, score double")
