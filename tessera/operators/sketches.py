"""Approximate summaries computed in one pass with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), medians use
``percentile_approx``; both combine partial sketches before the shuffle.
Heavy hitters use Misra-Gries summaries built per partition and added
together, which undercount any key by at most total/(counters+1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_k: int = 12,
                       out: str = "n_est") -> DataFrame:
    """Estimated distinct ``value`` per ``key`` (HLL, about 1.6% error at lg_k 12,
    exact in practice for small groups, whose sketch keeps every hash)."""
    return (df.groupBy(key)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(out)))


def approx_distinct(df: DataFrame, value: str, lg_k: int = 14, out: str = "n_est") -> DataFrame:
    """Estimated distinct ``value`` over the whole table, as one row."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(out))


def approx_median_by(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Per key: an actual value whose rank is within 1/accuracy of the middle,
    and the exact count."""
    return (df.groupBy(key)
            .agg(F.percentile_approx(value, 0.5, accuracy).alias("median_est"),
                 F.count(value).alias("n_ratings")))


def _misra_gries(counters: int, key: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts()
            held = held.add(counts, fill_value=0).astype("int64")
            if len(held) > counters:
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held[held > cut] - cut
        yield pd.DataFrame({key: held.index.astype("int64"), "n": held.values.astype("int64")})
    return summarize


def heavy_hitters(df: DataFrame, key: str, top: int = 100, counters: int = 2000) -> DataFrame:
    """The ``top`` most frequent keys with count estimates, in one pass.

    Each partition keeps at most ``counters`` counters (Misra-Gries); the
    per-partition summaries are summed per key. An estimate is below the true
    count by at most total_rows / (counters + 1), and every key above that
    share of the rows is kept.
    """
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("n", T.LongType())])
    parts = df.select(F.col(key).cast("bigint").alias(key)).mapInPandas(
        _misra_gries(counters, key), schema)
    merged = parts.groupBy(key).agg(F.sum("n").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col(key)).limit(top)
