"""Histogram of per-user mean ratings, in three bucket methods.

Both stages are plain grouped aggregations, so Spark combines partial sums
before each shuffle: a single account with a tenth of all ratings costs one
row per partition, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import floored_mean, text_cut_after_first_decimal, truncated_mean


def user_sums(ratings: DataFrame, user: str = "user_id", value: str = "rating") -> DataFrame:
    """Per-user stage: ``(user_id, n_ratings, rating_sum)`` with 64-bit sums."""
    return (ratings.groupBy(F.col(user).alias("user_id"))
            .agg(F.count(value).alias("n_ratings"),
                 F.sum(F.col(value).cast("bigint")).alias("rating_sum")))


def with_truncated_bucket(sums: DataFrame, digits: int = 1) -> DataFrame:
    """Adds ``bucket`` = mean truncated toward zero at ``digits`` decimals."""
    return sums.withColumn("bucket", truncated_mean(F.col("rating_sum"), F.col("n_ratings"), digits))


def bucket_counts(per_user: DataFrame, bucket: str = "bucket") -> DataFrame:
    """Second stage: ``(bucket, n_users)``."""
    return per_user.groupBy(bucket).agg(F.count(F.lit(1)).alias("n_users"))


def truncated_histogram(ratings: DataFrame, digits: int = 1) -> DataFrame:
    """Users per exact truncated mean of whole-number (or half) ratings.

    ``ratings`` has ``user_id`` and an integral ``rating``.
    """
    return bucket_counts(with_truncated_bucket(user_sums(ratings), digits))


def half_star_histogram(ratings: DataFrame, digits: int = 1) -> DataFrame:
    """Exact truncated histogram for ratings in halves (0.5, 1.0, ...).

    Ratings are doubled to integers, so sums stay exact; the bucket is
    trunc(10^d * sum / count) / 10^d of the real mean.
    """
    doubled = ratings.select("user_id", F.round(F.col("rating") * 2).cast("bigint").alias("r2"))
    sums = (doubled.groupBy("user_id")
            .agg(F.count("r2").alias("n"), F.sum("r2").alias("s2")))
    # mean = s2 / (2n): truncate 10^d * s2 / (2n) exactly.
    bucket = truncated_mean(F.col("s2"), F.col("n") * 2, digits)
    return bucket_counts(sums.select(bucket.alias("bucket")))


def floor_histogram(ratings: DataFrame, digits: int = 1) -> DataFrame:
    """Users per floating-point mean floored at ``digits`` decimals.

    Null ratings are left out of the mean; users without any are left out.
    """
    means = (ratings.where(F.col("rating").isNotNull())
             .groupBy("user_id").agg(F.avg("rating").alias("mean")))
    return bucket_counts(means.select(floored_mean(F.col("mean"), digits).alias("bucket")))


def text_histogram(ratings: DataFrame) -> DataFrame:
    """Users per mean written as text and cut after the first decimal digit.

    ``ratings`` has ``user_text`` and ``rating``. A user whose ratings are all
    null has a null bucket, shown with a count of 0. Rows come sorted by the
    bucket text, null first.
    """
    means = ratings.groupBy("user_text").agg(F.avg("rating").alias("mean"))
    bucket = text_cut_after_first_decimal(F.col("mean").cast("string"))
    return (means.select(bucket.alias("bucket"))
            .groupBy("bucket").agg(F.count("bucket").alias("n_users"))
            .orderBy(F.col("bucket").asc_nulls_first()))
