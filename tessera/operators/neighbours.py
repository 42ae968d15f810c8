"""Movies most often rated by the same users, and what to recommend from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.corating import common_users

RATINGS = 500_000  # whose offers one task adds up


def _first(rows: DataFrame, of: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each ``of``; a task sends on no more than that."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(of).orderBy(*order)).cast("int")).where(F.col("rank") <= most)


def _largest(most: int):
    """The ``most`` largest cells of each row, the first of equal ones."""
    def choose(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = counts.shape[1]
        order = np.arange(width) - counts.astype(np.int64) * width
        best = np.argpartition(order, most - 1, axis=1)[:, :most] if most < width else np.broadcast_to(np.arange(width), counts.shape)
        return np.repeat(np.arange(len(counts)), best.shape[1]), best.ravel()
    return choose


def movie_neighbours(rated: DataFrame, most: int = 10) -> DataFrame:
    """``(movie_id, rank, neighbour_id, n_users)``: the ``most`` movies with the most common users, ties to smaller ids.

    ``rated(user_id, movie_id)`` holds distinct rows and is read several times,
    so it should be a saved table. Every user counts.
    """
    found = common_users(rated, _largest(most)).withColumnRenamed("other_id", "neighbour_id")
    return _first(found, "movie_id", [F.col("n_users").desc(), "neighbour_id"], most).select("movie_id", "rank", "neighbour_id", "n_users")


def recommendations(rated: DataFrame, neighbours: DataFrame, most: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: neighbours of a user's movies that they have not rated.

    A movie scores the ``n_users`` of all rated movies that have it as neighbour,
    ties go to smaller ids. Ratings are dealt by user once; where the neighbours are
    few enough to be sent to all tasks, what they offer is added up and ranked in
    place, so that it is never shuffled.
    """
    parts = max(int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions")), rated.count() // RATINGS)
    near = neighbours.groupBy("movie_id").agg(F.collect_list(F.struct(F.col("neighbour_id").alias("movie_id"), F.col("n_users").alias("n"))).alias("near"))
    itself = F.array(F.struct("movie_id", F.lit(None).cast("long").alias("n")))  # no score: already rated
    offers = F.explode(F.concat(itself, F.coalesce("near", F.array())))
    offered = (rated.select("user_id", "movie_id").repartition(parts, "user_id").join(near, "movie_id", "left")
               .select("user_id", offers.alias("o")).select("user_id", "o.*")
               .groupBy("user_id", "movie_id").agg(F.sum("n").alias("score"), F.count(F.lit(1)).alias("offers"), F.count("n").alias("scored")))
    new = offered.where("offers = scored")
    return _first(new, "user_id", [F.col("score").desc(), "movie_id"], most).select("user_id", "rank", "movie_id", "score")
