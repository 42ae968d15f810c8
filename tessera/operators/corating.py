"""How many users two movies have in common, and the pairs with many.

Every user adds one to each pair of their movies, far more pairs than there are
ratings. So pairs are counted where they are made and never become rows. Movies
are dealt into blocks of bounded size. For every two blocks one task holds a table
of counters, a cell for each pair of their movies, and adds up the users one
packed batch after another. Only the counts that a job asks for leave the task. A
movie of a user is sent at most once for each block, so a very active user costs
no more than others for each rating, and memory does not depend on the number of
users.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MOVIES = 4096
LEAST_BLOCKS = 8  # so that few movies with many users are still shared out
USERS = 1 << 14  # packed together
PAIRS = 1 << 22  # counted in one step
PACKED = ["users_a", "places_a", "users_b", "places_b"]


def _packed(size: int):
    """From lists of movie numbers, one of each user, to the movies of each two blocks that have a user in common."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, USERS):
                lists = batch["numbers"].slice(first, USERS)
                block, place = np.divmod(lists.flatten().to_numpy(), size)
                user = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                order = np.lexsort((user, block))
                block, place, user = block[order], place[order].astype(np.uint16), user[order].astype(np.uint16)
                blocks, starts = np.unique(block, return_index=True)
                parts = [(int(b), user[s:e], place[s:e]) for b, s, e in zip(blocks, starts, [*starts[1:], len(block)])]
                for k, (low, users_a, places_a) in enumerate(parts):
                    in_a = np.zeros(len(lists), bool)
                    in_a[users_a] = True
                    rows = []
                    for high, users_b, places_b in parts[k:]:
                        in_b = np.zeros(len(lists), bool)
                        in_b[users_b] = True
                        a, b = in_b[users_a], in_a[users_b]
                        if a.any():
                            rows.append((low, high, *(x.tobytes() for x in (users_a[a], places_a[a], users_b[b], places_b[b]))))
                    if rows:
                        types = [pa.int32()] * 2 + [pa.binary()] * 4
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["low", "high", *PACKED])
    return run


def _add(counts: np.ndarray, users_a: np.ndarray, places_a: np.ndarray, users_b: np.ndarray, places_b: np.ndarray) -> None:
    """Add one to the cell of every pair of movies for each user who has both; users are sorted."""
    start = np.searchsorted(users_b, users_a, side="left")
    n = np.searchsorted(users_b, users_a, side="right") - start
    ends = np.cumsum(n)
    first, one = 0, counts.dtype.type(1)  # of the same type, or NumPy converts cell by cell
    while first < len(n):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        some = n[first:last]
        b = np.arange(done, ends[last - 1]) + np.repeat(start[first:last] - ends[first:last] + some, some)
        np.add.at(counts.reshape(-1), np.repeat(places_a[first:last].astype(np.int64) * counts.shape[1], some) + places_b[b], one)
        first = last


def common_users(rated: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``(movie_id, other_id, n_users)``: chosen pairs of different movies with common users, in both directions.

    ``rated(user_id, movie_id)`` holds distinct rows and is read several times, so it
    should be a saved table. ``choose`` gets counters, a row for each movie of one
    block and a column for each of another, both in the order of their ids, and
    returns the rows and columns of the cells to keep.
    """
    rated = rated.select("user_id", "movie_id").dropna()
    movies = rated.select("movie_id").distinct()
    blocks = max(LEAST_BLOCKS, math.ceil(movies.count() / BLOCK_MOVIES))
    movies = movies.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
    movies = movies.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1)
    size = (movies.agg(F.max("place")).first()[0] or 0) + 1
    movies = movies.select("movie_id", (F.col("block") * size + F.col("place")).alias("number"))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        counts = np.zeros((size, size), np.int32)
        for batch in batches:
            for row in zip(*(batch[c] for c in PACKED)):
                _add(counts, *(np.frombuffer(x.as_buffer(), np.uint16) for x in row))
        if low == high:
            np.fill_diagonal(counts, 0)
        for a, b, table in [(low, high, counts), (high, low, counts.T)][:1 if low == high else 2]:
            for first in range(0, size, 256):  # rows
                some = np.ascontiguousarray(table[first:first + 256])
                x, y = choose(some)
                n = some[x, y].astype(np.int64)
                x, y, n = x[n > 0], y[n > 0], n[n > 0]
                yield pa.RecordBatch.from_arrays([pa.array((a * size + first + x).astype(np.int32)),
                                                  pa.array((b * size + y).astype(np.int32)), pa.array(n)], names=["a", "b", "n_users"])

    lists = rated.join(movies, "movie_id").groupBy("user_id").agg(F.collect_list("number").alias("numbers")).where(F.size("numbers") > 1)
    packed = lists.select("numbers").mapInArrow(_packed(size), "low int, high int, " + ", ".join(f"{c} binary" for c in PACKED))
    counted = (packed.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high")
               .applyInArrow(count, "a int, b int, n_users long"))
    return (counted.join(movies.withColumnRenamed("number", "a"), "a")
            .join(movies.select(F.col("movie_id").alias("other_id"), F.col("number").alias("b")), "b")
            .select("movie_id", "other_id", "n_users"))


def co_rating_pairs(user_movie: DataFrame, min_users: int = 20) -> DataFrame:
    """``(movie_a, movie_b, n_users)`` for pairs ``movie_a < movie_b`` rated by
    at least ``min_users`` distinct users. ``user_movie`` holds distinct
    ``(user_id, movie_id)`` rows and is read several times, so it should be a
    saved table. Movies with fewer than ``min_users`` raters never qualify and
    are left out before anything is paired.
    """
    popular = (user_movie.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_users).select("movie_id"))
    pairs = common_users(user_movie.join(popular, "movie_id", "left_semi"), lambda counts: np.nonzero(counts >= min_users))
    return pairs.where("movie_id < other_id").select(F.col("movie_id").alias("movie_a"), F.col("other_id").alias("movie_b"), "n_users")
