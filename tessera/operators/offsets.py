"""Scores of rated things, corrected for how generous or strict those who rated them are.

Every movie and every user has an offset from the overall mean, drawn towards 0
the more, the fewer ratings it has. The offsets depend on each other, so they are
the solution of a system of linear equations with a row for each movie and user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.rounds import RoundStore
from tessera.sources.text import snapshot


def adjusted_movie_scores(ratings: DataFrame, path: str, damping: float = 10.0, tol: float = 1e-8,
                          max_rounds: int = 1000) -> DataFrame:
    """``(movie_id, n_ratings, score)`` from ``ratings(user_id, movie_id, rating)``, every row of which counts.

    An offset is ``S / (n + damping)``: ``n`` ratings, and ``S`` the sum of what
    the mean and the offsets of the other side leave of them. The users' offsets
    are put into the movies' equations, which conjugate gradients then solve.
    A round is two joins with the table of ratings by user and movie, and its state
    one row a movie, saved under ``path``; a stopped job goes on from there. The
    diagonal of the system outweighs the rest of each row by at least ``damping``,
    so no offset is wrong by more than the largest residual divided by it. That
    quotient is below ``tol`` in the end.
    """
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg("rating")).first()[0]
    cells = snapshot(ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("s")), f"{path}/cells")

    def sides(side: str) -> DataFrame:
        return cells.groupBy(side).agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"), (F.sum("n") + damping).alias("d"))

    users = snapshot(sides("user_id"), f"{path}/users")

    def from_users(values: DataFrame) -> DataFrame:
        """For each movie, the sum of its users' ``value``, once for each rating."""
        return (cells.select("user_id", "movie_id", "n").join(values, "user_id")
                .groupBy("movie_id").agg(F.sum(F.col("n") * F.col("value")).alias("drawn")))

    def with_product(state: DataFrame) -> DataFrame:
        """Add ``q``, the system times the direction ``p``."""
        of_user = (cells.select("user_id", "movie_id", "n").join(state.select("movie_id", "p"), "movie_id")
                   .groupBy("user_id").agg(F.sum(F.col("n") * F.col("p")).alias("sum")))
        share = of_user.join(users, "user_id").select("user_id", (F.col("sum") / F.col("d")).alias("value"))
        return (state.join(from_users(share), "movie_id")
                .select(*state.columns, (F.col("d") * F.col("p") - F.col("drawn")).alias("q")))

    store = RoundStore(spark, f"{path}/rounds")
    k = store.last()
    if k is None:
        alone = users.select("user_id", (F.col("s") / F.col("d")).alias("value"))
        start = sides("movie_id").join(from_users(alone), "movie_id").select(
            "movie_id", "n_ratings", "d", F.lit(0.0).alias("x"), (F.col("s") - F.col("drawn")).alias("r"))
        k = 0
        store.save(0, with_product(snapshot(start.withColumn("p", F.col("r") / F.col("d")), f"{path}/start")))
    while True:
        state = store.load(k)
        r, q, d = F.col("r"), F.col("q"), F.col("d")
        worst, rr, rq, qq, pq = state.agg(F.max(F.abs(r)), F.sum(r * r / d), F.sum(r * q / d), F.sum(q * q / d),
                                          F.sum(F.col("p") * q)).first()
        if not worst or worst <= tol * damping:
            break
        if k >= max_rounds:
            raise RuntimeError(f"offsets did not settle within {max_rounds} rounds")
        step = rr / pq
        turn = max(rr - 2 * step * rq + step * step * qq, 0.0) / rr
        moved = state.select("movie_id", "n_ratings", "d", (F.col("x") + step * F.col("p")).alias("x"), (r - step * q).alias("r"), "p")
        k += 1
        store.save(k, with_product(moved.withColumn("p", r / d + turn * F.col("p"))))
    return state.select("movie_id", F.col("n_ratings").cast("long").alias("n_ratings"), (F.lit(mean) + F.col("x")).alias("score"))
