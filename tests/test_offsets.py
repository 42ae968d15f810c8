"""Adjusted movie scores against a dense NumPy solution; consolidation in several loads."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.feed import VersionedTable, consolidated, merge_sources, valid_ratings
from tessera.operators.offsets import adjusted_movie_scores
from tessera.plans import rating_feed
from tessera.plans.rating_files import parse_rating_lines

from conftest import as_multiset, assert_same_rows


def solved(ratings, damping=10.0):
    users, movies, stars = (np.array(c) for c in zip(*ratings))
    u, at_u = np.unique(users, return_inverse=True)
    m, at_m = np.unique(movies, return_inverse=True)
    counts = np.zeros((len(m), len(u)))
    np.add.at(counts, (at_m, at_u), 1)
    left = stars - stars.mean()
    system = np.diag(np.append(counts.sum(1), counts.sum(0)) + damping)
    system[:len(m), len(m):], system[len(m):, :len(m)] = counts, counts.T
    x = np.linalg.solve(system, np.append(np.bincount(at_m, left), np.bincount(at_u, left)))
    return {int(movie): (int(n), stars.mean() + o) for movie, n, o in zip(m, counts.sum(1), x)}


def test_scores_equal_a_dense_solution(spark, tmp_path):
    r = np.random.default_rng(4)
    ratings = [(int(u), int(m), float(s) / 2) for u, m, s in zip(r.zipf(1.5, 3000) % 90, r.integers(0, 60, 3000), r.integers(1, 10, 3000))]
    rows = spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double")
    got = {m: (n, s) for m, n, s in adjusted_movie_scores(rows, str(tmp_path / "a")).collect()}
    want = solved(ratings)
    assert {m: n for m, (n, _) in got.items()} == {m: n for m, (n, _) in want.items()}
    assert [got[m][1] for m in want] == pytest.approx([s for _, s in want.values()], rel=1e-8)
    more = {m: s for m, _, s in adjusted_movie_scores(rows.withColumn("rating", F.col("rating") + 0.5), str(tmp_path / "b")).collect()}
    assert [more[m] for m in want] == pytest.approx([s + 0.5 for _, s in want.values()], rel=1e-8)
    assert not adjusted_movie_scores(rows.limit(0), str(tmp_path / "none")).collect()


def test_scores_of_feed(spark, sf001):
    rows = valid_ratings(spark.read.parquet(f"{sf001}/movie_ratings.parquet"))
    scores = rating_feed.movie_scores_adjusted(spark, sf001)
    assert scores.count() == rows.select("movie_id").distinct().count()
    assert scores.agg(F.sum("n_ratings")).first()[0] == rows.count()


def test_consolidation(spark, sf001, duck, tmp_dir):
    assert_same_rows(rating_feed.ratings_consolidated(spark, sf001), duck, rating_feed.RATINGS_CONSOLIDATED_SQL)
    feed = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    lines = parse_rating_lines(spark.read.parquet(f"{sf001}/rating_lines.parquet"))[0]
    table = VersionedTable(spark, f"{tmp_dir}/rows")
    merge_sources(table, feed.limit(0), lines)
    once = as_multiset(consolidated(merge_sources(table, feed, lines.limit(0))).collect())
    places = table.part_paths()
    assert as_multiset(consolidated(merge_sources(table, feed, lines)).collect()) == once
    assert table.part_paths() == places
    assert once == as_multiset(duck.execute(rating_feed.RATINGS_CONSOLIDATED_SQL).fetchall())
