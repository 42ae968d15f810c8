import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import corating, neighbours
from tessera.operators.corating import co_rating_pairs
from tessera.operators.feed import VersionedTable, latest_per_key, merge_history, merge_latest, movie_stats, user_stats, valid_ratings
from tessera.operators.sketches import heavy_hitters
from tessera.plans import rating_feed as rfeed

from conftest import as_multiset, assert_same_rows

SQL_CHECKED = ["rating_histogram_feed", "rating_histogram_by_year", "ratings_validated",
               "ratings_quarantine", "latest_ratings_upsert", "user_rating_stats",
               "movie_rating_stats", "top_movies_by_mean", "most_active_users",
               "movie_star_distribution", "daily_rating_counts", "late_arrivals",
               "source_channel_counts", "movie_co_rating_pairs",
               "user_rating_drift", "user_retention", "rating_history", "movie_neighbours",
               "movie_recommendations"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_against_sql(spark, sf001, duck, name):
    assert_same_rows(getattr(rfeed, name)(spark, sf001), duck, getattr(rfeed, name.upper() + "_SQL"))


def _valid_distinct(duck):
    return duck.execute(rfeed.VALID_FEED_SQL + " SELECT * FROM v").fetchall()


def test_quarantine_and_validated_partition_the_ids(spark, sf001):
    good = {r[0] for r in rfeed.ratings_validated(spark, sf001).select("rating_id").collect()}
    bad = {r[0] for r in rfeed.ratings_quarantine(spark, sf001).select("rating_id").collect()}
    every = {r[0] for r in spark.read.parquet(f"{sf001}/movie_ratings.parquet")
             .select("rating_id").distinct().collect()}
    assert not good & bad and good | bad == every


def test_upsert_is_idempotent_and_order_free(spark, sf001, tmp_dir):
    feed = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    a, b = feed.where("rating_id % 2 = 0"), feed.where("rating_id % 2 = 1")
    t1 = VersionedTable(spark, f"{tmp_dir}/t1")
    merge_latest(t1, a)
    merge_latest(t1, b)
    once = as_multiset(merge_latest(t1, b).collect())
    t2 = VersionedTable(spark, f"{tmp_dir}/t2")
    merge_latest(t2, b)
    other = as_multiset(merge_latest(t2, a).collect())
    assert once == other == as_multiset(rfeed.latest_ratings_upsert(spark, sf001).collect())


def test_history_rewrites_only_what_changes(spark, sf001, duck, tmp_dir):
    feed = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    table = VersionedTable(spark, f"{tmp_dir}/history")
    late = feed.where("rating_id % 7 = 0")
    merge_history(table, feed.where("rating_id % 7 != 0"))
    merge_history(table, late)
    whole = table.part_paths()
    assert as_multiset(merge_history(table, late).collect()) == as_multiset(duck.execute(rfeed.RATING_HISTORY_SQL).fetchall())
    assert table.part_paths() == whole
    one = late.where("rating is not null").limit(1).withColumn("rating_id", F.lit(10 ** 12)).withColumn("rating", F.lit(5.0))
    before = table.current().count()
    assert merge_history(table, one.withColumn("rated_on", F.to_date(F.lit("2020-01-01")))).count() == before + 1
    changed = [part for part, path in table.part_paths().items() if path != whole[part]]
    assert len(changed) == 1


def test_neighbours_through_the_most_active_users_alone(spark, monkeypatch):
    # Ten users with nested lists of movies, which lie in many small blocks and are counted a few pairs at a time.
    monkeypatch.setattr(corating, "BLOCK_MOVIES", 4)
    monkeypatch.setattr(corating, "PAIRS", 3)
    rows = {(u, m) for u in range(10) for m in range(60) if m % (u + 1) == 0} | {(99, 99), (0, 70), (1, 71), (0, 71)}
    users = defaultdict(set)
    for u, m in rows:
        users[m].add(u)
    want = []
    for m in users:
        near = sorted((-len(users[m] & users[o]), o) for o in users if o != m and users[m] & users[o])
        want += [(m, rank, o, -n) for rank, (n, o) in enumerate(near[:10], 1)]
    got = neighbours.movie_neighbours(spark.createDataFrame(sorted(rows), "user_id long, movie_id long"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_approx_distinct_per_movie_bounds(spark, sf001, duck):
    est = {r[0]: r[1] for r in rfeed.approx_distinct_users_per_movie(spark, sf001).collect()}
    exact = dict(duck.execute(rfeed.VALID_FEED_SQL +
                              " SELECT movie_id, COUNT(DISTINCT user_id) FROM v GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    within10 = sum(abs(est[m] - n) <= 0.1 * n for m, n in exact.items())
    assert within10 >= 0.99 * len(exact)
    assert all(abs(est[m] - n) <= 0.25 * n for m, n in exact.items())
    assert all(est[m] == n for m, n in exact.items() if n <= 100)


def test_approx_distinct_total(spark, sf001, duck):
    est = rfeed.approx_distinct_users_total(spark, sf001).collect()[0][0]
    exact = duck.execute(rfeed.VALID_FEED_SQL + " SELECT COUNT(DISTINCT user_id) FROM v").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_median_rank(spark, sf001, duck):
    per = defaultdict(list)
    for r in _valid_distinct(duck):
        per[r[2]].append(r[3])
    for row in rfeed.approx_median_rating_per_movie(spark, sf001).collect():
        vals = sorted(per[row["movie_id"]])
        assert row["n_ratings"] == len(vals) and row["median_est"] in vals
        target = math.ceil(len(vals) / 2)
        lo = vals.index(row["median_est"]) + 1
        hi = len(vals) - vals[::-1].index(row["median_est"])
        slack = max(1, 0.01 * len(vals))
        assert lo - slack <= target <= hi + slack


def test_heavy_hitters_guarantee(spark, sf001, duck):
    valid = _valid_distinct(duck)
    counts = Counter(r[2] for r in valid)
    total = len(valid)
    got = {r[0]: r[1] for r in rfeed.heavy_hitter_movies(spark, sf001).collect()}
    assert len(got) <= 100
    assert all(m in got for m, c in counts.items() if c >= 0.005 * total)
    assert all(abs(got[m] - counts[m]) <= 0.001 * total for m in got)


def test_heavy_hitters_skewed_input(spark):
    # Made-up stream: one key holds a third of the rows.
    rows = [(1,)] * 3000 + [(k,) for k in range(2, 6002)]
    df = spark.createDataFrame(rows, "movie_id bigint").repartition(4)
    top = heavy_hitters(df, "movie_id", top=5, counters=50).collect()
    assert top[0]["movie_id"] == 1 and abs(top[0]["n_est"] - 3000) <= 9000 / 51


def test_sample_size_and_membership(spark, sf001, duck):
    n = len(_valid_distinct(duck))
    got = rfeed.ratings_sample(spark, sf001).collect()
    ids = [r["rating_id"] for r in got]
    assert len(ids) == len(set(ids))
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(ids) - n / 100) <= 4 * sd
    valid_ids = {r[0] for r in _valid_distinct(duck)}
    assert set(ids) <= valid_ids


@pytest.mark.parametrize("min_users", [1, 6, 100])
def test_co_rating_pairs_brute_force_with_hot_user(spark, min_users):
    # Made-up ratings: user 1 rates everything; a few others overlap.
    rows = [(1, m) for m in range(1, 60)]
    for u in range(2, 40):
        rows += [(u, m) for m in range(1 + u % 5, 1 + u % 5 + 6)]
    for u in range(40, 45):  # heavy-ish users above the threshold
        rows += [(u, m) for m in range(1, 30)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint")
    got = as_multiset(co_rating_pairs(df, min_users).collect())
    by_user = defaultdict(set)
    for u, m in rows:
        by_user[u].add(m)
    pairs = Counter()
    for ms in by_user.values():
        s = sorted(ms)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    want = as_multiset([(a, b, c) for (a, b), c in pairs.items() if c >= min_users])
    assert got == want


def _rmse(df, col):
    return df.agg(F.sqrt(F.avg((F.col(col) - F.col("rating")) ** 2))).collect()[0][0]


def test_prediction_on_feed_not_worse_than_mean(spark, sf001):
    pred = rfeed.movie_rating_prediction(spark, sf001)
    mean = spark.read.parquet(f"{sf001}/movie_ratings.parquet") \
        .where("rating between 0.5 and 5").agg(F.avg("rating")).collect()[0][0]
    assert pred.count() > 0
    assert _rmse(pred, "prediction") <= 1.03 * _rmse(pred.withColumn("m", F.lit(mean)), "m")


def test_users_cost_by_their_ratings_not_their_pairs():
    size, blocks = 4096, 10
    numbers = np.arange(0, size * blocks, 2, dtype=np.int32)  # one user with 20,480 movies, 210 million pairs
    batch = pa.RecordBatch.from_arrays([pa.array([numbers, numbers[:3]])], names=["numbers"])
    sent = sum(out.nbytes for out in corating._packed(size)([batch]))
    assert 4 * len(numbers) <= sent <= 4 * (blocks + 2) * len(numbers)


def test_offers_are_added_up_where_the_ratings_are(spark):
    rated = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3)], "user_id long, movie_id long")
    near = spark.createDataFrame([(1, 2, 5), (1, 3, 4), (2, 3, 1)], "movie_id long, neighbour_id long, n_users long")
    found = neighbours.recommendations(rated, F.broadcast(near))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 5), (2, 1, 2, 5)]
    assert "hashpartitioning(user_id#" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"hashpartitioning\(user_id#\w+, movie_id", plan)


@pytest.mark.parametrize("stats", [user_stats, movie_stats])
def test_ratings_are_dealt_before_copies_are_sought(spark, stats):
    # A table of rating ids before the shuffle would hold nearly all rows of a task.
    feed = spark.range(100).selectExpr("id rating_id", "id % 7 user_id", "id % 5 movie_id", "4D rating", "date'2020-01-01' rated_on")
    plan = stats(valid_ratings(feed))._jdf.queryExecution().executedPlan().toString()
    lowest = [line for line in plan.splitlines() if "HashAggregate" in line or "Exchange" in line][-1]
    assert "Exchange hashpartitioning(rating_id" in lowest


def test_rows_of_a_part_are_merged_where_they_lie(spark):
    rows = spark.range(9).selectExpr("id % 2 part", "id user_id", "id movie_id", "id rating_id", "4D rating", "date'2020-01-01' rated_on",
                                     "timestamp'2020-01-02' ingested_at").repartition("part")
    plan = latest_per_key(rows, "part")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
