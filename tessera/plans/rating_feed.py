"""Jobs over the typed rating feed (``movie_ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.corating import co_rating_pairs
from tessera.operators.feed import (VersionedTable, bernoulli_sample, consolidated, distinct_ratings,
                                    hash_uniform, is_valid, latest_per_key, merge_history, merge_latest, merge_sources, movie_stats,
                                    quarantined, ranked, user_stats, valid_ratings, validated)
from tessera.operators import neighbours
from tessera.operators.offsets import adjusted_movie_scores
from tessera.operators.ratings import half_star_histogram
from tessera.operators.sketches import (approx_distinct, approx_distinct_by, approx_median_by,
                                        heavy_hitters)
from tessera.plans.rating_files import TAGGED_LINES_SQL, parse_and_quarantine
from tessera.session import fresh_dir, read_table
from tessera.sources.text import snapshot


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def validate_feed(feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``validated`` and ``quarantine`` tables under ``out_dir``.
    Both are overwritten, so a rerun on the same input gives the same tables."""
    good = snapshot(validated(feed), f"{out_dir}/validated")
    bad = snapshot(quarantined(feed), f"{out_dir}/quarantine")
    return good, bad


def ratings_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid feed rows with a normalized channel; invalid rows are
    written to a quarantine table beside it."""
    good, _ = validate_feed(_feed(spark, tables_dir), fresh_dir(spark, "ratings_validated"))
    return good


def ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invalid feed rows with the first rule each breaks."""
    return quarantined(_feed(spark, tables_dir))


def latest_ratings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a current-ratings table keyed by user and movie."""
    target = VersionedTable(spark, fresh_dir(spark, "latest_ratings"))
    return merge_latest(target, distinct_ratings(_feed(spark, tables_dir)))


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user's rating of each movie and when it was the current one."""
    return merge_history(VersionedTable(spark, fresh_dir(spark, "rating_history")), _feed(spark, tables_dir))


def _rated_movies(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Each user and movie with a valid rating once, saved."""
    return snapshot(_feed(spark, tables_dir).where(is_valid()).select("user_id", "movie_id").distinct(), f"{work_dir}/rated")


def movie_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each movie, the ten movies most often rated by the same users."""
    return neighbours.movie_neighbours(_rated_movies(spark, tables_dir, fresh_dir(spark, "movie_neighbours")))


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user, up to ten movies that are neighbours of those they rated."""
    run = fresh_dir(spark, "movie_recommendations")
    rated = _rated_movies(spark, tables_dir, run)
    return neighbours.recommendations(rated, snapshot(neighbours.movie_neighbours(rated), f"{run}/neighbours"))


def ratings_consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per user and movie from the feed and the raw rating files,
    and where it came from. Rejected lines and invalid feed rows are written beside it."""
    run = fresh_dir(spark, "ratings_consolidated")
    accepted, _ = parse_and_quarantine(read_table(spark, tables_dir, "rating_lines"), f"{run}/files")
    feed = _feed(spark, tables_dir)
    snapshot(quarantined(feed), f"{run}/feed_quarantine")
    return snapshot(consolidated(merge_sources(VersionedTable(spark, f"{run}/rows"), feed, accepted)), f"{run}/ratings")


def movie_scores_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie scores corrected for how generous or strict the users are who rated each movie."""
    return adjusted_movie_scores(valid_ratings(_feed(spark, tables_dir)), fresh_dir(spark, "movie_scores"))


def rating_histogram_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per exact truncated mean of their valid, de-duplicated ratings."""
    feed = _feed(spark, tables_dir)
    ok = distinct_ratings(feed.where(F.col("rating").isNotNull()))
    from tessera.functions import is_half_star
    return half_star_histogram(ok.where(is_half_star(F.col("rating"))))


def rating_histogram_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship histogram per calendar year of the rating."""
    valid = valid_ratings(_feed(spark, tables_dir))
    doubled = valid.select("user_id", F.year("rated_on").alias("year"),
                           F.round(F.col("rating") * 2).cast("bigint").alias("r2"))
    sums = doubled.groupBy("user_id", "year").agg(F.count("r2").alias("n"), F.sum("r2").alias("s2"))
    from tessera.functions import truncated_mean
    bucket = truncated_mean(F.col("s2"), F.col("n") * 2, 1)
    return (sums.select("year", bucket.alias("bucket"))
            .groupBy("year", "bucket").agg(F.count(F.lit(1)).alias("n_users")))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats(valid_ratings(_feed(spark, tables_dir)))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_stats(valid_ratings(_feed(spark, tables_dir)))


def top_movies_by_mean(spark: SparkSession, tables_dir: str, min_ratings: int = 50,
                       n: int = 100) -> DataFrame:
    """The best-rated movies among those with at least ``min_ratings`` ratings."""
    stats = (valid_ratings(_feed(spark, tables_dir)).groupBy("movie_id")
             .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings"))
             .where(F.col("n_ratings") >= min_ratings))
    top = ranked(stats, [F.col("mean_rating").desc(), F.col("n_ratings").desc(),
                         F.col("movie_id").asc()], n)
    return top.select("rank", "movie_id", "mean_rating", "n_ratings")


def most_active_users(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The users with the most valid ratings and their share of the feed."""
    valid = valid_ratings(_feed(spark, tables_dir))
    counts = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = counts.agg(F.sum("n_ratings")).scalar()
    top = ranked(counts, [F.col("n_ratings").desc(), F.col("user_id").asc()], n)
    return top.select("rank", "user_id", "n_ratings",
                      (F.col("n_ratings") / total).alias("share"))


def movie_star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (valid_ratings(_feed(spark, tables_dir)).groupBy("movie_id", "rating")
            .agg(F.count(F.lit(1)).alias("n_ratings")))


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (valid_ratings(_feed(spark, tables_dir)).groupBy("rated_on")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating")))


def late_arrivals(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Ratings that arrived more than ``days`` days after the day they were given."""
    feed = _feed(spark, tables_dir).where(F.col("rated_on").isNotNull())
    start = F.to_utc_timestamp(F.col("rated_on").cast("timestamp"), "UTC")
    lateness_us = F.unix_micros("ingested_at") - F.unix_micros(
        F.make_timestamp(F.year("rated_on"), F.month("rated_on"), F.dayofmonth("rated_on"),
                         F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
    del start
    day_us = 86_400_000_000
    late = feed.where(lateness_us > F.lit(days * day_us))
    return distinct_ratings(late).select(
        "rating_id", "user_id", "movie_id", "rated_on", "ingested_at",
        F.floor(lateness_us / F.lit(day_us)).cast("int").alias("days_late"))


def source_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.functions import normalize_channel
    rows = distinct_ratings(_feed(spark, tables_dir))
    return (rows.groupBy(normalize_channel(F.col("source")).alias("source"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users")))


def approx_distinct_users_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie with HyperLogLog sketches."""
    return approx_distinct_by(valid_ratings(_feed(spark, tables_dir)), "movie_id", "user_id",
                              lg_k=12, out="n_users_est")


def approx_distinct_users_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies share their user, so distinct users need no de-duplication.
    from tessera.operators.feed import is_valid
    return approx_distinct(_feed(spark, tables_dir).where(is_valid()), "user_id",
                           out="n_users_est")


def approx_median_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_by(valid_ratings(_feed(spark, tables_dir)), "movie_id", "rating")


def heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-rated movies with one-pass Misra-Gries count estimates."""
    hh = heavy_hitters(valid_ratings(_feed(spark, tables_dir)), "movie_id", top=100,
                       counters=2000)
    return hh.select("movie_id", F.col("n_est").alias("n_ratings_est"))


def ratings_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                   seed: int = 17) -> DataFrame:
    """Each distinct valid rating kept independently with probability ``fraction``."""
    return bernoulli_sample(_feed(spark, tables_dir), fraction, seed).select(
        "rating_id", "user_id", "movie_id", "rating", "rated_on")


def movie_co_rating_pairs(spark: SparkSession, tables_dir: str, min_users: int = 20) -> DataFrame:
    """Movie pairs with at least ``min_users`` common raters."""
    # Distinct pairs of user and movie make copies of a rating harmless.
    user_movie = _feed(spark, tables_dir).where(is_valid()).select("user_id", "movie_id").distinct()
    return co_rating_pairs(snapshot(user_movie, f"{fresh_dir(spark, 'co_rating')}/user_movie"), min_users)


def user_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the change of the mean rating from their first year to their last."""
    valid = valid_ratings(_feed(spark, tables_dir))
    yearly = spark.sql("""
        SELECT user_id, year(rated_on) AS year, avg(rating) AS mean FROM {valid} GROUP BY ALL""", valid=valid)
    ends = spark.sql("""
        SELECT user_id, min(struct(year, mean)) AS first, max(struct(year, mean)) AS last
        FROM {yearly} GROUP BY user_id""", yearly=yearly)
    return spark.sql("""
        SELECT user_id, first.year AS first_year, last.year AS last_year, first.mean AS first_mean,
               last.mean AS last_mean, last.mean - first.mean AS drift FROM {ends}""", ends=ends)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each starting month rate again, by months since the start."""
    active = (_feed(spark, tables_dir).where(is_valid())
              .select("user_id", F.trunc("rated_on", "month").alias("month")).distinct())
    start = F.min("month").over(Window.partitionBy("user_id"))  # a user has one row a month
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = (active.withColumn("cohort_month", start)
              .groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # All users of a cohort are active in its own month.
    n_cohort = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("n_cohort", n_cohort)


def movie_rating_prediction(spark: SparkSession, tables_dir: str, holdout: float = 0.1,
                            seed: int = 7) -> DataFrame:
    """Learn user and movie effects and factors from valid ratings and predict
    a held-out tenth, chosen by a hash of user and movie, so that a pair rated
    twice is never on both sides. Returns
    ``(rating_id, user_id, movie_id, rating, prediction)`` for held-out rows."""
    from tessera.operators.recommend import best_regularisation, bias_factor_predict
    valid = valid_ratings(_feed(spark, tables_dir)).select(
        "rating_id", "user_id", "movie_id", "rating")
    test_mask = hash_uniform("pair", seed) < F.lit(holdout)
    valid = valid.withColumn("pair", F.xxhash64("user_id", "movie_id"))
    train = snapshot(valid.where(~test_mask), f"{fresh_dir(spark, 'prediction')}/train")
    return bias_factor_predict(train, valid.where(test_mask), reg=best_regularisation(train), seed=seed).select(
        "rating_id", "user_id", "movie_id", "rating", "prediction")


# Expected results as SQL (DuckDB) over the table ``movie_ratings``.
VALID_FEED_SQL = """
WITH d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings),
v AS (SELECT * FROM d WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5
      AND rating * 2 = floor(rating * 2) AND rated_on IS NOT NULL)
"""

RATING_HISTOGRAM_FEED_SQL = """
WITH d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings),
v AS (SELECT * FROM d WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5
      AND rating * 2 = floor(rating * 2)),
u AS (SELECT user_id, COUNT(*) AS n, SUM(CAST(round(rating * 2) AS BIGINT)) AS s2 FROM v GROUP BY 1)
SELECT CAST((s2 * 10) // (2 * n) AS DOUBLE) / 10 AS bucket, COUNT(*) AS n_users FROM u GROUP BY 1
"""

RATING_HISTOGRAM_BY_YEAR_SQL = VALID_FEED_SQL + """,
u AS (SELECT user_id, CAST(year(rated_on) AS INTEGER) AS year, COUNT(*) AS n,
             SUM(CAST(round(rating * 2) AS BIGINT)) AS s2 FROM v GROUP BY 1, 2)
SELECT year, CAST((s2 * 10) // (2 * n) AS DOUBLE) / 10 AS bucket, COUNT(*) AS n_users
FROM u GROUP BY 1, 2
"""

RATINGS_VALIDATED_SQL = VALID_FEED_SQL + """
SELECT rating_id, user_id, movie_id, rating, rated_on, ingested_at,
       lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS source FROM v
"""

RATINGS_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings)
SELECT rating_id, rating, rated_on,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) THEN 'rating_out_of_range'
            ELSE 'null_date' END AS reason
FROM d WHERE rating IS NULL OR NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
   OR rated_on IS NULL
"""

LATEST_RATINGS_UPSERT_SQL = VALID_FEED_SQL + """
SELECT user_id, movie_id, arg_max(rating_id, (ingested_at, rating_id)) AS rating_id,
       arg_max(rating, (ingested_at, rating_id)) AS rating,
       arg_max(rated_on, (ingested_at, rating_id)) AS rated_on, max(ingested_at) AS ingested_at
FROM v GROUP BY 1, 2
"""

USER_RATING_STATS_SQL = VALID_FEED_SQL + """
SELECT user_id, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS mean_rating,
       MIN(rated_on) AS first_rated_on, MAX(rated_on) AS last_rated_on FROM v GROUP BY 1
"""

MOVIE_RATING_STATS_SQL = VALID_FEED_SQL + """
SELECT movie_id, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating FROM v GROUP BY 1
"""

TOP_MOVIES_BY_MEAN_SQL = VALID_FEED_SQL + """,
m AS (SELECT movie_id, AVG(rating) AS mean_rating, COUNT(*) AS n_ratings FROM v GROUP BY 1
      HAVING COUNT(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, mean_rating, n_ratings FROM m
ORDER BY rank LIMIT 100
"""

MOST_ACTIVE_USERS_SQL = VALID_FEED_SQL + """,
c AS (SELECT user_id, COUNT(*) AS n_ratings FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings,
       n_ratings / (SELECT SUM(n_ratings) FROM c) AS share FROM c ORDER BY rank LIMIT 100
"""

MOVIE_STAR_DISTRIBUTION_SQL = VALID_FEED_SQL + """
SELECT movie_id, rating, COUNT(*) AS n_ratings FROM v GROUP BY 1, 2
"""

DAILY_RATING_COUNTS_SQL = VALID_FEED_SQL + """
SELECT rated_on, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating
FROM v GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings WHERE rated_on IS NOT NULL),
l AS (SELECT *, epoch_us(ingested_at) - epoch_us(CAST(rated_on AS TIMESTAMP)) AS late_us FROM d)
SELECT rating_id, user_id, movie_id, rated_on, ingested_at,
       CAST(floor(late_us / 86400000000) AS INTEGER) AS days_late
FROM l WHERE late_us > 7 * 86400000000
"""

SOURCE_CHANNEL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings)
SELECT lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS source, COUNT(*) AS n_ratings,
       COUNT(DISTINCT user_id) AS n_users FROM d GROUP BY 1
"""

MOVIE_CO_RATING_PAIRS_SQL = VALID_FEED_SQL + """,
um AS (SELECT DISTINCT user_id, movie_id FROM v)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS n_users
FROM um a JOIN um b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""

RATING_HISTORY_SQL = VALID_FEED_SQL + """
SELECT rating_id, user_id, movie_id, rating, row_number() OVER w AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY ingested_at, rating_id)
"""

NEIGHBOURS_SQL = VALID_FEED_SQL + """,
r AS (SELECT DISTINCT user_id, movie_id FROM v),
c AS (SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_users
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
n AS (SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, neighbour_id) AS rank,
             neighbour_id, n_users FROM c QUALIFY rank <= 10)
"""
MOVIE_NEIGHBOURS_SQL = NEIGHBOURS_SQL + "SELECT * FROM n"

MOVIE_RECOMMENDATIONS_SQL = NEIGHBOURS_SQL + """,
s AS (SELECT r.user_id, n.neighbour_id AS movie_id, sum(n.n_users)::BIGINT AS score FROM r JOIN n USING (movie_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank, movie_id, score
FROM s ANTI JOIN r USING (user_id, movie_id) QUALIFY rank <= 10
"""

USER_RATING_DRIFT_SQL = VALID_FEED_SQL + """,
y AS (SELECT user_id, CAST(year(rated_on) AS INT) AS y, avg(rating) AS m FROM v GROUP BY 1, 2)
SELECT user_id, min(y) AS first_year, max(y) AS last_year, arg_min(m, y) AS first_mean,
       arg_max(m, y) AS last_mean, arg_max(m, y) - arg_min(m, y) AS drift FROM y GROUP BY 1
"""

USER_RETENTION_SQL = VALID_FEED_SQL + """,
c AS (SELECT user_id, date_trunc('month', min(rated_on)) AS c FROM v GROUP BY 1),
n AS (SELECT c, count(*) AS n_cohort FROM c GROUP BY 1)
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, rated_on) AS INT) AS months_since,
       count(DISTINCT user_id) AS n_active, any_value(n_cohort) AS n_cohort
FROM v JOIN c USING (user_id) JOIN n USING (c) GROUP BY 1, 2
"""

DISTINCT_FEED_SQL = "SELECT DISTINCT ON (rating_id) * FROM movie_ratings"

HOURLY_USER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings)
SELECT user_id, time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start, COUNT(*) AS n_ratings
FROM d GROUP BY 1, 2
"""

RATINGS_CONSOLIDATED_SQL = TAGGED_LINES_SQL.rstrip() + """,
d AS (SELECT DISTINCT ON (rating_id) * FROM movie_ratings),
every AS (
  SELECT user_id, movie_id, rating, rated_on, 1 AS in_feed, ingested_at, rating_id, '' AS file_name, 0 AS line_no FROM d
  UNION ALL
  SELECT user_id, movie_id, rating, rated_on, 0, TIMESTAMP '1970-01-01', 0, file_name, line_no FROM tagged
  WHERE movie_id IS NOT NULL AND user_id IS NOT NULL),
v AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_on DESC, in_feed DESC, ingested_at DESC,
                                   rating_id DESC, file_name DESC, line_no DESC) AS place,
             sum(in_feed) OVER (PARTITION BY user_id, movie_id) AS n_feed,
             sum(1 - in_feed) OVER (PARTITION BY user_id, movie_id) AS n_file
      FROM every WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rated_on IS NOT NULL)
SELECT user_id, movie_id, rating, rated_on, CASE in_feed WHEN 1 THEN 'feed' ELSE 'file' END AS origin,
       CAST(n_feed AS BIGINT) AS n_feed, CAST(n_file AS BIGINT) AS n_file FROM v WHERE place = 1
"""
