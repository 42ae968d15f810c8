"""Cleaning and summarizing the typed rating feed.

Feed rows: ``rating_id, user_id, movie_id, rating, rated_on, ingested_at,
source``. Rows sharing a ``rating_id`` are re-delivered copies. A rating is
valid when it is a multiple of 0.5 from 0.5 to 5 and has a ``rated_on`` day.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import is_half_star, normalize_channel
from tessera.session import list_children, read_small_text, rename_path, write_small_text

FEED_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_on", "ingested_at", "source"]
LATEST_COLUMNS = ["user_id", "movie_id", "rating_id", "rating", "rated_on", "ingested_at"]


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal keys together, over all shuffle partitions.

    For keys that hardly repeat: grouping by them before a shuffle would keep nearly
    all rows of a task in memory, and so would merging small partitions after it."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_ratings(feed: DataFrame) -> DataFrame:
    """One row per ``rating_id`` (copies are identical, so any one will do)."""
    return dealt(feed, "rating_id").dropDuplicates(["rating_id"])


def is_valid(rating: str = "rating", rated_on: str = "rated_on"):
    return is_half_star(F.col(rating)) & F.col(rated_on).isNotNull()


def valid_ratings(feed: DataFrame) -> DataFrame:
    """Distinct valid rows. The validity filter runs before the de-duplicating
    shuffle, so invalid rows are never shuffled."""
    return distinct_ratings(feed.where(is_valid()))


def validated(feed: DataFrame) -> DataFrame:
    """Distinct valid rows with the channel trimmed and lower-cased."""
    return valid_ratings(feed).select(
        *[normalize_channel(F.col(c)).alias(c) if c == "source" else F.col(c) for c in FEED_COLUMNS])


def quarantined(feed: DataFrame) -> DataFrame:
    """Distinct invalid rows with the first rule each breaks."""
    reason = (F.when(F.col("rating").isNull(), "null_rating")
              .when(~is_half_star(F.col("rating")), "rating_out_of_range")
              .when(F.col("rated_on").isNull(), "null_date"))
    return (distinct_ratings(feed.where(~is_valid()))
            .select("rating_id", "rating", "rated_on", reason.alias("reason")))


def latest_per_key(rows: DataFrame, *within: str) -> DataFrame:
    """Per ``(user_id, movie_id)`` the row with the latest ``ingested_at``,
    ties to the larger ``rating_id``. A max over a struct combines partially
    before the shuffle, so it is order-free, idempotent and skew-safe.
    Columns ``within`` follow from the key and are kept."""
    best = F.max(F.struct("ingested_at", "rating_id", "rating", "rated_on")).alias("_b")
    return (rows.groupBy(*within, "user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", "_b.rating_id", "_b.rating", "_b.rated_on",
                    "_b.ingested_at", *within))


class VersionedTable:
    """A keyed table in parts by a hash of its key; a merge rewrites the parts that it changes.

    A merge writes its parts into a new folder and then a small list of where
    each part's newest rows are. Readers go by the newest list, so an interrupted
    merge leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...] = ("user_id", "movie_id"), parts: int = 64):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), keys, parts

    def _lists(self) -> list[str]:
        return [name for name in list_children(self.spark, self.path) if name.startswith("parts-")]

    def part_paths(self) -> dict[int, str]:
        """Where the newest rows of each part are."""
        lists = self._lists()
        found = json.loads(read_small_text(self.spark, f"{self.path}/{lists[-1]}")) if lists else {}
        return {int(part): f"{self.path}/{folder}/part={part}" for part, folder in found.items()}

    def current(self, only: set[int] | None = None) -> DataFrame | None:
        paths = [path for part, path in sorted(self.part_paths().items()) if only is None or part in only]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, rows: DataFrame, combine: Callable[..., DataFrame],
              news: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``rows`` and return the table.

        ``news(rows, old)`` leaves the rows that change something; only parts
        that have any are read and written again, as ``combine`` makes them from
        old and new rows. Merging rows that are no news writes no part.

        ``combine`` is also given the column of the part, by which its rows lie
        together, and keeps it; grouping by that and the key needs no further shuffle.
        """
        lists = self._lists()
        number = int(lists[-1].split("-")[1].split(".")[0]) + 1 if lists else 0
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("part")
        old = self.current()
        fresh = rows if old is None else news(rows, old.select(*rows.columns))
        folder = f"merge-{number:06d}-{uuid.uuid4().hex[:12]}"
        fresh.write.parquet(f"{self.path}/{folder}-rows")
        fresh = self.spark.read.parquet(f"{self.path}/{folder}-rows")
        touched = {r["part"] for r in fresh.select(part).distinct().collect()}
        if touched:
            old = self.current(touched)
            together = fresh if old is None else old.select(*fresh.columns).unionByName(fresh)
            combine(together.select("*", part).repartition("part"), "part").write.partitionBy("part").parquet(f"{self.path}/{folder}")
            places = {p: path.split("/")[-2] for p, path in self.part_paths().items()}
            write_small_text(self.spark, f"{self.path}/{folder}-list", json.dumps(places | dict.fromkeys(touched, folder)))
            rename_path(self.spark, f"{self.path}/{folder}-list", f"{self.path}/parts-{number:06d}.json")
        now = self.current()
        return combine(fresh) if now is None else now


def merge_latest(target: VersionedTable, batch: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows into the current-ratings table: each key
    keeps its most recently arrived valid rating."""
    def newer(rows, old):
        known = old.select("user_id", "movie_id", F.struct("ingested_at", "rating_id").alias("known"))
        return (rows.join(known, ["user_id", "movie_id"], "left")
                .where(F.col("known").isNull() | (F.struct("ingested_at", "rating_id") > F.col("known"))).select(*rows.columns))
    return target.merge(latest_per_key(batch.where(is_valid())), latest_per_key, newer).select(*LATEST_COLUMNS)


HISTORY_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "version", "valid_from", "valid_to"]


def versions_of(rows: DataFrame, *within: str) -> DataFrame:
    """Ratings with the time span in which each was the current one of its user and movie.
    Columns ``within`` follow from the user and movie and are kept."""
    in_order = Window.partitionBy(*within, "user_id", "movie_id").orderBy("valid_from", "rating_id")
    return rows.select("rating_id", "user_id", "movie_id", "rating", F.row_number().over(in_order).cast("int").alias("version"),
                       "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), *within)


def merge_history(target: VersionedTable, batch: DataFrame) -> DataFrame:
    """Add a batch of feed rows to a table of all versions of each rating.

    A new version closes the one before it, also when it arrives late and
    belongs between older ones. Ratings that the table holds are left out.
    """
    rows = valid_ratings(batch).select("rating_id", "user_id", "movie_id", "rating", F.col("ingested_at").alias("valid_from"))
    return target.merge(rows, versions_of, lambda new, old: new.join(old.select("rating_id"), "rating_id", "left_anti")
                        .select(*new.columns)).select(*HISTORY_COLUMNS)


SOURCE_COLUMNS = ["user_id", "movie_id", "rating", "rated_on", "ingested_at", "rating_id", "file_name", "line_no"]


def merge_sources(target: VersionedTable, feed: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Add valid feed rows and accepted lines of rating files to one table of all ratings.

    Feed rows are known by their ``rating_id`` and lines by file and number, so
    loading the same rows again changes nothing.
    """
    none = {"file_name": "string", "line_no": "bigint", "ingested_at": "timestamp", "rating_id": "bigint"}
    sources = [valid_ratings(feed), accepted_lines.where(is_valid()).dropDuplicates(["file_name", "line_no"])]
    rows = [s.select(*(F.col(c) if c in s.columns else F.lit(None).cast(none[c]).alias(c) for c in SOURCE_COLUMNS)) for s in sources]

    def unknown(new, old):
        held = old.select(*(F.col(c).alias(f"held_{c}") for c in ("user_id", "movie_id", "rating_id", "file_name", "line_no")))
        same = [new[c[5:]].eqNullSafe(held[c]) for c in held.columns]
        return new.join(held, same, "left_anti")
    return target.merge(rows[0].unionByName(rows[1]), lambda together, *within: together, unknown).select(*SOURCE_COLUMNS)


def consolidated(rows: DataFrame) -> DataFrame:
    """The current rating of each user and movie in a table of ``merge_sources``, its origin, and the ratings by source.

    The latest day wins; on one day the feed goes before files, later arrivals and
    larger ids before others, and later lines before earlier ones.
    """
    in_feed = F.col("rating_id").isNotNull()
    best = F.max(F.struct("rated_on", in_feed.alias("in_feed"), "ingested_at", "rating_id", "file_name", "line_no", "rating"))
    return (rows.groupBy("user_id", "movie_id").agg(best.alias("b"), F.count_if(in_feed).alias("n_feed"), F.count_if(~in_feed).alias("n_file"))
            .select("user_id", "movie_id", "b.rating", "b.rated_on", F.when(F.col("b.in_feed"), "feed").otherwise("file").alias("origin"),
                    "n_feed", "n_file"))


def user_stats(valid: DataFrame) -> DataFrame:
    return (dealt(valid, "user_id", "movie_id").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.countDistinct("movie_id").alias("n_movies"),
                 F.avg("rating").alias("mean_rating"),
                 F.min("rated_on").alias("first_rated_on"),
                 F.max("rated_on").alias("last_rated_on")))


def movie_stats(valid: DataFrame) -> DataFrame:
    return (dealt(valid, "movie_id", "user_id").groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    The limit is planned as a per-partition top-n followed by one small merge,
    so only n rows per partition move.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hash_uniform(key: str, seed: int):
    """A uniform number in [0, 1) fixed by the key and seed, so copies of a row
    get the same draw and reruns give the same sample."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def bernoulli_sample(feed: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each distinct valid ``rating_id`` independently with ``fraction``.

    The draw depends only on ``rating_id``, so sampling happens before the
    de-duplicating shuffle and only the kept rows are shuffled.
    """
    kept = feed.where(is_valid() & (hash_uniform("rating_id", seed) < F.lit(fraction)))
    return distinct_ratings(kept)
