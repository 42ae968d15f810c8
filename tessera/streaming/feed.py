"""Streaming jobs over the typed rating feed.

The feed is read from a folder of Parquet files in arrival order. Re-delivered
copies share a ``rating_id``; they are dropped by a stateful de-duplication
whose state is bounded by a watermark on ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import is_half_star, truncated_mean
from tessera.operators.feed import VersionedTable, is_valid, merge_latest
from tessera.session import list_children, path_exists

FEED_SCHEMA = ("rating_id bigint, user_id bigint, movie_id bigint, rating double, "
               "rated_on date, ingested_at timestamp, source string")

def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


class BatchTable:
    """Per-batch outputs under ``<path>/batch=<id>``, overwritten on replay."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def ids(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_children(self.spark, self.path)
                      if n.startswith("batch=")
                      and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:08d}")

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/batch={batch_id:08d}")

    def latest_before(self, batch_id: int) -> DataFrame | None:
        earlier = [b for b in self.ids() if b < batch_id]
        return self.read(earlier[-1]) if earlier else None

    def latest(self) -> DataFrame | None:
        ids = self.ids()
        return self.read(ids[-1]) if ids else None

    def all(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


def new_ratings(batch: DataFrame, batch_id: int, seen: BatchTable, columns: list[str]) -> DataFrame:
    """The ratings of a batch that no earlier batch held, once each, however late they or their copies are.

    ``seen`` keeps ``columns`` of every rating, by batch; only ids are read
    back. A replayed batch replaces what it wrote itself.
    """
    fresh = batch.dropDuplicates(["rating_id"])
    if any(b < batch_id for b in seen.ids()):
        fresh = fresh.join(seen.all().where(F.col("batch") < batch_id).select("rating_id"), "rating_id", "left_anti")
    seen.write(batch_id, fresh.select(*columns))
    return batch.dropDuplicates(["rating_id"]).join(seen.read(batch_id).select("rating_id"), "rating_id", "left_semi")


def dedup_to_table(stream: DataFrame, target: str, checkpoint: str,
                   once: bool = True) -> StreamingQuery:
    """Append each distinct rating once to a Parquet table, partitioned by
    batch. A replayed batch replaces its own part."""
    table = BatchTable(stream.sparkSession, target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new_ratings(batch, batch_id, table, batch.columns)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, once)


def histogram_stream(stream: DataFrame, state_dir: str, out_dir: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Keep per-user sums and counts of valid ratings as a table, and publish
    the full truncated-mean histogram after every batch.

    Batch n's state is written from batch n-1's state, so replaying batch n
    recomputes the same state and never counts a rating twice.
    """
    spark = stream.sparkSession
    state, published = BatchTable(spark, state_dir), BatchTable(spark, out_dir)
    seen = BatchTable(spark, f"{state_dir}-seen")

    def apply(batch: DataFrame, batch_id: int) -> None:
        ok = new_ratings(batch, batch_id, seen, ["rating_id"]).where(is_half_star(F.col("rating")))
        sums = ok.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("rating") * 2).cast("bigint")).alias("s2"))
        prev = state.latest_before(batch_id)
        merged = sums if prev is None else prev.unionByName(sums)
        new_state = merged.groupBy("user_id").agg(F.sum("n").alias("n"), F.sum("s2").alias("s2"))
        state.write(batch_id, new_state)
        saved = state.read(batch_id)
        hist = (saved.select(truncated_mean(F.col("s2"), F.col("n") * 2, 1).alias("bucket"))
                .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_users")))
        published.write(batch_id, hist)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, once)


def latest_ratings_stream(stream: DataFrame, target_dir: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Upsert each batch's valid ratings into a current-ratings table keyed by
    user and movie. Merging a batch again changes nothing, so a replayed batch is safe."""
    target = VersionedTable(stream.sparkSession, target_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_latest(target, batch)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, once)


def hourly_activity_stream(stream: DataFrame, parts_dir: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    """Per-user counts in hourly arrival windows. Each batch's distinct
    ratings are counted per (user, hour) and saved as that batch's part; the
    running result is the sum of the parts."""
    spark = stream.sparkSession
    parts, seen = BatchTable(spark, parts_dir), BatchTable(spark, f"{parts_dir}-seen")

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = (new_ratings(batch, batch_id, seen, ["rating_id"]).groupBy("user_id", F.window("ingested_at", "1 hour").start.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n_ratings")))
        parts.write(batch_id, counts)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, once)


def hourly_activity(parts_dir: str, spark: SparkSession) -> DataFrame:
    return (BatchTable(spark, parts_dir).all().groupBy("user_id", "window_start")
            .agg(F.sum("n_ratings").alias("n_ratings")))


def daily_counts_stream(stream: DataFrame, target: str, checkpoint: str, lateness: str = "3 days",
                        once: bool = True) -> StreamingQuery:
    """Valid ratings per ``rated_on`` day, each day emitted once the watermark
    on ``rated_on`` passes its end; ratings later than ``lateness`` are dropped."""
    rows = (stream.where(is_valid())
            .withColumn("event_time", F.col("rated_on").cast("timestamp"))
            .withWatermark("event_time", lateness)
            .dropDuplicates(["rating_id", "event_time"]))
    # Days are grouped by their own midnight, which a window of UTC days would miss elsewhere.
    days = (rows.groupBy("event_time").agg(F.count(F.lit(1)).alias("n_ratings"))
            .select(F.col("event_time").cast("date").alias("rated_on"), "n_ratings"))
    return _run(days.writeStream.format("parquet").option("path", target).outputMode("append"),
                checkpoint, once)
