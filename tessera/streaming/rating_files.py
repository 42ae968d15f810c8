"""Streaming ingest of rating files landing in a folder.

Files are picked up as they appear (oldest first), those that wait together in
one micro-batch, so that a batch's fixed cost is not paid for each file. It numbers
the lines of its files, parses them with the same strict parser as the batch
job (a header's movie applies only within its own file), and writes typed
rows and rejects under the batch id. The source's checkpoint records which
files were taken, so no file is lost or taken twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.rating_lines import parse_rating_lines
from tessera.sources.text import _number_within_files
from tessera.streaming.feed import BatchTable, _run

#: At most this many waiting files go into one batch.
FILES_PER_BATCH = 64


def rating_files_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema("value string").option("lineSep", "\n")
            .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
            .text(landing)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


def ingest_rating_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH, once: bool = True) -> StreamingQuery:
    """Parse each new file into ``<out_dir>/ratings`` and ``<out_dir>/quarantine``."""
    ratings, rejects = BatchTable(spark, f"{out_dir}/ratings"), BatchTable(spark, f"{out_dir}/quarantine")
    root = landing.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("_row", F.monotonically_increasing_id())
        lines = _number_within_files(raw, root, "file_name")
        accepted, bad = parse_rating_lines(lines)
        ratings.write(batch_id, accepted)
        rejects.write(batch_id, bad)

    return _run(rating_files_stream(spark, landing, files_per_batch).writeStream.foreachBatch(apply),
                checkpoint, once)


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchTable(spark, f"{out_dir}/ratings").all().drop("batch")
