"""Values at the edges of what readers and number helpers accept; all made up for the test."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tessera.functions import text_cut_after_first_decimal, truncated_mean
from tessera.sources.delimited import read_string_table
from tessera.streaming.feed import FEED_SCHEMA, dedup_to_table, read_feed_stream


def test_truncated_mean_is_exact_for_large_sums(spark):
    rows = spark.createDataFrame([(10**18, 1, 1), (23, 20, 2), (-5, 3, 3), (7, 2, 4)], "s long, n long, k int")
    got = {r.k: (r.a, r.b) for r in rows.select(
        "k", truncated_mean(F.col("s"), F.col("n")).alias("a"), truncated_mean(F.col("s"), F.col("n"), 2).alias("b")).collect()}
    assert got == {1: (1e18, 1e18), 2: (1.1, 1.15), 3: (-1.6, -1.66), 4: (3.5, 3.5)}


def test_text_cut_writes_exponents_out(spark):
    rows = spark.createDataFrame([(0.0005,), (25000000.0,), (3.75,)], "x double")
    got = [r[0] for r in rows.select(text_cut_after_first_decimal(F.col("x").cast("string"))).collect()]
    assert got == ["0.0", "25000000.0", "3.7"]


def test_last_text_field_keeps_separators(spark, tmp_path):
    (tmp_path / "e.txt").write_text("Ann,12,12 Main St, Springfield\nBo\n")
    rows = read_string_table(spark, str(tmp_path), ["ename", "dno", "address"]).collect()
    assert [tuple(r) for r in rows] == [("Ann", "12", "12 Main St, Springfield"), ("Bo", None, None)]


def test_stream_keeps_late_ratings_and_drops_copies(spark, tmp_path):
    def rating(k, day):
        return k, 1, k, 4.0, date(2020, 1, 1), datetime(2020, 1, day, 12), "web"

    for number, rows in enumerate([[rating(1, 25), rating(2, 26)], [rating(3, 5), rating(1, 25)], [rating(4, 27), rating(3, 5)]]):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        dedup_to_table(read_feed_stream(spark, str(tmp_path / "landing")), str(tmp_path / "table"),
                       str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.rating_id for r in spark.read.parquet(str(tmp_path / "table")).collect()) == [1, 2, 3, 4]
