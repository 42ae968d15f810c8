"""Jobs over raw rating files (``rating_lines``: file_name, line_no, line).

The flagship job counts users per mean rating, truncated to one decimal in
exact integer arithmetic. It runs in two stages with the per-user table saved
between them, as a command over folders::

    python -m tessera.plans.rating_files INPUT TEMP OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ratings import (bucket_counts, floor_histogram, text_histogram,
                                       user_sums, with_truncated_bucket)
from tessera.session import fresh_dir, read_table
from tessera.sources.delimited import load_audit, typed_fields
from tessera.sources.rating_lines import (decimal_ratings, parse_rating_lines,
                                          raw_text_ratings, whole_number_ratings)
from tessera.sources.text import (export_files, read_exported_files, read_lines,
                                  snapshot, write_delimited)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def histogram_stages(lines: DataFrame, temp_path: str, output_path: str | None = None,
                     digits: int = 1) -> DataFrame:
    """Stage 1 writes per-user sums and buckets to ``temp_path``; stage 2 reads
    them back, counts users per bucket and, if asked, writes
    ``bucket<TAB>n_users`` lines to ``output_path``."""
    per_user = with_truncated_bucket(user_sums(whole_number_ratings(lines)), digits)
    saved = snapshot(per_user.select("user_id", "n_ratings", "rating_sum", "bucket"), temp_path)
    hist = bucket_counts(saved)
    if output_path is not None:
        write_delimited(hist.orderBy("bucket"), output_path, "\t")
    return hist


def rating_histogram_job(spark: SparkSession, input_path: str, temp_path: str,
                         output_path: str) -> DataFrame:
    """The flagship histogram as a command over text files."""
    return histogram_stages(read_lines(spark, input_path), temp_path, output_path)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per per-user mean rating, truncated to one decimal exactly."""
    run = fresh_dir(spark, "rating_histogram")
    return histogram_stages(_lines(spark, tables_dir), f"{run}/user_means", f"{run}/histogram")


def user_mean_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user stage of the flagship histogram, saved so stage two can restart."""
    run = fresh_dir(spark, "user_mean_buckets")
    per_user = with_truncated_bucket(user_sums(whole_number_ratings(_lines(spark, tables_dir))))
    return snapshot(per_user.select("user_id", "n_ratings", "rating_sum", "bucket"),
                    f"{run}/user_means")


def rating_histogram_two_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship histogram with buckets truncated at two decimals."""
    per_user = with_truncated_bucket(user_sums(whole_number_ratings(_lines(spark, tables_dir))), 2)
    return bucket_counts(per_user)


def rating_histogram_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per floating-point mean floored to one decimal; fractional
    ratings count, ratings that are not numbers are left out. Result lines
    ``bucket n_users`` are written to a folder."""
    hist = floor_histogram(decimal_ratings(_lines(spark, tables_dir)))
    run = fresh_dir(spark, "rating_histogram_floor")
    saved = snapshot(hist, f"{run}/result")
    write_delimited(saved.orderBy("bucket"), f"{run}/histogram", " ")
    return saved


def rating_histogram_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per mean written as text, cut after the first decimal digit,
    sorted by that text with the null bucket first."""
    return text_histogram(raw_text_ratings(_lines(spark, tables_dir)))


def parse_and_quarantine(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Strict parse; writes ``ratings`` and ``quarantine`` tables under ``out_dir``."""
    accepted, rejects = parse_rating_lines(lines)
    return (snapshot(accepted, f"{out_dir}/ratings"), snapshot(rejects, f"{out_dir}/quarantine"))


def read_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows tagged with the movie of their preceding header."""
    run = fresh_dir(spark, "read_rating_lines")
    accepted, _ = parse_and_quarantine(_lines(spark, tables_dir), run)
    return accepted


def rating_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating lines that do not parse, with the first reason each fails."""
    _, rejects = parse_rating_lines(_lines(spark, tables_dir))
    return rejects


RATING_TEXT = {"user_id": "long", "rating": "double", "rated_on": "date"}


def typed_load_audit(spark: SparkSession, tables_dir: str, schema: dict[str, str] = RATING_TEXT) -> DataFrame:
    """Load every raw line under a declared schema and count by file and field
    the values read, missing and bad; the typed rows are written beside it."""
    run = fresh_dir(spark, "typed_load")
    lines = _lines(spark, tables_dir)
    typed = snapshot(lines.select("file_name", "line_no", *typed_fields(F.col("line"), schema)), f"{run}/read")
    typed.select("file_name", "line_no", *schema).write.parquet(f"{run}/typed")
    return load_audit(typed, "file_name", schema)


def movie_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie accepted lines, distinct users and mean rating."""
    accepted, _ = parse_rating_lines(_lines(spark, tables_dir))
    return (accepted.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating")))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: line count and the text of its first and last line."""
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.min_by("line", "line_no").alias("first_line"),
                 F.max_by("line", "line_no").alias("last_line")))


def export_and_verify(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write each file's lines as text under ``out_dir``, read the folder back
    and check that every file returns exactly its rows in order."""
    spark = lines.sparkSession
    export_files(lines, out_dir)
    back = read_exported_files(spark, out_dir)
    src = lines.select("file_name", "line_no", F.col("line").alias("_want"))
    diff = (src.join(back, ["file_name", "line_no"], "full_outer")
            .where(~F.col("_want").eqNullSafe(F.col("line")))
            .limit(1).count())
    if diff:
        raise RuntimeError(f"exported files under {out_dir} do not read back as written")
    return file_summary(back)


def export_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rating lines back out as text, one folder per source file."""
    run = fresh_dir(spark, "export_rating_files")
    return export_and_verify(_lines(spark, tables_dir), f"{run}/files")


# Expected results as SQL (DuckDB) over the table ``rating_lines``.
RATING_FIELDS_SQL = """
WITH t AS (SELECT trim(line, ' \t\r') AS t FROM rating_lines),
f AS (SELECT list_transform(string_split(t, ','), lambda x: trim(x, ' \t\r')) AS f
      FROM t WHERE t <> '' AND NOT regexp_full_match(t, '[0-9]+:'))
"""

WHOLE_RATINGS_SQL = RATING_FIELDS_SQL + """,
r AS (SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS rating FROM f
      WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]+')
        AND regexp_full_match(f[2], '[+-]?[0-9]+')),
u AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM r
      WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id)
"""

USER_MEAN_BUCKETS_SQL = WHOLE_RATINGS_SQL + """
SELECT user_id, n AS n_ratings, CAST(s AS BIGINT) AS rating_sum,
       CAST(CASE WHEN s >= 0 THEN (s * 10) // n ELSE -((-s * 10) // n) END AS DOUBLE) / 10 AS bucket
FROM u
"""

RATING_HISTOGRAM_SQL = WHOLE_RATINGS_SQL + """
SELECT bucket, COUNT(*) AS n_users FROM (
  SELECT CAST(CASE WHEN s >= 0 THEN (s * 10) // n ELSE -((-s * 10) // n) END AS DOUBLE) / 10 AS bucket
  FROM u) GROUP BY bucket
"""

RATING_HISTOGRAM_TWO_DIGITS_SQL = WHOLE_RATINGS_SQL + """
SELECT bucket, COUNT(*) AS n_users FROM (
  SELECT CAST(CASE WHEN s >= 0 THEN (s * 100) // n ELSE -((-s * 100) // n) END AS DOUBLE) / 100 AS bucket
  FROM u) GROUP BY bucket
"""

RATING_HISTOGRAM_FLOOR_SQL = """
WITH t AS (SELECT trim(line, ' \t\r') AS t FROM rating_lines),
f AS (SELECT list_transform(string_split(t, ','), lambda x: trim(x, ' \t\r')) AS f FROM t),
r AS (SELECT CAST(f[1] AS BIGINT) AS user_id,
             CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                  THEN TRY_CAST(f[2] AS DOUBLE) END AS rating
      FROM f WHERE regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
m AS (SELECT user_id, AVG(rating) AS mean FROM r WHERE rating IS NOT NULL GROUP BY user_id)
SELECT floor(mean * 10) / 10 AS bucket, COUNT(*) AS n_users FROM m GROUP BY 1
"""

TYPED_LOAD_AUDIT_SQL = """
WITH f AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: trim(x, ' \t\r')) AS f FROM rating_lines),
t AS (SELECT file_name, unnest([
        {'field': 'user_id', 'text': f[1], 'ok': regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL},
        {'field': 'rating', 'text': f[2], 'ok': regexp_full_match(f[2], '[+-]?[0-9]+([.][0-9]+)?')},
        {'field': 'rated_on', 'text': f[3],
         'ok': regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[3] AS DATE) IS NOT NULL}]) AS v FROM f)
SELECT file_name, v.field, count(*) FILTER (coalesce(v.text, '') <> '' AND v.ok) AS n_ok,
       count(*) FILTER (coalesce(v.text, '') = '') AS n_missing, count(*) FILTER (coalesce(v.text, '') <> '' AND NOT v.ok) AS n_bad
FROM t GROUP BY 1, 2
"""

TAGGED_LINES_SQL = """
WITH t AS (SELECT file_name, line_no, trim(line, ' \t\r') AS t FROM rating_lines),
h AS (SELECT file_name, line_no, TRY_CAST(rtrim(t, ':') AS BIGINT) AS movie_id FROM t
      WHERE regexp_full_match(t, '[0-9]+:')),
f AS (SELECT file_name, line_no, list_transform(string_split(t, ','), lambda x: trim(x, ' \t\r')) AS f
      FROM t WHERE t <> '' AND NOT regexp_full_match(t, '[0-9]+:')),
ok AS (SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS DOUBLE) AS rating,
              TRY_CAST(f[3] AS DATE) AS rated_on
       FROM f WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]+')
         AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND TRY_STRPTIME(f[3], '%Y-%m-%d') IS NOT NULL),
tagged AS (SELECT ok.*, (SELECT movie_id FROM h WHERE h.file_name = ok.file_name
                          AND h.line_no < ok.line_no ORDER BY h.line_no DESC LIMIT 1) AS movie_id
           FROM ok)
"""

MOVIE_LINE_COUNTS_SQL = TAGGED_LINES_SQL + """
SELECT movie_id, COUNT(*) AS n_lines, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating
FROM tagged WHERE movie_id IS NOT NULL AND user_id IS NOT NULL GROUP BY movie_id
"""


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit("usage: python -m tessera.plans.rating_files INPUT TEMP OUTPUT")
    spark = SparkSession.builder.appName("rating-histogram").getOrCreate()
    rating_histogram_job(spark, *argv)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
