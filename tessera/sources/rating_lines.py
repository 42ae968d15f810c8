"""Parsing of raw rating files.

A rating file holds movie headers ``MOVIE_ID:`` followed by rating lines
``USER,RATING,YYYY-MM-DD`` that belong to that movie until the next header.
Three parsers are offered, matching three ways the histogram has been
computed (whole-number, decimal and text), plus a strict parser that keeps
each line's movie and sends every other line to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import (HEADER_LINE, SIGNED_WHOLE_NUMBER, WHOLE_NUMBER,
                               parse_decimal, parse_iso_date, parse_long, strip_ws)

# Lines per numbering chunk when carrying headers forward; bounds the rows
# one window task sorts, however large a single file is.
HEADER_CHUNK_LINES = 32768


def _trimmed_fields(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), strip_ws)


def is_header(line: Column) -> Column:
    return strip_ws(line).rlike(HEADER_LINE)


def whole_number_ratings(lines: DataFrame) -> DataFrame:
    """``(user_id, rating)`` from lines whose user and rating are whole numbers.

    Blank lines, headers and lines with fewer than two fields are dropped;
    further fields are ignored. Leading zeros are allowed (``007`` is 7).
    """
    text = strip_ws(F.col("line"))
    parts = _trimmed_fields(text)
    parsed = lines.select(
        text.alias("_t"),
        parse_long(F.get(parts, 0), WHOLE_NUMBER).alias("user_id"),
        parse_long(F.get(parts, 1), SIGNED_WHOLE_NUMBER).alias("rating"))
    return (parsed.where((F.col("_t") != "") & ~F.col("_t").rlike(HEADER_LINE)
                         & F.col("user_id").isNotNull() & F.col("rating").isNotNull())
            .select("user_id", "rating"))


def decimal_ratings(lines: DataFrame) -> DataFrame:
    """``(user_id, rating)`` where the user is a whole number and the rating a
    decimal number or null (missing or not a number)."""
    text = strip_ws(F.col("line"))
    parts = _trimmed_fields(text)
    parsed = lines.select(
        parse_long(F.get(parts, 0), WHOLE_NUMBER).alias("user_id"),
        parse_decimal(F.get(parts, 1)).alias("rating"))
    return parsed.where(F.col("user_id").isNotNull())


def raw_text_ratings(lines: DataFrame) -> DataFrame:
    """``(user_text, rating)`` from lines with a comma: the user as raw text
    (untrimmed, so ``007`` and ``7`` differ) and the rating as a number or null."""
    parts = F.split(F.col("line"), ",", -1)
    return (lines.where(F.col("line").contains(","))
            .select(F.get(parts, 0).alias("user_text"),
                    parse_decimal(strip_ws(F.get(parts, 1))).alias("rating")))


REJECT_REASONS = ("field_count", "bad_user", "bad_rating", "bad_date", "no_header")


def parse_rating_lines(lines: DataFrame, chunk_lines: int = HEADER_CHUNK_LINES
                       ) -> tuple[DataFrame, DataFrame]:
    """Strictly parse numbered rating lines ``(file_name, line_no, line)``.

    Returns ``(accepted, rejects)``. ``accepted`` has one row per rating line
    with exactly three fields (whole-number user, decimal rating, real
    ``yyyy-MM-dd`` date) after a header of its own file:
    ``(file_name, line_no, movie_id, user_id, rating, rated_on)``.
    ``rejects`` has every other non-blank, non-header line with the first
    failing check: ``(file_name, line_no, line, reason)``.
    """
    text = strip_ws(F.col("line"))
    base = (lines.select("file_name", "line_no", "line", text.alias("_t"))
            .where(F.col("_t") != ""))
    header = F.col("_t").rlike(HEADER_LINE)
    parts = _trimmed_fields(F.col("_t"))
    typed = base.select(
        "file_name", "line_no", "line",
        header.alias("_is_header"),
        F.when(header, F.regexp_extract(F.col("_t"), r"^([0-9]+):", 1).try_cast("bigint"))
        .alias("_movie"),
        F.size(parts).alias("_n"),
        parse_long(F.get(parts, 0), WHOLE_NUMBER).alias("user_id"),
        parse_decimal(F.get(parts, 1)).alias("rating"),
        parse_iso_date(F.get(parts, 2)).alias("rated_on"))
    with_movie = carry_headers_forward(typed, chunk_lines)
    reason = (F.when(F.col("_n") != 3, "field_count")
              .when(F.col("user_id").isNull(), "bad_user")
              .when(F.col("rating").isNull(), "bad_rating")
              .when(F.col("rated_on").isNull(), "bad_date")
              .when(F.col("movie_id").isNull(), "no_header"))
    checked = with_movie.where(~F.col("_is_header")).withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", "movie_id", "user_id", "rating", "rated_on")
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return accepted, rejects


def carry_headers_forward(typed: DataFrame, chunk_lines: int = HEADER_CHUNK_LINES) -> DataFrame:
    """Give each line the movie of the latest header at or before it in its file.

    Input needs ``file_name``, ``line_no``, ``_is_header`` and ``_movie``.
    Lines are cut into chunks of ``chunk_lines`` line numbers. Each chunk's
    last header is found by aggregation, carried into later chunks over a
    small per-chunk table, and filled within a chunk by a window ordered by
    line number; no task ever sorts a whole file.
    """
    chunked = typed.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint"))
    last_in_chunk = (chunked.groupBy("file_name", "_chunk")
                     .agg(F.max_by(F.when(F.col("_is_header"), F.col("_movie")),
                                   F.when(F.col("_is_header"), F.col("line_no"))).alias("_last")))
    carry = last_in_chunk.select(
        "file_name", "_chunk",
        F.last("_last", ignorenulls=True).over(
            Window.partitionBy("file_name").orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    in_chunk = F.last(F.when(F.col("_is_header"), F.col("_movie")), ignorenulls=True).over(
        Window.partitionBy("file_name", "_chunk").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (chunked.withColumn("_seen", in_chunk)
            .join(carry, ["file_name", "_chunk"], "left")
            .withColumn("movie_id", F.coalesce("_seen", "_carry"))
            .drop("_chunk", "_seen", "_carry"))
