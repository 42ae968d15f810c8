"""Raw text in and out, with line numbers assigned without a global sort.

``read_numbered_lines`` numbers the lines of every file in a folder. Each
input split is numbered on its own (a window bounded by the split size), and
each split's offset is the running total of the line counts of the splits
before it in the same file, computed over a table with one row per split.
So a single huge file is still numbered by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import record_text
from tessera.session import list_children, path_exists


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``(line)``.

    Lines end at ``\\n`` only, so a carriage return stays part of its line.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("value").alias("line")))


def read_numbered_lines(spark: SparkSession, path: str, root: str | None = None,
                        file_col: str = "file_name") -> DataFrame:
    """``(file_name, line_no, line)`` for every text file under ``path``.

    ``line_no`` is 1-based within each file. ``file_name`` is the file's path
    relative to ``root`` (default ``path``). Several part files written for
    one logical file are not joined here; see ``read_exported_files``.
    """
    root = (root or path).rstrip("/")
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    return _number_within_files(raw, root, file_col)


def _number_within_files(raw: DataFrame, root: str, file_col: str) -> DataFrame:
    # Rows of one split are read in file order, so the scan-time row id
    # orders them; splits of a file are ordered by their byte offset.
    per_split = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_split.select(
        "_path", "_block",
        (F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_row"))
    numbered = (raw.withColumn("_k", within)
                .join(offsets, ["_path", "_block"])
                .withColumn("line_no", (F.coalesce("_before", F.lit(0)) + F.col("_k")).cast("bigint")))
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _escape_regex(_strip_scheme(root)) + "/", "")
    return numbered.select(rel.alias(file_col), "line_no", "line")


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1] if ":" in path.split("/", 1)[0] else path


def _escape_regex(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def export_files(lines: DataFrame, out_dir: str, file_col: str = "file_name",
                 order_col: str = "line_no", line_col: str = "line",
                 partitions: int | None = None) -> None:
    """Write each file's lines, in order, as one text file under ``out_dir``.

    The file lies in a folder ``file_name=<name>``. One task writes a whole
    file; it sorts with spilling and streams the lines out, so memory does not
    grow with the file.
    """
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartition(n, file_col)
     .sortWithinPartitions(file_col, order_col)
     .select(file_col, line_col)
     .write.mode("overwrite").option("lineSep", "\n")
     .partitionBy(file_col).text(out_dir))


def read_exported_files(spark: SparkSession, out_dir: str,
                        file_col: str = "file_name") -> DataFrame:
    """Read back a folder written by ``export_files`` as numbered lines; names stay text, also ``0012``."""
    raw = (spark.read.schema(f"value string, `{file_col}` string").option("lineSep", "\n").text(out_dir)
           .select(F.col("value").alias("line"), F.col(file_col),
                   F.col("_metadata.file_name").alias("_part"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    # A large file is read in several splits; each is numbered from where the one before ends.
    per_split = raw.groupBy(file_col, "_part", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_split.select(
        file_col, "_part", "_block",
        F.sum("_n").over(Window.partitionBy(file_col).orderBy("_part", "_block")
                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(file_col, "_part", "_block").orderBy("_row"))
    return (raw.withColumn("_k", within)
            .join(offsets, [file_col, "_part", "_block"])
            .select(file_col,
                    (F.coalesce("_before", F.lit(0)) + F.col("_k")).cast("bigint").alias("line_no"),
                    "line"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", brackets: bool = False) -> None:
    """Headerless text lines, the columns joined by ``sep``, with ``brackets`` as ``(a,b)``.

    Values are written as Spark prints them, unquoted; null prints as empty.
    """
    line = record_text([F.col(c) for c in df.columns], sep, brackets)
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_records(df: DataFrame, path: str, text_col: str = "text") -> None:
    """Write one text record per row (records may span several lines)."""
    df.select(F.col(text_col).alias("value")).write.mode("overwrite").text(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save a table as Parquet and continue from the saved copy.

    This ends the plan's lineage, so later stages restart from the files
    rather than recomputing the inputs, and a stopped job can resume.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reuse_or_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Continue from ``path`` if a previous run finished writing it."""
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return snapshot(df, path)


__all__ = ["read_lines", "read_numbered_lines", "export_files", "read_exported_files",
           "write_delimited", "write_records", "snapshot", "reuse_or_snapshot", "list_children"]
