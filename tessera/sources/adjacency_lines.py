"""Parsing of raw adjacency text: ``ID,NEIGHBOUR,...`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import SIGNED_INTEGER_TOKEN, strip_ws


def parse_adjacency_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file_name, line_no, line)`` rows into adjacency rows.

    Lines are trimmed; blank lines are skipped. Tokens are split on commas and
    trimmed, and one empty last token (a trailing comma) is dropped. A line is
    accepted when every token is a 64-bit integer. Returns ``(accepted,
    rejects)``: ``(file_name, line_no, vertex_id, neighbours)`` and
    ``(file_name, line_no, line, bad_token)``.
    """
    text = strip_ws(F.col("line"))
    tokens = F.transform(F.split(text, ",", -1), strip_ws)
    toks = F.when((F.size(tokens) > 1) & (F.element_at(tokens, -1) == ""),
                  F.slice(tokens, 1, F.size(tokens) - 1)).otherwise(tokens)
    parsed = (lines.where(text != "")
              .select("file_name", "line_no", "line", toks.alias("_toks"))
              .withColumn("_ids", F.transform(
                  "_toks", lambda t: F.when(t.rlike(SIGNED_INTEGER_TOKEN), t.try_cast("bigint"))))
              .withColumn("_bad", F.filter(F.arrays_zip("_toks", "_ids"),
                                           lambda z: z["_ids"].isNull())))
    accepted = (parsed.where(F.size("_bad") == 0)
                .select("file_name", "line_no",
                        F.get("_ids", 0).alias("vertex_id"),
                        F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0)))
                        .alias("neighbours")))
    rejects = (parsed.where(F.size("_bad") > 0)
               .select("file_name", "line_no", "line",
                       F.get("_bad", 0)["_toks"].alias("bad_token")))
    return accepted, rejects


def read_adjacency_text(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read and parse a folder of adjacency text files."""
    from tessera.sources.text import read_numbered_lines
    return parse_adjacency_lines(read_numbered_lines(spark, path))
