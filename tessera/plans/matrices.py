"""Jobs over the two sparse matrices in ``matrix_entries`` (matrix M or N).

The block job reads M and N as comma text, keeps only blocks present in both
matrices (a block on one side only is left out), writes each kept block as
text, and returns the summed entries::

    python -m tessera.plans.matrices M_PATH N_PATH OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import from_thousandths
from tessera.operators.matrix import (block_density, block_key, block_text,
                                      blocks_in_both, duplicate_coordinates, entry_rejects,
                                      matrix_sum, row_sums, summed_cells, to_blocks,
                                      transposed_product, valid_entries)
from tessera.session import fresh_dir, read_table
from tessera.sources.delimited import read_typed_table
from tessera.sources.text import snapshot, write_records


MATRIX_TEXT = {"i": "long", "j": "long", "v": "number"}


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_entries")


def matrix_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """M + N at every coordinate with a valid entry in either; rejected rows
    are written to a quarantine table."""
    run = fresh_dir(spark, "matrix_add")
    entries = _entries(spark, tables_dir)
    snapshot(entry_rejects(entries), f"{run}/quarantine")
    return snapshot(matrix_sum(entries), f"{run}/sum")


def matrix_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transpose of M times N."""
    return transposed_product(_entries(spark, tables_dir))


def in_shared_blocks(entries: DataFrame) -> DataFrame:
    """Valid entries inside blocks that both matrices touch."""
    valid = valid_entries(entries)
    return (valid.select("*", *block_key(F.col("i"), F.col("j"))[:2])
            .join(blocks_in_both(entries), ["block_i", "block_j"], "left_semi").select(*entries.columns))


def shared_block_sum(entries: DataFrame) -> DataFrame:
    """Coordinates inside blocks that both matrices touch, summed."""
    return (summed_cells(in_shared_blocks(entries), [])
            .select("i", "j", from_thousandths(F.col("t")).alias("v")))


def matrix_add_blocks_job(spark: SparkSession, m_path: str, n_path: str,
                          output_path: str) -> DataFrame:
    """Block-wise M + N from ``i,j,v`` text files, blocks on both sides only;
    writes the kept blocks as tuple-style text and returns the entries."""
    entries = (read_typed_table(spark, m_path, MATRIX_TEXT).withColumn("matrix", F.lit("M"))
               .unionByName(read_typed_table(spark, n_path, MATRIX_TEXT).withColumn("matrix", F.lit("N"))))
    total = shared_block_sum(entries)
    blocks = to_blocks(total.withColumn("matrix", F.lit("S")), ["matrix"]).drop("matrix")
    write_records(block_text(blocks, "tuple"), output_path)
    return total


def matrix_add_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block-wise sum where only blocks present in both matrices count."""
    return shared_block_sum(_entries(spark, tables_dir))


def matrix_to_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_blocks(_entries(spark, tables_dir), ["matrix"])


def block_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of M + N; a block missing from one side is zeros. Cells are added
    while sparse and packed once."""
    return to_blocks(_entries(spark, tables_dir), [])


def block_text_tuple_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks present in both matrices, summed, as tuple-style text records."""
    blocks = to_blocks(in_shared_blocks(_entries(spark, tables_dir)), [])
    text = snapshot(block_text(blocks, "tuple"), f"{fresh_dir(spark, 'block_text_tuple')}/records")
    write_records(text, f"{fresh_dir(spark, 'block_text_tuple')}/text")
    return text


def block_text_tab_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summed block (either matrix) as tab-keyed text records."""
    blocks = block_add(spark, tables_dir)
    run = fresh_dir(spark, "block_text_tab")
    text = snapshot(block_text(blocks, "tab"), f"{run}/records")
    write_records(text, f"{run}/text")
    return text


def matrix_entry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_rejects(_entries(spark, tables_dir))


def matrix_block_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_density(_entries(spark, tables_dir))


def matrix_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_sums(_entries(spark, tables_dir))


def matrix_duplicate_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_coordinates(_entries(spark, tables_dir))


# Expected results as SQL (DuckDB) over the table ``matrix_entries``.
VALID_ENTRIES_SQL = """
WITH v AS (SELECT * FROM matrix_entries WHERE i >= 0 AND j >= 0 AND v IS NOT NULL)
"""

MATRIX_MULTIPLY_SQL = VALID_ENTRIES_SQL + """
SELECT m.j AS i, n.j AS j, CAST(round(SUM(CAST(m.v AS DOUBLE) * n.v), 6) AS DOUBLE) AS v
FROM v m JOIN v n ON m.i = n.i WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY 1, 2
"""

MATRIX_ADD_SQL = VALID_ENTRIES_SQL + """
SELECT i, j, SUM(CAST(round(v * 1000) AS BIGINT)) / 1000.0 AS v FROM v GROUP BY 1, 2
"""

MATRIX_ADD_BLOCKS_SQL = VALID_ENTRIES_SQL + """,
b AS (SELECT i // 100 AS bi, j // 100 AS bj FROM v GROUP BY 1, 2 HAVING COUNT(DISTINCT matrix) = 2)
SELECT i, j, SUM(CAST(round(v * 1000) AS BIGINT)) / 1000.0 AS v FROM v
WHERE (i // 100, j // 100) IN (SELECT (bi, bj) FROM b) GROUP BY 1, 2
"""

MATRIX_ENTRY_REJECTS_SQL = """
SELECT matrix, i, j, v, CASE WHEN i < 0 OR j < 0 THEN 'negative_index' ELSE 'null_value' END AS reason
FROM matrix_entries WHERE i < 0 OR j < 0 OR v IS NULL
"""

MATRIX_BLOCK_DENSITY_SQL = VALID_ENTRIES_SQL + """
SELECT matrix, i // 100 AS block_i, j // 100 AS block_j, COUNT(*) AS n_rows,
       COUNT(DISTINCT (i, j)) AS n_cells FROM v GROUP BY 1, 2, 3
"""

MATRIX_ROW_SUMS_SQL = VALID_ENTRIES_SQL + """
SELECT matrix, i, SUM(CAST(round(v * 1000) AS BIGINT)) / 1000.0 AS row_sum,
       COUNT(DISTINCT j) AS n_cells FROM v GROUP BY 1, 2
"""

MATRIX_DUPLICATE_COORDINATES_SQL = VALID_ENTRIES_SQL + """
SELECT matrix, i, j, COUNT(*) AS n_rows FROM v GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit("usage: python -m tessera.plans.matrices M_PATH N_PATH OUTPUT")
    spark = SparkSession.builder.appName("matrix-add-blocks").getOrCreate()
    matrix_add_blocks_job(spark, *argv)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
