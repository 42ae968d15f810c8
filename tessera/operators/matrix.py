"""Sparse coordinate matrices and dense 100 x 100 blocks.

Entries are ``(i, j, v)`` with zero-based indices. Values with at most three
decimals are summed as exact integer thousandths, so sums do not depend on
the order rows arrive in. A block is ``(block_i, block_j, data)`` with
``data`` the row-major cells of a ``rows x cols`` tile; edge tiles are padded
with zeros. Packing groups at most rows*cols distinct cells per block, so a
group's size is bounded by the tile, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import fixed3_cell, from_thousandths, thousandths

BLOCK = 100


def valid_entries(entries: DataFrame) -> DataFrame:
    return entries.where((F.col("i") >= 0) & (F.col("j") >= 0) & F.col("v").isNotNull())


def entry_rejects(entries: DataFrame) -> DataFrame:
    bad = (F.col("i") < 0) | (F.col("j") < 0)
    return (entries.where(bad | F.col("v").isNull())
            .select("matrix", "i", "j", "v",
                    F.when(bad, "negative_index").otherwise("null_value").alias("reason")))


def summed_cells(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys + [i, j]``: the exact sum of ``v`` in thousandths (``t``)."""
    return entries.groupBy(*keys, "i", "j").agg(F.sum(thousandths(F.col("v"))).alias("t"))


def matrix_sum(entries: DataFrame) -> DataFrame:
    """``(i, j, v)``: all valid values at each coordinate added, three decimals."""
    cells = summed_cells(valid_entries(entries), [])
    return cells.select("i", "j", from_thousandths(F.col("t")).alias("v"))


def transposed_product(entries: DataFrame) -> DataFrame:
    """``(i, j, v)`` of the transpose of M times N: every column of M with every column of N.

    Repeated coordinates are added first. Both sides meet on their row, and
    products are summed exactly, in millionths, before the shuffle.
    """
    cells = summed_cells(valid_entries(entries), ["matrix"])
    m = cells.where("matrix = 'M'").select(F.col("i").alias("row"), F.col("j").alias("i"), F.col("t").alias("t_m"))
    n = cells.where("matrix = 'N'").select(F.col("i").alias("row"), "j", F.col("t").alias("t_n"))
    return (m.join(n, "row").groupBy("i", "j").agg(F.sum(F.col("t_m") * F.col("t_n")).alias("t"))
            .select("i", "j", (F.col("t") / F.lit(1e6)).alias("v")))


def block_key(i: Column, j: Column, rows: int = BLOCK, cols: int = BLOCK) -> list[Column]:
    """Block coordinates and the row-major offset inside the block."""
    return [F.floor(i / rows).cast("bigint").alias("block_i"),
            F.floor(j / cols).cast("bigint").alias("block_j"),
            (F.pmod(i, F.lit(rows)) * cols + F.pmod(j, F.lit(cols))).cast("int").alias("pos")]


def pack_blocks(cells: DataFrame, keys: list[str], value: str = "v", rows: int = BLOCK,
                cols: int = BLOCK) -> DataFrame:
    """Dense zero-filled blocks from distinct cells ``keys + [i, j, value]``.

    Cells are sorted by offset within each block and the gaps are filled with
    runs of zeros, which is linear in the block size.
    """
    size = rows * cols
    keyed = cells.select(*keys, *block_key(F.col("i"), F.col("j"), rows, cols), F.col(value))
    grouped = (keyed.groupBy(*keys, "block_i", "block_j")
               .agg(F.sort_array(F.collect_list(F.struct("pos", value))).alias("cells")))

    def gap_then_value(c, k):
        prev_end = F.when(k == 0, F.lit(0)).otherwise(F.get(F.col("cells"), k - 1)["pos"] + 1)
        return F.concat(F.array_repeat(F.lit(0.0), c["pos"] - prev_end), F.array(c[value]))

    body = F.flatten(F.transform("cells", gap_then_value))
    tail = F.array_repeat(F.lit(0.0), F.lit(size) - F.size(body))
    return grouped.select(*keys, "block_i", "block_j", F.concat(body, tail).alias("data"))


def to_blocks(entries: DataFrame, keys: list[str] = ["matrix"], rows: int = BLOCK,
              cols: int = BLOCK) -> DataFrame:
    """Valid entries summed per cell and packed into blocks per ``keys``."""
    cells = summed_cells(valid_entries(entries), keys)
    return pack_blocks(cells.select(*keys, "i", "j", from_thousandths(F.col("t")).alias("v")),
                       keys, "v", rows, cols)


def blocks_in_both(entries: DataFrame) -> DataFrame:
    """Block coordinates with a valid entry in both M and N."""
    k = valid_entries(entries).select("matrix", *block_key(F.col("i"), F.col("j"))[:2]).distinct()
    return (k.groupBy("block_i", "block_j")
            .agg(F.countDistinct("matrix").alias("sides")).where(F.col("sides") == 2)
            .select("block_i", "block_j"))


def block_text(blocks: DataFrame, style: str = "tuple", rows: int = BLOCK,
               cols: int = BLOCK) -> DataFrame:
    """Render blocks as text: a key line, one line per row of ``<TAB>%.3f``
    cells, then a closing line. ``tuple`` opens with ``((BI,BJ),`` and closes
    with ``)``; ``tab`` opens with ``BI<TAB>BJ<TAB>`` and closes with an empty
    line.

    The cells are formatted in one pass over ``data``, each row's last cell
    followed by a newline, so a block's array is read once rather than once
    per row.
    """
    bi, bj = F.col("block_i").cast("string"), F.col("block_j").cast("string")
    if style == "tuple":
        head, foot = F.concat(F.lit("(("), bi, F.lit(","), bj, F.lit("),")), F.lit(")")
    elif style == "tab":
        head, foot = F.concat(bi, F.lit("\t"), bj, F.lit("\t")), F.lit("")
    else:
        raise ValueError(f"unknown block text style {style!r}")
    cells = F.transform(
        F.slice("data", 1, rows * cols),
        lambda x, k: F.concat(fixed3_cell(x),
                              F.when(F.pmod(k, F.lit(cols)) == cols - 1, F.lit("\n"))
                              .otherwise(F.lit(""))))
    body = F.array_join(cells, "")
    return blocks.select("block_i", "block_j",
                         F.concat(head, F.lit("\n"), body, foot).alias("text"))


def block_density(entries: DataFrame) -> DataFrame:
    v = valid_entries(entries).select("matrix", "i", "j", *block_key(F.col("i"), F.col("j"))[:2])
    return (v.groupBy("matrix", "block_i", "block_j")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("i", "j").alias("n_cells")))


def row_sums(entries: DataFrame) -> DataFrame:
    return (valid_entries(entries).groupBy("matrix", "i")
            .agg(from_thousandths(F.sum(thousandths(F.col("v")))).alias("row_sum"),
                 F.countDistinct("j").alias("n_cells")))


def duplicate_coordinates(entries: DataFrame) -> DataFrame:
    return (valid_entries(entries).groupBy("matrix", "i", "j")
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))
