"""Equi-joins of a large table with a small one.

Which side is broadcast, if any, is left to Spark, which knows their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_key_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees with their department name; keys compared as exact text, so
    ``01``, `` 1`` and ``1`` differ and null matches nothing."""
    d = departments.select("dname", F.col("dno").alias("_dno")).where(F.col("_dno").isNotNull())
    e = employees.where(F.col("dno").isNotNull())
    return (e.join(d, e["dno"] == d["_dno"])
            .select("ename", "dname", "address"))


def unmatched(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows whose key is null or names no department."""
    d = departments.select(F.col("dno").alias("_dno")).where(F.col("_dno").isNotNull()).distinct()
    return (employees.join(d, employees["dno"] == d["_dno"], "left_anti")
            .select("ename", "dno", "address"))


def headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows per department (0 when none). Employees are counted per
    key first, so a popular key is one row before the join."""
    per_key = employees.where(F.col("dno").isNotNull()).groupBy("dno").agg(
        F.count(F.lit(1)).alias("n"))
    return (departments.join(per_key, "dno", "left")
            .select("dname", "dno", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_employees")))
