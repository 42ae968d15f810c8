"""Jobs over ``employees`` and ``departments``: department numbers are text.

The join also runs as a command over comma text files::

    python -m tessera.plans.relations EMPLOYEES DEPARTMENTS OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.relations import headcount, text_key_join, unmatched
from tessera.session import read_table
from tessera.sources.delimited import read_string_table
from tessera.sources.text import write_delimited


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "departments")


def employee_department_job(spark: SparkSession, employees_path: str, departments_path: str,
                            output_path: str) -> DataFrame:
    """Read both inputs as all-string comma text, join on the department
    number as text, and write ``ename,dname,address`` lines."""
    e = read_string_table(spark, employees_path, ["ename", "dno", "address"])
    d = read_string_table(spark, departments_path, ["dname", "dno"])
    out = text_key_join(e, d)
    write_delimited(out, output_path, ",")
    return out


def employee_department_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d = _inputs(spark, tables_dir)
    return text_key_join(e, d)


def employees_without_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d = _inputs(spark, tables_dir)
    return unmatched(e, d)


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d = _inputs(spark, tables_dir)
    return headcount(e, d)


# Expected results as SQL (DuckDB) over ``employees`` and ``departments``.
EMPLOYEE_DEPARTMENT_JOIN_SQL = """
SELECT e.ename, d.dname, e.address FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = """
SELECT ename, dno, address FROM employees e
WHERE dno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dname, d.dno, COUNT(e.ename) AS n_employees
FROM departments d LEFT JOIN employees e ON e.dno = d.dno GROUP BY d.dname, d.dno
"""


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit("usage: python -m tessera.plans.relations EMPLOYEES DEPARTMENTS OUTPUT")
    spark = SparkSession.builder.appName("employee-department-join").getOrCreate()
    employee_department_job(spark, *argv)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
