"""Join jobs checked against DuckDB, on the sf0.01 and the odd tables."""

import os

import duckdb
import pytest

from tessera.plans import relations as r

from conftest import assert_same_rows

NAMES = ["employee_department_join", "employees_without_department", "department_headcount"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, duck, name):
    assert_same_rows(getattr(r, name)(spark, sf001), duck, getattr(r, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for t in ["employees", "departments"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    assert_same_rows(getattr(r, name)(spark, odd), con, getattr(r, name.upper() + "_SQL"))
