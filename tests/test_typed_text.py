"""Delimited text under a declared schema, on lines made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import rating_files
from tessera.sources.delimited import load_audit, read_typed_table, typed_fields
from tessera.sources.text import write_delimited

from conftest import assert_same_rows


def test_rating_files_audit(spark, sf001, duck):
    assert_same_rows(rating_files.typed_load_audit(spark, sf001), duck, rating_files.TYPED_LOAD_AUDIT_SQL)


def test_outcomes(spark):
    schema = {"n": "long", "x": "double", "day": "date", "name": "string"}
    lines = [" +7 ,\t-2.50\r,2024-02-29, a ,more", "9223372036854775808,1.,2023-02-29", "", ",.5,2024-1-01,", "1e3,1e3,20240101,\t"]
    typed = spark.createDataFrame([("f", x) for x in lines], "file string, line string").select("file", *typed_fields(F.col("line"), schema))
    assert [tuple(r) for r in typed.select(*schema).collect()] == [
        (7, -2.5, dt.date(2024, 2, 29), "a"), *[(None, None, None, None)] * 4]
    audit = {r["field"]: (r["n_ok"], r["n_missing"], r["n_bad"]) for r in load_audit(typed, "file", schema).collect()}
    assert audit == {"n": (1, 2, 2), "x": (1, 1, 3), "day": (1, 1, 3), "name": (1, 4, 0)}


def test_written_lines_read_back(spark, tmp_path):
    rows = [(1, 0.5, "a"), (None, 1e-7, "b"), (3, None, None)]
    df = spark.createDataFrame(rows, "i long, v double, s string").coalesce(1)
    write_delimited(df, str(tmp_path / "plain"), ",")
    back = read_typed_table(spark, str(tmp_path / "plain"), {"i": "long", "v": "number", "s": "string"})
    assert [tuple(r) for r in back.collect()] == rows
    write_delimited(df, str(tmp_path / "brackets"), ",", brackets=True)
    assert [r[0] for r in spark.read.text(str(tmp_path / "brackets")).collect()] == ["(1,0.5,a)", "(,1.0E-7,b)", "(3,,)"]
