import pytest
from pyspark.sql import functions as F

from tessera.operators.ratings import floor_histogram, text_histogram, truncated_histogram
from tessera.plans import rating_files as rf
from tessera.sources.rating_lines import (decimal_ratings, parse_rating_lines, raw_text_ratings,
                                          whole_number_ratings)
from tessera.sources.text import read_exported_files, read_lines, read_numbered_lines

from conftest import as_multiset, assert_same_rows

# The small ratings file: three movie headers and fifteen ratings.
SMALL = ["32:", "15,4,2022-08-05", "12,3,2022-08-05", "10,1,2022-08-05",
         "45:", "10,2,2022-08-05", "11,4,2022-08-05", "15,4,2022-08-05", "13,5,2022-08-05",
         "12,2,2022-08-05",
         "67:", "12,3,2022-08-05", "15,4,2022-08-05", "10,2,2022-08-05", "13,2,2022-08-05",
         "11,1,2022-08-05", "14,2,2022-08-05", "16,2,2022-08-05"]
SMALL_EXPECTED = [(1.6, 1), (2.0, 2), (2.5, 1), (2.6, 1), (3.5, 1), (4.0, 1)]


def lines_df(spark, lines, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_small_golden_all_methods(spark):
    df = lines_df(spark, SMALL)
    assert as_multiset(truncated_histogram(whole_number_ratings(df)).collect()) == SMALL_EXPECTED
    assert as_multiset(floor_histogram(decimal_ratings(df)).collect()) == SMALL_EXPECTED
    text = [(b, n) for b, n in text_histogram(raw_text_ratings(df)).collect()]
    assert text == [("1.6", 1), ("2.0", 2), ("2.5", 1), ("2.6", 1), ("3.5", 1), ("4.0", 1)]


def test_negative_mean_per_method(spark):
    df = lines_df(spark, ["1:", "5,-1,2022-01-01", "5,-2,2022-01-01", "5,-2,2022-01-01"])
    assert truncated_histogram(whole_number_ratings(df)).collect()[0]["bucket"] == -1.6
    assert floor_histogram(decimal_ratings(df)).collect()[0]["bucket"] == -1.7
    assert text_histogram(raw_text_ratings(df)).collect()[0]["bucket"] == "-1.6"


def test_two_digits_integer_against_floor(spark):
    rows = ["1:"] + ["9,2,2022-01-01"] * 3 + ["9,1,2022-01-01"] * 17  # sum 23, count 20
    df = lines_df(spark, rows)
    assert truncated_histogram(whole_number_ratings(df), 2).collect()[0]["bucket"] == 1.15
    assert floor_histogram(decimal_ratings(df), 2).collect()[0]["bucket"] == 1.14


def test_leading_zeros_and_text_users(spark):
    df = lines_df(spark, ["1:", "007,4,2022-01-01", "7,2,2022-01-01", " 7 , 3 ,2022-01-01\r"])
    assert as_multiset(truncated_histogram(whole_number_ratings(df)).collect()) == [(3.0, 1)]
    text = text_histogram(raw_text_ratings(df)).collect()
    assert sorted(r["n_users"] for r in text) == [1, 1, 1]


def test_text_histogram_null_bucket_first(spark):
    df = lines_df(spark, ["1:", "user,rating,date", "5,x,2022-01-01", "6,3,2022-01-01"])
    rows = text_histogram(raw_text_ratings(df)).collect()
    assert rows[0]["bucket"] is None and rows[0]["n_users"] == 0
    assert ("3.0", 1) in [(r["bucket"], r["n_users"]) for r in rows]


def test_strict_parse_reasons_and_law(spark):
    # Made-up dirty lines covering each reject reason.
    lines = ["5,4,2022-01-01", "9:", "", "x,3,2022-01-01", "1,4,2022-01-01", "1,four,2022-01-01",
             "1,4,2022-02-30", "1,4", "1,4,2022-01-01,extra", " 2 , 3.5 , 2021-12-31 \r", "10 :"]
    df = lines_df(spark, lines)
    ok, bad = parse_rating_lines(df)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {1: "no_header", 4: "bad_user", 6: "bad_rating", 7: "bad_date",
                       8: "field_count", 9: "field_count", 11: "field_count"}
    accepted = {r["line_no"]: (r["movie_id"], r["user_id"], r["rating"]) for r in ok.collect()}
    assert accepted == {5: (9, 1, 4.0), 10: (9, 2, 3.5)}
    assert ok.count() + bad.count() + 2 == len(lines)  # one blank, one header


def test_headers_carry_across_chunks_and_files(spark):
    lines = ["100:"] + [f"{u},3,2022-01-01" for u in range(1, 40)] + ["200:"] + \
            [f"{u},4,2022-01-01" for u in range(1, 30)]
    df = lines_df(spark, lines, "a.txt").unionByName(lines_df(spark, ["1,5,2022-01-01"], "b.txt"))
    ok, bad = parse_rating_lines(df, chunk_lines=7)
    by_movie = {r["movie_id"]: r["n"] for r in ok.groupBy("movie_id").agg(F.count("*").alias("n")).collect()}
    assert by_movie == {100: 39, 200: 29}
    assert [r["reason"] for r in bad.collect()] == ["no_header"]


def test_histogram_command_writes_stages(spark, tmp_dir):
    src = f"{tmp_dir}/in"
    lines_df(spark, SMALL).select(F.col("line").alias("value")).coalesce(2).write.text(src)
    hist = rf.rating_histogram_job(spark, src, f"{tmp_dir}/temp", f"{tmp_dir}/out")
    assert as_multiset(hist.collect()) == SMALL_EXPECTED
    assert spark.read.parquet(f"{tmp_dir}/temp").count() == 7
    out = sorted(r["value"] for r in spark.read.text(f"{tmp_dir}/out").collect())
    assert out == ["1.6\t1", "2.0\t2", "2.5\t1", "2.6\t1", "3.5\t1", "4.0\t1"]


def test_numbered_lines_round_trip(spark, tmp_dir):
    # Small splits force one file to be numbered by several tasks.
    path = f"{tmp_dir}/big.txt"
    with open(path, "w", newline="") as fh:
        for k in range(20000):
            fh.write(f"line {k}\r\n" if k % 7 == 0 else ("\n" if k % 11 == 0 else f"line {k}\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_numbered_lines(spark, tmp_dir).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000 and rows[0]["file_name"] == "big.txt"
    for r in rows:
        k = r["line_no"] - 1
        assert r["line"] == (f"line {k}\r" if k % 7 == 0 else ("" if k % 11 == 0 else f"line {k}"))


def test_export_round_trip(spark, tmp_dir):
    lines = ["1:", "  spaced  ", "", "cr\r", "last"]
    df = lines_df(spark, lines, "d/x.txt").unionByName(lines_df(spark, ["only"], "y.txt"))
    summary = {r["file_name"]: tuple(r)[1:] for r in rf.export_and_verify(df, f"{tmp_dir}/o").collect()}
    assert summary == {"d/x.txt": (5, "1:", "last"), "y.txt": (1, "only", "only")}
    back = read_exported_files(spark, f"{tmp_dir}/o").where("file_name = 'd/x.txt'").orderBy("line_no")
    assert [r["line"] for r in back.collect()] == lines


@pytest.mark.parametrize("name", ["rating_histogram", "rating_histogram_two_digits",
                                  "rating_histogram_floor", "user_mean_buckets",
                                  "movie_line_counts"])
def test_against_sql(spark, sf001, duck, name):
    fn = getattr(rf, name)
    assert_same_rows(fn(spark, sf001), duck, getattr(rf, name.upper() + "_SQL"))


def test_read_rating_lines_law(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    ok, bad = parse_rating_lines(lines)
    t = F.trim(F.col("line"), F.lit(" \t\r"))
    blank_or_header = lines.where((t == "") | t.rlike(r"^[0-9]+:\z")).count()
    assert ok.count() + bad.count() + blank_or_header == lines.count()
    assert ok.select("file_name", "line_no").distinct().count() == ok.count()


def test_plain_lines_reader(spark, tmp_dir):
    with open(f"{tmp_dir}/t.txt", "w", newline="") as fh:
        fh.write("a\r\nb\n")
    assert [r["line"] for r in read_lines(spark, tmp_dir).collect()] == ["a\r", "b"]


def test_export_writes_one_ordered_file_per_name(spark, tmp_path):
    # Made-up names: a number with leading zeros and one with a slash.
    want = {name: [f"{name} {k}" + " " * (k % 3) for k in range(500)] for name in ["0012", "12", "a/b c.txt"]}
    rows = [(name, k, line) for name, lines in want.items() for k, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(7)
    out = rf.export_and_verify(df, str(tmp_path / "out"))
    assert as_multiset(out.select("file_name", "n_lines").collect()) == as_multiset([(n, 500) for n in want])
    written = sorted(f.read_text() for f in (tmp_path / "out").glob("*/part-*"))
    assert written == sorted("".join(f"{x}\n" for x in lines) for lines in want.values())
