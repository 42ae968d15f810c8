"""Streaming jobs over small made-up files landed one by one, stopped after
part of the input and restarted from their checkpoints."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tessera.operators.feed import VersionedTable
from tessera.streaming.feed import (BatchTable, dedup_to_table, histogram_stream,
                                    latest_ratings_stream, read_feed_stream)
from tessera.streaming.rating_files import ingest_rating_files, ingested
from tessera.sources.rating_lines import parse_rating_lines

T0 = dt.datetime(2021, 3, 1, 12, 0, 0)


def feed_batches():
    """Four made-up arrival files: copies of rating 2 in files 0 and 2, a
    correction of (user 1, movie 10) in file 3, and invalid ratings."""
    def row(rid, user, movie, rating, hours):
        return (rid, user, movie, rating, dt.date(2021, 2, 27), T0 + dt.timedelta(hours=hours), "web")
    return [
        [row(1, 1, 10, 4.0, 0), row(2, 1, 11, 3.0, 1), row(3, 2, 10, 6.0, 2)],
        [row(4, 2, 11, 2.5, 3), row(5, 3, 12, None, 4)],
        [row(2, 1, 11, 3.0, 30), row(6, 3, 10, 5.0, 31)],
        [row(7, 1, 10, 2.0, 50), row(8, 4, 12, 1.0, 51)],
    ]


def land(folder, k, rows):
    os.makedirs(folder, exist_ok=True)
    df = pd.DataFrame(rows, columns=["rating_id", "user_id", "movie_id", "rating", "rated_on",
                                     "ingested_at", "source"])
    schema = pa.schema([("rating_id", pa.int64()), ("user_id", pa.int64()), ("movie_id", pa.int64()),
                        ("rating", pa.float64()), ("rated_on", pa.date32()),
                        ("ingested_at", pa.timestamp("us", tz="UTC")), ("source", pa.string())])
    path = f"{folder}/part-{k:03d}.parquet"
    pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False), path)
    os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))


def test_dedup_exactly_once_across_restart(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = feed_batches()
    for k in range(2):
        land(landing, k, batches[k])
    dedup_to_table(read_feed_stream(spark, landing), target, ckpt).awaitTermination()
    for k in range(2, 4):
        land(landing, k, batches[k])
    dedup_to_table(read_feed_stream(spark, landing), target, ckpt).awaitTermination()
    ids = [r["rating_id"] for r in spark.read.parquet(target).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_histogram_and_upsert_across_restart(spark, tmp_path):
    landing = str(tmp_path / "in")
    batches = feed_batches()
    for k in range(2):
        land(landing, k, batches[k])
    args_h = (str(tmp_path / "state"), str(tmp_path / "hist"), str(tmp_path / "ck_h"))
    args_u = (str(tmp_path / "latest"), str(tmp_path / "ck_u"))
    histogram_stream(read_feed_stream(spark, landing), *args_h).awaitTermination()
    latest_ratings_stream(read_feed_stream(spark, landing), *args_u).awaitTermination()
    for k in range(2, 4):
        land(landing, k, batches[k])
    histogram_stream(read_feed_stream(spark, landing), *args_h).awaitTermination()
    latest_ratings_stream(read_feed_stream(spark, landing), *args_u).awaitTermination()
    hist = {r["bucket"]: r["n_users"] for r in BatchTable(spark, args_h[1]).latest().collect()}
    # user 1: 4, 3, 2 -> 3.0; user 2: 2.5 -> 2.5; user 3: 5 -> 5.0; user 4: 1 -> 1.0
    assert hist == {3.0: 1, 2.5: 1, 5.0: 1, 1.0: 1}
    latest = {(r["user_id"], r["movie_id"]): r["rating"]
              for r in VersionedTable(spark, args_u[0]).current().collect()}
    assert latest == {(1, 10): 2.0, (1, 11): 3.0, (2, 11): 2.5, (3, 10): 5.0, (4, 12): 1.0}


def test_rating_file_ingest_matches_batch_parse(spark, tmp_path):
    # Made-up rating files, including a line before any header and a bad date.
    files = {"a/one.txt": ["7,3,2020-01-01", "12:", "1,4,2020-01-02", "2,x,2020-01-02", ""],
             "a/two.txt": [" 13: ", "1,5,2020-02-30", "3,2,2020-02-03\r", "4,1,2020-02-04,extra"],
             "b/three.txt": ["14:", "5,3.5,2020-03-01"]}
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    names = sorted(files)
    for k, name in enumerate(names[:2]):
        path = f"{landing}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(files[name]) + "\n")
        os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))
    ingest_rating_files(spark, landing, out, ckpt).awaitTermination()
    path = f"{landing}/{names[2]}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(files[names[2]]) + "\n")
    ingest_rating_files(spark, landing, out, ckpt).awaitTermination()
    lines = spark.createDataFrame([(n, i + 1, s) for n in names for i, s in enumerate(files[n])],
                                  "file_name string, line_no bigint, line string")
    want, _ = parse_rating_lines(lines)
    got = sorted(map(tuple, ingested(spark, out).select(*want.columns).collect()))
    assert got == sorted(map(tuple, want.collect()))
    assert [r[2:4] for r in got] == [(12, 1), (13, 3), (14, 5)]


def test_waiting_files_share_a_batch(spark, tmp_path):
    # Made-up rating files.
    landing, out = tmp_path / "in", str(tmp_path / "out")
    landing.mkdir()
    for k in range(5):
        (landing / f"{k}.txt").write_text(f"{k}:\n7,3,2020-01-01\n")
    ingest_rating_files(spark, str(landing), out, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r["movie_id"] for r in ingested(spark, out).collect()) == [0, 1, 2, 3, 4]
    assert len(BatchTable(spark, f"{out}/ratings").ids()) == 1
