"""k-means jobs checked against Lloyd's rounds in NumPy."""

import numpy as np
import pandas as pd
import pytest

from tessera.operators.cluster import kmeans
from tessera.plans import clusters as c

from conftest import assert_same_rows


def load(tables_dir):
    pts = pd.read_parquet(f"{tables_dir}/points.parquet")
    pts = pts[np.isfinite(pts.x) & np.isfinite(pts.y)].drop_duplicates("point_id")
    cents = pd.read_parquet(f"{tables_dir}/centroids.parquet").sort_values("centroid_id")
    return pts[["x", "y"]].to_numpy(), cents.centroid_id.to_numpy(), cents[["x", "y"]].to_numpy()


def assign(xy, cxy):
    d = ((xy[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def lloyd(xy, cxy, rounds=None):
    cxy, prev, k = cxy.copy(), None, 0
    while True:
        a, _ = assign(xy, cxy)
        k += 1
        for i in range(len(cxy)):
            if (a == i).any():
                cxy[i] = xy[a == i].mean(axis=0)
        counts = np.bincount(a, minlength=len(cxy))
        if rounds is not None and k == rounds:
            return cxy, counts, k
        if rounds is None and prev is not None and (prev == a).all():
            return cxy, counts, k
        prev = a


@pytest.fixture(scope="module")
def data(data_root):
    return load(f"{data_root}/sf0.01")


def test_nearest_centroid_sql(spark, sf001, duck):
    assert_same_rows(c.nearest_centroid(spark, sf001), duck, c.NEAREST_CENTROID_SQL)


def test_kmeans_ten_rounds(spark, sf001, data):
    xy, ids, cxy = data
    want, counts, _ = lloyd(xy, cxy, 10)
    got = {r["centroid_id"]: r for r in c.kmeans_job(spark, sf001).collect()}
    for i, cid in enumerate(ids):
        assert got[cid]["n"] == counts[i]
        assert abs(got[cid]["x"] - want[i, 0]) < 1e-9 and abs(got[cid]["y"] - want[i, 1]) < 1e-9


def test_kmeans_converged(spark, sf001, data):
    xy, ids, cxy = data
    want, counts, k = lloyd(xy, cxy, None)
    rows = c.kmeans_converged(spark, sf001).collect()
    assert {r["rounds"] for r in rows} == {k}
    got = {r["centroid_id"]: r for r in rows}
    for i, cid in enumerate(ids):
        assert got[cid]["n"] == counts[i]
        assert abs(got[cid]["x"] - want[i, 0]) < 1e-9


def test_kmeans_cost(spark, sf001, data):
    xy, ids, cxy = data
    final, _, _ = lloyd(xy, cxy, 10)
    a, d = assign(xy, final)
    got = {r["centroid_id"]: r for r in c.kmeans_cost(spark, sf001).collect()}
    for i, cid in enumerate(ids):
        assert got[cid]["n"] == (a == i).sum()
        assert abs(got[cid]["sse"] - d[a == i].sum()) < 1e-6 * max(1.0, d[a == i].sum())


def test_empty_centroid_stays_and_resume(spark, tmp_path):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (2, 1.0, 0.0), (3, None, 1.0),
                                 (4, 10.0, 10.0), (5, float("nan"), 0.0)],
                                "point_id bigint, x double, y double")
    cents = spark.createDataFrame([(0, 0.0, 0.0), (1, 10.0, 10.0), (2, 100.0, 100.0)],
                                  "centroid_id int, x double, y double")
    work = str(tmp_path / "km")
    kmeans(c.clean_points(pts), cents, 2, work)
    moved, counts, k = kmeans(c.clean_points(pts), cents, 4, work)
    assert k == 4
    assert moved == [(0, 0.5, 0.0), (1, 10.0, 10.0), (2, 100.0, 100.0)]
    assert counts == {0: 2, 1: 1, 2: 0}
