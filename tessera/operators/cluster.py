"""Nearest-centroid assignment and k-means (Lloyd, 1982).

Centroids are few (k rows, checked against ``MAX_CENTROIDS``), so each round
passes them to executors inside the plan as a literal array and every point
finds its nearest centroid with an array expression: no join, no pairing of
points with centroids as rows, and no shuffle of points. The per-round
centroid update is a grouped sum over k keys, combined before the shuffle;
only k rows reach the driver.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import (fresh_dir, path_exists, read_small_text, rename_path,
                             write_small_text)
from tessera.sources.text import reuse_or_snapshot

MAX_CENTROIDS = 10_000


def clean_points(points: DataFrame) -> DataFrame:
    """Points with finite coordinates, one row per ``point_id``."""
    finite = (F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
              & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    return points.where(finite).dropDuplicates(["point_id"]).select("point_id", "x", "y")


def _centroid_rows(centroids: DataFrame) -> list[tuple[int, float, float]]:
    rows = centroids.select("centroid_id", "x", "y").limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids")
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


# Up to this many centroids the distances are written out as plain
# expressions (compiled with the rest of the stage); beyond it, an array
# lambda over the centroid list keeps the expression small.
INLINE_CENTROIDS = 64


def nearest(cents: list[tuple[int, float, float]]) -> Column:
    """Struct ``(dist2, centroid_id)`` of the nearest centroid; ties go to the
    lowest id because structs compare field by field."""
    x, y = F.col("x"), F.col("y")
    if len(cents) <= INLINE_CENTROIDS:
        scored = [F.struct(((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)))
                           .alias("dist2"), F.lit(c).cast("int").alias("centroid_id"))
                  for c, cx, cy in cents]
        return scored[0] if len(scored) == 1 else F.least(*scored)
    arr = F.array(*[F.struct(F.lit(c).cast("int").alias("id"), F.lit(cx).alias("x"),
                             F.lit(cy).alias("y")) for c, cx, cy in cents])
    return F.array_min(F.transform(arr, lambda c: F.struct(
        ((x - c["x"]) * (x - c["x"]) + (y - c["y"]) * (y - c["y"])).alias("dist2"),
        c["id"].alias("centroid_id"))))


def assign(points: DataFrame, cents: list[tuple[int, float, float]]) -> DataFrame:
    """``(point_id, centroid_id, dist2)`` for every point."""
    return points.select("point_id", nearest(cents).alias("_n")).select(
        "point_id", "_n.centroid_id", "_n.dist2")


def _step(points: DataFrame, cents, previous=None):
    """One Lloyd round: new centroids, per-centroid counts, and how many points
    changed centroid compared with the assignment under ``previous``."""
    near = nearest(cents)["centroid_id"]
    changed = (F.lit(0) if previous is None
               else F.when(nearest(previous)["centroid_id"] != near, 1).otherwise(0))
    agg = (points.select(near.alias("cid"), "x", "y", changed.alias("chg"))
           .groupBy("cid").agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                               F.count(F.lit(1)).alias("n"), F.sum("chg").alias("chg"))
           .collect())
    by_id = {r["cid"]: r for r in agg}
    moved, counts = [], {}
    for c, x, y in cents:
        r = by_id.get(c)
        if r is None:
            moved.append((c, x, y))
            counts[c] = 0
        else:
            moved.append((c, r["sx"] / r["n"], r["sy"] / r["n"]))
            counts[c] = int(r["n"])
    return moved, counts, sum(int(r["chg"]) for r in agg)


def _round_file(work_dir: str, k: int) -> str:
    return f"{work_dir}/round={k:05d}.json"


def _save_round(spark, work_dir: str, k: int, cents, counts) -> None:
    """Centroids of round ``k`` as one small JSON file, written under a
    temporary name and then renamed, so a file that exists is complete."""
    rows = [[c, x, y, int(counts.get(c, 0))] for c, x, y in cents]
    tmp = f"{work_dir}/_round={k:05d}.json.tmp"
    write_small_text(spark, tmp, json.dumps(rows))
    rename_path(spark, tmp, _round_file(work_dir, k))


def _load_round(spark, work_dir: str, k: int):
    rows = json.loads(read_small_text(spark, _round_file(work_dir, k)))
    return ([(int(c), float(x), float(y)) for c, x, y, _ in rows],
            {int(c): int(n) for c, _, _, n in rows})


def kmeans(points: DataFrame, centroids: DataFrame, rounds: int | None = 10,
           work_dir: str | None = None, max_rounds: int = 1000):
    """Move the starting centroids by Lloyd rounds.

    With ``rounds`` set, runs exactly that many; with ``rounds=None`` stops
    after the first round whose assignment equals the previous one. The
    centroids (k rows) are saved from the driver after every round under
    ``work_dir``, and a rerun resumes from the last saved round. The cleaned
    points are saved once and cached, so a round is one scan and one
    grouped sum. Returns ``(centroids, counts, rounds_run)`` where
    ``centroids`` is a list of ``(centroid_id, x, y)``.
    """
    spark = points.sparkSession
    work_dir = work_dir or fresh_dir(spark, "kmeans")
    pts = reuse_or_snapshot(points, f"{work_dir}/points").persist(StorageLevel.MEMORY_AND_DISK)
    history = [_centroid_rows(centroids)]
    counts: dict[int, int] = {}
    k = 0
    while path_exists(spark, _round_file(work_dir, k + 1)):
        k += 1
        cents, counts = _load_round(spark, work_dir, k)
        history.append(cents)
    limit = rounds if rounds is not None else max_rounds
    settled = False
    while k < limit and not settled:
        prev = history[-2] if len(history) >= 2 else None
        moved, counts, changed = _step(pts, history[-1], prev)
        k += 1
        _save_round(spark, work_dir, k, moved, counts)
        history.append(moved)
        settled = rounds is None and prev is not None and changed == 0
    pts.unpersist()
    if rounds is None and not settled:
        raise RuntimeError(f"assignments did not settle within {max_rounds} rounds")
    return history[-1], counts, k
