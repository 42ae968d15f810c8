"""k-means jobs over ``points`` and the starting ``centroids``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cluster import _centroid_rows, assign, clean_points, kmeans
from tessera.session import fresh_dir, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (clean_points(read_table(spark, tables_dir, "points")),
            read_table(spark, tables_dir, "centroids"))


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its nearest starting centroid."""
    points, centroids = _inputs(spark, tables_dir)
    return assign(points, _centroid_rows(centroids))


def _result(spark, cents, counts, rounds=None) -> DataFrame:
    rows = [(c, float(x), float(y), int(counts.get(c, 0))) for c, x, y in cents]
    schema = "centroid_id int, x double, y double, n bigint"
    df = spark.createDataFrame(rows, schema)
    if rounds is not None:
        df = df.withColumn("rounds", F.lit(rounds).cast("int"))
    return df


def kmeans_job(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Ten Lloyd rounds from the starting centroids, saved round by round."""
    points, centroids = _inputs(spark, tables_dir)
    cents, counts, _ = kmeans(points, centroids, rounds, fresh_dir(spark, "kmeans"))
    return _result(spark, cents, counts)


def kmeans_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lloyd rounds until an assignment repeats the previous one."""
    points, centroids = _inputs(spark, tables_dir)
    cents, counts, k = kmeans(points, centroids, None, fresh_dir(spark, "kmeans_converged"))
    return _result(spark, cents, counts, k)


def kmeans_cost(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Cluster sizes and squared error for the centroids of ten rounds."""
    points, centroids = _inputs(spark, tables_dir)
    cents, _, _ = kmeans(points, centroids, rounds, fresh_dir(spark, "kmeans_cost"))
    per = (assign(points, cents).groupBy("centroid_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("sse")))
    ids = spark.createDataFrame([(c,) for c, _, _ in cents], "centroid_id int")
    return (ids.join(per, "centroid_id", "left")
            .select("centroid_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse")))


# Expected results as SQL (DuckDB) over ``points`` and ``centroids``.
NEAREST_CENTROID_SQL = """
WITH p AS (SELECT DISTINCT ON (point_id) point_id, x, y FROM points
           WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
d AS (SELECT p.point_id, c.centroid_id, (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS dist2
      FROM p, centroids c)
SELECT point_id, arg_min(centroid_id, (dist2, centroid_id)) AS centroid_id, min(dist2) AS dist2
FROM d GROUP BY point_id
"""
