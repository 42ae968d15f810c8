"""Jobs over the weighted directed edge table (``weighted_edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import (edge_triplets, endpoint_ids, iterate_vertices, lognormal_graph,
                                     shortest_paths as sssp)
from tessera.operators import structure
from tessera.operators.rounds import RoundStore
from tessera.session import fresh_dir, read_table
from tessera.sources.text import snapshot

SOURCE_VERTEX = 42
EXAMPLE_VERTICES = 100


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weighted_edges")


def usable(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("weight").isNotNull() & (F.col("weight") >= 0))


def unusable(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("weight").isNull() | (F.col("weight") < 0))


def clean_edges(edges: DataFrame) -> DataFrame:
    """One edge per ordered pair at its least usable weight, with the number
    of usable parallel rows."""
    return (usable(edges).groupBy("src", "dst")
            .agg(F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_parallel")))


def weighted_edges_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated edges; unusable rows are written to a quarantine table."""
    run = fresh_dir(spark, "weighted_edges_clean")
    edges = _edges(spark, tables_dir)
    snapshot(unusable(edges), f"{run}/quarantine")
    return snapshot(clean_edges(edges), f"{run}/edges")


def distances_from(edges: DataFrame, source: int, run: str) -> DataFrame:
    """``(id, distance, predecessor)`` for every endpoint of any edge row;
    left-out edges go to ``<run>/quarantine``, rounds to ``<run>/rounds``."""
    spark = edges.sparkSession
    snapshot(unusable(edges), f"{run}/quarantine")
    return sssp(endpoint_ids(edges), usable(edges), source, RoundStore(spark, f"{run}/rounds"))


def shortest_paths(spark: SparkSession, tables_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Least total weight of a directed path from ``source`` to every vertex."""
    dist = distances_from(_edges(spark, tables_dir), source, fresh_dir(spark, "shortest_paths"))
    return dist.select(F.col("id").alias("vertex_id"), "distance")


def shortest_path_summary(spark: SparkSession, tables_dir: str,
                          source: int = SOURCE_VERTEX) -> DataFrame:
    dist = distances_from(_edges(spark, tables_dir), source, fresh_dir(spark, "path_summary"))
    return dist.agg(F.count(F.lit(1)).alias("n_vertices"),
                    F.count("distance").alias("n_reached"),
                    F.max("distance").alias("max_distance"))


def shortest_path_tree(spark: SparkSession, tables_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """For each reached vertex, a predecessor on a shortest path (null for the
    source), its distance, and the weight of the tree edge into it."""
    edges = _edges(spark, tables_dir)
    dist = distances_from(edges, source, fresh_dir(spark, "path_tree"))
    best = clean_edges(edges).select(F.col("src").alias("predecessor"), F.col("dst").alias("id"),
                                     F.col("weight").alias("edge_weight"))
    return (dist.where(F.col("distance").isNotNull()).join(best, ["predecessor", "id"], "left")
            .select(F.col("id").alias("vertex_id"), "predecessor", "distance", "edge_weight"))


def exact_length_type(weights: DataFrame) -> str:
    """A decimal type that adds up the column ``weight`` exactly.

    It has a place for each decimal that occurs; up to 12 digits are kept for
    sums over the edges of a path. Should 37 digits not do, the last decimals give
    way, and weights too large for any decimal type stay floating-point numbers.
    """
    text = F.col("weight").cast("string")  # the shortest text that reads as the same number
    exponent = F.coalesce(F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    fraction = F.length(F.rtrim(F.regexp_extract(text, r"\.([0-9]+)", 1), F.lit("0")))
    places, largest = weights.agg(F.max(fraction - exponent), F.max("weight")).first()
    if largest and largest >= 1e34:
        return "double"
    places, whole = max(places or 0, 0), len(str(int(largest or 0)))
    sums = min(12, max(3, 37 - whole - places))
    return f"decimal(37, {min(places, 37 - whole - sums)})"


def minimum_spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest edges that keep connected what the weighted graph connects, direction aside."""
    edges = (usable(_edges(spark, tables_dir)).where("src != dst")
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("weight").alias("weight")))
    return structure.minimum_spanning_forest(edges, RoundStore(spark, fresh_dir(spark, "spanning_forest")))


def shortest_path_hops(spark: SparkSession, tables_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Per reached vertex, the edges on its shortest path; of several as short, the one with the fewest.

    A vertex program: vertices offer their neighbours a path through
    themselves as long as it is better. Lengths are decimals, so ties are exact.
    """
    edges = _edges(spark, tables_dir)
    run = fresh_dir(spark, "path_hops")
    clean = snapshot(clean_edges(edges).select("src", "dst", "weight"), f"{run}/clean")
    length = exact_length_type(clean)
    least = snapshot(clean.select("src", "dst", F.col("weight").cast("string").cast(length).alias("weight")), f"{run}/edges")
    start = F.struct(F.lit(0).cast(length).alias("length"), F.lit(0).cast("bigint").alias("hops"))
    vertices = endpoint_ids(edges).withColumn("path", F.when(F.col("id") == source, start))

    def offer(a, edge, b):
        path = F.struct((a["path"]["length"] + edge["weight"]).cast(length).alias("length"),
                        (a["path"]["hops"] + 1).alias("hops"))
        return F.when(a["path"].isNotNull() & (b["path"].isNull() | (path < b["path"])), path)

    found = iterate_vertices(vertices, least, offer, F.min, lambda old, new: new, "path", RoundStore(spark, f"{run}/rounds"))
    return found.where("path is not null").select(F.col("id").alias("vertex_id"), "path.hops")


def edge_triplets_job(spark: SparkSession, tables_dir: str, source: int = SOURCE_VERTEX) -> DataFrame:
    """Each edge row with both endpoints' initial distance (0 at the source,
    null meaning infinite elsewhere)."""
    edges = _edges(spark, tables_dir)
    vertices = endpoint_ids(edges).withColumn(
        "distance", F.when(F.col("id") == F.lit(source), F.lit(0.0)).cast("double"))
    return edge_triplets(edges, vertices, "distance").select(
        "src", "dst", "weight", "src_distance", "dst_distance")


def fitted_lognormal(edges: DataFrame) -> tuple[int, float, float]:
    """Vertex count and log-normal parameters of the out-degrees of a table."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    row = deg.agg(F.avg(F.log("d")).alias("mu"), F.stddev_pop(F.log("d")).alias("sigma")).first()
    n = endpoint_ids(edges).count()
    return n, float(row["mu"] or 0.0), float(row["sigma"] or 0.0)


def lognormal_graph_job(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """A random stand-in for the edge table: as many vertices, and log-normal
    out-degrees with the table's fitted parameters; reproducible by seed."""
    n, mu, sigma = fitted_lognormal(_edges(spark, tables_dir))
    return lognormal_graph(spark, n, mu, sigma, seed)


def sssp_generated_example(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Unit-weight distances from vertex 42 on a generated graph of 100 vertices,
    with log-normal out-degrees fitted to the edge table."""
    n = EXAMPLE_VERTICES
    _, mu, sigma = fitted_lognormal(_edges(spark, tables_dir))
    gen = snapshot(lognormal_graph(spark, n, mu, sigma, seed),
                   f"{fresh_dir(spark, 'sssp_example')}/edges")
    vertices = spark.range(0, n).select(F.col("id"))
    dist = sssp(vertices, gen, SOURCE_VERTEX, RoundStore(spark, fresh_dir(spark, "sssp_rounds")))
    return dist.select(F.col("id").alias("vertex_id"), "distance")


# Expected results as SQL (DuckDB) over the table ``weighted_edges``.
WEIGHTED_EDGES_CLEAN_SQL = """
SELECT src, dst, min(weight) AS weight, COUNT(*) AS n_parallel FROM weighted_edges
WHERE weight IS NOT NULL AND weight >= 0 GROUP BY 1, 2
"""

EDGE_TRIPLETS_SQL = """
SELECT src, dst, weight, CASE WHEN src = 42 THEN 0.0 END AS src_distance,
       CASE WHEN dst = 42 THEN 0.0 END AS dst_distance FROM weighted_edges
"""
