"""Jobs over adjacency graphs: typed lists (``adjacency``) and raw text
(``graph_lines``).

Three five-round label jobs spread labels along the listed direction for a
fixed number of rounds, differing only in which vertices take part:

* reached: declared vertices start labelled; an undeclared neighbour joins
  when a label reaches it and never offers its own id;
* declared: only vertices with a line of their own take part;
* endpoints: exactly the vertices that touch an edge take part.

The converged jobs compute true connected components of the undirected graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.graph import (adjacency_edges, connected_components, degrees, endpoint_ids,
                                     graph_vertices, hop_counts, label_sizes, merge_adjacency,
                                     min_label_step, pagerank, propagate_labels, symmetric_edges,
                                     vertex_ids)
from tessera.operators import critical, structure
from tessera.operators.rounds import RoundStore
from tessera.session import fresh_dir, read_table
from tessera.sources.adjacency_lines import parse_adjacency_lines
from tessera.sources.text import snapshot, write_delimited


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "adjacency")


def _graph_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines")


def parse_and_quarantine(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw adjacency lines; writes ``adjacency`` and ``quarantine`` tables."""
    accepted, rejects = parse_adjacency_lines(lines)
    return (snapshot(accepted, f"{out_dir}/adjacency"), snapshot(rejects, f"{out_dir}/quarantine"))


def read_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed adjacency rows from raw text, one per accepted line."""
    accepted, _ = parse_and_quarantine(_graph_lines(spark, tables_dir),
                                       fresh_dir(spark, "read_adjacency_lines"))
    return accepted


def adjacency_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw adjacency lines with a token that is not a 64-bit integer."""
    _, rejects = parse_adjacency_lines(_graph_lines(spark, tables_dir))
    return rejects


def _parsed_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Declared vertex ids and distinct directed edges of the raw text graph."""
    accepted, _ = parse_adjacency_lines(_graph_lines(spark, tables_dir))
    declared = accepted.select(F.col("vertex_id").alias("id")).distinct()
    edges = adjacency_edges(accepted).distinct()
    return declared, edges


def five_round_labels(spark: SparkSession, tables_dir: str, policy: str, rounds: int = 5,
                      work_dir: str | None = None) -> DataFrame:
    """Labels after ``rounds`` directed min-label rounds under a vertex policy
    (``reached``, ``declared`` or ``endpoints``); each round is saved."""
    declared, edges = _parsed_graph(spark, tables_dir)
    if policy == "reached":
        start = declared
    elif policy == "declared":
        start = declared
        edges = edges.join(declared.withColumnRenamed("id", "dst"), "dst", "left_semi")
    elif policy == "endpoints":
        start = endpoint_ids(edges)
    else:
        raise ValueError(f"unknown vertex policy {policy!r}")
    labels = start.select("id", F.col("id").alias("label"))
    store = RoundStore(spark, work_dir or fresh_dir(spark, f"labels_{policy}"))
    return propagate_labels(labels, edges, rounds, store)


def component_sizes_reached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label sizes after five rounds where undeclared neighbours join when
    reached; writes ``label<TAB>size`` lines beside the saved rounds."""
    run = fresh_dir(spark, "component_sizes_reached")
    sizes = label_sizes(five_round_labels(spark, tables_dir, "reached", work_dir=f"{run}/rounds"))
    saved = snapshot(sizes, f"{run}/sizes")
    write_delimited(saved.orderBy("label"), f"{run}/output", "\t")
    return saved.orderBy("label")


def component_sizes_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label sizes after five rounds among declared vertices only."""
    return label_sizes(five_round_labels(spark, tables_dir, "declared"))


def component_sizes_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label sizes after five rounds over the vertices that touch an edge."""
    return label_sizes(five_round_labels(spark, tables_dir, "endpoints"))


def components_of(adj: DataFrame, work_dir: str) -> DataFrame:
    """``(vertex_id, label)``: true components of the undirected graph whose
    vertices are every declared and listed id."""
    spark = adj.sparkSession
    labels = connected_components(vertex_ids(adj), adjacency_edges(adj), RoundStore(spark, work_dir))
    return labels.select(F.col("id").alias("vertex_id"), "label")


def connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the adjacency graph, saved step by step."""
    run = fresh_dir(spark, "connected_components")
    return snapshot(components_of(_adjacency(spark, tables_dir), f"{run}/steps"), f"{run}/labels")


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component sizes by label; writes ``label size`` lines in label order."""
    run = fresh_dir(spark, "component_sizes")
    labels = components_of(_adjacency(spark, tables_dir), f"{run}/steps")
    sizes = snapshot(label_sizes(labels), f"{run}/sizes")
    write_delimited(sizes.orderBy("label"), f"{run}/output", " ")
    return sizes.orderBy("label")


def component_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = components_of(_adjacency(spark, tables_dir), fresh_dir(spark, "component_dist"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def raw_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component sizes straight from raw adjacency text, to convergence."""
    accepted, _ = parse_adjacency_lines(_graph_lines(spark, tables_dir))
    labels = components_of(accepted.select("vertex_id", "neighbours"),
                           fresh_dir(spark, "raw_graph_components"))
    return label_sizes(labels)


def rounds_until_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds of one-hop min-label spreading until labels stop changing: the
    largest hop distance from a vertex to its component's smallest vertex,
    found by one breadth-first search started from every component minimum."""
    run = fresh_dir(spark, "rounds_until_settled")
    adj = _adjacency(spark, tables_dir)
    labels = components_of(adj, f"{run}/steps")
    minima = labels.where(F.col("vertex_id") == F.col("label")).select(F.col("vertex_id").alias("id"))
    hops = hop_counts(minima, symmetric_edges(adjacency_edges(adj)), RoundStore(spark, f"{run}/bfs"))
    return hops.agg(F.coalesce(F.max("hops"), F.lit(0)).cast("bigint").alias("rounds"))


def hop_distances(spark: SparkSession, tables_dir: str, source: int = 0) -> DataFrame:
    """Fewest hops from ``source`` to every vertex of the undirected graph."""
    adj = _adjacency(spark, tables_dir)
    vertices = vertex_ids(adj)
    sources = vertices.where(F.col("id") == F.lit(source))
    hops = hop_counts(sources, symmetric_edges(adjacency_edges(adj)),
                      RoundStore(spark, fresh_dir(spark, "hop_distances")))
    return (vertices.join(hops, "id", "left")
            .select(F.col("id").alias("vertex_id"), "hops"))


def one_round_min_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vertex-program step: least of own id and the ids that list it."""
    adj = _adjacency(spark, tables_dir)
    labels = vertex_ids(adj).select("id", F.col("id").alias("label"))
    step = min_label_step(labels, adjacency_edges(adj).distinct())
    return step.select(F.col("id").alias("vertex_id"), "label")


def merge_adjacency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_adjacency(_adjacency(spark, tables_dir))


def adjacency_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency_edges(_adjacency(spark, tables_dir))


def graph_vertices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_vertices(_adjacency(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    adj = _adjacency(spark, tables_dir)
    return degrees(vertex_ids(adj), adjacency_edges(adj))


def symmetric_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return symmetric_edges(adjacency_edges(_adjacency(spark, tables_dir)))


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the directed adjacency graph, iterated to convergence."""
    adj = _adjacency(spark, tables_dir)
    ranks = pagerank(vertex_ids(adj), adjacency_edges(adj),
                     RoundStore(spark, fresh_dir(spark, "pagerank")))
    return ranks.select(F.col("id").alias("vertex_id"), "rank")


def pagerank_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked vertices with their distinct in- and
    out-degrees: ``(rank_no, vertex_id, rank, in_degree, out_degree)``, ties
    in rank going to the smaller id. A report over the PageRank job."""
    adj = _adjacency(spark, tables_dir)
    ranks = pagerank_job(spark, tables_dir)
    top = snapshot(ranks.orderBy(F.col("rank").desc(), F.col("vertex_id")).limit(k), f"{fresh_dir(spark, 'pagerank_top')}/top")
    edges = adjacency_edges(adj)
    of_top = [edges.join(F.broadcast(top.select(F.col("vertex_id").alias(end))), end, "left_semi").select("src", "dst") for end in ("src", "dst")]
    deg = degrees(top.select(F.col("vertex_id").alias("id")), of_top[0].unionByName(of_top[1]))
    return (top.join(deg, "vertex_id", "left")
            .select(F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("vertex_id")))
                    .alias("rank_no"), "vertex_id", "rank", "in_degree", "out_degree"))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vertices that reach each other along the listed direction."""
    adj = _adjacency(spark, tables_dir)
    found = structure.strongly_connected_components(vertex_ids(adj), adjacency_edges(adj), fresh_dir(spark, "strong_components"))
    return found.select(F.col("id").alias("vertex_id"), "label")


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, how many pairs of its neighbours are neighbours, and their share of all its pairs."""
    adj = _adjacency(spark, tables_dir)
    found = structure.triangle_counts(vertex_ids(adj), adjacency_edges(adj), fresh_dir(spark, "triangles"))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return found.select(F.col("id").alias("vertex_id"), "n_triangles",
                        F.when(F.col("degree") > 1, F.col("n_triangles") / pairs).alias("clustering"))


def critical_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that alone hold two parts of the adjacency graph together, and how many vertices each would cut off."""
    return critical.critical_links(adjacency_edges(_adjacency(spark, tables_dir)), fresh_dir(spark, "critical_links"))


# Expected results as SQL (DuckDB) over the table ``adjacency``.
ADJACENCY_EDGES_SQL = "SELECT vertex_id AS src, unnest(neighbours) AS dst FROM adjacency"

MERGE_ADJACENCY_SQL = """
SELECT vertex_id, list_sort(flatten(list(neighbours))) AS neighbours FROM adjacency GROUP BY 1
"""

GRAPH_VERTICES_SQL = """
SELECT vertex_id, bool_or(d) AS declared FROM (
  SELECT vertex_id, true AS d FROM adjacency
  UNION ALL SELECT unnest(neighbours), false FROM adjacency) GROUP BY 1
"""

VERTEX_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT vertex_id AS src, unnest(neighbours) AS dst FROM adjacency),
f AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
v AS (SELECT vertex_id AS id FROM adjacency UNION SELECT unnest(neighbours) FROM adjacency)
SELECT id AS vertex_id,
       (SELECT COUNT(*) FROM f WHERE f.src = v.id) AS out_degree,
       (SELECT COUNT(*) FROM f WHERE f.dst = v.id) AS in_degree
FROM v
"""

SYMMETRIC_EDGES_SQL = """
WITH e AS (SELECT vertex_id AS src, unnest(neighbours) AS dst FROM adjacency)
SELECT src, dst FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst
"""

ONE_ROUND_MIN_LABEL_SQL = """
WITH e AS (SELECT vertex_id AS src, unnest(neighbours) AS dst FROM adjacency),
v AS (SELECT vertex_id AS id FROM adjacency UNION SELECT dst FROM e)
SELECT v.id AS vertex_id, least(v.id, coalesce(min(e.src), v.id)) AS label
FROM v LEFT JOIN e ON e.dst = v.id GROUP BY v.id
"""
