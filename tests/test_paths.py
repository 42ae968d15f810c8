"""Shortest-path jobs checked against Dijkstra in plain Python."""

import heapq
import math
from collections import defaultdict

import pandas as pd
import pytest

from tessera.plans import graphs as g
from tessera.plans import paths as p

from conftest import assert_same_rows


def dijkstra(rows, source):
    best = {}
    for s, d, w in rows:
        if w is None or (isinstance(w, float) and math.isnan(w)) or w < 0:
            continue
        best[(s, d)] = min(w, best.get((s, d), math.inf))
    out = defaultdict(list)
    for (s, d), w in best.items():
        out[s].append((d, w))
    vertices = {s for s, _, _ in rows} | {d for _, d, _ in rows}
    dist = {source: 0.0} if source in vertices else {}
    heap = [(0.0, source)] if dist else []
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for v, w in out[u]:
            if du + w < dist.get(v, math.inf):
                dist[v] = du + w
                heapq.heappush(heap, (du + w, v))
    return {v: dist.get(v) for v in vertices}, best


# Made-up edges: parallel pairs, a null, a negative and a zero weight, a
# self loop, a zero-weight cycle and a vertex that is only reachable through
# the cheaper of two parallel edges.
ODD_EDGES = [(42, 1, 5.0), (42, 1, 2.0), (1, 2, 0.0), (2, 1, 0.0), (2, 3, 1.5), (42, 3, 4.0),
             (3, 3, 0.5), (3, 4, None), (3, 5, -1.0), (5, 6, 1.0), (6, 42, 2.0), (7, 8, 1.0),
             (4, 9, 3.25), (42, 2 ** 40, 0.01)]


@pytest.fixture(scope="module")
def odd_edges(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("path_tables"))
    spark.createDataFrame(ODD_EDGES, "src bigint, dst bigint, weight double") \
        .write.parquet(f"{root}/weighted_edges.parquet")
    return root


def _rows(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/weighted_edges.parquet")
    return [(int(s), int(d), None if pd.isna(w) else float(w))
            for s, d, w in zip(df.src, df.dst, df.weight)]


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_shortest_paths_and_tree(spark, odd_edges, data_root, which):
    root = odd_edges if which == "odd" else f"{data_root}/sf0.01"
    want, best = dijkstra(_rows(root), 42)
    got = {r["vertex_id"]: r["distance"] for r in p.shortest_paths(spark, root).collect()}
    assert set(got) == set(want)
    assert all(_close(got[v], want[v]) for v in want)
    summary = p.shortest_path_summary(spark, root).first()
    reached = [d for d in want.values() if d is not None]
    assert summary["n_vertices"] == len(want) and summary["n_reached"] == len(reached)
    assert abs(summary["max_distance"] - max(reached)) < 1e-9
    tree = p.shortest_path_tree(spark, root).collect()
    assert {r["vertex_id"] for r in tree} == {v for v, d in want.items() if d is not None}
    for r in tree:
        if r["vertex_id"] == 42:
            assert r["predecessor"] is None and r["distance"] == 0.0
            continue
        w = best[(r["predecessor"], r["vertex_id"])]
        assert r["edge_weight"] == w
        assert abs(want[r["predecessor"]] + w - want[r["vertex_id"]]) < 1e-9


def test_tree_has_no_cycles(spark, odd_edges):
    parent = {r["vertex_id"]: r["predecessor"] for r in p.shortest_path_tree(spark, odd_edges).collect()}
    for v in parent:
        seen, u = set(), v
        while u is not None:
            assert u not in seen
            seen.add(u)
            u = parent[u]
        assert 42 in seen


@pytest.mark.parametrize("name", ["weighted_edges_clean", "edge_triplets"])
def test_against_sql(spark, sf001, duck, name):
    job = getattr(p, name + "_job", None) or getattr(p, name)
    assert_same_rows(job(spark, sf001), duck, getattr(p, name.upper() + "_SQL"))


def test_generated_graph_is_reproducible_and_lognormal(spark):
    from tessera.operators.graph import lognormal_graph
    a = lognormal_graph(spark, 500, 2.0, 0.5, seed=3, partitions=3)
    b = lognormal_graph(spark, 500, 2.0, 0.5, seed=3, partitions=7)
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.collect()))
    assert all(0 <= s < 500 and 0 <= d < 500 and w == 1.0 for s, d, w in rows)
    deg = pd.Series([s for s, _, _ in rows]).value_counts()
    logs = deg.apply(math.log)
    assert abs(logs.mean() - 2.0) < 0.2 and abs(logs.std() - 0.5) < 0.2


def test_generated_example_matches_dijkstra(spark, sf001):
    from tessera.operators.graph import lognormal_graph
    degrees = spark.read.parquet(f"{sf001}/weighted_edges.parquet").toPandas()["src"].value_counts().apply(math.log)
    n = 100
    rows = [tuple(r) for r in lognormal_graph(spark, n, degrees.mean(), degrees.std(ddof=0), 1).collect()]
    got = {r["vertex_id"]: r["distance"] for r in p.sssp_generated_example(spark, sf001).collect()}
    assert len(got) == n
    want, _ = dijkstra(rows + [(v, v, 0.0) for v in range(n)], 42)
    assert got == {v: (None if d is None else float(d)) for v, d in want.items()}


def test_graph_sql(spark, sf001):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW adjacency AS SELECT * FROM '{sf001}/adjacency.parquet'")
    for name in ["adjacency_edges", "merge_adjacency", "graph_vertices", "vertex_degrees",
                 "symmetric_edges", "one_round_min_label"]:
        job = getattr(g, name + "_job", None) or getattr(g, name)
        assert_same_rows(job(spark, sf001), con, getattr(g, name.upper() + "_SQL"))


def test_hops_of_shortest_paths(spark, sf001):
    from decimal import Decimal
    best = {}
    for s, d, w in pd.read_parquet(f"{sf001}/weighted_edges.parquet")[["src", "dst", "weight"]].itertuples(index=False):
        if w >= 0:
            best[(s, d)] = min(Decimal(repr(float(w))), best.get((s, d), Decimal("Infinity")))
    out = defaultdict(list)
    for (s, d), w in best.items():
        out[s].append((d, w))
    done, queue = {}, [(Decimal(0), 0, 42)]
    while queue:
        length, hops, v = heapq.heappop(queue)
        if v not in done:
            done[v] = hops
            for d, w in out[v]:
                heapq.heappush(queue, (length + w, hops + 1, d))
    assert dict(map(tuple, p.shortest_path_hops(spark, sf001).collect())) == done


def test_cached_edges_stay_in_place(spark):
    from tessera.operators.graph import by_source
    edges = by_source(spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")).persist()
    edges.count()
    joined = edges.join(spark.range(10).selectExpr("id AS src").hint("merge"), "src")
    above_edges = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
    edges.unpersist()
    assert "SortMergeJoin" in above_edges and "Exchange" not in above_edges
