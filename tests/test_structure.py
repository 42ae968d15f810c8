"""Graph structure against plain-Python versions, on small graphs made up for the test and on the tables."""

import random
from itertools import combinations

import pytest

from tessera.operators import structure
from tessera.operators.rounds import RoundStore
from tessera.plans import graphs, paths


def strong_groups(vertices, edges):
    """Depth-first search forward, then backward in the order of finishing."""
    out, into = {v: [] for v in vertices}, {v: [] for v in vertices}
    for a, b in edges:
        out[a].append(b)
        into[b].append(a)
    done, order = set(), []
    for v in vertices:
        stack = [(v, iter(out[v]))] if v not in done else []
        done.add(v)
        while stack:
            nxt = next((w for w in stack[-1][1] if w not in done), None)
            if nxt is None:
                order.append(stack.pop()[0])
            else:
                done.add(nxt)
                stack.append((nxt, iter(out[nxt])))
    label = {}
    for v in reversed(order):
        group, stack = [], [v] if v not in label else []
        label.setdefault(v, v)
        while stack:
            group.append(stack.pop())
            for w in into[group[-1]]:
                if w not in label:
                    label[w] = v
                    stack.append(w)
        for w in group:
            label[w] = min(group)
    return label


def some_graph(seed):
    r = random.Random(seed)
    edges = [(r.randrange(60), r.randrange(60)) for _ in range(90)]
    edges += [(100 + k, 100 + (k + 1) % 300) for k in range(300)]  # a long cycle, a way out, and a long chain
    edges += [(150, 500)] + [(k, k + 1) for k in range(500, 620)]
    edges += [(700, 701), (701, 700), (701, 702), (702, 703), (703, 701), (703, 100), (9, 9), (704, 704)]
    edges += [(0, k) for k in range(800, 850)] + [(k, 0) for k in range(800, 850, 2)]
    return edges, sorted({v for e in edges for v in e} | {999})


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components(spark, tmp_path, seed):
    edges, vertices = some_graph(seed)
    got = structure.strongly_connected_components(
        spark.createDataFrame([(v,) for v in vertices], "id bigint"),
        spark.createDataFrame(edges + edges[:50], "src bigint, dst bigint"), str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(strong_groups(vertices, edges).items())


def test_strong_components_of_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/adjacency.parquet").collect()
    edges = [(r["vertex_id"], w) for r in rows for w in r["neighbours"]]
    vertices = {r["vertex_id"] for r in rows} | {w for _, w in edges}
    got = graphs.strongly_connected_components(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(strong_groups(vertices, edges).items())


def cheapest_forest(edges):
    root = {}

    def find(v):
        while root.setdefault(v, v) != v:
            root[v] = v = root[root[v]]
        return v
    out = []
    for w, a, b in sorted((w, a, b) for (a, b), w in edges.items()):
        if find(a) != find(b):
            root[find(a)] = find(b)
            out.append((a, b, w))
    return sorted(out)


def test_spanning_forest(spark, sf001, tmp_path):
    edges = {}
    for r in spark.read.parquet(f"{sf001}/weighted_edges.parquet").collect():
        if r["weight"] is not None and r["weight"] >= 0 and r["src"] != r["dst"]:
            pair = min(r["src"], r["dst"]), max(r["src"], r["dst"])
            edges[pair] = min(edges.get(pair, r["weight"]), r["weight"])
    assert sorted(map(tuple, paths.minimum_spanning_forest(spark, sf001).collect())) == cheapest_forest(edges)

    r = random.Random(5)
    edges = {(k, k + 1): float(k) for k in range(200)}  # every pick leads on to the next
    edges |= {(a, b): 1.0 for a, b in combinations(range(300, 330), 2) if r.random() < 0.4}
    rows = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "a bigint, b bigint, weight double")
    got = structure.minimum_spanning_forest(rows, RoundStore(spark, str(tmp_path / "forest")))
    assert sorted(map(tuple, got.collect())) == cheapest_forest(edges)
    assert not structure.minimum_spanning_forest(rows.limit(0), RoundStore(spark, str(tmp_path / "none"))).collect()


def test_triangles_around_a_hub(spark, sf001):
    near = {}
    for r in spark.read.parquet(f"{sf001}/adjacency.parquet").collect():
        near.setdefault(r["vertex_id"], set())
        for w in r["neighbours"]:
            near.setdefault(w, set())
            if w != r["vertex_id"]:
                near[w].add(r["vertex_id"])
                near[r["vertex_id"]].add(w)
    assert max(map(len, near.values())) > 100
    got = {v: (n, c) for v, n, c in graphs.triangle_counts(spark, sf001).collect()}
    assert got.keys() == near.keys()
    for v, of in near.items():
        n, d = sum(len(near[w] & of) for w in of) // 2, len(of)
        assert got[v] == (n, pytest.approx(n / (d * (d - 1) / 2)) if d > 1 else None)
    assert sum(n for n, _ in got.values()) % 3 == 0


@pytest.mark.parametrize("tiny, large", [(1e-11, 3.0), (0.1, 1e19), (1e-11, 1e19), (1e39, 1e40)])
def test_hops_with_extreme_weights(spark, tmp_path, tiny, large):
    edges = [(42, 1, tiny), (1, 2, tiny), (42, 2, 3 * tiny), (2, 3, large), (42, 3, 2 * large)]
    spark.createDataFrame(edges, "src bigint, dst bigint, weight double").write.parquet(str(tmp_path / "weighted_edges.parquet"))
    assert dict(map(tuple, paths.shortest_path_hops(spark, str(tmp_path)).collect())) == {42: 0, 1: 1, 2: 2, 3: 3}
