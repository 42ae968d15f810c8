"""Critical links against a depth-first search, on small graphs made up for the test and on the table."""

import random

from tessera.operators.critical import critical_links
from tessera.operators.rounds import RoundStore
from tessera.operators.structure import minimum_spanning_forest
from tessera.plans import graphs


def links_that_split(edges):
    """Tarjan's low points, without recursion: (a, b, vertices in the smaller part)."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    seen, low, size, out = {}, {}, {}, []
    for root in near:
        if root in seen:
            continue
        stack, order, found = [(root, None, iter(near[root]))], [], []
        seen[root] = low[root] = len(seen)
        while stack:
            v, parent, rest = stack[-1]
            w = next(rest, None)
            if w is None:
                stack.pop()
                order.append(v)
                size[v] = size.get(v, 0) + 1
                if parent is not None:
                    low[parent] = min(low[parent], low[v])
                    size[parent] = size.get(parent, 0) + size[v]
                    if low[v] > seen[parent]:
                        found.append((min(v, parent), max(v, parent), size[v]))
            elif w not in seen:
                seen[w] = low[w] = len(seen)
                stack.append((w, v, iter(near[w])))
            elif w != parent:
                low[v] = min(low[v], seen[w])
        out += [(a, b, min(n, len(order) - n)) for a, b, n in found]
    return sorted(out)


def test_made_up_graph(spark, tmp_path):
    r = random.Random(3)
    edges = [(r.randrange(80), r.randrange(80)) for _ in range(85)]
    edges += [(k, k + 1) for k in range(100, 400)]  # a long chain that ends in a cycle
    edges += [(400 + k, 400 + (k + 1) % 30) for k in range(30)] + [(410, 500)]
    edges += [(600, k) for k in range(601, 700)] + [(601, 602), (7, 7), (800, 801), (801, 800)]
    rows = spark.createDataFrame(edges + edges[:20], "src bigint, dst bigint")
    got = critical_links(rows, str(tmp_path / "some"))
    assert sorted(map(tuple, got.collect())) == links_that_split(edges)
    assert not critical_links(rows.where("src = dst"), str(tmp_path / "none")).collect()


def test_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/adjacency.parquet").collect()
    want = links_that_split([(r["vertex_id"], w) for r in rows for w in r["neighbours"]])
    assert sorted(map(tuple, graphs.critical_links(spark, sf001).collect())) == want


def test_long_chain_of_ever_cheaper_links_takes_few_rounds(spark, tmp_path):
    rows = spark.range(300).selectExpr("id a", "id + 1 b", "id weight")
    store = RoundStore(spark, str(tmp_path))
    assert minimum_spanning_forest(rows, store).count() == 300
    assert store.last() < 40
