"""Graph jobs checked against plain-Python versions of the same rules, on a
small table built here (with odd rows) and on the sf0.01 tables."""

import os
import re
from collections import Counter, defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from tessera.operators.graph import connected_components, pagerank
from tessera.operators.rounds import RoundStore
from tessera.plans import graphs as g

INT64 = re.compile(r"^[+-]?[0-9]+$")
WS = " \t\r"

# Made-up adjacency text: trailing commas and CRs, blank lines, bad tokens,
# an id past 64 bits, a repeated vertex line, self references, an id past
# 32 bits and neighbours that have no line of their own.
ODD_LINES = ["5,6, 6,5\r", "6,7,", "7", "", "   ", "5,8", "10,11", "x,1", "3,n/a", "4,,5",
             f"{2 ** 40},3", "0,1", "1,2", "9,0", "99999999999999999999,1", "+12,13", "8,5",
             "30,31", "31,32", "32,33", "33,34", "34,35", "35,36", "36,37"]


def parse_lines(rows):
    accepted, rejects = [], []
    for f, n, line in rows:
        t = line.strip(WS)
        if not t:
            continue
        toks = [x.strip(WS) for x in t.split(",")]
        if len(toks) > 1 and toks[-1] == "":
            toks = toks[:-1]
        bad = [x for x in toks if not (INT64.match(x) and -2 ** 63 <= int(x) < 2 ** 63)]
        if bad:
            rejects.append((f, n, line, bad[0]))
        else:
            accepted.append((f, n, int(toks[0]), [int(x) for x in toks[1:]]))
    return accepted, rejects


def five_round_sizes(accepted, policy, rounds=5):
    adj = defaultdict(list)
    for _, _, v, ns in accepted:
        adj[v] += ns
    declared = set(adj)
    edges = {(v, w) for v in adj for w in adj[v]}
    if policy == "declared":
        edges = {(u, w) for u, w in edges if w in declared}
    if policy == "endpoints":
        labels = {v: v for e in edges for v in e}
    else:
        labels = {v: v for v in declared}
    for _ in range(rounds):
        new = dict(labels)
        for u, w in edges:
            if u in labels:
                new[w] = min(new.get(w, labels[u]), labels[u])
        labels = new
    return sorted(Counter(labels.values()).items())


def undirected(adjacency_rows):
    nbrs = defaultdict(set)
    for v, ns in adjacency_rows:
        nbrs[v]
        for w in ns:
            nbrs[w]
            if w != v:
                nbrs[v].add(w)
                nbrs[w].add(v)
    return nbrs


def components(nbrs):
    label = {}
    for v in sorted(nbrs):
        if v in label:
            continue
        seen, todo = {v}, [v]
        while todo:
            u = todo.pop()
            for w in nbrs[u]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        for u in seen:
            label[u] = v
    return label


def rounds_to_settle(nbrs):
    labels = {v: v for v in nbrs}
    rounds = 0
    while True:
        new = {v: min([labels[v]] + [labels[w] for w in nbrs[v]]) for v in nbrs}
        if new == labels:
            return rounds
        labels, rounds = new, rounds + 1


def hops_from(nbrs, source):
    dist = {source: 0} if source in nbrs else {}
    todo = deque(dist)
    while todo:
        u = todo.popleft()
        for w in nbrs[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                todo.append(w)
    return {v: dist.get(v) for v in nbrs}


def pagerank_numpy(adjacency_rows, rounds=400):
    ids = sorted(undirected(adjacency_rows))
    ix = {v: i for i, v in enumerate(ids)}
    pairs = sorted({(u, w) for u, ns in adjacency_rows for w in ns if u != w})
    n = len(ids)
    src = np.array([ix[u] for u, _ in pairs], dtype=np.int64)
    dst = np.array([ix[w] for _, w in pairs], dtype=np.int64)
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        nr = np.full(n, 0.15 / n + 0.85 * r[out == 0].sum() / n)
        np.add.at(nr, dst, 0.85 * r[src] / out[src])
        r = nr
    return dict(zip(ids, r))


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("graph_tables"))
    lines = [("a.txt", i + 1, s) for i, s in enumerate(ODD_LINES[:12])] + \
            [("b.txt", i + 1, s) for i, s in enumerate(ODD_LINES[12:])]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string") \
        .write.parquet(f"{root}/graph_lines.parquet")
    accepted, _ = parse_lines(lines)
    spark.createDataFrame([(v, ns) for _, _, v, ns in accepted],
                          "vertex_id bigint, neighbours array<bigint>") \
        .write.parquet(f"{root}/adjacency.parquet")
    return root, lines


def sf_tables(data_root):
    sf = f"{data_root}/sf0.01"
    lines = [tuple(r) for r in pd.read_parquet(f"{sf}/graph_lines.parquet")
             [["file_name", "line_no", "line"]].itertuples(index=False)]
    return sf, lines


def adjacency_rows(tables_dir):
    adj = pd.read_parquet(f"{tables_dir}/adjacency.parquet")
    return [(int(v), [int(x) for x in ns]) for v, ns in zip(adj.vertex_id, adj.neighbours)]


def test_parse_lines_odd(spark, odd_tables):
    root, lines = odd_tables
    accepted, rejects = parse_lines(lines)
    got = [(f, n, v, list(ns)) for f, n, v, ns in g.read_adjacency_lines(spark, root).collect()]
    assert sorted(got) == sorted(accepted)
    assert sorted(tuple(r) for r in g.adjacency_line_rejects(spark, root).collect()) == sorted(rejects)
    assert {r[3] for r in rejects} == {"x", "n/a", "", "99999999999999999999"}


@pytest.mark.parametrize("policy", ["reached", "declared", "endpoints"])
def test_five_round_policies_odd(spark, odd_tables, policy):
    root, lines = odd_tables
    job = getattr(g, f"component_sizes_{policy}")
    got = [tuple(r) for r in job(spark, root).collect()]
    assert got == five_round_sizes(parse_lines(lines)[0], policy)


@pytest.mark.parametrize("policy", ["reached", "declared", "endpoints"])
def test_five_round_policies_sf(spark, data_root, policy):
    sf, lines = sf_tables(data_root)
    job = getattr(g, f"component_sizes_{policy}")
    got = sorted(tuple(r) for r in job(spark, sf).collect())
    assert got == five_round_sizes(parse_lines(lines)[0], policy)


def test_five_rounds_resume(spark, odd_tables, tmp_path):
    root, lines = odd_tables
    work = str(tmp_path / "rounds")
    g.five_round_labels(spark, root, "reached", rounds=2, work_dir=work)
    assert RoundStore(spark, work).last() == 2
    labels = g.five_round_labels(spark, root, "reached", rounds=5, work_dir=work)
    got = sorted(Counter(r["label"] for r in labels.collect()).items())
    assert got == five_round_sizes(parse_lines(lines)[0], "reached")


def test_components_and_hops_odd(spark, odd_tables):
    root, _ = odd_tables
    nbrs = undirected(adjacency_rows(root))
    want = components(nbrs)
    got = {r["vertex_id"]: r["label"] for r in g.connected_components_job(spark, root).collect()}
    assert got == want
    assert [tuple(r) for r in g.component_sizes(spark, root).collect()] == \
        sorted(Counter(want.values()).items())
    assert {r["vertex_id"]: r["hops"] for r in g.hop_distances(spark, root).collect()} == \
        hops_from(nbrs, 0)
    assert g.rounds_until_settled(spark, root).first()["rounds"] == rounds_to_settle(nbrs)


def test_components_sf(spark, data_root):
    sf = f"{data_root}/sf0.01"
    nbrs = undirected(adjacency_rows(sf))
    want = components(nbrs)
    got = {r["vertex_id"]: r["label"] for r in g.connected_components_job(spark, sf).collect()}
    assert got == want
    dist = Counter(Counter(want.values()).values())
    assert {r["size"]: r["n_components"] for r in g.component_size_distribution(spark, sf).collect()} == dist
    assert g.rounds_until_settled(spark, sf).first()["rounds"] == rounds_to_settle(nbrs)
    assert {r["vertex_id"]: r["hops"] for r in g.hop_distances(spark, sf).collect()} == \
        hops_from(nbrs, 0)


def test_raw_graph_components_sf(spark, data_root):
    sf, lines = sf_tables(data_root)
    accepted, _ = parse_lines(lines)
    want = Counter(components(undirected([(v, ns) for _, _, v, ns in accepted])).values())
    assert sorted(tuple(r) for r in g.raw_graph_components(spark, sf).collect()) == \
        sorted(want.items())


def test_components_resume_gives_same_labels(spark, odd_tables, tmp_path):
    root, _ = odd_tables
    adj = spark.read.parquet(f"{root}/adjacency.parquet")
    from tessera.operators.graph import adjacency_edges, vertex_ids
    work = str(tmp_path / "steps")
    store = RoundStore(spark, work)
    first = {r["id"]: r["label"]
             for r in connected_components(vertex_ids(adj), adjacency_edges(adj), store).collect()}
    # A second run over the same folder starts from the saved steps.
    again = {r["id"]: r["label"]
             for r in connected_components(vertex_ids(adj), adjacency_edges(adj), store).collect()}
    assert first == again == components(undirected(adjacency_rows(root)))


def test_components_ignore_direction(spark):
    fwd = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (2 ** 40, 5)], "src bigint, dst bigint")
    rev = fwd.selectExpr("dst AS src", "src AS dst")
    v = fwd.selectExpr("src AS id").union(fwd.selectExpr("dst AS id")).distinct()
    import tempfile
    a = connected_components(v, fwd, RoundStore(spark, tempfile.mkdtemp(prefix="cc-"))).collect()
    b = connected_components(v, rev, RoundStore(spark, tempfile.mkdtemp(prefix="cc-"))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert dict(map(tuple, a)) == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 5: 5, 2 ** 40: 5}


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_pagerank_against_power_iteration(spark, odd_tables, data_root, which):
    root = odd_tables[0] if which == "odd" else f"{data_root}/sf0.01"
    want = pagerank_numpy(adjacency_rows(root))
    got = {r["vertex_id"]: r["rank"] for r in g.pagerank_job(spark, root).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-6


def test_pagerank_resumes(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 5)], "src bigint, dst bigint")
    v = spark.createDataFrame([(i,) for i in range(1, 6)], "id bigint")
    work = str(tmp_path / "pr")
    with pytest.raises(RuntimeError):
        pagerank(v, edges, RoundStore(spark, work), max_rounds=2, rounds_per_save=2)
    assert RoundStore(spark, work).last() == 2
    resumed = {r["id"]: r["rank"] for r in pagerank(v, edges, RoundStore(spark, work)).collect()}
    fresh = {r["id"]: r["rank"]
             for r in pagerank(v, edges, RoundStore(spark, str(tmp_path / "pr2"))).collect()}
    assert max(abs(resumed[k] - fresh[k]) / fresh[k] for k in fresh) < 1e-6


def test_pagerank_sends_one_number_per_target(spark, tmp_path):
    from tessera.operators.graph import _shares, _vector_blocks
    n = 3000
    edges = spark.range(1, n).selectExpr("id AS src", "explode(array(0L, id % 7)) AS dst")
    blocks = _vector_blocks(spark.range(n), edges, RoundStore(spark, str(tmp_path / "blocks")))
    ones = blocks.selectExpr("*", "unhex(repeat('0000803f', size(ids))) AS x")  # 1.0 in single precision
    sent = ones.select("block", F.explode(_shares(1.0, "f4")("x", "to_block", "to_at", "at")).alias("p")).select("block", "p.*").collect()
    assert len({(r["block"], r["to"]) for r in sent}) == len(sent)
    assert sum(len(r["sums"]) for r in sent) <= 2 * 7 * blocks.count()


def test_odd_folder_runs(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    nbrs = undirected(adjacency_rows(odd))
    got = {r["vertex_id"]: r["label"] for r in g.connected_components_job(spark, odd).collect()}
    assert got == components(nbrs)


def test_vertex_program_min_label_and_distances(spark, tmp_path):
    from pyspark.sql import functions as F
    from tessera.operators.graph import aggregate_messages, iterate_vertices
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (1, 3, 5.0), (3, 4, 0.0),
                                   (5, 4, 1.0), (4, 4, 1.0)], "src bigint, dst bigint, weight double")
    ids = spark.createDataFrame([(i,) for i in range(1, 7)], "id bigint")
    labels = ids.withColumn("label", F.col("id"))
    one = aggregate_messages(labels, edges, lambda s, e, d: s["label"], F.min)
    assert dict(map(tuple, one.collect())) == {2: 1, 3: 1, 4: 3}
    dist = ids.withColumn("d", F.when(F.col("id") == 1, F.lit(0.0)))
    offer = lambda s, e, d: F.when(s["d"].isNotNull() & (d["d"].isNull() | (s["d"] + e["weight"] < d["d"])),
                                   s["d"] + e["weight"])
    out = iterate_vertices(dist, edges, offer, F.min, lambda old, msg: msg, "d",
                           RoundStore(spark, str(tmp_path / "vp")))
    assert dict(map(tuple, out.collect())) == {1: 0.0, 2: 1.0, 3: 3.0, 4: 3.0, 5: None, 6: None}


def test_pagerank_top(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = adjacency_rows(sf)
    want = pagerank_numpy(rows)
    order = sorted(want, key=lambda v: (-want[v], v))[:10]
    got = g.pagerank_top(spark, sf, k=10).orderBy("rank_no").collect()
    assert [r["rank_no"] for r in got] == list(range(1, 11))
    assert [r["vertex_id"] for r in got] == order
    pairs = {(u, w) for u, ns in rows for w in ns if u != w}
    for r in got:
        assert r["in_degree"] == sum(1 for _, w in pairs if w == r["vertex_id"])
        assert r["out_degree"] == sum(1 for u, _ in pairs if u == r["vertex_id"])
