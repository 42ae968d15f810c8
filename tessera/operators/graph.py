"""Graph operators over vertex and edge tables.

Graphs are kept as rows: ``vertices(id, ...)`` and ``edges(src, dst, ...)``,
never as one array per vertex, so a hub with millions of neighbours is many
rows spread over tasks. Aggregations toward a vertex (minimum label, sum of
rank, least distance) combine partially before the shuffle, which keeps a
hub's incoming messages from landing in one task.

Iterative algorithms save each round through ``RoundStore``: lineage is cut
every round and a stopped job resumes where it left off.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.rounds import RoundStore


# ---------------------------------------------------------------- structure

def adjacency_edges(adj: DataFrame, vertex: str = "vertex_id", neighbours: str = "neighbours"
                    ) -> DataFrame:
    """One ``(src, dst)`` row per list entry; repeats kept, empty lists vanish."""
    return adj.select(F.col(vertex).alias("src"), F.explode(neighbours).alias("dst"))


def merge_adjacency(adj: DataFrame) -> DataFrame:
    """One row per declared vertex: all entries of its lines, sorted."""
    return (adj.groupBy("vertex_id")
            .agg(F.sort_array(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))


def graph_vertices(adj: DataFrame) -> DataFrame:
    """Every id named by the adjacency table and whether it has a line."""
    own = adj.select(F.col("vertex_id"), F.lit(True).alias("declared"))
    named = adjacency_edges(adj).select(F.col("dst").alias("vertex_id"), F.lit(False).alias("declared"))
    return own.unionByName(named).groupBy("vertex_id").agg(F.max("declared").alias("declared"))


def vertex_ids(adj: DataFrame) -> DataFrame:
    """Distinct ``id`` of every declared or listed vertex."""
    own = adj.select(F.col("vertex_id").alias("id"))
    named = adj.select(F.explode("neighbours").alias("id"))
    return own.unionByName(named).distinct()


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ``id`` of every edge endpoint."""
    return (edges.select(F.col("src").alias("id"))
            .unionByName(edges.select(F.col("dst").alias("id"))).distinct())


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge between two different vertices, once."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex_id, out_degree, in_degree)`` over distinct non-loop edges."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    out_d = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (vertices.join(out_d, "id", "left").join(in_d, "id", "left")
            .select(F.col("id").alias("vertex_id"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def edge_triplets(edges: DataFrame, vertices: DataFrame, attr: str) -> DataFrame:
    """Each edge row with its endpoints' ``attr``: ``src_<attr>``, ``dst_<attr>``."""
    s = vertices.select(F.col("id").alias("src"), F.col(attr).alias(f"src_{attr}"))
    d = vertices.select(F.col("id").alias("dst"), F.col(attr).alias(f"dst_{attr}"))
    return edges.join(s, "src", "left").join(d, "dst", "left")


def by_source(edges: DataFrame) -> DataFrame:
    """Edges dealt by ``src``: once cached, they stay in place when rounds look up what their sources send."""
    return edges.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src")


# ----------------------------------------------------------- vertex programs

def aggregate_messages(vertices: DataFrame, edges: DataFrame,
                       send: Callable[[Column, Column, Column], Column],
                       merge: Callable[[Column], Column], senders: DataFrame | None = None) -> DataFrame:
    """Messages along edges, combined per target: ``(id, msg)``.

    ``vertices(id, ...)`` and ``edges(src, dst, ...)``. ``send(src, edge,
    dst)`` receives three struct columns (the source vertex row, the edge
    row and the target vertex row) and returns the message, or null for
    none. ``merge`` is an aggregate over the message column, such as
    ``F.min`` or ``F.sum``; Spark combines it before the shuffle, so a
    vertex with many in-edges is never one task's whole input. ``senders``
    are the vertices whose out-edges are looked at, all by default.
    """
    v = vertices.select("id", F.struct(*[F.col(c) for c in vertices.columns]).alias("_v"))
    e = edges.select("src", "dst", F.struct(*[F.col(c) for c in edges.columns]).alias("_e"))
    s = v if senders is None else senders.select("id", F.struct(*[F.col(c) for c in vertices.columns]).alias("_v"))
    triplets = (e.join(s.withColumnRenamed("id", "src").withColumnRenamed("_v", "_s"), "src")
                .join(v.withColumnRenamed("id", "dst").withColumnRenamed("_v", "_d"), "dst"))
    msgs = triplets.select(F.col("dst").alias("id"),
                           send(F.col("_s"), F.col("_e"), F.col("_d")).alias("msg"))
    return msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))


def iterate_vertices(vertices: DataFrame, edges: DataFrame,
                     send: Callable[[Column, Column, Column], Column],
                     merge: Callable[[Column], Column],
                     update: Callable[[Column, Column], Column], attr: str,
                     store: RoundStore, max_rounds: int = 100_000) -> DataFrame:
    """Repeat message rounds until no message is sent; an error if ``max_rounds`` do not suffice.

    In the first round every vertex may send, afterwards only those that the
    last round reached, so settled vertices cost nothing. A vertex that
    receives ``msg`` sets ``attr`` to ``update(attr, msg)``, others keep their
    row. ``send`` should return null once a message would change nothing,
    which is what ends the loop. Every round is saved
    to ``store`` and a stopped job resumes from the last saved round.
    Returns the final vertices.
    """
    done = store.last()
    if done is None:
        current, k = store.save(0, vertices), 0
    else:
        current, k = store.load(done), done
    edges = by_source(edges).persist(StorageLevel.MEMORY_AND_DISK)
    while "_reached" not in current.columns or current.where("_reached").limit(1).count():
        if k >= max_rounds:
            raise RuntimeError(f"messages were still sent after {max_rounds} rounds")
        vertex = current.select(*vertices.columns)
        senders = current.where("_reached") if "_reached" in current.columns else None
        reached = F.col("msg").isNotNull()
        new_attr = F.when(reached, update(F.col(attr), F.col("msg"))).otherwise(F.col(attr))
        k += 1
        current = store.save(k, vertex.join(aggregate_messages(vertex, edges, send, merge, senders), "id", "left").select(
            *[new_attr.alias(c) if c == attr else F.col(c) for c in vertices.columns], reached.alias("_reached")))
    edges.unpersist()
    return current.select(*vertices.columns)


# ----------------------------------------------------- one-hop label rounds

def min_label_step(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One synchronous round: each labelled vertex sends its label along its
    out-edges; every vertex keeps the least of its label and those received.
    ``labels(id, label)``; vertices without a label get one only by receiving."""
    msgs = (edges.join(labels.withColumnRenamed("id", "src"), "src")
            .select(F.col("dst").alias("id"), "label"))
    return labels.unionByName(msgs).groupBy("id").agg(F.min("label").alias("label"))


def propagate_labels(labels: DataFrame, edges: DataFrame, rounds: int,
                     store: RoundStore) -> DataFrame:
    """``rounds`` one-hop min-label rounds, each saved, resuming from the last
    saved round. Round 0 is the initial labelling."""
    done = store.last()
    if done is None:
        current, start = store.save(0, labels), 0
    else:
        current, start = store.load(done), done
    e = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    for k in range(start + 1, rounds + 1):
        current = store.save(k, min_label_step(current, e))
    e.unpersist()
    return current


def label_sizes(labels: DataFrame) -> DataFrame:
    """``(label, size)`` sorted by label."""
    return (labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).orderBy("label"))


# ------------------------------------------------------ connected components

def _representatives(e: DataFrame, k: int) -> DataFrame:
    """For each vertex of ``e(a, b)``, the one that comes first in round ``k``'s random
    order among itself and its neighbours: ``(id, rep)``."""
    ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
    both = e.select(F.explode(ends).alias("e")).select("e.*")
    first = both.groupBy("id").agg(F.min(F.struct(F.xxhash64("other", F.lit(k)), F.col("other"))).alias("m"))
    own = F.struct(F.xxhash64("id", F.lit(k)), F.col("id").alias("other"))
    moves = first.select("id", F.least(F.col("m"), own.cast(first.schema["m"].dataType))["other"].alias("rep"))
    for _ in range(2):  # moves lead to ever earlier vertices; following them halves the rounds
        then = moves.select(F.col("id").alias("rep"), F.col("rep").alias("next"))
        moves = moves.join(then, "rep").select("id", F.col("next").alias("rep"))
    return moves


def _contracted(e: DataFrame, reps: DataFrame) -> DataFrame:
    """Edges between representatives, each once and none inside a vertex."""
    a, b = (reps.select(F.col("id").alias(end), F.col("rep").alias(f"rep_{end}")) for end in "ab")
    return (e.join(a, "a").join(b, "b").where(F.col("rep_a") != F.col("rep_b"))
            .select(F.least("rep_a", "rep_b").alias("a"), F.greatest("rep_a", "rep_b").alias("b")).distinct())


def with_least_member(members: DataFrame, share: int = 1000) -> DataFrame:
    """``(id, label)`` from saved ``members(id, rep)``: label = smallest id of the group named ``rep``.

    Groups that hold more than a ``share``-th of all rows, fewer than ``share`` of
    them, are sent to all tasks, so no group needs a task of its own.
    """
    groups = members.groupBy("rep").agg(F.min("id").alias("label"), F.count(F.lit(1)).alias("n"))
    large = F.broadcast(groups.where(F.col("n") * share > members.count()).select("rep", "label"))
    return (members.join(large, "rep").select("id", "label").unionByName(
        members.join(large, "rep", "left_anti").join(groups, "rep").select("id", "label")))


def connected_components(vertices: DataFrame, edges: DataFrame, store: RoundStore) -> DataFrame:
    """``(id, label)``: label = smallest id of the vertex's connected component.

    Edges are undirected. In each round every vertex moves to the neighbour
    that comes first in a random order (or stays), and the graph is contracted
    to the vertices that were chosen. That removes a constant share of them in
    expectation, whatever the shape of the graph, and a hub's edges vanish as
    its neighbours join it. Rounds are saved (even: edges, odd: moves), a
    stopped job goes on from the last of them, and none is left when no edge
    is. ``vertices(id)`` supplies isolated vertices.
    """
    k = store.last()
    if k is None:
        simple = edges.where(F.col("src") != F.col("dst")).select(
            F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
        store.save(0, simple)
        k = 0
    while k % 2 or not store.load(k).isEmpty():
        store.save(k + 1, _contracted(store.load(k - 1), store.load(k)) if k % 2
                   else _representatives(store.load(k), k))
        k += 1
    if k == 0:
        return vertices.select("id", F.col("id").alias("label"))
    moved = store.load(k - 1)
    for j in range(k - 3, 0, -2):  # follow each vertex through the later rounds
        later = moved.select(F.col("id").alias("rep"), F.col("rep").alias("last"))
        moved = store.load(j).join(later, "rep", "left").select("id", F.coalesce("last", "rep").alias("rep"))
    labels = with_least_member(RoundStore(store.spark, f"{store.path}-members").save(0, moved))
    return vertices.select("id").join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


# ------------------------------------------------------------ breadth-first

def hop_counts(sources: DataFrame, edges: DataFrame, store: RoundStore,
               max_rounds: int = 100_000) -> DataFrame:
    """Fewest hops from the nearest source: ``(id, hops)`` for reached vertices.

    ``sources(id)``; ``edges(src, dst)`` directed (pass both directions for an
    undirected graph). Round k saves the vertices first reached at hop k, so
    the visited set is the union of the saved rounds and only the frontier
    expands each round. Stops when no vertex is newly reached.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct() \
        .persist(StorageLevel.MEMORY_AND_DISK)
    done = store.last()
    if done is None:
        frontier, k = store.save(0, sources.select("id").distinct()), 0
    else:
        frontier, k = store.load(done), done
    while k < max_rounds:
        if frontier.limit(1).count() == 0:
            break
        visited = store.spark.read.parquet(store.path).select("id")
        reached = (frontier.withColumnRenamed("id", "src").join(e, "src")
                   .select(F.col("dst").alias("id")).distinct()
                   .join(visited, "id", "left_anti"))
        k += 1
        frontier = store.save(k, reached)
    else:
        raise RuntimeError(f"hop_counts did not settle within {max_rounds} rounds")
    e.unpersist()
    rounds = store.spark.read.parquet(store.path)
    return rounds.select("id", F.col("round").cast("int").alias("hops"))


# --------------------------------------------------------- shortest paths

def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int, store: RoundStore,
                   max_rounds: int = 100_000) -> DataFrame:
    """Single-source shortest paths by frontier Bellman-Ford.

    ``edges(src, dst, weight)`` with non-negative weights. Only vertices whose
    distance improved in the last round send ``distance + weight``; each
    target keeps the least offer (ties to the smaller sender), and the
    sender of the winning offer becomes its predecessor. Because a
    predecessor only changes on a strict improvement, predecessors form a
    tree even with zero-weight cycles. Returns ``(id, distance,
    predecessor)``; unreached vertices have null distance.
    """
    e = by_source(edges.where(F.col("src") != F.col("dst"))).groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    e = e.persist(StorageLevel.MEMORY_AND_DISK)
    spark = edges.sparkSession
    done = store.last()
    if done is None:
        init = spark.createDataFrame([(int(source), 0.0, None, True)],
                                     "id bigint, distance double, predecessor bigint, fresh boolean")
        state, k = store.save(0, init), 0
    else:
        state, k = store.load(done), done
    while k < max_rounds:
        frontier = state.where("fresh")
        if frontier.limit(1).count() == 0:
            break
        offers = (frontier.select(F.col("id").alias("src"), "distance").join(e, "src")
                  .select(F.col("dst").alias("id"),
                          F.struct((F.col("distance") + F.col("weight")).alias("d"),
                                   F.col("src").alias("p")).alias("o")))
        best = offers.groupBy("id").agg(F.min("o").alias("o"))
        merged = (state.join(best, "id", "full_outer")
                  .select("id",
                          (F.col("o").isNotNull() & (F.col("distance").isNull()
                                                     | (F.col("o.d") < F.col("distance"))))
                          .alias("fresh"), "distance", "predecessor", "o"))
        nxt = merged.select(
            "id",
            F.when(F.col("fresh"), F.col("o.d")).otherwise(F.col("distance")).alias("distance"),
            F.when(F.col("fresh"), F.col("o.p")).otherwise(F.col("predecessor")).alias("predecessor"),
            "fresh")
        k += 1
        state = store.save(k, nxt)
    else:
        raise RuntimeError(f"shortest_paths did not settle within {max_rounds} rounds")
    e.unpersist()
    return (vertices.select("id").join(state.select("id", "distance", "predecessor"), "id", "left"))


# ------------------------------------------------------------------ pagerank

BLOCK_VERTICES = 1 << 18


def _vector_blocks(vertices: DataFrame, edges: DataFrame, store: RoundStore) -> DataFrame:
    """The graph as a matrix of blocks: ``(block, ids, to_block, to_at, at)``.

    Vertices are dealt to blocks by a hash; ``ids`` holds a block's vertices in
    order. The other columns list the edges out of the block, sorted by target:
    the block and position they lead to and the position they start from."""
    if store.last() is None:
        v = vertices.select("id").distinct()
        n, tasks = v.count(), 2 * edges.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(1, -(-n // BLOCK_VERTICES), min(tasks, n // 16384))
        ids = store.save(0, v.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"))
                         .agg(F.sort_array(F.collect_list("id")).alias("ids")))
        places = ids.select("block", F.posexplode("ids").alias("at", "id"))
        out = (edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
               .join(places.select(F.col("id").alias("dst"), F.col("block").alias("to_block"), F.col("at").alias("to_at")), "dst")
               .join(places.withColumnRenamed("id", "src"), "src")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("to_block", "to_at", "at"))).alias("e")))
        store.save(1, ids.join(out, "block", "left").select("block", "ids", "e.to_block", "e.to_at", "e.at"))
    return store.load(1)


def _ones() -> Callable[..., Column]:
    def ones(sizes: pa.Array) -> pa.Array:
        return pa.array([np.ones(size.as_py()).tobytes() for size in sizes], pa.binary())
    return F.arrow_udf(ones, "binary")


def _as_list() -> Callable[..., Column]:
    def numbers(values: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(v.as_py(), "f8") for v in values], pa.list_(pa.float64()))
    return F.arrow_udf(numbers, "array<double>")


def _shares(damping: float, kind: str) -> Callable[..., Column]:
    """What a block's vertices send along their edges, summed per target: a piece for each block reached.

    Positions are sent as gaps in the smallest type that holds them."""
    def pieces(vectors: pa.Array, to_block: pa.Array, to_at: pa.Array, at: pa.Array) -> pa.Array:
        out = []
        for row, vector in enumerate(vectors):
            x, found = np.frombuffer(vector.as_py(), kind), []
            if to_block[row].is_valid and len(to_block[row]):
                block, target, source = (c[row].values.to_numpy() for c in (to_block, to_at, at))
                share = damping * x / np.maximum(np.bincount(source, minlength=len(x)), 1)
                first = np.flatnonzero(np.r_[True, (np.diff(block) != 0) | (np.diff(target) != 0)])
                sums = np.add.reduceat(share[source], first).astype(kind)
                if kind == "f4":  # the upper half of each number, rounded, is enough
                    sums = (sums.view("u4") + np.uint32(1 << 15) >> np.uint32(16)).astype("u2")
                block, target = block[first], target[first]
                cuts = np.flatnonzero(np.r_[True, np.diff(block) != 0, True])
                for a, b in zip(cuts, cuts[1:]):
                    gaps = np.diff(target[a:b], prepend=0)
                    found.append({"to": int(block[a]), "gaps": gaps.astype(np.min_scalar_type(gaps.max())).tobytes(),
                                  "sums": sums[a:b].tobytes()})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("to", pa.int32()), ("gaps", pa.binary()), ("sums", pa.binary())])))
    return F.arrow_udf(pieces, "array<struct<to:int,gaps:binary,sums:binary>>")


def _added_up(kind: str) -> Callable[..., Column]:
    """A block's vector from the pieces sent to it."""
    def vector(sizes: pa.Array, pieces: pa.Array) -> pa.Array:
        out = []
        for size, got in zip(sizes, pieces):
            x = np.zeros(size.as_py())
            for piece in got if got.is_valid else ():
                sums, gaps = np.frombuffer(piece["sums"].as_py(), "u2" if kind == "f4" else kind), piece["gaps"].as_py()
                if kind == "f4":
                    sums = (sums.astype("u4") << np.uint32(16)).view("f4")
                x[np.cumsum(np.frombuffer(gaps, f"u{len(gaps) // len(sums)}"), dtype=np.int64)] += sums
            out.append(x.astype(kind).tobytes())
        return pa.array(out, pa.binary())
    return F.arrow_udf(vector, "binary")


def _product(blocks: DataFrame, vectors: DataFrame, damping: float, kind: str, p: int) -> DataFrame:
    """``damping * A x`` of ``vectors(block, x)``. Only sums per target are shuffled."""
    sent = (blocks.join(vectors, "block").select(F.explode(_shares(damping, kind)("x", "to_block", "to_at", "at")).alias("p"))
            .select(F.col("p.to").alias("block"), F.struct("p.gaps", "p.sums").alias("piece")).repartition(p, "block")
            .groupBy("block").agg(F.collect_list("piece").alias("pieces")))
    return blocks.join(sent, "block", "left").select("block", _added_up(kind)(F.size("ids"), "pieces").alias("x"))


def _residual(teleport: float) -> Callable[..., Column]:
    """What one more round would add to the ranks, and the largest of it relative to a rank."""
    def missing(ranks: pa.Array, following: pa.Array) -> pa.Array:
        out = []
        for old, new in zip(ranks, following):
            p = np.frombuffer(old.as_py(), "f8")
            r = teleport + np.frombuffer(new.as_py(), "f8") - p
            out.append({"x": r.astype("f4").tobytes(), "largest": float(np.max(np.abs(r) / np.maximum(p, teleport), initial=0))})
        return pa.array(out, pa.struct([("x", pa.binary()), ("largest", pa.float64())]))
    return F.arrow_udf(missing, "struct<x:binary,largest:double>")


def _gram(teleport: float) -> Callable[..., Column]:
    """Products of the changes from round to round, and of each with the first vector, relative to the ranks."""
    def products(ranks: pa.Array, *trail: pa.Array) -> pa.Array:
        out = []
        for row, old in enumerate(ranks):
            v = np.stack([np.frombuffer(x[row].as_py(), "f4") for x in trail]).astype("f8") / np.maximum(np.frombuffer(old.as_py(), "f8"), teleport)
            steps = np.vstack([v[:-1] - v[1:], v[:1]])
            out.append((steps[:-1] @ steps.T).ravel())
        return pa.array(out, pa.list_(pa.float64()))
    return F.arrow_udf(products, "array<double>")


def _corrected(weights: np.ndarray) -> Callable[..., Column]:
    """The ranks plus the weighted sum of the trail."""
    def ranks(old: pa.Array, *trail: pa.Array) -> pa.Array:
        return pa.array([(np.frombuffer(p.as_py(), "f8") + sum(w * np.frombuffer(x[row].as_py(), "f4") for w, x in zip(weights, trail))).tobytes()
                         for row, p in enumerate(old)], pa.binary())
    return F.arrow_udf(ranks, "binary")


def pagerank(vertices: DataFrame, edges: DataFrame, store: RoundStore, damping: float = 0.85,
             tol: float = 1e-8, max_rounds: int = 1000, rounds_per_save: int = 16,
             partitions: int | None = None) -> DataFrame:
    """PageRank with uniform teleport, the rank of dangling vertices spread
    evenly. ``vertices(id)``, ``edges(src, dst)``; loops and repeated edges
    are dropped. Returns ``(id, rank)``, ranks summing to 1.

    With uniform teleport and uniform spreading of dangling rank, the ranks
    are proportional to the solution of ``p = (1 - d)/N + d * A p`` in which
    dangling rank is simply dropped (``A[v, u] = 1/out(u)``), so the rounds
    need no global sum. The first of ``rounds_per_save`` rounds finds what the
    ranks still lack; the others pass that on, and the mix of them that leaves
    least over is added to the ranks, which are saved (a stopped job resumes
    from the last save). The job stops once no rank would change by more than
    the share ``tol`` in another round.

    Ranks are kept in blocks, and edges as a matrix of blocks that stays with
    the executors that hold its sources. A round shuffles one number per target
    and source block, and nothing else. What is passed on is rounded to two bytes; since each save starts from
    a round in double precision, that costs no precision in the ranks.
    """
    spark = edges.sparkSession
    blocks = _vector_blocks(vertices, edges, RoundStore(spark, f"{store.path}-blocks"))
    p = partitions or max(1, blocks.count())
    blocks = blocks.repartition(p, "block").localCheckpoint()
    k = store.last()
    if k is None:
        k, ranks = 0, store.save(0, blocks.select("block", _ones()(F.size("ids")).alias("ranks")))
    else:
        ranks = store.load(k)
    # Ranks are kept as multiples of 1 / N until the end.
    teleport = 1.0 - damping
    while True:
        ranks = ranks.repartition(p, "block").localCheckpoint()
        following = _product(blocks, ranks.withColumnRenamed("ranks", "x"), damping, "f8", p)
        lacking = (ranks.join(following, "block").select("block", _residual(teleport)("ranks", "x").alias("r"))
                   .select("block", "r.*").localCheckpoint())
        if (lacking.agg(F.max("largest")).first()[0] or 0.0) < tol:
            break
        if k >= max_rounds:
            raise RuntimeError(f"ranks did not settle within {max_rounds} rounds")
        trail = [lacking.select("block", "x")]
        for _ in range(rounds_per_save - 1):
            trail.append(_product(blocks, trail[-1], damping, "f4", p).localCheckpoint())
        names, together = [f"x{i}" for i in range(len(trail))], ranks
        for name, x in zip(names, trail):
            together = together.join(x.withColumnRenamed("x", name), "block")
        sums = (together.select(F.posexplode(_gram(teleport)("ranks", *names)).alias("i", "v"))
                .groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect())
        gram = np.array([r["v"] for r in sums]).reshape(len(trail) - 1, len(trail))
        size = np.sqrt(np.maximum(np.diag(gram), 1e-300))
        # Changes that nearly depend on each other do not count twice.
        weights = np.linalg.lstsq(gram[:, :-1] / np.outer(size, size), gram[:, -1] / size, rcond=1e-13)[0] / size
        k += rounds_per_save
        ranks = store.save(k, together.select("block", _corrected(weights)("ranks", *names[:-1]).alias("ranks")))
    found = (blocks.select("block", "ids").join(ranks, "block").select("ids", _as_list()("ranks").alias("rank"))
             .select(F.explode(F.arrays_zip("ids", "rank")).alias("v")).select(F.col("v.ids").alias("id"), "v.rank"))
    total = found.agg(F.sum("rank")).first()[0]
    return found.select("id", (F.col("rank") / F.lit(total)).alias("rank"))


# ------------------------------------------------------- random generation

def _unit(*cols: Column, seed: int) -> Column:
    h = F.xxhash64(*cols, F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3,
                    seed: int = 1, weight: float = 1.0, partitions: int | None = None
                    ) -> DataFrame:
    """Random directed graph with log-normal out-degrees, by seed.

    Vertex ``i``'s degree is floor(exp(mu + sigma * Z)) with Z a standard
    normal drawn (Box-Muller) from hashes of ``(i, attempt, seed)``; draws of
    ``n`` or more are redrawn, up to 16 attempts, then set to 0. Targets are
    uniform over ``0..n-1``. Everything is a function of ids and seed, so the
    output does not depend on partitioning. Returns ``(src, dst, weight)``.
    """
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    draws = []
    for attempt in range(16):
        u1 = _unit(F.col("id"), F.lit(attempt), F.lit(0), seed=seed)
        u2 = _unit(F.col("id"), F.lit(attempt), F.lit(1), seed=seed)
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        draws.append(F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z)))
    ok = F.filter(F.array(*draws), lambda d: d < F.lit(float(n)))
    degree = F.coalesce(F.get(ok, 0), F.lit(0.0)).cast("bigint")
    with_deg = ids.select(F.col("id").alias("src"), degree.alias("deg")).where(F.col("deg") > 0)
    edges = with_deg.select("src", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.col("deg") - 1)).alias("k"))
    dst = F.pmod(F.xxhash64("src", "k", F.lit(seed + 7919)), F.lit(n))
    return edges.select("src", dst.alias("dst"), F.lit(float(weight)).alias("weight"))
