"""Structure of graphs: strongly connected components, spanning forests and triangles.

Edges are rows. Every step of the iterative operators is saved as a table, which
cuts lineage and lets lost tasks start from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import endpoint_ids, hop_counts, iterate_vertices, symmetric_edges, with_least_member
from tessera.operators.rounds import RoundStore
from tessera.sources.text import snapshot


# ------------------------------------------------ strongly connected components

def _without_dead_ends(edges: DataFrame) -> DataFrame:
    """Edges whose source can be reached and whose target leads on; no others lie on a cycle."""
    return (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))


def _links_to_bypass(edges: DataFrame, step: int) -> DataFrame:
    """Vertices ``id`` with one edge in, from ``before``, and one out, to ``after``, no two of them neighbours."""
    into = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_in"), F.min("src").alias("before"))
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out"), F.min("dst").alias("after"))
    links = into.where("n_in = 1").join(out.where("n_out = 1"), "id").select("id", "before", "after")
    order = F.struct(F.xxhash64("id", F.lit(step)), F.col("id"))
    for side in ("before", "after"):
        other = links.select(F.col("id").alias(side), order.alias(f"order_{side}"))
        links = links.join(other, side, "left")
    first = [F.coalesce(order < F.col(f"order_{side}"), F.lit(True)) for side in ("before", "after")]
    return links.where(first[0] & first[1]).select("id", "before", "after")


def _bypassed(edges: DataFrame, links: DataFrame) -> DataFrame:
    """Edges that lead past ``links`` instead of through them."""
    past = links.where("before != after").select(F.col("before").alias("src"), F.col("after").alias("dst"))
    return (edges.join(links.select(F.col("id").alias("src")), "src", "left_anti")
            .join(links.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst").unionByName(past).distinct())


def _coloured_groups(edges: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Some whole components ``(id, rep)``, and the edges on which others can still lie.

    Each vertex takes the colour of the first vertex, in order of degree, that
    reaches it. A component has one colour; the vertices that lead back to the
    first vertex of their colour form a component with it.
    """
    spark = edges.sparkSession
    degree = symmetric_edges(edges).groupBy(F.col("src").alias("id")).agg((-F.count(F.lit(1))).alias("rank"))
    start = degree.select("id", F.struct("rank", F.col("id").alias("first")).alias("colour"))
    coloured = iterate_vertices(start, edges, lambda a, e, b: F.when(a["colour"] < b["colour"], a["colour"]), F.min,
                                lambda old, new: new, "colour", RoundStore(spark, f"{path}/colours"))
    colour = coloured.select("id", F.col("colour.first").alias("rep"))
    ends = [colour.select(F.col("id").alias(end), F.col("rep").alias(f"rep_{end}")) for end in ("src", "dst")]
    inside = snapshot(edges.join(ends[0], "src").join(ends[1], "dst").where("rep_src = rep_dst").select("src", "dst"), f"{path}/inside")
    back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    reached = hop_counts(colour.where("id = rep").select("id"), back, RoundStore(spark, f"{path}/back"))
    found = snapshot(reached.select("id").join(colour, "id"), f"{path}/found")
    for end in ("src", "dst"):
        inside = inside.join(found.select(F.col("id").alias(end)), end, "left_anti")
    return found, inside.select("src", "dst")


def strongly_connected_components(vertices: DataFrame, edges: DataFrame, path: str) -> DataFrame:
    """``(id, label)``: label = smallest id among the vertices that ``id`` reaches and that reach it.

    ``vertices(id)``, directed ``edges(src, dst)``; steps are saved under ``path``.
    Edges that lie on no cycle go, and vertices with one edge in and one out are
    bypassed, half of a long chain or cycle at a time. When that stops paying,
    components are split off by colour. A bypassed vertex belongs to its two
    neighbours' component if they share one.
    """
    spark = edges.sparkSession
    rest = snapshot(edges.select("src", "dst").where("src != dst").distinct(), f"{path}/edges")
    left, step, found, bypassed = rest.count(), 0, [], []
    while left:
        step += 1
        rest = snapshot(_without_dead_ends(rest), f"{path}/trimmed-{step}")
        links = snapshot(_links_to_bypass(rest, step), f"{path}/links-{step}")
        bypassed.append(links)
        rest = snapshot(_bypassed(rest, links), f"{path}/short-{step}")
        before, left = left, rest.count()
        if left > 0.8 * before:
            some, rest = _coloured_groups(rest, f"{path}/split-{step}")
            found.append(some)
            rest = snapshot(rest, f"{path}/left-{step}")
            left = rest.count()
    reps = spark.createDataFrame([], "id bigint, rep bigint")
    for some in found:
        reps = reps.unionByName(some)
    for number, links in reversed(list(enumerate(bypassed, 1))):
        if links.isEmpty():
            continue
        for side in ("before", "after"):
            of = reps.select(F.col("id").alias(side), F.col("rep").alias(f"rep_{side}"))
            links = links.join(of, side, "left").withColumn(f"rep_{side}", F.coalesce(f"rep_{side}", side))
        joined = links.where("rep_before = rep_after").select("id", F.col("rep_before").alias("rep"))
        reps = snapshot(reps.unionByName(joined), f"{path}/reps-{number}")
    everyone = vertices.select("id").distinct().join(reps, "id", "left").select("id", F.coalesce("rep", "id").alias("rep"))
    return with_least_member(snapshot(everyone, f"{path}/members"))


# ----------------------------------------------------- minimum spanning forest

def minimum_spanning_forest(edges: DataFrame, store: RoundStore) -> DataFrame:
    """The cheapest edges ``(a, b, weight)`` that keep connected what ``edges(a, b, weight)`` connect.

    ``a < b``, one row for each pair. Of two edges the one with the smaller
    ``(weight, a, b)`` is cheaper, so the forest is unique. In each round every
    vertex picks its cheapest edge, which the forest must hold, and the graph is
    contracted along the picks; edges remember where they came from. Odd rounds
    hold picks, even ones the edges left.
    """
    k = store.last()
    if k is None:
        k = 0
        store.save(0, edges.select("a", "b", F.struct("weight", "a", "b").alias("edge")))
    while k % 2 or not store.load(k).isEmpty():
        if k % 2:
            moves, rest = store.load(k), store.load(k - 1)
            for end in "ab":
                rest = rest.join(moves.select(F.col("id").alias(end), F.col("rep").alias(f"rep_{end}")), end)
            out = (rest.where("rep_a != rep_b")
                   .groupBy(F.least("rep_a", "rep_b").alias("a"), F.greatest("rep_a", "rep_b").alias("b"))
                   .agg(F.min("edge").alias("edge")))
        else:
            ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to"), "edge"),
                           F.struct(F.col("b").alias("id"), F.col("a").alias("to"), "edge"))
            picks = (store.load(k).select(F.explode(ends).alias("e")).select("e.*")
                     .groupBy("id").agg(F.min(F.struct("edge", "to")).alias("p")).select("id", "p.to", "p.edge"))
            back = picks.select(F.col("id").alias("to"), F.col("to").alias("back"))
            # Two vertices that pick each other would chase each other; the smaller one stays.
            # A random quarter stays too, which cuts long chains of picks into short ones.
            stays = (F.col("back") == F.col("id")) & (F.col("id") < F.col("to")) | (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(4)) == 0)
            out = picks.join(back, "to").select("id", F.when(stays, F.col("id")).otherwise(F.col("to")).alias("rep"), "edge")
            for _ in range(2):
                then = out.select(F.col("id").alias("rep"), F.col("rep").alias("next"))
                out = out.join(then, "rep").select("id", F.col("next").alias("rep"), "edge")
        k += 1
        store.save(k, out)
    picked = [store.load(j).select("edge.*") for j in range(1, k, 2)]
    forest = edges.select("weight", "a", "b").limit(0)
    for some in picked:
        forest = forest.unionByName(some)
    return forest.distinct().select("a", "b", "weight")


# ------------------------------------------------------------------- triangles

def triangle_counts(vertices: DataFrame, edges: DataFrame, path: str) -> DataFrame:
    """``(id, n_triangles, degree)`` in the undirected graph of ``edges(src, dst)``; loops and repeats do not count.

    Each edge points to the end with more neighbours, so no vertex points to
    more than the square root of twice the number of edges, a hub to very few.
    A triangle is found once, as a common target of the two ends of an edge.
    """
    both = snapshot(symmetric_edges(edges), f"{path}/edges")
    degree = snapshot(both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree")), f"{path}/degrees")
    ends = [degree.select(F.col("id").alias(end), F.struct("degree", F.col("id")).alias(f"order_{end}")) for end in ("src", "dst")]
    pointed = both.join(ends[0], "src").join(ends[1], "dst").where("order_src < order_dst")
    targets = snapshot(pointed.groupBy("src").agg(F.collect_list("dst").alias("targets")), f"{path}/targets")
    of_target = targets.select(F.col("src").alias("dst"), F.col("targets").alias("onward"))
    corners = (targets.where(F.size("targets") > 1).select("src", "targets", F.explode("targets").alias("dst")).join(of_target, "dst")
               .select("src", "dst", F.array_intersect("targets", "onward").alias("common")).where(F.size("common") > 0))
    counted = corners.select(F.explode(F.concat(
        F.array(*(F.struct(F.col(end).alias("id"), F.size("common").cast("long").alias("n")) for end in ("src", "dst"))),
        F.transform("common", lambda v: F.struct(v.alias("id"), F.lit(1).cast("long").alias("n"))))).alias("c"))
    counts = counted.groupBy("c.id").agg(F.sum("c.n").alias("n_triangles"))
    return (vertices.select("id").join(degree, "id", "left").join(counts, "id", "left")
            .select("id", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"), F.coalesce("degree", F.lit(0)).alias("degree")))
