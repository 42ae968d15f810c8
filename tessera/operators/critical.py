"""Links whose loss would split a graph.

A link is critical if no other link leads from one side of it to the other. All
critical links are in any spanning forest. Each link outside the forest gets two
random 64-bit numbers, given to both its ends; the exclusive or of the numbers on
one side of a forest link is 0 exactly if no outside link crosses it, but for a
chance of 2^-128. Sides are summed up without walking the forest: a round removes
a share of the vertices with one or two links at once, so long chains take no more
rounds than bushy trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import endpoint_ids, symmetric_edges
from tessera.operators.rounds import RoundStore
from tessera.operators.structure import minimum_spanning_forest
from tessera.sources.text import snapshot


def _removable(edges: DataFrame, values: DataFrame, step: int) -> DataFrame:
    """Vertices with at most two links, no two of them neighbours, with their values.

    ``a, b`` is the link that goes with the vertex, ``into`` its other end, and
    ``via`` the second link, if there is one. ``right`` tells which end of a link
    the vertex is.
    """
    ends = F.array(*(F.struct(F.col(own).alias("id"), F.struct(F.col(other).alias("to"), "a", "b", F.lit(own == "right_id").alias("right"))
                              .alias("link")) for own, other in (("left_id", "right_id"), ("right_id", "left_id"))))
    few = (edges.select(F.explode(ends).alias("e")).groupBy("e.id")
           .agg(F.count(F.lit(1)).alias("links"), F.min("e.link").alias("gone"), F.max("e.link").alias("via")).where("links <= 2"))
    order = F.struct("links", F.xxhash64("id", F.lit(step)), "id")
    picked = few.select("*", order.alias("own"), F.col("gone.to").alias("into"), F.col("via.to").alias("past"))
    for side in ("into", "past"):
        picked = picked.join(few.select(F.col("id").alias(side), order.alias(f"order_{side}")), side, "left")
    first = [F.coalesce(F.col("own") < F.col(f"order_{side}"), F.lit(True)) for side in ("into", "past")]
    return picked.where(first[0] & first[1]).join(values, "id").select(
        "id", "into", "gone.a", "gone.b", "gone.right", F.when(F.col("links") == 2, F.col("via")).alias("via"), "n", "x", "y")


def _without(edges: DataFrame, gone: DataFrame) -> DataFrame:
    """The links left; second links of removed vertices now end where the first ones led."""
    at = F.col("via.right")
    none = F.lit(None).cast("long")
    changes = gone.select(F.explode(F.array(
        F.struct("a", "b", none.alias("new_left"), none.alias("new_right"), F.lit(True).alias("drop")),
        F.struct(F.col("via.a").alias("a"), F.col("via.b").alias("b"), F.when(~at, F.col("into")).alias("new_left"),
                 F.when(at, F.col("into")).alias("new_right"), F.lit(False).alias("drop")))).alias("c")).select("c.*").where("a is not null")
    return (edges.join(changes, ["a", "b"], "left").where("drop is null or not drop")
            .select("a", "b", F.coalesce("new_left", "left_id").alias("left_id"), F.coalesce("new_right", "right_id").alias("right_id")))


def forest_cuts(forest: DataFrame, values: DataFrame, path: str) -> DataFrame:
    """What lies on one side of each link ``(a, b)`` of a forest: ``(a, b, right, n, x, y, whole)``.

    ``values(id, n, x, y)``: ``n`` is summed up; ``x`` and ``y`` are combined by
    exclusive or, and have to give 0 for each whole tree. ``right`` tells whether the
    side is that of ``b``, and ``whole`` is the sum of ``n`` over the tree. Rounds are
    saved under ``path``.
    """
    spark = forest.sparkSession
    edges = forest.select("a", "b", F.col("a").alias("left_id"), F.col("b").alias("right_id"))
    rounds, step = [], 0
    while not edges.isEmpty():
        gone = snapshot(_removable(edges, values, step), f"{path}/gone-{step}")
        edges = snapshot(_without(edges, gone), f"{path}/edges-{step}")
        values = snapshot(values.join(gone.select("id"), "id", "left_anti")
                          .unionByName(gone.select(F.col("into").alias("id"), "n", "x", "y"))
                          .groupBy("id").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), f"{path}/values-{step}")
        rounds.append(gone)
        step += 1
    # Backwards: where a removed vertex went, and its second link, are known by now. One vertex of each tree is left.
    known = RoundStore(spark, f"{path}/known")
    missing = {"a": "long", "b": "long", "right": "boolean"}
    known.save(0, values.select("id", *(F.lit(None).cast(t).alias(c) for c, t in missing.items()), "n", "x", "y", F.col("n").alias("whole")))
    for k, gone in enumerate(reversed(rounds), 1):
        later = spark.read.parquet(known.path)
        gone = gone.join(later.select(F.col("id").alias("into"), "whole"), "into")
        found = gone.where("via is null").select(*later.drop("round").columns)
        via = later.where("a is not null").select(*(F.col(c).alias(f"via_{c}") for c in ("a", "b", "right", "n", "x", "y")))
        chained = gone.where("via is not null").join(via, (F.col("via.a") == F.col("via_a")) & (F.col("via.b") == F.col("via_b")))
        beyond = F.col("via_right") != F.col("via.right")  # the known side is the one away from the removed vertex
        known.save(k, found.unionByName(chained.select(
            "id", "a", "b", (F.col("right") == beyond).alias("right"),
            (F.col("via_n") + F.when(beyond, F.col("n")).otherwise(-F.col("n"))).alias("n"),
            *(F.col(c).bitwiseXOR(F.col(f"via_{c}")).alias(c) for c in "xy"), "whole")))
    return spark.read.parquet(known.path).where("a is not null").drop("id", "round")


def critical_links(edges: DataFrame, path: str) -> DataFrame:
    """``(a, b, n_cut_off)``: links ``a < b`` of the undirected graph of ``edges(src, dst)`` that are its only connection.

    ``n_cut_off`` is the number of vertices in the smaller of the two parts that
    losing the link leaves. Loops and repeated edges do not count.
    """
    spark = edges.sparkSession
    links = snapshot(symmetric_edges(edges).where("src < dst").select(F.col("src").alias("a"), F.col("dst").alias("b")), f"{path}/links")
    forest = snapshot(minimum_spanning_forest(links.withColumn("weight", F.lit(0)), RoundStore(spark, f"{path}/forest")).select("a", "b"),
                      f"{path}/tree")
    numbers = [F.xxhash64("a", "b", F.lit(seed)).alias(c) for seed, c in ((1, "x"), (2, "y"))]
    outside = links.join(forest, ["a", "b"], "left_anti").select(F.explode(F.array("a", "b")).alias("id"), F.lit(0).cast("long").alias("n"), *numbers)
    own = endpoint_ids(forest.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select("id", F.lit(1).cast("long").alias("n"), *(F.lit(0).cast("long").alias(c) for c in "xy"))
    values = snapshot(own.unionByName(outside).groupBy("id").agg(
        F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), f"{path}/values")
    alone = forest_cuts(forest, values, f"{path}/cuts").where("x = 0 and y = 0")
    return alone.select("a", "b", F.least("n", F.col("whole") - F.col("n")).alias("n_cut_off"))
