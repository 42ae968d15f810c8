"""Join documents whose word shingles overlap, by vertical partitioning.

The global order of shingles is cut into fragments by their leading bits, and
every document's set is cut with it. The overlap of a pair is counted in each
fragment separately and summed per pair.

Candidates come from prefix filtering. In an order of shingles that puts
widespread ones last, two sets that are similar enough must share one of their
first few shingles, so only those are grouped; the positions at which they
meet bound the overlap that is left to find. Three things keep large groups
of copies from being paired off one by one, without losing a link between
different texts:

* Equal sets are one node, so exact copies never meet.
* Each node is first compared with the one earliest in its groups only. In a
  group of near copies that is the text closest to what they have in common,
  and most are linked by it.
* Then only pairs that those links have not connected already are compared.

Sets are fetched and counted only for pairs that a small bitmap of each set
does not rule out; it never rules out a link.

The result is the connected components of all links. Texts without words have
an empty set and are linked with nothing; rows without an id take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.blocks import find_words, map_batches, mix, shingles, text_blocks
from tessera.operators.graph import connected_components
from tessera.operators.rounds import RoundStore
from tessera.session import fresh_dir

BUCKETS = 1 << 20
FRAGMENT_BITS = 3


def _sets(column: pa.Array, words_each: int):
    """Blocks of texts: block, and the distinct (row, shingle) pairs in order of rows."""
    for block in text_blocks(column):
        words, _ = find_words(block, lower=True)
        row, key = shingles(words, words_each)
        row, key = row[row >= 0], key[row >= 0]
        # Texts with fewer words have one shingle, the sequence of all of them.
        count = np.bincount(words.row, minlength=block.rows)[:block.rows]
        for n in range(1, words_each):
            short_row, short_key = shingles(words, n)
            short = (short_row >= 0) & (count[short_row] == n)
            row, key = np.append(row, short_row[short]), np.append(key, mix(short_key[short] + np.uint64(n)))
        order = np.lexsort((key, row))
        row, key = row[order], key[order]
        new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[:len(row)]
        yield block, row[new], key[new]


def widespread_shingles(docs: DataFrame, words_each: int, rarest: float = 0.002) -> np.ndarray:
    """How many doublings above the share ``rarest`` of documents each hash bucket of shingles lies.

    Shingles are counted over all documents, but a task reports only buckets
    in at least half that share of its own, so a count may fall short by half
    of the least that matters. The level only sets the order of shingles, and
    any order gives right results.
    """
    def count(batches):
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, _, key in _sets(batch.column("text"), words_each):
                bucket, n = np.unique((key >> np.uint64(44)).astype(np.int32), return_counts=True)
                total[bucket] += n
            del batch
            pa.default_memory_pool().release_unused()
        seen = np.flatnonzero(total >= max(1.0, rarest * texts / 2))
        for k in range(0, len(seen), 1 << 16):
            part = seen[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["bucket", "n"])

    least = max(2.0, rarest * docs.count())
    rows = (docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).toPandas())
    levels = np.zeros(BUCKETS, np.uint64)
    levels[rows["bucket"].to_numpy(np.int64)] = 1 + np.log2(rows["n"].to_numpy(float) / least).astype(np.uint64)
    return levels


def shingle_sets(docs: DataFrame, words_each: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``doc_id, node, n_shingles, prefix, odd``: the set's hash and size, and its first shingles in the global order.

    ``odd`` is a bitmap with at least one bit a shingle, a power of two and 64 or more in
    all; each bit tells whether an odd number of shingles falls on it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch):
        for block, row, key in _sets(batch.column("text"), words_each):
            n = np.bincount(row, minlength=block.rows)[:block.rows]
            mixed = mix(key)
            width = 1 << np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64)
            begin = np.concatenate([[0], np.cumsum(width)])
            odd = np.zeros(begin[-1], np.uint8)
            np.add.at(odd, begin[row] + (mixed & (width[row] - 1).astype(np.uint64)).astype(np.int64), 1)
            odd = np.packbits(odd & 1).view(np.int64)
            rank = levels[(key >> np.uint64(44)).astype(np.int64)] << np.uint64(58) | mixed >> np.uint64(6)
            rank = rank[np.lexsort((rank, row))]
            heads = np.concatenate([[0], np.cumsum(n)])
            node = np.zeros(block.rows, np.uint64)
            full = np.flatnonzero(n)
            if len(full):
                node[full] = mix(np.add.reduceat(mixed, heads[full]) + n[full].astype(np.uint64))
            size = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            first = np.arange(len(row)) - np.repeat(heads[:-1], n) < np.repeat(size, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.rows), pa.array(node.view(np.int64)),
                 pa.array(n.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
                                          pa.array(rank[first].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array((begin // 64).astype(np.int32)), pa.array(odd))],
                ["doc_id", "node", "n_shingles", "prefix", "odd"])

    return docs.select("doc_id", "text").mapInArrow(
        map_batches(run), f"doc_id {kind}, node long, n_shingles long, prefix array<long>, odd array<long>")


def fewest_apart(a: Column, b: Column) -> Column:
    """At least how many shingles only one of two sets has, by their odd bits: one for each bit that differs.

    The halves of a bitmap combine to the one of half the width. Sets whose
    widths are further apart than that are not compared; the answer is 0.
    """
    def halved(bits: Column) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))

    def count(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, bits: n + bits)

    return (F.when(F.size(a) == F.size(b), count(a, b)).when(F.size(a) == 2 * F.size(b), count(halved(a), b))
            .when(2 * F.size(a) == F.size(b), count(a, halved(b))).otherwise(0))


def fragments(docs: DataFrame, words_each: int) -> DataFrame:
    """``id, fragment, part``: each document's set, cut along the global order of shingles."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch):
        for block, row, key in _sets(batch.column("text"), words_each):
            cut = row << FRAGMENT_BITS | (key >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
            heads = np.flatnonzero(np.append(True, cut[1:] != cut[:-1])[:len(cut)])
            ids = batch.column("doc_id").slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(cut[heads] >> FRAGMENT_BITS)),
                 pa.array((cut[heads] & ((1 << FRAGMENT_BITS) - 1)).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(heads, len(cut)).astype(np.int32)),
                                          pa.array(key.view(np.int64)))], ["id", "fragment", "part"])

    return docs.select("doc_id", "text").mapInArrow(map_batches(run), f"id {kind}, fragment int, part array<long>")


def linked_pairs(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b, n_a, n_b)`` whose overlap, summed over fragments, reaches ``percent`` of the union."""
    left = parts.select(F.col("id").alias("a"), "fragment", F.col("part").alias("part_a"))
    right = parts.select(F.col("id").alias("b"), "fragment", F.col("part").alias("part_b"))
    shared = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
              # Repeated rows of one id have the same fragments again; they count once.
              .groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("shared").alias("shared"))
              .groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared")))
    return (shared.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def similar_groups(docs: DataFrame, words_each: int = 5, percent: int = 80, work_dir: str | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Documents link when their sets share at least ``percent`` % of their union.
    ``component_id`` is the smallest id reachable by links. Finished steps are
    kept in ``work_dir``, by default a new folder in the shared one.
    """
    spark = docs.sparkSession
    work = work_dir or fresh_dir(spark, "similar_groups")

    def saved(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def may_reach(n_a, pos_a, n_b, pos_b):
        """Whether sets that first meet at these positions can still overlap enough."""
        most = F.least(n_a - pos_a, n_b - pos_b)
        return 100 * most >= percent * (n_a + n_b - most)

    def links_among(name: str, pairs: DataFrame) -> DataFrame:
        """The links among ``pairs(a, b, n_a, n_b)`` of nodes, as ids. Sets are fetched only where the odd bits allow one."""
        a, b = (nodes.select(F.col("node").alias(end), F.col("id").alias(f"id_{end}"), F.col("odd").alias(f"odd_{end}"))
                for end in "ab")
        both = F.col("n_a") + F.col("n_b")
        apart = fewest_apart(F.col("odd_a"), F.col("odd_b"))
        near = saved(f"{name}_pairs", pairs.join(a, "a").join(b, "b").where(100 * (both - apart) >= percent * (both + apart))
                     .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "n_a", "n_b"))
        ids = saved(f"{name}_ids", near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        parts = saved(f"{name}_parts", fragments(docs.join(ids, "doc_id", "left_semi"), words_each))
        return saved(f"{name}_links", linked_pairs(near, parts, percent))

    def labelled(name: str, links: DataFrame) -> DataFrame:
        """``node, label``: the smallest id that links lead to from each node."""
        ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        labels = connected_components(ids, links, RoundStore(spark, f"{work}/{name}_steps"))
        return saved(name, nodes.select("node", "id").join(labels, "id", "left")
                     .select("node", F.coalesce("label", "id").alias("label")))

    sets = saved("sets", shingle_sets(docs, words_each, percent, widespread_shingles(docs, words_each))
                 .withColumn("row", F.monotonically_increasing_id()))
    # A node is named by the smallest id among the documents with its set, and one row stands for all.
    nodes = saved("nodes", sets.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.min("row").alias("row"), F.first("odd").alias("odd")))
    group = Window.partitionBy("shingle")
    met = saved("met", sets.select("row", "node", F.col("n_shingles").alias("n"), "prefix").join(nodes.select("row"), "row", "left_semi")
                .select("node", "n", F.posexplode("prefix").alias("pos", "shingle"))
                .withColumn("others", F.count(F.lit(1)).over(group))
                .withColumn("hub", F.min(F.struct("pos", "n", "node")).over(group)).where("others > 1").drop("others"))
    hub = (met.where((F.col("hub.node") != F.col("node"))
                     & may_reach(F.col("n"), F.col("pos"), F.col("hub.n"), F.col("hub.pos")))
           .groupBy("node", "n", "hub.node", "hub.n").agg(F.count(F.lit(1)).alias("times")).toDF("a", "n_a", "b", "n_b", "times")
           .groupBy("a", "n_a").agg(F.max(F.struct("times", "b", "n_b")).alias("h"))
           .select("a", "h.b", "n_a", "h.n_b"))
    links = links_among("hub", hub)
    # Whatever meets in a group and is not connected yet.
    seen = met.drop("hub").join(labelled("hub_labels", links), "node")
    open_groups = (seen.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                   .where("low < high").select("shingle"))
    seen = saved("open", seen.join(open_groups, "shingle", "left_semi"))
    a, b = (seen.select("shingle", *(F.col(c).alias(f"{c}_{end}") for c in ("node", "n", "pos", "label"))) for end in "ab")
    pairs = (a.join(b, "shingle").where((F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b"))
                                        & may_reach(F.col("n_a"), F.col("pos_a"), F.col("n_b"), F.col("pos_b")))
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "n_a", "n_b").distinct())
    named = labelled("labels", links.unionByName(links_among("more", pairs)))
    return (sets.select("doc_id", "node", "n_shingles").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("label"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each group of linked documents, that of the smallest id.

    Rows without an id stay. Of several rows with the id that stays, one does.
    """
    groups = similar_groups(docs, words_each, percent)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.where("doc_id is not null").join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
