"""Remove long passages that occur anywhere else in the corpus, byte for byte.

Every byte covered by a string of ``least`` bytes that also starts at another
place, in the same document or another, is removed. Strings are judged on the
input, never across documents.

Suffixes are compared by building a suffix order column by column. The
strings in question are first lined up: each contains an anchor, the 64-byte
string with the least hash inside it, which is the same wherever the string
occurs. Only windows around anchors that occur more than once can hold a
repeated string. All windows of an anchor go into one collection. From the
last column to the first, one symbol of every window is inserted in each
round: the order of the suffixes that begin at the next column, the symbols
before them (the collection's Burrows-Wheeler transform for that column) and
the common prefixes of neighbours give those of this column in one sequential
pass. A suffix that shares ``least`` bytes with a neighbour is a repeated string.

Equal windows are one entry of the collection, so copies and texts that repeat
themselves cost no more than one. An anchor with very many different windows
would still make a collection of unbounded size; its strings are hashed and
counted instead, with the same result.

Equal texts are read once; all bytes of a repeated text of ``least`` bytes or
more are removed. Missing texts count as empty.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.blocks import Block, map_batches, mix, text_blocks
from tessera.session import fresh_dir

ANCHOR = 64
#: Windows of small collections are compared this many at a time, in about 60 MB.
TOGETHER = 4096
#: A collection of this many windows takes about 200 MB.
LARGEST_COLLECTION = 65536
_BASE = 0x9E3779B97F4A7C15
_CODE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, np.uint64(base)).cumprod(dtype=np.uint64)])


def _spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each string ``data[begin:end]``."""
    table = 1 << max(10, int(len(data) + 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODE[data] * _powers(_BASE, table)[:len(data)], dtype=np.uint64)])
    return mix((sums[end] - sums[begin]) * _powers(pow(_BASE, -1, 1 << 64), table)[begin])


def string_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, hashes of the strings of that size from every byte on."""
    begins = [np.arange(max(len(data) - n + 1, 0)) for n in sizes]
    return [_spans(data, at, at + n) for at, n in zip(begins, sizes)]


def _slide(pick, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` entries."""
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def find_anchors(block: Block, least: int) -> tuple[np.ndarray, ...]:
    """Row, position in its text and hash of the least 64-byte string of each string of
    ``least`` bytes, and a hash of the window around it."""
    n, width = len(block.data), least - ANCHOR + 1
    if n < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    key, = string_hashes(block.data, (ANCHOR,))
    end = np.repeat(block.offsets[1:], np.diff(block.offsets))
    begins = np.arange(n - least + 1)
    lowest = np.where(begins + least <= end[:n - least + 1], _slide(np.minimum, key, width), np.uint64(0))
    none = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_slide(np.maximum, np.concatenate([none, lowest, none]), width) == key)
    row = np.searchsorted(block.offsets, at, side="right") - 1
    begin = np.maximum(at - least + ANCHOR, block.offsets[row])
    stop = np.minimum(at + least, block.offsets[row + 1])
    around = _spans(block.data, begin, stop) + (at - begin).astype(np.uint64) * np.uint64(_BASE)
    return row, at - block.offsets[row], key[at], mix(around + (stop - at).astype(np.uint64))


def repeated_suffixes(windows: np.ndarray, first: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """Where a string of ``least`` bytes also begins in another window, at the same column.

    ``windows`` has a row for each column and a column for each window, which
    holds text from column ``first`` up to ``end``. Inserts one symbol of every
    window in each round, from the last column on.
    """
    columns, n = windows.shape
    found = np.zeros((columns, n), bool)
    order, common = np.arange(n), np.zeros(n, np.int32)  # common[k]: prefix shared by the suffixes k-1 and k
    for c in range(columns - 1, -1, -1):
        symbols = windows[c][order]
        rank = np.argsort(symbols, kind="stable")
        same = np.append(False, symbols[rank[1:]] == symbols[rank[:-1]])
        shared = np.zeros(n, np.int32)
        at = np.flatnonzero(same)
        if len(at):
            # The least common prefix between two suffixes that were at ranks a < b.
            spans = np.column_stack([rank[at - 1] + 1, rank[at] + 1]).ravel()
            shared[at] = 1 + np.minimum.reduceat(np.append(common, 0), spans)[::2]
        order, common = order[rank], shared
        outside = (c < first[order]) | (c >= end[order])
        common[outside] = 0
        common[1:][outside[:-1]] = 0
        twice = common >= least
        twice[:-1] |= twice[1:]
        found[c, order[twice]] = True
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _match_windows(least: int):
    """Batches of different windows, those of an anchor together, to the begins of repeated strings in them:
    ``anchor, around, first, last``, counted from the anchor."""
    width = 2 * least - ANCHOR

    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        left, alike = table.column("left").to_numpy(), table.column("alike").to_numpy()
        texts = table.column("window").to_pylist()
        windows = np.zeros((len(texts), width), np.uint8)
        for k, text in enumerate(texts):
            begin = least - ANCHOR - left[k]
            windows[k, begin:begin + len(text)] = np.frombuffer(text, np.uint8)
        first = least - ANCHOR - left
        end = first + np.array(list(map(len, texts)))
        found = repeated_suffixes(np.ascontiguousarray(windows.T), first, end, least).T
        # All strings of a window that is there twice are repeated.
        column = np.arange(width)
        found |= (alike > 1)[:, None] & (column >= first[:, None]) & (column <= end[:, None] - least)
        begin, stop = _runs(np.pad(found, ((0, 0), (0, 1))).ravel())
        which = begin // (width + 1)
        shift = which * (width + 1) + least - ANCHOR
        return pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(pa.array(which)) for c in ("anchor", "around")]
            + [pa.array(begin - shift), pa.array(stop - 1 - shift)], ["anchor", "around", "first", "last"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                # Cut only between anchors; no anchor here has more windows than a collection may.
                anchor = batch.column("anchor").to_numpy()
                cuts = np.append(np.flatnonzero(np.append(
                    (held[-1].column("anchor")[-1].as_py() != anchor[0]) if held else False, anchor[1:] != anchor[:-1])),
                    len(anchor))
                cut = int(cuts[np.searchsorted(cuts, max(TOGETHER - size, 0))]) if size + len(anchor) > TOGETHER \
                    else len(anchor)
                if cut:
                    held.append(batch.slice(0, cut))
                    size += cut
                batch = batch.slice(cut)
                if batch.num_rows and held:
                    yield solve(held)
                    held, size = [], 0
        if held:
            yield solve(held)
    return run


def repeated_passages(docs: DataFrame, least: int = 400, largest_collection: int = LARGEST_COLLECTION,
                      work_dir: str | None = None) -> DataFrame:
    """``key, n_removed, n_spans, kept_sha256, kept`` for each text with a repeated string.

    ``key`` is ``xxhash64(text)``. ``kept`` is what is left of the text; a
    character that loses some of its bytes is lost.
    """
    spark = docs.sparkSession
    work = work_dir or fresh_dir(spark, "repeated_passages")

    def saved(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.xxhash64("text").alias("key"), "text").where(F.octet_length("text") >= least)

    def anchors(batch: pa.RecordBatch):
        for block in text_blocks(batch.column("text")):
            row, at, key, around = find_anchors(block, least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(block.first, block.rows).take(pa.array(row)), pa.array(at.astype(np.int32)),
                 pa.array(key.view(np.int64)), pa.array(around.view(np.int64))], ["key", "pos", "anchor", "around"])

    same, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    places = saved("places", texts.mapInArrow(map_batches(anchors), "key long, pos int, anchor long, around long")
                   .withColumn("kind", F.dense_rank().over(same.orderBy("around")))
                   .withColumn("alike", F.count(F.lit(1)).over(alike))
                   .withColumn("one", F.row_number().over(alike.orderBy("key", "pos")) == 1)
                   .withColumn("times", F.count(F.lit(1)).over(same)).withColumn("kinds", F.max("kind").over(same))
                   .where("times > 1").drop("kind", "times"))
    # Each different window is taken from one text.
    source = F.when(F.col("one"), F.struct("pos", "anchor", "around", "alike", "kinds"))
    by_text = places.groupBy("key").agg(F.collect_list(source).alias("places"))
    # One row for each different text with a repeated anchor; copies are read once.
    found = saved("texts", texts.join(by_text, "key").groupBy("key").agg(
        F.first("text").alias("text"), F.first("places").alias("places"), F.count(F.lit(1)).alias("copies")))

    def windows(batch: pa.RecordBatch):
        for first in range(0, batch.num_rows, 64):
            part, rows = batch.slice(first, 64), []
            for key, text, places in zip(*(part.column(c).to_pylist() for c in ("key", "text", "places"))):
                data = text.encode()
                for p in places:
                    begin = max(p["pos"] - least + ANCHOR, 0)
                    rows.append((p["anchor"], p["around"], p["alike"], p["kinds"], p["pos"] - begin, key, p["pos"],
                                 data[begin:p["pos"] + least]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == 7 else pa.int64()) for k, c in enumerate(zip(*rows))],
                    ["anchor", "around", "alike", "kinds", "left", "key", "pos", "window"])

    lined_up = found.where(F.size("places") > 0).select("key", "text", "places").mapInArrow(
        map_batches(windows), "anchor long, around long, alike long, kinds long, left long, key long, pos long, window binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    matched = lined_up.where(F.col("kinds") <= largest_collection).drop("key", "pos").repartition(parts, "anchor").sortWithinPartitions(
        "anchor").mapInArrow(_match_windows(least), "anchor long, around long, first long, last long")

    def strings(batch: pa.RecordBatch):
        names = ("anchor", "around", "alike", "key", "pos")
        for left, window, *same in zip(*(batch.column(c).to_pylist() for c in ("left", "window", *names))):
            string = string_hashes(np.frombuffer(window, np.uint8), (least,))[0].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(string), *(pa.array(np.full(len(string), v)) for v in same),
                 pa.array(np.arange(len(string)) - left)], ["string", *names, "first"])

    # Windows of one text overlap, so a string counts twice only if it begins at two places.
    place, equal = F.struct("key", F.col("pos") + F.col("first")), Window.partitionBy("string")
    counted = (lined_up.where(F.col("kinds") > largest_collection)
               .mapInArrow(map_batches(strings), "string long, anchor long, around long, alike long, key long, pos long, first long")
               .withColumn("twice", (F.min(place).over(equal) != F.max(place).over(equal)) | (F.max("alike").over(equal) > 1))
               .where("twice").select("anchor", "around", "first", F.col("first").alias("last")))
    spans = (places.join(matched.unionByName(counted), ["anchor", "around"])
             .select("key", F.struct((F.col("pos") + F.col("first")).alias("first"), (F.col("pos") + F.col("last")).alias("last"))
                     .alias("span")).groupBy("key").agg(F.collect_set("span").alias("spans")))

    def cut(batch: pa.RecordBatch):
        rows = []
        for key, text, copies, spans in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "copies", "spans"))):
            data = np.frombuffer(text.encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            for s in [{"first": 0, "last": len(data) - least}] if copies > 1 else spans or ():
                edges[s["first"]] += 1
                edges[s["last"] + least] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            if gone.any():
                kept = data[~gone].tobytes()
                rows.append((key, int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore")))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows)], ["key", "n_removed", "n_spans", "kept_sha256", "kept"])

    return saved("removed", found.select("key", "text", "copies").join(spans, "key", "left").mapInArrow(
        map_batches(cut), "key long, n_removed long, n_spans long, kept_sha256 string, kept string"))


def removal_report(docs: DataFrame, least: int = 400, work_dir: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``docs``."""
    removed = repeated_passages(docs, least, work_dir=work_dir).drop("kept")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.xxhash64("text").alias("key"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text.cast("binary"), 256).alias("whole")).join(removed, "key", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256")))


def without_repeats(docs: DataFrame, least: int = 400, work_dir: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars``, if there, set to what is left."""
    kept = repeated_passages(docs, least, work_dir=work_dir).select(F.col("key").alias("cut_key"), F.col("kept").alias("cut_text"))
    joined = docs.join(kept, F.xxhash64(docs["text"]) == F.col("cut_key"), "left")
    new = {"text": F.coalesce("cut_text", docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut_key").isNull(), docs["n_chars"]).otherwise(
            F.length("cut_text")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(new.get(c, docs[c]).alias(c) for c in docs.columns))
