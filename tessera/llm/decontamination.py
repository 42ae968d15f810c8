"""Find and remove benchmark passages in training texts.

Every ten consecutive words of a benchmark item form a window; an item with
fewer words is one window as a whole. Windows are keyed by a hash and sent to
all tasks. A scan of each text looks up the hash of the words at every position
and compares the words themselves where a hash is found, so a hit is always a
true one. Words are runs of letters, digits and characters beyond ASCII; only
A-Z are folded.

Everything is DataFrame functions. Only windows are broadcast, at most
``MOST_WINDOWS`` at a time: a larger benchmark takes one scan for each such part.

Missing and empty texts have no words: such an item occurs nowhere, such a
document is clean. Repeated rows are reported and cleaned one by one, also
without an id. Items that share an id count as one.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
MOST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text in order, A-Z folded to lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, f"[{GAP}]+"), "")


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Each distinct window of ``items(item_id, text)`` once: ``key, window`` and the ``items`` it is from."""
    item = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))
    return (item.where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("at"))
            .groupBy(F.slice("w", F.col("at"), size).alias("window")).agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("window").alias("key"), "window", "items"))


def _scan(docs: DataFrame, windows: DataFrame, sizes: list[int], first: bool) -> DataFrame:
    """One row for each window found in a text and, in the ``first`` scan, one at position 0 for the text itself."""
    text = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    each, k = len(sizes), F.col("k")
    places = text.select("doc_id", "text_key", "w", F.explode(F.sequence(F.lit(0), F.size("w") * each)).alias("k"))
    at = F.floor((k + (each - 1)) / each).cast("int")
    length = F.element_at(F.array(*map(F.lit, sizes)), (F.pmod(k - 1, F.lit(each)) + 1).cast("int"))
    places = places.select("doc_id", "text_key", at.alias("at"), F.when(k == 0, F.size("w")).alias("n_words"),
                           F.when(k > 0, F.slice("w", F.greatest(at, F.lit(1)), length)).alias("here"))
    known = F.broadcast(windows)
    found = places.join(known, (F.xxhash64("here") == F.col("key")) & (F.col("here") == F.col("window")), "left")
    return found.where(F.col("key").isNotNull() | (F.lit(first) & (F.col("at") == 0))).select(
        "doc_id", "text_key", "n_words", "items",
        F.when(F.col("key").isNotNull(), F.struct("at", (F.col("at") + F.size("window")).alias("end"))).alias("hit"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Benchmark windows in ``docs(doc_id, text)``, one row for each different pair of id and text.

    ``copies`` rows hold that text of ``n_words`` words. ``hits`` lists where
    windows begin and end (words count from 1, the end is the word after), sorted;
    ``items`` are the ids of the items they are from, sorted as strings.
    """
    windows = item_windows(items, size).persist()
    sizes = [r["n"] for r in windows.groupBy(F.size("window").alias("n")).agg(F.count(F.lit(1))).collect()] or [size]
    parts = max(1, math.ceil(windows.count() / MOST_WINDOWS))
    rows = None
    for part in range(parts):
        some = windows.where(F.pmod("key", F.lit(parts)) == part)
        scanned = _scan(docs, some, sizes, first=part == 0)
        rows = scanned if rows is None else rows.unionByName(scanned)
    return (rows.groupBy("doc_id", "text_key")
            .agg(F.count("n_words").alias("copies"), F.max("n_words").alias("n_words"),
                 F.array_sort(F.collect_set("hit")).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def _covered(hits: Column) -> Column:
    """How many words lie in at least one of the sorted ``hits``."""
    def add(seen, hit):
        return F.struct(F.greatest(seen["end"], hit["end"]).alias("end"),
                        (seen["n"] + F.greatest(hit["end"] - F.greatest(seen["end"], hit["at"]), F.lit(0))).alias("n"))
    return F.aggregate(hits, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda seen: seen["n"])


def leak_report(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside benchmark windows, ``n_items`` found and a digest of their ids."""
    found = find_leaks(docs, items, size)
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), _covered(F.col("hits")).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop("col")


def without_leaks(docs: DataFrame, items: DataFrame, size: int = 10, whole: bool = False) -> DataFrame:
    """``docs`` without the words inside benchmark windows or, if ``whole``, without the documents that hold any.

    A word that goes takes the gap behind it along. ``n_chars``, where there is
    such a column, follows the text; all other columns stay.
    """
    leaks = find_leaks(docs, items, size).where(F.size("hits") > 0).select(
        F.col("doc_id").alias("leaky_id"), F.col("text_key"), F.col("hits"))
    row = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("leaky_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    if whole:
        return row.join(leaks, same, "left_anti").select("row.*")
    text = F.col("row.text")
    tokens = F.regexp_extract_all(text, F.lit(f"[^{GAP}]+[{GAP}]*"), F.lit(0))
    gone = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["end"] - 1)))
    kept = F.array_except(F.sequence(F.lit(1), F.size("tokens")), gone)
    cleaned = F.concat(F.regexp_extract(text, f"^[{GAP}]*", 0),
                       F.array_join(F.transform(kept, lambda k: F.element_at("tokens", k)), ""))
    joined = (row.join(leaks, same, "left").withColumn("tokens", F.when(F.col("hits").isNotNull(), tokens))
              .withColumn("cleaned", F.when(F.col("hits").isNull(), text).otherwise(cleaned)))
    new = {"text": F.col("cleaned"),
           "n_chars": F.when(F.col("hits").isNull(), F.col("row.n_chars")).otherwise(F.length("cleaned"))
           if "n_chars" in docs.columns else None}
    return joined.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"row.{c}") for c in docs.columns))
