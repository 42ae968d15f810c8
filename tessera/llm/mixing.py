"""Mix sources to target weights by weighted sampling without replacement.

Sources share the words of the corpus in proportion to their weights, but none
may exceed a few times its own size; what a full source cannot take goes to the
others. A source's target is filled with complete passes over its documents
first. What is left of it goes to documents in the order of their
Efraimidis-Spirakis keys ``-ln(u) / quality``, with ``u`` a hash of the
document: better documents tend to come earlier, and a rerun takes the same.

Everything is DataFrame functions. Running totals are taken in two steps, over
ranges of keys and then within a range, so no source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
KEY_RANGES = 4096


def text_quality(text: Column) -> Column:
    """A weight between 0.05 and 1 that falls with the share of markup-like characters."""
    share = F.regexp_count(text, F.lit("[#*$%&|<>!]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(F.pow(1 - share, F.lit(4.0)), F.lit(1.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    ``weights`` repeat over the sources in code point order, a missing source
    last. The level at which targets ``min(most_passes * size, level * weight)``
    add up to the total size is found from running sums over the sources,
    ordered by the level at which each is full.
    """
    # One row per source: these windows see no documents.
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    full_first = Window.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(0))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("full_at", most_passes * F.col("source_size") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everyone)
                                  - F.coalesce(most_passes * F.sum("source_size").over(before), F.lit(0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level")))
                        .over(everyone)["level"])
            .withColumn("target", F.least(most_passes * F.col("source_size"), F.col("level") * F.col("weight"))
                        .cast("double"))
            .select("source", "source_size", "target"))


def _shares(docs: DataFrame, keep: list[str], quality: Column | None = None, seed: int = 17) -> DataFrame:
    """The columns ``keep`` as ``kept_<name>`` with ``size, source_size, target, passes, copies``."""
    text, quality = F.col("text"), text_quality(F.col("text")) if quality is None else quality
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text), 11) + 0.5) / F.lit(float(1 << 53))
    rows = docs.select(*(F.col(c).alias(f"kept_{c}") for c in keep), F.col("source").alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       (-F.log(u) / quality).alias("key"))
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))
    # Sizes are added up once, per source and range of keys; both totals below come from that.
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    t = targets.withColumnRenamed("source", "of")
    plan = ranges.join(t, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("range").alias("at"), "range_start", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "size", *(f"kept_{c}" for c in keep[:1]))
    size, whole = F.col("size"), F.col("source_size")
    passes = F.coalesce(F.floor(F.round("target") / F.when(whole > 0, whole)), F.lit(0)).cast("long")
    start = F.col("range_start") + F.col("running") - size
    rest = F.round("target").cast("long") - F.col("passes") * whole - start
    once_more = F.when(size == 0, F.col("passes") == 0).otherwise((rest > 0) & (2 * rest >= size))
    return (rows.withColumn("running", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .withColumn("passes", passes).withColumn("copies", F.col("passes") + once_more.cast("long")))


def mix_sources(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), quality: Column | None = None,
                seed: int = 17) -> DataFrame:
    """The columns ``keep`` with ``size, source_size, target, passes, taken`` for each document.

    ``size`` is the number of words. ``taken`` counts the words that the mix
    takes of the document: ``passes`` complete copies and, in the last
    incomplete pass, one more or none. The document on the boundary is taken
    whole or left out, whichever ends nearer the target. A missing text has size
    0; documents without a source form a source of their own.
    """
    return _shares(docs, list(keep), quality, seed).select(
        *(F.col(f"kept_{c}").alias(c) for c in keep), "size", "source_size", "target", "passes",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, with one row for each copy taken.

    Texts stay whole. Documents without words cost nothing and are kept.
    """
    columns = docs.columns
    shares = _shares(docs, ["doc_id", *(c for c in columns if c != "doc_id")])
    copies = shares.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return copies.select(*(F.col(f"kept_{c}").alias(c) for c in columns))
