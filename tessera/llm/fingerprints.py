"""Document fingerprints by I-Match over randomised lexicons.

The lexicon holds the terms of a band of inverse document frequency: neither
so common that they say nothing, nor so rare that a typing error makes one. A
document is reduced to its distinct terms in the lexicon, and each of several
randomised subsets of the lexicon gives a hash of the terms that it keeps.

A fixed subset would keep hundreds of terms of a long text and none of a short
one. So every randomised subset is nested: it is halved until halving it once
more would leave no term of the document. Documents that share most terms then
agree on many hashes, and others on none.

The share of documents of a lexicon term has a lower bound, which bounds the
lexicon whatever the size of the corpus. A text without a lexicon term uses all
its terms, and one without words the text itself, so every text has a
fingerprint, missing ones that of the empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.blocks import PUNCTUATION, find_words, mix, text_blocks

SUBSETS = 32
_ODD = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64)) | np.uint64(1)


def _distinct_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, number of rows, and the distinct (row, term) pairs in order of rows."""
    for block in text_blocks(texts):
        words, _ = find_words(block, between=PUNCTUATION, lower=True)
        # Terms keep 44 bits beside up to 2**20 rows, so that one plain sort finds distinct pairs.
        pairs = np.sort(words.row.astype(np.uint64) << np.uint64(44) | words.key >> np.uint64(20))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
        yield (block.first, block.rows, (pairs >> np.uint64(44)).astype(np.int64),
               pairs & np.uint64((1 << 44) - 1))


def build_lexicon(docs: DataFrame, rarest: float = 0.0005, commonest: float = 0.1) -> np.ndarray:
    """Terms found in a share of all documents between ``rarest`` and ``commonest``, sorted.

    In terms of inverse document frequency this is the band from ``ln(1/commonest)``
    to ``ln(1/rarest)``. Terms are counted within each task before the shuffle.
    The lexicon has at most (mean distinct terms of a document) / ``rarest`` entries.
    """
    def count(batches):
        held, size = [], 0

        def total():
            term, n = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return term, np.bincount(n, weights=np.concatenate([h[1] for h in held])).astype(np.int64)

        for batch in batches:
            for _, _, _, term in _distinct_terms(batch.column("text")):
                held.append((term, np.ones(len(term))))
                size += len(term)
                if size > 1 << 21:
                    held = [total()]
                    size = 0
        if held:
            term, n = total()
            for k in range(0, len(term), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term[k:k + (1 << 16)].astype(np.int64)), pa.array(n[k:k + (1 << 16)])], ["term", "n"])

    rows = docs.count()
    terms = (docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .where(F.col("n").between(max(2.0, rarest * rows), max(2.0, commonest * rows))).select("term").toPandas())
    return np.sort(terms["term"].to_numpy(np.uint64))


def fingerprints(texts: list[str] | pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``SUBSETS`` 16-bit hashes for each text."""
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    out = np.zeros((len(texts), SUBSETS), np.uint16)
    for first, rows, row, term in _distinct_terms(texts):
        known = np.zeros(len(term), bool)
        if len(lexicon) and len(term):
            known = lexicon[np.minimum(np.searchsorted(lexicon, term), len(lexicon) - 1)] == term
        known |= ~(np.bincount(row[known], minlength=rows) > 0)[row]
        row, term = row[known], mix(term[known])
        heads = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
        sizes = np.diff(np.append(heads, len(row)))
        for k in range(SUBSETS if len(row) else 0):
            draw = term * _ODD[k]
            # The subset at the last halving that still keeps a term: draws below the next power of two.
            least = np.minimum.reduceat(draw, heads)
            top = np.exp2(np.floor(np.log2(least.astype(float) + 1)) + 1)
            kept = draw < np.repeat(top, sizes)
            held = np.add.reduceat(np.where(kept, mix(draw), np.uint64(0)), heads)
            out[first + row[heads], k] = (mix(held) >> np.uint64(48)).astype(np.uint16)
        for k in np.setdiff1d(np.arange(rows), row):
            text = (texts[first + int(k)].as_py() or "").encode()
            out[first + k] = np.frombuffer(hashlib.shake_128(text).digest(2 * SUBSETS), np.uint16)
    return out


def as_text(prints: np.ndarray) -> list[str]:
    """Each fingerprint in hexadecimal."""
    digits = prints.astype(">u2").tobytes().hex()
    return [digits[k:k + 4 * SUBSETS] for k in range(0, len(digits), 4 * SUBSETS)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the subsets on which two fingerprints agree."""
    return (a == b).mean(1)


def in_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in ranges of ids: each partition holds whole ranges, in order.

    ``part`` numbers the ranges. The last row of each has ``guest`` set and
    repeats the first of the next range (of the first range, for the last), so
    that every document meets its successor without a sort in one task. Missing
    ids come last; rows of equal id are ordered by their text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds and the first id of each range: a number of rows bounded by the number of partitions.
    at = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan"))).alias("_at")
    ids = docs.select("doc_id", at)
    named = ids.where("doc_id is not null")
    bounds = sorted(set(named.approxQuantile("_at", [k / parts for k in range(1, parts)], 0.2 / parts))) or [0.0]
    cut = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="_at", outputCol="_part",
                     handleInvalid="keep")
    around = Window.partitionBy(F.lit(0)).orderBy("_part")
    heads = cut.transform(ids).groupBy("_part").agg(F.min("doc_id").alias("_head"))
    heads = heads.select("_part", "_head", F.coalesce(
        F.lag("_part").over(around), F.max("_part").over(Window.partitionBy(F.lit(0)))).alias("_before"))
    rows = cut.transform(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), at)).join(F.broadcast(heads), "_part")
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("part"), F.lit(True).alias("guest"))
    return (rows.withColumn("_place", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("_head")), F.array(own, guest))
                                                .otherwise(F.array(own))))
            .select("_place.part", "_place.guest", "doc_id", "text")
            .repartition(parts, "part").sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_last(), "text"))


def fingerprint_edits(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Fingerprint each text, and the same text with its second half replaced.

    The last ``floor(n_chars / 2)`` code points make way for as many (or all)
    from the start of the next document, the first following the last. Gives
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, the last two being the likeness of the text's
    fingerprint to that of the edited text and of the next document.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema["doc_id"].dataType

    def run(batches):
        part, held, guest_seen = None, None, False
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                columns = (batch.slice(first, 256).column(c).to_pylist() for c in ("part", "guest", "doc_id", "text"))
                now = []
                for new_part, guest, doc_id, text in zip(*columns):
                    if new_part != part:
                        part, held, guest_seen = new_part, None, False
                    if held is not None and not guest_seen:
                        now.append((*held, text))
                    guest_seen |= guest
                    held = (doc_id, text)
                if now:
                    yield describe(*zip(*now))

    def describe(ids, texts, following):
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
        # A text is the following one of the row before it; only range ends repeat one.
        chain = [texts[0], *following] if all(a is b for a, b in zip(texts[1:], following)) else [*texts, *following]
        prints = fingerprints(chain, lexicon)
        own, after = (prints[:-1], prints[1:]) if len(chain) == len(texts) + 1 else np.split(prints, 2)
        changed = fingerprints(edited, lexicon)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, FROM_SPARK[kind.typeName()]), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(as_text(own)),
             pa.array(as_text(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, after))], names)

    return in_order(docs).mapInArrow(
        run, f"doc_id {kind.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


#: Integer ids of documents, as Spark and Arrow name them.
FROM_SPARK = {"long": pa.int64(), "integer": pa.int32(), "short": pa.int16(), "byte": pa.int8()}
