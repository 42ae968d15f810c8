"""Score documents by the difference of two language models.

A target model, counted on trusted documents, and a background model, counted
on the whole corpus, are interpolated word bigram models with one vocabulary
and the same smoothing. A document's score is the mean over its words of the
background loss minus the target loss: above 0, the document reads more like
the trusted ones than like the corpus.

Every word and every word pair counts, however rare. A document's own words are
taken out of both models while it is scored; otherwise its rare words would
only tell whether the document itself is a trusted one.

Documents are dealt into chunks by a hash of their id. Each chunk sends the
counts of its distinct words and pairs to groups of entries, where they are
added up, and gets back the corpus counts of just these entries. So no task
holds the whole model, and a frequent entry is one number for each chunk, not
for each document. With many chunks this goes in levels: some chunks add up their
counts first, each of their groups sends its sums on like a chunk, and the corpus
counts come back the same way. So each task sends a bounded number of rows, however
large the corpus. Missing or empty texts score 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import find_words, mix, per_row, text_blocks
from tessera.session import fresh_dir

CHUNK_BYTES = 1 << 23
#: So many tasks at most add up their counts at a time, in as many groups of entries.
FAN = 256
#: Added to each word's count in the corpus; the target model adds the same share of its size.
UNSEEN = 0.5
_STEP = np.uint64(0x9E3779B97F4A7C15)
SIZES = ("vocabulary", "n_words", "n_trusted_words")
COUNTS = ("block long, place long, to_block long, to_place long, part long, size long, gaps binary, n binary, "
          "n_trusted binary")
TOTALS = ("block long, place long, part long, size long, n binary, n_trusted binary, vocabulary double, n_words double, "
          "n_trusted_words double")


class Level(NamedTuple):
    """One level of adding up: hashes come in ``ranges`` ranges, which are cut into ``parts`` each;
    ``fan`` senders meet."""

    ranges: int
    parts: int
    fan: int


class Chunk(NamedTuple):
    """Texts of a chunk: ids, which are trusted, each word's row, whether it has a word before it, and entries.

    ``entries`` are the sorted distinct hashes, even for words and odd for
    pairs; ``at`` has the entry of each word, then that of each pair.
    """

    doc_id: pa.ChunkedArray
    trusted: np.ndarray
    row: np.ndarray
    follows: np.ndarray
    entries: np.ndarray
    at: np.ndarray


def _read_chunk(table: pa.Table) -> Chunk:
    docs, good = table.filter(pc.invert(table["is_label"])), table.filter(table["is_label"])["doc_id"]
    trusted = pc.is_in(docs["doc_id"], value_set=good.combine_chunks()).to_numpy().astype(bool)
    keys, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for block in text_blocks(docs["text"]) if docs.num_rows else ():
        words, _ = find_words(block, lower=True)
        keys.append(words.key)
        rows.append(words.row + block.first)
    key, row = np.concatenate(keys), np.concatenate(rows)
    follows = np.append(False, row[1:] == row[:-1])[:len(row)]
    pair = mix(key[:-1] * _STEP + key[1:])[follows[1:]]
    entries, at = np.unique(np.concatenate([key & ~np.uint64(1), pair | np.uint64(1)]), return_inverse=True)
    return Chunk(docs["doc_id"], trusted, row, follows, entries, at)


def _pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Compress each stretch of 64-bit integers, first bytes together, then second bytes, and so on."""
    parts = (values[a:b].astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(ends[:-1], ends[1:]))
    return pa.array([pa.compress(x, codec="zstd", asbytes=True) if x else b"" for x in parts], pa.binary())


def _unpack(column: pa.ChunkedArray, sizes: np.ndarray) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(x.as_buffer(), 8 * int(n), codec="zstd"), np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0]
            if n else np.empty(0, np.int64) for x, n in zip(column, sizes)]


def _send(level: Level, block: int, place: int, entries: np.ndarray, n: np.ndarray, trusted: np.ndarray) -> pa.Table:
    """Counts of the hash range ``place``, cut into parts; a row for every part, also an empty one."""
    parts = level.parts
    limits = np.array([((place * parts + k) << 64) // (level.ranges * parts) for k in range(1, parts)], np.uint64)
    ends = np.concatenate([[0], np.searchsorted(entries, limits), [len(entries)]])
    # Gaps between sorted hashes have fewer bytes than the hashes.
    gaps = np.diff(entries, prepend=np.uint64(0)).view(np.int64)
    firsts = ends[:-1][np.diff(ends) > 0]
    gaps[firsts] = entries[firsts].view(np.int64)
    same = {"block": block, "place": place, "to_block": block // level.fan}
    return pa.table({c: pa.array(np.full(parts, v, np.int64)) for c, v in same.items()} | {
        "to_place": pa.array(place * parts + np.arange(parts)), "part": pa.array(np.arange(parts)),
        "size": pa.array(np.diff(ends)), "gaps": _pack(gaps, ends), "n": _pack(n, ends), "n_trusted": _pack(trusted, ends)})


def _count_chunk(level: Level):
    def run(table: pa.Table) -> pa.Table:
        chunk = _read_chunk(table)
        size = len(chunk.entries)
        row = np.concatenate([chunk.row, chunk.row[chunk.follows]])
        n, trusted = (np.bincount(at, minlength=size) for at in (chunk.at, chunk.at[chunk.trusted[row]]))
        return _send(level, table["chunk"][0].as_py(), 0, chunk.entries, n, trusted)
    return run


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct entries of all rows, and the place among them of each row's entries."""
    gaps = _unpack(table["gaps"], table["size"].to_numpy())
    return np.unique(np.concatenate([np.cumsum(x) for x in gaps]).view(np.uint64), return_inverse=True)


def _sums(table: pa.Table, entries: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    return [np.bincount(at, weights=np.concatenate(_unpack(table[c], table["size"].to_numpy())), minlength=len(entries))
            for c in ("n", "n_trusted")]


def _answer(table: pa.Table, at: np.ndarray, totals: list[np.ndarray], sizes: dict[str, float]) -> pa.Table:
    """Each sender's counts replaced by those of the corpus."""
    ends = np.append(0, np.cumsum(table["size"].to_numpy()))
    return pa.table({c: table[c] for c in ("block", "place", "part", "size")} |
                    {c: _pack(total[at], ends) for c, total in zip(("n", "n_trusted"), totals)} |
                    {c: pa.array(np.full(table.num_rows, v)) for c, v in sizes.items()})


def _add_up(table: pa.Table) -> pa.Table:
    """Corpus counts of a range, with its numbers of different words, words and trusted words."""
    entries, at = _received(table)
    totals, word = _sums(table, entries, at), entries & np.uint64(1) == 0
    return _answer(table, at, totals, dict(zip(SIZES, (float(word.sum()), *(float(t[word].sum()) for t in totals)))))


def _send_on(level: Level):
    """Sums of the senders that met here, sent on as one sender."""
    def run(table: pa.Table) -> pa.Table:
        entries, at = _received(table)
        return _send(level, table["to_block"][0].as_py(), table["to_place"][0].as_py(), entries, *_sums(table, entries, at))
    return run


def _hand_down(table: pa.Table, above: pa.Table) -> pa.Table:
    _, at = _received(table)
    above = above.sort_by("part")
    totals = [np.concatenate(_unpack(above[c], above["size"].to_numpy())) for c in ("n", "n_trusted")]
    return _answer(table, at, totals, {c: pc.sum(above[c]).as_py() for c in SIZES})


def _corpus_counts(counts: DataFrame, levels: list[Level], work: str | None) -> DataFrame:
    """For each row of ``counts``, the corpus counts of the same entries."""
    receiver = counts.groupBy("to_block", "to_place")
    if not levels:
        return receiver.applyInArrow(_add_up, TOTALS)
    path = f"{work}/level-{len(levels)}"  # read twice: on the way up and on the way down
    receiver.applyInArrow(_send_on(levels[0]), COUNTS).write.parquet(path)
    above = _corpus_counts(counts.sparkSession.read.parquet(path), levels[1:], work)
    return receiver.cogroup(above.groupBy("block", "place")).applyInArrow(_hand_down, TOTALS)


def _losses(chunk: Chunk, own: np.ndarray, count: np.ndarray, size: np.ndarray, vocabulary: float,
            unseen: float) -> np.ndarray:
    """Loss of each word in one model: ``count`` by entry and ``size`` by row, less what the row itself has."""
    n = np.maximum(count[chunk.at] - own, 0)
    words, pairs = n[:len(chunk.row)], n[len(chunk.row):]
    chance = (words + unseen) / (size[chunk.row] + unseen * vocabulary)
    before = words[:-1][chunk.follows[1:]]
    chance[chunk.follows] = 0.5 * chance[chunk.follows] + 0.5 * np.minimum(pairs / (before + unseen), 1)
    return -np.log(chance)


def _score_chunk(texts: pa.Table, totals: pa.Table) -> pa.Table:
    chunk, totals = _read_chunk(texts), totals.sort_by("part")
    rows, words = len(chunk.trusted), len(chunk.row)
    row = np.concatenate([chunk.row, chunk.row[chunk.follows]])
    _, at, times = np.unique(row * max(len(chunk.entries), 1) + chunk.at, return_inverse=True, return_counts=True)
    own, n = times[at], per_row(rows, chunk.row)
    vocabulary, everything, trusted = (pc.sum(totals[c]).as_py() or 0.0 for c in ("vocabulary", "n_words", "n_trusted_words"))
    share = max(trusted, 1.0) / max(everything, 1.0)
    count = {c: np.concatenate([np.empty(0, np.int64), *_unpack(totals[c], totals["size"].to_numpy())]) for c in ("n", "n_trusted")}
    loss = (_losses(chunk, own * chunk.trusted[row], count["n_trusted"], trusted - n * chunk.trusted, vocabulary, UNSEEN * share),
            _losses(chunk, own, count["n"], everything - n, vocabulary, UNSEEN)) if words else (np.empty(0),) * 2
    target, background = (per_row(rows, chunk.row, x) / np.maximum(n, 1) for x in loss)
    return pa.table({"doc_id": chunk.doc_id, "n_words": pa.array(n.astype(np.int64)), "target_loss": pa.array(target),
                     "background_loss": pa.array(background), "score": pa.array(background - target)})


def score_documents(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                    chunk_bytes: int = CHUNK_BYTES, fan: int = FAN) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for each row; losses in nats a word.

    Trusted are all documents that have a ``usable`` label with a ``quality`` of 1.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1
    good = labels.where(F.lit(True) if usable is None else usable).where("quality = 1 and doc_id is not null")
    good = good.select(F.col("doc_id").cast(kind)).distinct()
    rows = docs.select("doc_id", "text", F.lit(False).alias("is_label")).unionByName(
        good.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_label")))
    # Rows without an id are dealt by their text; a label meets the documents of its id.
    dealt = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = rows.select(F.pmod(dealt, F.lit(chunks)).alias("chunk"), "doc_id", "text", "is_label")
    levels, ranges, senders = [], 1, chunks
    while not levels or senders > 1:
        levels.append(Level(ranges, min(fan, senders), fan))
        ranges, senders = ranges * levels[-1].parts, -(-senders // fan)
    counts = rows.groupBy("chunk").applyInArrow(_count_chunk(levels[0]), COUNTS)
    work = None
    if len(levels) > 1:
        work = fresh_dir(docs.sparkSession, "language_models")
        counts.write.parquet(f"{work}/chunks")
        counts = docs.sparkSession.read.parquet(f"{work}/chunks")
    totals = _corpus_counts(counts, levels[1:], work)
    return rows.groupBy("chunk").cogroup(totals.groupBy("block")).applyInArrow(
        _score_chunk, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double")
