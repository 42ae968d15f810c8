"""Phrases of two to four words that occur together more often than their parts suggest, by language.

Scans of the texts find and count them:

1. Pairs of neighbouring words are counted by hash. A pair that is too rare
   rules out every phrase around it; the others set bits in a bitmap of fixed size.
2. Pairs, and runs of three words whose pairs both have their bit, are counted.
   The frequent runs of three set bits in a second bitmap.
3. Runs of four words are counted if both their runs of three have a bit. The
   frequent runs of all lengths are the candidates.
4. Single words are counted; those of candidates are as frequent as these. All parts of all candidates have
   their counts then, so that these are scored and ranked as a table like any other.
5. The best of each language form a double-array trie, sent to all tasks. The
   states of all positions of a text advance together, word by word, and the
   states reached are counted and spelt out.

The number of candidates grows with the texts, that of the best does not, so the
texts are scanned equally often at any size. Only if more than ``MOST_PHRASES`` tie
for the last rank are they sent in parts. Words are recognised by 64-bit hashes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.blocks import BLOCK_BYTES, Words, find_words, map_batches, mix, text_blocks
from tessera.session import fresh_dir
from tessera.sources.text import snapshot

BLANK = np.isin(np.arange(256), [0x20, 0x09])
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
TRIE_BLOCK = 1 << 20  # larger than usual, as all states of the trie are counted once per block
OUT_ROWS = 500_000
LONGEST = 4
MOST_PHRASES = 500_000
BITMAP_BITS = 27
PAIR_HASH_BITS = 40
WORDS = [f"w{k}" for k in range(LONGEST)]


def _blocks(batch: pa.RecordBatch, most: int = BLOCK_BYTES):
    """Blocks of a batch with columns lang and text: lower-case bytes, language of each row, the words (their
    keys differ between languages), and whether the next word follows in the same piece of text."""
    langs = batch["lang"].to_pylist()
    known = {lang: np.frombuffer(lang.encode()[:8].ljust(8, b"\0"), np.uint64)[0] + np.uint64(len(lang)) for lang in set(langs)}
    salt = mix(np.array([known[lang] for lang in langs], np.uint64))
    for block in text_blocks(batch["text"], most):
        words, _ = find_words(block, BLANK | BREAK, lower=True)
        if len(words.key):
            words = words._replace(key=mix(words.key + salt[block.first + words.row]))
            piece = np.cumsum(BREAK[block.data], dtype=np.int64)[words.start]
            yield block, langs, words, np.append((np.diff(words.row) == 0) & (np.diff(piece) == 0), False)


def _extended(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of runs of words that go on by one more word."""
    return mix(run * np.uint64(0x9E3779B97F4A7C15) + word)


def _tables(columns: list[np.ndarray], names: list[str]):
    for k in range(0, len(columns[0]), OUT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[k:k + OUT_ROWS]) for c in columns], names=names)


def _count_pairs(batch: pa.RecordBatch):
    fewer = np.uint64((1 << PAIR_HASH_BITS) - 1)
    pairs = [_extended(words.key[:-1], words.key[1:])[joined[:-1]] & fewer for _, _, words, joined in _blocks(batch)]
    key = np.concatenate([np.empty(0, np.uint64), *pairs])
    del pairs
    key.sort()
    ends = np.flatnonzero(np.append(key[1:] != key[:-1], len(key) > 0))
    yield from _tables([key[ends].view(np.int64), np.diff(ends, prepend=-1)], ["run", "n"])


def _bitmap(runs: DataFrame) -> np.ndarray:
    """A bitmap of the column ``run``: its low bits are the place of the bit."""
    place = F.col("run").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).alias("p")
    bits = (runs.select(place).groupBy(F.shiftright("p", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits"))).toArrow()
    out = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    out[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint64)


def _has_bit(bitmap: np.ndarray, run: np.ndarray) -> np.ndarray:
    place = run & np.uint64((1 << BITMAP_BITS) - 1)
    return bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def _triple_keys(batch: pa.RecordBatch):
    a, b, c = (batch[w].to_numpy().view(np.uint64) for w in WORDS[:3])
    yield from _tables([_extended(_extended(a, b), c).view(np.int64)], ["run"])


def _counted_rows(found: list[np.ndarray]):
    """Each different row of word hashes once, with how often it occurs."""
    rows = np.concatenate(found)
    whole = rows[:, 0].copy()
    for k in range(1, LONGEST):
        whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    _, first, n = np.unique(whole, return_index=True, return_counts=True)
    yield from _tables([*rows[first].view(np.int64).T.copy(), n], [*WORDS, "n"])


def _count_runs(bits, known: int, sizes: tuple[int, ...]):
    """Count runs of ``sizes`` words in which every run of ``known`` words has its bit."""
    def run(batch):
        found, held = [], 0
        for _, _, words, joined in _blocks(batch):
            at = np.flatnonzero(joined)
            key = _extended(words.key[at], words.key[at + 1])
            for size in range(3, known + 1):
                more = joined[at + size - 2]
                at, key = at[more], _extended(key[more], words.key[at[more] + size - 1])
            at = at[_has_bit(bits.value, key)]
            good = np.zeros(len(joined) + LONGEST, bool)
            good[at] = True
            for size in range(known, max(sizes) + 1):
                at = at[good[at + size - known]]
                if size in sizes:
                    rows = np.zeros((len(at), LONGEST), np.uint64)
                    for k in range(size):
                        rows[:, k] = words.key[at + k]
                    found.append(rows)
                    held += len(rows)
            if held > OUT_ROWS:
                yield from _counted_rows(found)
                found, held = [], 0
        if held:
            yield from _counted_rows(found)
    return map_batches(run)


def _counted_words(langs: list[str], keys: list[np.ndarray], rows: list[np.ndarray]) -> pa.RecordBatch:
    key, first, n = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
    of = pa.array([langs[row] for row in np.concatenate(rows)[first].tolist()], pa.string())
    return pa.RecordBatch.from_arrays([of, pa.array(key.view(np.int64)), pa.array(n)], names=["lang", "word", "n"])


def _count_words(batch: pa.RecordBatch):
    """Count words, about a million at a time; a word's key belongs to one language."""
    keys, rows, held, langs = [], [], 0, batch["lang"].to_pylist()
    for block, _, words, _ in _blocks(batch):
        keys.append(words.key)
        rows.append(block.first + words.row)
        held += len(words.key)
        if held > 2 * OUT_ROWS:
            yield _counted_words(langs, keys, rows)
            keys, rows, held = [], [], 0
    if held:
        yield _counted_words(langs, keys, rows)


class Trie(NamedTuple):
    """A double-array trie over words, each spelt as three digits of eight bits.

    State ``s`` and digit ``c`` lead to ``t = base[s] ^ c`` if ``check[t] == s``.
    """

    vocabulary: np.ndarray
    base: np.ndarray
    check: np.ndarray


def _digits(code: np.ndarray) -> np.ndarray:
    return np.stack([code >> 16, code >> 8 & 255, code & 255], axis=-1)


def _placed(parent: np.ndarray, digit: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Room for all edges: the base of each parent, the slot of each edge, and the number of slots.

    Parents with many children get 256 slots of their own. All others try random
    bases, large families first; one settles when none of its slots is taken.
    """
    n = np.bincount(parent, minlength=nodes)
    first = np.concatenate([[0], np.cumsum(n)])
    base = np.zeros(nodes, np.int64)
    own = np.flatnonzero(n >= 24)
    shared = max(1, 2 * int(n[n < 24].sum()) // 256 + 1)
    taken = np.zeros(shared * 256, bool)
    taken[0] = True  # the root
    random = np.random.default_rng(1)
    for size in range(23, 0, -1):
        left = np.flatnonzero(n == size)
        for _ in range(60):
            if not len(left):
                break
            tries = random.integers(0, len(taken), len(left))
            slots = tries[:, None] ^ digit[first[left][:, None] + np.arange(size)]
            owner = np.full(len(taken), -1)
            owner[slots] = np.arange(len(left))[:, None]
            fits = ((owner[slots] == np.arange(len(left))[:, None]) & ~taken[slots]).all(axis=1)
            base[left[fits]] = tries[fits]
            taken[slots[fits]] = True
            left = left[~fits]
        own = np.append(own, left)
    base[own] = (shared + np.arange(len(own))) * 256
    return base, base[parent] ^ digit, (shared + len(own)) * 256


def build_trie(phrases: np.ndarray) -> Trie:
    """A trie of phrases, one row of word hashes each, 0 behind the last word."""
    vocabulary = np.union1d(np.zeros(1, np.uint64), phrases)
    spelt = _digits(np.searchsorted(vocabulary, phrases)).reshape(len(phrases), 3 * LONGEST)
    present = np.repeat(phrases > 0, 3, axis=1)
    node, nodes, parents, digits = np.zeros(len(phrases), np.int64), 1, [], []
    for k in range(spelt.shape[1]):
        rows = np.flatnonzero(present[:, k])
        edges, child = np.unique(node[rows] * 256 + spelt[rows, k], return_inverse=True)
        node[rows] = nodes + child
        parents.append(edges // 256)
        digits.append(edges % 256)
        nodes += len(edges)
    parent, digit = np.concatenate(parents), np.concatenate(digits)
    base_of, slot, size = _placed(parent, digit, nodes)  # edges come in the order of their parents
    at = np.concatenate([[0], slot])  # the slot of each node; node k + 1 is at the end of edge k
    base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    base[at] = base_of
    check[slot] = at[parent]
    return Trie(vocabulary, base, check)


def walk(trie: Trie, keys: np.ndarray, joined: np.ndarray):
    """Advance the states of all positions word by word: for each length, the positions still alive and their states."""
    code = np.searchsorted(trie.vocabulary, keys)
    code[code == len(trie.vocabulary)] = 0
    known = trie.vocabulary[code] == keys
    digits = _digits(code)
    at = np.flatnonzero(known)
    state = np.zeros(len(at), np.int64)
    for size in range(1, LONGEST + 1):
        for k in range(3):
            slot = trie.base[state] ^ digits[at + size - 1, k]
            alive = trie.check[slot] == state
            at, state = at[alive], slot[alive]
        yield size, at, state
        more = joined[at + size - 1]
        at, state = at[more], state[more]
        more = known[at + size]
        at, state = at[more], state[more]


def _count_phrases(trie, totals: bool):
    """Count the trie's phrases over a whole partition; with ``totals`` also all words, as the empty phrase."""
    def run(batches):
        t = trie.value
        counts, text, words_of = np.zeros(len(t.base), np.int64), {}, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            for block, langs, words, joined in _blocks(batch, TRIE_BLOCK):
                for row, n in zip(*np.unique(words.row, return_counts=True)):
                    lang = langs[block.first + row]
                    words_of[lang] = words_of.get(lang, 0) + int(n)
                raw = block.data.tobytes().lower()
                for size, at, state in walk(t, words.key, joined):
                    here = np.bincount(state, minlength=len(counts))
                    new = (counts[state] == 0).nonzero()[0]
                    fresh, first = np.unique(state[new], return_index=True)
                    at = at[new[first]]
                    last = at + size - 1
                    keys = words.key.view(np.int64)[at[:, None] + np.arange(size)].tolist()
                    for s, a, b, row, key in zip(fresh.tolist(), words.start[at].tolist(), (words.start[last] + words.size[last]).tolist(),
                                                 words.row[at].tolist(), keys):
                        text[s] = (langs[block.first + row], key, b" ".join(raw[a:b].split()).decode("utf-8", "replace"))
                    counts += here
        rows = [(*text[s], n) for s, n in zip(text, counts[list(text)].tolist())] if text else []
        rows += [(lang, [], "", n) for lang, n in words_of.items()] if totals else []
        for k in range(0, len(rows), OUT_ROWS):
            lang, key, phrase, n = zip(*rows[k:k + OUT_ROWS])
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(key, pa.list_(pa.int64())), pa.array(phrase), pa.array(n, pa.int64())],
                                             names=["lang", "key", "phrase", "n"])
    return run


def frequent_phrases(rows: DataFrame, least: int, run: str) -> DataFrame:
    """``(lang, key, n)``: how often each word and each phrase of 2 to 4 words occurs that does so ``least`` times.

    ``rows(lang, text)`` has no missing language. A key lists the hashes of the words;
    ``lang`` is given for single words. The table is saved under ``run``.
    """
    context, frequent = rows.sparkSession.sparkContext, F.col("n") >= least

    def runs(bitmap, known, sizes):
        bits = context.broadcast(bitmap)
        counted = rows.mapInArrow(_count_runs(bits, known, sizes), ", ".join(f"{c} long" for c in [*WORDS, "n"]))
        kept = snapshot(counted.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(frequent), f"{run}/runs-{known}")
        bits.destroy()
        return kept

    pairs = rows.mapInArrow(map_batches(_count_pairs), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    short = runs(_bitmap(pairs.where(frequent)), 2, (2, 3))
    triples = short.where(F.col(WORDS[2]) != 0).mapInArrow(map_batches(_triple_keys), "run long")
    found = short.unionByName(runs(_bitmap(triples), 3, (4,)))
    single = snapshot(rows.mapInArrow(map_batches(_count_words), "lang string, word long, n long")
                      .groupBy("lang", "word").agg(F.sum("n").alias("n")).where(frequent), f"{run}/words")
    return single.select("lang", F.array("word").alias("key"), "n").unionByName(
        found.select(F.lit(None).cast("string").alias("lang"), F.array_remove(F.array(*WORDS), F.lit(0).cast("long")).alias("key"), "n"))


def spelt_out(rows: DataFrame, chosen: DataFrame, run: str) -> DataFrame:
    """``(lang, key, phrase, n)``: the text and number of the phrases in the saved table ``chosen(key)``.

    Also counted are their beginnings, and all words of a language as the empty phrase.
    """
    context = rows.sparkSession.sparkContext
    entries = chosen.select(*[F.coalesce(F.get("key", F.lit(k)), F.lit(0).cast("long")).alias(c) for k, c in enumerate(WORDS)])
    parts = max(1, math.ceil(entries.count() / MOST_PHRASES))
    for part in range(parts):
        # A phrase and its beginnings share their first word, so they are in one part.
        some = entries.where(F.pmod(F.xxhash64(WORDS[0]), F.lit(parts)) == part).toArrow()
        keys = np.stack([some[c].to_numpy() for c in WORDS], axis=1).view(np.uint64)
        trie = context.broadcast(build_trie(keys))
        counted = rows.mapInArrow(_count_phrases(trie, totals=part == 0), "lang string, key array<long>, phrase string, n long")
        counted.groupBy("lang", "key", "phrase").agg(F.sum("n").alias("n")).write.parquet(f"{run}/counts/part={part}")
        trie.destroy()
    return rows.sparkSession.read.parquet(f"{run}/counts").drop("part")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language in ``docs(lang, text)``.

    A-Z are folded. Phrases lie within pieces between ``.,;:!?`` and line ends.
    A phrase of ``a`` occurrences is cut in two where ``2 a / (l + r)`` is least,
    ``l`` and ``r`` being the occurrences of its parts; that, in millionths, is its
    ``score``. A phrase goes if it lies in a longer one at least 80 % as frequent.
    Ties in score go to the more frequent, then to the first in byte order; ``n`` is
    the number of words of the language. A missing text is empty; a missing language
    is ``und``.
    """
    run = fresh_dir(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = frequent_phrases(rows, least, run)
    size, k = F.size("key"), F.col("k")
    phrases = counts.where(size > 1).select("key", F.col("n").alias("a"))
    cuts = phrases.select("key", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "key", "a", "k", F.slice("key", F.lit(1), k).alias("begin"), F.slice("key", k + 1, size).alias("rest"))
    begin = counts.select("lang", F.col("key").alias("begin"), F.col("n").alias("l"))
    rest = counts.select(F.col("key").alias("rest"), F.col("n").alias("r"))
    score = F.expr("2000000 * cast(a as decimal(30, 0)) div (l + r)")
    scored = (cuts.join(begin, "begin").join(rest, "rest").groupBy("key", "a")
              .agg(F.max("lang").alias("lang"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inside = phrases.where(size > 2).select("key", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("size")).select(
        "key", "a", "size", F.explode(F.sequence(F.lit(1), size - F.col("size") + 1)).alias("at")).groupBy(
        F.slice("key", F.col("at"), F.col("size")).alias("key")).agg(F.max("a").alias("longer"))
    kept = (scored.join(inside, "key", "left")
            .where(F.expr("longer is null or 100 * cast(longer as decimal(30, 0)) < 80 * cast(a as decimal(30, 0))"))
            .select("lang", "key", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc()]
    # The best of each of many parts of a language first, so that no task ranks all of its phrases. Ties stay until they have their text.
    kept = (kept.withColumn("part", F.pmod(F.hash("key"), F.lit(256)))
            .withColumn("rank", F.rank().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
            .withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best))
    chosen = snapshot(kept.drop("part", "rank"), f"{run}/chosen")
    texts = spelt_out(rows, chosen, run)
    ranked = (chosen.join(texts.select("key", "phrase"), "key")
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")).where(F.col("rank") <= best))
    total = texts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
