"""Vectorised access to the words of many texts at once.

Python workers get Arrow batches. The helpers here walk the UTF-8 bytes of a
text column in blocks of bounded size (one text is never cut, so a single
longer text forms a block of its own) and find and hash all words of a block
with NumPy, without a Python loop over words. Missing texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Some consecutive texts: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> str:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes().decode("utf-8", "replace")


class Words(NamedTuple):
    """The words of a block: row, first byte, number of bytes and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, _STEP).cumprod(dtype=np.uint64)])


def powers(n: int) -> np.ndarray:
    """The hash multiplier to the powers 0 .. n-1 (modulo 2**64)."""
    return _powers(1 << max(6, int(n).bit_length()))[:n]


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``most`` bytes, or one text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(block: Block, between: np.ndarray = WHITE_SPACE, lower: bool = False,
               prefixes: tuple[int, ...] = ()) -> tuple[Words, list[np.ndarray]]:
    """All words of a block, and hashes of each word's first bytes, one array per prefix size.

    ``between`` marks the bytes that separate words; ``lower`` folds A-Z.
    """
    data = _LOWER[block.data] if lower else block.data
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    at = np.flatnonzero(inside)
    heads = np.flatnonzero(begins[at])
    start = at[heads]
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64)), [np.empty(0, np.uint64) for _ in prefixes]
    size = np.diff(np.append(heads, len(at)))
    within = np.arange(len(at)) - np.repeat(heads, size)
    part = _BYTE[data[at]] * powers(int(size.max()) + 1)[within]
    key = mix(np.add.reduceat(part, heads) + size.astype(np.uint64))
    starts = [mix(np.add.reduceat(np.where(within < n, part, np.uint64(0)), heads) + np.uint64(n << 32))
              for n in prefixes]
    row = np.searchsorted(block.offsets, start, side="right") - 1
    return Words(row, start, size, key), starts


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``n`` words that lies in one row."""
    if len(words.key) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    last = len(words.key) - n + 1
    key = words.key[:last].copy()
    for k in range(1, n):
        key = mix(key * _STEP + words.key[k:k + last])
    whole = words.row[:last] == words.row[n - 1:]
    return np.where(whole, words.row[:last], -1), key


def per_row(rows: int, row: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """Count entries, or add up their weights, by row."""
    return np.bincount(row, weights=weight, minlength=rows)[:rows]


def map_batches(f: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """Turn a function of one Arrow batch into one for ``DataFrame.mapInArrow``.

    Workers live on after a task; memory that Arrow no longer needs is given back.
    """
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from f(batch)
            del batch
            pa.default_memory_pool().release_unused()
    return run
