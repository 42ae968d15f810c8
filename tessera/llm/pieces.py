"""Encode texts with a SentencePiece vocabulary, in several sampled ways, and decode them.

A text can be cut into pieces of the vocabulary in many ways, which form a
lattice. Each way has the product of its pieces' probabilities. Gumbel top-k
draws ``k`` different ways without replacement: give every way its log
probability plus Gumbel noise and take the ``k`` largest. The search does so
without listing the ways. It pops the best region of the lattice, draws its
maximum from the top down, and splits what is left of the region by the first
piece that differs; a region's own maximum is a Gumbel variable around its
total probability, cut off at the maximum of the region that it came from.

An inclusion score is the probability that a way exceeds the largest value not
drawn; divided by it, sums over samples are unbiased. Randomness depends only
on a seed and the row's id, so a rerun or a lost task gives the same samples.

A vocabulary of merges has ranks instead of probabilities. A piece of rank r
gets a probability in proportion to 1 / (r + 50), as word counts would follow.
Pieces never cross a space or line feed; characters without a piece are spelt
in bytes. So each text, whatever its characters, is restored exactly. Missing
and empty texts have one way, without pieces.
"""

from __future__ import annotations

import math
import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.blocks import mix

SEGMENT = re.compile(r" ?[^ \n]+| |\n")
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that tell whether a piece may begin with it.
BEGIN_BITS = 18
#: A task keeps the lattices of its segments up to this many characters, then starts anew.
KEPT_CHARACTERS = 1_000_000
#: Lattices are built for about this many characters at a time, which bounds the memory of a task.
BUILT_CHARACTERS = 65_536
#: Texts of this many characters together, or one longer text, are encoded at a time.
LATTICE_CHARACTERS = 1_000_000


class Vocabulary(NamedTuple):
    """Pieces by length in characters, ids of bytes, and what each id spells.

    Each length has the sorted hashes, ids and log probabilities of its pieces,
    and the first bits of the hashes with which these and longer pieces begin.
    ``letters`` holds the bytes of all ids one after another; those of id k end at ``ends[k + 1]``.
    """

    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    byte_ids: np.ndarray
    byte_score: float
    letters: np.ndarray
    ends: np.ndarray


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _first_bits(key: np.ndarray) -> np.ndarray:
    return key >> np.uint64(64 - BEGIN_BITS)


def _stretches(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[k], first[k] + 1, ...``, ``size[k]`` of them, for one k after another."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default the one in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usual = [k for k in range(model.get_piece_size())
             if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k) or model.is_byte(k))]
    total = math.log(sum(1 / (rank + 50) for rank in range(len(usual))))
    pieces = {}
    for rank, k in enumerate(sorted(usual, key=lambda k: (-model.get_score(k), k))):
        pieces[model.id_to_piece(k).replace("▁", " ")] = (k, -math.log(rank + 50) - total)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    spelling = [b""] * model.get_piece_size()
    for text, (k, _) in pieces.items():
        spelling[k] = text.encode()
    for b, k in enumerate(byte_ids):
        spelling[k] = bytes([b])
    longest = max(map(len, pieces))
    by_length, begins = [], [[np.empty(0, np.uint64)] for _ in range(longest)]
    for size in range(1, longest + 1):
        known = [text for text in pieces if len(text) == size]
        key = np.zeros(len(known), np.uint64)
        for k, column in enumerate(_code_points("".join(known)).reshape(-1, size).T):
            key = key * STEP + column + np.uint64(1)
            begins[k].append(_first_bits(key))
        order = np.argsort(key)
        by_length.append((key[order], np.array([pieces[t][0] for t in known], np.int64)[order],
                          np.array([pieces[t][1] for t in known], float)[order]))
    return Vocabulary([(*piece, np.unique(np.concatenate(first))) for piece, first in zip(by_length, begins)], byte_ids,
                      -math.log(len(usual) + 50) - total, np.frombuffer(b"".join(spelling), np.uint8),
                      np.cumsum([0, *map(len, spelling)]))


def spell(vocabulary: Vocabulary, ids) -> bytes:
    """The bytes of a sequence of ids, with the space put before every text."""
    ids = np.asarray(ids, np.int64)
    first = vocabulary.ends[ids]
    return vocabulary.letters[_stretches(first, vocabulary.ends[ids + 1] - first)].tobytes()


def decode(vocabulary: Vocabulary, ids) -> str:
    """The text of a sequence of ids."""
    return spell(vocabulary, ids).decode("utf-8", "replace")[1:]


class Lattice(NamedTuple):
    """Some different segments; a node is a character, its edges are the pieces that begin there.

    Edges lie in the order of their nodes, shorter pieces first; those of node
    k begin at ``edges[k]``. For each edge: the share of the node's ways that
    take an earlier edge, its own log share, the next node (-1: end of the
    segment) and where its ids begin in ``ids``.
    """

    edges: np.ndarray
    below: np.ndarray
    share: np.ndarray
    next: np.ndarray
    first_id: np.ndarray
    ids: np.ndarray


def _find_pieces(vocabulary: Vocabulary, points: np.ndarray, left: np.ndarray) -> list[tuple]:
    """``nodes, ids, log probabilities`` of the pieces of each length; a character without a piece gets
    a number above all ids. Only characters with which a longer piece can begin are looked at again."""
    length = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    single = (np.arange(len(points)), len(vocabulary.ends) + points.astype(np.int64), vocabulary.byte_score * length)
    found, open_nodes, key = [single], single[0], np.zeros(len(points), np.uint64)
    for k, (keys, ids, scores, begins) in enumerate(vocabulary.by_length):
        inside = left[open_nodes] > k
        open_nodes = open_nodes[inside]
        key = key[inside] * STEP + points[open_nodes + k] + np.uint64(1)
        likely = np.zeros(1 << BEGIN_BITS, bool)
        likely[begins] = True
        inside = likely[_first_bits(key)]
        open_nodes, key = open_nodes[inside], key[inside]
        if not len(open_nodes):
            break
        if len(keys):
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[at] == key
            node, at = open_nodes[hit], at[hit]
            if k:
                found.append((node, ids[at], scores[at]))
            else:
                single[1][node], single[2][node] = ids[at], scores[at]
        elif k:
            found.append((open_nodes[:0], ids, scores))
    return found


def _segment_lattice(vocabulary: Vocabulary, segments: list[str], sizes: np.ndarray) -> Lattice:
    """The lattice of segments, one after another.

    Pieces are looked up for all characters at a time, by length, and the total
    probability of all ways from a character to the end of its segment is
    summed from the ends backwards.
    """
    base = int(sizes.sum())
    points = _code_points("".join(segments))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(base)  # characters to the segment's end
    found = _find_pieces(vocabulary, points, left)
    count = np.zeros(base, np.int64)
    for node, _, _ in found:
        count[node] += 1
    edges = np.concatenate([[0], np.cumsum(count)])
    chosen, score, follow = np.empty(edges[-1], np.int32), np.empty(edges[-1]), np.empty(edges[-1], np.int64)
    free, places = edges[:-1].copy(), []
    for k, (node, ids, scores) in enumerate(found, 1):
        at = free[node]
        free[node] += 1
        chosen[at], score[at], follow[at] = ids, scores, np.where(k < left[node], node + k, -1)
        places.append(at)

    total = np.zeros(base + 1)  # the last one belongs to the ends of segments
    order = np.argsort(left.astype(np.min_scalar_type(int(left.max(initial=0)))), kind="stable")
    fan = count[order]
    by_left = _stretches(edges[order], fan)
    gain, after, starts = score[by_left], follow[by_left], np.concatenate([[0], np.cumsum(fan)])
    levels = [0, *(np.flatnonzero(np.diff(left[order])) + 1).tolist(), base] if base else [0]
    for a, b in zip(levels[:-1], levels[1:]):
        here = slice(starts[a], starts[b])
        ways, begin = gain[here] + total[after[here]], starts[a:b] - starts[a]
        most = np.maximum.reduceat(ways, begin)
        total[order[a:b]] = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, fan[a:b])), begin))
    share = np.minimum(score + total[follow] - np.repeat(total[:-1], count), 0)
    below, chance, so_far = np.empty(len(share)), np.exp(share), np.zeros(base)
    for (node, _, _), at in zip(found, places):
        below[at] = so_far[node]
        so_far[node] += chance[at]

    spellings = len(vocabulary.ends)
    lengths, ids = np.ones(len(chosen), np.int64), chosen
    letters = np.flatnonzero(chosen >= spellings)  # characters without a piece are spelt in bytes
    if len(letters):
        written = [chr(c - spellings).encode() for c in chosen[letters]]
        lengths[letters] = list(map(len, written))
        ids = np.repeat(chosen, lengths)
        ids[ids >= spellings] = vocabulary.byte_ids[np.frombuffer(b"".join(written), np.uint8)]
    return Lattice(edges, below, share, follow, np.concatenate([[0], np.cumsum(lengths)]), ids.astype(np.int32))


def _joined(parts: list[Lattice]) -> Lattice:
    """Lattices one after another."""
    edges, nodes, ids = (np.cumsum([0, *sizes]) for sizes in zip(*((len(p.share), len(p.edges) - 1, len(p.ids)) for p in parts)))
    return Lattice(np.concatenate([[0], *(p.edges[1:] + n for p, n in zip(parts, edges))]),
                   np.concatenate([p.below for p in parts]), np.concatenate([p.share for p in parts]),
                   np.concatenate([np.where(p.next < 0, -1, p.next + n) if n else p.next for p, n in zip(parts, nodes)]),
                   np.concatenate([[0], *(p.first_id[1:] + n for p, n in zip(parts, ids))]), np.concatenate([p.ids for p in parts]))


class Lattices:
    """The lattice of all segments met so far, each there once; beyond ``most`` characters it starts anew."""

    def __init__(self, vocabulary: Vocabulary, most: int = KEPT_CHARACTERS):
        self.vocabulary, self.most = vocabulary, most
        self._clear()

    def _clear(self) -> None:
        self.size, self.first = 0, {}
        self.lattice = _segment_lattice(self.vocabulary, [], np.empty(0, np.int64))

    def of_texts(self, texts: list[str]) -> tuple[Lattice, list[np.ndarray]]:
        """A lattice that holds the texts, and the first node of every segment of each text."""
        if self.size > self.most:
            self._clear()
        cut = [SEGMENT.findall(" " + text) if text else [] for text in texts]
        segments = list(chain.from_iterable(cut))
        new = [s for s in dict.fromkeys(segments) if s not in self.first]
        if new:
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            begins = np.cumsum(sizes) - sizes
            self.first.update(zip(new, (self.size + begins).tolist()))
            cuts = [0, *(np.flatnonzero(np.diff(begins // BUILT_CHARACTERS)) + 1).tolist(), len(new)]
            self.lattice = _joined([self.lattice, *(_segment_lattice(self.vocabulary, new[a:b], sizes[a:b]) for a, b in zip(cuts[:-1], cuts[1:]))])
            self.size += int(sizes.sum())
        first = np.fromiter(map(self.first.__getitem__, segments), np.int64, len(segments))
        return self.lattice, np.split(first, np.cumsum(list(map(len, cut)))[:-1])


def build_lattice(vocabulary: Vocabulary, texts: list[str]) -> tuple[Lattice, list[np.ndarray]]:
    """One lattice for several texts, and the first node of every segment of each text."""
    return Lattices(vocabulary).of_texts(texts)


def _walk(lattice: Lattice, nodes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Draw a way through each segment from the given nodes on; edges in text order."""
    edges, places, place = [], [], np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes)))
    while len(nodes):
        draw = random.random(len(nodes))
        edge = lattice.edges[nodes + 1] - 1  # the longest piece is mostly the likeliest
        back = np.flatnonzero(lattice.below[edge] > draw)
        while len(back):
            edge[back] -= 1
            back = back[lattice.below[edge[back]] > draw[back]]
        edges.append(edge)
        places.append(place)
        follow = lattice.next[edge]
        going = follow >= 0
        nodes, place = follow[going], place[going]
    if not edges:
        return np.empty(0, np.int64)
    return np.concatenate(edges)[np.argsort(np.concatenate(places), kind="stable")]


def sample_ways(lattice: Lattice, nodes: np.ndarray, k: int, random: np.random.Generator) -> list[tuple]:
    """Up to ``k`` different ways ``(edges, log probability, inclusion score)``, largest noisy value first."""
    def regions(edges: np.ndarray, first: int, barred: list[int]) -> np.ndarray:
        """Noisy values of what is left after taking ``edges``: the same way up to a piece, from ``first`` on,
        then another piece."""
        share = lattice.share[edges]
        before = np.cumsum(share) - share
        left = -np.expm1(share[first:])
        if first < len(edges) and barred:
            left[0] -= np.exp(lattice.share[barred]).sum()
        left[left <= 1e-12] = 0
        with np.errstate(divide="ignore"):
            return before[first:] + np.log(left) + random.gumbel(size=len(edges))[first:]

    def largest(region: list) -> float:
        """A region's largest value, cut off at the maximum ``top`` of the region that it came from."""
        value, top = region[0], region[1]
        return float(-np.logaddexp(-top, -value.max(initial=-np.inf)))

    begins = nodes
    top = random.gumbel()
    path = _walk(lattice, begins, random)
    drawn, open_regions = [(path, top)], [[regions(path, 0, []), top, path, 0, []]]
    while True:
        best = max(open_regions, key=largest)
        following = largest(best)
        if len(drawn) == k or not np.isfinite(following):
            break
        value, _, path, first, barred = best
        at = first + int(value.argmax())
        value[at - first] = -np.inf
        # Another edge out of the same node, in proportion to its share.
        low = path[at]
        node = np.searchsorted(lattice.edges, low, side="right") - 1
        taken = [int(low), *(barred if at == first else [])]
        out = np.array([e for e in range(lattice.edges[node], lattice.edges[node + 1]) if e not in taken], np.int64)
        weight = np.exp(lattice.share[out] - lattice.share[out].max())
        edge = int(out[min(np.searchsorted(np.cumsum(weight), random.random() * weight.sum(), side="right"), len(out) - 1)])
        done = int((lattice.next[path[:at]] < 0).sum())
        rest = begins[done + 1:]
        if lattice.next[edge] >= 0:
            rest = np.concatenate([[lattice.next[edge]], rest])
        new = np.concatenate([path[:at], [edge], _walk(lattice, rest, random)]).astype(np.int64)
        drawn.append((new, following))
        open_regions.append([regions(new, at, taken), following, new, at, taken])
    out = []
    for path, _ in drawn:
        score = float(lattice.share[path].sum())
        out.append((path, score, float(-np.expm1(-np.exp(min(score - following, 50.0))))))
    return out


def encode_samples(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, seed: int = 11) -> DataFrame:
    """``doc_id, sample, log_probability, inclusion, pieces, restored``: up to ``k`` ways to encode each text.

    ``restored`` tells whether decoding the ids gives back the text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "sample", "log_probability", "inclusion", "pieces", "restored"]

    def run(batches):
        lattices = Lattices(vocabulary)
        for batch in batches:
            first = 0
            texts = [t or "" for t in batch.column("text").to_pylist()]
            keys = batch.column("doc_id").to_pylist()
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= LATTICE_CHARACTERS):
                    size += len(texts[last])
                    last += 1
                yield encode(lattices, batch.column("doc_id"), keys, texts, first, last)
                first = last

    def encode(lattices, column, keys, texts, first, last):
        lattice, nodes = lattices.of_texts(texts[first:last])
        rows, numbers, scores, inclusions, ids, restored = [], [], [], [], [], []
        for at, begins in enumerate(nodes, first):
            key = 0 if keys[at] is None else int(keys[at]) + 1
            random = np.random.Generator(np.random.PCG64([seed, int(mix(np.array([key & (2**64 - 1)], np.uint64))[0])]))
            whole = (" " + texts[at]).encode() if texts[at] else b""
            for number, (path, score, inclusion) in enumerate(sample_ways(lattice, begins, k, random)):
                starts, sizes = lattice.first_id[path], lattice.first_id[path + 1] - lattice.first_id[path]
                own = lattice.ids[starts if sizes.sum() == len(sizes) else _stretches(starts, sizes)]
                rows.append(at)
                numbers.append(number)
                scores.append(score)
                inclusions.append(inclusion)
                ids.append(own)
                restored.append(spell(vocabulary, own) == whole)
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [column.take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(scores), pa.array(inclusions),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
             pa.array(restored)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, sample int, log_probability double, inclusion double, pieces array<int>, restored boolean")
