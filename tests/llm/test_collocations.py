"""Collocations against a plain count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import collocations as C


def expected(rows, least, best):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[k:k + size]) for size in range(1, 5) for k in range(len(w) - size + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for p, a in found.items():
        for size in range(2, len(p) - 1):
            for k in range(1, len(p) - size + 1):
                longer[(p[0], *p[k:k + size])] = max(longer[(p[0], *p[k:k + size])], a)
    out = []
    for lang in n:
        scored = []
        for p, a in found.items():
            if p[0] == lang and 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k + 1]] + f[(lang, *p[k + 1:])]), k) for k in range(1, len(p) - 1))
                scored.append((-score, -a, " ".join(p[1:]).encode(), f[p[:k + 1]], f[(lang, *p[k + 1:])]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    r = random.Random(2)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "é", "漢字", "a\x00b", "don't"]
    rows = []
    for k in range(500):
        words = [vocabulary[min(int(r.expovariate(0.12)), 44)] for _ in range(r.randrange(120))]
        for at in range(0, len(words), 15):
            words[at:at] = r.choice([["New", "York", "City"], ["new\tYork", "city  hall"], ["of"], ["the", "the", "the"]])
        rows.append((r.choice(["en", "en", "fr", None, "und"]), "".join(w + r.choice([" "] * 9 + ["\t", ". ", ",", "\n", "\x0b", " !"]) for w in words)))
    return rows + [("de", None), ("de", ""), ("en", " .. "), (None, None), ("en", "x " * 700_000)] + rows[:9]


@pytest.mark.parametrize("most, best", [(500_000, 2000), (90, 12)])
def test_phrases_match_brute_force(spark, made_up, monkeypatch, most, best):
    monkeypatch.setattr(C, "MOST_PHRASES", most)
    docs = spark.createDataFrame([(*r, 7) for r in made_up], "lang string, text string, phrase int").repartition(4)
    got = C.collocations(docs, least=10, best=best)
    assert sorted(tuple(r) for r in got.collect()) == expected(made_up, 10, best)


def test_scans_do_not_grow_with_the_number_of_phrases(spark, made_up, monkeypatch):
    built = []
    monkeypatch.setattr(C, "build_trie", lambda phrases, build=C.build_trie: built.append(len(phrases)) or build(phrases))
    monkeypatch.setattr(C, "MOST_PHRASES", 90)  # far fewer than there are frequent phrases
    docs = spark.createDataFrame(made_up, "lang string, text string").repartition(4)
    assert sorted(tuple(r) for r in C.collocations(docs, least=10, best=5).collect()) == expected(made_up, 10, 5)
    assert len(built) == 1


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("en", "only once")], "lang string, text string")
    assert not C.collocations(docs).collect()
    assert not C.collocations(docs.limit(0)).collect()


def test_trie_holds_exactly_its_phrases():
    r = np.random.default_rng(3)
    phrases = np.unique(np.where(np.arange(4) < r.integers(1, 5, (30_000, 1)), r.integers(1, 3_000, (30_000, 4)), 0), axis=0).astype(np.uint64)
    trie = C.build_trie(phrases)
    beginnings = {tuple(p[:k]) for p in phrases.tolist() for k in range(1, 5) if p[k - 1]}
    text = np.concatenate([phrases[::7].ravel(), r.integers(1, 4_000, 5_000).astype(np.uint64)])
    text = text[text > 0]
    joined = np.append(r.random(len(text) - 1) < 0.9, False)
    found = {(size, int(a)) for size, at, _ in C.walk(trie, text, joined) for a in at}
    assert found == {(size, k) for size in range(1, 5) for k in range(len(text) - size + 1)
                     if tuple(text[k:k + size].tolist()) in beginnings and joined[k:k + size - 1].all()}


def test_words_are_counted_a_part_at_a_time(monkeypatch):
    monkeypatch.setattr(C, "OUT_ROWS", 1000)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 3), pa.array(["ab cd " * 50_000] * 3)], ["lang", "text"])
    counts = [part.column("n").to_pylist() for part in C._count_words(batch)]
    assert counts == [[50_000, 50_000]] * 3
