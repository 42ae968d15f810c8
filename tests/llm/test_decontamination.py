"""Benchmark windows in texts against a brute-force search, on texts made up for the test."""

import hashlib
import random
import re

import pytest

from tessera.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(doc, items):
    w, hit, found = words(doc), set(), set()
    for item, text in items:
        v = words(text)
        n = min(len(v), 10)
        for k in range(len(v) - n + 1 if v else 0):
            for at in range(len(w) - n + 1):
                if w[at:at + n] == v[k:k + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(w), len(hit), len(found), digest, bool(hit), hit


@pytest.fixture(scope="module")
def made_up():
    r = random.Random(4)
    say = lambda n: " ".join(r.choice(["Red", "owl", "é7", "ÉTÉ", "x", "sky"]) for _ in range(n))
    items = [(k, say(n)) for k, n in enumerate([10, 11, 25, 12, 3, 1, 9])] + [(7, None), (8, ""), (9, "!?"), (10, "zebra"), (2, "quagga!")]
    items[5] = (5, "solitary")
    docs = [None, "", " .. ", "zebra", say(9), say(400), f"{say(5)}, {items[2][1].upper()}... {say(5)}",
            f"\n«{items[0][1]}»; {items[0][1]}", items[1][1].replace(" ", "--") + " quagga", "w " * 60_000 + items[2][1]]
    return items, docs


def tables(spark, made_up):
    items, texts = made_up
    rows = [(k, t, len(t or ""), "kept") for k, t in enumerate(texts)]
    rows += [rows[6], rows[6], (None, "zebra", 5, "kept"), (None, None, None, None), (4, "zebra", 5, "kept")]
    return (spark.createDataFrame(rows, "doc_id long, text string, n_chars int, items string").repartition(3), rows,
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("most", [500_000, 7])
def test_report_matches_brute_force(spark, made_up, monkeypatch, most):
    monkeypatch.setattr(decontamination, "MOST_WINDOWS", most)
    docs, rows, items = tables(spark, made_up)
    got = sorted((tuple(r) for r in decontamination.leak_report(docs, items).collect()), key=repr)
    assert got == sorted(((r[0], *expected(r[1], made_up[0])[:5]) for r in rows), key=repr)


def test_removal_leaves_everything_else(spark, made_up):
    docs, rows, items = tables(spark, made_up)
    want = []
    for k, text, n, other in rows:
        hit = expected(text, made_up[0])[5]
        if hit:
            tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", text)
            text = re.match(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", text)[0] + "".join(
                t for i, t in enumerate(tokens) if i not in hit)
            n = len(text)
        want.append((k, text, n, other))
    cleaned = decontamination.without_leaks(docs, items)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect()), key=repr) == sorted(want, key=repr)
    clean = decontamination.without_leaks(docs, items, whole=True)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(
        (r for r in rows if not expected(r[1], made_up[0])[4]), key=repr)


def test_empty_tables(spark, made_up):
    docs, rows, items = tables(spark, made_up)
    assert not decontamination.leak_report(docs.limit(0), items).collect()
    report = decontamination.leak_report(docs, items.limit(0)).collect()
    assert len(report) == len(rows) and not any(r["contaminated"] or r["n_hit"] for r in report)
