"""The prefix trie against a dictionary of all beginnings, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.prefix_trie import prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    out, totals = [], {}
    for p in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[p]]
        size = len(p[-1][1].encode()) if p else 0
        totals[p] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[p]) - 1) * size)
        ends = ",".join(map(str, sorted(c for c in members[p] if len(convs[c]) == len(p))))
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]),
                    *totals[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def made_up():
    r, convs = random.Random(8), {}
    for c in range(700):
        n = r.choice([0, 1, 2, 3, 3, 4, 9])
        convs[c * 3 - 50] = [(r.choice(["user", "bot", ""]), r.choice(["", "hé", "a" * r.choice([1, 200])])) for _ in range(n)]
    for c in range(5000, 5400):  # copies, and conversations that begin like them
        convs[c] = [("system", "rules"), ("user", "hello")] + [("bot", f"answer {c % 7}")] * (c % 3)
    convs[9000] = [("user", f"{k}") for k in range(3000)]
    convs[9001] = convs[9000][:2500] + [("user", "x" * 2_000_000)]
    return convs


@pytest.mark.parametrize("rows_each", [10_000, 37, 1])
def test_nodes_match_a_dictionary(spark, made_up, rows_each):
    convs = {c: t for c, t in made_up.items() if rows_each > 1 or c % 10 == 0 and c < 9000}
    rows = [(c, k, role or None, text or None, "kept out") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", None)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, rows_each)
    try:
        got = prefix_nodes(spark.createDataFrame(rows, TURNS).repartition(5), ids)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(convs)
    finally:
        spark.conf.unset(setting)


def test_missing_turns_and_no_rows(spark):
    rows = [(1, None, "a", "x", None), (1, 0, "b", "y", None), (2, 5, "a", "x", None), (2, 5, "a", "x", None)]
    got = prefix_nodes(spark.createDataFrame(rows, TURNS))
    convs = {1: [("a", "x"), ("b", "y")], 2: [("a", "x")] * 2}
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(convs)
    assert not prefix_nodes(spark.createDataFrame([], TURNS)).collect()
