"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (fingerprints, html_text, lm_scoring, mixing, ngram_join, pieces, quality, quality_rules,
                         suffix_dedup, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score double"
ODD = [None, "", " \n\t", "one", "é" * 300, "in " * 400, "a\x00b ▁ 漢字 \U0001F600 end", "the end\nthe end\nthe end"]


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def table(spark, texts, first=0, source=lambda k: f"s{k % 3}"):
    rows = [(k, t, "en", source(k), len(t or ""), 0.5) for k, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    rows = table(spark, ODD + [prose(1, 200), prose(1, 200)])
    unnamed = spark.createDataFrame([(None, "no id here", None, None, None, None)] * 2, DOCS)
    return rows.unionByName(unnamed).unionByName(rows.where("doc_id = 9"))


def labels(spark, quality, toxic):
    return spark.createDataFrame([(k, q, t) for k, (q, t) in enumerate(zip(quality, toxic))], "doc_id long, quality int, toxic int")


def test_near_copies_match_brute_force(spark):
    texts = []
    for base in range(6):
        words = prose(base, 60).split()
        for copy in range(12):
            r, mine = random.Random(100 * base + copy), list(words)
            for _ in range(copy % 4):
                mine[r.randrange(60)] = f"x{r.randrange(9)}"
            texts.append(" ".join(mine))
    # Bitmaps double in width at 128 shingles.
    texts += [" ".join(prose(50, 150).split()[:n]) for n in (127, 131, 132, 150)]
    texts += ["a b", "A  B", "", None, "a b c d"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.similar_groups(table(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), group[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("largest", [suffix_dedup.LARGEST_COLLECTION, 1])
def test_repeated_passages_match_brute_force(spark, largest):
    shared, least = prose(7, 150), 400
    texts = [prose(k, 90) + shared[k * 7:500 + k * 31] + "é" + prose(50 + k, 30) for k in range(8)]
    texts += [texts[0], "in " * 300, "ab" * 150, prose(3, 40), "", None]
    found = {r.key: r for r in suffix_dedup.repeated_passages(table(spark, texts), least, largest).collect()}
    count = Counter(t[k:k + least] for t in ((t or "").encode() for t in texts) for k in range(len(t) - least + 1))
    keys = dict(table(spark, texts).select("doc_id", F.xxhash64("text")).collect())
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - least + 1):
            if count[data[k:k + least]] > 1:
                gone[k:k + least] = True
        row = found.get(keys[number])
        assert (row.n_removed if row else 0) == gone.sum()
        if row:
            assert row.kept_sha256 == hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()


def test_mix_meets_targets(spark):
    docs = table(spark, [prose(k, 5 + k) for k in range(90)])
    rows = mixing.mix_sources(docs, ("doc_id", "source")).collect()
    total = sum(r["size"] for r in rows)
    for number, source in enumerate(["s0", "s1", "s2"], 1):
        mine = [r for r in rows if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(total * number / 6)
        # Documents are taken whole, so half of one may be missing or too much.
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 0.5 + max(r["size"] for r in mine) / 2
        assert all(r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"] for r in mine)
    clashing = docs.select("*", *(F.lit(1).alias(c) for c in ("size", "target", "taken", "source_size", "passes", "copies")))
    mixed = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(clashing).collect())
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert mixed == {(r["doc_id"], texts[r["doc_id"]]): r["taken"] // r["size"] for r in rows if r["taken"]}


def test_sources_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 10), ("c", 0)], "source string, source_size long")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert target == {"a": 960.0, "b": 30.0, None: 30.0, "c": 0.0}


def test_encodings_restore_text_and_differ(spark):
    texts = ODD + [prose(2, 50)]
    rows = pieces.encode_samples(table(spark, texts), pieces.read_vocabulary(), k=3).collect()
    assert all(r.restored for r in rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    ways = Counter((r.doc_id, tuple(r.pieces)) for r in rows)
    assert max(ways.values()) == 1 and all(0 <= r.inclusion <= 1 for r in rows)


def test_samples_do_not_depend_on_texts_before():
    vocabulary, text = pieces.read_vocabulary(), prose(3, 60)
    kept = pieces.Lattices(vocabulary, most=200)
    expected = None
    for before in ([], ["one other text"], [prose(4, 80)], ["", "x" * 300]):
        kept.of_texts(before)
        lattice, (nodes,) = kept.of_texts([text])
        ids = [[lattice.ids[a:b].tolist() for a, b in zip(lattice.first_id[way], lattice.first_id[way + 1])]
               for way, _, _ in pieces.sample_ways(lattice, nodes, 3, np.random.default_rng(5))]
        expected = expected or ids
        assert ids == expected
    assert len(expected) == 3


def test_sampled_ways_follow_their_probability():
    vocabulary = pieces.read_vocabulary()
    lattice, (nodes,) = pieces.build_lattice(vocabulary, ["the"])
    seen, weight, share = Counter(), Counter(), {}
    for seed in range(3000):
        for number, (path, score, inclusion) in enumerate(pieces.sample_ways(lattice, nodes, 2, np.random.default_rng(seed))):
            seen[tuple(path)] += number == 0
            weight[tuple(path)] += np.exp(score) / inclusion / 3000
            share[tuple(path)] = np.exp(score)
    assert all(abs(seen[w] / 3000 - p) < 0.04 for w, p in share.items())
    assert sum(weight.values()) == pytest.approx(1, abs=0.05)


def test_main_text_of_other_layouts():
    line = "This is a long sentence of the article, with a comma and a stop at its end. " * 3
    page = (f"<html><head><title>t</title></head><body><header>Site</header><div id=menu><a>One</a></div><article><h1>Head</h1>"
            f"<p>{line}</p><p>a &lt; b &amp; c</p></article><div class='comments'><p>{line}</p></div><footer>&copy; x</footer>")
    model = html_text.train_tree_model([page])
    assert html_text.main_texts(model, [page, None, ""]) == [f"Head\n{line.strip()}\na < b & c", "", ""]


def test_formulas_stay_in_the_text():
    line = "This is a long sentence of the article, with a comma and a stop at its end. " * 3
    formula = "<math><mi>a</mi><mo>=</mo><mn>2</mn></math>"
    page = f"<html><body><div id=menu><a>One</a></div><article><p>{line}So {formula} holds.</p></article></body></html>"
    assert html_text.main_texts(html_text.train_tree_model([page]), [page]) == [f"{line}So a=2 holds."]


def test_page_tables_with_odd_rows(spark):
    line = "This is a long sentence of the article, with a comma and a stop at its end. " * 3
    page = f"<html><body><div id=menu><a>One</a></div><article><p>{line}</p></article></body></html>"
    rows = [(1, "u1", page), (1, "u1", page), (2, None, None), (None, "u3", page), (4, "u4", ""), (5, "u5", "no markup")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = Counter((r.page_id, r.url, r.text, r.n_chars) for r in html_text.extract_text(pages).collect())
    full = line.strip()
    assert got[1, "u1", full, len(full)] == 2 and got[None, "u3", full, len(full)] == 1
    assert got[2, None, "", 0] == got[4, "u4", "", 0] == 1 and sum(got.values()) == len(rows)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_quality_is_learnt_when_every_document_has_a_label(spark):
    bad = [k % 3 == 0 for k in range(300)]
    texts = [prose(k, 80) if not b else " ".join(w + "###" for w in prose(k, 80).split()) for k, b in enumerate(bad)]
    docs, known = table(spark, texts), labels(spark, [int(not b) for b in bad], [0] * 300)
    scores = dict(quality.score_quality(docs, quality.train_quality(docs, known)).select("doc_id", "score").collect())
    assert np.mean([(scores[k] >= 0.7) != bad[k] for k in range(300)]) > 0.95


def test_toxic_and_good_documents_are_told_apart(spark):
    toxic = [k % 3 == 0 for k in range(240)]
    texts = [prose(k, 40) + (". you utter fool. " if bad else ". ") + prose(k + 500, 20) for k, bad in enumerate(toxic)]
    docs, known = table(spark, texts), labels(spark, [1] * 240, map(int, toxic))
    model = toxicity.train_toxicity(docs, known, usable=F.col("doc_id") < 160)
    scores = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[k].score >= 0.7) == toxic[k] for k in range(160, 240))
    assert texts[162][scores[162].spans[0]:].startswith("you utter fool")
    assert {r.doc_id for r in toxicity.keep_clean(docs, model).where("doc_id >= 160").collect()} == \
        {k for k in range(160, 240) if not toxic[k]}


def test_bad_text_scores_low(spark):
    bad = [k % 4 == 0 for k in range(600)]
    texts = [prose(k, 80) if not b else " ".join(w + "###" for w in prose(k, 80).split()) for k, b in enumerate(bad)]
    docs, known = table(spark, texts), labels(spark, [int(not b) for b in bad], [0] * 600).where("doc_id < 300")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, known)).collect()}
    assert np.mean([(scores[k] >= 0.7) != bad[k] for k in range(300, 600)]) > 0.95
    verdict = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, quality_rules.gram_log_ratios(docs, known)).collect()}
    assert all(verdict[k] != bad[k] for k in range(600))
    lm = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, known).collect()}
    assert min(lm[k] for k in range(600) if not bad[k]) > max(lm[k] for k in range(600) if bad[k])


def language_model_scores(texts, trusted):
    """Scores by plain counting; ``trusted`` holds the numbers of the trusted texts."""
    words = [(t or "").lower().split() for t in texts]
    single, pair = [[Counter(), Counter()] for _ in range(2)]
    for k, w in enumerate(words):
        for model in range(1 + (k in trusted)):
            single[model].update(w)
            pair[model].update(zip(w, w[1:]))
    size = [sum(c.values()) for c in single]
    scores = []
    for k, w in enumerate(words):
        loss, mine, my_pairs = [0.0, 0.0], Counter(w), Counter(zip(w, w[1:]))
        for model in range(2):
            own = model == 0 or k in trusted
            unseen = 0.5 * (max(size[1], 1) / size[0] if model else 1)
            for before, word in zip([None, *w], w):
                p = (single[model][word] - own * mine[word] + unseen) / (size[model] - own * len(w) + unseen * len(single[0]))
                if before is not None:
                    n = pair[model][before, word] - own * my_pairs[before, word]
                    p = 0.5 * p + 0.5 * min(n / (single[model][before] - own * mine[before] + unseen), 1)
                loss[model] -= np.log(p) / len(w)
        scores.append(loss[0] - loss[1])
    return scores


def test_language_models_count_every_word(spark):
    # Besides 150,000 common words, a few documents share words that make up less than 1 in 100,000.
    texts = [prose(k, 1500) for k in range(100)] + [f"{prose(k, 20)} rare{k // 4} find{k // 4}" for k in range(40)] + ["", None]
    trusted = {k for k in range(142) if k % 4 < 2}
    docs, known = table(spark, texts), labels(spark, [int(k in trusted) for k in range(142)], [0] * 142)
    # One chunk, one level of chunks, and three levels of up to three.
    for chunk_bytes, fan in ((lm_scoring.CHUNK_BYTES, lm_scoring.FAN), (100_000, lm_scoring.FAN), (50_000, 3)):
        scored = lm_scoring.score_documents(docs, known, chunk_bytes=chunk_bytes, fan=fan)
        got = {r.doc_id: r.score for r in scored.collect()}
        assert [got[k] for k in range(142)] == pytest.approx(language_model_scores(texts, trusted), abs=1e-6)


def test_every_trusted_document_counts(spark):
    texts = [f"a{k % 7} b{k % 5}" for k in range(24_000)]
    docs, known = table(spark, texts), labels(spark, [int(k % 12 > 0) for k in range(24_000)], [0] * 24_000)
    got = dict(lm_scoring.score_documents(docs, known).select("doc_id", "score").collect())
    want = language_model_scores(texts, {k for k in range(24_000) if k % 12})
    assert [got[k] for k in range(24_000)] == pytest.approx(want, abs=1e-6)


def test_rule_counts(spark):
    text = "a b c a b c x\n# $\na b\n# $\n \n"
    row = quality_rules.apply_rules(table(spark, [text]), np.zeros(quality_rules.BUCKETS)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 13, 4, 1, 6)


def test_edited_texts_and_fingerprints(spark):
    texts = [prose(k, 30 + k) for k in range(40)] + ["", "é", None, prose(0, 30)]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, fingerprints.build_lexicon(docs)).collect()}
    assert len(rows) == len(texts) and rows[0].fingerprint == rows[43].fingerprint
    for k, text in enumerate(t or "" for t in texts):
        half, following = len(text) // 2, texts[(k + 1) % len(texts)] or ""
        assert rows[k].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert np.mean([rows[k].near_edited for k in range(40)]) > 0.1 + np.mean([rows[k].near_next for k in range(39)])


def test_odd_and_empty_tables(spark, odd):
    known = labels(spark, [1, 0, 1, None], [0, 1, None, 1])
    for docs in (odd, odd.limit(0)):
        rows = docs.count()
        results = [
            toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known)),
            ngram_join.similar_groups(docs), mixing.mix_sources(docs), suffix_dedup.removal_report(docs),
            quality.score_quality(docs, quality.train_quality(docs, known)),
            quality_rules.apply_rules(docs, quality_rules.gram_log_ratios(docs, known)),
            lm_scoring.score_documents(docs, known),
            fingerprints.fingerprint_edits(docs, fingerprints.build_lexicon(docs)),
        ]
        assert [r.count() for r in results] == [rows] * len(results)
        for changed in (mixing.mixed_documents(docs), suffix_dedup.without_repeats(docs), ngram_join.one_of_each_group(docs)):
            assert changed.columns == docs.columns and changed.count() >= 0
        assert pieces.encode_samples(docs, pieces.read_vocabulary()).where("not restored").count() == 0


def test_clean_rows_are_those_with_a_low_score(spark):
    # Invented words stand in for offensive ones.
    texts = [prose(k, 40) + (". you zog blarg now. " if k % 3 == 0 else ". ") + prose(k + 500, 20) for k in range(240)] + ODD
    docs = table(spark, texts)
    model = toxicity.train_toxicity(docs.where("doc_id < 240"), labels(spark, [1] * 240, [int(k % 3 == 0) for k in range(240)]))
    low = {r.doc_id for r in toxicity.score_toxicity(docs, model).where("score < 0.7").collect()}
    kept = toxicity.keep_clean(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == low
    assert 150 < len(low) < 200


def test_windows_are_compared_in_little_memory():
    r = np.random.default_rng(1)
    n, width = 16_000, 2 * 400 - suffix_dedup.ANCHOR
    windows = [r.integers(97, 123, width, np.uint8).tobytes() for _ in range(n)]
    columns = {"anchor": np.arange(n), "around": np.arange(n), "alike": np.ones(n, int), "left": np.full(n, 336), "window": windows}
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    tracemalloc.start()
    assert sum(found.num_rows for found in suffix_dedup._match_windows(400)(iter([batch]))) == 0
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6


def test_lattices_are_built_in_parts(monkeypatch):
    sizes, build = [], pieces._segment_lattice
    monkeypatch.setattr(pieces, "_segment_lattice", lambda v, s, n: sizes.append(int(n.sum())) or build(v, s, n))
    vocabulary, text = pieces.read_vocabulary(), " ".join(map(str, range(40_000)))
    lattice, (nodes,) = pieces.build_lattice(vocabulary, [text])
    assert sum(sizes) == len(text) + 1 and max(sizes) < 70_000
    (way, _, _), = pieces.sample_ways(lattice, nodes, 1, np.random.default_rng(1))
    ids = np.concatenate([lattice.ids[a:b] for a, b in zip(lattice.first_id[way], lattice.first_id[way + 1])])
    assert pieces.decode(vocabulary, ids) == text
