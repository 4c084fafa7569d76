"""Ranked search against a direct scoring of every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from plancast.llm import ranked_search
from tests.llm import plain


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", plain.lowered(text))


def direct_ranking(texts, queries, k=10):
    """All rows (query, rank, id, score) from whole-number arithmetic on Python lists."""
    held = [(i, Counter(terms(t))) for i, t in texts]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for query, asked in queries.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, total)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_ranking_equals_direct_scores(spark, request, folder):
    path = request.getfixturevalue("sf001" if folder == "sf0.01" else "odd_dir")
    docs, items = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "benchmark"))
    asked: dict = {}
    for r in items.collect():
        asked.setdefault(r.item_id, set()).update(terms(r.text))
    want = direct_ranking([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], asked)
    assert want and rows_of(ranked_search.ranked_search(docs, items)) == want


def test_small_tiles_and_blocks_change_nothing(spark, docs, corpus, monkeypatch):
    queries = {k: " ".join((corpus[i] or "").split()[:60]) for k, i in enumerate(range(3, 110, 9))} | {50: None, 51: "...", 52: "Nowhere", None: corpus[4]}
    rows = [(q, t, -1, "x") for q, t in queries.items()] + [(0, "Extra ONE", 5, "x"), (0, "Extra ONE", 5, "x")]
    table = spark.createDataFrame(rows, "item_id long, text string, id int, query_id string")
    asked = {q: set(terms(t)) for q, t in queries.items()}
    asked[0] |= {"extra", "one"}
    want = direct_ranking(list(corpus.items()), asked, 4)
    assert rows_of(ranked_search.ranked_search(docs, table, 4)) == want
    for name, value in {"TILE_TERMS": 7, "TILE_DOCS": 5, "BLOCK_QUERIES": 6}.items():
        monkeypatch.setattr(ranked_search, name, value)
    assert rows_of(ranked_search.ranked_search(docs.repartition(3), table, 4)) == want


def test_ties_go_to_smaller_ids(spark):
    texts = [(i, "same words here") for i in range(40, 0, -1)] + [(50, "other"), (51, None), (52, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    found = ranked_search.ranked_search(docs, spark.createDataFrame([("q", "same")], "item_id string, text string")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.id) for r in found] == [("q", i, i) for i in range(1, 11)]


def test_empty_tables_give_no_matches(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.ranked_search(no_docs, items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_partial_lists_keep_the_best():
    rng = np.random.default_rng(0)
    q, ids, scores = rng.integers(0, 5, 400), rng.permutation(400), rng.integers(1, 9, 400)
    got = list(zip(*(c.tolist() for c in ranked_search.best_of(q, ids, scores, 6))))
    rows = sorted(zip(q.tolist(), (-scores).tolist(), ids.tolist()))
    assert got == [(a, i, -s) for n, (a, s, i) in enumerate(rows) if [r[0] for r in rows[:n]].count(a) < 6]
