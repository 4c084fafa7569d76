"""Vector search, tokens, passages, lines, revisits and the classifier."""

from __future__ import annotations

import hashlib
import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from plancast.llm import chunk_dedup, line_dedup, quality_model, revisits, vector_search, word_bpe
from tests.llm import plain
from tests.llm.conftest import prose


def found_neighbours(table, k=20, **options):
    out: dict = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k, **options).orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_neighbours_reach_the_recall(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    want = plain.best_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
    got = found_neighbours(table)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_whole_index_gives_exact_neighbours_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).tolist() for i in range(120)} | {i: [1.0, 0.0, 0.0, 0.0, 0.0, 0.0] for i in range(120, 170)}
    vectors |= {200: None, 220: [0.0] * 6, 240: [float("nan")] * 6, 260: [None, *[1.0] * 5], 280: [float("inf")] * 6, 300: [], 320: [1.0]}
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, vector string, id int")
    want = plain.best_neighbours({i: v for i, v in vectors.items() if i < 200}, [i for i in range(170) if i % 20 == 0], 20)
    got = found_neighbours(table, share=1.0)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]])
    assert len(found_neighbours(table.filter("vec_id in (0, 5, 200)"))[0]) == 1
    assert found_neighbours(table.limit(0)) == {}


def test_cells_are_visited_by_summed_distance():
    first, second, sizes = np.array([3.0, 1, 2]), np.array([0.5, 0.1, 9]), np.ones((3, 3), dtype=int)
    order = np.argsort((first[:, None] + second).ravel(), kind="stable")
    for n in range(1, 10):
        assert set(np.flatnonzero(vector_search.visited_cells(first, second, sizes, n))) == set(order[:n])


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = [
    None, "", "  ", "aaaaaaaaaaaaa banana", "It's we'll I'd THEY'RE", "Straße ΑΣΣ İstanbul ǅ", "é Ω ﬁ ½ ٣٤", "<|startoftext|>Hi<|endoftext|>", "<|ENDOFTEXT|>",
    "a\u0085b c d\x1ce​f　g", "日本語 한국어 🙂👩‍👩‍👧", "\x00\x01 tab\tnew\r\nline", "1234567890", "!!??...''''s", "zz" * 3000,
]


def test_tokens_equal_the_tokenizers_library(spark, sf001, tokenizer_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    library.no_truncation()
    library.no_padding()
    content = open(tokenizer_path, encoding="utf-8").read()
    texts = dict(enumerate(ODD_TEXTS, start=10**9)) | {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.id: tuple(r)[1:] for r in word_bpe.token_digests(table, content).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()), text
    encoded = word_bpe.encode_texts(table.filter("doc_id >= 1000000000"), content)
    assert {r.id: r.text for r in word_bpe.decode_ids(encoded, content).collect()} == {
        10**9 + k: library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for k, t in enumerate(ODD_TEXTS)
    }


def test_remembered_words_can_be_forgotten(tokenizer_path, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED_WORDS", 3)
    bpe = word_bpe.WordBpe(open(tokenizer_path, encoding="utf-8").read())
    texts = ["one two three four", "five <|endoftext|> six", "one two"]
    again = [bpe.encode([t]) for t in texts]
    assert [next(a).tolist() for a in again] == [a.tolist() for a in word_bpe.WordBpe(open(tokenizer_path, encoding="utf-8").read()).encode(texts)]


def test_passages_are_found_in_every_later_document(spark):
    rng = random.Random(8)
    passage = prose(rng, 55).replace("\n", " ")
    texts = {i: prose(rng, 80) for i in range(40)}
    shared = range(5, 30, 5)
    for i in shared:
        cut = rng.randrange(len(texts[i]))
        texts[i] = f"{texts[i][:cut]} {passage} {texts[i][cut:]}"
    texts |= {50: None, 51: "", 52: "short", 53: texts[1], 54: "é" * 3000}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, digest int")
    rows = chunk_dedup.repeated_passages(table).collect()
    assert {r.id for r in rows} == {*shared, 53} - {5}
    for r in rows:
        data = texts[r.id].encode()[r.start : r.end]
        assert r.sources == ([1] if r.id == 53 else [5]) and data in texts[r.sources[0]].encode()
    cut = {r.id: r.text for r in chunk_dedup.cut_passages(table, chunk_dedup.repeated_passages(table)).collect()}
    assert cut[53] == "" and cut[50] is None and cut[0] == texts[0]
    assert chunk_dedup.repeated_passages(table.limit(0)).count() == 0


def test_chunks_do_not_depend_on_neighbouring_texts(docs, corpus):
    whole = chunk_dedup.text_chunks(docs).groupBy("id").agg(F.sum(F.col("end") - F.col("start")).alias("n"), F.max("end").alias("end"))
    for r in whole.collect():
        assert r.n == r.end == len(corpus[r.id].encode())
    alone = chunk_dedup.text_chunks(docs.repartition(100, "doc_id"))
    assert sorted(alone.collect()) == sorted(chunk_dedup.text_chunks(docs.coalesce(1)).collect())


def test_alignment_is_common_and_rising():
    rng = random.Random(2)
    for _ in range(300):
        a, b = [[rng.randrange(9) for _ in range(rng.randrange(12))] for _ in range(2)]
        pairs = line_dedup.patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x < u and y < v for (x, y), (u, v) in zip(pairs, pairs[1:]))
    assert line_dedup.patience_align([1, 2, 3, 4], [9, 2, 8, 3, 4]) == [(1, 1), (2, 3), (3, 4)]


def test_lines_are_deleted_from_later_documents_only(spark):
    a, b, c, d = ("a first line that is long enough to count as copied", "a second line that is long enough to count as copied", "short", "a line of its own that nobody else has in this table")
    texts = {1: f"{a}\n{c}\n{b}", 2: f"{d} 2\n{a}\n{c}\n{b}\n", 3: f"{b}\n{d} 3\n{a}", 4: f"{a}\n{a}", 5: c, 6: None, 7: "", 8: f"{d} 8\r\n\n{c}", 9: f"{a}\n{c}\n{b}"}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, cut string")
    out = line_dedup.dedup_lines(table)
    assert out.columns == [*table.columns, "n_lines", "n_cut"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {**texts, 2: f"{d} 2\n", 3: f"{d} 3", 4: "", 9: ""}
    assert line_dedup.dedup_lines(table.limit(0)).count() == 0


def test_no_line_is_lost_and_no_shared_line_stays(spark, docs, corpus):
    got = {r.doc_id: (r.text or "").split("\n") for r in line_dedup.dedup_lines(docs).collect()}
    long = lambda lines: {x for x in lines if len(x.strip()) >= line_dedup.MIN_CHARS}
    assert set().union(*map(long, got.values())) == {x for t in corpus.values() for x in long((t or "").split("\n"))}
    seen: set = set()
    for i in sorted(got):
        assert not long(got[i]) & seen
        seen |= long(got[i])


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1)
    row = lambda k, url, hours, status, headers, body=None: (k, url, start + timedelta(hours=hours) if hours is not None else None, status, headers, body)
    rows = [
        row(1, "http://www.Example.com/a/?utm_source=x", 0, 200, {"ETag": '"1"', "Server": "s", "Date": "d1"}, "one"),
        row(2, "https://example.com/a", 5, 200, {"ETag": '"2"', "Server": "s", "Date": "d2"}, "two"),
        row(3, "https://example.com/a#top", 4, 304, {"etag": 'W/"1"', "Date": "d3", "Server": "other"}),
        row(4, "https://example.com/a", 50, 304, {"etag": '"2"'}),
        row(5, "https://example.com/a", 60, 304, {"etag": '"1"'}),
        row(6, "https://example.com/a", 60, 304, {}),
        row(7, "https://example.com/b", 60, 304, {"etag": '"1"'}),
        row(8, None, 60, 304, None),
        row(9, "https://example.com/a", None, 304, {"etag": '"2"'}),
        row(10, "https://example.com/a", 70, 404, {"x": "y"}, "gone"),
        row(11, "https://example.com/c?id=1&ref=z", 1, 200, {"Last-Modified": "m"}, "c"),
        row(12, "https://example.com/c?id=1", 1, 304, {"last-modified": "m"}),
        row(13, "https://example.com/c?id=1", 0, 304, {"last-modified": "m"}),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string").withColumn("origin", F.lit(1))
    got = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert len(got) == len(rows)
    assert {k: (r.outcome, r.refers_to, r.body) for k, r in got.items()} == {
        1: ("response", 1, "one"), 2: ("response", 2, "two"), 3: ("resolved", 1, "one"), 4: ("resolved", 2, "two"), 5: ("changed", None, None), 6: ("unverified", None, None),
        7: ("orphan", None, None), 8: ("orphan", None, None), 9: ("orphan", None, None), 10: ("other", None, "gone"), 11: ("response", 11, "c"), 12: ("resolved", 11, "c"), 13: ("orphan", None, None),
    }
    assert got[3].headers == {"etag": 'W/"1"', "date": "d3", "server": "s"}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_pair_terms_equal_all_products():
    rng = np.random.default_rng(0)
    model = quality_model.Model(0.1, rng.normal(size=quality_model.FEATURES), rng.normal(size=(quality_model.FEATURES, quality_model.FACTORS)) / 3)
    ids, x = np.array([5, 9, 70]), np.array([0.5, 1.0, 0.2])
    total = 0.1 + (model.weights[ids] * x).sum()
    total += sum(model.factors[ids[i]] @ model.factors[ids[j]] * x[i] * x[j] for i in range(3) for j in range(i))
    assert quality_model.predict(model, np.zeros(3, int), ids, x)[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_classifier_is_accurate_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.train_quality_model(docs, labels.filter("doc_id % 3 != 1"))
    rows = docs.withColumn("score", quality_model.quality_score(docs, model)).join(labels.filter("doc_id % 3 = 1"), "doc_id").collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows]
    assert len(right) > 100 and np.mean(right) > 0.95


def test_classifier_scores_odd_texts_and_one_class(spark, docs, no_docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    one = quality_model.train_quality_model(docs, labels)
    assert docs.filter(quality_model.quality_score(docs, one) < 0.9).count() == 0
    none = quality_model.train_quality_model(docs, labels.limit(0))
    scores = [r[0] for r in docs.select(quality_model.quality_score(docs, none)).collect()]
    assert scores == [0.5] * docs.count()
    assert no_docs.select(quality_model.quality_score(no_docs, one)).count() == 0
