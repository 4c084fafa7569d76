"""Every pipeline stage on odd rows: nulls, empty and long texts, copies, clashing column names, empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from plancast.llm import source_mix
from tests.llm import plain

FILTERS = pipeline.STAGES[:-1]


@pytest.fixture(scope="module")
def wide(docs):
    """The made-up corpus with repeated rows and more columns named like those the stages use inside."""
    named = docs.withColumns({c: F.lit(c) for c in ("rest", "cut", "n_cut", "n_lines", "size", "taken", "copy", "copies", "score")})
    return named.unionByName(named.filter("doc_id % 4 = 0")).withColumn("lang", F.lit(None).cast("string"))


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    """Labels made up for the test: texts with more than three words are good."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, int(len((t or "").split()) > 3)) for i, t in corpus.items()]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", FILTERS)
def test_stages_keep_the_columns(spark, wide, folder, name, stage):
    out = stage(spark, wide, folder)
    assert out.schema.names == wide.schema.names
    assert [f.dataType for f in out.schema] == [f.dataType for f in wide.schema]
    plain_columns = [c for c in wide.columns if c not in ("text", "n_chars")]
    before = {tuple(r) for r in wide.select(*plain_columns).collect()}
    rows = out.select(*plain_columns).collect()
    assert rows and {tuple(r) for r in rows} <= before


@pytest.mark.parametrize("name, stage", FILTERS)
def test_stages_pass_empty_tables(spark, wide, folder, name, stage):
    assert stage(spark, wide.limit(0), folder).count() == 0


def test_one_document_of_each_group_stays(spark, wide, folder, corpus):
    groups = plain.near_duplicate_groups(corpus, percent=80)
    want = sorted(i for i, (_, group) in groups.items() if i == group)
    rows = Counter(r.doc_id for r in pipeline.drop_near_duplicates(spark, wide, folder).select("doc_id").collect())
    assert sorted(rows) == want and all(n == 1 + (i % 4 == 0) for i, n in rows.items())


def test_similarity_of_four_fifths_is_a_near_duplicate(spark, folder):
    # Made-up words; 100 shingles of five words are shared, and the longer text adds 22 or 28.
    texts = [" ".join(f"{name}{k}" for k in range(n)) for name, n in (("near", 104), ("near", 126), ("far", 104), ("far", 132))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, folder).collect()) == [0, 2, 3]


def test_unshared_texts_pass_line_dedup_unchanged(spark, wide, folder, corpus):
    out = pipeline.drop_shared_lines(spark, wide, folder).select("doc_id", "text", "n_chars").collect()
    recorded = {r.doc_id: r.n_chars for r in wide.select("doc_id", "n_chars").collect()}
    for row in out:
        if row.text == corpus[row.doc_id]:
            assert row.n_chars == recorded[row.doc_id]
        else:
            assert row.n_chars == len(row.text) < len(corpus[row.doc_id]) and row.text.strip()
    kept = {row.doc_id for row in out}
    assert {i for i, t in corpus.items() if not t or len(t) < 40} <= kept


def test_repeated_rows_share_what_is_taken(wide):
    mix = source_mix.mix_sources(wide)
    taken: Counter = Counter()
    for r in mix.collect():
        taken[r.id] += r.taken
    got: Counter = Counter()
    for r in source_mix.apply_mix(wide, mix).select("doc_id", "text").collect():
        got[r.doc_id] += len(plain.words(r.text))
    # An odd number of words over two rows leaves one word out.
    assert all(0 <= taken[i] - got[i] <= (i % 4 == 0) for i in taken | got)
