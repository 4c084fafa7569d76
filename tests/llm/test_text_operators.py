"""License scan, quality rules, mixing and near duplicates against direct versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plancast.llm import license_scan, near_duplicates, quality_rules, source_mix
from plancast.llm.components import connected_components
from tests.llm import plain


@pytest.fixture(scope="module", params=["built", "sf0.01", "odd"])
def table(request, spark, docs):
    """Built rows, and the documents of the test folders."""
    if request.param == "built":
        return docs
    folder = request.getfixturevalue("sf001" if request.param == "sf0.01" else "odd_dir")
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts_of(table):
    return {r.doc_id: r.text for r in table.select("doc_id", "text").collect()}


def test_license_phrases_match_a_word_by_word_search(table):
    got = {r.id: r for r in license_scan.license_summary(license_scan.scan_licenses(table)).collect()}
    for i, text in texts_of(table).items():
        n, places = plain.phrase_places(text, license_scan.PHRASES)
        at = [p for p, _ in places]
        row = got[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n, len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_specific_license_suppresses_what_lies_inside():
    rules = license_scan.compile_rules()
    assert len(rules) > 200
    labels = lambda text: [(d[0], d[1], d[2]) for d in license_scan.detect(text.encode(), rules)]
    assert labels("licensed under the apache license version 2 0") == [("apache-2.0", 0, 8), ("apache", 3, 5)]
    assert labels("gnu lesser general public license version 3") == [("lgpl-3.0", 0, 7), ("gpl", 2, 5)]
    assert labels("spdx license identifier mit and bsd style license") == [("mit", 0, 4), ("bsd", 5, 8)]
    assert labels("permit licenses") == []


def test_quality_counts_match_a_direct_count(table):
    got = {r.id: r for r in quality_rules.quality_rules(table).collect()}
    for i, text in texts_of(table).items():
        row, want = got[i], plain.quality_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, i
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_quality_rules_run_without_python(spark, sf001):
    plan = quality_rules.quality_rules(spark.read.parquet(f"{sf001}/documents.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow", "Exchange"))


def test_mix_meets_every_budget(table):
    rows = source_mix.mix_sources(table).collect()
    by_id = {r.id: r for r in rows}
    sources = {r.doc_id: r.source for r in table.select("doc_id", "source").collect()}
    sizes: dict = {}
    for i, text in texts_of(table).items():
        assert by_id[i].size == len(plain.words(text))
        sizes[sources[i]] = sizes.get(sources[i], 0) + by_id[i].size
    want = plain.budgets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r.source_size == sizes[sources[r.id]]
        assert r.target == pytest.approx(want[sources[r.id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[sources[r.id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in sizes)
    assert sorted(rows) == sorted(source_mix.mix_sources(table.repartition(3)).collect())


def test_mixed_corpus_holds_the_words_taken(docs):
    mix = source_mix.mix_sources(docs)
    out = source_mix.apply_mix(docs, mix)
    assert out.columns == docs.columns
    words = out.select("doc_id", source_mix.count_words(F.col("text")).alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n"))
    got = {r.doc_id: r.n for r in words.collect()}
    assert all(got.get(r.id, 0) == r.taken for r in mix.collect())


def test_near_duplicate_groups_match_all_pairs(table):
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicates(table).collect()}
    assert got == plain.near_duplicate_groups(texts_of(table))


def test_large_buckets_give_the_same_groups(docs, monkeypatch):
    want = near_duplicates.near_duplicates(docs).collect()
    monkeypatch.setattr(near_duplicates, "LARGE", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == sorted(want)


def test_long_texts_meet_in_small_blocks(docs, monkeypatch, tmp_path):
    """The same groups, while no block of texts holds more than the bound and one text."""
    want = near_duplicates.near_duplicates(docs).collect()
    real, path = near_duplicates._link_blocks, str(tmp_path / "blocks")

    def watched(shingle, percent, miss):
        run = real(shingle, percent, miss)

        def noted(batches):
            for batch in batches:
                for column in batch.columns:
                    for block in column:
                        sizes = [len(t.split()) for t in block.values.field("text").to_pylist()]
                        with open(path, "a") as file:
                            file.write(f"{sum(sizes) - max(sizes)}\n")
                yield from run(iter([batch]))

        return noted

    monkeypatch.setattr(near_duplicates, "_link_blocks", watched)
    monkeypatch.setattr(near_duplicates, "LARGE", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 600)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == sorted(want)
    with open(path) as file:
        seen = list(map(int, file))
    # Members are dealt by hash, so a block may hold a few times its share.
    assert seen and max(seen) <= 5 * 600


def test_members_without_a_link_to_the_pivot_are_compared(spark):
    """Blocks of different components are compared inside a task; equal components are not."""
    import numpy as np
    import pyarrow as pa

    marks = np.random.default_rng(0).integers(0, 2**16, (4, 125), dtype=np.uint16)
    marks[3] = marks[0]
    member = [{"id": k, "component": min(k, 2), "mark": m.tobytes()} for k, m in enumerate(marks)]
    kind = pa.list_(pa.struct([("id", pa.int64()), ("component", pa.int64()), ("mark", pa.binary())]))
    batch = pa.RecordBatch.from_arrays([pa.array([member], kind), pa.array([member], kind)], names=["left", "right"])
    found = {(r["a"], r["b"]) for out in near_duplicates._compare_blocks(0.85, 1e-6)(iter([batch])) for r in out.to_pylist()}
    assert found == {(0, 3), (3, 0)}


def test_components_of_chains_stars_and_nothing(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(9)] + [(7, 7), (50, 50), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100} | {200 + i: 100 for i in range(9)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_few_links_need_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long").coalesce(1).checkpoint()
    context = spark.sparkContext
    for name, value in settings.items():
        spark.conf.set(name, value)
    context.setJobGroup("few links", "components of a chain")
    try:
        connected_components(links)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    status = context.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup("few links")]
    stages = [status.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    steps = sum(job is not None and len(job.stageIds) > 0 for job in jobs)
    assert sum(stage.numTasks for stage in stages if stage) < 20 * steps


def test_empty_tables_give_empty_results(no_docs):
    assert license_scan.license_summary(license_scan.scan_licenses(no_docs)).count() == 0
    assert quality_rules.quality_rules(no_docs).count() == 0
    assert source_mix.mix_sources(no_docs).count() == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_repeated_rows_are_copies(docs):
    twice = near_duplicates.near_duplicates(docs.unionByName(docs))
    once = near_duplicates.near_duplicates(docs)
    assert sorted(twice.collect()) == sorted(once.collect() * 2)


def test_spans_inside_equal_or_higher_rules_are_suppressed():
    rule = lambda priority, label, pattern: license_scan.Rule(priority, label, pattern.split()[0].encode(), license_scan._whole_words(pattern), False)
    rules = [rule(1, "low", "b c"), rule(2, "wide", "a b c d"), rule(3, "high", "c d"), rule(1, "edge", "d e")]
    found = license_scan.detect(b"a b c d e b c", rules)
    assert [(label, start, end) for label, start, end, _, _ in found] == [("wide", 0, 4), ("high", 2, 4), ("edge", 3, 5), ("low", 5, 7)]
    # Many detections in one text, as in a list of bundled licenses.
    many = license_scan.detect(b" ".join([b"a b c d e"] * 20_000), rules)
    assert [d[:3] for d in many[-3:]] == [("wide", 99_995, 99_999), ("high", 99_997, 99_999), ("edge", 99_998, 100_000)]
    assert len(many) == 60_000
