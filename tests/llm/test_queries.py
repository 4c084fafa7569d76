"""The corpus jobs as they are run: columns, types, and what their results promise."""

from __future__ import annotations

from zlib import crc32

import pytest

import corpus_pipeline
from plancast.llm import queries

TOKENS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
JOBS = {
    queries.license_labels: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    queries.rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.shared_passages: "doc_id bigint, start int, end int, sources array<bigint>",
    queries.similar_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    queries.lines_deduplicated: "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines bigint, n_cut bigint",
    queries.source_mixture: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.token_checksums: TOKENS,
    queries.byte_token_checksums: TOKENS,
    queries.duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.benchmark_matches: "item_id bigint, rank int, doc_id bigint, score bigint",
    queries.whitened_vectors: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
}
ONE_ROW_EACH = {
    queries.license_labels, queries.rule_verdicts, queries.lines_deduplicated, queries.source_mixture,
    queries.token_checksums, queries.byte_token_checksums, queries.duplicate_groups, queries.quality_scores,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_return_their_columns(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    out = job(spark, folder)
    found = {f.name: f.dataType.simpleString() for f in out.schema}
    want = dict(c.split(" ") for c in JOBS[job].split(", "))
    assert {c: found.get(c) for c in want} == want
    rows = out.collect()
    assert rows
    if job in ONE_ROW_EACH:
        ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
        assert sorted(r.doc_id for r in rows) == sorted(ids)
    if job is queries.duplicate_groups:
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    if job is queries.quality_scores:
        assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.5) for r in rows)
    if job is queries.whitened_vectors:
        assert {r.component for r in rows} == set(range(1, 33)) and len({r.identity_error for r in rows}) == 1
        assert all(r.identity_error < 1e-4 and 0 < r.explained < 1 for r in rows)


def test_labels_of_held_out_rows_do_not_count(spark, data_root, tmp_path):
    """Turning around the labels of the held-out third changes no score."""
    folder = f"{data_root}/sf0.001"
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    turned = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - quality, quality) as quality")
    turned.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(queries.quality_scores(spark, folder).collect())


def test_pipeline_runs_and_resumes(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    want = sorted(corpus_pipeline.run(spark, folder).collect())
    assert want and set(want[0].asDict()) == {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256"}
    calls: list[str] = []

    def watched(name, stage, fails):
        def run(*args):
            calls.append(name)
            if fails:
                raise InterruptedError(name)
            return stage(*args)

        return name, run

    stages = corpus_pipeline.STAGES
    names = [name for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, f, n == names[3]) for n, f in stages])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, "resumed")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, f, False) for n, f in stages])
    assert sorted(corpus_pipeline.run(spark, folder, "resumed").collect()) == want
    assert calls == [*names[:4], *names[3:]]
    assert sorted(corpus_pipeline.run(spark, folder, "resumed").collect()) == want and len(calls) == 6
