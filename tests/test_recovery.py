"""Stored tables survive a stop at any point of a write; exports and results stay readable."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plancast.plans import consolidation, merges, variance
from plancast.sources import merge, versions
from plancast.sources.readers import read_source
from plancast.sources.sinks import export_csv, publish_table, read_csv_export
from plancast.streaming import upserts


class Stopped(RuntimeError):
    """Stands for a run that ends in the middle of a write."""


@pytest.fixture
def stop_writing(monkeypatch):
    """Make writes to one table end before they are complete, with some of their files in place."""

    def arm(module, path):
        real = module.store

        def half(rows, target, partition_by=None):
            if target != path:
                return real(rows, target, partition_by)
            real(rows.sample(0.5, seed=1), target, partition_by)
            fs, mark = versions.file_at(rows.sparkSession, f"{versions.latest_version(rows.sparkSession, target)}/{versions.COMPLETE}")
            fs.delete(mark, False)
            raise Stopped

        monkeypatch.setattr(module, "store", half)
        return lambda: monkeypatch.setattr(module, "store", real)

    return arm


def same_rows(a, b):
    columns = sorted(a.columns)
    assert a.select(columns).exceptAll(b.select(columns)).count() == 0
    assert b.select(columns).exceptAll(a.select(columns)).count() == 0


@pytest.mark.parametrize("name", ["deal_records", "ledger_lines"])
def test_merge_resumes_after_a_stop(spark, data_root, tmp_path, stop_writing, name):
    folder, path = f"{data_root}/sf0.001", f"{tmp_path}/{name}"
    apply, batch = {
        "deal_records": (merges.apply_deal_slice, consolidation.deals_current),
        "ledger_lines": (merges.apply_ledger_slice, variance.ledger_current),
    }[name]
    raw = read_source(spark, folder, name)
    part = F.pmod(F.xxhash64("entity_id"), F.lit(2))
    apply(spark, raw.filter(part == 0), path)
    want = batch(spark, folder)
    before = merge.read_table(spark, path, want.columns).collect()
    resume = stop_writing(merge, path)
    with pytest.raises(Stopped):
        apply(spark, raw.filter(part == 1), path)
    resume()
    # The table is as it was, and the merge can be repeated.
    assert sorted(map(str, merge.read_table(spark, path, want.columns).collect())) == sorted(map(str, before))
    apply(spark, raw.filter(part == 1), path)
    same_rows(merge.read_table(spark, path, want.columns), want)


def test_a_reader_keeps_the_version_it_started_with(spark, tmp_path):
    path = str(tmp_path / "table")
    assert versions.read_latest(spark, path) is None
    first = versions.store(spark.range(3), path)
    # A result may be made from the table it takes the place of.
    second = versions.store(versions.read_latest(spark, path).unionByName(spark.range(2)), path)
    assert (first.count(), second.count(), versions.read_latest(spark, path).count()) == (3, 5, 5)


def test_outputs_of_a_stopped_job_do_not_count(spark, tmp_path):
    path = str(tmp_path / "run")
    with versions.new_version(spark, path) as first:
        spark.range(3).write.parquet(f"{first}/a")
    with pytest.raises(Stopped), versions.new_version(spark, path) as second:
        spark.range(4).write.parquet(f"{second}/a")
        raise Stopped
    assert versions.latest_version(spark, path) == first
    with versions.new_version(spark, path) as third:
        spark.range(5).write.parquet(f"{third}/a")
    assert versions.latest_version(spark, path) == third and len({first, second, third}) == 3


def test_publishing_leaves_managed_tables_alone(spark, tmp_path):
    spark.range(2).write.saveAsTable("kept_by_the_warehouse")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        publish_table(spark.range(5), "kept_by_the_warehouse", f"{tmp_path}/a")
    assert spark.table("kept_by_the_warehouse").count() == 2
    for n in (3, 4):
        assert publish_table(spark.range(n), "published_twice", f"{tmp_path}/{n}") == n == spark.table("published_twice").count()
    assert spark.read.parquet(f"{tmp_path}/3").count() == 3


def test_revenue_totals_resume_after_a_stop(spark, data_root, tmp_path, stop_writing):
    folder, base = f"{data_root}/sf0.001", str(tmp_path)
    raw = read_source(spark, folder, "deal_records")
    part = F.pmod(F.xxhash64("deal_id"), F.lit(2))
    upserts.apply_revenue_batch(spark, raw.filter(part == 0), 0, base)
    resume = stop_writing(upserts, f"{base}/totals")
    with pytest.raises(Stopped):
        upserts.apply_revenue_batch(spark, raw.filter(part == 1), 1, base)
    resume()
    upserts.apply_revenue_batch(spark, raw.filter(part == 1), 1, base)
    want = consolidation.monthly_revenue(spark, folder)
    got = versions.read_latest(spark, f"{base}/totals")
    keys = ["entity_id", "month", "region", "deal_count"]
    same_rows(got.select(keys), want.select(keys))


def test_text_reads_back_unchanged_from_an_export(spark, tmp_path):
    texts = [" North", "South ", "", None, 'say "hi"', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", "a,b", "é", "#x", " "]
    rows = spark.createDataFrame([(i, t, dt.datetime(2024, 1, 1, 1, 2, 3, 456)) for i, t in enumerate(texts)], "id int, text string, at timestamp")
    assert export_csv(rows, f"{tmp_path}/out") == len(texts)
    assert sorted(read_csv_export(spark, f"{tmp_path}/out", rows.schema).collect()) == sorted(rows.collect())


def test_hotspots_of_two_inputs_stay_apart(spark, data_root):
    folders = [f"{data_root}/sf0.001", f"{data_root}/sf0.01"]
    built = [variance.signal_hotspots(spark, f) for f in folders]
    again = [variance.signal_hotspots(spark, f).collect() for f in folders]
    assert [sorted(b.collect()) for b in built] == [sorted(a) for a in again]
    assert again[0] != again[1]
