"""Plan shape and partitioning properties of the main jobs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from plancast.plans import consolidation, forecasting, merges, variance
from plancast.sources import merge, versions
from plancast.sources.schemas import DEAL_RECORDS
from tests.compare import assert_same_rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_variance_jobs_stay_in_the_jvm(spark, sf001):
    for df in (variance.classify_ledger(spark, sf001), variance.top_anomalies(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_versions_are_thinned_before_the_shuffle(spark, sf001):
    for df in (variance.ledger_current(spark, sf001), consolidation.deals_current(spark, sf001)):
        ops = operator_lines(df)
        assert 0 <= first_index(ops, "WindowGroupLimit") < first_index(ops, "Exchange"), ops


def test_no_ledger_window_is_partitioned_by_unit_alone(spark, sf001):
    text = plan_text(variance.classify_ledger(spark, sf001))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
    assert all(not s.strip().startswith("entity_id#") or "," in s.split(" ASC")[0] for s in specs)


def test_deal_scan_prunes_unused_columns(spark, sf001):
    text = plan_text(consolidation.monthly_revenue(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("notes" not in s for s in schemas)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = variance.classify_ledger(spark, sf001).toPandas()
        feats_one = forecasting.invoice_features(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = variance.classify_ledger(spark, sf001).toPandas()
        feats_seven = forecasting.invoice_features(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, seven, ["entity_id", "month", "department", "cost_type"])
    assert_same_rows(feats_one, feats_seven, ["entity_id", "region", "week_start"])


def first_index(text: str, *names: str) -> int:
    hits = [text.find(f") {n}") for n in names]
    hits = [h for h in hits if h >= 0]
    return min(hits) if hits else -1


def operator_lines(df) -> str:
    """The numbered operator list of the formatted plan, leaf first."""
    lines = [ln for ln in plan_text(df).splitlines() if re.match(r"^\(\d+\) ", ln)]
    return "\n".join(lines)


def test_copies_are_collapsed_before_the_first_shuffle(spark, sf001):
    for df in (
        forecasting.invoice_features(spark, sf001),
        variance.ledger_current(spark, sf001),
        consolidation.revenue_ops_join(spark, sf001),
    ):
        ops = operator_lines(df)
        first_exchange = first_index(ops, "Exchange")
        first_reduce = first_index(ops, "WindowGroupLimit", "HashAggregate")
        assert 0 <= first_reduce < first_exchange, ops


def test_merges_shuffle_whole_deals_once(spark, tmp_path, monkeypatch):
    plans = []

    def store(rows, *args):
        plans.append(plan_text(rows))
        return versions.store(rows, *args)

    monkeypatch.setattr(merge, "store", store)
    made_up = {"deal_id": "concat('D-', id % 40)", "close_date": "date_add(DATE'2024-01-01', int(id))", "extracted_at": "timestamp_seconds(id)"}
    deals = spark.range(60).select(*[F.expr(made_up.get(f.name, "id")).cast(f.dataType).alias(f.name) for f in DEAL_RECORDS])
    deals.write.parquet(f"{tmp_path}/source")
    for _ in range(2):
        merges.apply_deal_slice(spark, spark.read.parquet(f"{tmp_path}/source"), f"{tmp_path}/table")
    shuffled = [re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan) for plan in plans]
    assert [sum("notes#" in columns for columns in plan) for plan in shuffled] == [1, 1]
    # A first merge reads its source directly, without a stored copy of it.
    assert "ExistingRDD" not in plans[0]
    want = {f"D-{n}": str(n + 40 if n < 20 else n) for n in range(40)}
    assert {r.deal_id: r.notes for r in merge.read_table(spark, f"{tmp_path}/table", ["deal_id", "notes"]).collect()} == want
