"""Properties that hold for any input: repeated rows and row order change nothing."""

from __future__ import annotations

import tempfile

from plancast.plans import consolidation, forecasting, variance
from plancast.sources.readers import read_raw
from tests.compare import assert_same_rows

SOURCES = ("deal_records", "ledger_lines", "invoice_weeks", "region_ops")


def doubled_copy(spark, src_dir: str) -> str:
    """A folder whose tables hold every source row twice, in a shuffled order."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCES:
        raw = read_raw(spark, src_dir, name)
        raw.unionByName(raw).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_exact_repeats_change_nothing(spark, odd_dir):
    doubled = doubled_copy(spark, odd_dir)
    cases = [
        (variance.ledger_current, ["entity_id", "month", "department", "cost_type"]),
        (variance.classify_ledger, ["entity_id", "month", "department", "cost_type"]),
        (consolidation.deals_current, ["deal_id"]),
        (consolidation.monthly_revenue, ["entity_id", "month", "region"]),
        (consolidation.unified_monthly_view, ["entity_id", "month"]),
        (forecasting.invoice_features, ["entity_id", "region", "week_start"]),
    ]
    for fn, key in cases:
        assert_same_rows(fn(spark, doubled).toPandas(), fn(spark, odd_dir).toPandas(), key)
