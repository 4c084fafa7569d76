"""Spark jobs against their DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from plancast.plans import audit, consolidation, forecasting, merges, reports, variance
from plancast.streaming import upserts
from tests.compare import assert_same_rows

TABLES = ("deal_records", "ledger_lines", "invoice_weeks", "region_ops")

CASES = {
    "ledger_current": (variance.ledger_current, variance.LEDGER_CURRENT_SQL, ["entity_id", "month", "department", "cost_type"]),
    "classify_ledger": (variance.classify_ledger, variance.CLASSIFY_LEDGER_SQL, ["entity_id", "month", "department", "cost_type"]),
    "top_anomalies": (variance.top_anomalies, variance.TOP_ANOMALIES_SQL, ["entity_id", "rank"]),
    "signal_summary": (variance.signal_summary, variance.SIGNAL_SUMMARY_SQL, ["entity_id"]),
    "ledger_iqr_fences": (variance.ledger_iqr_fences, variance.LEDGER_IQR_FENCES_SQL, ["entity_id", "department", "cost_type"]),
    "department_signal_counts": (variance.department_signal_counts, variance.DEPARTMENT_SIGNAL_COUNTS_SQL, ["entity_id", "department"]),
    "sigma_thresholds": (variance.sigma_thresholds, variance.SIGMA_THRESHOLDS_SQL, ["entity_id"]),
    "deals_current": (consolidation.deals_current, consolidation.DEALS_CURRENT_SQL, ["deal_id"]),
    "monthly_revenue": (consolidation.monthly_revenue, consolidation.MONTHLY_REVENUE_SQL, ["entity_id", "month", "region"]),
    "revenue_source_reconciliation": (consolidation.revenue_source_reconciliation, consolidation.REVENUE_SOURCE_RECONCILIATION_SQL, ["entity_id", "month", "region"]),
    "signal_revisions": (variance.signal_revisions, variance.SIGNAL_REVISIONS_SQL, ["entity_id", "month", "department", "cost_type"]),
    "monthly_costs": (consolidation.monthly_costs, consolidation.MONTHLY_COSTS_SQL, ["entity_id", "month"]),
    "revenue_ops_join": (consolidation.revenue_ops_join, consolidation.REVENUE_OPS_JOIN_SQL, ["entity_id", "month", "region"]),
    "unified_monthly_view": (consolidation.unified_monthly_view, consolidation.UNIFIED_MONTHLY_VIEW_SQL, ["entity_id", "month"]),
    "invoice_measures": (forecasting.invoice_measures, forecasting.INVOICE_MEASURES_SQL, ["entity_id", "region", "week_start"]),
    "invoice_week_grid": (forecasting.invoice_week_grid, forecasting.INVOICE_WEEK_GRID_SQL, ["entity_id", "region", "week_start"]),
    "late_arrivals": (audit.late_arrivals, audit.LATE_ARRIVALS_SQL, ["source", "month"]),
    "ledger_zscores": (variance.ledger_zscores, variance.LEDGER_ZSCORES_SQL, ["entity_id", "month", "department", "cost_type"]),
    "signal_tier_counts": (variance.signal_tier_counts, variance.SIGNAL_TIER_COUNTS_SQL, ["entity_id", "impact_tier"]),
    "department_signal_variance": (variance.department_signal_variance, variance.DEPARTMENT_SIGNAL_VARIANCE_SQL, ["entity_id", "department"]),
    "ledger_line_variance": (variance.ledger_line_variance, variance.LEDGER_LINE_VARIANCE_SQL, ["entity_id", "month", "department", "cost_type", "loaded_at"]),
    "ledger_restatements": (variance.ledger_restatements, variance.LEDGER_RESTATEMENTS_SQL, ["entity_id", "month", "department", "cost_type"]),
    "quarantine_ledger_rows": (consolidation.quarantine_ledger_rows, variance.QUARANTINE_LEDGER_ROWS_SQL, ["entity_id", "month", "department", "cost_type", "loaded_at"]),
    "deal_version_changes": (consolidation.deal_version_changes, consolidation.DEAL_VERSION_CHANGES_SQL, ["deal_id"]),
    "monthly_tolerance_flags": (consolidation.monthly_tolerance_flags, consolidation.MONTHLY_TOLERANCE_FLAGS_SQL, ["entity_id", "month"]),
    "monthly_budget_vs_actual": (consolidation.monthly_budget_vs_actual, consolidation.MONTHLY_BUDGET_VS_ACTUAL_SQL, ["entity_id", "month"]),
    "kpi_correlations": (consolidation.kpi_correlations, consolidation.KPI_CORRELATIONS_SQL, ["entity_id", "metric_a", "metric_b"]),
    "top_kpi_correlations": (consolidation.top_kpi_correlations, consolidation.TOP_KPI_CORRELATIONS_SQL, ["entity_id", "rank"]),
    "correlation_triangle": (consolidation.correlation_triangle, consolidation.CORRELATION_TRIANGLE_SQL, ["entity_id", "row_index", "col_index"]),
    "week_calendar_features": (forecasting.week_calendar_features, forecasting.WEEK_CALENDAR_FEATURES_SQL, ["week_start"]),
    "quality_scorecard": (audit.quality_scorecard, audit.QUALITY_SCORECARD_SQL, ["source"]),
    "source_profile": (audit.source_profile, audit.SOURCE_PROFILE_SQL, ["source", "column_name"]),
    "interpolate_invoice_gaps": (forecasting.interpolate_invoice_gaps, forecasting.INTERPOLATE_INVOICE_GAPS_SQL, ["entity_id", "region", "week_start"]),
    "invoice_features": (forecasting.invoice_features, forecasting.INVOICE_FEATURES_SQL, ["entity_id", "region", "week_start"]),
    "holdout_split": (forecasting.holdout_split, forecasting.HOLDOUT_SPLIT_SQL, ["entity_id", "region", "week_start"]),
    "quarterly_cost_means": (forecasting.quarterly_cost_means, forecasting.QUARTERLY_COST_MEANS_SQL, ["entity_id", "region", "quarter_label"]),
    "margin_band": (forecasting.margin_band, forecasting.MARGIN_BAND_SQL, ["entity_id", "region", "week_start"]),
    "series_tail": (forecasting.series_tail, forecasting.SERIES_TAIL_SQL, ["entity_id", "region"]),
    "series_coverage": (forecasting.series_coverage, forecasting.SERIES_COVERAGE_SQL, ["entity_id", "region"]),
    "future_features": (forecasting.future_features, forecasting.FUTURE_FEATURES_SQL, ["entity_id", "region", "step"]),
    "signal_hotspots": (variance.signal_hotspots, variance.SIGNAL_HOTSPOTS_REFERENCE_SQL, ["entity_id", "rank"]),
    "anomaly_report_rows": (variance.anomaly_report_rows, variance.ANOMALY_REPORT_ROWS_SQL, ["entity_id", "rank"]),
    "quarantine_deal_rows": (consolidation.quarantine_deal_rows, consolidation.QUARANTINE_DEAL_ROWS_SQL, ["deal_id", "extracted_at"]),
    "valid_ledger_rows": (consolidation.valid_ledger_rows, consolidation.VALID_LEDGER_ROWS_SQL, ["entity_id", "month", "department", "cost_type", "loaded_at"]),
    "ledger_variance_reconciliation": (variance.ledger_variance_reconciliation, variance.LEDGER_VARIANCE_RECONCILIATION_SQL, ["entity_id", "month", "department", "cost_type"]),
    "invoice_cost_reconciliation": (forecasting.invoice_cost_reconciliation, forecasting.INVOICE_COST_RECONCILIATION_SQL, ["entity_id", "region", "week_start"]),
    "valid_deal_rows": (consolidation.valid_deal_rows, consolidation.VALID_DEAL_ROWS_SQL, ["deal_id", "extracted_at"]),
    "ingest_sources": (audit.ingest_sources, audit.INGEST_SOURCES_SQL, ["source"]),
    "publish_variance_tables": (reports.publish_variance_tables, reports.PUBLISH_VARIANCE_TABLES_SQL, ["table_name"]),
    "variance_attribution_run": (reports.variance_attribution_run, variance.TOP_ANOMALIES_SQL, ["entity_id", "rank"]),
    "deal_upsert": (merges.deal_upsert, consolidation.DEALS_CURRENT_SQL, ["deal_id"]),
    "ledger_upsert": (merges.ledger_upsert, variance.LEDGER_CURRENT_SQL, ["entity_id", "month", "department", "cost_type"]),
    "deal_upsert_stream": (upserts.deal_upsert_stream, consolidation.DEALS_CURRENT_SQL, ["deal_id"]),
    "ledger_upsert_stream": (upserts.ledger_upsert_stream, variance.LEDGER_CURRENT_SQL, ["entity_id", "month", "department", "cost_type"]),
    "monthly_revenue_stream": (upserts.monthly_revenue_stream, consolidation.MONTHLY_REVENUE_SQL, ["entity_id", "month", "region"]),
    "invoice_weeks_stream": (upserts.invoice_weeks_stream, forecasting.INVOICE_WEEKS_STREAM_SQL, ["entity_id", "region", "week_start"]),
    "standardize_features": (forecasting.standardize_features, forecasting.STANDARDIZE_FEATURES_SQL, ["entity_id", "region", "feature"]),
    "variance_histogram": (variance.variance_histogram, variance.VARIANCE_HISTOGRAM_SQL, ["entity_id", "bin"]),
    "ledger_as_of": (variance.ledger_as_of, variance.LEDGER_AS_OF_SQL, ["entity_id", "as_of", "month"]),
    "restatement_triangle": (variance.restatement_triangle, variance.RESTATEMENT_TRIANGLE_SQL, ["entity_id", "as_of", "month"]),
    "possible_duplicate_deals": (consolidation.possible_duplicate_deals, consolidation.POSSIBLE_DUPLICATE_DEALS_SQL, ["deal_id_a", "deal_id_b"]),
    "late_series_alerts": (upserts.late_series_alerts, upserts.LATE_SERIES_ALERTS_SQL, ["entity_id", "region", "silent_since"]),
    "variance_drilldown": (variance.variance_drilldown, variance.VARIANCE_DRILLDOWN_SQL, ["level", "entity_id", "department", "cost_type", "month"]),
    "export_report_files": (reports.export_report_files, reports.EXPORT_REPORT_FILES_SQL, ["name"]),
}


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    fn, sql, key = CASES[name]
    data_dir = f"{data_root}/{folder}"
    actual = fn(spark, data_dir).toPandas()
    expected = duck(data_dir, sql)
    expected = expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected
    assert_same_rows(actual, expected, key)
