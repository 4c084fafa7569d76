"""End-to-end report jobs: the variance run, report exports and published tables.

All that a run writes takes the place of what earlier ones wrote at once, so a
rerun after a stop gives the same files and tables. Intermediate results that
several outputs share are written once and read back, which both avoids
recomputation and gives a lost executor a durable point to restart from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.operators import consolidate as C
from plancast.operators import correlation as R
from plancast.operators import deals as D
from plancast.operators import ledger as L
from plancast.operators import quality as Q
from plancast.operators import variance as V
from plancast.plans import forecasting
from plancast.plans import consolidation as PC
from plancast.plans import variance as PV
from plancast.sources.readers import read_source
from plancast.sources.sinks import export_csv, publish_table, publish_tables, write_table
from plancast.sources.storage import dataset_path
from plancast.sources.versions import new_version


def publish_variance_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gl_actuals, fpa_unified and variance_signals as catalog tables; report their row counts."""
    current = PV.shared_current_ledger(spark, data_dir)
    tables = {
        "gl_actuals": current,
        "fpa_unified": PC.unified_monthly_view(spark, data_dir),
        "variance_signals": V.signals(V.classify(current)),
    }
    with new_version(spark, dataset_path(spark, data_dir, "tables", "published")) as out:
        counts = publish_tables(tables, out)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def variance_attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole variance job for every unit; returns the top-anomaly report rows.

    Steps: audit the three sources; build the current ledger, classify it
    and rank anomalies; build the monthly view and correlate its metrics;
    write each output and publish the signal table for SQL.
    """
    names = ("deal_records", "ledger_lines", "region_ops")
    src = {name: read_source(spark, data_dir, name) for name in names}
    with new_version(spark, dataset_path(spark, data_dir, "variance_run")) as out:
        write_table(Q.quality_scorecard(src), f"{out}/quality_scorecard")

        write_table(L.ledger_current(src["ledger_lines"]), f"{out}/ledger_current")
        current = spark.read.parquet(f"{out}/ledger_current")
        write_table(V.classify(current), f"{out}/classified_ledger")
        classified = spark.read.parquet(f"{out}/classified_ledger")
        write_table(V.top_anomalies(classified), f"{out}/top_anomalies")
        publish_table(V.signals(classified), "variance_signals", f"{out}/variance_signals")

        revenue = D.monthly_revenue(D.deals_current(src["deal_records"]))
        unified = C.unified_view(revenue, src["region_ops"], C.monthly_costs(current))
        write_table(unified, f"{out}/unified_view")
        unified = spark.read.parquet(f"{out}/unified_view")
        export_csv(unified, f"{out}/unified_view_csv")
        write_table(R.correlation_matrix(unified), f"{out}/kpi_correlations")
        write_table(R.top_correlations(spark.read.parquet(f"{out}/kpi_correlations")), f"{out}/top_kpi_correlations")
    return spark.read.parquet(f"{out}/top_anomalies")


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five report outputs as comma-separated folders with a header row.

    Returns one row per export: its name, data rows written and columns.
    """
    classified = PV.classified_ledger(spark, data_dir)
    reports = {
        "features": forecasting.export_features(forecasting.feature_rows(spark, data_dir)),
        "forecast": forecasting.revenue_forecast_run(spark, data_dir),
        "top_anomalies": V.top_anomalies(classified),
        "classified_ledger": classified,
        "unified_view": PC.unified_monthly_view(spark, data_dir),
    }
    rows = []
    with new_version(spark, dataset_path(spark, data_dir, "exports")) as out:
        for name, df in reports.items():
            rows.append((name, export_csv(df, f"{out}/{name}"), len(df.columns)))
    return spark.createDataFrame(rows, "name string, row_count long, column_count int")


def _publish_counts_sql() -> str:
    from plancast.plans.consolidation import UNIFIED_MONTHLY_VIEW_SQL
    from plancast.plans.variance import CLASSIFY_LEDGER_SQL, LEDGER_CURRENT_SQL

    return f"""
SELECT 'gl_actuals' AS table_name, count(*) AS row_count FROM ({LEDGER_CURRENT_SQL})
UNION ALL
SELECT 'fpa_unified', count(*) FROM ({UNIFIED_MONTHLY_VIEW_SQL})
UNION ALL
SELECT 'variance_signals', count(*) FROM ({CLASSIFY_LEDGER_SQL}) WHERE is_signal
"""


# Rows held by each published table after a publish.
PUBLISH_VARIANCE_TABLES_SQL = _publish_counts_sql()


def _export_counts_sql() -> str:
    from plancast.plans.consolidation import UNIFIED_MONTHLY_VIEW_SQL
    from plancast.plans.forecasting import INVOICE_FEATURES_SQL, SERIES_TAIL_SQL
    from plancast.plans.variance import CLASSIFY_LEDGER_SQL, TOP_ANOMALIES_SQL

    return f"""
SELECT 'features' AS name, count(*) AS row_count, CAST(25 AS INTEGER) AS column_count FROM ({INVOICE_FEATURES_SQL})
UNION ALL
SELECT 'forecast', 4 * count(*), CAST(8 AS INTEGER) FROM ({SERIES_TAIL_SQL})
UNION ALL
SELECT 'top_anomalies', count(*), CAST(11 AS INTEGER) FROM ({TOP_ANOMALIES_SQL})
UNION ALL
SELECT 'classified_ledger', count(*), CAST(16 AS INTEGER) FROM ({CLASSIFY_LEDGER_SQL})
UNION ALL
SELECT 'unified_view', count(*), CAST(16 AS INTEGER) FROM ({UNIFIED_MONTHLY_VIEW_SQL})
"""


# Data rows and columns of each delimited export.
EXPORT_REPORT_FILES_SQL = _export_counts_sql()
