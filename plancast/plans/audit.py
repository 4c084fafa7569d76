"""Source audit and ingestion jobs over the four raw planning sources in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plancast.functions.columns import nan_safe
from plancast.operators import quality as Q
from plancast.sources.readers import read_raw
from plancast.sources.schemas import SOURCES
from plancast.sources.storage import dataset_path
from plancast.sources.versions import new_version

ALL_SOURCES = ("deal_records", "ledger_lines", "invoice_weeks", "region_ops")


def raw_sources(spark: SparkSession, data_dir: str, names=ALL_SOURCES) -> dict[str, DataFrame]:
    """Each source exactly as stored (NaN kept), after the strict schema check."""
    return {name: read_raw(spark, data_dir, name) for name in names}


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, period range and missing values per column of every source."""
    return Q.source_profile(raw_sources(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five audits on each raw source; the audit reports and never stops a run."""
    return Q.quality_scorecard(raw_sources(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows reach each source, per period month: rows, late rows and the largest lag."""
    return Q.late_arrivals(raw_sources(spark, data_dir))


def ingest(spark: SparkSession, data_dir: str, out_dir: str, names=ALL_SOURCES) -> DataFrame:
    """Write each source under its declared schema with NaN as null to the new folder ``out_dir/<name>``.

    A source whose columns or types differ from the declaration fails the
    job. Counts are observed while writing, so each source is scanned once.
    Returns one row per source: rows read and written, NaN cells and null cells.
    """
    # Check every schema before writing anything, so a mismatch leaves no partial ingest.
    sources = {name: read_raw(spark, data_dir, name) for name in names}
    rows = []
    for name, raw in sources.items():
        obs = Observation()
        observed = raw.observe(obs, F.count(F.lit(1)).alias("rows"), *Q.nan_and_null_cells(raw))
        nan_safe(observed).write.parquet(f"{out_dir}/{name}")
        m = obs.get
        rows.append((name, int(m["rows"]), int(m["rows"]), int(m["nan_cells"]), int(m["null_cells"])))
    return spark.createDataFrame(
        rows, "source string, rows_read long, rows_written long, nan_cells long, null_cells long"
    )


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four sources under declared schemas, NaN as null, one table each in place of earlier ones."""
    with new_version(spark, dataset_path(spark, data_dir, "ingest")) as out:
        return ingest(spark, data_dir, out)


def ingested_sources(spark: SparkSession, out_dir: str, names=ALL_SOURCES) -> dict[str, DataFrame]:
    """Tables written by :func:`ingest`, under their declared schemas."""
    return {name: spark.read.schema(SOURCES[name]).parquet(f"{out_dir}/{name}") for name in names}


# Reference SQL (DuckDB dialect) over the raw tables; the tests compare the
# Spark jobs above with these statements.

# Rows, late rows (loaded over 30 days after the period ended) and the largest lag per source and month.
LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT 'deal_records' AS source, close_date AS d, close_date + 1 AS period_end, extracted_at AS ts
  FROM deal_records WHERE close_date IS NOT NULL
  UNION ALL
  SELECT 'ledger_lines', month, CAST(date_trunc('month', month) + INTERVAL 1 MONTH AS DATE), loaded_at
  FROM ledger_lines WHERE month IS NOT NULL
  UNION ALL
  SELECT 'invoice_weeks', week_start, week_start + 7, loaded_at FROM invoice_weeks WHERE week_start IS NOT NULL
  UNION ALL
  SELECT 'region_ops', month, CAST(date_trunc('month', month) + INTERVAL 1 MONTH AS DATE), loaded_at
  FROM region_ops WHERE month IS NOT NULL
), l AS (
  SELECT source, CAST(date_trunc('month', d) AS DATE) AS month,
         date_diff('day', period_end, CAST(timezone('UTC', ts) AS DATE)) AS lag_days
  FROM r
)
SELECT source, month, count(*) AS rows, count(*) FILTER (WHERE lag_days > 30) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY source, month
"""


def _missing_sql(name: str, dtype: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if dtype == "double" else f"({name} IS NULL)"


def _scorecard_sql() -> str:
    parts = []
    for source, schema in SOURCES.items():
        fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        any_missing = " OR ".join(_missing_sql(n, t) for n, t in fields)
        names = [n for n, _ in fields]
        checks = {
            "null_completeness": f"count(*) FILTER (WHERE {any_missing}) = 0",
            "no_negatives_budget": (
                f"count(*) FILTER (WHERE {_missing_sql('budget', 'double')} OR budget < 0) = 0" if "budget" in names else "true"
            ),
            "no_negatives_actual": (
                f"count(*) FILTER (WHERE {_missing_sql('actual', 'double')} OR actual < 0) = 0" if "actual" in names else "true"
            ),
            "no_duplicate_keys": f"count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM {source}))",
            "schema_conformance": "count(*) > 0",
        }
        select = ", ".join(f"{expr} AS {name}" for name, expr in checks.items())
        parts.append(f"SELECT '{source}' AS source, {select} FROM {source}")
    union = "\nUNION ALL\n".join(parts)
    passed = " + ".join(f"CAST({c} AS INTEGER)" for c in Q.CHECKS)
    return (
        f"WITH s AS (\n{union}\n)\n"
        f"SELECT source, {', '.join(Q.CHECKS)}, CAST({passed} AS INTEGER) AS checks_passed,\n"
        f"       CASE WHEN {passed} = 5 THEN 'OK' ELSE 'REVIEW' END AS status\nFROM s"
    )


def _profile_sql() -> str:
    from plancast.sources.schemas import PERIOD_COLUMN

    parts = []
    for source, schema in SOURCES.items():
        fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        period = PERIOD_COLUMN[source]
        for name, dtype in fields:
            parts.append(
                f"SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS row_count, "
                f"CAST({len(fields)} AS BIGINT) AS column_count, "
                f"count(*) FILTER (WHERE {_missing_sql(name, dtype)}) AS null_count, "
                f"min({period}) AS first_date, max({period}) AS last_date FROM {source}"
            )
    return "\nUNION ALL\n".join(parts)


# The five audits per raw source, how many passed and OK/REVIEW.
QUALITY_SCORECARD_SQL = _scorecard_sql()

# Row and column counts, null-or-NaN count per column and the period range of every source.
SOURCE_PROFILE_SQL = _profile_sql()


def _ingest_sql() -> str:
    parts = []
    for source, schema in SOURCES.items():
        fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        nan = " + ".join(f"count(*) FILTER (WHERE isnan({n}))" for n, t in fields if t == "double") or "0"
        null = " + ".join(f"count(*) FILTER (WHERE {_missing_sql(n, t)})" for n, t in fields)
        parts.append(
            f"SELECT '{source}' AS source, count(*) AS rows_read, count(*) AS rows_written, "
            f"CAST({nan} AS BIGINT) AS nan_cells, CAST({null} AS BIGINT) AS null_cells FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


# Rows read and written, NaN cells and null cells after conversion, per source.
INGEST_SOURCES_SQL = _ingest_sql()
