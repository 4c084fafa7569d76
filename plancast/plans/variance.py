"""Variance attribution jobs over the raw ledger: each reads ``ledger_lines`` from a folder.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the raw
source tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import consolidate as C
from plancast.operators import ledger as L
from plancast.operators import ledger_history as H
from plancast.operators import variance as V
from plancast.sources.readers import read_source
from plancast.sources.sinks import publish_table
from plancast.sources.storage import dataset_path
from plancast.sources.versions import new_version, store


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every ledger line from the raw loads."""
    return L.ledger_current(read_source(spark, data_dir, "ledger_lines"))


def shared_current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ledger materialized once in the shared checkpoint folder.

    Classification reads it three times (rows, unit moments, group fences);
    each branch prunes different columns, so without this the latest-load
    shuffle would run once per branch.
    """
    return current_ledger(spark, data_dir).checkpoint(eager=True)


def classified_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current line classified as signal or noise, with its impact tier."""
    return V.classify(shared_current_ledger(spark, data_dir))


def ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every ledger line, names normalized, variances filled."""
    return current_ledger(spark, data_dir)


def ledger_line_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw ledger load with variance and percent filled where empty."""
    return L.line_variance(read_source(spark, data_dir, "ledger_lines"))


def ledger_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute z-score of each current line's variance percent within its unit."""
    return V.zscores(shared_current_ledger(spark, data_dir)).select(*V.LINE, "variance_pct", "z_score")


def ledger_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR and outer fences per unit, department and cost type."""
    return V.iqr_fences(current_ledger(spark, data_dir))


def classify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current line classified as signal or noise, with its impact tier."""
    return classified_ledger(spark, data_dir)


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal and noise counts and percentages per unit."""
    return V.signal_summary(classified_ledger(spark, data_dir))


def signal_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal lines per unit and impact tier, empty tiers as zero."""
    return V.tier_counts(classified_ledger(spark, data_dir))


def department_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal lines per unit and department, marking the departments tied for the most."""
    return V.department_signal_counts(classified_ledger(spark, data_dir))


def department_signal_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed variance of signal lines per unit and department, in thousands."""
    return V.department_signal_variance(classified_ledger(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest signal variances per unit: the leadership anomaly report."""
    return V.top_anomalies(classified_ledger(spark, data_dir))


def anomaly_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the top-anomaly report."""
    return V.anomaly_report_rows(top_anomalies(spark, data_dir))


def variance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal and noise counts in 49 shared bins of variance percent per unit."""
    return V.variance_histogram(classified_ledger(spark, data_dir))


def sigma_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plus and minus 1.96 sample deviations of variance percent per unit, centred on zero."""
    return V.sigma_thresholds(classified_ledger(spark, data_dir))


def ledger_variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling three-month net variance, lines and signals per unit, department and cost type."""
    return V.variance_trend(classified_ledger(spark, data_dir))


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every ledger line with the span in which it was current, and read it back."""
    versions = H.line_versions(read_source(spark, data_dir, "ledger_lines"))
    return store(versions, dataset_path(spark, data_dir, "tables", "ledger_history"))


def ledger_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals per unit and month as they were known at every past month end."""
    return H.totals_as_of(ledger_history(spark, data_dir))


def restatement_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final cost of every month at every past month end, from how earlier months were restated."""
    history = ledger_history(spark, data_dir)
    totals, final = H.totals_as_of(history).checkpoint(), C.monthly_costs(history.filter("valid_to is null")).checkpoint()
    return H.restatement_triangle(totals, final)


def signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which signals were confirmed, cleared or raised since the ledger lines were first loaded."""
    loads = L.first_and_latest(read_source(spark, data_dir, "ledger_lines")).checkpoint()
    first, latest = (V.classify(L.fill_variances(loads.select(*L.LINE_KEY, f"{version}.*"))) for version in ("first", "latest"))
    return V.signal_revisions(first, latest)


def variance_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net variance and signals at every level from the whole company down to single months."""
    return V.drilldown(classified_ledger(spark, data_dir))


def regression_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose actual cost departs from what their group's budgets predict, next to the signal flag."""
    return V.regression_signals(classified_ledger(spark, data_dir))


def signal_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the signal lines, then rank department/cost-type hotspots with SQL over them."""
    table = "variance_signals"
    with new_version(spark, dataset_path(spark, data_dir, "tables", table)) as path:
        publish_table(V.signals(classified_ledger(spark, data_dir)), table, path)
    # The files just written, since another run may publish its own signals under the same name.
    return V.signal_hotspots(spark, f"parquet.`{path}`")


def ledger_variance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose supplied variance or percent disagrees with budget and actual."""
    return L.variance_reconciliation(read_source(spark, data_dir, "ledger_lines"))


def ledger_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than once, with the first and latest actual and the change."""
    return L.restatements(read_source(spark, data_dir, "ledger_lines"))


def derive_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable account code per department and cost type, next to the codes the ledger carries."""
    return L.account_codes(read_source(spark, data_dir, "ledger_lines"))


def approx_variance_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/25/50/75/99th percentiles of current variance percent per unit.

    ``percentile_approx`` keeps a bounded quantile sketch per unit, so this
    stays cheap for ledgers far larger than memory.
    """
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    current = current_ledger(spark, data_dir).filter(F.col("variance_pct").isNotNull())
    agg = current.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("variance_pct", probs, accuracy).alias("_p"),
    )
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("entity_id", "n_values", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


# Reference SQL (DuckDB dialect) over the raw ``ledger_lines`` table; the
# tests compare the Spark jobs above with these statements.

# Current ledger lines: latest load per normalized line, variances filled.
LEDGER_CURRENT_SQL = """
WITH src AS (
  SELECT entity_id, month,
         department AS raw_department, cost_type AS raw_cost_type,
         lower(trim(department)) AS department, lower(trim(cost_type)) AS cost_type,
         gl_account,
         CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
         CASE WHEN isnan(actual) THEN NULL ELSE actual END AS actual,
         CASE WHEN isnan(variance) THEN NULL ELSE variance END AS variance,
         CASE WHEN isnan(variance_pct) THEN NULL ELSE variance_pct END AS variance_pct,
         loaded_at
  FROM ledger_lines
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY entity_id, month, department, cost_type
           ORDER BY loaded_at DESC, raw_department, raw_cost_type) AS rn
  FROM src
)
SELECT entity_id, month, department, cost_type, gl_account, budget, actual,
       coalesce(variance, round(actual - budget, 2)) AS variance,
       coalesce(variance_pct, CASE WHEN budget <> 0 THEN round(100 * (actual - budget) / budget, 2) END)
         AS variance_pct,
       loaded_at
FROM ranked
WHERE rn = 1
"""

# Every current line with z-score, fence flag, signal/noise and impact tier.
CLASSIFY_LEDGER_SQL = f"""
WITH cur AS ({LEDGER_CURRENT_SQL}),
moments AS (
  SELECT entity_id, avg(coalesce(variance_pct, 0)) AS mu, stddev_pop(coalesce(variance_pct, 0)) AS sd
  FROM cur GROUP BY entity_id
),
fences AS (
  SELECT entity_id, department, cost_type,
         quantile_cont(variance_pct, 0.25) AS q1, quantile_cont(variance_pct, 0.75) AS q3
  FROM cur GROUP BY entity_id, department, cost_type
),
scored AS (
  SELECT c.*,
         CASE WHEN m.sd > 0 THEN abs(coalesce(c.variance_pct, 0) - m.mu) / m.sd END AS z_score,
         f.q1 - 3 * (f.q3 - f.q1) AS lower_fence,
         f.q3 + 3 * (f.q3 - f.q1) AS upper_fence
  FROM cur c
  JOIN moments m USING (entity_id)
  LEFT JOIN fences f USING (entity_id, department, cost_type)
),
flagged AS (
  SELECT *,
         coalesce(variance_pct IS NOT NULL AND (variance_pct < lower_fence OR variance_pct > upper_fence), false)
           AS iqr_flag,
         coalesce(z_score > 1.96, false) AS z_flag,
         abs(variance) AS abs_variance
  FROM scored
)
SELECT entity_id, month, department, cost_type, gl_account, budget, actual, variance, variance_pct,
       z_score, iqr_flag, z_flag, (z_flag OR iqr_flag) AS is_signal, NOT (z_flag OR iqr_flag) AS is_noise,
       abs_variance,
       CASE WHEN abs_variance IS NULL OR abs_variance = 0 THEN NULL
            WHEN abs_variance <= 20000 THEN 'Low'
            WHEN abs_variance <= 60000 THEN 'Medium'
            WHEN abs_variance <= 150000 THEN 'High'
            ELSE 'Critical' END AS impact_tier
FROM flagged
"""

# The classification of all lines as first loaded, next to the current one.
SIGNAL_REVISIONS_SQL = f"""
WITH now AS ({CLASSIFY_LEDGER_SQL}),
before AS ({CLASSIFY_LEDGER_SQL.replace("loaded_at DESC", "loaded_at")})
SELECT entity_id, month, department, cost_type, b.variance AS first_variance, b.variance_pct AS first_variance_pct,
       b.impact_tier AS first_tier, n.variance, n.variance_pct, n.impact_tier,
       CASE WHEN b.is_signal AND n.is_signal THEN 'confirmed' WHEN b.is_signal THEN 'cleared' ELSE 'raised' END AS status
FROM now n JOIN before b USING (entity_id, month, department, cost_type)
WHERE b.is_signal OR n.is_signal
"""

# The ten largest signal variances per unit.
TOP_ANOMALIES_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY entity_id
           ORDER BY abs_variance DESC NULLS LAST, month, department, cost_type) AS rank
  FROM cls WHERE is_signal
)
SELECT entity_id, CAST(rank AS INTEGER) AS rank, month, department, cost_type, budget, actual, variance,
       variance_pct, z_score, impact_tier
FROM ranked WHERE rank <= 10
"""

# Signal and noise counts per unit.
SIGNAL_SUMMARY_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL})
SELECT entity_id, count(*) AS total_lines,
       count(*) FILTER (WHERE is_signal) AS signal_count,
       count(*) FILTER (WHERE NOT is_signal) AS noise_count,
       100.0 * count(*) FILTER (WHERE is_signal) / count(*) AS signal_pct,
       100.0 * count(*) FILTER (WHERE NOT is_signal) / count(*) AS noise_pct
FROM cls GROUP BY entity_id
"""

# Exact quartiles and outer fences per unit, department and cost type.
LEDGER_IQR_FENCES_SQL = f"""
WITH cur AS ({LEDGER_CURRENT_SQL}),
q AS (
  SELECT entity_id, department, cost_type, count(variance_pct) AS n_values,
         quantile_cont(variance_pct, 0.25) AS q1, quantile_cont(variance_pct, 0.75) AS q3
  FROM cur GROUP BY entity_id, department, cost_type
)
SELECT entity_id, department, cost_type, n_values, q1, q3, q3 - q1 AS iqr,
       q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM q
"""

# Signals per unit and department, marking the departments tied for the most.
DEPARTMENT_SIGNAL_COUNTS_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
c AS (SELECT entity_id, department, count(*) AS signal_count FROM cls WHERE is_signal GROUP BY entity_id, department)
SELECT entity_id, department, signal_count,
       signal_count = max(signal_count) OVER (PARTITION BY entity_id) AS is_top
FROM c
"""

# Sample-deviation thresholds of variance percent per unit, centred on zero.
SIGMA_THRESHOLDS_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
s AS (SELECT entity_id, count(variance_pct) AS n_values, stddev_samp(variance_pct) AS sd FROM cls GROUP BY entity_id)
SELECT entity_id, n_values,
       CASE WHEN n_values >= 2 THEN sd END AS sigma,
       CASE WHEN n_values >= 2 THEN -1.96 * sd END AS lower_threshold,
       CASE WHEN n_values >= 2 THEN 1.96 * sd END AS upper_threshold
FROM s
"""

# Absolute z-score of each current line within its unit.
LEDGER_ZSCORES_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL})
SELECT entity_id, month, department, cost_type, variance_pct, z_score FROM cls
"""

# Signal lines per unit and tier, every tier listed.
SIGNAL_TIER_COUNTS_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
tiers AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('Critical', 4)) t(impact_tier, tier_rank)),
units AS (SELECT DISTINCT entity_id FROM cls),
c AS (SELECT entity_id, impact_tier, count(*) AS n FROM cls WHERE is_signal AND impact_tier IS NOT NULL
      GROUP BY entity_id, impact_tier)
SELECT u.entity_id, t.impact_tier, CAST(t.tier_rank AS INTEGER) AS tier_rank, coalesce(c.n, 0) AS signal_count
FROM units u, tiers t
LEFT JOIN c ON c.entity_id = u.entity_id AND c.impact_tier = t.impact_tier
"""

# Net signed signal variance per unit and department, in thousands.
DEPARTMENT_SIGNAL_VARIANCE_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
v AS (SELECT entity_id, department, coalesce(sum(variance), 0) AS s FROM cls WHERE is_signal
      GROUP BY entity_id, department)
SELECT entity_id, department, s / 1000.0 AS variance_k, s / 1000.0 > 0 AS over_budget FROM v
"""

# Every distinct raw load with variances filled where empty.
LEDGER_LINE_VARIANCE_SQL = """
WITH d AS (
  SELECT DISTINCT entity_id, month, department, cost_type, loaded_at,
         CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
         CASE WHEN isnan(actual) THEN NULL ELSE actual END AS actual,
         CASE WHEN isnan(variance) THEN NULL ELSE variance END AS variance,
         CASE WHEN isnan(variance_pct) THEN NULL ELSE variance_pct END AS variance_pct
  FROM ledger_lines
)
SELECT entity_id, month, department, cost_type, loaded_at, budget, actual,
       coalesce(variance, round(actual - budget, 2)) AS variance,
       coalesce(variance_pct, CASE WHEN budget <> 0 THEN round(100 * (actual - budget) / budget, 2) END)
         AS variance_pct
FROM d
"""

# Lines loaded at two or more times with first and latest actual amounts.
LEDGER_RESTATEMENTS_SQL = """
WITH src AS (
  SELECT DISTINCT entity_id, month, lower(trim(department)) AS department, lower(trim(cost_type)) AS cost_type,
         department AS raw_department, cost_type AS raw_cost_type, loaded_at,
         CASE WHEN isnan(actual) THEN NULL ELSE actual END AS actual
  FROM ledger_lines
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY entity_id, month, department, cost_type
                            ORDER BY loaded_at, raw_department, raw_cost_type) AS first_rn,
         row_number() OVER (PARTITION BY entity_id, month, department, cost_type
                            ORDER BY loaded_at DESC, raw_department, raw_cost_type) AS last_rn
  FROM src
), g AS (
  SELECT entity_id, month, department, cost_type, count(DISTINCT loaded_at) AS loads,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         max(actual) FILTER (WHERE first_rn = 1) AS first_actual,
         max(actual) FILTER (WHERE last_rn = 1) AS last_actual
  FROM ranked GROUP BY entity_id, month, department, cost_type
)
SELECT *, last_actual - first_actual AS actual_change FROM g WHERE loads >= 2
"""

# Raw ledger rows with missing or negative amounts and their reasons.
QUARANTINE_LEDGER_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT entity_id, month, department, cost_type, loaded_at,
         list_filter([
           CASE WHEN budget IS NULL OR isnan(budget) THEN 'null_budget' END,
           CASE WHEN actual IS NULL OR isnan(actual) THEN 'null_actual' END,
           CASE WHEN budget < 0 THEN 'negative_budget' END,
           CASE WHEN actual < 0 THEN 'negative_actual' END], lambda x: x IS NOT NULL) AS reasons
  FROM ledger_lines
)
SELECT * FROM r WHERE len(reasons) > 0
"""

# Eight department and cost-type groups per unit with the largest absolute net signal variance.
SIGNAL_HOTSPOTS_REFERENCE_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
g AS (
  SELECT entity_id, department, cost_type, count(*) AS signal_count,
         CAST(round(sum(CAST(variance AS DECIMAL(38, 2))), 2) AS DOUBLE) AS total_variance,
         CAST(round(avg(CAST(variance_pct AS DECIMAL(38, 2))), 2) AS DOUBLE) AS avg_variance_pct,
         round(avg(z_score), 2) AS avg_z_score
  FROM cls WHERE is_signal GROUP BY entity_id, department, cost_type
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id
                               ORDER BY abs(total_variance) DESC NULLS LAST, department, cost_type) AS rank
  FROM g
)
SELECT entity_id, CAST(rank AS INTEGER) AS rank, department, cost_type, signal_count, total_variance,
       avg_variance_pct, avg_z_score
FROM r WHERE rank <= 8
"""

# Display text of the top-anomaly report.
ANOMALY_REPORT_ROWS_SQL = f"""
WITH t AS ({TOP_ANOMALIES_SQL})
SELECT entity_id, rank, strftime(month, '%Y-%m') AS month_label, department, cost_type,
       CASE WHEN variance > 0 THEN '↑' ELSE '↓' END AS direction,
       CASE WHEN budget IS NOT NULL THEN '₹' || format('{{:,}}', CAST(round(budget) AS BIGINT)) END AS budget_text,
       CASE WHEN actual IS NOT NULL THEN '₹' || format('{{:,}}', CAST(round(actual) AS BIGINT)) END AS actual_text,
       CASE WHEN variance IS NOT NULL THEN (CASE WHEN variance > 0 THEN '↑' ELSE '↓' END) || '₹'
            || format('{{:,}}', CAST(round(abs(variance)) AS BIGINT)) END AS variance_text,
       CASE WHEN variance_pct IS NOT NULL THEN (CASE WHEN variance_pct < 0 THEN '-' ELSE '+' END)
            || format('{{:.1f}}', round(abs(variance_pct), 1)) || '%' END AS pct_text,
       impact_tier
FROM t
"""

# Current lines whose supplied variance or percent disagrees with their budget and actual.
LEDGER_VARIANCE_RECONCILIATION_SQL = """
WITH src AS (
  SELECT entity_id, month, department AS raw_department, cost_type AS raw_cost_type,
         lower(trim(department)) AS department, lower(trim(cost_type)) AS cost_type,
         CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
         CASE WHEN isnan(actual) THEN NULL ELSE actual END AS actual,
         CASE WHEN isnan(variance) THEN NULL ELSE variance END AS variance,
         CASE WHEN isnan(variance_pct) THEN NULL ELSE variance_pct END AS variance_pct,
         loaded_at
  FROM ledger_lines
), cur AS (
  SELECT *, round(actual - budget, 2) AS derived_variance,
         CASE WHEN budget <> 0 THEN round(100 * (actual - budget) / budget, 2) END AS derived_variance_pct
  FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, month, department, cost_type
                                 ORDER BY loaded_at DESC, raw_department, raw_cost_type) AS rn
    FROM src) WHERE rn = 1
)
SELECT entity_id, month, department, cost_type, variance, derived_variance,
       variance - derived_variance AS diff_variance, variance_pct, derived_variance_pct,
       variance_pct - derived_variance_pct AS diff_variance_pct
FROM cur
WHERE abs(variance - derived_variance) > 0.005 OR abs(variance_pct - derived_variance_pct) > 0.005
"""

# Signal and noise counts in 49 equal-width bins between each unit's 1st and 99th percentiles.
VARIANCE_HISTOGRAM_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
p AS (SELECT * FROM cls WHERE variance_pct IS NOT NULL),
b AS (
  SELECT entity_id, quantile_cont(variance_pct, 0.01) AS lo, quantile_cont(variance_pct, 0.99) AS hi
  FROM p GROUP BY entity_id
),
edges AS (
  SELECT entity_id, bin, lo + (bin - 1) * (hi - lo) / 49 AS bin_low,
         CASE WHEN bin = 49 THEN hi ELSE lo + bin * (hi - lo) / 49 END AS bin_high
  FROM (SELECT entity_id, lo, hi, unnest(range(1, 50)) AS bin FROM b)
),
tagged AS (
  SELECT p.entity_id, p.is_signal,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(greatest(CAST(floor((p.variance_pct - b.lo) / ((b.hi - b.lo) / 49)) AS INTEGER) + 1, 1), 49)
         END AS bin
  FROM p JOIN b USING (entity_id)
  WHERE p.variance_pct >= b.lo AND p.variance_pct <= b.hi
)
SELECT e.entity_id, CAST(e.bin AS INTEGER) AS bin, e.bin_low, e.bin_high,
       count(t.bin) FILTER (WHERE t.is_signal) AS signal_count,
       count(t.bin) FILTER (WHERE NOT t.is_signal) AS noise_count
FROM edges e LEFT JOIN tagged t ON t.entity_id = e.entity_id AND t.bin = e.bin
GROUP BY e.entity_id, e.bin, e.bin_low, e.bin_high
"""

# Totals of the versions known at every month end, each version ranked among those loaded by then.
LEDGER_AS_OF_SQL = """
WITH src AS (
  SELECT entity_id, month, lower(trim(department)) AS department, lower(trim(cost_type)) AS cost_type,
         department AS raw_department, cost_type AS raw_cost_type, loaded_at,
         CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
         CASE WHEN isnan(actual) THEN NULL ELSE actual END AS actual,
         CASE WHEN isnan(variance) THEN NULL ELSE variance END AS variance
  FROM ledger_lines
), units AS (
  SELECT entity_id, date_trunc('month', min(loaded_at)) AS lo, date_trunc('month', max(loaded_at)) AS hi FROM src GROUP BY entity_id
), ends AS (
  SELECT entity_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS next_month FROM units
), known AS (
  SELECT s.*, e.next_month,
         row_number() OVER (PARTITION BY s.entity_id, e.next_month, s.month, department, cost_type
                            ORDER BY loaded_at DESC, raw_department, raw_cost_type) AS rn
  FROM src s JOIN ends e ON e.entity_id = s.entity_id AND s.loaded_at < e.next_month
)
SELECT entity_id, CAST(next_month - INTERVAL 1 DAY AS DATE) AS as_of, month, count(*) AS lines,
       round(coalesce(sum(budget), 0), 2) AS total_budget, round(coalesce(sum(actual), 0), 2) AS total_actual,
       round(coalesce(sum(coalesce(variance, round(actual - budget, 2))), 0), 2) AS total_variance
FROM known WHERE rn = 1 GROUP BY entity_id, next_month, month
"""

# Development factors by age, from the months that had reached the next age at each month end.
RESTATEMENT_TRIANGLE_SQL = f"""
WITH t AS (
  SELECT entity_id, as_of, month, total_actual AS cost,
         CAST(date_diff('month', month, as_of) AS INTEGER) AS age
  FROM ({LEDGER_AS_OF_SQL})
), r AS (SELECT * FROM t WHERE age >= 1),
p AS (
  SELECT a.entity_id, a.age, b.as_of, a.cost AS younger, b.cost AS older
  FROM r a JOIN r b ON a.entity_id = b.entity_id AND a.month = b.month AND b.age = a.age + 1
), f AS (
  SELECT e.entity_id, e.as_of, p.age, CASE WHEN sum(younger) <> 0 THEN sum(older) / sum(younger) ELSE 1 END AS factor
  FROM (SELECT DISTINCT entity_id, as_of FROM r) e JOIN p ON p.entity_id = e.entity_id AND p.as_of <= e.as_of
  GROUP BY e.entity_id, e.as_of, p.age
), x AS (
  SELECT r.entity_id, r.as_of, r.month, r.age, r.cost, coalesce(product(f.factor), 1) AS growth
  FROM r LEFT JOIN f ON f.entity_id = r.entity_id AND f.as_of = r.as_of AND f.age >= r.age
  GROUP BY r.entity_id, r.as_of, r.month, r.age, r.cost
), latest AS (SELECT entity_id, month, arg_max(cost, as_of) AS final_cost FROM t GROUP BY entity_id, month)
SELECT x.entity_id, as_of, x.month, age, cost AS known_cost, cost * growth AS expected_cost, final_cost
FROM x JOIN latest l ON l.entity_id = x.entity_id AND l.month = x.month
"""

# Totals of classified lines at five levels.
VARIANCE_DRILLDOWN_SQL = f"""
WITH cls AS ({CLASSIFY_LEDGER_SQL}),
s AS (
  SELECT ['company', 'unit', 'department', 'cost_type', 'month'][5 - bit_count(grouping(entity_id, department, cost_type, month))] AS level,
         entity_id, department, cost_type, month, count(*) AS lines, count(*) FILTER (WHERE is_signal) AS signals,
         round(coalesce(sum(budget), 0), 2) AS total_budget, round(coalesce(sum(actual), 0), 2) AS total_actual,
         round(coalesce(sum(variance), 0), 2) AS net_variance
  FROM cls GROUP BY ROLLUP (entity_id, department, cost_type, month)
)
SELECT *, CASE WHEN total_budget <> 0 THEN round(100 * net_variance / total_budget, 2) END AS variance_pct FROM s WHERE lines > 0
"""
