"""Deal and monthly-view jobs: each reads the raw sources it needs from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.operators import closing
from plancast.operators import consolidate as C
from plancast.operators import correlation as R
from plancast.operators import deals as D
from plancast.operators import duplicates
from plancast.operators import ledger as L
from plancast.operators import ledger_history as H
from plancast.sources.readers import read_source
from plancast.sources.storage import dataset_path
from plancast.sources.versions import store


def current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every deal from the raw extracts."""
    return D.deals_current(read_source(spark, data_dir, "deal_records"))


def deals_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extract of every deal, normalized, with won flag, month and recognized revenue."""
    return current_deals(spark, data_dir)


def possible_duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of deals that were probably entered twice under different ids."""
    return duplicates.possible_duplicates(current_deals(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-deal revenue, budgeted revenue and deal count by unit, close month and region."""
    return D.monthly_revenue(current_deals(spark, data_dir))


def monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget, actual and variance totals of current ledger lines by unit and month."""
    return C.monthly_costs(L.ledger_current(read_source(spark, data_dir, "ledger_lines")))


def revenue_ops_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue next to operational metrics by unit, month and region, unmatched rows kept."""
    return C.revenue_ops_join(monthly_revenue(spark, data_dir), read_source(spark, data_dir, "region_ops"))


def unified_monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly planning view per unit: won revenue, operations and ledger costs with variances."""
    return C.unified_view(
        monthly_revenue(spark, data_dir),
        read_source(spark, data_dir, "region_ops"),
        monthly_costs(spark, data_dir),
    )


def monthly_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budgeted against actual monthly revenue in millions, marking favourable months."""
    return C.budget_vs_actual(unified_monthly_view(spark, data_dir))


def monthly_tolerance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each month's revenue and cost variance percents stay within plus or minus five."""
    return C.tolerance_flags(unified_monthly_view(spark, data_dir))


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the ten monthly planning metrics, per unit."""
    return R.correlation_matrix(unified_monthly_view(spark, data_dir))


def top_kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest correlations between different planning metrics, per unit."""
    return R.top_correlations(kpi_correlations(spark, data_dir))


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation cells below the diagonal, in the fixed metric order."""
    return R.correlation_triangle(kpi_correlations(spark, data_dir))


def correlation_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric pair with display names and its correlation as text."""
    return R.correlation_report_rows(correlation_triangle(spark, data_dir))


def year_to_date_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue, cost and profit against budget and the year before."""
    # One row per unit and month, read twice below.
    return C.year_to_date(unified_monthly_view(spark, data_dir).checkpoint())


def monthly_close_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and profit of every month as it was closed, and how far later rows have moved them."""
    deals = closing.deal_versions(read_source(spark, data_dir, "deal_records"))
    deals = deals.select("entity_id", "month", "region", "is_won", "actual_revenue", "budget_target", "valid_from", "valid_to").checkpoint()
    ledger = H.line_versions(read_source(spark, data_dir, "ledger_lines")).select("entity_id", "month", *H.AMOUNTS, "valid_from", "valid_to").checkpoint()
    return closing.close_replay(deals, read_source(spark, data_dir, "region_ops"), ledger)


def revenue_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between won and invoiced revenue, and between reported and counted invoices."""
    return C.source_reconciliation(
        monthly_revenue(spark, data_dir), read_source(spark, data_dir, "invoice_weeks"), read_source(spark, data_dir, "region_ops")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's won revenue against the year before, explained by deal volume, category mix and price."""
    return D.revenue_bridge(current_deals(spark, data_dir))


def deal_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won and lost deal counts and values per unit, month and category."""
    return D.stage_funnel(current_deals(spark, data_dir))


def deal_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals extracted more than once, with first and latest stage and value and what changed."""
    return D.version_changes(read_source(spark, data_dir, "deal_records"))


def quarantine_deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deal extracts into a quarantine table (failing rows with their reasons, returned) and a valid table."""
    deals = read_source(spark, data_dir, "deal_records")
    store(D.valid_rows(deals), dataset_path(spark, data_dir, "valid", "deal_records"))
    return store(D.quarantine(deals), dataset_path(spark, data_dir, "quarantine", "deal_records"))


def valid_deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal extracts that pass validation, unchanged, for downstream revenue."""
    return D.valid_rows(read_source(spark, data_dir, "deal_records"))


def quarantine_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ledger rows into a quarantine table (missing or negative amounts, returned) and a valid table."""
    ledger = read_source(spark, data_dir, "ledger_lines")
    store(L.valid_rows(ledger), dataset_path(spark, data_dir, "valid", "ledger_lines"))
    return store(L.quarantine(ledger), dataset_path(spark, data_dir, "quarantine", "ledger_lines"))


def valid_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows whose amounts are present and not negative, unchanged."""
    return L.valid_rows(read_source(spark, data_dir, "ledger_lines"))


def approx_active_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct sales reps with a won deal per unit and month."""
    return D.active_reps(current_deals(spark, data_dir))


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current deal value per unit and month."""
    return D.deal_value_quantiles(current_deals(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw tables; the tests compare the
# Spark jobs above with these statements.

# Latest extract per deal with normalized text, won flag, month and recognized revenue.
DEALS_CURRENT_SQL = """
WITH src AS (
  SELECT deal_id, entity_id, close_date, region, category, stage,
         CASE WHEN isnan(deal_value) THEN NULL ELSE deal_value END AS deal_value,
         sales_rep_id,
         CASE WHEN isnan(budget_target) THEN NULL ELSE budget_target END AS budget_target,
         CASE WHEN isnan(actual_revenue) THEN NULL ELSE actual_revenue END AS actual_revenue,
         extracted_at, notes,
         row_number() OVER (PARTITION BY deal_id ORDER BY extracted_at DESC) AS rn
  FROM deal_records
), cur AS (
  SELECT *, coalesce(lower(trim(stage)) = 'closed won', false) AS is_won FROM src WHERE rn = 1
)
SELECT deal_id, entity_id, close_date, CAST(date_trunc('month', close_date) AS DATE) AS month,
       lower(trim(region)) AS region, lower(trim(category)) AS category, lower(trim(stage)) AS stage,
       is_won, deal_value, sales_rep_id, budget_target,
       coalesce(actual_revenue, CASE WHEN is_won THEN deal_value ELSE 0 END) AS actual_revenue,
       extracted_at, notes
FROM cur
"""

# Won-deal revenue, budget and deal count by unit, month and region.
MONTHLY_REVENUE_SQL = f"""
WITH cur AS ({DEALS_CURRENT_SQL})
SELECT entity_id, month, region,
       coalesce(sum(actual_revenue), 0) AS actual_revenue,
       coalesce(sum(budget_target), 0) AS budget_revenue,
       count(*) AS deal_count
FROM cur
WHERE is_won AND month IS NOT NULL AND region IS NOT NULL AND region <> ''
GROUP BY entity_id, month, region
"""

# Won revenue beside invoiced revenue and invoice counts, by unit, month and region.
REVENUE_SOURCE_RECONCILIATION_SQL = f"""
WITH rev AS ({MONTHLY_REVENUE_SQL}),
weeks AS (
  SELECT DISTINCT ON (entity_id, region, week_start) entity_id, region, week_start, invoice_count,
         CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue
  FROM invoice_weeks
),
billed AS (
  SELECT entity_id, CAST(date_trunc('month', week_start) AS DATE) AS month, lower(trim(region)) AS region,
         sum(gross_revenue) AS billed_revenue, count(gross_revenue) AS billed_weeks,
         CAST(sum(invoice_count) AS BIGINT) AS billed_invoices
  FROM weeks GROUP BY ALL
),
ops AS (
  SELECT entity_id, month, lower(trim(region)) AS region, CAST(sum(invoice_count) AS BIGINT) AS ops_invoices
  FROM (SELECT DISTINCT ON (entity_id, month, region) * FROM region_ops) GROUP BY ALL
),
keys AS (
  SELECT entity_id, month, region FROM rev UNION SELECT entity_id, month, region FROM billed
  UNION SELECT entity_id, month, region FROM ops
)
SELECT entity_id, month, region, actual_revenue AS crm_revenue, billed_revenue,
       coalesce(billed_weeks, 0) AS billed_weeks, actual_revenue - billed_revenue AS revenue_gap,
       CASE WHEN billed_revenue <> 0 THEN 100 * (actual_revenue - billed_revenue) / billed_revenue END AS revenue_gap_pct,
       ops_invoices, billed_invoices, ops_invoices - billed_invoices AS invoice_gap
FROM keys
LEFT JOIN rev USING (entity_id, month, region)
LEFT JOIN billed USING (entity_id, month, region)
LEFT JOIN ops USING (entity_id, month, region)
"""

# Current ledger totals by unit and month.
MONTHLY_COSTS_SQL = """
WITH cur AS ({ledger})
SELECT entity_id, month,
       coalesce(sum(budget), 0) AS total_budget,
       coalesce(sum(actual), 0) AS total_actual,
       coalesce(sum(variance), 0) AS total_variance
FROM cur GROUP BY entity_id, month
"""

# Distinct operational rows, region normalized, NaN as null.
CLEAN_OPS_SQL = """
SELECT DISTINCT entity_id, month, lower(trim(region)) AS region, invoice_count,
       CASE WHEN isnan(avg_invoice_value) THEN NULL ELSE avg_invoice_value END AS avg_invoice_value,
       CASE WHEN isnan(avg_days_to_pay) THEN NULL ELSE avg_days_to_pay END AS avg_days_to_pay,
       CASE WHEN isnan(churn_rate_pct) THEN NULL ELSE churn_rate_pct END AS churn_rate_pct,
       new_customers, support_tickets, loaded_at
FROM region_ops
"""

# Full outer join of monthly revenue and operations by unit, month and region.
REVENUE_OPS_JOIN_SQL = f"""
WITH rev AS ({MONTHLY_REVENUE_SQL}), ops AS ({CLEAN_OPS_SQL})
SELECT coalesce(r.entity_id, o.entity_id) AS entity_id, coalesce(r.month, o.month) AS month,
       coalesce(r.region, o.region) AS region,
       r.actual_revenue, r.budget_revenue, r.deal_count,
       o.invoice_count, o.avg_invoice_value, o.avg_days_to_pay, o.churn_rate_pct, o.new_customers,
       o.support_tickets
FROM rev r FULL OUTER JOIN ops o
  ON r.entity_id = o.entity_id AND r.month = o.month AND r.region = o.region
"""

# The monthly planning view per unit.
UNIFIED_MONTHLY_VIEW_SQL = """
WITH j AS ({join}),
m AS (
  SELECT entity_id, month,
         coalesce(sum(actual_revenue), 0) AS actual_revenue,
         coalesce(sum(budget_revenue), 0) AS budget_revenue,
         coalesce(sum(deal_count), 0) AS deal_count,
         avg(avg_days_to_pay) AS avg_days_to_pay,
         avg(churn_rate_pct) AS churn_rate_pct,
         coalesce(sum(invoice_count), 0) AS invoice_count
  FROM j GROUP BY entity_id, month
),
c AS ({costs})
SELECT m.entity_id, m.month, actual_revenue, budget_revenue, deal_count, avg_days_to_pay, churn_rate_pct,
       invoice_count, total_budget, total_actual, total_variance,
       actual_revenue - total_actual AS gross_profit,
       actual_revenue - budget_revenue AS revenue_variance,
       CASE WHEN budget_revenue <> 0 THEN 100 * (actual_revenue - budget_revenue) / budget_revenue END
         AS rev_var_pct,
       total_actual - total_budget AS cost_variance,
       CASE WHEN total_budget <> 0 THEN 100 * (total_actual - total_budget) / total_budget END AS cost_var_pct
FROM m JOIN c ON m.entity_id = c.entity_id AND m.month = c.month
"""


def _ledger_sql() -> str:
    from plancast.plans.variance import LEDGER_CURRENT_SQL

    return LEDGER_CURRENT_SQL


MONTHLY_COSTS_SQL = MONTHLY_COSTS_SQL.format(ledger=_ledger_sql())
UNIFIED_MONTHLY_VIEW_SQL = UNIFIED_MONTHLY_VIEW_SQL.format(join=REVENUE_OPS_JOIN_SQL, costs=MONTHLY_COSTS_SQL)

# Deals extracted more than once: first and latest stage and value.
DEAL_VERSION_CHANGES_SQL = """
WITH src AS (
  SELECT deal_id, entity_id, extracted_at, lower(trim(stage)) AS stage,
         CASE WHEN isnan(deal_value) THEN NULL ELSE deal_value END AS deal_value
  FROM deal_records
), g AS (
  SELECT deal_id, any_value(entity_id) AS entity_id, count(DISTINCT extracted_at) AS versions,
         min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
         arg_min(struct_pack(s := stage, v := deal_value), extracted_at) AS f,
         arg_max(struct_pack(s := stage, v := deal_value), extracted_at) AS l
  FROM src GROUP BY deal_id
), h AS (
  SELECT deal_id, entity_id, versions, first_extracted_at, last_extracted_at,
         f.s AS first_stage, l.s AS last_stage, f.v AS first_value, l.v AS last_value
  FROM g
)
SELECT deal_id, entity_id, versions, first_extracted_at, last_extracted_at, first_stage, last_stage,
       first_value, last_value,
       first_stage IS DISTINCT FROM last_stage AS stage_changed,
       first_value IS DISTINCT FROM last_value AS value_changed
FROM h WHERE versions >= 2
"""

# Whether revenue and cost variance percents stay within plus or minus five percent.
MONTHLY_TOLERANCE_FLAGS_SQL = f"""
WITH u AS ({UNIFIED_MONTHLY_VIEW_SQL})
SELECT entity_id, month, rev_var_pct, cost_var_pct, abs(rev_var_pct) <= 5 AS rev_within,
       abs(cost_var_pct) <= 5 AS cost_within
FROM u
"""

# Monthly budgeted and actual revenue in millions, favourable when revenue variance >= 0.
MONTHLY_BUDGET_VS_ACTUAL_SQL = f"""
WITH u AS ({UNIFIED_MONTHLY_VIEW_SQL})
SELECT entity_id, month, strftime(month, '%Y-%m') AS month_label, actual_revenue / 1e6 AS actual_revenue_m,
       budget_revenue / 1e6 AS budget_revenue_m, coalesce(revenue_variance >= 0, false) AS favourable
FROM u
"""

# Pearson correlation of every ordered pair of the ten planning metrics per unit.
KPI_CORRELATIONS_SQL = f"""
WITH u AS ({UNIFIED_MONTHLY_VIEW_SQL}),
m AS (
  UNPIVOT (
    SELECT entity_id, month,
           CAST(actual_revenue AS DOUBLE) AS actual_revenue, CAST(budget_revenue AS DOUBLE) AS budget_revenue,
           CAST(total_actual AS DOUBLE) AS total_actual, CAST(total_budget AS DOUBLE) AS total_budget,
           CAST(gross_profit AS DOUBLE) AS gross_profit, CAST(revenue_variance AS DOUBLE) AS revenue_variance,
           CAST(cost_variance AS DOUBLE) AS cost_variance, CAST(avg_days_to_pay AS DOUBLE) AS avg_days_to_pay,
           CAST(churn_rate_pct AS DOUBLE) AS churn_rate_pct, CAST(invoice_count AS DOUBLE) AS invoice_count
    FROM u)
  ON actual_revenue, budget_revenue, total_actual, total_budget, gross_profit, revenue_variance,
     cost_variance, avg_days_to_pay, churn_rate_pct, invoice_count
  INTO NAME metric VALUE v
),
pairs AS (
  SELECT a.entity_id, a.metric AS metric_a, b.metric AS metric_b,
         regr_count(b.v, a.v) AS n, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
  FROM m a JOIN m b ON a.entity_id = b.entity_id AND a.month = b.month
  GROUP BY a.entity_id, a.metric, b.metric
),
names AS (
  SELECT unnest(['actual_revenue', 'budget_revenue', 'total_actual', 'total_budget', 'gross_profit',
                 'revenue_variance', 'cost_variance', 'avg_days_to_pay', 'churn_rate_pct', 'invoice_count']) AS metric
),
grid AS (
  SELECT e.entity_id, a.metric AS metric_a, b.metric AS metric_b
  FROM (SELECT DISTINCT entity_id FROM u) e CROSS JOIN names a CROSS JOIN names b
)
SELECT g.entity_id, g.metric_a, g.metric_b,
       CASE WHEN p.n >= 2 AND p.sxx > 0 AND p.syy > 0 THEN p.sxy / sqrt(p.sxx * p.syy) END AS corr
FROM grid g LEFT JOIN pairs p USING (entity_id, metric_a, metric_b)
"""

# The five strongest correlations between different metrics per unit.
TOP_KPI_CORRELATIONS_SQL = f"""
WITH c AS ({KPI_CORRELATIONS_SQL}),
r AS (
  SELECT entity_id, metric_a, metric_b, corr, abs(corr) AS abs_corr,
         row_number() OVER (PARTITION BY entity_id ORDER BY abs(corr) DESC NULLS LAST, metric_a, metric_b) AS rank
  FROM c WHERE metric_a < metric_b
)
SELECT entity_id, CAST(rank AS INTEGER) AS rank, metric_a, metric_b, corr, abs_corr FROM r WHERE rank <= 5
"""

# Cells strictly below the diagonal of each unit's correlation matrix, in the fixed metric order.
CORRELATION_TRIANGLE_SQL = f"""
WITH c AS ({KPI_CORRELATIONS_SQL}),
pos AS (
  SELECT * FROM (VALUES ('actual_revenue', 1), ('budget_revenue', 2), ('total_actual', 3), ('total_budget', 4),
                        ('gross_profit', 5), ('revenue_variance', 6), ('cost_variance', 7),
                        ('avg_days_to_pay', 8), ('churn_rate_pct', 9), ('invoice_count', 10)) t(metric, i)
)
SELECT c.entity_id, CAST(pa.i AS INTEGER) AS row_index, CAST(pb.i AS INTEGER) AS col_index,
       c.metric_a AS row_metric, c.metric_b AS col_metric, c.corr
FROM c JOIN pos pa ON pa.metric = c.metric_a JOIN pos pb ON pb.metric = c.metric_b
WHERE pa.i > pb.i
"""

# Deal extracts failing validation, with the failed checks in order.
QUARANTINE_DEAL_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT deal_id, extracted_at,
         list_filter([
           CASE WHEN close_date IS NULL THEN 'missing_close_date' END,
           CASE WHEN coalesce(lower(trim(stage)) NOT IN ('closed won', 'closed lost'), true) THEN 'unknown_stage' END,
           CASE WHEN region IS NULL OR trim(region) = '' THEN 'missing_region' END,
           CASE WHEN deal_value IS NULL OR isnan(deal_value) OR deal_value < 0 THEN 'bad_value' END,
           CASE WHEN budget_target IS NULL OR isnan(budget_target) THEN 'missing_target' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM deal_records
)
SELECT * FROM r WHERE len(reasons) > 0
"""

# Ledger rows whose amounts are present and not negative, unchanged apart from NaN as null.
VALID_LEDGER_ROWS_SQL = """
SELECT entity_id, month, department, cost_type, gl_account, budget, actual,
       CASE WHEN isnan(variance) THEN NULL ELSE variance END AS variance,
       CASE WHEN isnan(variance_pct) THEN NULL ELSE variance_pct END AS variance_pct,
       loaded_at
FROM ledger_lines
WHERE budget IS NOT NULL AND NOT isnan(budget) AND actual IS NOT NULL AND NOT isnan(actual)
  AND budget >= 0 AND actual >= 0
"""

# Deal extracts passing every validation check, unchanged apart from NaN as null.
VALID_DEAL_ROWS_SQL = """
SELECT deal_id, entity_id, close_date, region, category, stage,
       CASE WHEN isnan(deal_value) THEN NULL ELSE deal_value END AS deal_value, sales_rep_id,
       CASE WHEN isnan(budget_target) THEN NULL ELSE budget_target END AS budget_target,
       CASE WHEN isnan(actual_revenue) THEN NULL ELSE actual_revenue END AS actual_revenue,
       extracted_at, notes
FROM deal_records
WHERE close_date IS NOT NULL
  AND lower(trim(stage)) IN ('closed won', 'closed lost')
  AND region IS NOT NULL AND trim(region) <> ''
  AND deal_value IS NOT NULL AND NOT isnan(deal_value) AND deal_value >= 0
  AND budget_target IS NOT NULL AND NOT isnan(budget_target)
"""

# Deals of one rep and category within three days and one percent of each other.
POSSIBLE_DUPLICATE_DEALS_SQL = f"""
WITH d AS (
  SELECT *, CAST(round(deal_value * 100) AS BIGINT) AS cents FROM ({DEALS_CURRENT_SQL})
  WHERE close_date IS NOT NULL AND deal_value IS NOT NULL
)
SELECT a.deal_id AS deal_id_a, b.deal_id AS deal_id_b, a.entity_id, a.sales_rep_id,
       CAST(abs(date_diff('day', a.close_date, b.close_date)) AS INTEGER) AS days_apart,
       a.deal_value AS value_a, b.deal_value AS value_b, a.is_won AND b.is_won AS both_won
FROM d a JOIN d b
  ON a.entity_id = b.entity_id AND a.sales_rep_id = b.sales_rep_id AND a.category IS NOT DISTINCT FROM b.category
  AND a.deal_id < b.deal_id
WHERE abs(date_diff('day', a.close_date, b.close_date)) <= 3
  AND abs(a.cents - b.cents) * 100 <= greatest(abs(a.cents), abs(b.cents))
"""
