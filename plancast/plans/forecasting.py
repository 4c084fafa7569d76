"""Weekly invoice, model and forecast jobs: each reads ``invoice_weeks`` from ``data_dir``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.calendar import quarter_label
from plancast.operators import decomposition as D
from plancast.operators import forecast as FC
from plancast.operators import hierarchy as H
from plancast.operators import invoices as I
from plancast.operators import regression as M
from plancast.operators import seasonal as S
from plancast.sources.readers import read_source
from plancast.sources.sinks import write_table
from plancast.sources.storage import dataset_path
from plancast.sources.versions import new_version

SERIES = I.SERIES


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly invoice source, NaN as null."""
    return read_source(spark, data_dir, "invoice_weeks")


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned weekly series with the model features; complete rows only."""
    return I.features(invoices(spark, data_dir))


@dataclass
class Modelling:
    """Everything the forecast derives from one features table."""

    feats: DataFrame
    durable: bool = False

    def __post_init__(self) -> None:
        # Features feed stats, split and tail, and models feed every prediction:
        # materialize both once in the shared checkpoint folder so the feature
        # build and the per-series solve run once, and lineage stays short.
        if not self.durable:
            self.feats = self.feats.checkpoint(eager=True)
        self.stats = M.scaler_stats(self.feats)
        self.standardized = M.standardize(M.with_split(self.feats), self.stats)
        self.models = M.fit(self.standardized).checkpoint(eager=True)

    def scored(self) -> DataFrame:
        """Feature rows of modelled series with the fitted values of both targets."""
        return M.predict(self.standardized, self.models)

    def sigma(self) -> DataFrame:
        return M.residual_sigma(self.models)

    def metrics(self) -> DataFrame:
        return M.accuracy(self.scored().filter(F.col("is_test")), SERIES)

    def future(self) -> DataFrame:
        return FC.future_features(I.series_tail(self.feats))

    def forecast(self) -> DataFrame:
        return FC.forecast_intervals(self.future(), self.stats, self.models)

    def fitted(self) -> DataFrame:
        return FC.actual_vs_fitted(self.scored())


def modelling(spark: SparkSession, data_dir: str) -> Modelling:
    """Features, scaler statistics, train/test split and fitted models of every series."""
    return Modelling(feature_rows(spark, data_dir))


def invoice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekly rows with total cost and gross margin filled where the source left them empty."""
    return I.invoice_measures(invoices(spark, data_dir))


def invoice_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose supplied total cost or gross margin disagrees with its inputs."""
    return I.cost_reconciliation(invoices(spark, data_dir))


def invoice_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free weekly grid of every series, marking weeks that never arrived."""
    return I.invoice_week_grid(invoices(spark, data_dir))


def interpolate_invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue and counts with gaps filled by linear interpolation over position."""
    return I.interpolate_invoice_gaps(invoices(spark, data_dir))


def week_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, seasonal and label features of every week start in the data."""
    return I.week_calendar(invoices(spark, data_dir))


def invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned weekly series with the twelve model features and lags; complete rows only."""
    return feature_rows(spark, data_dir)


def margin_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen-row rolling mean and sample deviation of gross margin, with a band per week."""
    return I.margin_band(feature_rows(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks each series' four latest feature weeks as the test set."""
    return I.holdout_split(feature_rows(spark, data_dir)).select(*SERIES, "week_start", "is_test")


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last observed state of each series, where the projection starts."""
    return I.series_tail(feature_rows(spark, data_dir))


def quarterly_cost_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly COGS, opex and gross margin per series and quarter, in thousands."""
    return I.quarterly_cost_means(feature_rows(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and completeness of every series and whether it can be modelled."""
    raw = invoices(spark, data_dir)
    return I.series_coverage(raw, I.features(raw))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series mean and population scale of each model feature."""
    return M.scaler_long(M.scaler_stats(feature_rows(spark, data_dir)))


def fit_revenue_cost_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of each series' revenue and cost models, one row per term."""
    return M.model_terms(modelling(spark, data_dir).models)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R squared and MAPE of each series' models on its holdout weeks."""
    return modelling(spark, data_dir).metrics()


def residual_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of each model's training residuals, the width of the bands."""
    return modelling(spark, data_dir).sigma()


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for the next four Mondays of each series; no model is fitted for them."""
    return FC.future_features(I.series_tail(feature_rows(spark, data_dir)))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week revenue and cost forecasts with 95 percent bands and the margin."""
    return modelling(spark, data_dir).forecast()


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month totals per series: summed forecasts, bounds, cost, margin and margin percent."""
    return FC.forecast_totals(forecast_intervals(spark, data_dir))


def forecast_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the four-week forecast report per series."""
    return FC.forecast_report_rows(forecast_intervals(spark, data_dir).checkpoint())


def entity_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts summed over each unit's series, step by step."""
    return FC.entity_rollup(forecast_intervals(spark, data_dir))


def actual_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and residual weekly revenue in thousands with a shared axis range."""
    return modelling(spark, data_dir).fitted()


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue residuals counted in 22 equal-width bins per series."""
    return FC.residual_histogram(actual_vs_fitted(spark, data_dir))


def residual_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal curve of each series' revenue residuals at 100 even points."""
    return FC.residual_normal_fit(actual_vs_fitted(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute standardized revenue coefficients per series, ranked, marking those above the median."""
    return M.importance(modelling(spark, data_dir).models)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weekly timeline per series: actuals, 13-week mean, holdout fit and forecast bands."""
    m = modelling(spark, data_dir)
    return FC.timeline(m.scored(), m.forecast())


def rolling_origin_backtest(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Expanding-window backtest: per series, target and fold, errors on the fold's test rows."""
    feats = feature_rows(spark, data_dir).checkpoint(eager=True)
    tested = M.backtest(M.standardize(feats, M.scaler_stats(feats)), folds)
    return M.accuracy(tested, [*SERIES, "fold", "n_train"]).select(
        *SERIES, "target", "fold", "n_train", "n_test", "mae", "rmse", "mape"
    )


def forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting job rerun at 13 past dates, each on earlier weeks only, beside what came in."""
    weeks = I.distinct_weeks(invoices(spark, data_dir)).checkpoint()
    return FC.replay_errors(Modelling(I.week_features(FC.as_of_origins(weeks))).forecast(), weeks)


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal autoregressive forecasts of weekly revenue and cost for the next four weeks."""
    return S.seasonal_forecast(S.weekly_targets(invoices(spark, data_dir)))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly season and remainder of each weekly revenue series of two years or more."""
    return D.decompose(interpolate_invoice_gaps(spark, data_dir))


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a revenue series breaks with its earlier level or growth."""
    return D.change_points(seasonal_decomposition(spark, data_dir))


def month_total_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue of each unit with a 95 percent range from past forecast errors."""
    m = modelling(spark, data_dir)
    forecast = m.forecast().select(*SERIES, "rev_forecast").checkpoint()
    totals = forecast.groupBy("entity_id").agg(F.count_distinct("region").alias("n_series"), F.sum("rev_forecast").alias("rev_total"))
    trained = m.scored().filter("is_train").join(forecast.select(*SERIES).distinct(), SERIES, "left_semi")
    error = F.sum(F.col("gross_revenue") - F.col(M.fitted("gross_revenue")))
    return H.month_ranges(trained.groupBy("entity_id", "week_start").agg(error.alias("error")), totals)


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue forecasts of regions, units and the company that add up at every level."""
    raw = invoices(spark, data_dir)
    base = lambda forecast, weeks: forecast.select(*SERIES, "step", F.col("rev_forecast").alias("base")).join(H.series_sizes(weeks), SERIES).checkpoint()
    forecast = Modelling(I.features(raw)).forecast().checkpoint()
    weeks = H.filled_weeks(raw).join(forecast.select(*SERIES).distinct(), SERIES, "left_semi").checkpoint()
    summed = H.summed_series(weeks).checkpoint()
    return H.reconcile(base(forecast, weeks), base(Modelling(I.week_features(summed)).forecast(), summed))


FORECAST_EXPORT_COLUMNS = [
    "entity_id",
    "region",
    "week_start",
    "rev_forecast",
    "rev_lower",
    "rev_upper",
    "cost_forecast",
    "margin_forecast",
]


def export_features(feats: DataFrame) -> DataFrame:
    """Feature rows with the quarter label, as exported."""
    return feats.withColumn("quarter_label", quarter_label(F.col("week_start")))


def revenue_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecasting job for every series; returns the exported forecast rows.

    The feature table is written first and every later step reads it back,
    so the input is scanned once and model lineage starts at a durable
    table. All outputs take the place of earlier ones together, so a rerun
    after a stop gives the same results.
    """
    with new_version(spark, dataset_path(spark, data_dir, "forecast_run")) as out:
        write_table(export_features(feature_rows(spark, data_dir)), f"{out}/features")
        feats = spark.read.parquet(f"{out}/features").drop("quarter_label")
        m = Modelling(feats, durable=True)
        write_table(M.model_terms(m.models), f"{out}/models")
        write_table(m.metrics(), f"{out}/holdout_metrics")
        write_table(m.sigma(), f"{out}/residual_sigma")
        write_table(m.forecast(), f"{out}/forecast_intervals")
        forecast = spark.read.parquet(f"{out}/forecast_intervals").select(*FORECAST_EXPORT_COLUMNS)
        write_table(forecast, f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


# Reference SQL (DuckDB dialect) over the raw ``invoice_weeks`` table; the
# tests compare the Spark jobs above with these statements.

# Distinct weekly rows with total cost and gross margin filled where empty.
INVOICE_MEASURES_SQL = """
WITH d AS (
  SELECT DISTINCT entity_id, region, week_start, invoice_count,
         CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue,
         CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs,
         CASE WHEN isnan(opex) THEN NULL ELSE opex END AS opex,
         CASE WHEN isnan(total_cost) THEN NULL ELSE total_cost END AS total_cost,
         CASE WHEN isnan(gross_margin) THEN NULL ELSE gross_margin END AS gross_margin
  FROM invoice_weeks
)
SELECT entity_id, region, week_start, invoice_count, gross_revenue, cogs, opex,
       coalesce(total_cost, round(cogs + opex, 2)) AS total_cost,
       coalesce(gross_margin, round(gross_revenue - cogs, 2)) AS gross_margin
FROM d
"""

# Gap-free weekly grid per series with the present weeks' measures.
INVOICE_WEEK_GRID_SQL = """
WITH d AS (
  SELECT DISTINCT entity_id, region, week_start, invoice_count,
         CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue,
         CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs,
         CASE WHEN isnan(opex) THEN NULL ELSE opex END AS opex,
         CASE WHEN isnan(total_cost) THEN NULL ELSE total_cost END AS total_cost,
         CASE WHEN isnan(gross_margin) THEN NULL ELSE gross_margin END AS gross_margin
  FROM invoice_weeks
), bounds AS (
  SELECT entity_id, region, min(week_start) AS lo, max(week_start) AS hi FROM d GROUP BY entity_id, region
), grid AS (
  SELECT entity_id, region, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM bounds
)
SELECT g.entity_id, g.region, g.week_start, d.week_start IS NOT NULL AS present,
       d.invoice_count, d.gross_revenue, d.cogs, d.opex, d.total_cost, d.gross_margin
FROM grid g LEFT JOIN d USING (entity_id, region, week_start)
"""

# Calendar, seasonal and label features of every distinct week start.
WEEK_CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT week_start FROM invoice_weeks)
SELECT week_start,
       CAST(weekofyear(week_start) AS INTEGER) AS week_num,
       CAST(month(week_start) AS INTEGER) AS month,
       CAST(quarter(week_start) AS INTEGER) AS quarter,
       CAST(year(week_start) AS INTEGER) AS year,
       CAST(quarter(week_start) = 4 AS INTEGER) AS is_q4,
       CAST(quarter(week_start) = 1 AS INTEGER) AS is_q1,
       sin(2 * pi() * weekofyear(week_start) / 52) AS sin_week,
       cos(2 * pi() * weekofyear(week_start) / 52) AS cos_week,
       CAST(year(week_start) AS VARCHAR) || ' Q' || CAST(quarter(week_start) AS VARCHAR) AS quarter_label,
       strftime(week_start, '%Y-%m') AS month_label,
       strftime(week_start, '%b') AS month_abbr
FROM d
"""

# Grid rows with total cost and gross margin filled, then revenue and count interpolated by position.
INTERPOLATED_GRID_SQL = """
WITH d AS (
  SELECT entity_id, region, week_start, invoice_count, gross_revenue, cogs, opex,
         coalesce(total_cost, round(cogs + opex, 2)) AS total_cost,
         coalesce(gross_margin, round(gross_revenue - cogs, 2)) AS gross_margin
  FROM (
    SELECT DISTINCT entity_id, region, week_start, invoice_count,
           CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue,
           CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs,
           CASE WHEN isnan(opex) THEN NULL ELSE opex END AS opex,
           CASE WHEN isnan(total_cost) THEN NULL ELSE total_cost END AS total_cost,
           CASE WHEN isnan(gross_margin) THEN NULL ELSE gross_margin END AS gross_margin
    FROM invoice_weeks)
), bounds AS (
  SELECT entity_id, region, min(week_start) AS lo, max(week_start) AS hi FROM d GROUP BY entity_id, region
), grid AS (
  SELECT entity_id, region, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM bounds
), g AS (
  SELECT g.entity_id, g.region, g.week_start, d.week_start IS NOT NULL AS present,
         d.invoice_count, d.gross_revenue, d.cogs, d.opex, d.total_cost, d.gross_margin,
         CAST(row_number() OVER (PARTITION BY g.entity_id, g.region ORDER BY g.week_start) - 1 AS INTEGER)
           AS week_trend
  FROM grid g LEFT JOIN d USING (entity_id, region, week_start)
), k AS (
  SELECT *,
    last_value(CASE WHEN gross_revenue IS NOT NULL THEN week_trend END IGNORE NULLS) OVER w_prev AS ri0,
    last_value(gross_revenue IGNORE NULLS) OVER w_prev AS rv0,
    first_value(CASE WHEN gross_revenue IS NOT NULL THEN week_trend END IGNORE NULLS) OVER w_next AS ri1,
    first_value(gross_revenue IGNORE NULLS) OVER w_next AS rv1,
    last_value(CASE WHEN invoice_count IS NOT NULL THEN week_trend END IGNORE NULLS) OVER w_prev AS ci0,
    last_value(invoice_count IGNORE NULLS) OVER w_prev AS cv0,
    first_value(CASE WHEN invoice_count IS NOT NULL THEN week_trend END IGNORE NULLS) OVER w_next AS ci1,
    first_value(invoice_count IGNORE NULLS) OVER w_next AS cv1
  FROM g
  WINDOW w_prev AS (PARTITION BY entity_id, region ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY entity_id, region ORDER BY week_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT entity_id, region, week_start, present, week_trend, cogs, opex, total_cost, gross_margin,
       gross_revenue AS raw_revenue, invoice_count AS raw_count,
       CASE WHEN gross_revenue IS NOT NULL THEN gross_revenue
            WHEN ri0 IS NULL THEN NULL
            WHEN ri1 IS NULL THEN rv0
            ELSE rv0 + (rv1 - rv0) * (week_trend - ri0) / (ri1 - ri0) END AS gross_revenue,
       CAST(round_even(CASE WHEN invoice_count IS NOT NULL THEN invoice_count
            WHEN ci0 IS NULL THEN NULL
            WHEN ci1 IS NULL THEN cv0
            ELSE cv0 + (cv1 - cv0) * (week_trend - ci0) / (ci1 - ci0) END, 0) AS BIGINT) AS invoice_count
FROM k
"""

# Revenue and counts interpolated over grid position, with flags for filled cells.
INTERPOLATE_INVOICE_GAPS_SQL = f"""
WITH k AS ({INTERPOLATED_GRID_SQL})
SELECT entity_id, region, week_start, invoice_count, gross_revenue,
       raw_count IS NULL AND invoice_count IS NOT NULL AS count_filled,
       raw_revenue IS NULL AND gross_revenue IS NOT NULL AS revenue_filled
FROM k
"""

# The twelve model features plus lags per series week, complete rows only.
INVOICE_FEATURES_SQL = f"""
WITH k AS ({INTERPOLATED_GRID_SQL}),
f AS (
  SELECT entity_id, region, week_start, invoice_count, gross_revenue, cogs, opex, total_cost, gross_margin,
         CAST(weekofyear(week_start) AS INTEGER) AS week_num, CAST(month(week_start) AS INTEGER) AS month,
         CAST(quarter(week_start) AS INTEGER) AS quarter, CAST(year(week_start) AS INTEGER) AS year,
         CAST(quarter(week_start) = 4 AS INTEGER) AS is_q4, CAST(quarter(week_start) = 1 AS INTEGER) AS is_q1,
         week_trend,
         lag(gross_revenue, 1) OVER w AS revenue_lag1,
         lag(gross_revenue, 4) OVER w AS revenue_lag4,
         CASE WHEN count(gross_revenue) OVER w4 = 4 THEN avg(gross_revenue) OVER w4 END AS revenue_ma4,
         CASE WHEN count(gross_revenue) OVER w13 = 13 THEN avg(gross_revenue) OVER w13 END AS revenue_ma13,
         lag(total_cost, 1) OVER w AS cost_lag1,
         CASE WHEN count(invoice_count) OVER w4 = 4 THEN avg(invoice_count) OVER w4 END AS invoice_ma4,
         sin(2 * pi() * weekofyear(week_start) / 52) AS sin_week,
         cos(2 * pi() * weekofyear(week_start) / 52) AS cos_week
  FROM k
  WINDOW w AS (PARTITION BY entity_id, region ORDER BY week_start),
         w4 AS (PARTITION BY entity_id, region ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         w13 AS (PARTITION BY entity_id, region ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT * FROM f
WHERE invoice_count IS NOT NULL AND gross_revenue IS NOT NULL AND cogs IS NOT NULL AND opex IS NOT NULL
  AND total_cost IS NOT NULL AND gross_margin IS NOT NULL AND revenue_lag1 IS NOT NULL
  AND revenue_lag4 IS NOT NULL AND revenue_ma4 IS NOT NULL AND revenue_ma13 IS NOT NULL
  AND cost_lag1 IS NOT NULL AND invoice_ma4 IS NOT NULL
"""

# The four latest feature weeks of each series are the test set.
HOLDOUT_SPLIT_SQL = f"""
WITH f AS ({INVOICE_FEATURES_SQL})
SELECT entity_id, region, week_start,
       row_number() OVER (PARTITION BY entity_id, region ORDER BY week_start DESC) <= 4 AS is_test
FROM f
"""

# Mean weekly COGS, opex and gross margin per series and quarter, in thousands.
QUARTERLY_COST_MEANS_SQL = f"""
WITH f AS ({INVOICE_FEATURES_SQL})
SELECT entity_id, region, CAST(year(week_start) AS VARCHAR) || ' Q' || CAST(quarter(week_start) AS VARCHAR)
         AS quarter_label,
       count(*) AS weeks, avg(cogs) / 1000 AS cogs_k, avg(opex) / 1000 AS opex_k, avg(gross_margin) / 1000 AS margin_k
FROM f GROUP BY ALL
"""

# Thirteen-row rolling mean and sample deviation of gross margin with a band around each week.
MARGIN_BAND_SQL = f"""
WITH f AS ({INVOICE_FEATURES_SQL}),
m AS (
  SELECT entity_id, region, week_start, gross_margin,
         CASE WHEN count(gross_margin) OVER w = 13 THEN avg(gross_margin) OVER w END AS margin_ma13,
         CASE WHEN count(gross_margin) OVER w = 13 THEN stddev_samp(gross_margin) OVER w END AS margin_sd13
  FROM f
  WINDOW w AS (PARTITION BY entity_id, region ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT *, gross_margin - margin_sd13 AS band_lower, gross_margin + margin_sd13 AS band_upper FROM m
"""

# Last observed state of each series with at least 13 feature rows.
SERIES_TAIL_SQL = f"""
WITH f AS ({INVOICE_FEATURES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id, region ORDER BY week_start DESC) AS k FROM f)
SELECT entity_id, region,
       max(week_start) FILTER (WHERE k = 1) AS last_week_start,
       max(week_trend) FILTER (WHERE k = 1) AS last_trend,
       max(invoice_count) FILTER (WHERE k = 1) AS last_invoice_count,
       max(invoice_ma4) FILTER (WHERE k = 1) AS last_invoice_ma4,
       max(gross_revenue) FILTER (WHERE k = 1) AS rev_last,
       max(gross_revenue) FILTER (WHERE k = 4) AS rev_4th_last,
       max(gross_revenue) FILTER (WHERE k = 13) AS rev_13th_last,
       avg(gross_revenue) FILTER (WHERE k <= 4) AS mean_last4,
       avg(gross_revenue) FILTER (WHERE k <= 13) AS mean_last13
FROM r GROUP BY entity_id, region HAVING count(*) >= 13
"""

# Length and completeness of every series and whether it can be modelled.
SERIES_COVERAGE_SQL = f"""
WITH f AS ({INVOICE_FEATURES_SQL}),
n AS (SELECT entity_id, region, count(*) AS feature_rows FROM f GROUP BY entity_id, region),
p AS (
  SELECT entity_id, region, min(week_start) AS first_week, max(week_start) AS last_week,
         count(DISTINCT week_start) AS present_weeks,
         count(DISTINCT week_start) FILTER (WHERE gross_revenue IS NULL OR isnan(gross_revenue)) AS null_revenue_weeks
  FROM invoice_weeks GROUP BY entity_id, region
)
SELECT p.entity_id, p.region, first_week, last_week,
       CAST(date_diff('day', first_week, last_week) / 7 + 1 AS BIGINT) AS grid_weeks, present_weeks,
       CAST(date_diff('day', first_week, last_week) / 7 + 1 AS BIGINT) - present_weeks AS missing_weeks,
       null_revenue_weeks, coalesce(n.feature_rows, 0) AS feature_rows, coalesce(n.feature_rows, 0) >= 13 AS forecastable
FROM p LEFT JOIN n USING (entity_id, region)
"""

# Feature rows for the next four Mondays of each series, by the fixed extrapolation rules.
FUTURE_FEATURES_SQL = f"""
WITH t AS ({SERIES_TAIL_SQL}),
s AS (SELECT t.*, h FROM t CROSS JOIN range(1, 5) r(h)),
f AS (
  SELECT entity_id, region, CAST(h AS INTEGER) AS step, CAST(last_week_start + 7 * CAST(h AS INTEGER) AS DATE) AS week_start,
         CAST(last_trend + h AS INTEGER) AS week_trend,
         CAST(trunc(last_invoice_count * 1.01) AS BIGINT) AS invoice_count,
         last_invoice_ma4 AS invoice_ma4,
         CASE WHEN h = 1 THEN rev_last ELSE mean_last4 + (rev_last - rev_13th_last) / 13.0 * h END AS revenue_lag1,
         rev_4th_last AS revenue_lag4, mean_last4 AS revenue_ma4, mean_last13 AS revenue_ma13
  FROM s
)
SELECT entity_id, region, step, week_start, week_trend, invoice_count, invoice_ma4, revenue_lag1, revenue_lag4,
       revenue_ma4, revenue_ma13,
       sin(2 * pi() * weekofyear(week_start) / 52) AS sin_week,
       cos(2 * pi() * weekofyear(week_start) / 52) AS cos_week,
       CAST(quarter(week_start) = 4 AS INTEGER) AS is_q4, CAST(quarter(week_start) = 1 AS INTEGER) AS is_q1,
       CAST(quarter(week_start) AS INTEGER) AS quarter
FROM f
"""

# Weeks whose supplied total cost or gross margin disagrees with its inputs.
INVOICE_COST_RECONCILIATION_SQL = """
WITH d AS (
  SELECT DISTINCT entity_id, region, week_start,
         CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue,
         CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs,
         CASE WHEN isnan(opex) THEN NULL ELSE opex END AS opex,
         CASE WHEN isnan(total_cost) THEN NULL ELSE total_cost END AS total_cost,
         CASE WHEN isnan(gross_margin) THEN NULL ELSE gross_margin END AS gross_margin
  FROM invoice_weeks
), e AS (
  SELECT *, round(cogs + opex, 2) AS expected_total_cost, round(gross_revenue - cogs, 2) AS expected_gross_margin
  FROM d
), f AS (
  SELECT *, NOT coalesce(abs(total_cost - expected_total_cost) > 0.005, false) AS total_cost_ok,
         NOT coalesce(abs(gross_margin - expected_gross_margin) > 0.005, false) AS gross_margin_ok
  FROM e
)
SELECT entity_id, region, week_start, total_cost, expected_total_cost, total_cost_ok, gross_margin,
       expected_gross_margin, gross_margin_ok
FROM f WHERE NOT total_cost_ok OR NOT gross_margin_ok
"""

# One row per distinct series week of the invoice source, NaN as null.
INVOICE_WEEKS_STREAM_SQL = """
SELECT DISTINCT entity_id, region, week_start, invoice_count,
       CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue,
       CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs,
       CASE WHEN isnan(opex) THEN NULL ELSE opex END AS opex,
       CASE WHEN isnan(total_cost) THEN NULL ELSE total_cost END AS total_cost,
       CASE WHEN isnan(gross_margin) THEN NULL ELSE gross_margin END AS gross_margin,
       loaded_at
FROM invoice_weeks
"""

# Per-series mean and population scale (1 when 0) of each model feature over all feature rows.
STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({INVOICE_FEATURES_SQL}),
u AS (
  UNPIVOT (
    SELECT entity_id, region,
           CAST(week_trend AS DOUBLE) AS week_trend, CAST(invoice_count AS DOUBLE) AS invoice_count,
           invoice_ma4, revenue_lag1, revenue_lag4, revenue_ma4, revenue_ma13, sin_week, cos_week,
           CAST(is_q4 AS DOUBLE) AS is_q4, CAST(is_q1 AS DOUBLE) AS is_q1, CAST(quarter AS DOUBLE) AS quarter
    FROM f)
  ON week_trend, invoice_count, invoice_ma4, revenue_lag1, revenue_lag4, revenue_ma4, revenue_ma13,
     sin_week, cos_week, is_q4, is_q1, quarter
  INTO NAME feature VALUE v
)
SELECT entity_id, region, feature, avg(v) AS feature_mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS feature_scale
FROM u GROUP BY entity_id, region, feature
"""
