"""Four-week projections with constant-width 95% bands, and model diagnostics.

Future feature rows follow fixed, non-recursive rules from each series' last
observed state (no forecast feeds a later step). Bands are the forecast ±1.96
training-residual sample deviations, the same width at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import calendar_columns, cyclical_columns
from plancast.functions.columns import safe_div
from plancast.functions.display import rupee_text
from plancast.functions.stats import binned_counts, normal_pdf
from plancast.operators import regression as M
from plancast.operators.invoices import SERIES

HORIZON = 4
GROWTH = 1.01
Z_BAND = 1.96

FUTURE_COLUMNS = [
    "entity_id",
    "region",
    "step",
    "week_start",
    "week_trend",
    "invoice_count",
    "invoice_ma4",
    "revenue_lag1",
    "revenue_lag4",
    "revenue_ma4",
    "revenue_ma13",
    "sin_week",
    "cos_week",
    "is_q4",
    "is_q1",
    "quarter",
]


def future_features(tail: DataFrame, horizon: int = HORIZON, growth: float = GROWTH) -> DataFrame:
    """Feature rows for the next ``horizon`` Mondays of each series in ``tail``."""
    steps = tail.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    h = F.col("step")
    rows = steps.select(
        *SERIES,
        h.cast("int").alias("step"),
        F.date_add(F.col("last_week_start"), h * 7).alias("week_start"),
        (F.col("last_trend") + h).cast("int").alias("week_trend"),
        (F.col("last_invoice_count") * F.lit(growth)).cast("long").alias("invoice_count"),
        F.col("last_invoice_ma4").alias("invoice_ma4"),
        F.when(h == 1, F.col("rev_last"))
        .otherwise(F.col("mean_last4") + (F.col("rev_last") - F.col("rev_13th_last")) / F.lit(13.0) * h)
        .alias("revenue_lag1"),
        F.col("rev_4th_last").alias("revenue_lag4"),
        F.col("mean_last4").alias("revenue_ma4"),
        F.col("mean_last13").alias("revenue_ma13"),
    )
    rows = rows.withColumns(calendar_columns(F.col("week_start")))
    rows = rows.withColumns(cyclical_columns(F.col("week_num")))
    return rows.select(*FUTURE_COLUMNS)


def forecast_intervals(future: DataFrame, stats: DataFrame, models: DataFrame, z: float = Z_BAND) -> DataFrame:
    """Revenue and cost forecasts with ±``z`` sigma bands and the forecast margin.

    Models are not refitted on the holdout.
    """
    revenue, cost = M.TARGETS
    spread = models.select(*SERIES, *[(z * F.col(M.sigma(t))).alias(M.sigma(t)) for t in M.TARGETS])
    scored = M.predict(M.standardize(future, stats), models).join(spread, SERIES)
    r, c, rs, cs = map(F.col, (M.fitted(revenue), M.fitted(cost), M.sigma(revenue), M.sigma(cost)))
    return scored.select(
        *SERIES,
        "step",
        "week_start",
        r.alias("rev_forecast"),
        (r - rs).alias("rev_lower"),
        (r + rs).alias("rev_upper"),
        c.alias("cost_forecast"),
        (c - cs).alias("cost_lower"),
        (c + cs).alias("cost_upper"),
        (r - c).alias("margin_forecast"),
    )


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Horizon sums per series; the range adds the weekly bounds (half-width 4 x 1.96 sigma)."""
    agg = forecast.groupBy(*SERIES).agg(
        F.sum("rev_forecast").alias("rev_total"),
        F.sum("rev_lower").alias("rev_lower_total"),
        F.sum("rev_upper").alias("rev_upper_total"),
        F.sum("cost_forecast").alias("cost_total"),
        F.sum("margin_forecast").alias("margin_total"),
    )
    return agg.withColumn("margin_pct", safe_div(F.lit(100.0) * F.col("margin_total"), F.col("rev_total")))


def entity_rollup(forecast: DataFrame) -> DataFrame:
    """Forecasts summed over each unit's series, step by step (bounds added, not combined)."""
    has = forecast.filter(F.col("rev_forecast").isNotNull())
    agg = has.groupBy("entity_id", "step").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("rev_forecast").alias("rev_forecast"),
        F.sum("rev_lower").alias("rev_lower"),
        F.sum("rev_upper").alias("rev_upper"),
        F.sum("cost_forecast").alias("cost_forecast"),
        F.sum("margin_forecast").alias("margin_forecast"),
    )
    return agg.withColumn("margin_pct", safe_div(F.lit(100.0) * F.col("margin_forecast"), F.col("rev_forecast")))


def actual_vs_fitted(scored_revenue: DataFrame) -> DataFrame:
    """Actual, fitted and residual revenue in thousands with the series' shared axis range.

    ``scored_revenue`` holds every feature row of modelled series with the
    revenue model's fitted values.
    """
    w = Window.partitionBy(*SERIES)
    rows = scored_revenue.select(
        *SERIES,
        "week_start",
        (F.col("gross_revenue") / 1000.0).alias("actual_k"),
        (F.col(M.fitted("gross_revenue")) / 1000.0).alias("fitted_k"),
    ).withColumn("residual_k", F.col("actual_k") - F.col("fitted_k"))
    return rows.withColumns(
        {
            "axis_min": F.least(F.min("actual_k").over(w), F.min("fitted_k").over(w)),
            "axis_max": F.greatest(F.max("actual_k").over(w), F.max("fitted_k").over(w)),
        }
    )


def residual_histogram(fitted: DataFrame, bins: int = 22) -> DataFrame:
    """Counts of revenue residuals in ``bins`` equal-width bins from their minimum to maximum."""
    bounds = fitted.groupBy(*SERIES).agg(F.min("residual_k").alias("lo"), F.max("residual_k").alias("hi"))
    return binned_counts(fitted, bounds, SERIES, "residual_k", bins, {"count": F.lit(True)})


def residual_normal_fit(fitted: DataFrame, points: int = 100) -> DataFrame:
    """Normal density of the residuals' mean and sample deviation at ``points`` even points."""
    stats = fitted.groupBy(*SERIES).agg(
        F.avg("residual_k").alias("mu"),
        F.stddev_samp("residual_k").alias("sd"),
        F.min("residual_k").alias("_lo"),
        F.max("residual_k").alias("_hi"),
    )
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    x = F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return grid.select(
        *SERIES,
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        "mu",
        "sd",
        normal_pdf(x, F.col("mu"), F.col("sd")).alias("density"),
    )


def timeline(split_scored: DataFrame, forecast: DataFrame) -> DataFrame:
    """Weekly timeline per modelled series: actuals, 13-week mean, holdout fit and forecast bands (thousands).

    ``split_scored`` holds the feature rows of modelled series with
    ``is_test`` and the fitted revenue.
    """
    w = Window.partitionBy(*SERIES).orderBy("week_start")
    first_test = F.col("is_test") & F.coalesce(~F.lag("is_test").over(w), F.lit(True))
    history = split_scored.select(
        *SERIES,
        "week_start",
        (F.col("gross_revenue") / 1000.0).alias("actual_k"),
        (F.col("revenue_ma13") / 1000.0).alias("ma13_k"),
        F.when(F.col("is_test"), F.col(M.fitted("gross_revenue")) / 1000.0).alias("test_fitted_k"),
        F.lit(None).cast("double").alias("forecast_k"),
        F.lit(None).cast("double").alias("lower_k"),
        F.lit(None).cast("double").alias("upper_k"),
        F.col("is_test"),
        F.lit(False).alias("is_future"),
        first_test.alias("is_boundary"),
    )
    future = forecast.select(
        *SERIES,
        "week_start",
        F.lit(None).cast("double").alias("actual_k"),
        F.lit(None).cast("double").alias("ma13_k"),
        F.lit(None).cast("double").alias("test_fitted_k"),
        (F.col("rev_forecast") / 1000.0).alias("forecast_k"),
        (F.col("rev_lower") / 1000.0).alias("lower_k"),
        (F.col("rev_upper") / 1000.0).alias("upper_k"),
        F.lit(False).alias("is_test"),
        F.lit(True).alias("is_future"),
        F.lit(False).alias("is_boundary"),
    )
    return history.unionByName(future)


def forecast_report_rows(forecast: DataFrame) -> DataFrame:
    """Display text of the forecast per series: one line for each week, then the total of the horizon."""
    span = lambda low, high: F.concat(rupee_text(low), F.lit(" \u2013 "), rupee_text(high))
    weeks = forecast.select(
        *SERIES,
        F.col("step").cast("int").alias("line"),
        F.date_format("week_start", "yyyy-MM-dd").alias("label"),
        rupee_text("rev_forecast").alias("revenue_text"),
        F.concat(F.lit("["), span("rev_lower", "rev_upper"), F.lit("]")).alias("range_text"),
        rupee_text("cost_forecast").alias("cost_text"),
        rupee_text("margin_forecast").alias("margin_text"),
        F.lit(None).cast("string").alias("margin_pct_text"),
    )
    percent = F.round("margin_pct", 1).cast("decimal(38,1)").cast("string")
    totals = forecast_totals(forecast).select(
        *SERIES,
        F.lit(5).alias("line"),
        F.lit("Monthly Total Forecast").alias("label"),
        rupee_text("rev_total").alias("revenue_text"),
        F.concat(F.lit("(range: "), span("rev_lower_total", "rev_upper_total"), F.lit(")")).alias("range_text"),
        rupee_text("cost_total").alias("cost_text"),
        rupee_text("margin_total").alias("margin_text"),
        F.concat(F.lit("("), percent, F.lit("% margin)")).alias("margin_pct_text"),
    )
    return weeks.unionByName(totals)


def as_of_origins(weeks: DataFrame, origins: int = 13, spacing: int = 4) -> DataFrame:
    """Copies of every series as it stood at past dates, each a series of its own.

    Origin k lies ``spacing`` * k weeks before a series' last week. ``region``
    becomes a label of region and origin (see :func:`split_origin`), so the
    forecasting operators treat each copy as one more short series.
    """
    last = weeks.groupBy(*SERIES).agg(F.max("week_start").alias("_last"))
    days = F.explode(F.sequence(F.lit(7 * spacing), F.lit(7 * spacing * origins), F.lit(7 * spacing)))
    copies = weeks.join(last, SERIES).withColumn("_days", days).withColumn("_origin", F.date_sub("_last", F.col("_days")))
    seen = copies.filter(F.col("week_start") <= F.col("_origin"))
    return seen.withColumn("region", F.concat(F.col("_origin").cast("string"), F.lit(" "), F.col("region"))).drop("_last", "_days", "_origin")


def split_origin(rows: DataFrame) -> DataFrame:
    """Turn the labels of :func:`as_of_origins` back into ``region`` and ``origin_week``."""
    return rows.withColumns({"origin_week": F.substring_index("region", " ", 1).cast("date"), "region": F.expr("substr(region, instr(region, ' ') + 1)")})


def replay_errors(forecast: DataFrame, weeks: DataFrame) -> DataFrame:
    """Revenue forecasts of past origins beside the revenue that came in."""
    actual = weeks.select(*SERIES, "week_start", F.col("gross_revenue").alias("actual"))
    joined = split_origin(forecast).join(actual, [*SERIES, "week_start"], "left")
    known = F.col("actual").isNotNull() & F.col("rev_lower").isNotNull() & F.col("rev_upper").isNotNull()
    return joined.select(
        *SERIES,
        "origin_week",
        "step",
        "week_start",
        "rev_forecast",
        "rev_lower",
        "rev_upper",
        "actual",
        (F.col("rev_forecast") - F.col("actual")).alias("error"),
        F.when(known, F.col("actual").between(F.col("rev_lower"), F.col("rev_upper"))).alias("in_band"),
    )
