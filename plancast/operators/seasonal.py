"""Seasonal time-series forecasts of weekly series, beside the regression forecast.

The model is an ARIMA(1,0,0)(0,1,0) with period 52 and a constant: the change
w(t) = y(t) - y(t-52) follows w(t) = a + phi * w(t-1) + noise. Its least-squares
fit needs only sums over a series, so everything runs in per-series windows and
one aggregate; the calendar span bounds the length of a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.invoices import SERIES, by_series, distinct_weeks, fill_measures, interpolate, week_grid

PERIOD = 52
HORIZON = 4
MIN_WEEKS = 2 * PERIOD
Z_BAND = 1.96


def weekly_targets(invoices: DataFrame) -> DataFrame:
    """Gap-free weekly revenue and total cost in long form, each from its first known value on."""
    grid = week_grid(fill_measures(by_series(distinct_weeks(invoices))))
    values = [F.struct(F.lit(t).alias("target"), interpolate(grid, t).alias("y")) for t in ("gross_revenue", "total_cost")]
    return grid.select(*SERIES, "week_start", F.array(*values).alias("values")).select(*SERIES, "week_start", F.inline("values")).filter("y is not null")


def seasonal_forecast(targets: DataFrame, horizon: int = HORIZON, min_weeks: int = MIN_WEEKS, z: float = Z_BAND) -> DataFrame:
    """Forecasts with bands for every series and target of at least ``min_weeks`` weeks.

    ``targets`` holds one row per week without gaps. The slope is 0 where all
    earlier changes are equal. Bands widen with the step, as the errors of an
    autoregression add up.
    """
    key = [*SERIES, "target"]
    whole = Window.partitionBy(*key)
    weeks = whole.orderBy("week_start")
    rows = targets.withColumn("w", F.col("y") - F.lag("y", PERIOD).over(weeks)).withColumn("p", F.lag("w").over(weeks))
    rows = rows.withColumn("back", F.row_number().over(whole.orderBy(F.desc("week_start"))))
    x, y = F.col("p"), F.when(F.col("p").isNotNull(), F.col("w"))
    slope = F.when(F.min(x).over(whole) < F.max(x).over(whole), F.covar_pop(x, y).over(whole) / F.var_pop(x).over(whole)).otherwise(0.0)
    rows = rows.withColumns({"phi": slope, "mean_x": F.avg(x).over(whole), "mean_y": F.avg(y).over(whole)})
    error = (y - F.col("mean_y")) - F.col("phi") * (x - F.col("mean_x"))
    fits = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("week_start").alias("last_week"),
        F.max(F.when(F.col("back") == 1, F.col("w"))).alias("w"),
        F.first("phi").alias("phi"),
        F.first(F.col("mean_y") - F.col("phi") * F.col("mean_x")).alias("a"),
        F.sqrt(F.sum(error**2) / (F.count(x) - 2)).alias("sigma"),
        *[F.max(F.when(F.col("back") == PERIOD + 1 - h, F.col("y"))).alias(f"base{h}") for h in range(1, horizon + 1)],
    )
    change, spread, steps = F.col("w"), F.lit(0.0), []
    for h in range(1, horizon + 1):
        change = F.col("a") + F.col("phi") * change
        spread = spread + F.pow("phi", F.lit(2.0 * (h - 1)))
        steps.append(
            F.struct(
                F.lit(h).alias("step"),
                F.date_add("last_week", 7 * h).alias("week_start"),
                (change + F.col(f"base{h}")).alias("forecast"),
                (z * F.col("sigma") * F.sqrt(spread)).alias("half"),
            )
        )
    out = fits.filter(F.col("n") >= min_weeks).select(*key, F.inline(F.array(*steps)))
    return out.select(
        *key, "step", "week_start", "forecast", (F.col("forecast") - F.col("half")).alias("lower"), (F.col("forecast") + F.col("half")).alias("upper")
    )
