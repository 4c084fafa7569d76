"""Forecasts of regions, business units and the company that add up, and ranges for their monthly totals."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.invoices import MEASURES, SERIES, by_series, distinct_weeks, fill_measures, interpolate, week_grid

# Names that stand for a region in the summed series; the company has unit 0 there.
UNIT, COMPANY = "unit", "company"
RECENT_WEEKS = 13


def filled_weeks(invoices: DataFrame) -> DataFrame:
    """All measures of every series without gaps, each series running on to the latest week of the table."""
    latest = invoices.agg(F.max("week_start")).scalar()
    # An empty row in the last week; it gives way to a real one.
    ends = invoices.select(*SERIES).distinct().withColumn("week_start", latest)
    weeks = distinct_weeks(invoices.unionByName(ends, allowMissingColumns=True))
    grid = week_grid(fill_measures(by_series(weeks)))
    filled = grid.select(*SERIES, "week_start", *[interpolate(grid, m).alias(m) for m in MEASURES])
    return filled.withColumn("invoice_count", F.bround("invoice_count", 0).cast("long"))


def summed_series(weeks: DataFrame) -> DataFrame:
    """Weekly measures of each unit and of the company, in the form of region series."""
    upper = F.array(
        F.struct(F.col("entity_id"), F.lit(UNIT).alias("region")), F.struct(F.lit(0).cast("long").alias("entity_id"), F.lit(COMPANY).alias("region"))
    )
    rows = weeks.select("week_start", *MEASURES, F.inline(upper))
    return rows.groupBy(*SERIES, "week_start").agg(*[F.sum(m).alias(m) for m in MEASURES])


def series_sizes(weeks: DataFrame) -> DataFrame:
    """Mean revenue of each series' last weeks, at least 1: how much its forecast may be moved."""
    newest = Window.partitionBy(*SERIES).orderBy(F.desc("week_start"))
    recent = weeks.withColumn("back", F.row_number().over(newest)).filter(F.col("back") <= RECENT_WEEKS)
    return recent.groupBy(*SERIES).agg(F.greatest(F.avg("gross_revenue"), F.lit(1.0)).alias("w"))


def reconcile(regions: DataFrame, upper: DataFrame) -> DataFrame:
    """Forecasts that add up and stay as near as possible to the base forecasts of all levels.

    Both inputs have (entity_id, region, step, base, w); ``upper`` holds the
    summed series. The squared distances, each divided by the series' w, have
    the least sum. Given its total, a unit's difference goes to its regions in
    proportion to w, so a unit with its regions acts like one series with the
    mean ``m`` and the size ``v`` of both forecasts combined; the same
    holds for the company above the units. Only sums per unit are needed.
    """
    unit, company = (upper.filter(F.col("region") == name) for name in (UNIT, COMPANY))
    both = lambda b1, w1, b2, w2: (b1 * w2 + b2 * w1) / (w1 + w2)
    size = lambda w1, w2: w1 * w2 / (w1 + w2)
    c = F.col
    units = (
        regions.groupBy("entity_id", "step")
        .agg(F.sum("base").alias("below"), F.sum("w").alias("w_below"))
        .join(unit.select("entity_id", "step", "base", "w"), ["entity_id", "step"])
        .withColumn("m", both(c("below"), c("w_below"), c("base"), c("w")))
        .withColumn("v", size(c("w_below"), c("w")))
    )
    total = units.groupBy("step").agg(F.sum("m").alias("all_m"), F.sum("v").alias("all_v")).join(company.select("step", "base", "w"), "step")
    total = total.withColumn("total", both(c("all_m"), c("all_v"), c("base"), c("w")))
    units = units.join(total.select("step", "all_m", "all_v", "total"), "step").withColumn("unit_total", c("m") + c("v") / c("all_v") * (c("total") - c("all_m")))
    moved = regions.join(units.select("entity_id", "step", "below", "w_below", "unit_total"), ["entity_id", "step"])
    none = F.lit(None)
    row = lambda frame, level, entity, region, forecast: frame.select(
        F.lit(level).alias("level"), entity.cast("long").alias("entity_id"), region.cast("string").alias("region"), c("step").cast("int").alias("step"), "base", forecast.alias("forecast")
    )
    return (
        row(moved, "region", c("entity_id"), c("region"), c("base") + c("w") / c("w_below") * (c("unit_total") - c("below")))
        .unionByName(row(units, UNIT, c("entity_id"), none, c("unit_total")))
        .unionByName(row(total, COMPANY, none, none, c("total")))
    )


def _sum_quantile(draws: int, accuracy: float) -> Callable[[np.ndarray, float], float]:
    """A function for quantiles of sums of draws; it pickles by value."""
    if draws % 2:
        raise ValueError("the number of draws must be even")

    def quantile(values: np.ndarray, share: float) -> float:
        """Quantile of the sum of independent draws from ``values``, over all possible draws.

        The sums of half the draws are listed; how many pairs of them stay
        below a limit is counted by searching the sorted list.
        """
        half = np.zeros(1)
        for _ in range(draws // 2):
            half = np.add.outer(half, values).ravel()
        half.sort()
        low, high = 2 * half[0] - accuracy, 2 * half[-1]
        while high - low > accuracy:
            middle = (low + high) / 2
            if np.searchsorted(half, middle - half, side="right").sum() >= share * len(half) ** 2:
                high = middle
            else:
                low = middle
        return high

    return quantile


def month_ranges(errors: DataFrame, totals: DataFrame, draws: int = 4, coverage: float = 0.95) -> DataFrame:
    """Ranges for the summed forecasts of each unit, from how wrong past weeks were.

    ``errors`` has one row (entity_id, week_start, error) per past week and
    unit, ``totals`` one with n_series and rev_total per unit. The range holds
    the central share of all totals that come from adding the errors of four
    weeks, drawn independently. All such draws count, so nothing is random.
    """
    quantile, tails = _sum_quantile(draws, 0.001), ((1 - coverage) / 2, (1 + coverage) / 2)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Weeks of one unit, a few hundred at most; rounded, so the order of earlier sums does not matter.
        values = rows["error"].round(4).to_numpy()
        return pd.DataFrame([[*key, *(quantile(values, t) for t in tails)]], columns=["entity_id", "low", "high"])

    ranges = errors.groupBy("entity_id").applyInPandas(run, "entity_id long, low double, high double")
    return totals.join(ranges, "entity_id").select(
        "entity_id", "n_series", "rev_total", (F.col("rev_total") + F.col("low")).alias("rev_lower"), (F.col("rev_total") + F.col("high")).alias("rev_upper")
    )
