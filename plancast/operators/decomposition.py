"""Trend, yearly season and remainder of weekly series, and the weeks in which they break.

A series has one row per week of the calendar span, so each is handled whole
by one call; series are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.operators.invoices import SERIES

PERIOD = 52
# Weeks in the local regressions of the season's low-pass filter and of the trend.
LOW_PASS, TREND = 53, 79
MIN_WEEKS = 2 * PERIOD
MIN_SEGMENT = 13
# What a further segment must save, in units of ln(weeks) times the mean squared remainder.
PENALTY = 6.0


def _decomposer(period: int, low_pass: int, span: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function (values) -> (trend, seasonal); it pickles by value and remembers its matrices by length."""
    trends: dict[int, np.ndarray] = {}
    seasons: dict[int, np.ndarray] = {}

    def local_lines(n: int, nearest: int) -> np.ndarray:
        """Matrix of a linear local regression with tricube weights at each of ``n`` places."""
        out = np.zeros((n, n))
        for at in range(n):
            first = min(max(at - nearest // 2, 0), n - nearest)
            x = np.arange(first, first + nearest) - at
            weight = (1 - np.minimum(np.abs(x) / np.abs(x).max(), 1) ** 3) ** 3
            mean = weight @ x / weight.sum()
            spread = weight @ (x - mean) ** 2
            out[at, first : first + nearest] = weight * (1 / weight.sum() - mean * (x - mean) / spread)
        return out

    def prepare(n: int) -> None:
        # Means of each place in the cycle, continued one period beyond both ends.
        place = np.arange(-period, n + period) % period
        means = (place[:, None] == np.arange(n) % period) / np.bincount(np.arange(n) % period)[place][:, None]
        smooth = means
        for width in (period, period, 3):
            total = np.vstack([np.zeros(n), np.cumsum(smooth, axis=0)])
            smooth = (total[width:] - total[:-width]) / width
        season = means[period : period + n] - local_lines(n, low_pass) @ smooth
        trend = local_lines(n, span)
        # Passes set trend = A (y - season) and season = B (y - trend) in turn. Both are linear, so
        # where they end is the solution of (1 - A B) trend = A (1 - B) y.
        one = np.eye(n)
        trends[n] = np.linalg.solve(one - trend @ season, trend @ (one - season))
        seasons[n] = season

    def decompose(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(values)
        if n not in trends:
            prepare(n)
        trend = trends[n] @ values
        return trend, seasons[n] @ (values - trend)

    return decompose


def decompose(weeks: DataFrame) -> DataFrame:
    """Split gap-free weekly revenue into trend, season and remainder.

    ``weeks`` has (entity_id, region, week_start, gross_revenue); leading weeks
    without revenue are left out, and so are series of under two years. The
    season repeats exactly, the trend is a local regression over a year and a half.
    """
    split, shortest = _decomposer(PERIOD, LOW_PASS, TREND), MIN_WEEKS
    columns = [*SERIES, "week_start", "gross_revenue", "trend", "seasonal", "remainder"]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < shortest:
            return pd.DataFrame(columns=columns)
        rows = rows.sort_values("week_start")
        values = rows["gross_revenue"].to_numpy(dtype=float)
        trend, seasonal = split(values)
        return rows.assign(trend=trend, seasonal=seasonal, remainder=values - trend - seasonal)[columns]

    series = weeks.select(*SERIES, "week_start", F.col("gross_revenue").cast("double")).filter("gross_revenue is not null")
    parts = "entity_id long, region string, week_start date, gross_revenue double, trend double, seasonal double, remainder double"
    return series.groupBy(*SERIES).applyInPandas(run, parts)


def _segmenter(shortest: int) -> Callable[[np.ndarray, float], list[tuple[int, int, float, float]]]:
    """A function (values, price of a segment) -> segments (start, end, level at start, growth); it pickles by value."""

    def segments(values: np.ndarray, price: float) -> list[tuple[int, int, float, float]]:
        n = len(values)
        t, y = np.arange(n) - (n - 1) / 2, values - values.mean()
        sums = [np.concatenate([[0.0], np.cumsum(s)]) for s in (np.ones(n), t, y, t * t, t * y, y * y)]
        # Sums over every stretch from row to column, and from them its least-squares line.
        count, st, sy, stt, sty, syy = (s[None, :] - s[:, None] for s in sums)
        fits = count >= shortest
        count = np.where(fits, count, 1)
        spread = np.where(fits, stt - st**2 / count, 1)
        growth = (sty - st * sy / count) / spread
        cost = np.where(fits, np.maximum(syy - sy**2 / count - growth * (sty - st * sy / count), 0), np.inf)
        # best[k][e]: the least cost of k + 1 segments up to e.
        best, back = [cost[0]], []
        while len(best) < n // shortest:
            through = best[-1][:, None] + cost
            back.append(through.argmin(axis=0))
            best.append(through.min(axis=0))
        totals = np.array([b[n] + price * k for k, b in enumerate(best)])
        # Fewer segments win unless more are better by more than rounding.
        k = int(np.flatnonzero(totals <= totals.min() + 1e-9 * max(syy[0, n], 1e-9))[0])
        out, end = [], n
        while end:
            start = int(back[k - 1][end]) if k else 0
            slope = growth[start, end]
            level = values.mean() + sy[start, end] / count[start, end] + slope * (t[start] - st[start, end] / count[start, end])
            out.append((start, end, level, slope))
            end, k = start, k - 1
        return out[::-1]

    return segments


def change_points(parts: DataFrame) -> DataFrame:
    """Weeks in which a series without its season breaks with its earlier level or growth.

    ``parts`` comes from :func:`decompose`. A series is cut into stretches of
    at least 13 weeks with a line each, so that the squared distances plus a
    price for each further stretch are least; all cuts are considered.
    """
    cut, penalty = _segmenter(MIN_SEGMENT), PENALTY
    columns = [*SERIES, "change_week", "level_before", "level_after", "growth_before", "growth_after"]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start")
        price = penalty * np.log(len(rows)) * float((rows["remainder"] ** 2).mean())
        found = cut((rows["gross_revenue"] - rows["seasonal"]).to_numpy(), price)
        weeks = rows["week_start"].to_numpy()
        changes = [
            [*key, weeks[start], level + growth * (start - before), new_level, growth, new_growth]
            for (before, _, level, growth), (start, _, new_level, new_growth) in zip(found, found[1:])
        ]
        return pd.DataFrame(changes, columns=columns)

    return parts.groupBy(*SERIES).applyInPandas(
        run, "entity_id long, region string, change_week date, level_before double, level_after double, growth_before double, growth_after double"
    )
