"""Reports that explain or replay results, against direct computations and hand-made cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from plancast.operators import deals as D
from plancast.operators import seasonal as S
from plancast.operators import variance as V
from plancast.plans import consolidation, forecasting, variance
from tests.compare import assert_same_rows

SERIES = ["entity_id", "region"]


def deals(spark, rows):
    """Current won deals made up for the test: (year, category, revenue)."""
    full = [(1, dt.date(year, 3, 1), "north", category, True, value) for year, category, value in rows]
    return spark.createDataFrame(full, "entity_id long, month date, region string, category string, is_won boolean, actual_revenue double")


def test_bridge_by_hand(spark):
    earlier = [(2023, "a", 10.0), (2023, "a", 10.0), (2023, "b", 20.0), (2023, "b", 20.0)]
    later = [(2024, "a", 12.0), (2024, "b", 20.0), (2024, "b", 20.0), (2024, "b", 20.0), (2024, "b", None)]
    (row,) = D.revenue_bridge(deals(spark, earlier + later)).collect()
    assert tuple(row) == (1, dt.date(2024, 3, 1), 60.0, 72.0, 0.0, 10.0, 2.0)
    # A category without earlier deals, null included, is priced at the earlier mean.
    (row,) = D.revenue_bridge(deals(spark, [(2023, "a", 10.0), (2024, None, 30.0), (2024, "a", 10.0)])).collect()
    assert tuple(row)[2:] == (10.0, 40.0, 10.0, 0.0, 20.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bridge_against_direct_sums(spark, data_root, folder):
    current = consolidation.deals_current(spark, f"{data_root}/{folder}").drop("notes").toPandas()
    rows = current[current.is_won & current.month.notna() & current.region.notna() & (current.region != "") & current.actual_revenue.notna()]
    months = {key: g for key, g in rows.groupby(["entity_id", "month"])}
    want = []
    for (unit, month), later in months.items():
        earlier = months.get((unit, month.replace(year=month.year - 1)))
        if earlier is None:
            continue
        mean = earlier.actual_revenue.mean()
        prices = earlier.groupby("category", dropna=False).actual_revenue.mean()
        at_old = sum(mean if pd.isna(p) else p for p in (prices[prices.index.isna()].mean() if c is None else prices.get(c, math.nan) for c in later.category))
        v0, v1, n0, n1 = earlier.actual_revenue.sum(), later.actual_revenue.sum(), len(earlier), len(later)
        want.append([unit, month, v0, v1, (n1 - n0) * mean, at_old - n1 * mean, v1 - at_old])
    got = consolidation.revenue_bridge(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns), ["entity_id", "month"], abs_=0.011)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_flags_against_numpy(spark, data_root, folder):
    lines = variance.classify_ledger(spark, f"{data_root}/{folder}").toPandas()
    out = []
    for _, g in lines.groupby(V.GROUP):
        usable = (g.actual.notna() & g.budget.notna() & (g.budget != 0)).to_numpy()
        x, y = g.budget.to_numpy()[usable], g.actual.to_numpy()[usable]
        expected, sigma = np.full(len(g), math.nan), math.nan
        if len(x) >= 3:
            slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum() if len(set(x)) > 1 else 0.0
            expected[usable] = y.mean() + slope * (x - x.mean())
            sigma = math.sqrt(((y - expected[usable]) ** 2).sum() / (len(x) - 2))
        g = g.assign(expected_actual=expected, residual=g.actual - expected, residual_sigma=sigma)
        out.append(g.assign(regression_flag=(g.residual.abs() > 1.96 * sigma) & (g.residual.abs() > 0.005)))
    got = variance.regression_signals(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, pd.concat(out)[list(got.columns)], V.LINE, rel=1e-6, abs_=1e-5)


def test_replay_sees_no_later_week(spark, sf001, tmp_path):
    got = forecasting.forecast_replay(spark, sf001).toPandas()
    weeks = spark.read.parquet(f"{sf001}/invoice_weeks.parquet").toPandas().drop_duplicates([*SERIES, "week_start"])
    unit, region = got.groupby(SERIES).size().idxmax()
    mine = weeks[(weeks.entity_id == unit) & (weeks.region == region)]
    revenue = mine.set_index("week_start").gross_revenue
    rows = got[(got.entity_id == unit) & (got.region == region)]
    assert sorted(rows.origin_week.unique()) == [mine.week_start.max() - dt.timedelta(weeks=4 * k) for k in range(13, 0, -1)]
    for origin in rows.origin_week.unique()[:2]:
        # The whole job on a table that ends at the origin gives the same forecasts.
        folder = str(tmp_path / str(origin))
        known = spark.read.parquet(f"{sf001}/invoice_weeks.parquet")
        known.filter((known.entity_id == int(unit)) & (known.region == region) & (known.week_start <= origin)).write.parquet(f"{folder}/invoice_weeks.parquet")
        want = forecasting.forecast_intervals(spark, folder).toPandas().sort_values("step")
        part = rows[rows.origin_week == origin].sort_values("step")
        assert part.week_start.tolist() == want.week_start.tolist()
        columns = ["rev_forecast", "rev_lower", "rev_upper"]
        np.testing.assert_allclose(part[columns], want[columns], rtol=1e-6)
    for r in rows.itertuples():
        actual = revenue.get(r.week_start, math.nan)
        if pd.isna(actual):
            assert pd.isna(r.actual) and pd.isna(r.error) and r.in_band is None
        else:
            assert r.actual == actual and r.error == pytest.approx(r.rev_forecast - actual)
            assert r.in_band == (r.rev_lower <= actual <= r.rev_upper)


def seasonal_by_hand(y):
    w = y[52:] - y[:-52]
    x, z = w[:-1], w[1:]
    phi = np.polyfit(x, z, 1)[0] if len(set(x)) > 1 else 0.0
    a = z.mean() - phi * x.mean()
    sigma = math.sqrt(((z - a - phi * x) ** 2).sum() / (len(x) - 2))
    out, last = [], w[-1]
    for h in range(1, 5):
        last = a + phi * last
        half = 1.96 * sigma * math.sqrt(sum(phi ** (2 * k) for k in range(h)))
        value = last + y[len(y) - 1 + h - 52]
        out.append((value, value - half, value + half))
    return out


def test_seasonal_forecast_against_numpy(spark, sf001):
    known = S.weekly_targets(forecasting.invoices(spark, sf001)).toPandas()
    got = forecasting.seasonal_arima_forecast(spark, sf001).toPandas()
    groups = {key: g.sort_values("week_start") for key, g in known.groupby([*SERIES, "target"]) if len(g) >= 104}
    found = {key: g.sort_values("step") for key, g in got.groupby([*SERIES, "target"])}
    assert groups and found.keys() == groups.keys()
    for key, g in groups.items():
        assert (g.week_start.diff().dropna() == dt.timedelta(days=7)).all()
        np.testing.assert_allclose(found[key][["forecast", "lower", "upper"]], seasonal_by_hand(g.y.to_numpy()), rtol=1e-6, atol=1e-4)
        assert found[key].week_start.tolist() == [g.week_start.max() + dt.timedelta(weeks=h) for h in range(1, 5)]
    revenue = forecasting.interpolate_invoice_gaps(spark, sf001).filter("gross_revenue is not null").toPandas()
    mine = known[known.target == "gross_revenue"].sort_values([*SERIES, "week_start"])
    assert mine.y.tolist() == revenue.sort_values([*SERIES, "week_start"]).gross_revenue.tolist()


def test_seasonal_forecast_of_a_steady_rise(spark):
    """A made-up series that gains 52 a year: every change is equal, so the slope is 0 and the band has no width."""
    start = dt.date(2023, 1, 2)
    rows = [(1, "north", start + dt.timedelta(weeks=k), "gross_revenue", float(k)) for k in range(104)]
    short = [(1, "south", *r[2:]) for r in rows[:103]]
    weeks = spark.createDataFrame(rows + short, "entity_id long, region string, week_start date, target string, y double")
    got = S.seasonal_forecast(weeks).orderBy("step").collect()
    assert [(r.region, r.forecast, r.lower, r.upper) for r in got] == [("north", 103.0 + h, 103.0 + h, 103.0 + h) for h in range(1, 5)]
