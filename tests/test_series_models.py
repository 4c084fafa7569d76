"""Decomposition, change points, reconciled forecasts and monthly ranges against direct calculations."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from plancast.operators import decomposition, hierarchy
from plancast.plans import forecasting

MONDAY = dt.date(2022, 1, 3)


def local_line(y, at, span):
    """Value at one place of a weighted least-squares line through the nearest points."""
    near = sorted(range(len(y)), key=lambda i: abs(i - at))[:span]
    far = max(abs(i - at) for i in near)
    w = np.array([(1 - (abs(i - at) / far) ** 3) ** 3 for i in near])
    x = np.array(near, float)
    a = np.stack([np.ones(span), x], axis=1) * np.sqrt(w)[:, None]
    c = np.linalg.lstsq(a, np.array([y[i] for i in near]) * np.sqrt(w), rcond=None)[0]
    return c[0] + c[1] * at


def repeated_passes(y, period=52):
    """Trend and season by passes over the series until nothing changes."""
    n, trend = len(y), np.zeros(len(y))
    average = lambda v, k: np.array([v[i : i + k].mean() for i in range(len(v) - k + 1)])
    for _ in range(200):
        rest = y - trend
        means = np.array([rest[p::period].mean() for p in range(period)])
        cycle = np.array([means[i % period] for i in range(-period, n + period)])
        low = average(average(average(cycle, period), period), 3)
        season = cycle[period : period + n] - np.array([local_line(low, i, 53) for i in range(n)])
        new = np.array([local_line(y - season, i, 79) for i in range(n)])
        if np.abs(new - trend).max() < 1e-9 * np.abs(y).max():
            return new, season
        trend = new
    raise AssertionError("the passes do not settle")


@pytest.fixture(scope="module")
def series(spark):
    """Made-up weekly revenue: two long series, one of them with a break, and one that is too short."""
    rng = np.random.default_rng(4)
    out = {}
    for region, n, jump in (("a", 131, 0), ("b", 156, 300), ("short", 103, 0)):
        t = np.arange(n)
        out[region] = 1000 + 3 * t + 80 * np.sin(2 * np.pi * t / 52) + jump * (t >= 90) + rng.normal(0, 10, n)
    rows = [(1, r, MONDAY + dt.timedelta(weeks=i), float(v)) for r, y in out.items() for i, v in enumerate(y)]
    rows += [(1, "a", MONDAY - dt.timedelta(weeks=1), None)]
    return out, spark.createDataFrame(rows, "entity_id long, region string, week_start date, gross_revenue double").repartition(5)


def test_decomposition_is_where_repeated_passes_end(series):
    values, table = series
    rows = decomposition.decompose(table).orderBy("week_start").collect()
    assert {r.region for r in rows} == {"a", "b"}
    for region in "ab":
        got = np.array([[r.gross_revenue, r.trend, r.seasonal, r.remainder] for r in rows if r.region == region])
        trend, season = repeated_passes(values[region])
        assert got[:, 0] == pytest.approx(values[region])
        assert got[:, 1] == pytest.approx(trend, abs=1e-4) and got[:, 2] == pytest.approx(season, abs=1e-4)
        assert got[:, 1:].sum(axis=1) == pytest.approx(values[region])


def squared_distance(y):
    t = np.arange(len(y))
    return float(((y - np.polyval(np.polyfit(t, y, 1), t)) ** 2).sum())


def test_cuts_cost_no_more_than_any_other():
    rng = np.random.default_rng(1)
    cut = decomposition._segmenter(3)
    for k in range(30):
        y = rng.normal(0, 1, 14) + 5 * (np.arange(14) >= rng.integers(3, 12)) * (k % 3)
        price = float(rng.uniform(0.1, 6))
        cost = lambda ends: sum(squared_distance(y[a:b]) for a, b in zip((0, *ends), (*ends, 14))) + price * len(ends)
        every = [ends for n in range(4) for ends in itertools.combinations(range(3, 12), n) if min(np.diff((0, *ends, 14))) >= 3]
        found = cut(y, price)
        assert cost(tuple(s[0] for s in found[1:])) == pytest.approx(min(map(cost, every)))
        for start, end, level, growth in found:
            slope, intercept = np.polyfit(np.arange(end - start), y[start:end], 1)
            assert (level, growth) == pytest.approx((intercept, slope))
    # An exact line is one segment, however small the price.
    assert len(cut(np.arange(40) * 3.0 + 7, 0.0)) == 1


def test_break_of_a_series_is_found(series):
    _, table = series
    found = decomposition.change_points(decomposition.decompose(table)).collect()
    jumps = [r for r in found if r.region == "b" and abs((r.change_week - MONDAY).days / 7 - 90) <= 3]
    assert jumps and all(150 < r.level_after - r.level_before < 450 for r in jumps)


def test_reconciled_forecasts_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(2)
    regions = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, "a"), (3, "b")]
    upper = [(1, "unit"), (2, "unit"), (3, "unit"), (0, "company")]
    rows = [[(*s, step, float(rng.normal(100, 30)), float(rng.uniform(1, 90))) for step in (1, 2) for s in group] for group in (regions, upper)]
    frames = [spark.createDataFrame(r, "entity_id long, region string, step int, base double, w double") for r in rows]
    got = {(r.level, r.entity_id, r.region, r.step): r.forecast for r in hierarchy.reconcile(*frames).collect()}
    assert len(got) == 20
    members = np.vstack([np.eye(6), [[u == e for u, _ in regions] for e in (1, 2, 3)], np.ones(6)]).astype(float)
    for step in (1, 2):
        base, w = np.array([r[3:] for r in rows[0] + rows[1] if r[2] == step]).T
        scale = 1 / np.sqrt(w)
        best = members @ np.linalg.lstsq(members * scale[:, None], base * scale, rcond=None)[0]
        keys = [("region", *s, step) for s in regions] + [("unit", e, None, step) for e in (1, 2, 3)] + [("company", None, None, step)]
        assert [got[k] for k in keys] == pytest.approx(best)


def test_monthly_range_is_the_quantile_of_all_draws(spark):
    rng = np.random.default_rng(3)
    errors = {1: rng.normal(0, 100, 9), 2: np.array([5.0]), 3: np.array([-10.0, 0.0, 0.0, 40.0])}
    table = spark.createDataFrame([(e, MONDAY + dt.timedelta(weeks=i), float(v)) for e, x in errors.items() for i, v in enumerate(x)], "entity_id long, week_start date, error double")
    totals = spark.createDataFrame([(e, 2, 1000.0) for e in errors], "entity_id long, n_series long, rev_total double")
    rows = {r.entity_id: r for r in hierarchy.month_ranges(table, totals).collect()}
    for unit, values in errors.items():
        every = 1000 + np.array([sum(d) for d in itertools.product(values, repeat=4)])
        for bound, least, most in ((rows[unit].rev_lower, 0.02, 0.03), (rows[unit].rev_upper, 0.97, 0.98)):
            assert (every < bound - 0.01).mean() <= most and (every <= bound + 0.01).mean() >= least


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_over_the_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    bands = forecasting.forecast_intervals(spark, path).toPandas()
    totals = forecasting.month_total_simulation(spark, path).toPandas().set_index("entity_id")
    assert totals["rev_total"].to_dict() == pytest.approx(bands.groupby("entity_id")["rev_forecast"].sum().to_dict())
    assert (totals["n_series"] == bands.groupby("entity_id")["region"].nunique()).all()
    assert (totals["rev_lower"] < totals["rev_total"]).all() and (totals["rev_upper"] > totals["rev_total"]).all()

    out = forecasting.reconciled_forecast(spark, path).toPandas()
    level = {name: rows for name, rows in out.groupby("level")}
    base = {(e, r, s): b for e, r, s, b in level["region"][["entity_id", "region", "step", "base"]].itertuples(index=False)}
    assert base == pytest.approx({(e, r, s): b for e, r, s, b in bands[["entity_id", "region", "step", "rev_forecast"]].itertuples(index=False)})
    units = level["region"].groupby(["entity_id", "step"])["forecast"].sum()
    assert units.to_dict() == pytest.approx(level["unit"].set_index(["entity_id", "step"])["forecast"].to_dict())
    assert units.groupby("step").sum().to_dict() == pytest.approx(level["company"].set_index("step")["forecast"].to_dict())
    assert len(level["company"]) == 4


def test_summed_series_run_to_the_latest_week(spark):
    """Two made-up series, one of which stops early and misses a week."""
    rows = [("a", 0, 10.0), ("a", 2, 30.0), ("b", 0, None), ("b", 1, 1.0), ("b", 3, 3.0)]
    table = spark.createDataFrame(
        [(7, r, MONDAY + dt.timedelta(weeks=w), 2, v, 1.0, 1.0, 2.0, 0.0, dt.datetime(2024, 1, 1)) for r, w, v in rows],
        "entity_id long, region string, week_start date, invoice_count long, gross_revenue double, cogs double, opex double, total_cost double, gross_margin double, loaded_at timestamp",
    )
    weeks = hierarchy.filled_weeks(table)
    got = {(r.region, (r.week_start - MONDAY).days // 7): r.gross_revenue for r in hierarchy.summed_series(weeks).collect()}
    want = {0: 10.0, 1: 21.0, 2: 32.0, 3: 33.0}
    assert got == {(name, w): v for w, v in want.items() for name in ("unit", "company")}
    sizes = {r.region: r.w for r in hierarchy.series_sizes(weeks).collect()}
    assert sizes == pytest.approx({"a": 22.5, "b": 2.0})
