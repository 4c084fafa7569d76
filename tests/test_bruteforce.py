"""Queries without reference SQL, checked against direct pandas/NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from plancast.operators.invoices import FEATURES
from plancast.plans import consolidation, forecasting


def fit_series(g: pd.DataFrame):
    g = g.sort_values("week_start")
    x = g[list(FEATURES)].to_numpy(dtype=float)
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - mean) / sd
    train = np.arange(len(g)) < len(g) - 4
    out = {}
    for target in ("gross_revenue", "total_cost"):
        y = g[target].to_numpy(dtype=float)
        zt, yt = z[train], y[train]
        zbar = zt.mean(axis=0)
        b = np.linalg.lstsq(zt - zbar, yt - yt.mean(), rcond=1e-10)[0]
        pred = yt.mean() - b @ zbar + z @ b
        e = y[~train] - pred[~train]
        resid = y[train] - pred[train]
        out[target] = {
            "mae": np.abs(e).mean(),
            "rmse": math.sqrt((e * e).mean()),
            "sigma": resid.std(ddof=1),
        }
    return out


def test_models_match_numpy(spark, sf001):
    feats = forecasting.invoice_features(spark, sf001).toPandas()
    metrics = forecasting.holdout_metrics(spark, sf001).toPandas()
    sigma = forecasting.residual_sigma(spark, sf001).toPandas()
    checked = 0
    for (entity, region), g in feats.groupby(["entity_id", "region"]):
        if len(g) < 13:
            continue
        want = fit_series(g)
        for target, w in want.items():
            m = metrics[(metrics.entity_id == entity) & (metrics.region == region) & (metrics.target == target)].iloc[0]
            s = sigma[(sigma.entity_id == entity) & (sigma.region == region) & (sigma.target == target)].iloc[0]
            assert m.mae == pytest.approx(w["mae"], rel=1e-6, abs=1e-6)
            assert m.rmse == pytest.approx(w["rmse"], rel=1e-6, abs=1e-6)
            assert s.sigma == pytest.approx(w["sigma"], rel=1e-6)
            checked += 1
    assert checked > 0


def test_correlations_match_pandas(spark, sf001):
    from plancast.operators.correlation import METRICS

    unified = consolidation.unified_monthly_view(spark, sf001).toPandas()
    got = consolidation.kpi_correlations(spark, sf001).toPandas()
    for entity, g in unified.groupby("entity_id"):
        want = g[list(METRICS)].astype(float).corr(method="pearson", min_periods=2)
        mine = got[got.entity_id == entity]
        assert len(mine) == 100
        for r in mine.itertuples():
            w = want.loc[r.metric_a, r.metric_b]
            if pd.isna(w):
                assert r.corr is None or pd.isna(r.corr)
            else:
                assert r.corr == pytest.approx(w, abs=1e-9)


def test_interpolation_matches_a_direct_loop(spark, sf001):
    grid = forecasting.invoice_week_grid(spark, sf001).toPandas()
    filled = forecasting.interpolate_invoice_gaps(spark, sf001).toPandas()
    for (entity, region), g in grid.groupby(["entity_id", "region"]):
        g = g.sort_values("week_start")
        v = g["gross_revenue"].tolist()
        known = [i for i, x in enumerate(v) if x is not None and not pd.isna(x)]
        want = []
        for i, x in enumerate(v):
            if i in known:
                want.append(x)
                continue
            before = [k for k in known if k < i]
            after = [k for k in known if k > i]
            if not before:
                want.append(None)
            elif not after:
                want.append(v[before[-1]])
            else:
                i0, i1 = before[-1], after[0]
                want.append(v[i0] + (v[i1] - v[i0]) * (i - i0) / (i1 - i0))
        mine = filled[(filled.entity_id == entity) & (filled.region == region)].sort_values("week_start")
        for a, b in zip(mine["gross_revenue"].tolist(), want):
            if b is None:
                assert a is None or pd.isna(a)
            else:
                assert a == pytest.approx(b, rel=1e-12)


def position_ok(values, got, p) -> bool:
    """``got`` is one of the values and some occurrence sits within 1% of n (at least 1) of p * (n - 1)."""
    vals = sorted(values)
    n = len(vals)
    tol = max(1.0, 0.01 * n)
    target = p * (n - 1)
    return any(v == got and abs(i - target) <= tol for i, v in enumerate(vals))


def test_approx_variance_percentiles_within_rank_tolerance(spark, sf001):
    from plancast.plans import variance

    cur = variance.ledger_current(spark, sf001).toPandas()
    got = variance.approx_variance_percentiles(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = cur[(cur.entity_id == r.entity_id) & cur.variance_pct.notna()].variance_pct.tolist()
        assert r.n_values == len(vals)
        for p, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert position_ok(vals, getattr(r, col), p), (r.entity_id, col)


def test_approx_deal_quantiles_and_active_reps(spark, sf001):
    cur = consolidation.deals_current(spark, sf001).toPandas()
    q = consolidation.approx_deal_value_quantiles(spark, sf001).toPandas()
    rows = cur[cur.month.notna() & cur.deal_value.notna()]
    for r in q.itertuples():
        vals = rows[(rows.entity_id == r.entity_id) & (rows.month == r.month)].deal_value.tolist()
        assert r.n_deals == len(vals)
        assert position_ok(vals, r.p50, 0.5) and position_ok(vals, r.p90, 0.9)
    reps = consolidation.approx_active_reps(spark, sf001).toPandas()
    won = cur[cur.is_won & cur.month.notna()]
    exact = won.groupby(["entity_id", "month"]).agg(d=("sales_rep_id", "nunique"), n=("deal_id", "size"))
    assert len(reps) == len(exact)
    for r in reps.itertuples():
        e = exact.loc[(r.entity_id, r.month)]
        assert r.won_deals == e.n
        assert (r.active_reps == e.d) if e.d <= 10 else abs(r.active_reps - e.d) <= 0.05 * e.d


def test_forecasts_match_numpy(spark, sf001):
    feats = forecasting.invoice_features(spark, sf001).toPandas()
    future = forecasting.future_features(spark, sf001).toPandas()
    got = forecasting.forecast_intervals(spark, sf001).toPandas()
    checked = 0
    for (entity, region), g in feats.groupby(["entity_id", "region"]):
        if len(g) < 13:
            continue
        g = g.sort_values("week_start")
        x = g[list(FEATURES)].to_numpy(dtype=float)
        mean, sd = x.mean(axis=0), x.std(axis=0)
        sd[sd == 0] = 1.0
        z = (x - mean) / sd
        train = np.arange(len(g)) < len(g) - 4
        fut = future[(future.entity_id == entity) & (future.region == region)].sort_values("step")
        zf = (fut[list(FEATURES)].to_numpy(dtype=float) - mean) / sd
        preds, sigmas = {}, {}
        for target in ("gross_revenue", "total_cost"):
            y = g[target].to_numpy(dtype=float)
            zt, yt = z[train], y[train]
            zbar = zt.mean(axis=0)
            b = np.linalg.lstsq(zt - zbar, yt - yt.mean(), rcond=1e-10)[0]
            intercept = yt.mean() - b @ zbar
            preds[target] = intercept + zf @ b
            sigmas[target] = (yt - (intercept + zt @ b)).std(ddof=1)
        mine = got[(got.entity_id == entity) & (got.region == region)].sort_values("step")
        assert len(mine) == 4
        np.testing.assert_allclose(mine.rev_forecast, preds["gross_revenue"], rtol=1e-6)
        np.testing.assert_allclose(mine.cost_forecast, preds["total_cost"], rtol=1e-6)
        np.testing.assert_allclose(mine.rev_upper - mine.rev_forecast, 1.96 * sigmas["gross_revenue"], rtol=1e-6)
        np.testing.assert_allclose(mine.cost_forecast - mine.cost_lower, 1.96 * sigmas["total_cost"], rtol=1e-6)
        np.testing.assert_allclose(mine.margin_forecast, preds["gross_revenue"] - preds["total_cost"], rtol=1e-6)
        checked += 1
    assert checked > 0
