"""Model, diagnostic and backtest reports against NumPy, series by series."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plancast.operators.invoices import FEATURES
from plancast.plans import forecasting

TARGETS = ("gross_revenue", "total_cost")


def solve(z, y):
    """Intercept and coefficients of the minimum-norm fit on centred rows."""
    b = np.linalg.pinv(z - z.mean(axis=0), rcond=1e-10) @ (y - y.mean())
    return y.mean() - z.mean(axis=0) @ b, b


class Series:
    def __init__(self, rows):
        self.rows = rows.sort_values("week_start")
        x = self.rows[list(FEATURES)].to_numpy(dtype=float)
        sd = x.std(axis=0)
        self.z = (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
        self.y = {t: self.rows[t].to_numpy(dtype=float) for t in TARGETS}
        self.models = {t: solve(self.z[:-4], self.y[t][:-4]) for t in TARGETS}
        a, b = self.models["gross_revenue"]
        self.actual_k, self.fitted_k = self.y["gross_revenue"] / 1000, (a + self.z @ b) / 1000


@pytest.fixture(scope="module")
def weeks_dir(spark, sf001, tmp_path_factory):
    """The invoice table and one more series, made up for the test, that is too short to model."""
    folder = str(tmp_path_factory.mktemp("weeks"))
    rows = spark.read.parquet(f"{sf001}/invoice_weeks.parquet")
    one = rows.groupBy("entity_id", "region").count().orderBy(F.desc("count"), "region").limit(1).drop("count")
    short = rows.join(one, ["entity_id", "region"]).withColumn("region", F.lit("Brief")).orderBy("week_start").limit(22)
    rows.unionByName(short).write.parquet(f"{folder}/invoice_weeks.parquet")
    return folder


@pytest.fixture(scope="module")
def series(spark, weeks_dir):
    feats = forecasting.invoice_features(spark, weeks_dir).toPandas()
    groups = {key: g for key, g in feats.groupby(["entity_id", "region"])}
    long = {key: Series(g) for key, g in groups.items() if len(g) >= 13}
    assert [region for _, region in groups.keys() - long.keys()] == ["Brief"]
    return long


def by_series(report, series):
    """Rows of a report per series; exactly the modelled series have some."""
    out = {key: g for key, g in report.toPandas().groupby(["entity_id", "region"])}
    assert out.keys() == series.keys()
    return [(series[key], g) for key, g in out.items()]


def test_coefficients(spark, weeks_dir, series):
    for s, got in by_series(forecasting.fit_revenue_cost_models(spark, weeks_dir), series):
        assert len(got) == 26 and set(got.n_train) == {len(s.rows) - 4}
        for target, (intercept, b) in s.models.items():
            mine = got[got.target == target].set_index("term").coefficient
            np.testing.assert_allclose(mine[["intercept", *FEATURES]], [intercept, *b], rtol=1e-5, atol=1e-4)


def test_importance_ranks(spark, weeks_dir, series):
    for s, got in by_series(forecasting.feature_importance(spark, weeks_dir), series):
        got = got.sort_values("rank")
        want = dict(zip(FEATURES, np.abs(s.models["gross_revenue"][1])))
        np.testing.assert_allclose(got.importance, [want[f] for f in got.feature], rtol=1e-5, atol=1e-4)
        assert got["rank"].tolist() == list(range(1, 13))
        assert list(zip(got.importance, got.feature)) == sorted(zip(got.importance, got.feature))
        assert got.above_median.tolist() == (got.importance > np.median(got.importance)).tolist()


def test_fitted_values_and_axis(spark, weeks_dir, series):
    for s, got in by_series(forecasting.actual_vs_fitted(spark, weeks_dir), series):
        got = got.sort_values("week_start")
        np.testing.assert_allclose(got.actual_k, s.actual_k)
        np.testing.assert_allclose(got.fitted_k, s.fitted_k, rtol=1e-6)
        np.testing.assert_allclose(got.residual_k, s.actual_k - s.fitted_k, atol=1e-5)
        np.testing.assert_allclose(got.axis_min, min(s.actual_k.min(), s.fitted_k.min()), rtol=1e-6)
        np.testing.assert_allclose(got.axis_max, max(s.actual_k.max(), s.fitted_k.max()), rtol=1e-6)


def test_normal_curve_of_residuals(spark, weeks_dir, series):
    for s, got in by_series(forecasting.residual_normal_fit(spark, weeks_dir), series):
        got, rest = got.sort_values("point"), s.actual_k - s.fitted_k
        mu, sd = rest.mean(), rest.std(ddof=1)
        x = np.linspace(rest.min(), rest.max(), 100)
        assert got.point.tolist() == list(range(1, 101))
        np.testing.assert_allclose(got.x, x, atol=1e-5)
        np.testing.assert_allclose(got.mu, mu, atol=1e-5)
        np.testing.assert_allclose(got.sd, sd, rtol=1e-5)
        np.testing.assert_allclose(got.density, np.exp(-(((x - mu) / sd) ** 2) / 2) / (sd * math.sqrt(2 * math.pi)), rtol=1e-3)


def test_timeline(spark, weeks_dir, series):
    bands = forecasting.forecast_intervals(spark, weeks_dir).toPandas().set_index(["entity_id", "region", "week_start"])
    for s, got in by_series(forecasting.forecast_timeline(spark, weeks_dir), series):
        got = got.sort_values("week_start")
        past, future = got[~got.is_future], got[got.is_future]
        assert got.is_future.tolist() == [False] * len(s.rows) + [True] * 4
        assert got.is_test.tolist() == [False] * (len(s.rows) - 4) + [True] * 4 + [False] * 4
        assert np.flatnonzero(got.is_boundary).tolist() == [len(s.rows) - 4]
        np.testing.assert_allclose(past.actual_k, s.actual_k)
        np.testing.assert_allclose(past.ma13_k, s.rows.revenue_ma13 / 1000)
        np.testing.assert_allclose(past.test_fitted_k[-4:], s.fitted_k[-4:], rtol=1e-6)
        assert past.test_fitted_k[:-4].isna().all() and past[["forecast_k", "lower_k", "upper_k"]].isna().all(axis=None)
        assert future[["actual_k", "ma13_k", "test_fitted_k"]].isna().all(axis=None)
        want = bands.loc[list(zip(future.entity_id, future.region, future.week_start))]
        np.testing.assert_allclose(future[["forecast_k", "lower_k", "upper_k"]], want[["rev_forecast", "rev_lower", "rev_upper"]] / 1000)


def test_unit_rollup(spark, weeks_dir):
    sums = ["rev_forecast", "rev_lower", "rev_upper", "cost_forecast", "margin_forecast"]
    want = forecasting.forecast_intervals(spark, weeks_dir).toPandas().groupby(["entity_id", "step"])
    got = forecasting.entity_forecast_rollup(spark, weeks_dir).toPandas().set_index(["entity_id", "step"]).sort_index()
    assert got.n_series.to_dict() == want.size().to_dict()
    np.testing.assert_allclose(got[sums], want[sums].sum())
    np.testing.assert_allclose(got.margin_pct, 100 * got.margin_forecast / got.rev_forecast)


def test_backtest(spark, weeks_dir, series):
    for s, got in by_series(forecasting.rolling_origin_backtest(spark, weeks_dir), series):
        n, size = len(s.rows), len(s.rows) // 6
        assert sorted(zip(got.target, got.fold)) == [(t, k) for t in TARGETS for k in range(1, 6)]
        for r in got.itertuples():
            start = n - (6 - r.fold) * size
            y = s.y[r.target]
            intercept, b = solve(s.z[:start], y[:start])
            test = slice(start, start + size)
            error = y[test] - intercept - s.z[test] @ b
            assert (r.n_train, r.n_test) == (start, size)
            assert r.mae == pytest.approx(np.abs(error).mean(), rel=1e-4, abs=1e-4)
            assert r.rmse == pytest.approx(math.sqrt((error**2).mean()), rel=1e-4, abs=1e-4)
            assert r.mape == pytest.approx(100 * np.abs(error / y[test]).mean(), rel=1e-4, abs=1e-4)
