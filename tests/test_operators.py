"""Hand-computed cases for the operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from plancast.functions.columns import nan_safe
from plancast.operators import consolidate as C
from plancast.operators import correlation as R
from plancast.operators import deals as D
from plancast.operators import forecast as FC
from plancast.operators import invoices as I
from plancast.operators import ledger as L
from plancast.operators import quality as Q
from plancast.operators import regression as M
from plancast.operators import variance as V
from plancast.sources.schemas import DEAL_RECORDS, INVOICE_WEEKS, LEDGER_LINES

MON = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 2, 1, 12, 0, 0)


def weeks(n, start=MON):
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def invoice_rows(spark, revenues, counts=None, entity=1, region="north"):
    counts = counts or [10] * len(revenues)
    rows = [
        (entity, region, w, c, r, 1.0, 1.0, None, None, TS)
        for w, r, c in zip(weeks(len(revenues)), revenues, counts)
    ]
    return spark.createDataFrame(rows, INVOICE_WEEKS)


def ledger_rows(spark, rows):
    """rows: (entity, month, department, cost_type, budget, actual, variance, variance_pct, loaded_at)."""
    full = [(e, m, d, c, "GL-1000", b, a, v, p, t) for e, m, d, c, b, a, v, p, t in rows]
    return spark.createDataFrame(full, LEDGER_LINES)


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 3.0)], "k int, x double")
    got = {r.k: r.x for r in nan_safe(df).collect()}
    assert got == {1: None, 2: 3.0}


def test_line_variance_zero_budget_and_supplied_values(spark):
    df = ledger_rows(
        spark,
        [
            (1, MON, "Ops", "Rent", 0.0, 5.0, None, None, TS),
            (1, MON, "Ops", "Travel", 100.0, 110.0, 10.01, None, TS),
        ],
    )
    got = {r.cost_type: (r.variance, r.variance_pct) for r in L.line_variance(df).collect()}
    assert got["Rent"] == (5.0, None)
    assert got["Travel"] == (10.01, 10.0)


def test_ledger_current_latest_load_and_raw_name_tie_break(spark):
    t2 = TS + dt.timedelta(days=30)
    df = ledger_rows(
        spark,
        [
            (1, MON, "Sales", "Rent", 100.0, 90.0, None, None, TS),
            (1, MON, " sales", "Rent", 100.0, 95.0, None, None, t2),
            (1, MON, "SALES", "Rent", 100.0, 99.0, None, None, t2),
        ],
    )
    rows = L.ledger_current(df).collect()
    assert len(rows) == 1
    # ' sales' sorts before 'SALES' by code point (space < 'S').
    assert rows[0].department == "sales" and rows[0].actual == 95.0 and rows[0].variance == -5.0


def grid_of(spark, values, column="gross_revenue"):
    rows = [(1, "north", w, None if v is None else v, i) for i, (w, v) in enumerate(zip(weeks(len(values)), values))]
    dtype = "double" if column == "gross_revenue" else "long"
    df = spark.createDataFrame(rows, f"entity_id long, region string, week_start date, {column} {dtype}, week_trend int")
    other = "invoice_count" if column == "gross_revenue" else "gross_revenue"
    return df.withColumn(other, F.lit(None).cast("long" if other == "invoice_count" else "double"))


def test_interpolation_by_position(spark):
    out = I.fill_gaps(grid_of(spark, [None, 10.0, None, None, 40.0, None])).orderBy("week_start").collect()
    assert [r.gross_revenue for r in out] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    assert [r.revenue_filled for r in out] == [False, False, True, True, False, True]


def test_count_interpolation_rounds_half_to_even(spark):
    out = I.fill_gaps(grid_of(spark, [2, None, 3, None, 4], "invoice_count")).orderBy("week_start").collect()
    assert [r.invoice_count for r in out] == [2, 2, 3, 4, 4]


def test_week_grid_marks_missing_weeks_and_drops_repeats(spark):
    rows = [
        (1, "north", MON, 5, 1.0, 1.0, 1.0, 2.0, 0.0, TS),
        (1, "north", MON, 5, 1.0, 1.0, 1.0, 2.0, 0.0, TS),
        (1, "north", MON + dt.timedelta(days=21), 6, 2.0, 1.0, 1.0, 2.0, 1.0, TS),
    ]
    grid = I.invoice_week_grid(spark.createDataFrame(rows, INVOICE_WEEKS)).orderBy("week_start").collect()
    assert [r.present for r in grid] == [True, False, False, True]
    assert grid[1].invoice_count is None and grid[3].invoice_count == 6


def test_rolling_mean_needs_a_full_frame(spark):
    df = spark.createDataFrame([(1, "north", w, float(i + 1)) for i, w in enumerate(weeks(5))], "entity_id long, region string, week_start date, v double")
    out = df.withColumn("m", I._full_mean("v", 4)).orderBy("week_start").collect()
    assert [r.m for r in out] == [None, None, None, 2.5, 3.5]


def test_features_drop_warmup_and_keep_trend_positions(spark):
    feats = I.features(invoice_rows(spark, [100.0 + i for i in range(30)])).orderBy("week_start").collect()
    assert len(feats) == 30 - 12
    assert feats[0].week_trend == 12 and feats[-1].week_trend == 29


def test_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2020, 12, 28),)], "week_start date")
    got = {r.week_start: (r.week_num, r.year, r.quarter) for r in I.week_calendar(df).collect()}
    assert got[dt.date(2024, 12, 30)] == (1, 2024, 4)
    assert got[dt.date(2020, 12, 28)] == (53, 2020, 4)


def current(spark, values, entity=1, department="ops", cost_type="rent"):
    rows = [(entity, MON + dt.timedelta(days=31 * i), department, cost_type, "GL-1", 100.0, 100.0 + v if v is not None else None, v, v, TS) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LEDGER_LINES)


def test_quartiles_are_exact_and_interpolated(spark):
    fences = V.iqr_fences(current(spark, [1.0, 2.0, 4.0, 8.0])).collect()[0]
    assert (fences.q1, fences.q3, fences.n_values) == (1.75, 5.0, 4)


def test_outer_fence_flags_strictly_outside(spark):
    flags = V.classify(current(spark, [1.0, 2.0, 3.0, 4.0, 10.0])).orderBy("month").collect()
    assert not any(r.iqr_flag for r in flags)
    flags = V.classify(current(spark, [1.0, 2.0, 3.0, 4.0, 10.01])).orderBy("month").collect()
    assert flags[-1].iqr_flag and flags[-1].is_signal


def test_zscore_uses_population_deviation_and_nulls_as_zero(spark):
    out = V.zscores(current(spark, [0.0, 0.0, None, 0.0, 10.0])).orderBy("month").collect()
    assert [round(r.z_score, 9) for r in out] == [0.5, 0.5, 0.5, 0.5, 2.0]
    cls = V.classify(current(spark, [0.0, 0.0, None, 0.0, 10.0])).orderBy("month").collect()
    assert [r.z_flag for r in cls] == [False, False, False, False, True]


def test_constant_ledger_has_no_zscore(spark):
    out = V.classify(current(spark, [3.0, 3.0, 3.0])).collect()
    assert all(r.z_score is None and not r.z_flag for r in out)


def test_impact_tiers_closed_on_the_right(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 20000.0, 20000.01, -60000.0, 150000.0, 150000.01, None]], "v double")
    got = [r.t for r in df.select(V.impact_tier(F.abs(F.col("v"))).alias("t")).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", "Critical", None]


def test_top_anomalies_rank_signals_only_with_grain_ties(spark):
    rows = [
        (1, MON, "b", "x", "GL", 100.0, 200.0, 100.0, 1.0, False, True, True, False, 100.0, "Low"),
        (1, MON, "a", "x", "GL", 100.0, 200.0, 100.0, 1.0, False, True, True, False, 100.0, "Low"),
        (1, MON, "c", "x", "GL", 100.0, 900.0, 800.0, 1.0, False, False, False, True, 800.0, "Low"),
    ]
    schema = (
        "entity_id long, month date, department string, cost_type string, gl_account string, budget double, "
        "actual double, variance double, variance_pct double, iqr_flag boolean, z_flag boolean, is_signal boolean, "
        "is_noise boolean, abs_variance double, impact_tier string"
    )
    cls = spark.createDataFrame(rows, schema).withColumn("z_score", F.lit(1.0))
    top = V.top_anomalies(cls).orderBy("rank").collect()
    assert [(r.rank, r.department) for r in top] == [(1, "a"), (2, "b")]


def test_tier_counts_list_empty_tiers(spark):
    cls = V.classify(current(spark, [1.0, 2.0, 3.0, 4.0, 500.0]))
    got = {r.impact_tier: (r.tier_rank, r.signal_count) for r in V.tier_counts(cls).collect()}
    assert set(got) == {"Low", "Medium", "High", "Critical"}
    assert [got[t][0] for t in ("Low", "Medium", "High", "Critical")] == [1, 2, 3, 4]


def test_accuracy_measures(spark):
    df = spark.createDataFrame([(1, y, p) for y, p in [(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 39.0)]], "g int, y double, y_fit double")
    r = M.accuracy(df, ["g"], ["y"]).collect()[0]
    assert r.mae == pytest.approx(2.0)
    assert r.rmse == pytest.approx(2.12132, abs=1e-5)
    assert r.r2 == pytest.approx(0.964)
    assert r.mape == pytest.approx(10.625)
    assert r.n_test == 4


def test_least_squares_recovers_an_exact_linear_target(spark):
    feats = I.features(invoice_rows(spark, [1000.0 + 37.0 * i for i in range(40)]))
    stats = M.scaler_stats(feats)
    std = M.standardize(M.with_split(feats), stats)
    models = M.fit(std)
    scored = M.predict(std, models).collect()
    assert scored and all(math.isclose(r.gross_revenue_fit, r.gross_revenue, rel_tol=1e-8) for r in scored)


def test_future_features_follow_fixed_rules(spark):
    tail = spark.createDataFrame(
        [(1, "north", MON, 100, 250, 5.0, 169.0, 130.0, 13.0, 149.5, 91.0)],
        "entity_id long, region string, last_week_start date, last_trend int, last_invoice_count long, "
        "last_invoice_ma4 double, rev_last double, rev_4th_last double, rev_13th_last double, mean_last4 double, mean_last13 double",
    )
    out = FC.future_features(tail).orderBy("step").collect()
    assert [r.revenue_lag1 for r in out] == [169.0, 173.5, 185.5, 197.5]
    assert {r.revenue_lag4 for r in out} == {130.0}
    assert {(r.revenue_ma4, r.revenue_ma13, r.invoice_count) for r in out} == {(149.5, 91.0, 252)}
    assert [r.week_start for r in out] == [MON + dt.timedelta(days=7 * h) for h in range(1, 5)]


def test_bands_and_totals(spark):
    fc = spark.createDataFrame(
        [(1, "north", h, 100.0 - 19.6, 100.0 + 19.6, 100.0, 60.0, 40.0) for h in range(1, 5)],
        "entity_id long, region string, step int, rev_lower double, rev_upper double, rev_forecast double, "
        "cost_forecast double, margin_forecast double",
    )
    t = FC.forecast_totals(fc).collect()[0]
    assert t.rev_lower_total == pytest.approx(321.6) and t.rev_upper_total == pytest.approx(478.4)
    assert t.margin_pct == pytest.approx(40.0)


def test_correlation_pairs_skip_missing_and_constant_is_null(spark):
    df = spark.createDataFrame([(1, a, b, 5.0) for a, b in [(1.0, 1.0), (2.0, 5.0), (None, 9.0), (7.0, None), (4.0, 4.0)]], "entity_id long, a double, b double, c double")
    m = {(r.metric_a, r.metric_b): r.corr for r in R.correlation_matrix(df, metrics=("a", "b", "c")).collect()}
    assert m[("a", "b")] == pytest.approx(0.576557, abs=1e-6)
    assert m[("a", "c")] is None and m[("c", "c")] is None
    assert m[("a", "a")] == pytest.approx(1.0)


def test_histogram_bins_close_on_the_left_and_last_includes_max(spark):
    fitted = spark.createDataFrame([(1, "north", v) for v in [0.0, 5.0, 10.0]], "entity_id long, region string, residual_k double")
    got = {r.bin: r["count"] for r in FC.residual_histogram(fitted, bins=2).collect()}
    assert got == {1: 1, 2: 2}


def test_histogram_constant_input_goes_to_bin_one(spark):
    fitted = spark.createDataFrame([(1, "north", 3.0), (1, "north", 3.0)], "entity_id long, region string, residual_k double")
    got = {r.bin: r["count"] for r in FC.residual_histogram(fitted, bins=3).collect()}
    assert got == {1: 2, 2: 0, 3: 0}


def test_won_budget_only_and_recognized_revenue(spark):
    rows = [
        ("D-1", 1, MON, "North ", "x", "Closed Won", 10.0, "R-1", 10.0, None, TS, None),
        ("D-2", 1, MON, "north", "x", " closed lost", 50.0, "R-2", 90.0, None, TS, None),
    ]
    cur = D.deals_current(spark.createDataFrame(rows, DEAL_RECORDS))
    rev = D.monthly_revenue(cur).collect()
    assert [(r.region, r.actual_revenue, r.budget_revenue, r.deal_count) for r in rev] == [("north", 10.0, 10.0, 1)]
    lost = [r for r in cur.collect() if r.deal_id == "D-2"][0]
    assert lost.actual_revenue == 0.0 and not lost.is_won


def test_unified_view_month_without_won_deal_and_month_without_ledger(spark):
    rev = spark.createDataFrame([], "entity_id long, month date, region string, actual_revenue double, budget_revenue double, deal_count long")
    ops = spark.createDataFrame(
        [(1, MON, "North", 5, 1.0, 30.0, 2.0, 1, 1, TS), (1, dt.date(2024, 2, 1), "north", 5, 1.0, 30.0, 2.0, 1, 1, TS)],
        "entity_id long, month date, region string, invoice_count long, avg_invoice_value double, avg_days_to_pay double, "
        "churn_rate_pct double, new_customers long, support_tickets long, loaded_at timestamp",
    )
    costs = spark.createDataFrame([(1, MON, 100.0, 110.0, 10.0)], "entity_id long, month date, total_budget double, total_actual double, total_variance double")
    out = C.unified_view(rev, ops, costs).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.actual_revenue, r.deal_count, r.rev_var_pct, r.invoice_count) == (0.0, 0, None, 5)
    assert r.cost_var_pct == pytest.approx(10.0)


def test_scorecard_empty_and_null_budget(spark):
    empty = spark.createDataFrame([], LEDGER_LINES)
    r = Q.scorecard("ledger_lines", empty).collect()[0]
    assert (r.checks_passed, r.status, r.schema_conformance) == (4, "REVIEW", False)
    rows = [(1, MON, "a", "b", "GL", None, 1.0, 1.0, 1.0, TS), (1, MON, "a", "c", "GL", 1.0, 1.0, 0.0, 0.0, TS)]
    r = Q.scorecard("ledger_lines", spark.createDataFrame(rows, LEDGER_LINES)).collect()[0]
    assert (r.null_completeness, r.no_negatives_budget, r.no_duplicate_keys, r.checks_passed) == (False, False, True, 3)


def test_duplicate_check_needs_all_columns_equal(spark):
    rows = [(1, MON, "a", "b", "GL", 1.0, 1.0, 0.0, 0.0, TS), (1, MON, "a", "b", "GL", 2.0, 1.0, 0.0, 0.0, TS)]
    assert Q.scorecard("ledger_lines", spark.createDataFrame(rows, LEDGER_LINES)).collect()[0].no_duplicate_keys
    rows.append(rows[0])
    assert not Q.scorecard("ledger_lines", spark.createDataFrame(rows, LEDGER_LINES)).collect()[0].no_duplicate_keys


def test_quarantine_reasons_in_order(spark):
    rows = [
        ("D-1", 1, None, " ", "x", "won?", -1.0, "R-1", None, None, TS, None),
        ("D-2", 1, MON, "north", "x", "Closed Won", 1.0, "R-1", 1.0, None, TS, None),
    ]
    out = D.quarantine(spark.createDataFrame(rows, DEAL_RECORDS)).collect()
    assert [(r.deal_id, r.reasons) for r in out] == [
        ("D-1", ["missing_close_date", "unknown_stage", "missing_region", "bad_value", "missing_target"])
    ]


def test_account_code_is_stable_across_partitionings(spark):
    rows = [(1, MON, d, c, "GL-1", 1.0, 1.0, 0.0, 0.0, TS) for d in ["Sales", " sales", "Ops"] for c in ["Rent", "Travel & Meals"]]
    df = spark.createDataFrame(rows, LEDGER_LINES)
    a = {(r.department, r.cost_type): r.derived_account for r in L.account_codes(df.repartition(1)).collect()}
    b = {(r.department, r.cost_type): r.derived_account for r in L.account_codes(df.repartition(5)).collect()}
    assert a == b and len(a) == 4
    assert all(x.startswith("GL-") and 1000 <= int(x[3:]) <= 9999 for x in a.values())


def test_signal_report_text(spark):
    top = spark.createDataFrame(
        [(1, 1, MON, "a", "b", 376426.0, 563739.7, 187313.7, 49.76, 2.0, "Critical"), (1, 2, MON, "a", "c", 100.0, 90.5, -9.5, -9.5, 1.0, "Low")],
        "entity_id long, rank int, month date, department string, cost_type string, budget double, actual double, "
        "variance double, variance_pct double, z_score double, impact_tier string",
    )
    out = V.anomaly_report_rows(top).orderBy("rank").collect()
    assert (out[0].direction, out[0].variance_text, out[0].pct_text, out[0].month_label) == ("↑", "↑₹187,314", "+49.8%", "2024-01")
    assert (out[1].direction, out[1].actual_text, out[1].pct_text) == ("↓", "₹91", "-9.5%")


def test_calendar_spine_per_key(spark):
    from plancast.operators.periods import calendar_spine, spine_of

    bounds = spark.createDataFrame(
        [(1, dt.date(2024, 1, 3), dt.date(2024, 1, 17)), (2, dt.date(2024, 1, 31), dt.date(2024, 3, 2))],
        "k long, a date, b date",
    )
    weeks_ = {(r.k, r.period) for r in calendar_spine(bounds, "a", "b", "week").collect()}
    assert weeks_ == {(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 8)), (1, dt.date(2024, 1, 15))} | {
        (2, d) for d in weeks(5, dt.date(2024, 1, 29))
    }
    months = sorted(r.period for r in calendar_spine(bounds, "a", "b", "month").collect() if r.k == 2)
    assert months == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 22))], "k long, week_start date")
    assert spine_of(rows, ["k"], "week_start").count() == 4


def test_classification_grain_is_a_parameter(spark):
    rows = [(1, MON + dt.timedelta(days=31 * i), d, "rent", "GL-1", 100.0, 100.0 + v, v, v, TS)
            for d in ("ops", "sales") for i, v in enumerate([0.0, 0.0, 0.0, 0.0, 10.0] if d == "ops" else [50.0] * 5)]
    df = spark.createDataFrame(rows, LEDGER_LINES)
    by_unit = {(r.department, r.month): r.z_score for r in V.classify(df).collect()}
    by_dept = {(r.department, r.month): r.z_score for r in V.classify(df, unit=("entity_id", "department")).collect()}
    assert by_unit != by_dept
    assert all(by_dept[("sales", m)] is None for (d, m) in by_dept if d == "sales")
    top = V.top_anomalies(V.classify(df, unit=("entity_id", "department")), k=1, unit=("entity_id", "department"))
    assert top.count() <= 2
