"""Hand-computed rows of the funnel, trend, year-to-date and display reports."""

from __future__ import annotations

import datetime as dt

import pytest

from plancast.operators import consolidate, correlation, deals, forecast, variance
from plancast.plans import consolidation

JAN, FEB, APR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)


def test_stage_funnel(spark, sf001):
    rows = [
        (1, JAN, "a", "closed won", 10.0, "n"), (1, JAN, "a", "closed lost", None, "n"), (1, JAN, "a", "closed won", -4.0, "s"), (1, JAN, None, "closed lost", 3.0, "n"),
        (1, JAN, "b", "open", 3.0, "n"), (1, None, "a", "closed won", 3.0, "n"), (1, JAN, "a", "closed won", 3.0, ""), (1, JAN, "a", None, 3.0, "n"),
    ]
    current = spark.createDataFrame(rows, "entity_id long, month date, category string, stage string, deal_value double, region string")
    got = {r.category: tuple(r)[3:] for r in deals.stage_funnel(current).collect()}
    assert got == {"a": (2, 1, 6.0, 0.0, pytest.approx(200 / 3)), None: (0, 1, 0.0, 3.0, 0.0)}
    funnel = consolidation.deal_stage_funnel(spark, sf001).groupBy().sum("won_count").first()[0]
    assert funnel == consolidation.monthly_revenue(spark, sf001).groupBy().sum("deal_count").first()[0]


def test_variance_trend_counts_calendar_months(spark):
    rows = [(1, "d", "c", JAN, 10.0, True), (1, "d", "c", FEB, -4.0, False), (1, "d", "c", APR, 6.0, True), (1, "d", "x", JAN, None, False)]
    lines = spark.createDataFrame(rows, "entity_id long, department string, cost_type string, month date, variance double, is_signal boolean")
    got = {(r.cost_type, r.month): (r.net_variance_3m, r.lines_3m, r.signals_3m) for r in variance.variance_trend(lines).collect()}
    assert got == {("c", JAN): (10.0, 1, 1), ("c", FEB): (6.0, 2, 1), ("c", APR): (2.0, 2, 1), ("x", JAN): (None, 1, 0)}


def test_year_to_date(spark):
    rows = [(1, dt.date(2023, 2, 1), 50.0, 40.0, 10.0, 0.0), (1, dt.date(2023, 5, 1), 5.0, 4.0, 1.0, 1.0), (1, JAN, 10.0, 20.0, 5.0, 4.0), (1, APR, 90.0, 60.0, 5.0, 4.0)]
    view = spark.createDataFrame(rows, "entity_id long, month date, actual_revenue double, budget_revenue double, total_actual double, total_budget double")
    got = {r.month: tuple(r)[2:] for r in consolidate.year_to_date(view).collect()}
    assert got[JAN] == (1, 10.0, 20.0, 5.0, 4.0, 5.0, -50.0, 25.0, 0, None, None)
    assert got[APR] == (2, 100.0, 80.0, 10.0, 8.0, 90.0, 25.0, 25.0, 1, 50.0, 100.0)
    assert got[dt.date(2023, 2, 1)][6:] == (25.0, None, 0, None, None)


def test_correlation_text(spark):
    cells = [(1, 2, 1, "budget_revenue", "actual_revenue", c) for c in (0.85, -0.1, -0.001, 0.005, None, 1.0)]
    rows = spark.createDataFrame(cells, "entity_id long, row_index int, col_index int, row_metric string, col_metric string, corr double")
    got = correlation.correlation_report_rows(rows).collect()
    assert [r.corr_text for r in got] == ["0.85", "-0.10", "0.00", "0.01", None, "1.00"]
    assert {(r.row_label, r.col_label) for r in got} == {("Budget Rev", "Actual Rev")}


def test_forecast_text(spark):
    rows = [(1, "n", k, JAN, 1000.5, -0.4, 2001.0, 500.0, 0.0, 0.0, 500.5) for k in (1, 2, 3, 4)]
    names = "rev_forecast rev_lower rev_upper cost_forecast cost_lower cost_upper margin_forecast".split()
    made = spark.createDataFrame(rows, "entity_id long, region string, step int, week_start date, " + ", ".join(f"{n} double" for n in names))
    got = {r.line: tuple(r)[3:] for r in forecast.forecast_report_rows(made).collect()}
    assert got[1] == ("2024-01-01", "₹1,001", "[₹0 – ₹2,001]", "₹500", "₹501", None)
    assert got[5] == ("Monthly Total Forecast", "₹4,002", "(range: ₹-2 – ₹8,004)", "₹2,000", "₹2,002", "(50.0% margin)")
