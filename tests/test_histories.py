"""Ledger history, duplicate deals and silent series on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from plancast.operators import duplicates, ledger_history, silence
from plancast.plans import consolidation
from plancast.sources.schemas import INVOICE_WEEKS, LEDGER_LINES
from plancast.sources.versions import read_latest
from plancast.streaming import upserts

UTC = dt.timezone.utc


def ledger(spark, loads):
    """Ledger rows from (unit, accounting month, department, actual, load time)."""
    rows = [
        dict(entity_id=u, month=m, department=d, cost_type="x", gl_account="GL-1000", budget=100.0, actual=a, variance=None, variance_pct=None, loaded_at=at)
        for u, m, d, a, at in loads
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in LEDGER_LINES) for r in rows], LEDGER_LINES)


def at(month, day=5, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def test_versions_span_the_time_until_the_next_load(spark):
    jan = dt.date(2024, 1, 1)
    rows = ledger(spark, [(1, jan, "Sales", 1.0, at(2)), (1, jan, "Sales", 1.0, at(2)), (1, jan, "SALES ", 2.0, at(2)), (1, jan, "sales", 3.0, at(4)), (1, jan, "it", None, at(3))])
    got = {(r.department, r.actual, r.valid_from.month, r.valid_to and r.valid_to.month) for r in ledger_history.line_versions(rows).collect()}
    # "SALES " sorts before "Sales", so it wins among loads at the same time.
    assert got == {("sales", 2.0, 2, 4), ("sales", 3.0, 4, None), ("it", None, 3, None)}
    totals = {(r.as_of.month, r.lines, r.total_actual, r.total_budget) for r in ledger_history.totals_as_of(ledger_history.line_versions(rows)).collect()}
    assert totals == {(2, 1, 2.0, 100.0), (3, 2, 2.0, 200.0), (4, 2, 3.0, 200.0)}


def test_later_loads_do_not_change_earlier_month_ends(spark):
    rng = random.Random(6)
    loads = [(rng.randint(1, 2), dt.date(2024, rng.randint(1, 4), 1), rng.choice("ab"), float(rng.randint(-5, 50)), at(rng.randint(1, 9), rng.randint(1, 28), rng.randint(0, 23))) for _ in range(120)]
    known = lambda rows: {tuple(r) for r in ledger_history.totals_as_of(ledger_history.line_versions(ledger(spark, rows))).collect()}
    whole = known(loads)
    cut = at(6, 1)
    early = {r for r in known([x for x in loads if x[4] < cut]) if r[1] < cut.date()}
    assert early and early == {r for r in whole if r[1] < cut.date()}


def test_expected_costs_follow_how_earlier_months_aged(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = ledger(spark, [(1, jan, "a", 100.0, at(2)), (1, jan, "a", 110.0, at(3)), (1, feb, "a", 200.0, at(3)), (1, feb, "a", 250.0, at(4))])
    totals = ledger_history.totals_as_of(ledger_history.line_versions(rows))
    final = spark.createDataFrame([(1, jan, 110.0), (1, feb, 250.0)], "entity_id long, month date, total_actual double")
    got = {(r.as_of.month, r.month.month): (r.age, r.known_cost, r.expected_cost, r.final_cost) for r in ledger_history.restatement_triangle(totals, final).collect()}
    want = {
        (2, 1): (1, 100.0, 100.0, 110.0), (3, 1): (2, 110.0, 110.0, 110.0), (3, 2): (1, 200.0, 220.0, 250.0),
        (4, 1): (3, 110.0, 110.0, 110.0), (4, 2): (2, 250.0, 250.0, 250.0),
    }
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def test_duplicate_deals_match_all_pairs(spark):
    rng = random.Random(9)
    amounts = [0.0, 0.01, 1.0, 1.01, 0.99, -100.0, 100.0, 100.99, 101.0, 101.02, 99.0, 1e6, 1.01e6, 990_000.0, None]
    deals = [
        (f"D{k}", rng.randint(1, 2), rng.choice("rs"), rng.choice(["a", None]), rng.choice([None, *[dt.date(2023, 12, 25) + dt.timedelta(d) for d in range(20)]]), rng.choice(amounts), rng.random() < 0.5)
        for k in range(400)
    ]
    table = spark.createDataFrame(deals, "deal_id string, entity_id long, sales_rep_id string, category string, close_date date, deal_value double, is_won boolean")
    want = set()
    for a, b in itertools.combinations(sorted(d for d in deals if d[4] and d[5] is not None), 2):
        x, y = (round(d[5] * 100) for d in (a, b))
        if a[1:4] == b[1:4] and abs((a[4] - b[4]).days) <= 3 and abs(x - y) * 100 <= max(abs(x), abs(y)):
            want.add((a[0], b[0], a[1], a[2], abs((a[4] - b[4]).days), a[5], b[5], a[6] and b[6]))
    got = [tuple(r) for r in duplicates.possible_duplicates(table).collect()]
    assert len(want) > 100 and len(got) == len(want) and set(got) == want


def test_closed_months_equal_the_view_of_earlier_rows(spark, data_root, tmp_path):
    """The monthly view over only the rows that had arrived when a month closed."""
    folder = f"{data_root}/sf0.001"
    got = {(r.entity_id, r.month): r for r in consolidation.monthly_close_replay(spark, folder).collect()}
    now = {(r.entity_id, r.month): r for r in consolidation.unified_monthly_view(spark, folder).collect()}
    for key, r in got.items():
        assert (r.revenue, r.profit) == ((None, None) if key not in now else pytest.approx((now[key].actual_revenue, now[key].gross_profit), abs=0.011))
    assert set(now) <= set(got) and any(r.revenue_change for r in got.values())
    for month, close in ((dt.date(2023, 1, 1), "2023-03-01"), (dt.date(2024, 11, 1), "2025-01-01")):
        early = str(tmp_path / close)
        for name, at_column in (("deal_records", "extracted_at"), ("ledger_lines", "loaded_at"), ("region_ops", "loaded_at")):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            rows.filter(F.col(at_column) < F.lit(f"{close} 00:00:00+00:00").cast("timestamp")).write.parquet(f"{early}/{name}.parquet")
        view = {r.entity_id: (r.actual_revenue, r.total_actual, r.gross_profit) for r in consolidation.unified_monthly_view(spark, early).filter(F.col("month") == month).collect()}
        closed = {e: (r.closed_revenue, r.closed_cost, r.closed_profit) for (e, m), r in got.items() if m == month and r.closed_revenue is not None}
        assert view and closed.keys() == view.keys()
        assert all(closed[e] == pytest.approx(view[e], abs=0.011) for e in view)


def invoices(spark, loads):
    """Invoice rows from (unit, load time, week)."""
    blank = dict.fromkeys((f.name for f in INVOICE_WEEKS))
    rows = [blank | dict(entity_id=u, region="North", week_start=week, loaded_at=t) for u, t, week in loads]
    return spark.createDataFrame([tuple(r[f.name] for f in INVOICE_WEEKS) for r in rows], INVOICE_WEEKS)


def alerts(spark, path):
    day = lambda t: t and (t.month, t.day)
    return {(r.entity_id, day(r.silent_since), day(r.resumed_at), day(r.last_week)) for r in read_latest(spark, path).collect()}


def test_late_rows_correct_and_withdraw_alerts(spark, tmp_path):
    base, week = str(tmp_path), lambda m, d: dt.date(2024, m, d)
    step = lambda rows: upserts.apply_silence_batch(spark, invoices(spark, rows), base) or alerts(spark, f"{base}/alerts")
    first = [(1, at(1, 1), week(1, 1)), (1, at(3, 1), week(2, 26)), (2, at(1, 1), week(1, 8))]
    # The second series is reported although nothing more of it arrives.
    assert step(first) == {(1, (1, 1), (3, 1), (1, 1)), (2, (1, 1), None, (1, 8))}
    assert step(first) == step([(1, at(1, 1), week(1, 1))])
    # A row loaded within the silence but read later splits it.
    assert step([(1, at(1, 20), week(1, 15))]) == {(1, (1, 1), (1, 20), (1, 1)), (1, (1, 20), (3, 1), (1, 15)), (2, (1, 1), None, (1, 8))}
    assert step([(1, at(1, 10), week(1, 1)), (1, at(2, 3), week(1, 1)), (1, at(2, 16), week(1, 1))]) == {(2, (1, 1), None, (1, 8))}
    # Exactly two weeks are no silence yet.
    assert step([(2, at(1, 15), week(1, 1)), (2, at(2, 20), week(1, 1))]) == {(2, (1, 15), (2, 20), (1, 8))}


def test_runs_merge_in_any_order(spark):
    rng = random.Random(12)
    loads = [(rng.randint(1, 3), at(1, 1) + dt.timedelta(days=rng.randint(0, 300), hours=rng.randint(0, 23)), dt.date(2024, 1, 1)) for _ in range(90)]
    whole = sorted(silence.merge_runs(silence.load_runs(invoices(spark, loads))).collect())
    merged = None
    for part in (loads[::2], loads[1::2], loads[:20]):
        runs = silence.load_runs(invoices(spark, part))
        merged = silence.merge_runs(runs.unionByName(merged) if merged else runs)
    assert sorted(merged.collect()) == whole and len(whole) > 6


def test_alert_stream_resumes_where_it_stopped(spark, data_root, tmp_path):
    """New files after the first run are read by the second, the others are not read again."""
    folder = str(tmp_path / "data")
    rows = spark.read.parquet(f"{data_root}/sf0.001/invoice_weeks.parquet")
    later = F.pmod(F.xxhash64("week_start"), F.lit(2)) == 1
    rows.filter(~later).write.parquet(f"{folder}/invoice_weeks.parquet")
    upserts.late_series_alerts(spark, folder)
    rows.filter(later).write.mode("append").parquet(f"{folder}/invoice_weeks.parquet")
    got = upserts.late_series_alerts(spark, folder)
    assert sorted(got.collect()) == sorted(silence.silence_alerts(silence.merge_runs(silence.load_runs(rows))).collect())
