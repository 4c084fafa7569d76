"""Generated inputs: operators against direct computations on the same rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plancast.operators import invoices as I
from plancast.operators import variance as V
from plancast.sources.schemas import LEDGER_LINES

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
MON = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 2, 1)

maybe_value = st.one_of(st.none(), st.integers(-500, 500).map(lambda v: v / 4))


def interpolate_direct(values):
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if not before:
            out.append(None)
        elif not after:
            out.append(values[before[-1]])
        else:
            i0, i1 = before[-1], after[0]
            out.append(values[i0] + (values[i1] - values[i0]) * (i - i0) / (i1 - i0))
    return out


@SETTINGS
@given(st.lists(maybe_value, min_size=1, max_size=25))
def test_interpolation_matches_direct(spark, values):
    rows = [(1, "north", MON + dt.timedelta(days=7 * i), v, i) for i, v in enumerate(values)]
    grid = spark.createDataFrame(rows, "entity_id long, region string, week_start date, gross_revenue double, week_trend int")
    grid = grid.withColumn("invoice_count", F.lit(None).cast("long"))
    got = [r.gross_revenue for r in I.fill_gaps(grid).orderBy("week_start").collect()]
    want = interpolate_direct(values)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12)


@SETTINGS
@given(st.lists(maybe_value, min_size=1, max_size=30))
def test_fences_match_numpy_linear_percentiles(spark, values):
    rows = [
        (1, dt.date(2020 + i // 12, i % 12 + 1, 1), "ops", "rent", "GL-1", 100.0, None, None, v, TS)
        for i, v in enumerate(values)
    ]
    current = spark.createDataFrame(rows, LEDGER_LINES)
    r = V.iqr_fences(current).collect()[0]
    present = [v for v in values if v is not None]
    assert r.n_values == len(present)
    if not present:
        assert r.q1 is None and r.q3 is None
        return
    q1, q3 = np.percentile(present, [25, 75])
    assert r.q1 == pytest.approx(q1, abs=1e-9) and r.q3 == pytest.approx(q3, abs=1e-9)
    assert r.lower_fence == pytest.approx(q1 - 3 * (q3 - q1), abs=1e-9)
