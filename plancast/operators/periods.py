"""Calendar spines: one row per period between per-key bounds.

Real data skips weeks and months; row-based lags and rolling windows need a
gap-free grid to count periods rather than rows. A spine is generated with
``sequence`` + ``explode`` per key, so it grows with the keys and the span,
never through a join against a global calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Step of each supported period, as a Spark interval literal.
STEPS = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}


def period_start(column: str, freq: str):
    """Start of the period holding a date: the Monday of its ISO week, the month start, or the day."""
    if freq == "week":
        return F.date_trunc("week", F.col(column)).cast("date")
    if freq == "month":
        return F.trunc(F.col(column), "month")
    if freq == "day":
        return F.col(column).cast("date")
    raise ValueError(f"unknown period {freq!r}; use one of {sorted(STEPS)}")


def calendar_spine(bounds: DataFrame, start: str, end: str, freq: str = "week", name: str = "period") -> DataFrame:
    """Every period from ``start`` to ``end`` (inclusive) for each row of ``bounds``.

    ``bounds`` holds key columns plus the two date columns; both dates are
    first moved to the start of their period. The output keeps the key
    columns and adds ``name``.
    """
    keys = [c for c in bounds.columns if c not in (start, end)]
    lo = period_start(start, freq)
    hi = period_start(end, freq)
    return bounds.select(*keys, F.explode(F.sequence(lo, hi, F.expr(STEPS[freq]))).alias(name))


def spine_of(df: DataFrame, keys: list[str], date: str, freq: str = "week") -> DataFrame:
    """Gap-free periods of each key between its first and last ``date`` in ``df``."""
    bounds = df.groupBy(*keys).agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    return calendar_spine(bounds, "_first", "_last", freq, name=date)
