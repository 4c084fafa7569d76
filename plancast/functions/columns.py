"""Scalar column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

Col = Column | str


def col(c: Col) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Col) -> Column:
    """NaN means missing: turn it into SQL NULL (other values pass)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: Col, dtype: DataType | None = None) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return col(c).isNull() | F.isnan(col(c))
    return col(c).isNull()


def nan_safe(df, columns=None):
    """Replace NaN by null in every double/float column of ``df`` (or in ``columns``)."""
    targets = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (columns is None or f.name in columns)
    ]
    if not targets:
        return df
    return df.withColumns({name: nan_to_null(name) for name in targets})


def norm_text(c: Col) -> Column:
    """Trim leading/trailing white space and lower-case; other characters stay."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def round_half_up(c: Col, digits: int = 2) -> Column:
    """Round half away from zero on the decimal value of the number."""
    return F.round(col(c), digits)


def safe_div(num: Col, den: Col) -> Column:
    """Division that yields null for a zero or null divisor instead of failing."""
    return F.try_divide(col(num), F.when(col(den) != 0, col(den)))


def month_start(c: Col) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def utc_date(ts: Col) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
