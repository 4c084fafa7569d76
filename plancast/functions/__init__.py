"""Column expressions shared by the operators."""

from plancast.functions.calendar import (
    calendar_columns,
    cyclical_columns,
    month_abbr,
    month_label,
    quarter_label,
)
from plancast.functions.columns import (
    is_missing,
    month_start,
    nan_safe,
    nan_to_null,
    norm_text,
    round_half_up,
    safe_div,
    utc_date,
)
from plancast.functions.display import direction_arrow, rupee_text, signed_pct_text

__all__ = [
    "calendar_columns",
    "cyclical_columns",
    "direction_arrow",
    "is_missing",
    "month_abbr",
    "month_label",
    "month_start",
    "nan_safe",
    "nan_to_null",
    "norm_text",
    "quarter_label",
    "round_half_up",
    "rupee_text",
    "safe_div",
    "signed_pct_text",
    "utc_date",
]
