"""Display text for reports: currency amounts, signed percents and arrows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plancast.functions.columns import Col, col

# Currency symbol and direction arrows shown in the anomaly report.
RUPEE = "₹"
ARROW_UP = "↑"
ARROW_DOWN = "↓"


def whole_amount(c: Col) -> Column:
    """Amount rounded half away from zero to a whole number, with ',' every three digits."""
    # Adding zero turns a rounded -0 into 0.
    return F.format_number(F.round(col(c), 0) + F.lit(0.0), 0)


def rupee_text(c: Col) -> Column:
    """'₹1,234' for an amount (negative amounts keep their sign); null stays null."""
    return F.when(col(c).isNotNull(), F.concat(F.lit(RUPEE), whole_amount(c)))


def direction_arrow(c: Col) -> Column:
    """Up arrow when the value is above zero, down arrow otherwise (null included)."""
    return F.when(col(c) > 0, F.lit(ARROW_UP)).otherwise(F.lit(ARROW_DOWN))


def signed_pct_text(c: Col, decimals: int = 1) -> Column:
    """'+49.8%' style text: explicit sign, fixed decimals rounded half away from zero."""
    r = F.round(col(c), decimals)
    sign = F.when(col(c) < 0, F.lit("-")).otherwise(F.lit("+"))
    body = F.abs(r).cast(f"decimal(38,{decimals})").cast("string")
    return F.when(col(c).isNotNull(), F.concat(sign, body, F.lit("%")))
