"""Calendar and seasonal features of a week or month start date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from plancast.functions.columns import Col, col

# Weeks in the seasonal cycle used by the sine/cosine encoding (week 53 wraps like week 1).
WEEKS_PER_CYCLE = 52


def calendar_columns(date: Col) -> dict[str, Column]:
    """ISO week number with the calendar month, quarter and year of the date itself.

    2024-12-30 is ISO week 1 but keeps year 2024 and quarter 4.
    """
    d = col(date)
    quarter = F.quarter(d)
    return {
        "week_num": F.weekofyear(d),
        "month": F.month(d),
        "quarter": quarter,
        "year": F.year(d),
        "is_q4": (quarter == 4).cast("int"),
        "is_q1": (quarter == 1).cast("int"),
    }


def cyclical_columns(week_num: Col, period: int = WEEKS_PER_CYCLE) -> dict[str, Column]:
    """Sine and cosine of the week's angle in a yearly cycle of ``period`` weeks."""
    angle = F.lit(2 * math.pi) * col(week_num).cast("double") / F.lit(float(period))
    return {"sin_week": F.sin(angle), "cos_week": F.cos(angle)}


def quarter_label(date: Col) -> Column:
    """'2024 Q1' style label: calendar year, a space, 'Q' and the quarter."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def month_label(date: Col) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(col(date), "yyyy-MM")


def month_abbr(date: Col) -> Column:
    """English three-letter month name, e.g. 'Jan'."""
    return F.date_format(col(date), "MMM")
