"""Deals that were probably entered twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Widths of the ranges in which close dates (days) and amounts (natural logarithm) are compared.
DATE_RANGE, VALUE_RANGE = 14, 0.2


def possible_duplicates(current: DataFrame, days: int = 3, percent: float = 1.0) -> DataFrame:
    """Pairs of current deals of one rep and category with close dates and values near each other.

    Close dates lie at most ``days`` apart and values, in whole cents, differ
    by at most ``percent`` of the larger amount. Deals without a close date or
    value are left out; two deals without a category have the same one.

    Deals are joined by ranges of dates and of amounts: one side stands in the
    range of its own values, the other in each range that a match could be in,
    which is one for most deals. Every pair meets once, and a rep with very
    many deals is spread over the ranges.
    """
    cents = F.round(F.col("deal_value") * 100).cast("long")
    deals = current.filter("close_date is not null and deal_value is not null").select(
        "deal_id", "entity_id", "sales_rep_id", "category", "close_date", "deal_value", "is_won", cents.alias("cents")
    )
    day = F.unix_date("close_date")
    size = F.log(F.greatest(F.abs("cents"), F.lit(1)).cast("double"))
    # Amounts this far apart on the logarithmic scale differ by more than the limit.
    reach = F.lit(-F.log(F.lit(1 - percent / 100)) + 1e-9)
    part = lambda x, width: F.floor(x / width)
    parts = lambda x, reach, width: F.explode(F.sequence(part(x - reach, width), part(x + reach, width)))
    a = deals.withColumns({"dates": part(day, DATE_RANGE), "values": part(size, VALUE_RANGE)}).alias("a")
    b = deals.withColumn("dates", parts(day, days, DATE_RANGE)).withColumn("values", parts(size, reach, VALUE_RANGE)).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("entity_id", "sales_rep_id", "dates", "values")]
    apart = F.abs(F.datediff("a.close_date", "b.close_date"))
    near = F.abs(F.col("a.cents") - F.col("b.cents")) * 100 <= percent * F.greatest(F.abs("a.cents"), F.abs("b.cents"))
    pairs = a.join(b, [*same, F.col("a.category").eqNullSafe(F.col("b.category")), F.col("a.deal_id") < F.col("b.deal_id"), apart <= days, near])
    return pairs.select(
        F.col("a.deal_id").alias("deal_id_a"),
        F.col("b.deal_id").alias("deal_id_b"),
        "a.entity_id",
        "a.sales_rep_id",
        apart.alias("days_apart"),
        F.col("a.deal_value").alias("value_a"),
        F.col("b.deal_value").alias("value_b"),
        (F.col("a.is_won") & F.col("b.is_won")).alias("both_won"),
    )
