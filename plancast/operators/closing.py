"""The monthly view as it stood when each month was closed, beside what it says now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.columns import round_half_up, utc_date
from plancast.operators import consolidate as C
from plancast.operators import deals as D

# A month closes when the second month after it begins (UTC).
CLOSES_AFTER = 2
AMOUNTS = {"revenue": "actual_revenue", "cost": "total_actual", "profit": "gross_profit"}


def before_close(at: str) -> Column:
    """Whether a time lies before the close of the row's month."""
    return utc_date(at) < F.add_months("month", CLOSES_AFTER)


def deal_versions(deals: DataFrame) -> DataFrame:
    """Every version of every deal, normalized, with ``valid_from`` and the time the next one replaced it."""
    versions = Window.partitionBy("deal_id").orderBy("extracted_at")
    spans = D.normalize(deals).withColumn("valid_to", F.lead("extracted_at").over(versions))
    # Copies of a version have no time of their own.
    return spans.filter("valid_to is null or valid_to > extracted_at").withColumnRenamed("extracted_at", "valid_from")


def close_replay(deals: DataFrame, ops: DataFrame, ledger: DataFrame) -> DataFrame:
    """Revenue, cost and profit of every month at its close, now, and the change in between.

    ``deals`` and ``ledger`` hold versions with the span in which they were
    current. A version belongs to one month, so it is enough to ask whether it
    was current when that month closed: all months are replayed at once.
    """

    def view(at_close: bool) -> DataFrame:
        held = F.coalesce(before_close("valid_from") & (F.col("valid_to").isNull() | ~before_close("valid_to")), F.lit(False)) if at_close else F.col("valid_to").isNull()
        months = C.unified_view(D.monthly_revenue(deals.filter(held)), ops.filter(before_close("loaded_at")) if at_close else ops, C.monthly_costs(ledger.filter(held)))
        name = "closed_" if at_close else ""
        return months.select("entity_id", "month", *[F.col(c).alias(name + short) for short, c in AMOUNTS.items()])

    both = view(True).join(view(False), ["entity_id", "month"], "full_outer")
    return both.select(
        "entity_id",
        "month",
        *[round_half_up(name + c).alias(name + c) for name in ("closed_", "") for c in AMOUNTS],
        *[round_half_up(F.col(c) - F.col(f"closed_{c}")).alias(f"{c}_change") for c in AMOUNTS],
    )
