"""Monthly planning view: won revenue, operations and ledger costs per business unit.

All three inputs are aggregated to their monthly grain *before* they are
joined, so the joins move a few rows per unit, month and region rather than
raw deals or ledger lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import month_label
from plancast.functions.columns import month_start, norm_text, safe_div

OPS_MEASURES = [
    "invoice_count",
    "avg_invoice_value",
    "avg_days_to_pay",
    "churn_rate_pct",
    "new_customers",
    "support_tickets",
]

UNIFIED_COLUMNS = [
    "entity_id",
    "month",
    "actual_revenue",
    "budget_revenue",
    "deal_count",
    "avg_days_to_pay",
    "churn_rate_pct",
    "invoice_count",
    "total_budget",
    "total_actual",
    "total_variance",
    "gross_profit",
    "revenue_variance",
    "rev_var_pct",
    "cost_variance",
    "cost_var_pct",
]


def clean_ops(ops: DataFrame) -> DataFrame:
    """Distinct operational rows (exact repeats once) with the region trimmed and lower-cased.

    Exact repeats are removed first: the distinct aggregate collapses copies
    map-side, so even a row copied many times never reaches one task in bulk.
    """
    return ops.dropDuplicates().select("entity_id", "month", norm_text("region").alias("region"), *OPS_MEASURES)


def monthly_costs(current_ledger: DataFrame) -> DataFrame:
    """Total budget, actual and variance of current lines by unit and month (sums of nulls are 0)."""
    return current_ledger.groupBy("entity_id", "month").agg(
        F.coalesce(F.sum("budget"), F.lit(0.0)).alias("total_budget"),
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("total_actual"),
        F.coalesce(F.sum("variance"), F.lit(0.0)).alias("total_variance"),
    )


def revenue_ops_join(revenue: DataFrame, ops: DataFrame) -> DataFrame:
    """Full outer join of monthly revenue and operations on unit, month and region."""
    return revenue.join(clean_ops(ops), ["entity_id", "month", "region"], "full_outer").select(
        "entity_id",
        "month",
        "region",
        "actual_revenue",
        "budget_revenue",
        "deal_count",
        *OPS_MEASURES,
    )


def collapse_regions(joined: DataFrame) -> DataFrame:
    """Per unit and month: summed revenue, deals and invoices; unweighted means of payment days and churn."""

    def total(c: str, zero):
        return F.coalesce(F.sum(c), F.lit(zero)).alias(c)

    return joined.groupBy("entity_id", "month").agg(
        total("actual_revenue", 0.0),
        total("budget_revenue", 0.0),
        total("deal_count", 0),
        F.avg("avg_days_to_pay").alias("avg_days_to_pay"),
        F.avg("churn_rate_pct").alias("churn_rate_pct"),
        total("invoice_count", 0),
    )


def unified_view(revenue: DataFrame, ops: DataFrame, costs: DataFrame) -> DataFrame:
    """The monthly planning view: revenue and operations joined to ledger costs, with variances."""
    monthly = collapse_regions(revenue_ops_join(revenue, ops))
    joined = monthly.join(costs, ["entity_id", "month"], "inner")
    return joined.withColumns(
        {
            "gross_profit": F.col("actual_revenue") - F.col("total_actual"),
            "revenue_variance": F.col("actual_revenue") - F.col("budget_revenue"),
            "cost_variance": F.col("total_actual") - F.col("total_budget"),
        }
    ).withColumns(
        {
            "rev_var_pct": safe_div(F.lit(100.0) * F.col("revenue_variance"), F.col("budget_revenue")),
            "cost_var_pct": safe_div(F.lit(100.0) * F.col("cost_variance"), F.col("total_budget")),
        }
    ).select(*UNIFIED_COLUMNS)


def budget_vs_actual(unified: DataFrame) -> DataFrame:
    """Monthly budgeted and actual revenue in millions; favourable when revenue variance >= 0."""
    return unified.select(
        "entity_id",
        "month",
        month_label(F.col("month")).alias("month_label"),
        (F.col("actual_revenue") / F.lit(1e6)).alias("actual_revenue_m"),
        (F.col("budget_revenue") / F.lit(1e6)).alias("budget_revenue_m"),
        F.coalesce(F.col("revenue_variance") >= 0, F.lit(False)).alias("favourable"),
    )


def tolerance_flags(unified: DataFrame, pct: float = 5.0) -> DataFrame:
    """Whether revenue and cost variance percents stay within ±``pct``; null when the percent is null."""
    return unified.select(
        "entity_id",
        "month",
        "rev_var_pct",
        "cost_var_pct",
        (F.abs(F.col("rev_var_pct")) <= pct).alias("rev_within"),
        (F.abs(F.col("cost_var_pct")) <= pct).alias("cost_within"),
    )


def year_to_date(unified: DataFrame) -> DataFrame:
    """Revenue, cost and profit of each unit from January to each month, against budget and the year before."""
    measures = {"actual_revenue": "ytd_revenue", "budget_revenue": "ytd_budget_revenue", "total_actual": "ytd_cost", "total_budget": "ytd_budget_cost"}
    rows = unified.select("entity_id", "month", F.year("month").alias("_y"), F.month("month").alias("_m"), *measures)
    w = Window.partitionBy("entity_id", "_y").orderBy("_m").rangeBetween(Window.unboundedPreceding, 0)
    ytd = rows.select(
        "entity_id", "month", "_y", "_m", F.count(F.lit(1)).over(w).alias("months"), *[F.sum(c).over(w).alias(n) for c, n in measures.items()]
    )
    # At most twelve months of the year before meet each month.
    before = rows.select(F.col("entity_id").alias("_e"), (F.col("_y") + 1).alias("_py"), F.col("_m").alias("_pm"), F.col("actual_revenue").alias("_r"))
    prior = (
        ytd.select("entity_id", "month", "_y", "_m")
        .join(before, (F.col("entity_id") == F.col("_e")) & (F.col("_y") == F.col("_py")) & (F.col("_pm") <= F.col("_m")))
        .groupBy("entity_id", "month")
        .agg(F.count(F.lit(1)).alias("prior_months"), F.sum("_r").alias("prior_ytd_revenue"))
    )
    change = lambda now, then: safe_div(100.0 * (F.col(now) - F.col(then)), F.col(then))
    return ytd.join(prior, ["entity_id", "month"], "left").select(
        "entity_id",
        "month",
        "months",
        *measures.values(),
        (F.col("ytd_revenue") - F.col("ytd_cost")).alias("ytd_profit"),
        change("ytd_revenue", "ytd_budget_revenue").alias("rev_var_pct"),
        change("ytd_cost", "ytd_budget_cost").alias("cost_var_pct"),
        F.coalesce("prior_months", F.lit(0).cast("long")).alias("prior_months"),
        "prior_ytd_revenue",
        change("ytd_revenue", "prior_ytd_revenue").alias("growth_pct"),
    )


def source_reconciliation(revenue: DataFrame, invoices: DataFrame, ops: DataFrame) -> DataFrame:
    """Won revenue against invoiced revenue, and reported against counted invoices, by unit, month and region.

    A week counts whole in the month it starts in. A side that reports nothing
    is null, and so are the gaps to it; ``billed_weeks`` shows how many weeks
    of revenue the billed side rests on.
    """
    key = ["entity_id", "month", "region"]
    weeks = invoices.dropDuplicates(["entity_id", "region", "week_start"])
    sides = (
        revenue.select(*key, F.col("actual_revenue").alias("crm_revenue"))
        .unionByName(
            weeks.select(
                "entity_id",
                month_start("week_start").alias("month"),
                norm_text("region").alias("region"),
                F.col("gross_revenue").alias("billed_revenue"),
                F.col("invoice_count").alias("billed_invoices"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            ops.dropDuplicates(key).select(
                "entity_id", month_start("month").alias("month"), norm_text("region").alias("region"), F.col("invoice_count").alias("ops_invoices")
            ),
            allowMissingColumns=True,
        )
    )
    sums = sides.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in ("crm_revenue", "billed_revenue", "ops_invoices", "billed_invoices")],
        F.count("billed_revenue").alias("billed_weeks"),
    )
    gap = F.col("crm_revenue") - F.col("billed_revenue")
    return sums.select(
        *key,
        "crm_revenue",
        "billed_revenue",
        "billed_weeks",
        gap.alias("revenue_gap"),
        safe_div(100.0 * gap, F.col("billed_revenue")).alias("revenue_gap_pct"),
        "ops_invoices",
        "billed_invoices",
        (F.col("ops_invoices") - F.col("billed_invoices")).alias("invoice_gap"),
    )
