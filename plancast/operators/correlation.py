"""Pearson correlations between monthly planning metrics, per business unit.

The wide monthly view is unpivoted into one row per (unit, metric pair,
month) and reduced with ``regr_sxx``/``regr_syy``/``regr_sxy``, which use only
months where both metrics are present. One grouped aggregate serves all 100
pairs; no job per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.columns import safe_div

# The ten monthly planning metrics, in the fixed order used by the correlation matrix.
METRICS = (
    "actual_revenue",
    "budget_revenue",
    "total_actual",
    "total_budget",
    "gross_profit",
    "revenue_variance",
    "cost_variance",
    "avg_days_to_pay",
    "churn_rate_pct",
    "invoice_count",
)

# How reports name the metrics.
DISPLAY_NAMES = {
    "actual_revenue": "Actual Rev",
    "budget_revenue": "Budget Rev",
    "total_actual": "Actual Cost",
    "total_budget": "Budget Cost",
    "gross_profit": "Gross Profit",
    "revenue_variance": "Rev Var",
    "cost_variance": "Cost Var",
    "avg_days_to_pay": "Days to Pay",
    "churn_rate_pct": "Churn %",
    "invoice_count": "Invoice Ct",
}


def correlation_matrix(unified: DataFrame, metrics=METRICS, key=("entity_id",)) -> DataFrame:
    """Long-form matrix: one row per key and ordered metric pair, diagonal included.

    ``corr`` is null with fewer than two shared months or a constant metric.
    """
    # Each unordered pair is aggregated once, as two places in one array of values.
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(len(metrics)) for j in range(i, len(metrics))])
    values = unified.select(*key, F.array(*[F.col(m).cast("double") for m in metrics]).alias("_v"))
    long = values.select(*key, "_v", F.inline(pairs)).select(*key, "i", "j", F.get("_v", F.col("i")).alias("x"), F.get("_v", F.col("j")).alias("y"))
    agg = long.groupBy(*key, "i", "j").agg(
        F.regr_count("y", "x").alias("_n"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"),
    )
    corr = F.when(
        (F.col("_n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        safe_div(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))),
    )
    name = lambda place: F.get(F.array(*[F.lit(m) for m in metrics]), place)
    both = F.when(F.col("i") == F.col("j"), F.array(F.struct("i", "j"))).otherwise(
        F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))
    )
    cells = agg.select(*key, corr.alias("corr"), F.explode(both).alias("_c"))
    return cells.select(*key, name(F.col("_c.i")).alias("metric_a"), name(F.col("_c.j")).alias("metric_b"), "corr")


def top_correlations(matrix: DataFrame, k: int = 5, key=("entity_id",)) -> DataFrame:
    """Strongest ``k`` correlations between different metrics (each unordered pair once)."""
    w = Window.partitionBy(*key).orderBy(
        F.col("abs_corr").desc_nulls_last(), F.col("metric_a"), F.col("metric_b")
    )
    return (
        matrix.filter(F.col("metric_a") < F.col("metric_b"))
        .withColumn("abs_corr", F.abs("corr"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*key, "rank", "metric_a", "metric_b", "corr", "abs_corr")
    )


def correlation_triangle(matrix: DataFrame, metrics=METRICS, key=("entity_id",)) -> DataFrame:
    """Cells strictly below the diagonal, numbered by the fixed metric order (1-based)."""
    position = F.create_map(*[x for i, m in enumerate(metrics, 1) for x in (F.lit(m), F.lit(i))])
    cells = matrix.select(
        *key,
        position[F.col("metric_a")].alias("row_index"),
        position[F.col("metric_b")].alias("col_index"),
        F.col("metric_a").alias("row_metric"),
        F.col("metric_b").alias("col_metric"),
        "corr",
    )
    return cells.filter(F.col("row_index") > F.col("col_index"))


def correlation_report_rows(triangle: DataFrame) -> DataFrame:
    """The triangle with display names and correlations as text with two decimals."""
    names = F.create_map(*[F.lit(x) for pair in DISPLAY_NAMES.items() for x in pair])
    return triangle.select(
        "entity_id",
        "row_index",
        "col_index",
        names[F.col("row_metric")].alias("row_label"),
        names[F.col("col_metric")].alias("col_label"),
        F.round("corr", 2).cast("decimal(38,2)").cast("string").alias("corr_text"),
    )
