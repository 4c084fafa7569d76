"""Budget-variance attribution: separate unusual ledger variances (signals) from noise.

A current ledger line is a *signal* when either test fires:

* its absolute z-score of ``variance_pct`` against all current lines of its
  business unit (population deviation, nulls scored as 0) is above 1.96, or
* its ``variance_pct`` lies strictly outside the outer fences
  ``Q1 - 3 IQR`` / ``Q3 + 3 IQR`` of its unit, department and cost type.

Per-unit and per-group statistics are computed with partial (map-side)
aggregation and joined back, never with a window partitioned by unit only, so
a unit that holds a large share of all lines does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import month_label
from plancast.functions.columns import round_half_up, safe_div
from plancast.functions.display import direction_arrow, rupee_text, signed_pct_text
from plancast.functions.stats import binned_counts

Z_THRESHOLD = 1.96
FENCE_K = 3.0
# Upper edges of the impact tiers, closed on the right; above the last edge is Critical.
TIER_EDGES = (20000.0, 60000.0, 150000.0)
TIERS = ("Low", "Medium", "High", "Critical")
GROUP = ["entity_id", "department", "cost_type"]
LINE = ["entity_id", "month", "department", "cost_type"]


UNIT = ("entity_id",)


def unit_moments(current: DataFrame, value: str = "variance_pct", unit=UNIT) -> DataFrame:
    """Per unit: mean and population deviation of the value, nulls taken as 0."""
    v = F.coalesce(F.col(value), F.lit(0.0))
    return current.groupBy(*unit).agg(F.avg(v).alias("_mean"), F.stddev_pop(v).alias("_sd"))


def zscores(current: DataFrame, value: str = "variance_pct", unit=UNIT) -> DataFrame:
    """Add ``z_score``: |v - mean| / population deviation per ``unit``; null for zero deviation."""
    v = F.coalesce(F.col(value), F.lit(0.0))
    return (
        current.join(unit_moments(current, value, unit), list(unit), "left")
        .withColumn("z_score", safe_div(F.abs(v - F.col("_mean")), F.col("_sd")))
        .drop("_mean", "_sd")
    )


def iqr_fences(current: DataFrame, value: str = "variance_pct", k: float = FENCE_K, by=tuple(GROUP)) -> DataFrame:
    """Exact quartiles (linear interpolation), IQR and outer fences per group ``by``.

    The default group is unit, department and cost type.
    """
    q = current.groupBy(*by).agg(
        F.count(value).alias("n_values"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    )
    q1 = F.col("_q")[0]
    q3 = F.col("_q")[1]
    return q.select(
        *by,
        "n_values",
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"),
    )


def impact_tier(abs_variance: Column, edges=TIER_EDGES, tiers=TIERS) -> Column:
    """Tier of an absolute variance, closed on the right; null for null or exactly 0."""
    expr = F.when(abs_variance.isNull() | (abs_variance == 0), F.lit(None).cast("string"))
    for edge, tier in zip(edges, tiers):
        expr = expr.when(abs_variance <= edge, F.lit(tier))
    return expr.otherwise(F.lit(tiers[-1]))


def classify(
    current: DataFrame, z: float = Z_THRESHOLD, k: float = FENCE_K, unit=UNIT, by=tuple(GROUP)
) -> DataFrame:
    """Every current line with z-score, both flags, signal/noise and impact tier.

    ``unit`` scopes the z-score and ``by`` the outer fences.
    """
    fences = iqr_fences(current, k=k, by=by).select(*by, "lower_fence", "upper_fence")
    scored = zscores(current, unit=unit).join(fences, list(by), "left")
    v = F.col("variance_pct")
    iqr_flag = F.coalesce(v.isNotNull() & ((v < F.col("lower_fence")) | (v > F.col("upper_fence"))), F.lit(False))
    z_flag = F.coalesce(F.col("z_score") > z, F.lit(False))
    return (
        scored.withColumns({"iqr_flag": iqr_flag, "z_flag": z_flag})
        .withColumn("is_signal", F.col("z_flag") | F.col("iqr_flag"))
        .withColumn("is_noise", ~F.col("is_signal"))
        .withColumn("abs_variance", F.abs(F.col("variance")))
        .withColumn("impact_tier", impact_tier(F.col("abs_variance")))
        .select(
            *LINE,
            "gl_account",
            "budget",
            "actual",
            "variance",
            "variance_pct",
            "z_score",
            "iqr_flag",
            "z_flag",
            "is_signal",
            "is_noise",
            "abs_variance",
            "impact_tier",
        )
    )


def signals(classified: DataFrame) -> DataFrame:
    """The classified lines flagged as signals."""
    return classified.filter(F.col("is_signal"))


def noise(classified: DataFrame) -> DataFrame:
    """The classified lines that are not signals."""
    return classified.filter(~F.col("is_signal"))


def signal_summary(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Per unit: total lines, signal and noise counts and their percentages."""
    agg = classified.groupBy(*unit).agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if(F.col("is_signal")).alias("signal_count")
    )
    return agg.select(
        *unit,
        "total_lines",
        "signal_count",
        (F.col("total_lines") - F.col("signal_count")).alias("noise_count"),
        (F.lit(100.0) * F.col("signal_count") / F.col("total_lines")).alias("signal_pct"),
        (F.lit(100.0) * (F.col("total_lines") - F.col("signal_count")) / F.col("total_lines")).alias("noise_pct"),
    )


def tier_counts(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Signals per unit and tier, every tier listed (0 when empty); null tiers count nowhere."""
    counts = (
        signals(classified)
        .filter(F.col("impact_tier").isNotNull())
        .groupBy(*unit, "impact_tier")
        .agg(F.count(F.lit(1)).alias("signal_count"))
    )
    tier_rows = F.array(*[F.struct(F.lit(t).alias("impact_tier"), F.lit(i).alias("tier_rank")) for i, t in enumerate(TIERS, 1)])
    # Each unit expands into its four tier rows: a generator over a fixed list, linear in units.
    grid = classified.select(*unit).distinct().select(*unit, F.inline(tier_rows))
    return grid.join(counts, [*unit, "impact_tier"], "left").select(
        *unit, "impact_tier", "tier_rank", F.coalesce(F.col("signal_count"), F.lit(0)).alias("signal_count")
    )


def department_signal_counts(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Signal lines per unit and department; ``is_top`` marks every department tied for the most."""
    counts = signals(classified).groupBy(*unit, "department").agg(F.count(F.lit(1)).alias("signal_count"))
    top = counts.groupBy(*unit).agg(F.max("signal_count").alias("_top"))
    return counts.join(top, list(unit)).select(
        *unit, "department", "signal_count", (F.col("signal_count") == F.col("_top")).alias("is_top")
    )


def department_signal_variance(classified: DataFrame, unit=UNIT) -> DataFrame:
    """Net signed variance of signal lines per unit and department, in thousands."""
    agg = signals(classified).groupBy(*unit, "department").agg(
        F.coalesce(F.sum("variance"), F.lit(0.0)).alias("_v")
    )
    return agg.select(
        *unit,
        "department",
        (F.col("_v") / F.lit(1000.0)).alias("variance_k"),
        (F.col("_v") / F.lit(1000.0) > 0).alias("over_budget"),
    )


TOP_ANOMALY_COLUMNS = [
    "entity_id",
    "rank",
    "month",
    "department",
    "cost_type",
    "budget",
    "actual",
    "variance",
    "variance_pct",
    "z_score",
    "impact_tier",
]


def top_anomalies(classified: DataFrame, k: int = 10, unit=UNIT) -> DataFrame:
    """The ``k`` signals with the largest absolute variance per unit (ties by month and names).

    ``row_number() <= k`` becomes a per-partition group limit ahead of the
    shuffle, so each map task ships at most ``k`` rows per unit.
    """
    w = Window.partitionBy(*unit).orderBy(
        F.col("abs_variance").desc_nulls_last(), F.col("month"), F.col("department"), F.col("cost_type")
    )
    return (
        signals(classified)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*TOP_ANOMALY_COLUMNS)
    )


def anomaly_report_rows(top: DataFrame) -> DataFrame:
    """Display text for the top-anomaly report."""
    direction = direction_arrow(F.col("variance"))
    return top.select(
        "entity_id",
        "rank",
        month_label(F.col("month")).alias("month_label"),
        "department",
        "cost_type",
        direction.alias("direction"),
        rupee_text(F.col("budget")).alias("budget_text"),
        rupee_text(F.col("actual")).alias("actual_text"),
        F.when(F.col("variance").isNotNull(), F.concat(direction, rupee_text(F.abs(F.col("variance"))))).alias(
            "variance_text"
        ),
        signed_pct_text(F.col("variance_pct")).alias("pct_text"),
        "impact_tier",
    )


def variance_histogram(classified: DataFrame, bins: int = 49, trim=(0.01, 0.99), unit=UNIT) -> DataFrame:
    """Signal and noise counts in shared equal-width bins between the unit's trim percentiles."""
    present = classified.filter(F.col("variance_pct").isNotNull())
    bounds = present.groupBy(*unit).agg(
        F.percentile(F.col("variance_pct"), F.array(F.lit(trim[0]), F.lit(trim[1]))).alias("_p")
    )
    bounds = bounds.select(*unit, F.col("_p")[0].alias("lo"), F.col("_p")[1].alias("hi"))
    return binned_counts(
        present,
        bounds,
        key=list(unit),
        value="variance_pct",
        bins=bins,
        counts={"signal_count": F.col("is_signal"), "noise_count": ~F.col("is_signal")},
    )


def sigma_thresholds(classified: DataFrame, z: float = Z_THRESHOLD, unit=UNIT) -> DataFrame:
    """±z sample deviations of variance_pct per unit, centred on zero."""
    agg = classified.groupBy(*unit).agg(
        F.count("variance_pct").alias("n_values"), F.stddev_samp("variance_pct").alias("_s")
    )
    sigma = F.when(F.col("n_values") >= 2, F.col("_s"))
    return agg.select(
        *unit,
        "n_values",
        sigma.alias("sigma"),
        (F.lit(-z) * sigma).alias("lower_threshold"),
        (F.lit(z) * sigma).alias("upper_threshold"),
    )


# Hotspot report over the published signal table: per unit, the eight department and
# cost-type groups with the largest absolute net signal variance.
SIGNAL_HOTSPOTS_SQL = """
WITH grouped AS (
  SELECT entity_id,
         department,
         cost_type,
         COUNT(*) AS signal_count,
         -- Amounts and percents carry two decimals: add and average them exactly.
         CAST(ROUND(SUM(CAST(variance AS DECIMAL(38, 2))), 2) AS DOUBLE) AS total_variance,
         CAST(ROUND(AVG(CAST(variance_pct AS DECIMAL(38, 2))), 2) AS DOUBLE) AS avg_variance_pct,
         ROUND(AVG(z_score), 2) AS avg_z_score
  FROM {table}
  GROUP BY entity_id, department, cost_type
), ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (
           PARTITION BY entity_id
           ORDER BY ABS(total_variance) DESC NULLS LAST, department ASC, cost_type ASC
         ) AS rank
  FROM grouped
)
SELECT entity_id, CAST(rank AS INT) AS rank, department, cost_type, signal_count,
       total_variance, avg_variance_pct, avg_z_score
FROM ranked
WHERE rank <= {limit}
"""


def signal_hotspots(spark, table: str = "variance_signals", limit: int = 8) -> DataFrame:
    """Run the hotspot SQL against a published signal table."""
    return spark.sql(SIGNAL_HOTSPOTS_SQL.format(table=table, limit=int(limit)))


def variance_trend(classified: DataFrame) -> DataFrame:
    """Net variance, lines and signals of each line's group over its month and the two before."""
    month_number = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("entity_id", "department", "cost_type").orderBy(month_number).rangeBetween(-2, 0)
    return classified.select(
        "entity_id",
        "department",
        "cost_type",
        "month",
        "variance",
        "is_signal",
        F.sum("variance").over(w).alias("net_variance_3m"),
        F.count(F.lit(1)).over(w).alias("lines_3m"),
        F.count_if("is_signal").over(w).alias("signals_3m"),
    )


def signal_revisions(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Lines that are a signal in either of two classifications of the same lines, with what became of them.

    ``status`` is 'confirmed' for a signal in both, 'cleared' for one only in
    ``first`` and 'raised' for one only in ``latest``.
    """
    shown = ["variance", "variance_pct", "impact_tier", "is_signal"]
    before = first.select(*LINE, F.struct(*shown).alias("then"))
    both = latest.select(*LINE, F.struct(*shown).alias("now")).join(before, LINE)
    was, now = F.col("then.is_signal"), F.col("now.is_signal")
    return both.filter(was | now).select(
        *LINE,
        F.col("then.variance").alias("first_variance"),
        F.col("then.variance_pct").alias("first_variance_pct"),
        F.col("then.impact_tier").alias("first_tier"),
        "now.variance",
        "now.variance_pct",
        "now.impact_tier",
        F.when(was & now, "confirmed").when(was, "cleared").otherwise("raised").alias("status"),
    )


def regression_signals(classified: DataFrame, z: float = Z_THRESHOLD, min_lines: int = 3, cent: float = 0.005) -> DataFrame:
    """Flag lines whose actual departs from the least-squares line of actual on budget in their group.

    A group is a unit, department and cost type, which has one line per month,
    so its windows are small and share one shuffle. Lines without an actual or
    with a null or zero budget are not fitted; groups with fewer than
    ``min_lines`` others have no fit. Equal budgets give a slope of 0.
    """
    group = Window.partitionBy(*GROUP)
    usable = F.col("actual").isNotNull() & (F.col("budget") != 0)
    x, y = F.when(usable, F.col("budget")), F.when(usable, F.col("actual"))
    slope = F.when(F.min(x).over(group) < F.max(x).over(group), F.covar_pop(x, y).over(group) / F.var_pop(x).over(group)).otherwise(0.0)
    fitted = classified.withColumns({"_n": F.count(x).over(group), "_slope": slope, "_x": F.avg(x).over(group), "_y": F.avg(y).over(group)})
    expected = F.when(usable & (F.col("_n") >= min_lines), F.col("_y") + F.col("_slope") * (F.col("budget") - F.col("_x")))
    fitted = fitted.withColumn("expected_actual", expected).withColumn("residual", F.col("actual") - F.col("expected_actual"))
    spread = F.when(F.col("_n") >= min_lines, F.sqrt(F.sum(F.col("residual") ** 2).over(group) / (F.col("_n") - 2)))
    size = F.abs("residual")
    return fitted.withColumn("residual_sigma", spread).select(
        *LINE,
        "budget",
        "actual",
        "expected_actual",
        "residual",
        "residual_sigma",
        F.coalesce((size > z * F.col("residual_sigma")) & (size > cent), F.lit(False)).alias("regression_flag"),
        "is_signal",
    )


def drilldown(classified: DataFrame) -> DataFrame:
    """Net variance and signals at every level from the whole company down to single months.

    One pass over the lines gives all levels: each splits the one before, and
    the columns that a level does not use are null.
    """
    levels = ["company", "unit", "department", "cost_type", "month"]
    total = lambda c: round_half_up(F.coalesce(F.sum(c), F.lit(0.0)))
    sums = classified.rollup("entity_id", "department", "cost_type", "month").agg(
        # The grouping id has a set bit for each column that is summed over, the last column lowest.
        F.get(F.array(*map(F.lit, levels)), (4 - F.bit_count(F.grouping_id()))).alias("level"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_signal").alias("signals"),
        total("budget").alias("total_budget"),
        total("actual").alias("total_actual"),
        total("variance").alias("net_variance"),
    )
    pct = round_half_up(safe_div(100 * F.col("net_variance"), F.col("total_budget")))
    return sums.filter("lines > 0").select(
        "level", "entity_id", "department", "cost_type", "month", "lines", "signals", "total_budget", "total_actual", "net_variance", pct.alias("variance_pct")
    )
