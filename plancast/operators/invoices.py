"""Weekly invoice series: gap-free grid, interpolation and model features.

A series is one ``entity_id`` and ``region``; its length is bounded by the
fixed calendar span, so every per-series window is small. Copies of a series
week are dropped first (a ``row_number() = 1`` window that Spark limits
map-side, so even a week copied many times never reaches one task in bulk);
the distinct weeks are then hash-partitioned by series once, and every later
window (grid generation, interpolation, lags, rolling means) reuses that
partitioning.

Missing weeks are generated from the gap to the next present week
(``lead`` + ``sequence``), not with a calendar join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import calendar_columns, cyclical_columns, quarter_label
from plancast.functions.columns import round_half_up

SERIES = ["entity_id", "region"]
MEASURES = ["invoice_count", "gross_revenue", "cogs", "opex", "total_cost", "gross_margin"]

# The twelve regression features, in model order.
FEATURES = (
    "week_trend",
    "invoice_count",
    "invoice_ma4",
    "revenue_lag1",
    "revenue_lag4",
    "revenue_ma4",
    "revenue_ma13",
    "sin_week",
    "cos_week",
    "is_q4",
    "is_q1",
    "quarter",
)

FEATURE_COLUMNS = [
    "entity_id",
    "region",
    "week_start",
    "invoice_count",
    "gross_revenue",
    "cogs",
    "opex",
    "total_cost",
    "gross_margin",
    "week_num",
    "month",
    "quarter",
    "year",
    "is_q4",
    "is_q1",
    "week_trend",
    "revenue_lag1",
    "revenue_lag4",
    "revenue_ma4",
    "revenue_ma13",
    "cost_lag1",
    "invoice_ma4",
    "sin_week",
    "cos_week",
]


def series_window() -> Window:
    """Rows of one weekly series (unit and region) in week order."""
    return Window.partitionBy(*SERIES).orderBy("week_start")


def by_series(weeks: DataFrame) -> DataFrame:
    """Hash-partition distinct weeks by series; later per-series windows reuse this partitioning."""
    return weeks.repartition(*SERIES)


def distinct_weeks(invoices: DataFrame) -> DataFrame:
    """One row per series week (rows equal in unit, region and week are copies)."""
    w = Window.partitionBy(*SERIES, "week_start").orderBy(F.col("loaded_at").desc())
    return invoices.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def fill_measures(invoices: DataFrame) -> DataFrame:
    """Derive ``total_cost`` (cogs + opex) and ``gross_margin`` (revenue - cogs) only where empty."""
    return invoices.withColumns(
        {
            "total_cost": F.coalesce(F.col("total_cost"), round_half_up(F.col("cogs") + F.col("opex"), 2)),
            "gross_margin": F.coalesce(
                F.col("gross_margin"), round_half_up(F.col("gross_revenue") - F.col("cogs"), 2)
            ),
        }
    )


def invoice_measures(invoices: DataFrame) -> DataFrame:
    """Distinct weekly rows with total cost and gross margin filled where the source left them empty."""
    return fill_measures(distinct_weeks(invoices)).select(*SERIES, "week_start", *MEASURES)


def cost_reconciliation(invoices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Weeks whose supplied total cost or gross margin disagrees with its inputs."""
    rows = distinct_weeks(invoices).withColumns(
        {
            "expected_total_cost": round_half_up(F.col("cogs") + F.col("opex"), 2),
            "expected_gross_margin": round_half_up(F.col("gross_revenue") - F.col("cogs"), 2),
        }
    )

    def ok(supplied: str, expected: str) -> Column:
        bad = F.abs(F.col(supplied) - F.col(expected)) > tolerance
        return ~F.coalesce(bad, F.lit(False))

    rows = rows.withColumns(
        {
            "total_cost_ok": ok("total_cost", "expected_total_cost"),
            "gross_margin_ok": ok("gross_margin", "expected_gross_margin"),
        }
    )
    return rows.filter(~F.col("total_cost_ok") | ~F.col("gross_margin_ok")).select(
        *SERIES,
        "week_start",
        "total_cost",
        "expected_total_cost",
        "total_cost_ok",
        "gross_margin",
        "expected_gross_margin",
        "gross_margin_ok",
    )


def week_grid(weeks: DataFrame) -> DataFrame:
    """Expand distinct series weeks into every Monday from first to last week of each series.

    Each present row emits itself plus the absent weeks up to the next
    present row; absent weeks carry ``present = false`` and null measures.
    Adds ``week_trend``, the 0-based grid position.
    """
    nxt = F.lead("week_start").over(series_window())
    weeks = weeks.withColumn("_last", F.coalesce(F.date_sub(nxt, 7), F.col("week_start")))
    last = F.col("_last")
    expanded = weeks.select(
        *SERIES,
        *MEASURES,
        F.posexplode(F.sequence(F.col("week_start"), last, F.expr("INTERVAL 7 DAYS"))).alias("_pos", "_week"),
    )
    present = F.col("_pos") == 0
    grid = expanded.select(
        *SERIES,
        F.col("_week").alias("week_start"),
        present.alias("present"),
        *[F.when(present, F.col(m)).alias(m) for m in MEASURES],
    )
    return grid.withColumn("week_trend", (F.row_number().over(series_window()) - 1).cast("int"))


def invoice_week_grid(invoices: DataFrame) -> DataFrame:
    """Every Monday of each series from its first to last week, marking weeks that never arrived."""
    return week_grid(by_series(distinct_weeks(invoices))).select(*SERIES, "week_start", "present", *MEASURES)


def _known(value: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(F.col("week_trend").alias("i"), F.col(value).alias("v")))


def interpolate(grid: DataFrame, value: str) -> Column:
    """Linear interpolation of ``value`` over grid position (``week_trend``).

    Between known points (i0, v0) and (i1, v1): v0 + (v1 - v0) * (i - i0) / (i1 - i0);
    after the last known point the last value repeats; before the first it stays null.
    The next known point comes from a descending running frame, which stays
    linear, rather than a frame to ``unboundedFollowing``.
    """
    asc = Window.partitionBy(*SERIES).orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(*SERIES).orderBy(F.col("week_start").desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(_known(value), ignorenulls=True).over(asc)
    nxt = F.last(_known(value), ignorenulls=True).over(desc)
    i = F.col("week_trend")
    between = prev["v"] + (nxt["v"] - prev["v"]) * (i - prev["i"]) / (nxt["i"] - prev["i"])
    return (
        F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
        .when(prev.isNull(), F.lit(None).cast("double"))
        .when(nxt.isNull(), prev["v"].cast("double"))
        .otherwise(between)
    )


def fill_gaps(grid: DataFrame) -> DataFrame:
    """Interpolate revenue and invoice count (count rounded half to even) and flag filled cells."""
    filled = grid.withColumns(
        {"_rev": interpolate(grid, "gross_revenue"), "_cnt": interpolate(grid, "invoice_count")}
    )
    return filled.withColumns(
        {
            "revenue_filled": F.col("gross_revenue").isNull() & F.col("_rev").isNotNull(),
            "count_filled": F.col("invoice_count").isNull() & F.col("_cnt").isNotNull(),
            "gross_revenue": F.col("_rev"),
            "invoice_count": F.bround(F.col("_cnt"), 0).cast("long"),
        }
    ).drop("_rev", "_cnt")


def interpolate_invoice_gaps(invoices: DataFrame) -> DataFrame:
    """Revenue and invoice counts of the weekly grid with gaps filled by position."""
    grid = week_grid(by_series(distinct_weeks(invoices)))
    return fill_gaps(grid).select(
        *SERIES, "week_start", "invoice_count", "gross_revenue", "count_filled", "revenue_filled"
    )


def week_calendar(weeks: DataFrame) -> DataFrame:
    """Calendar, seasonal and label features of each distinct week start."""
    distinct = weeks.select("week_start").distinct()
    cal = distinct.withColumns(calendar_columns(F.col("week_start")))
    cal = cal.withColumns(cyclical_columns(F.col("week_num")))
    return cal.select(
        "week_start",
        "week_num",
        "month",
        "quarter",
        "year",
        "is_q4",
        "is_q1",
        "sin_week",
        "cos_week",
        quarter_label(F.col("week_start")).alias("quarter_label"),
        F.date_format("week_start", "yyyy-MM").alias("month_label"),
        F.date_format("week_start", "MMM").alias("month_abbr"),
    )


def _full_mean(c: str, n: int) -> Column:
    """Mean over the ``n`` rows ending at the current one; null unless all ``n`` are present."""
    frame = series_window().rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame))


def features(invoices: DataFrame) -> DataFrame:
    """Per-series features: fill measures, interpolate, calendar, trend, lags and full rolling means.

    Rows with a null in any output column (warm-up weeks, gaps that cannot be
    filled) are dropped at the end.
    """
    return week_features(distinct_weeks(invoices))


def week_features(weeks: DataFrame) -> DataFrame:
    """:func:`features` of series whose weeks are distinct already."""
    grid = week_grid(fill_measures(by_series(weeks)))
    filled = fill_gaps(grid)
    cal = filled.withColumns(calendar_columns(F.col("week_start")))
    cal = cal.withColumns(cyclical_columns(F.col("week_num")))
    w = series_window()
    feats = cal.withColumns(
        {
            "revenue_lag1": F.lag("gross_revenue", 1).over(w),
            "revenue_lag4": F.lag("gross_revenue", 4).over(w),
            "cost_lag1": F.lag("total_cost", 1).over(w),
            "revenue_ma4": _full_mean("gross_revenue", 4),
            "revenue_ma13": _full_mean("gross_revenue", 13),
            "invoice_ma4": _full_mean("invoice_count", 4),
        }
    )
    return feats.select(*FEATURE_COLUMNS).dropna(how="any")


def margin_band(feats: DataFrame, n: int = 13) -> DataFrame:
    """Rolling mean and sample deviation of gross margin over ``n`` feature rows, band around each week."""
    frame = series_window().rowsBetween(1 - n, 0)
    full = F.count(F.col("gross_margin")).over(frame) == n
    mean = F.when(full, F.avg("gross_margin").over(frame))
    sd = F.when(full, F.stddev_samp("gross_margin").over(frame))
    return feats.select(
        *SERIES,
        "week_start",
        "gross_margin",
        mean.alias("margin_ma13"),
        sd.alias("margin_sd13"),
        (F.col("gross_margin") - sd).alias("band_lower"),
        (F.col("gross_margin") + sd).alias("band_upper"),
    )


def holdout_split(feats: DataFrame, holdout: int = 4) -> DataFrame:
    """Add ``is_test``: the ``holdout`` latest feature rows of each series (all rows of a short series)."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("week_start").desc())
    return feats.withColumn("is_test", F.row_number().over(w) <= holdout)


def series_tail(feats: DataFrame, min_rows: int = 13) -> DataFrame:
    """Last observed state of each series with at least ``min_rows`` feature rows."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("week_start").desc())
    ranked = feats.withColumn("_k", F.row_number().over(w))
    y = F.col("gross_revenue")
    k = F.col("_k")
    agg = ranked.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(k == 1, F.col("week_start"))).alias("last_week_start"),
        F.max(F.when(k == 1, F.col("week_trend"))).alias("last_trend"),
        F.max(F.when(k == 1, F.col("invoice_count"))).alias("last_invoice_count"),
        F.max(F.when(k == 1, F.col("invoice_ma4"))).alias("last_invoice_ma4"),
        F.max(F.when(k == 1, y)).alias("rev_last"),
        F.max(F.when(k == 4, y)).alias("rev_4th_last"),
        F.max(F.when(k == 13, y)).alias("rev_13th_last"),
        F.avg(F.when(k <= 4, y)).alias("mean_last4"),
        F.avg(F.when(k <= 13, y)).alias("mean_last13"),
    )
    return agg.filter(F.col("_n") >= min_rows).drop("_n")


def quarterly_cost_means(feats: DataFrame) -> DataFrame:
    """Mean weekly COGS, opex and gross margin per series and calendar quarter, in thousands."""
    return (
        feats.withColumn("quarter_label", quarter_label(F.col("week_start")))
        .groupBy(*SERIES, "quarter_label")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            (F.avg("cogs") / 1000.0).alias("cogs_k"),
            (F.avg("opex") / 1000.0).alias("opex_k"),
            (F.avg("gross_margin") / 1000.0).alias("margin_k"),
        )
    )


def series_coverage(invoices: DataFrame, feats: DataFrame, min_rows: int = 13) -> DataFrame:
    """Length and completeness of every series and whether it can be modelled."""
    present = invoices.groupBy(*SERIES).agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_distinct("week_start").alias("present_weeks"),
        F.count_distinct(F.when(F.col("gross_revenue").isNull(), F.col("week_start"))).alias("null_revenue_weeks"),
    )
    rows = feats.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("feature_rows"))
    out = present.join(rows, SERIES, "left").withColumn(
        "feature_rows", F.coalesce(F.col("feature_rows"), F.lit(0)).cast("long")
    )
    grid_weeks = (F.datediff(F.col("last_week"), F.col("first_week")) / 7).cast("long") + 1
    return out.select(
        *SERIES,
        "first_week",
        "last_week",
        grid_weeks.alias("grid_weeks"),
        "present_weeks",
        (grid_weeks - F.col("present_weeks")).alias("missing_weeks"),
        "null_revenue_weeks",
        "feature_rows",
        (F.col("feature_rows") >= min_rows).alias("forecastable"),
    )
