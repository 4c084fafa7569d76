"""ERP ledger cleaning: current lines after restatements, derived variances, audits.

A ledger line is identified by ``entity_id``, ``month`` and the normalized
(trimmed, lower-cased) ``department`` and ``cost_type``. Sources restate a line
by loading it again later; the latest ``loaded_at`` is current. When two
different raw spellings of one line are loaded at the same instant, the raw
department, then the raw cost type, that sorts first by code point wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.columns import norm_text, round_half_up, safe_div

LINE_KEY = ["entity_id", "month", "department", "cost_type"]

CURRENT_COLUMNS = [
    "entity_id",
    "month",
    "department",
    "cost_type",
    "gl_account",
    "budget",
    "actual",
    "variance",
    "variance_pct",
    "loaded_at",
]


def derived_variance(actual: str = "actual", budget: str = "budget") -> Column:
    """Actual minus budget, to 2 dp (null when either is null)."""
    return round_half_up(F.col(actual) - F.col(budget), 2)


def derived_variance_pct(actual: str = "actual", budget: str = "budget") -> Column:
    """100 * (actual - budget) / budget, to 2 dp; null for a null or zero budget."""
    return round_half_up(safe_div(F.lit(100.0) * (F.col(actual) - F.col(budget)), F.col(budget)), 2)


def fill_variances(ledger: DataFrame) -> DataFrame:
    """Keep supplied ``variance``/``variance_pct``; derive them from the amounts when null."""
    return ledger.withColumns(
        {
            "variance": F.coalesce(F.col("variance"), derived_variance()),
            "variance_pct": F.coalesce(F.col("variance_pct"), derived_variance_pct()),
        }
    )


def line_variance(ledger: DataFrame) -> DataFrame:
    """Every distinct raw ledger row (restated loads kept) with variances filled."""
    cols = [
        "entity_id",
        "month",
        "department",
        "cost_type",
        "loaded_at",
        "budget",
        "actual",
        "variance",
        "variance_pct",
    ]
    # Rows equal in unit, month, raw names and load time are copies of one load.
    distinct = ledger.dropDuplicates(["entity_id", "month", "department", "cost_type", "loaded_at"])
    return fill_variances(distinct).select(*cols)


def normalize_names(ledger: DataFrame) -> DataFrame:
    """Add ``raw_department``/``raw_cost_type`` and normalize the two name columns."""
    return ledger.withColumns(
        {
            "raw_department": F.col("department"),
            "raw_cost_type": F.col("cost_type"),
            "department": norm_text("department"),
            "cost_type": norm_text("cost_type"),
        }
    )


def latest_load(ledger: DataFrame) -> DataFrame:
    """One row per normalized line: the latest load, ties broken by raw names.

    The filter on ``row_number() = 1`` lets Spark insert a per-partition group
    limit before the shuffle, so restated copies are thinned map-side.
    """
    normalized = normalize_names(ledger)
    w = Window.partitionBy(*LINE_KEY).orderBy(
        F.col("loaded_at").desc(), F.col("raw_department").asc(), F.col("raw_cost_type").asc()
    )
    return (
        normalized.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "raw_department", "raw_cost_type")
    )


def first_and_latest(ledger: DataFrame) -> DataFrame:
    """Each line's earliest and latest load, as the structs ``first`` and ``latest``.

    Both are found in one pass; of loads at the same time, the raw names that
    sort first win, as in :func:`latest_load`.
    """
    names = [F.col("raw_department"), F.col("raw_cost_type")]
    load = F.struct("gl_account", "budget", "actual", "variance", "variance_pct", "loaded_at")
    return normalize_names(ledger).groupBy(*LINE_KEY).agg(
        F.min_by(load, F.struct("loaded_at", *names)).alias("first"),
        F.min_by(load, F.struct(-F.unix_micros("loaded_at"), *names)).alias("latest"),
    )


def ledger_current(ledger: DataFrame) -> DataFrame:
    """Current version of each ledger line with normalized names and filled variances."""
    return fill_variances(latest_load(ledger)).select(*CURRENT_COLUMNS)


def variance_reconciliation(ledger: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Current lines whose supplied variance or percent disagrees with the amounts."""
    current = latest_load(ledger).withColumns(
        {"derived_variance": derived_variance(), "derived_variance_pct": derived_variance_pct()}
    )
    diff_v = F.col("variance") - F.col("derived_variance")
    diff_p = F.col("variance_pct") - F.col("derived_variance_pct")
    return current.select(
        *LINE_KEY,
        "variance",
        "derived_variance",
        diff_v.alias("diff_variance"),
        "variance_pct",
        "derived_variance_pct",
        diff_p.alias("diff_variance_pct"),
    ).filter((F.abs(F.col("diff_variance")) > tolerance) | (F.abs(F.col("diff_variance_pct")) > tolerance))


def restatements(ledger: DataFrame) -> DataFrame:
    """Lines loaded at two or more distinct times, with first and latest actual amounts."""
    normalized = normalize_names(ledger)
    # Order of loads: earliest first; on equal load time the raw names that sort first win.
    first_order = F.struct(F.col("loaded_at"), F.col("raw_department"), F.col("raw_cost_type"))
    last_order = F.struct(
        (-F.unix_micros("loaded_at")).alias("neg_loaded"), F.col("raw_department"), F.col("raw_cost_type")
    )
    grouped = normalized.groupBy(*LINE_KEY).agg(
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(F.struct(F.col("actual").alias("v")), first_order)["v"].alias("first_actual"),
        F.min_by(F.struct(F.col("actual").alias("v")), last_order)["v"].alias("last_actual"),
    )
    return grouped.filter(F.col("loads") >= 2).withColumn(
        "actual_change", F.col("last_actual") - F.col("first_actual")
    )


def quarantine(ledger: DataFrame) -> DataFrame:
    """Raw rows whose amounts are missing or negative, with the failed checks in order."""
    checks = [
        ("null_budget", F.col("budget").isNull()),
        ("null_actual", F.col("actual").isNull()),
        ("negative_budget", F.col("budget") < 0),
        ("negative_actual", F.col("actual") < 0),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    key = ["entity_id", "month", "department", "cost_type", "loaded_at"]
    failing = ledger.select(*key, reasons.alias("reasons")).filter(F.size("reasons") > 0)
    return failing.dropDuplicates(key)


def valid_rows(ledger: DataFrame) -> DataFrame:
    """Raw rows that pass every amount check of :func:`quarantine`, unchanged."""
    return ledger.filter(
        F.col("budget").isNotNull() & F.col("actual").isNotNull() & (F.col("budget") >= 0) & (F.col("actual") >= 0)
    )


def account_code(department: Column, cost_type: Column, low: int = 1000, high: int = 9999) -> Column:
    """Stable 'GL-nnnn' code of a department and cost type pair (codes may collide)."""
    span = high - low + 1
    return F.concat(F.lit("GL-"), (F.pmod(F.xxhash64(department, cost_type), F.lit(span)) + low).cast("string"))


def account_codes(ledger: DataFrame) -> DataFrame:
    """Derived code per normalized pair, next to the codes the ledger carries for it."""
    pairs = ledger.select(
        norm_text("department").alias("department"), norm_text("cost_type").alias("cost_type"), "gl_account"
    )
    return (
        pairs.groupBy("department", "cost_type")
        .agg(F.array_sort(F.collect_set("gl_account")).alias("supplied_accounts"))
        .select(
            "department",
            "cost_type",
            account_code(F.col("department"), F.col("cost_type")).alias("derived_account"),
            "supplied_accounts",
        )
    )
