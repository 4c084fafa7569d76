"""Source audits: profiles, the five quality checks and load latency.

Audits only report; nothing here filters or stops a run. Each audit is one
grouped aggregate per source (partial aggregation on the map side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from plancast.functions.columns import is_missing, month_start, nan_safe, utc_date
from plancast.sources.schemas import LOAD_COLUMN, PERIOD_COLUMN

CHECKS = ["null_completeness", "no_negatives_budget", "no_negatives_actual", "no_duplicate_keys", "schema_conformance"]


def _missing(df: DataFrame, name: str) -> Column:
    return is_missing(name, df.schema[name].dataType)


def profile(source: str, df: DataFrame, period: str) -> DataFrame:
    """One row per column of ``df``: row and column counts, null-or-NaN count and the period range."""
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min(period).alias("_first"), F.max(period).alias("_last")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    )
    return wide.select(
        F.lit(source).alias("source"),
        F.inline(cells),
        F.col("_rows").alias("row_count"),
        F.lit(len(df.columns)).cast("long").alias("column_count"),
        F.col("_first").cast("date").alias("first_date"),
        F.col("_last").cast("date").alias("last_date"),
    ).select("source", "column_name", "row_count", "column_count", "null_count", "first_date", "last_date")


def source_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several sources, one row per source and column."""
    parts = [profile(name, df, PERIOD_COLUMN[name]) for name, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def scorecard(source: str, df: DataFrame) -> DataFrame:
    """The five audit results for one source, how many passed and OK/REVIEW.

    Rows are equal when all columns are (nulls equal, NaN as null); 128 hashed
    bits stand for a row, so one scan and one shuffle of digests answer every
    check, and copies combine before the shuffle.
    """
    clean = nan_safe(df)
    # The hash function skips nulls, so their places are hashed as well.
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in clean.columns])
    digest = [F.xxhash64(F.lit(seed), gaps, *clean.columns).alias(f"_h{seed}") for seed in (1, 2)]
    negative = {c: F.col(c).isNull() | (F.col(c) < 0) if c in clean.columns else F.lit(False) for c in ("budget", "actual")}
    distinct = (
        clean.select(*digest, gaps.contains("1").alias("gap"), *[bad.alias(c) for c, bad in negative.items()])
        .groupBy("_h1", "_h2", "gap", "budget", "actual")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    row = distinct.agg(
        (F.count_if("gap") == 0).alias("null_completeness"),
        (F.count_if("budget") == 0).alias("no_negatives_budget"),
        (F.count_if("actual") == 0).alias("no_negatives_actual"),
        (F.count_if(F.col("copies") > 1) == 0).alias("no_duplicate_keys"),
        (F.count(F.lit(1)) > 0).alias("schema_conformance"),
    )
    passed = reduce(lambda a, b: a + b, [F.col(c).cast("int") for c in CHECKS])
    return row.select(
        F.lit(source).alias("source"),
        *CHECKS,
        passed.cast("int").alias("checks_passed"),
        F.when(passed == len(CHECKS), F.lit("OK")).otherwise(F.lit("REVIEW")).alias("status"),
    )


def quality_scorecard(sources: dict[str, DataFrame]) -> DataFrame:
    """The five audits for each named source, one row per source."""
    return reduce(DataFrame.unionByName, [scorecard(name, df) for name, df in sources.items()])


def late_rows(source: str, df: DataFrame) -> DataFrame:
    """Per-row period month, period end and whole days from period end to the UTC load date."""
    period = PERIOD_COLUMN[source]
    load = LOAD_COLUMN[source]
    if source == "deal_records":
        end = F.date_add(F.col(period), 1)
    elif source == "invoice_weeks":
        end = F.date_add(F.col(period), 7)
    else:
        end = F.add_months(month_start(period), 1)
    return df.filter(F.col(period).isNotNull()).select(
        F.lit(source).alias("source"),
        month_start(period).alias("month"),
        F.datediff(utc_date(load), end).alias("lag_days"),
    )


def late_arrivals(sources: dict[str, DataFrame], threshold_days: int = 30) -> DataFrame:
    """Rows, late rows and the largest load lag per source and period month."""
    rows = reduce(DataFrame.unionByName, [late_rows(name, df) for name, df in sources.items()])
    return rows.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > threshold_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def nan_and_null_cells(df: DataFrame) -> list[Column]:
    """Aggregates over a raw source: NaN cells in double columns, and cells null once NaN is null."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    nan = reduce(lambda a, b: a + b, [F.count_if(F.isnan(c)) for c in doubles], F.lit(0).cast("long"))
    null = reduce(lambda a, b: a + b, [F.count_if(_missing(df, c)) for c in df.columns], F.lit(0).cast("long"))
    return [nan.alias("nan_cells"), null.alias("null_cells")]
