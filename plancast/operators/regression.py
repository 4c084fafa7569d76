"""Per-series linear models for weekly revenue and total cost.

* Standardization: per-series mean and population deviation of each feature
  over *all* feature rows (holdout included, as the planning model does),
  scale 1 for a constant feature. Plain grouped aggregates.
* Fit: minimum-norm least squares on training-centred standardized features,
  singular values below 1e-10 of the largest treated as zero, intercept
  recovered from the training means. One call of ``applyInPandas`` per series
  solves both targets (and, in a backtest, all folds). A series is bounded by
  the fixed calendar span (at most a few hundred weeks x 12 features), so a
  group is always small; Spark shuffles and spreads the series.
* Prediction and accuracy measures are Spark column expressions.

The features include the current week's revenue means and invoice count, so
holdout accuracy is *not* an out-of-sample error.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.columns import safe_div
from plancast.operators.invoices import FEATURES, SERIES

TARGETS = ("gross_revenue", "total_cost")
RCOND = 1e-10
MIN_FEATURE_ROWS = 13
HOLDOUT = 4


def _z(feature: str) -> str:
    return f"z_{feature}"


def fitted(target: str) -> str:
    """Column that holds a target's fitted values."""
    return f"{target}_fit"


def terms(target: str) -> str:
    """Column of a model row that holds a target's intercept and coefficients."""
    return f"{target}_terms"


def sigma(target: str) -> str:
    """Column of a model row that holds the sample deviation of a target's training residuals."""
    return f"{target}_sigma"


def scaler_stats(feats: DataFrame, features=FEATURES) -> DataFrame:
    """Wide per-series stats: ``<f>_mean`` and ``<f>_scale`` (population deviation, 1 when 0)."""
    aggs = []
    for f in features:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"{f}_mean"))
        aggs.append(F.stddev_pop(F.col(f).cast("double")).alias(f"{f}_sd"))
    stats = feats.groupBy(*SERIES).agg(*aggs)
    return stats.select(
        *SERIES,
        *[
            x
            for f in features
            for x in (
                F.col(f"{f}_mean"),
                F.when(F.col(f"{f}_sd") == 0, F.lit(1.0)).otherwise(F.col(f"{f}_sd")).alias(f"{f}_scale"),
            )
        ],
    )


def scaler_long(stats: DataFrame, features=FEATURES) -> DataFrame:
    """One row per series and feature: ``feature_mean`` and ``feature_scale``."""
    cells = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}_mean").alias("feature_mean"),
                F.col(f"{f}_scale").alias("feature_scale"),
            )
            for f in features
        ]
    )
    return stats.select(*SERIES, F.inline(cells))


def standardize(rows: DataFrame, stats: DataFrame, features=FEATURES) -> DataFrame:
    """Add ``z_<f>`` = (value - mean) / scale using the series' stats (also for future rows)."""
    joined = rows.join(stats, SERIES, "inner")
    z = {_z(f): (F.col(f).cast("double") - F.col(f"{f}_mean")) / F.col(f"{f}_scale") for f in features}
    drop = [c for f in features for c in (f"{f}_mean", f"{f}_scale")]
    return joined.withColumns(z).drop(*drop)


def _least_squares(rcond: float):
    """A solver that pickles by value, so executors need nothing beyond NumPy and pandas."""

    def solve(z: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Intercepts (first row) and coefficients of every column of ``y``."""
        b = np.linalg.lstsq(z - z.mean(axis=0), y - y.mean(axis=0), rcond=rcond)[0]
        return np.vstack([y.mean(axis=0) - z.mean(axis=0) @ b, b])

    return solve


def _key_fields(df: DataFrame) -> list[str]:
    return [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*SERIES).schema.fields]


def fit(standardized: DataFrame, features=FEATURES, targets=TARGETS, rcond: float = RCOND) -> DataFrame:
    """Fit every target of each series on its rows with ``is_train``.

    Returns one row per series: ``n_train`` and, for each target, the array
    ``<target>_terms`` (intercept, then coefficients of the standardized
    features) and ``<target>_sigma``, the sample deviation of the training
    residuals (null below two rows). Series without training rows get no model.
    """
    zcols, targets, solve = [_z(f) for f in features], list(targets), _least_squares(rcond)
    fields = [*_key_fields(standardized), "n_train long"]
    for t in targets:
        fields += [f"{terms(t)} array<double>", f"{sigma(t)} double"]
    names = [f.split(" ")[0] for f in fields]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        z, y = rows[zcols].to_numpy(dtype=float), rows[targets].to_numpy(dtype=float)
        b = solve(z, y)
        spread = (y - b[0] - z @ b[1:]).std(axis=0, ddof=1) if len(y) > 1 else [None] * len(targets)
        return pd.DataFrame([[*key, len(y), *(v for k in range(len(targets)) for v in (b[:, k], spread[k]))]], columns=names)

    train = standardized.filter("is_train").select(*SERIES, *zcols, *targets)
    return train.groupBy(*SERIES).applyInPandas(run, ", ".join(fields))


def model_terms(models: DataFrame, features=FEATURES, targets=TARGETS) -> DataFrame:
    """Long form: one row per series, target and term ('intercept' or a feature) with its coefficient."""
    cells = [
        F.struct(F.lit(t).alias("target"), F.lit(name).alias("term"), F.col(terms(t))[k].alias("coefficient"))
        for t in targets
        for k, name in enumerate(["intercept", *features])
    ]
    return models.select(*SERIES, F.inline(F.array(*cells)), "n_train")


def residual_sigma(models: DataFrame, targets=TARGETS) -> DataFrame:
    """Sample deviation of the training residuals, one row per series and target."""
    cells = [F.struct(F.lit(t).alias("target"), F.col(sigma(t)).alias("sigma")) for t in targets]
    return models.select(*SERIES, F.inline(F.array(*cells)))


def predict(standardized: DataFrame, models: DataFrame, features=FEATURES, targets=TARGETS) -> DataFrame:
    """Add ``<target>_fit`` for every target; rows of series without a model are dropped."""
    joined = standardized.join(models.select(*SERIES, *[terms(t) for t in targets]), SERIES)
    out = {}
    for t in targets:
        b = F.col(terms(t))
        out[fitted(t)] = reduce(lambda total, k: total + b[k + 1] * F.col(_z(features[k])), range(len(features)), b[0])
    return joined.withColumns(out).drop(*[terms(t) for t in targets])


def accuracy(scored: DataFrame, group: list[str], targets=TARGETS) -> DataFrame:
    """MAE, RMSE, R^2 (about the rows' own mean) and MAPE (skipping zero actuals) per group and target."""
    cells = []
    for t in targets:
        e = F.col(t) - F.col(fitted(t))
        spread = F.var_pop(t) * F.count(t)
        cells.append(
            F.struct(
                F.lit(t).alias("target"),
                F.count(F.lit(1)).alias("n_test"),
                F.avg(F.abs(e)).alias("mae"),
                F.sqrt(F.avg(e * e)).alias("rmse"),
                F.when(spread > 0, 1.0 - F.sum(e * e) / spread).alias("r2"),
                (100.0 * F.avg(F.abs(safe_div(e, F.col(t))))).alias("mape"),
            )
        )
    return scored.groupBy(*group).agg(F.array(*cells).alias("_cells")).select(*group, F.inline("_cells"))


def with_split(feats: DataFrame, holdout: int = HOLDOUT, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Feature rows of modellable series with ``is_test``/``is_train`` and their row count ``n_rows``."""
    w_desc = Window.partitionBy(*SERIES).orderBy(F.col("week_start").desc())
    w_all = Window.partitionBy(*SERIES)
    out = feats.withColumns({"_k": F.row_number().over(w_desc), "n_rows": F.count(F.lit(1)).over(w_all)})
    out = out.withColumns({"is_test": F.col("_k") <= holdout, "is_train": F.col("_k") > holdout}).drop("_k")
    return out.filter(F.col("n_rows") >= min_rows)


def backtest(
    standardized: DataFrame, folds: int = 5, min_rows: int = MIN_FEATURE_ROWS, features=FEATURES, targets=TARGETS, rcond: float = RCOND
) -> DataFrame:
    """Fitted values of expanding-window folds: every tested row with its ``fold`` and ``n_train``.

    With n rows and t = n // (folds + 1), fold k tests rows [s, s + t) with
    s = n - (folds + 1 - k) * t and trains on every row before s. Each series
    is read once, whatever the number of folds; series with fewer than
    ``min_rows`` rows, or with t = 0, have none.
    """
    zcols, targets, solve = [_z(f) for f in features], list(targets), _least_squares(rcond)
    fields = [*_key_fields(standardized), "fold int", "n_train long", *[f"{t} double" for t in targets], *[f"{fitted(t)} double" for t in targets]]
    names = [f.split(" ")[0] for f in fields]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start")
        z, y = rows[zcols].to_numpy(dtype=float), rows[targets].to_numpy(dtype=float)
        size = len(y) // (folds + 1) if len(y) >= min_rows else 0
        out = []
        for fold in range(1, folds + 1) if size else ():
            start = len(y) - (folds + 1 - fold) * size
            b = solve(z[:start], y[:start])
            test = slice(start, start + size)
            out += [[*key, fold, start, *actual, *fit] for actual, fit in zip(y[test], b[0] + z[test] @ b[1:])]
        return pd.DataFrame(out, columns=names)

    return standardized.select(*SERIES, "week_start", *zcols, *targets).groupBy(*SERIES).applyInPandas(run, ", ".join(fields))


def importance(models: DataFrame, target: str = "gross_revenue", features=FEATURES) -> DataFrame:
    """Absolute standardized coefficients per series, ranked ascending, flagged above the median."""
    long = model_terms(models, features, [target]).filter(F.col("term") != "intercept")
    long = long.select(*SERIES, F.col("term").alias("feature"), F.abs("coefficient").alias("importance"))
    w_rank = Window.partitionBy(*SERIES).orderBy(F.col("importance"), F.col("feature"))
    w_all = Window.partitionBy(*SERIES)
    return long.select(
        *SERIES,
        "feature",
        "importance",
        F.row_number().over(w_rank).cast("int").alias("rank"),
        (F.col("importance") > F.percentile(F.col("importance"), F.lit(0.5)).over(w_all)).alias("above_median"),
    )
