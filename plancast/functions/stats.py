"""Distribution helpers: equal-width histogram bins and the normal density."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.functions.columns import safe_div


def normal_pdf(x: Column, mu: Column, sd: Column) -> Column:
    """Normal density at ``x``; null when the deviation is null or 0."""
    z = safe_div(x - mu, sd)
    return F.when(sd > 0, F.exp(F.lit(-0.5) * z * z) / (sd * F.lit(math.sqrt(2 * math.pi))))


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``value`` in [lo, hi]; the last bin includes ``hi``.

    Values outside the range get null (dropped, not clipped); when lo == hi a
    value equal to lo falls in bin 1.
    """
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor(safe_div(value - lo, width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Settle values that land on an edge by rounding against the edges themselves.
    low_edge = lo + (guess - 1) * width
    high_edge = lo + guess * width
    settled = (
        F.when((value < low_edge) & (guess > 1), guess - 1)
        .when((value >= high_edge) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    inside = (value >= lo) & (value <= hi)
    return F.when(~inside, F.lit(None).cast("int")).when(hi == lo, F.lit(1)).otherwise(settled)


def binned_counts(
    rows: DataFrame, bounds: DataFrame, key: list[str], value: str, bins: int, counts: dict[str, Column]
) -> DataFrame:
    """Count rows per key and bin, emitting every bin 1..``bins`` (empty bins as 0).

    ``bounds`` holds one row per key with ``lo`` and ``hi``.
    """
    tagged = rows.join(bounds, key).withColumn(
        "bin", bin_index(F.col(value), F.col("lo"), F.col("hi"), bins)
    ).filter(F.col("bin").isNotNull())
    agg = tagged.groupBy(*key, "bin").agg(*[F.count_if(cond).alias(name) for name, cond in counts.items()])
    edges = bounds.select(*key, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = edges.select(
        *key,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
    )
    out = grid.join(agg, [*key, "bin"], "left")
    return out.select(
        *key, "bin", "bin_low", "bin_high", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in counts]
    )
