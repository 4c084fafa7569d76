"""The ledger as it was known at earlier times, and what that says about recent months.

Every load of a line is a version that is current until the line is loaded
again. Totals at past month ends follow from those spans, and how earlier
months moved as they aged gives an estimate of what recent ones will come to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.columns import month_start, round_half_up, utc_date
from plancast.operators.ledger import LINE_KEY, fill_variances, normalize_names
from plancast.operators.periods import calendar_spine

AMOUNTS = ["budget", "actual", "variance"]


def line_versions(ledger: DataFrame) -> DataFrame:
    """Every version of every line with the time from which and until which it was current.

    ``valid_to`` is null for the current version. Of loads at the same time
    the raw names that sort first win, as in the current ledger; the others,
    and copies, were never current and are left out.
    """
    versions = Window.partitionBy(*LINE_KEY).orderBy("loaded_at", F.desc("raw_department"), F.desc("raw_cost_type"))
    spans = fill_variances(normalize_names(ledger)).withColumn("valid_to", F.lead("loaded_at").over(versions))
    return spans.filter("valid_to is null or valid_to > loaded_at").select(
        *LINE_KEY, "gl_account", "budget", "actual", "variance", "variance_pct", F.col("loaded_at").alias("valid_from"), "valid_to"
    )


def totals_as_of(versions: DataFrame) -> DataFrame:
    """Known lines and their totals per unit and accounting month at the end of every calendar month (UTC).

    A version adds its amounts at the first month end that it was current and
    takes them back when another is, so lines are not repeated for each month
    end. Sums over those changes give the totals.
    """
    since, until = month_start(utc_date("valid_from")), month_start(utc_date("valid_to"))
    change = lambda at, sign: F.struct(at.alias("since"), F.lit(sign).alias("lines"), *[(sign * F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in AMOUNTS])
    changes = versions.filter(until.isNull() | (until > since)).select("entity_id", "month", F.inline(F.array(change(since, 1), change(until, -1))))
    changes = changes.filter("since is not null").groupBy("entity_id", "month", "since").agg(*[F.sum(c).alias(c) for c in ("lines", *AMOUNTS)])
    # From here on a unit has at most one row per pair of months.
    history = Window.partitionBy("entity_id", "month").orderBy("since")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    last = F.max("since").over(Window.partitionBy("entity_id"))
    steps = changes.select(
        "entity_id", "month", "since", *[F.sum(c).over(so_far).alias(c) for c in ("lines", *AMOUNTS)],
        F.coalesce(F.add_months(F.lead("since").over(history), -1), last).alias("until"),
    )
    return calendar_spine(steps, "since", "until", "month", name="at").select(
        "entity_id",
        F.last_day("at").alias("as_of"),
        "month",
        "lines",
        *[round_half_up(c).alias(f"total_{c}") for c in AMOUNTS],
    )


def month_age(month: str | Column, as_of: str | Column) -> Column:
    """Calendar months from an accounting month to a month end."""
    return F.months_between(month_start(as_of), month).cast("int")


def restatement_triangle(totals: DataFrame, final: DataFrame) -> DataFrame:
    """What every month was expected to cost in the end, at every past month end.

    ``totals`` are those of :func:`totals_as_of`, ``final`` has ``total_actual``
    per unit and month today. The factor of age k is the cost of a unit's
    months at age k + 1 over that at age k, for all months that had reached
    k + 1 by then. A month's cost so far is multiplied by the factors of its
    own and all higher ages. Nothing loaded later has a part in an estimate.
    """
    rows = totals.select("entity_id", "as_of", "month", month_age("month", "as_of").alias("age"), F.col("total_actual").alias("known_cost")).filter("age >= 1")
    aging = Window.partitionBy("entity_id", "month").orderBy("as_of")
    # Once known, a month has a row at every month end, so the row before is one month younger.
    pairs = rows.select("entity_id", "as_of", (F.col("age") - 1).alias("age"), F.lag("known_cost").over(aging).alias("younger"), F.col("known_cost").alias("older"))
    seen = Window.partitionBy("entity_id", "age").orderBy("as_of")
    so_far = seen.rowsBetween(Window.unboundedPreceding, 0)
    older, younger = F.sum("older").over(so_far), F.sum("younger").over(so_far)
    factors = pairs.filter("younger is not null").select(
        "entity_id", "age", F.col("as_of").alias("since"), F.lead("as_of").over(seen).alias("until"),
        F.when(younger != 0, older / younger).otherwise(1.0).alias("factor"),
    )
    ends = rows.select("entity_id", "as_of").distinct()
    held = (F.col("as_of") >= F.col("since")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))
    # One list per unit and month end, with a factor for each age at most.
    lists = ends.join(factors, "entity_id").filter(held).groupBy("entity_id", "as_of").agg(F.sort_array(F.collect_list(F.struct("age", "factor"))).alias("factors"))
    own = F.filter(F.coalesce("factors", F.array()), lambda f: f["age"] >= F.col("age"))
    return (
        rows.join(lists, ["entity_id", "as_of"], "left")
        .join(final.select("entity_id", "month", F.col("total_actual").alias("final_cost")), ["entity_id", "month"], "left")
        .select("entity_id", "as_of", "month", "age", "known_cost", F.aggregate(own, F.col("known_cost"), lambda cost, f: cost * f["factor"]).alias("expected_cost"), "final_cost")
    )
