"""CRM deal cleaning: current deal versions, recognized revenue, validation and history.

A deal is extracted again whenever it changes; the extract with the latest
``extracted_at`` is current (rows tied on ``deal_id`` and ``extracted_at`` are
copies). Region, category and stage arrive with case and spacing variants and
are compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.columns import month_start, norm_text, round_half_up

WON_STAGE = "closed won"
LOST_STAGE = "closed lost"

CURRENT_COLUMNS = [
    "deal_id",
    "entity_id",
    "close_date",
    "month",
    "region",
    "category",
    "stage",
    "is_won",
    "deal_value",
    "sales_rep_id",
    "budget_target",
    "actual_revenue",
    "extracted_at",
    "notes",
]


def normalize(deals: DataFrame) -> DataFrame:
    """Trim and lower-case region, category and stage; add ``is_won``, ``month`` and recognized revenue.

    Recognized revenue is the supplied ``actual_revenue`` when present,
    otherwise the deal value of a won deal and 0 for any other deal.
    """
    out = deals.withColumns(
        {"region": norm_text("region"), "category": norm_text("category"), "stage": norm_text("stage")}
    )
    is_won = F.coalesce(F.col("stage") == F.lit(WON_STAGE), F.lit(False))
    return out.withColumns(
        {
            "is_won": is_won,
            "month": month_start("close_date"),
            "actual_revenue": F.coalesce(
                F.col("actual_revenue"), F.when(is_won, F.col("deal_value")).otherwise(F.lit(0.0))
            ),
        }
    )


def latest_extract(deals: DataFrame) -> DataFrame:
    """One row per ``deal_id``: its latest extract.

    ``row_number() = 1`` lets Spark apply a per-partition group limit before
    the shuffle, so repeated extracts are thinned map-side.
    """
    w = Window.partitionBy("deal_id").orderBy(F.col("extracted_at").desc())
    return deals.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def deals_current(deals: DataFrame) -> DataFrame:
    """Current version of each deal with normalized text, won flag, month and recognized revenue."""
    return normalize(latest_extract(deals)).select(*CURRENT_COLUMNS)


def won_deals(current: DataFrame) -> DataFrame:
    """Current deals whose normalized stage is closed won."""
    return current.filter(F.col("is_won"))


def revenue_deals(current: DataFrame) -> DataFrame:
    """Won deals that count as monthly revenue: those with a month and a region."""
    return won_deals(current).filter(
        F.col("month").isNotNull() & F.col("region").isNotNull() & (F.col("region") != "")
    )


def monthly_revenue(current: DataFrame) -> DataFrame:
    """Won-deal revenue, budgeted revenue and deal count by unit, close month and region.

    Budget counts won deals only; deals with no month or a blank region are left out.
    """
    return revenue_deals(current).groupBy("entity_id", "month", "region").agg(
        F.coalesce(F.sum("actual_revenue"), F.lit(0.0)).alias("actual_revenue"),
        F.coalesce(F.sum("budget_target"), F.lit(0.0)).alias("budget_revenue"),
        F.count(F.lit(1)).alias("deal_count"),
    )


def revenue_bridge(current: DataFrame) -> DataFrame:
    """Change of each month's won revenue against the year before, split into volume, mix and price.

    Volume is the change in deal count at the earlier mean price; mix is what
    the later categories would bring at earlier prices beyond that; price is
    the rest. A category without earlier deals is priced at the earlier mean.
    Months without deals a year earlier are left out.
    """
    known = revenue_deals(current).filter(F.col("actual_revenue").isNotNull())
    sums = known.groupBy("entity_id", "month", "category").agg(F.count(F.lit(1)).alias("n"), F.sum("actual_revenue").alias("v"))
    # Every month's sums count once as the later and once as the earlier side.
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    side = lambda *values: F.struct(*[v.alias(c) for v, c in zip(values, ("month", "n0", "v0", "n1", "v1"))])
    n, v = F.col("n"), F.col("v")
    sides = F.array(side(F.col("month"), none, nothing, n, v), side(F.add_months("month", 12), n, v, none, nothing))
    pairs = sums.select("entity_id", "category", F.inline(sides)).groupBy("entity_id", "month", "category")
    pairs = pairs.agg(*[F.sum(c).alias(c) for c in ("n0", "v0", "n1", "v1")])
    priced = F.when(F.col("n0") > 0, F.col("n1") * F.col("v0") / F.col("n0"))
    total = pairs.groupBy("entity_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("n0", "v0", "n1", "v1")],
        F.coalesce(F.sum(priced), F.lit(0.0)).alias("priced"),
        F.sum(F.when(F.col("n0") == 0, F.col("n1")).otherwise(0)).alias("new"),
    )
    mean = F.col("v0") / F.col("n0")
    at_earlier_prices = F.col("priced") + F.col("new") * mean
    return total.filter("n0 > 0 and n1 > 0").select(
        "entity_id",
        "month",
        round_half_up("v0").alias("prior_revenue"),
        round_half_up("v1").alias("revenue"),
        round_half_up((F.col("n1") - F.col("n0")) * mean).alias("volume_effect"),
        round_half_up(at_earlier_prices - F.col("n1") * mean).alias("mix_effect"),
        round_half_up(F.col("v1") - at_earlier_prices).alias("price_effect"),
    )


def failed_checks() -> Column:
    """Names of the validation checks an extract fails, in a fixed order."""
    stage = norm_text("stage")
    region = norm_text("region")
    checks = [
        ("missing_close_date", F.col("close_date").isNull()),
        ("unknown_stage", F.coalesce(~stage.isin(WON_STAGE, LOST_STAGE), F.lit(True))),
        ("missing_region", F.col("region").isNull() | (region == "")),
        ("bad_value", F.col("deal_value").isNull() | (F.col("deal_value") < 0)),
        ("missing_target", F.col("budget_target").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def quarantine(deals: DataFrame) -> DataFrame:
    """Extracts failing basic validation, with the failed checks in a fixed order."""
    failing = deals.select("deal_id", "extracted_at", failed_checks().alias("reasons")).filter(F.size("reasons") > 0)
    # Extracts equal in deal_id and extracted_at are copies; report each once.
    return failing.dropDuplicates(["deal_id", "extracted_at"])


def valid_rows(deals: DataFrame) -> DataFrame:
    """The extracts that pass every check of :func:`quarantine`, unchanged."""
    return deals.filter(F.size(failed_checks()) == 0)


def stage_funnel(current: DataFrame) -> DataFrame:
    """Won and lost deals and their values per unit, close month and category, with the win rate.

    Deals without a month or region are left out, as in :func:`monthly_revenue`,
    so the won counts of both reports agree.
    """
    placed = current.filter(F.col("month").isNotNull() & F.col("region").isNotNull() & (F.col("region") != ""))
    won, lost = F.col("stage") == WON_STAGE, F.col("stage") == LOST_STAGE
    counts = placed.filter(won | lost).groupBy("entity_id", "month", "category").agg(
        F.count_if(won).alias("won_count"),
        F.count_if(lost).alias("lost_count"),
        F.coalesce(F.sum(F.when(won, F.col("deal_value"))), F.lit(0.0)).alias("won_value"),
        F.coalesce(F.sum(F.when(lost, F.col("deal_value"))), F.lit(0.0)).alias("lost_value"),
    )
    return counts.withColumn("win_rate_pct", 100.0 * F.col("won_count") / (F.col("won_count") + F.col("lost_count")))


def version_changes(deals: DataFrame) -> DataFrame:
    """Deals extracted at two or more times: first and latest stage and value, and what changed."""
    stage = norm_text("stage")
    version = F.struct(stage.alias("stage"), F.col("deal_value").alias("value"))
    agg = deals.groupBy("deal_id").agg(
        F.first("entity_id").alias("entity_id"),
        F.count_distinct("extracted_at").alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.min_by(version, F.col("extracted_at")).alias("_first"),
        F.max_by(version, F.col("extracted_at")).alias("_last"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        "deal_id",
        "entity_id",
        "versions",
        "first_extracted_at",
        "last_extracted_at",
        F.col("_first.stage").alias("first_stage"),
        F.col("_last.stage").alias("last_stage"),
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"),
        (~F.col("_first.stage").eqNullSafe(F.col("_last.stage"))).alias("stage_changed"),
        (~F.col("_first.value").eqNullSafe(F.col("_last.value"))).alias("value_changed"),
    )


def active_reps(current: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct sales reps with a won deal per unit and month.

    A sketch grows with the reps it has seen up to 2^``precision`` registers,
    so a group of a few reps costs a few bytes in every map task and is
    counted exactly.
    """
    won = won_deals(current).filter(F.col("month").isNotNull())
    # Ids are hashed first, since sketches skip empty text.
    reps = F.hll_sketch_agg(F.xxhash64("sales_rep_id"), precision)
    return won.groupBy("entity_id", "month").agg(F.hll_sketch_estimate(reps).alias("active_reps"), F.count(F.lit(1)).alias("won_deals"))


def deal_value_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of deal value per unit and close month."""
    rows = current.filter(F.col("month").isNotNull() & F.col("deal_value").isNotNull())
    agg = rows.groupBy("entity_id", "month").agg(
        F.count(F.lit(1)).alias("n_deals"), F.percentile_approx("deal_value", [0.5, 0.9], accuracy).alias("_p")
    )
    return agg.select("entity_id", "month", "n_deals", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
