"""Series of weekly invoices that fall silent.

The loads of a series form runs in which none is more than ``SILENCE`` after
the one before. The end of a run is where a silence starts. Runs can be merged
in any order and more than once with the same result, so they are all that a
stream has to remember, and there are few of them however many rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["entity_id", "region"]
SILENCE = "interval 336 hours"


def load_runs(rows: DataFrame) -> DataFrame:
    """Loads of raw invoice rows as short runs: (entity_id, region, first_load, last_load, last_week), one per series and day."""
    day = F.floor(F.unix_micros("loaded_at") / 86_400_000_000)
    return rows.groupBy(*SERIES, day.alias("day")).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"), F.max("week_start").alias("last_week")
    ).drop("day")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Join runs of a series that overlap or follow each other without a silence."""
    order = Window.partitionBy(*SERIES).orderBy("first_load", "last_load")
    before = F.max("last_load").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("first_load") > before + F.expr(SILENCE)).cast("int"), F.lit(0))
    numbered = runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SERIES, "run").agg(
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"), F.max("last_week").alias("last_week")
    ).drop("run")


def silence_alerts(runs: DataFrame) -> DataFrame:
    """One alert per silence of merged ``runs``: since when, when it was noticed, and when the series resumed.

    The latest load of any series tells the time, so a series that has stopped
    is reported without another row of its own.
    """
    clock = runs.agg(F.max("last_load")).scalar()
    order = Window.partitionBy(*SERIES).orderBy("first_load")
    ends = runs.select(
        *SERIES,
        F.col("last_load").alias("silent_since"),
        (F.col("last_load") + F.expr(SILENCE)).alias("alert_at"),
        F.lead("first_load").over(order).alias("resumed_at"),
        F.max("last_week").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_week"),
    )
    return ends.filter(F.col("resumed_at").isNotNull() | (clock > F.col("alert_at")))
