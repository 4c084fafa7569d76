"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_ROWS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id: rows (id, component), the smallest id reachable.

    ``links`` holds pairs (a, b) of long ids; direction, repeats and self
    links do not matter, links with a null end are ignored, and an empty table
    gives an empty result. Each step points every neighbour at the smallest id
    next to it (first among larger, then among smaller neighbours), so long
    chains halve instead of moving one step at a time. Minima are aggregated
    before they are shuffled, and every step is checkpointed in as many files
    as its rows need.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .checkpoint()
    )
    seen, files = None, 1 + edges.count() // FILE_ROWS
    while True:
        # Links that fit one file stay in one partition throughout, so grouping them needs no shuffle.
        edges = edges.coalesce(files)
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(files)
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        # The nearest neighbour itself becomes the neighbour of u.
        small = large.join(nearest, "u").select(F.when(F.col("v") != F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v")).coalesce(files)
        edges = small.distinct().coalesce(files).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, files = state, 1 + state[0] // FILE_ROWS
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
