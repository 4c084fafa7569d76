"""Joins in which a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than OFTEN are handled apart, the FREQUENT most frequent of them at most.
OFTEN = 1000
FREQUENT = 10_000


def join_values(rows: DataFrame, values: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with the one row per key of ``values``, without a task for a hot key.

    ``count`` is a column of ``values``: how many rows the key has. The values
    of the most frequent keys, at most ``FREQUENT`` rows, are broadcast, and
    their rows go to all partitions alike; any other key has at most a
    ``FREQUENT``-th of all rows. Keys are longs and not null. ``values`` is read
    twice, so it should be stored.
    """
    kept = F.struct(*[c for c in values.columns if c not in (key, count)])
    often = values.filter(F.col(count) > OFTEN).orderBy(F.desc(count), key).limit(FREQUENT)
    marked = rows.join(F.broadcast(often.select(key, kept.alias("_often"))), key, "left")
    # A hash of the row stands for a key that has its values already.
    joined = marked.withColumn("_key", F.when(F.col("_often").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))).join(
        values.select(F.col(key).alias("_key"), kept.alias("_rare")), "_key", "left"
    )
    return joined.withColumn("_value", F.coalesce("_often", "_rare")).filter("_value is not null").select(*rows.columns, "_value.*")
