"""Keep-latest merge of updates into a persistent Parquet table keyed by business key.

The table is partitioned by a column ``_part`` that the caller chooses: the
month a row belongs to (so a daily load rewrites only the few months it
touches), split further by hash buckets of the key where months are large, so
a late row rewrites one bucket of its month. A merge:

1. finds the partitions it touches: those of the incoming rows and, when a
   key's partition can change between versions (a deal whose close month
   moved), the partitions where the stored versions of those keys live. The
   lookup reads only the key and partition columns;
2. reads only the touched partitions (the semi-join on ``_part`` prunes the
   others), keeps the latest version per key across stored and incoming rows,
   and writes them as a new version of the table. A version holds the touched
   partitions only; the table is made of the newest complete one of each. A
   touched partition left without rows (its last key moved to another month)
   gets one placeholder row marked ``_empty``; readers skip those rows.

Whole rows are shuffled once: the tasks that compare the versions of a key also
write them. A first merge has nothing to look up; later ones checkpoint the
incoming rows, so that every step sees the same slice.

"Keep the latest version" is commutative and idempotent, so slices may arrive
in any order, a slice may be applied twice, and a stopped run can be started
again. No merge changes files that are there, so a stop loses nothing and
readers see the table before or after a merge, never in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.sources.versions import VERSION, complete_versions, folders, store

PART = "_part"
# Marks a placeholder row that keeps a touched partition present in the output.
EMPTY = "_empty"


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the merged table with their helper columns, or None before the first merge."""
    newest: dict[int, str] = {}
    for version in complete_versions(spark, path):
        newest |= folders(spark, version, PART)
    if not newest:
        return None
    return spark.read.option("basePath", path).parquet(*newest.values()).drop(VERSION).filter(~F.col(EMPTY))


def month_part(month: str) -> Column:
    """yyyymm of a month column as an int partition value; 0 for rows without a month."""
    return F.coalesce((F.year(month) * 100 + F.month(month)).cast("int"), F.lit(0))


def bucket_parts(month: str, buckets: int) -> Column:
    """All partition values that :func:`bucket_part` gives to rows of a month."""
    first = month_part(month) * buckets
    return F.sequence(first, first + (buckets - 1))


def key_bucket(key: str, buckets: int, shuffle_partitions: int) -> Column:
    """Hash bucket of a key: a run of neighbouring partitions of a shuffle by that key.

    Spark joins neighbouring partitions into tasks, so each task of a merge
    holds few buckets and writes few files.
    """
    partition = F.pmod(F.hash(key), F.lit(shuffle_partitions))
    return F.floor(partition * buckets / shuffle_partitions).cast("int")


def bucket_part(month: str, key: str, buckets: int, shuffle_partitions: int) -> Column:
    """Partition value of a row by its month and a hash bucket of its key."""
    return month_part(month) * buckets + key_bucket(key, buckets, shuffle_partitions)


def keep_latest(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (put the winning direction in the columns)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_latest(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: list[str],
    order: list[Column],
    partition: Column,
    partition_follows_key: bool,
) -> None:
    """Merge ``updates`` into the table at ``path``, keeping the first row per key by ``order``.

    ``partition`` computes each row's partition value. Set ``partition_follows_key``
    when the partition depends only on the key columns, so no stored version of
    a key can sit in another partition; otherwise it should be a
    :func:`bucket_part`. A first merge without rows makes an empty table.
    """
    rows = updates.withColumns({PART: partition, EMPTY: F.lit(False)})
    stored = stored_rows(spark, path)
    if stored is not None:
        incoming = rows.checkpoint()
        touched = incoming.select(PART)
        if not partition_follows_key:
            touched = touched.unionByName(stored.join(incoming.select(*key), key, "left_semi").select(PART))
        touched = touched.distinct()
        rows = stored.join(touched, PART, "left_semi").select(*incoming.columns).unionByName(incoming)
    # All versions of a key meet in one task, and each task holds few partitions, so it writes few files.
    if partition_follows_key:
        merged = keep_latest(rows.repartitionByRange(PART, *key), [PART, *key], order)
    else:
        # Hash buckets need no ranges, for which Spark would compute all rows once more.
        merged = keep_latest(rows.repartition(*key), key, order)
    if stored is None:
        emptied = spark.range(1).select(F.lit(0).alias(PART))
    else:
        emptied = touched.join(merged.select(PART).distinct(), PART, "left_anti")
    given = {PART: F.col(PART), EMPTY: F.lit(True)}
    placeholders = emptied.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in merged.schema])
    store(merged.unionByName(placeholders), path, [PART])


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The merged table without placeholders, partition and helper columns."""
    return stored_rows(spark, path).select(*columns)
