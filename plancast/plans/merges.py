"""Persistent current tables of deals and ledger lines, maintained by idempotent merges.

Loads arrive as slices (a day's extracts, a restatement batch). Applying a
slice merges it into the table keyed by the business key, keeping the later
version. Slices may come in any order and may be applied twice; after every
slice has been applied the table equals the batch "current" view of the whole
input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators import deals as D
from plancast.operators import ledger as L
from plancast.sources.merge import bucket_part, merge_latest, month_part, read_table
from plancast.sources.readers import read_source
from plancast.sources.storage import dataset_path

# Session setting: hash buckets of each close month in current-deals tables. It must not change once a table exists.
DEAL_BUCKETS = "spark.plancast.dealBuckets"


def deal_buckets(spark: SparkSession) -> int:
    """Hash buckets of each close month; 8 unless the session says otherwise."""
    return int(spark.conf.get(DEAL_BUCKETS, "8"))


def deal_order() -> list:
    """Later extract first."""
    return [F.col("extracted_at").desc()]


def ledger_order() -> list:
    """Later load first; on equal load time the raw names that sort first by code point."""
    return [F.col("loaded_at").desc(), F.col("raw_department").asc(), F.col("raw_cost_type").asc()]


def deal_rows(raw: DataFrame) -> DataFrame:
    """Deal extracts in the stored form: normalized text, won flag, month, recognized revenue."""
    return D.normalize(raw).select(*D.CURRENT_COLUMNS)


def apply_deal_slice(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Merge a slice of raw deal extracts into the current-deals table at ``path``.

    The table is partitioned by close month and a hash bucket of the deal id,
    so a late deal rewrites one bucket of its month (and, if its new version
    closes in another month, one bucket of the month it leaves). Buckets follow
    the session's number of shuffle partitions; when that changes, a late deal
    may move to another bucket of its month.
    """
    part = bucket_part("month", "deal_id", deal_buckets(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    merge_latest(spark, deal_rows(raw), path, ["deal_id"], deal_order(), part, partition_follows_key=False)


def ledger_rows(raw: DataFrame) -> DataFrame:
    """Ledger loads in the stored form: normalized names (raw spellings kept for ties), variances filled."""
    return L.fill_variances(L.normalize_names(raw)).select(*L.CURRENT_COLUMNS, "raw_department", "raw_cost_type")


def apply_ledger_slice(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Merge a slice of raw ledger loads into the current-ledger table at ``path``.

    The table is partitioned by accounting month, which is part of the line
    key, so a slice rewrites only the months it loads.
    """
    merge_latest(spark, ledger_rows(raw), path, L.LINE_KEY, ledger_order(), month_part("month"), partition_follows_key=True)


def deal_table_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the persistent current-deals table for this input."""
    return dataset_path(spark, data_dir, "current", "deal_table")


def ledger_table_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the persistent current-ledger table for this input."""
    return dataset_path(spark, data_dir, "current", "ledger_table")


def deal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of ``deal_records`` into the persistent current-deals table and return it."""
    path = deal_table_path(spark, data_dir)
    apply_deal_slice(spark, read_source(spark, data_dir, "deal_records"), path)
    return read_table(spark, path, D.CURRENT_COLUMNS)


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of ``ledger_lines`` into the persistent current-ledger table and return it."""
    path = ledger_table_path(spark, data_dir)
    apply_ledger_slice(spark, read_source(spark, data_dir, "ledger_lines"), path)
    return read_table(spark, path, L.CURRENT_COLUMNS)
