"""Structured Streaming jobs over the raw planning sources.

Sources are read as unbounded file streams under their declared schemas.
Nothing is dropped for lateness: no watermark bounds the state, because a
restated ledger line or a re-extracted deal can arrive months after its
period. Progress lives in a checkpoint folder under the session's shared
folder, so a restarted query resumes where it stopped; every sink write is
either idempotent (keep-latest merges, recomputed totals) or exactly-once
(the file sink's commit log), so a replayed micro-batch changes nothing.

``trigger(availableNow=True)`` drains what is available and stops, which
suits scheduled runs; pass another trigger for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.columns import nan_safe
from plancast.operators import deals as D
from plancast.operators import ledger as L
from plancast.operators.silence import load_runs, merge_runs, silence_alerts
from plancast.plans.merges import apply_deal_slice, apply_ledger_slice, deal_buckets, deal_rows
from plancast.sources.merge import PART, bucket_parts, read_table, stored_rows
from plancast.sources.readers import source_path
from plancast.sources.schemas import INVOICE_WEEKS, SOURCES
from plancast.sources.storage import dataset_path
from plancast.sources.versions import read_latest, store

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUP = ["entity_id", "month", "region"]


def stream_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The source as a file stream under its declared schema, NaN as null.

    A micro-batch takes every file that is there. The sinks rewrite the months
    a batch touches, so a backlog cut into many batches would rewrite the same
    months once for each, and its cost would grow with the square of its size.

    A source stored as a folder of Parquet files is streamed as that folder;
    a source stored as a single file is streamed from its parent folder with
    a file-name filter, since a file stream lists folders.
    """
    path = source_path(data_dir, name)
    reader = spark.readStream.schema(SOURCES[name])
    if is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        parent, file_name = path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", file_name).parquet(parent)
    return nan_safe(stream)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _run(writer, checkpoint: str, trigger: dict | None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def deal_upsert_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Stream deal extracts into a current-deals sink keyed by deal_id (later extract wins)."""
    base = dataset_path(spark, data_dir, "streams", "deal_table")
    table = f"{base}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_deal_slice(batch.sparkSession, batch, table)

    _run(stream_source(spark, data_dir, "deal_records").writeStream.foreachBatch(apply), f"{base}/_checkpoint", trigger)
    return read_table(spark, table, D.CURRENT_COLUMNS)


def ledger_upsert_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Stream ledger loads into a current-ledger sink; late restatements replace older loads."""
    base = dataset_path(spark, data_dir, "streams", "ledger_table")
    table = f"{base}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_ledger_slice(batch.sparkSession, batch, table)

    _run(stream_source(spark, data_dir, "ledger_lines").writeStream.foreachBatch(apply), f"{base}/_checkpoint", trigger)
    return read_table(spark, table, L.CURRENT_COLUMNS)


def invoice_weeks_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Stream weekly invoice rows into an append-only sink holding each series week once.

    Deduplication keeps every seen key in the state store (RocksDB unless the
    session chose a provider), and the file sink commits each micro-batch
    exactly once.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    base = dataset_path(spark, data_dir, "streams", "invoice_weeks_distinct")
    rows = stream_source(spark, data_dir, "invoice_weeks").dropDuplicates(["entity_id", "region", "week_start"])
    writer = rows.writeStream.format("parquet").option("path", f"{base}/table").outputMode("append")
    _run(writer, f"{base}/_checkpoint", trigger)
    return spark.read.schema(INVOICE_WEEKS).parquet(f"{base}/table")


def affected_groups(session: SparkSession, batch: DataFrame, deals_table: str, log_dir: str, batch_id: int) -> DataFrame:
    """(unit, month, region) groups a batch changes: those of its new versions and of the versions they replace.

    The set is recorded under ``log_dir`` before the batch is merged. A replay
    of the batch after its merge committed can no longer see the replaced
    versions in the table, so it reuses the record.
    """
    # Kept, since a batch reads its files with all their columns each time.
    incoming = deal_rows(batch).select("deal_id", *GROUP).checkpoint()
    groups = incoming.select(*GROUP)
    stored = stored_rows(session, deals_table)
    if stored is not None:
        keys = incoming.select("deal_id").distinct()
        groups = groups.unionByName(stored.join(keys, "deal_id", "left_semi").select(*GROUP))
    groups = groups.filter(F.col("month").isNotNull() & F.col("region").isNotNull()).distinct()
    record = f"{log_dir}/{batch_id}"
    recorded = read_latest(session, record)
    if recorded is None:
        return store(groups, record)
    return recorded.unionByName(groups).distinct().checkpoint(eager=True)


def apply_revenue_batch(session: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    """Merge a batch of extracts and recompute the monthly totals of the groups it changes.

    As long as no totals are stored, all groups are computed and none need to be looked up.
    """
    deals_table = f"{base}/deals"
    totals_table = f"{base}/totals"
    totals = read_latest(session, totals_table)
    affected = None if totals is None else affected_groups(session, batch, deals_table, f"{base}/affected", batch_id)
    apply_deal_slice(session, batch, deals_table)
    current = stored_rows(session, deals_table).dropna(subset=GROUP)
    if totals is None:
        fresh = D.monthly_revenue(current)
    else:
        # Joining on the partition column lets Spark read only the affected months.
        parts = affected.withColumn(PART, F.explode(bucket_parts("month", deal_buckets(session))))
        changed = D.monthly_revenue(current.join(parts, [*GROUP, PART], "left_semi"))
        fresh = totals.join(affected, GROUP, "left_anti").unionByName(changed)
    store(fresh, totals_table)


def monthly_revenue_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Keep monthly won-deal revenue by unit, month and region current from a stream of extracts.

    Each micro-batch merges its extracts into a current-deals table
    partitioned by close month, then recomputes only the (unit, month, region)
    groups that a replaced or new version belongs to, reading only those
    months, so a re-extracted deal leaves its old group and enters its new
    one. The first totals are computed from all deals at once. Later, the
    changed groups are recorded before the merge and totals are recomputed
    from the current deals, so a replayed batch gives the same totals.
    """
    base = dataset_path(spark, data_dir, "streams", "revenue_totals")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_revenue_batch(batch.sparkSession, batch, batch_id, base)

    _run(stream_source(spark, data_dir, "deal_records").writeStream.foreachBatch(apply), f"{base}/_checkpoint", trigger)
    return read_latest(spark, f"{base}/totals")


def apply_silence_batch(session: SparkSession, batch: DataFrame, base: str) -> None:
    """Add the loads of a batch to the stored runs of every series and correct the alerts.

    Both tables have a few rows per series, whatever the number of invoices.
    Applying a batch again changes neither.
    """
    runs, known = load_runs(batch), read_latest(session, f"{base}/runs")
    if known is not None:
        runs = runs.unionByName(known)
    store(silence_alerts(store(merge_runs(runs), f"{base}/runs")), f"{base}/alerts")


def late_series_alerts(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Stream weekly invoices and report every series that falls silent for over two weeks.

    The time of loading counts, not the weeks that rows describe. A row that
    arrives late but was loaded within a reported silence shortens, splits or
    withdraws the alert.
    """
    base = dataset_path(spark, data_dir, "streams", "late_series")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            apply_silence_batch(batch.sparkSession, batch, base)

    _run(stream_source(spark, data_dir, "invoice_weeks").writeStream.foreachBatch(apply), f"{base}/_checkpoint", trigger)
    return read_latest(spark, f"{base}/alerts")


# Silences between the distinct loads of each series, and those that last until the latest load of all.
LATE_SERIES_ALERTS_SQL = """
WITH l AS (
  SELECT entity_id, region, loaded_at, max(week_start) AS week FROM invoice_weeks GROUP BY entity_id, region, loaded_at
), s AS (
  SELECT entity_id, region, loaded_at AS silent_since, loaded_at + INTERVAL 336 HOUR AS alert_at,
         lead(loaded_at) OVER w AS resumed_at, max(week) OVER w AS last_week, (SELECT max(loaded_at) FROM l) AS clock
  FROM l WINDOW w AS (PARTITION BY entity_id, region ORDER BY loaded_at)
)
SELECT entity_id, region, silent_since, alert_at, resumed_at, last_week FROM s WHERE coalesce(resumed_at, clock) > alert_at
"""
