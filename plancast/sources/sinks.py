"""Sinks: tables, delimited-text exports and published catalog tables.

Every sink writes to a new folder and fails if there is one already. Row counts
are gathered while writing with ``DataFrame.observe`` so a sink never needs a
second pass over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Timestamps keep microseconds in text exports so they read back unchanged.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Outer spaces stay, and quotes are doubled, so backslashes mean themselves.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
_EMPTY_TEXT = "\u0001"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write a Parquet table to the new folder ``path``; return the number of rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> int:
    """Write a new comma-separated folder with one header row; return data rows."""
    out = df.select(*columns) if columns else df
    obs = Observation()
    (
        out.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.options(header=True, timestampFormat=CSV_TIMESTAMP_FORMAT, **CSV_TEXT)
        .csv(path)
    )
    return int(obs.get["rows"])


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` back under ``schema``, text unchanged."""
    # The reader would turn an empty text into null; it gets a stand-in instead.
    options = {"header": True, "timestampFormat": CSV_TIMESTAMP_FORMAT, "multiLine": True, "emptyValue": _EMPTY_TEXT, **CSV_TEXT}
    rows = spark.read.options(**options).schema(schema).csv(path)
    return rows.select(
        *[F.when(F.col(f.name) != _EMPTY_TEXT, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in rows.schema]
    )


def publish_table(df: DataFrame, name: str, path: str) -> int:
    """Write ``df`` to the new folder ``path`` and make it the catalog table ``name``; return its number of rows.

    An earlier table of that name is replaced if its files lie outside the
    warehouse, where they stay. A table that the warehouse manages is not touched:
    publishing under its name is an error.
    """
    catalog = df.sparkSession.catalog
    rows = write_table(df, path)
    if catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL":
        df.sparkSession.sql(f"DROP TABLE {name}")
    catalog.createTable(name, path, source="parquet", schema=df.schema)
    return rows


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Publish each DataFrame under its name, stored in the new folder ``root/name``; return their row counts."""
    return {name: publish_table(df, name, f"{root.rstrip('/')}/{name}") for name, df in tables.items()}
