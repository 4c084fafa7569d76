"""Strict readers for the raw planning sources.

A source is read under its declared schema. A file whose columns or types do
not match fails the job instead of being silently coerced, and every NaN in a
double column becomes null (NaN means "missing" throughout the library).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plancast.functions.columns import nan_safe
from plancast.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """Raised when a source file does not carry its declared columns and types."""


def source_path(data_dir: str, name: str) -> str:
    """Location of a source table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    declared = SOURCES[name]
    found = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    wanted = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if found != wanted:
        raise SchemaMismatch(f"{name}: expected columns {wanted}, found {found}")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The source exactly as stored, after the schema check (NaN kept)."""
    df = spark.read.parquet(source_path(data_dir, name))
    check_schema(df, name)
    return df


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The source under its declared schema with NaN turned into null.

    Only the columns a query later selects are read: Catalyst prunes the
    Parquet scan and pushes filters into it.
    """
    return nan_safe(read_raw(spark, data_dir, name))
