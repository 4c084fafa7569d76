"""Stored results in numbered versions: nothing that was written is overwritten or deleted.

A job writes its result to a new folder ``_version=<n>`` below the path of that
result. The folder counts once it is complete, and readers take the newest one
that is. So a stop at any moment leaves the last complete result in place, and a
reader never sees half of a new one. Older versions stay until whoever runs the
jobs removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plancast.sources.sinks import write_table

VERSION = "_version"
COMPLETE = "_SUCCESS"


def file_at(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def folders(spark: SparkSession, path: str, column: str) -> dict[int, str]:
    """Folders ``<column>=<number>`` below ``path`` by their numbers."""
    fs, location = file_at(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(location)] if fs.exists(location) else []
    return {int(name.split("=")[1]): f"{path}/{name}" for name in names if name.startswith(f"{column}=")}


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete versions, oldest first."""
    found = folders(spark, path, VERSION)
    return [found[n] for n in sorted(found) if file_at(spark, found[n])[0].exists(file_at(spark, f"{found[n]}/{COMPLETE}")[1])]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None before there is one."""
    return next(reversed(complete_versions(spark, path)), None)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder for all that the block writes, which counts once the block has ended without an error."""
    folder = f"{path}/{VERSION}={1 + max(folders(spark, path, VERSION), default=0)}"
    yield folder
    fs, mark = file_at(spark, f"{folder}/{COMPLETE}")
    fs.createNewFile(mark)


def store(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` as the new version of the table at ``path`` and read them back."""
    spark = rows.sparkSession
    with new_version(spark, path) as folder:
        write_table(rows, folder, partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None before there is one."""
    folder = latest_version(spark, path)
    return folder and spark.read.parquet(folder)
