"""Where jobs keep the tables they write.

Persistent outputs (published tables, merged current tables, stream sinks and
their progress) live in the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor and a restarted driver see them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """Raised when the session names no shared folder for job outputs."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # setCheckpointDir(d) checkpoints into d/<application uuid>; keep d itself so
        # outputs outlive the application.
        current = sc.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "tables", "gl_actuals")``."""
    return "/".join([shared_root(spark), "plancast", *parts])


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below the shared folder that belongs to one input folder.

    Persistent outputs (merged tables, stream sinks and their checkpoints)
    are kept apart per input, so jobs over different inputs never merge into
    each other's tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return shared_path(spark, f"data-{tag}", *parts)
