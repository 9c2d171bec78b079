"""Session-level helpers: time zone, shared work folders and joins with small sides.

Landed business times carry no zone. The library reads them as UTC wall clocks,
so every job pins the session time zone to UTC before it plans anything.

Jobs that write tables, checkpoints or exports put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so no job ever overwrites (or deletes) something it did not create itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret zone-less times as UTC for the rest of the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh private folder; on a cluster the
    setting is required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="granary-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of one job, under the shared work folder."""
    root = work_root(spark).rstrip("/")
    return f"{root}/granary/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-file helpers can use a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_folder(path: str) -> str:
    """Create a local folder (a no-op for remote schemes, which create on write)."""
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
    return path


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a side that is usually small; Spark broadcasts it if its measured size allows."""
    return big.join(small, on, how)
