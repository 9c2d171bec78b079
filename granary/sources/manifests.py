"""Manifests of folders: which files they hold, how long, and with what content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.files import materialize, read_files
from granary.streaming.ingest import relative_source


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A written table of the files below ``folder``: file_name, length and sha256 of the bytes.

    Files are read where they lie, each by one task; only their digests travel. Readers pass
    over empty files, so these are taken from the listing.
    """
    files = read_files(spark, folder, content=True, recursive=True)
    found = materialize(spark, files.select(relative_source(folder).alias("file_name"), "length", F.sha2("content", 256).alias("sha256")), "manifest")
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string").select(relative_source(folder, F.col("path")).alias("file_name"))
    empty = listed.join(found, "file_name", "left_anti").select("file_name", F.lit(0).cast("long").alias("length"), F.sha2(F.lit(b""), 256).alias("sha256"))
    return found.unionByName(empty)


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every file of two manifests as new, changed, removed or same, with its length in each.

    Only the bytes count, not the time of writing.
    """
    old, new = (state.select("file_name", F.col("length").alias(f"length_{name}"), F.col("sha256").alias(f"sha256_{name}"))
                for name, state in (("before", before), ("after", after)))
    status = (F.when(F.col("sha256_before").isNull(), "new").when(F.col("sha256_after").isNull(), "removed")
              .when(F.col("sha256_before") == F.col("sha256_after"), "same").otherwise("changed"))
    return old.join(new, "file_name", "full").select("file_name", status.alias("status"), "length_before", "length_after")
