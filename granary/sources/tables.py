"""Reading the stored Parquet tables of a data folder.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``. Zone-less
timestamps are turned into session timestamps in UTC, so that every job sees one
time type; the wall clock is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast every top-level TIMESTAMP_NTZ column to TIMESTAMP (same wall clock in UTC)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(f"`{c}`").cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table as a DataFrame; filters and projections push into the scan.

    Sets the session's time zone to UTC, in which the stored zone-less times are read.
    """
    use_utc(spark)
    return as_session_timestamps(spark.read.parquet(table_path(folder, name)))


def table_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The declared (session-timestamp) schema of a stored table, from file metadata."""
    return read_table(spark, folder, name).schema
