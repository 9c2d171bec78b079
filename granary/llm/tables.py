"""Written intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from granary.session import run_folder


def kept(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return the table read back.

    What follows neither computes it again nor depends on the executors that made it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
