"""Datasets without a key: number their rows as they stand in the files, and join them row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.sources.files import materialize


def numbered(rows: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the place of each row of a file source, from 1, by file name and place in the file.

    Tasks number the rows of their own stretches of files. Only the stretches' sizes are
    brought together, so no task sees all rows. ``rows`` must come straight from a reader.
    """
    stretch = ["file", "begin"]
    columns = [F.col(f"`{c}`") for c in rows.columns]
    placed = rows.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("begin"),
                         F.monotonically_increasing_id().alias("place"), F.struct(*columns).alias("row"))
    placed = materialize(rows.sparkSession, placed, "numbered")
    sizes = placed.groupBy(*stretch).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy(*stretch)) - F.col("size")
    offsets = sizes.select(*stretch, "first", before.alias("before"))
    return placed.join(offsets, stretch).select((F.col("before") + F.col("place") - F.col("first") + 1).alias(name), "row.*")


def align(left: DataFrame, right: DataFrame, name: str = "row_no") -> DataFrame:
    """Join two file sources by row position; surplus rows of the longer one stay, with nulls beside them."""
    return numbered(left, name).join(numbered(right, name), name, "full")
