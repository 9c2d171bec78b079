"""Surrogate keys and one-row-per-key selection.

``surrogate_key`` numbers rows 1..n without gaps in the order of a business key,
without funnelling the table through one task: rows are range-partitioned on the key,
each range is numbered by a window partitioned on the range, and a small table of running
range sizes turns local numbers into global ones.

The per-key pickers use aggregates of structs instead of windows, so Spark combines
map-side before the shuffle and a hot key never lands whole in one window task.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.sources.files import materialize

# Rows numbered by one window task.
ROWS_PER_RANGE = 4_000_000


def key_ranges(df: DataFrame, order_by: Sequence[str], ranges: int) -> DataFrame:
    """Add ``_range``: rows of a higher range come after all rows of a lower one in ``order_by``.

    Several ranges are written once as a table, so that each later pass sees the same ranges
    and none computes ``df`` again. Ranges split on the whole order, not on its first column.
    """
    if ranges == 1:
        return df.withColumn("_range", F.lit(0))
    spread = df.repartitionByRange(ranges, *[F.col(f"`{c}`") for c in order_by])
    return materialize(df.sparkSession, spread.withColumn("_range", F.spark_partition_id()), "key_ranges")


def surrogate_key(df: DataFrame, order_by: Sequence[str], name: str, start: int = 1,
                  rows_per_range: int = ROWS_PER_RANGE, max_rows: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... without gaps, in ascending ``order_by``.

    The order should be total (unique keys); equal keys get distinct but arbitrary
    numbers. The key column is placed first. ``max_rows`` is an optional upper bound on
    the row count that saves counting ``df``.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    ranges = max(1, math.ceil((df.count() if max_rows is None else max_rows) / rows_per_range))
    labelled = key_ranges(df, order_by, ranges)
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*[F.col(f"`{c}`") for c in order_by]))
    if ranges == 1:
        numbered = labelled.withColumn(name, (local + F.lit(start - 1)).cast("bigint"))
        return numbered.select(F.col(name), *cols)
    sizes = labelled.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"),
    )
    numbered = labelled.withColumn("_local", local).join(offsets, "_range").withColumn(
        name, (F.col("_local") + F.col("_offset") + F.lit(start - 1)).cast("bigint"))
    return numbered.select(F.col(name), *cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` ascending; full-row ties break the same way every run.

    An aggregate of ``min(struct(order, rest))`` combines map-side, so keys with many
    copies shrink before the shuffle.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(f"`{c}`") for c in order_by + rest])
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(packed).alias("_first"))
    return picked.select(*[F.col(f"`{k}`") for k in keys],
                         *[F.col("_first").getField(c).alias(c) for c in order_by + rest]
                         ).select(*[F.col(f"`{c}`") for c in df.columns])


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key in ``order_by`` ascending (the greatest), rows with null keys or order values excluded."""
    keys, order_by = list(keys), list(order_by)
    clean = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in keys + order_by)))
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(f"`{c}`") for c in order_by + rest])
    picked = clean.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(packed).alias("_last"))
    return picked.select(*[F.col(f"`{k}`") for k in keys],
                         *[F.col("_last").getField(c).alias(c) for c in order_by + rest]
                         ).select(*[F.col(f"`{c}`") for c in df.columns])


def all_latest_per_key(df: DataFrame, key: str, time: str) -> DataFrame:
    """Every row whose ``time`` equals its key's greatest ``time`` (ties kept); null keys and times never match.

    The maxima are one small row per key; joining back on (key, time) spreads a hot
    key over its many distinct times instead of one partition.
    """
    clean = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    latest = clean.groupBy(key).agg(F.max(time).alias(time))
    return clean.join(latest, [key, time], "left_semi")


def distinct_first_landing(df: DataFrame, key: str, landing: str = "landing_file") -> DataFrame:
    """One row per ``key``, taken from its earliest landing file (byte order of the name)."""
    return first_per_key(df, [key], [landing])
