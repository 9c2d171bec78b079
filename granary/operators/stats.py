"""Exact order statistics and fitted summary statistics, computed as distributed jobs.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a global median gathers the whole column into one task. Here exact
quantiles are found by counting instead: values are reduced to (value, count) pairs,
split into value ranges, running counts give every distinct value its span of sorted
positions, and only the few values at the wanted positions reach the driver. Every
step is an ordinary aggregate or a window partitioned by (group, range).

Quantiles interpolate linearly at position p * (n - 1) of the sorted values (the
usual "linear" definition). NaN counts as missing.
"""

from __future__ import annotations

import math
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.keys import key_ranges

# Distinct values numbered by one window task.
VALUES_PER_RANGE = 2_000_000


def present(col: Column) -> Column:
    """True for a usable number: not null and not NaN."""
    return col.isNotNull() & ~F.isnan(col)


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(group, value) rows for the non-missing values of each column, cast to double."""
    packed = F.array(*[
        F.struct(F.lit(c).alias("group"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in columns])
    stacked = df.select(F.explode(packed).alias("s")).select("s.group", "s.value")
    return stacked.where(present(F.col("value")))


def order_statistics(values: DataFrame, positions: Mapping[object, Sequence[int]]) -> dict:
    """Values at 0-based sorted ``positions`` per group of a (group, value) table.

    Returns ``{(group, position): value}``. Duplicate values are counted, so a value
    repeated k times occupies k consecutive positions.
    """
    counted = values.groupBy("group", "value").agg(F.count(F.lit(1)).alias("c"))
    labelled = key_ranges(counted, ["group", "value"], max(1, math.ceil(counted.count() / VALUES_PER_RANGE)))
    range_sizes = labelled.groupBy("group", "_range").agg(F.sum("c").alias("_size"))
    offsets = range_sizes.select(
        "group", "_range",
        (F.sum("_size").over(Window.partitionBy("group").orderBy("_range")) - F.col("_size")).alias("_offset"))
    running = Window.partitionBy("group", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    spans = labelled.join(offsets, ["group", "_range"]).select(
        "group", "value",
        (F.sum("c").over(running) + F.col("_offset")).alias("_end"), "c")
    wanted = values.sparkSession.createDataFrame(
        [(g, int(p)) for g, ps in positions.items() for p in set(ps)], "group string, _pos long")
    hits = spans.join(F.broadcast(wanted), "group").where(
        (F.col("_pos") >= F.col("_end") - F.col("c")) & (F.col("_pos") < F.col("_end")))
    return {(r["group"], r["_pos"]): r["value"] for r in hits.select("group", "_pos", "value").collect()}


def group_counts(values: DataFrame) -> dict:
    return {r["group"]: r["n"] for r in values.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact linearly interpolated quantiles of each column: ``{column: [q for p in probs]}``.

    A column without values gives ``None`` for every probability.
    """
    values = long_values(df, columns)
    counts = group_counts(values)
    positions = {}
    for c, n in counts.items():
        positions[c] = sorted({int(math.floor(p * (n - 1))) for p in probs} |
                              {int(math.ceil(p * (n - 1))) for p in probs})
    stats = order_statistics(values, positions) if positions else {}
    out = {}
    for c in columns:
        n = counts.get(c, 0)
        qs = []
        for p in probs:
            if n == 0:
                qs.append(None)
                continue
            pos = p * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            a, b = stats[(c, lo)], stats[(c, hi)]
            qs.append(a + (b - a) * (pos - lo))
        out[c] = qs
    return out


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """count, mean, sample and population deviation, min, max and max |x| of each column, in one pass."""
    aggs = []
    for c in columns:
        x = F.when(present(F.col(f"`{c}`")), F.col(f"`{c}`").cast("double"))
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.stddev_pop(x).alias(f"{c}__pstd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.max(F.abs(x)).alias(f"{c}__maxabs")]
    row = df.agg(*aggs).first().asDict()
    return {c: {k: row[f"{c}__{k}"] for k in ("n", "mean", "std", "pstd", "min", "max", "maxabs")}
            for c in columns}


def mode(df: DataFrame, column: str):
    """Most frequent non-null value, the smallest on ties (one aggregate, then one min)."""
    values = df.select(F.col(f"`{column}`").alias("__v")).where(F.col("__v").isNotNull())
    counts = values.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
    row = counts.agg(F.min(F.struct((-F.col("__n")).alias("neg"), F.col("__v").alias("v")))).first()[0]
    return None if row is None else row["v"]
