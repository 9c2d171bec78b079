"""File sources and sinks: CSV, JSON, text, whole files, Parquet and key-range exports.

Readers take a declared schema whenever one is known; inference is opt-in because it
costs an extra pass. Writers never delete anything but the target they are given.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import run_folder, use_utc


# Marker for a missing value in CSV files, so that an empty string stays an empty string.
CSV_NULL = "\\N"


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             null_value: str | None = None, drop_index: bool = False) -> DataFrame:
    """CSV with a declared schema (or inferred when none is given).

    ``drop_index`` removes a leading unnamed index column written by data-frame tools.
    """
    reader = spark.read.option("header", header).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if drop_index and df.columns and df.columns[0] in ("_c0", ""):
        df = df.drop(df.columns[0])
    return df


def read_json(spark: SparkSession, path: str, schema: str | None = None,
              multiline: bool = False, timestamp_format: str | None = None) -> DataFrame:
    """JSON lines, or one array (or object) per file with ``multiline``."""
    use_utc(spark)
    reader = spark.read.option("multiLine", multiline)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """One row per line in column ``value`` (or one per file with ``whole_file``)."""
    return spark.read.option("wholetext", whole_file).text(path)


def read_files(spark: SparkSession, path: str, content: bool = False,
               glob: str | None = None, recursive: bool = False) -> DataFrame:
    """One row per file: path, modification time, length and, with ``content``, the bytes.

    Without content only the listing is read, which makes a cheap file manifest.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df if content else df.drop("content")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> str:
    """Write Snappy Parquet (optionally partitioned, which enables partition pruning)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).option("header", True).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines; ``overwrite`` makes a re-run replace its earlier output (idempotent)."""
    df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, job: str,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and read it back.

    The written table is the job's durable output, and reading it back cuts the
    lineage, so later steps and retries start from the files, not the whole plan.
    """
    path = run_folder(spark, job)
    write_parquet(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


def range_label(col: str, bounds: Sequence[int]) -> F.Column:
    """Lower bound of the half-open range [b_i, b_i+1) holding ``col`` (null below the first)."""
    label = F.lit(None).cast("bigint")
    for b in sorted(bounds):
        label = F.when(F.col(col) >= F.lit(b), F.lit(b)).otherwise(label)
    return label


def export_key_ranges(df: DataFrame, key: str, path: str, width: int) -> DataFrame:
    """Split rows into batches of ``width`` consecutive key values, one folder per batch.

    Each batch lands under ``<path>/batch_start=<lower bound>``. Returns the rows with
    the ``batch_start`` label, so callers can summarise what was written.
    """
    labelled = df.withColumn("batch_start", (F.floor(F.col(key) / F.lit(width)) * F.lit(width)).cast("bigint"))
    labelled.repartition("batch_start").write.mode("overwrite").partitionBy("batch_start").parquet(path)
    return labelled


def time_range(spark: SparkSession, start: str, periods: int, step: str) -> DataFrame:
    """A spine of ``periods`` timestamps from ``start``: step 'minute', 'hour', 'day', 'month_end' or an interval."""
    use_utc(spark)
    ids = spark.range(periods).withColumnRenamed("id", "i")
    base = F.to_timestamp(F.lit(start))
    if step == "month_end":
        ts = F.last_day(F.add_months(base, F.col("i").cast("int"))).cast("timestamp")
    else:
        unit = {"minute": "1 minute", "hour": "1 hour", "day": "1 day"}.get(step, step)
        ts = base + F.expr(f"INTERVAL {unit}") * F.col("i")
    return ids.select(ts.alias("ts"))


def read_collection(spark: SparkSession, path: str, schema: str | None = None,
                    drop_fields=("_id",), null_threshold: float | None = None) -> DataFrame:
    """Documents exported as JSON lines, without the store's id field and, optionally, without
    fields whose null share is strictly above ``null_threshold`` (measured in one aggregate)."""
    df = read_json(spark, path, schema).drop(*drop_fields)
    if null_threshold is None:
        return df
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]).first()
    n = row["__n"] or 1
    return df.drop(*[c for c in df.columns if row[c] / n > null_threshold])


def write_collection(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write documents as JSON lines: ``overwrite`` is an idempotent drop-and-reload, ``append`` adds."""
    return write_json(df, path, mode)
