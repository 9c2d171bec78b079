"""Running order counts per sales channel, over files that start to name the channel later on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.json import only_object, parse_with_rescue
from granary.sources import schemas
from granary.streaming.ingest import list_in_fewer_tasks, read_evolving, run_batches, with_lineage
from granary.streaming.medallion import Layers

#: Fields that only later files have. The table gains their columns once some line brings them.
LATER_FIELDS = ["channel"]


def with_fields_that_came(batch: DataFrame, later: list[str]) -> DataFrame:
    """``batch`` without those of the ``later`` columns that none of its rows fills."""
    came = batch.agg(*(F.max(F.col(c).isNotNull()).alias(c) for c in later)).first()
    return batch.drop(*(c for c in later if not came[c]))


def order_channel_counts(spark: SparkSession, landing: str, root: str, trigger: dict | None = None) -> DataFrame:
    """Take in new order files and return the lines and quantities per channel, of all files so far.

    Bronze keeps every line that is a JSON object, typed. Each batch has its own folder there,
    with the columns that its lines bring, so earlier rows are never written again when a
    field is added. Gold is the last state plus the batch's own counts: a trigger's work
    doesn't grow with what was taken in before. A channel that is absent, null or not a string
    counts as null; quantities that aren't numbers are left out of the sum.
    """
    layers = Layers(root)
    list_in_fewer_tasks(spark)
    lines = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").load(landing)
    objects = with_lineage(lines, landing).where(only_object(F.col("value"), "map<string,variant>").isNotNull())
    orders = objects.select("source_file", "receipt_time", parse_with_rescue(F.col("value"), schemas.LANDED_ORDER_FIELDS).alias("order"))

    def take_in(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        with_fields_that_came(batch, LATER_FIELDS).write.mode("overwrite").parquet(f"{layers.table('bronze')}/batch={number}")
        counts = batch.groupBy("channel").agg(F.count("*").alias("line_count"), F.sum("quantity").alias("total_quantity"))
        if number:
            counts = counts.unionByName(latest_counts(spark, root, number))
        state = counts.groupBy("channel").agg(F.sum("line_count").alias("line_count"), F.sum("total_quantity").alias("total_quantity"))
        state.coalesce(1).write.mode("overwrite").parquet(f"{layers.table('gold')}/batch={number}")
        batch.unpersist()

    run_batches(orders.select("source_file", "receipt_time", "order.*"), take_in, layers.checkpoint("bronze"), trigger)
    return latest_counts(spark, root)


def latest_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The counts after the last batch (or the last one before batch ``before``)."""
    states = spark.read.schema("channel string, line_count long, total_quantity double, batch int").parquet(Layers(root).table("gold"))
    if before is not None:
        states = states.where(F.col("batch") < before)
    last = states.agg(F.max("batch")).first()[0]
    return states.where(F.col("batch") == last).drop("batch")


def taken_in(spark: SparkSession, root: str) -> DataFrame:
    """All lines taken in so far, with every column that any file has brought."""
    return read_evolving(spark, Layers(root).table("bronze")).drop("batch")
