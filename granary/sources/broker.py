"""Records of a message broker, saved as JSON files: loaded unchanged into a raw table and decoded from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import use_utc
from granary.sources.catalog import create_table, table_over_files

#: A saved record. In JSON, key and value are base64 text; timestamp is in milliseconds since 1970 UTC.
RECORD = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp BIGINT"
#: What identifies a record at the broker.
PLACE = ["topic", "partition", "offset"]
#: The fields of a click in a record's value.
CLICK = "event_id BIGINT, ts TIMESTAMP, event_type STRING, value DOUBLE, props STRING"
CLICK_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def load_records(spark: SparkSession, files: str, database: str) -> DataFrame:
    """Insert the records saved under ``files`` into the table ``raw_records`` of a database, and return it.

    Records that the table holds already are left out, so files may be loaded again, alone or
    with new ones. Raises ValueError if the table has other columns or too few rows afterwards.
    """
    saved, raw = f"{database}.saved_records", f"{database}.raw_records"
    spark.sql(f"DROP TABLE IF EXISTS {saved}")
    table_over_files(spark, saved, files, "json", schema=RECORD)
    if not spark.catalog.tableExists(raw):
        create_table(spark, raw, RECORD)
    found, table = spark.table(saved).dropDuplicates(PLACE), spark.table(raw)
    if table.dtypes != found.dtypes:
        raise ValueError(f"{raw} has the columns {table.dtypes}, not {found.dtypes}")
    expected = table.count() + (new := found.join(table.select(*PLACE), PLACE, "left_anti").select(*table.columns)).count()
    new.write.insertInto(raw)
    spark.catalog.refreshTable(raw)
    if (rows := spark.table(raw).count()) != expected:
        raise ValueError(f"{raw} has {rows} rows after the load, not {expected}")
    return spark.table(raw)


def clicks(records: DataFrame) -> DataFrame:
    """The clicks in raw records: the user from the key, all else from the value's JSON object."""
    use_utc(records.sparkSession)
    value = F.from_json(F.col("value").cast("string"), CLICK, {"timestampFormat": CLICK_TIME})
    return records.select("partition", "offset", "timestamp", F.col("key").cast("string").cast("bigint").alias("user_id"), value.alias("click")
                          ).select("partition", "offset", "timestamp", "user_id", "click.*")
