"""Relational databases through Spark's JDBC source.

Reads are split into parallel range queries on a numeric column when bounds are
given, so a large table is not pulled through one connection. The two write modes
follow the usual extract-load convention: "insert" replaces the table (with a gapless
key added in business-key order) and "update" appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators.keys import surrogate_key


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """A remote table, or a query (wrapped as a subquery), as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url)
    source = table_or_query if " " not in table_or_query.strip() else f"({table_or_query}) AS q"
    reader = reader.option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "insert", key: str | None = None,
               order_by: str | None = None, properties: dict | None = None) -> None:
    """Write ``df`` to ``table``: "insert" replaces it (adding ``key`` 1..n by ``order_by``), "update" appends."""
    if mode == "insert" and key:
        df = surrogate_key(df, [order_by or df.columns[0]], key)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite" if mode == "insert" else "append").save()
