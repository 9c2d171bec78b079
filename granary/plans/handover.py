"""Ordered datasets for others to read: passenger features without a key, and paged order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.keys import surrogate_key
from granary.session import run_folder
from granary.sources.files import CSV_NULL
from granary.sources.positions import align
from granary.sources.tables import read_table

FEATURES = "name string, sex string, age double, fare double, cabin string, embarked string, home_dest string"
LABELS = "survived int"
#: Text comes back byte for byte, and missing and empty values stay apart.
EXACT = {"header": "true", "nullValue": CSV_NULL, "emptyValue": "", "quoteAll": "true", "escape": '"',
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
PAGE = 1_000


def feature_file_handover(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write features and labels to ``path`` as two CSV datasets without a key, and join them again.

    Both are in the order of passenger_id. Each is read back with its declared types, and the
    nth row of one goes with the nth of the other, however they are split into files.
    """
    path = path or run_folder(spark, "handover")
    passengers = read_table(spark, folder, "passengers").orderBy("passenger_id")
    read = {}
    for name, schema in (("features", FEATURES), ("labels", LABELS)):
        columns = [field.split()[0] for field in schema.split(", ")]
        passengers.select(*columns).write.options(**EXACT).csv(f"{path}/{name}")
        read[name] = spark.read.options(**EXACT, multiLine="true").schema(schema).csv(f"{path}/{name}")
    return align(read["features"], read["labels"])


def write_pages(rows: DataFrame, order_by: list[str], path: str, size: int = PAGE) -> None:
    """Number the rows in ``order_by`` (nulls first) and write them in pages of ``size`` rows.

    Under ``path``/lines each page is a row group of its own, in files of ordinary size: a
    reader that asks for a range of ``page`` skips all other groups by their statistics.
    ``path``/index has the number of lines of each page.
    """
    lines = surrogate_key(rows, order_by, "line_no")
    paged = lines.withColumn("page", F.expr(f"(line_no - 1) div {size} + 1"))
    (paged.repartitionByRange("page").sortWithinPartitions("line_no")
     .write.option("parquet.block.row.count.limit", size).parquet(f"{path}/lines"))
    written = rows.sparkSession.read.parquet(f"{path}/lines")
    written.groupBy("page").agg(F.count("*").alias("line_count")).write.parquet(f"{path}/index")


def read_lines(spark: SparkSession, path: str, first: int, last: int, size: int = PAGE) -> DataFrame:
    """Lines ``first`` to ``last`` (from 1), read from their own pages only."""
    pages = F.col("page").between((first - 1) // size + 1, (last - 1) // size + 1)
    return spark.read.parquet(f"{path}/lines").where(pages & F.col("line_no").between(first, last))


def read_last_lines(spark: SparkSession, path: str, n: int, size: int = PAGE) -> DataFrame:
    """The last ``n`` lines, read from their own pages only; the index tells where they begin."""
    total = spark.read.parquet(f"{path}/index").agg(F.sum("line_count")).first()[0] or 0
    return read_lines(spark, path, max(1, total - n + 1), max(1, total), size)


def order_history_pages(spark: SparkSession, folder: str, size: int = PAGE, path: str | None = None) -> DataFrame:
    """Write all order lines by date to ``path`` in numbered pages, and list the pages.

    Lines that differ only in the file they landed in are one. Lines without a date come last.
    Returns page, line_count, and date and order_detail_id of each page's first and last line.
    """
    path = path or run_folder(spark, "order_history")
    lines = read_table(spark, folder, "order_lines").drop("landing_file").distinct()
    write_pages(lines.withColumn("undated", F.col("order_date").isNull()), ["undated", "order_date", "order_detail_id"], path, size)
    line = F.struct("order_date", "order_detail_id")
    pages = spark.read.parquet(f"{path}/lines").groupBy("page").agg(
        F.count("*").alias("line_count"), F.min_by(line, "line_no").alias("first"), F.max_by(line, "line_no").alias("last"))
    return pages.select("page", "line_count", *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("order_date", "order_detail_id")))


FEATURE_FILE_HANDOVER_SQL = """
SELECT row_number() OVER (ORDER BY passenger_id) AS row_no, name, sex, age, fare, cabin, embarked, home_dest, survived FROM passengers
"""

ORDER_HISTORY_PAGES_SQL = """
WITH lines AS (
    SELECT order_date, order_detail_id, row_number() OVER (ORDER BY order_date NULLS LAST, order_detail_id) AS n
    FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM order_lines)
)
SELECT (n - 1) // 1000 + 1 AS page, count(*) AS line_count,
       first(order_date ORDER BY n) AS first_order_date, first(order_detail_id ORDER BY n) AS first_order_detail_id,
       last(order_date ORDER BY n) AS last_order_date, last(order_detail_id ORDER BY n) AS last_order_detail_id
FROM lines GROUP BY page
"""
