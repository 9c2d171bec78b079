"""Loads of whole catalog tables: the sales warehouse, and the tables published to other teams."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.dimensions import date_key, lookup_key
from granary.operators.keys import first_per_key, surrogate_key
from granary.plans.warehouse import build_customer_dimension, build_employee_dimension, build_product_dimension
from granary.session import run_folder
from granary.sources.catalog import create_database, drop_database, load_table, save_table, table_location
from granary.sources.tables import read_table

CONTACT_COLUMNS = ["contact_id", "company", "last_name", "first_name", "email_address", "business_phone", "address", "city", "country_region"]


def contact_dimension(contacts: DataFrame, kind: str) -> DataFrame:
    """The contacts of one kind, with a gapless surrogate key in the order of their ids."""
    chosen = contacts.where(F.col("contact_kind") == kind).select(*CONTACT_COLUMNS)
    return surrogate_key(chosen.withColumnRenamed("contact_id", f"{kind}_id"), [f"{kind}_id"], f"{kind}_key")


def first_known_landing(lines: DataFrame, key: str, known: Column) -> DataFrame:
    """One row per ``key`` from its earliest landing file, if a row there is ``known``.

    Of that file's rows for the key, a known one goes before the others.
    """
    ranked = lines.withColumn("unknown", ~known)
    return first_per_key(ranked, [key], ["landing_file", "unknown"]).where("not unknown").drop("unknown")


def with_keys(lines: DataFrame, *dimensions: tuple[DataFrame, str, str]) -> DataFrame:
    """``lines`` with the surrogate key (or null) of each (dimension, column, key name); the column names the business key."""
    for dimension, column, key in dimensions:
        lines = lookup_key(lines, dimension, column, column, key)
    return lines


def fact_tables(spark: SparkSession, folder: str, dimensions: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str]]:
    """The rows of each fact table, keyed by the loaded dimensions, and its business key."""
    product = (dimensions["dim_products"], "product_id", "product_key")
    known = F.col("product_key").isNotNull()
    orders = with_keys(
        read_table(spark, folder, "order_lines"), product, (dimensions["dim_customers"], "customer_id", "customer_key"),
        (dimensions["dim_employees"], "employee_id", "employee_key"), (dimensions["dim_shippers"], "shipper_id", "shipper_key"))
    orders = first_known_landing(orders, "order_detail_id", known & F.col("customer_key").isNotNull() & F.col("employee_key").isNotNull())
    purchases = with_keys(read_table(spark, folder, "purchase_lines"), product, (dimensions["dim_suppliers"], "supplier_id", "supplier_key"))
    moves = with_keys(read_table(spark, folder, "stock_moves"), product)
    day = lambda column: date_key(F.col(column)).alias(f"{column}_key")
    return {
        "fact_orders": (orders.select(
            "order_detail_id", "order_id", "customer_key", "employee_key", "product_key", "shipper_key", day("order_date"), day("shipped_date"), day("paid_date"),
            "quantity", "unit_price", "discount", "shipping_fee", "taxes", "payment_type", "order_status"), "order_detail_id"),
        "fact_purchase_orders": (first_known_landing(purchases, "purchase_order_detail_id", known).select(
            "purchase_order_detail_id", "purchase_order_id", "supplier_key", "product_key", day("creation_date"), day("date_received"),
            "quantity", "unit_cost", "payment_amount", "purchase_order_status"), "purchase_order_detail_id"),
        "fact_inventory_transactions": (first_known_landing(moves, "inventory_transaction_id", known).select(
            "inventory_transaction_id", "product_key", "transaction_type", day("transaction_created_date"), "quantity"), "inventory_transaction_id"),
    }


def load_warehouse(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Empty and reload all tables of the warehouse ``database``, and count their rows.

    Dimensions go first; facts take their surrogate keys from the loaded dimensions. An order
    line needs a known product, customer and employee, the other facts a known product. The
    load fails if a business key of a fact table is not unique afterwards.
    """
    contacts = read_table(spark, folder, "contacts")
    dimensions = {
        "dim_customers": build_customer_dimension(read_table(spark, folder, "buyers")),
        "dim_products": build_product_dimension(read_table(spark, folder, "products")),
        "dim_employees": build_employee_dimension(contacts),
        "dim_shippers": contact_dimension(contacts, "shipper"),
        "dim_suppliers": contact_dimension(contacts, "supplier"),
    }
    loaded = {name: load_table(rows, f"{database}.{name}") for name, rows in dimensions.items()}
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, rows in loaded.items()]
    for name, (rows, key) in fact_tables(spark, folder, loaded).items():
        table = load_table(rows, f"{database}.{name}")
        if not table.groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} holds a {key} more than once")
        counts.append(table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    return functools.reduce(DataFrame.unionByName, counts)


def warehouse_full_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Reload the sales warehouse and report table_name and row_count.

    Without a ``database`` a new one is made under the shared work folder.
    """
    if database is None:
        database = f"sales_warehouse_{uuid.uuid4().hex[:12]}"
        create_database(spark, database, run_folder(spark, "warehouse"))
    return load_warehouse(spark, folder, database)


def readable_rows(spark: SparkSession, location: str) -> int:
    """The rows of the Parquet files in a folder; none if it is gone."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0
    return spark.read.parquet(location).count()


def published_table_lifecycle(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Publish three tables as managed and as external ones, retire their database, and say what is left.

    Returns table_name, table_kind, published_rows (read from the catalog) and surviving_rows
    (still readable where the files lay). External files lie under ``location``, by default a
    new folder, and stay.
    """
    database = f"published_{uuid.uuid4().hex[:12]}"
    location = location or run_folder(spark, "published")
    create_database(spark, database, run_folder(spark, "published_database"))
    published = []
    for name in ("buyers", "products", "order_lines"):
        for kind, path in (("managed", None), ("external", f"{location}/{name}")):
            table = f"{database}.{name}_{kind}"
            save_table(read_table(spark, folder, name), table, path)
            published.append((name, kind, spark.table(table).count(), table_location(spark, table)))
    drop_database(spark, database)
    rows = [(name, kind, count, readable_rows(spark, path)) for name, kind, count, path in published]
    return spark.createDataFrame(rows, "table_name string, table_kind string, published_rows long, surviving_rows long")


WAREHOUSE_FULL_LOAD_SQL = """
WITH known_orders AS (
    SELECT order_detail_id, landing_file,
           product_id IN (SELECT product_id FROM products) AND customer_id IN (SELECT customer_id FROM buyers)
           AND coalesce(employee_id IN (SELECT contact_id FROM contacts WHERE contact_kind = 'employee'), false) AS known
    FROM order_lines
), facts AS (
    SELECT 'fact_orders' AS table_name, order_detail_id AS id, landing_file, known FROM known_orders
    UNION ALL
    SELECT 'fact_purchase_orders', purchase_order_detail_id, landing_file, product_id IN (SELECT product_id FROM products) FROM purchase_lines
    UNION ALL
    SELECT 'fact_inventory_transactions', inventory_transaction_id, landing_file, product_id IN (SELECT product_id FROM products) FROM stock_moves
), by_file AS (
    SELECT table_name, id, landing_file, bool_or(known) AS known FROM facts GROUP BY ALL
), first_file AS (
    SELECT table_name, id, arg_min(known, landing_file) AS known FROM by_file GROUP BY ALL
)
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM buyers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'dim_employees', count(*) FROM contacts WHERE contact_kind = 'employee'
UNION ALL SELECT 'dim_shippers', count(*) FROM contacts WHERE contact_kind = 'shipper'
UNION ALL SELECT 'dim_suppliers', count(*) FROM contacts WHERE contact_kind = 'supplier'
UNION ALL
SELECT t.table_name, count(f.id) FROM (VALUES ('fact_orders'), ('fact_purchase_orders'), ('fact_inventory_transactions')) t(table_name)
LEFT JOIN first_file f ON f.table_name = t.table_name AND f.known GROUP BY t.table_name
"""

PUBLISHED_TABLE_LIFECYCLE_SQL = """
SELECT table_name, table_kind, n AS published_rows, CASE WHEN table_kind = 'external' THEN n ELSE 0 END AS surviving_rows
FROM (SELECT 'buyers' AS table_name, count(*) AS n FROM buyers UNION ALL SELECT 'products', count(*) FROM products
      UNION ALL SELECT 'order_lines', count(*) FROM order_lines), (VALUES ('managed'), ('external')) k(table_kind)
"""
