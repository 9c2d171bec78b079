"""Customer master maintenance, table corrections and catalog registration.

The change feed (``buyer_updates``) is merged into the customer master (``buyers``)
in the four ways data teams use: a Type 1 merge, an upsert where supplied nulls never
overwrite, per-change merges with an audit trail, and an insert-or-update with its
own assignment list; plus a merge into the keyed customer dimension that keeps
existing surrogate keys. Every new table state goes to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.keys import surrogate_key
from granary.operators.maintenance import (delete_where, merge_dimension, merge_latest,
                                           merge_with_audit, update_where, upsert_non_null)
from granary.plans.warehouse import build_customer_dimension
from granary.session import run_folder
from granary.sources.files import materialize
from granary.sources.tables import read_table, table_path

# The customer attributes the change feed supplies.
FEED_ATTRIBUTES = [
    "company", "last_name", "first_name", "email_address", "business_phone", "address", "city",
    "state_province", "zip_postal_code", "country_region",
]
ADDRESS_ATTRIBUTES = ["address", "city", "state_province", "zip_postal_code", "country_region"]
DIMENSION_ATTRIBUTES = [c for c in FEED_ATTRIBUTES if c != "email_address"]
CHANGE_ORDER = ["changed_at", "change_id"]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "buyers"), read_table(spark, folder, "buyer_updates")


def customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 merge of each customer's latest change: overwrite (nulls too), insert, keep the rest."""
    buyers, feed = _inputs(spark, folder)
    merged = merge_latest(buyers, feed, "customer_id", FEED_ATTRIBUTES, CHANGE_ORDER)
    return materialize(spark, merged, "customer_merge")


def customer_upsert_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert where supplied nulls never overwrite, then renumber keys in customer_id order."""
    buyers, feed = _inputs(spark, folder)
    upserted = upsert_non_null(buyers, feed, "customer_id", FEED_ATTRIBUTES, CHANGE_ORDER)
    return materialize(spark, surrogate_key(upserted, ["customer_id"], "customer_key"),
                       "customer_upsert_non_null")


def customer_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every distinct change as its own merge; write the merged table and the audit rows."""
    buyers, feed = _inputs(spark, folder)
    merged, audit = merge_with_audit(buyers, feed.distinct(), "customer_id", FEED_ATTRIBUTES,
                                     CHANGE_ORDER, ["company", "email_address", "city"], "change_id")
    materialize(spark, merged, "customer_merge_audit_table")
    return materialize(spark, audit, "customer_merge_audit")


def customer_insert_or_update(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers; on a key clash apply only the address assignments of the latest change."""
    buyers, feed = _inputs(spark, folder)
    merged = merge_latest(buyers, feed, "customer_id", FEED_ATTRIBUTES, CHANGE_ORDER,
                          on_match=ADDRESS_ATTRIBUTES)
    return materialize(spark, merged, "customer_insert_or_update")


def customer_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge latest changes into the keyed customer dimension; new customers get the next keys."""
    buyers, feed = _inputs(spark, folder)
    dim = build_customer_dimension(buyers)
    latest = feed.groupBy("customer_id").agg(F.max(F.struct(*CHANGE_ORDER, *DIMENSION_ATTRIBUTES)).alias("s")) \
        .select("customer_id", *[F.col("s").getField(c).alias(c) for c in DIMENSION_ATTRIBUTES])
    merged = merge_dimension(dim, latest, "customer_key", "customer_id", DIMENSION_ATTRIBUTES)
    return materialize(spark, merged, "customer_dimension_merge")


# The correction applied by default: one customer's phone, fax, city and postcode.
DEFAULT_CUSTOMER = 28
DEFAULT_CORRECTION = {
    "business_phone": "(555)010-0100",
    "fax_number": "(555)010-0101",
    "city": "Rivertown",
    "zip_postal_code": "00001",
}


def customer_record_update(spark: SparkSession, folder: str, customer_id: int = DEFAULT_CUSTOMER,
                           assignments: dict | None = None) -> DataFrame:
    """Correct chosen fields of one customer; the customer table is rewritten with the update."""
    buyers = read_table(spark, folder, "buyers")
    updated = update_where(buyers, F.col("customer_id") == F.lit(customer_id),
                           assignments or DEFAULT_CORRECTION)
    return materialize(spark, updated, "customer_record_update")


def zero_stock_moves_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete stock movements with quantity 0 (unknown quantities stay); rewrite the table."""
    moves = read_table(spark, folder, "stock_moves")
    return materialize(spark, delete_where(moves, F.col("quantity") == 0), "stock_moves_without_zero")


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading whose (device, patient, time) occurs more than once, with its count.

    Counts are an aggregate (combined map-side); the join back lets adaptive execution
    split a group of copies however large it is.
    """
    r = read_table(spark, folder, "heart_readings")
    key = ["device_id", "mrn", "time"]
    dupes = r.groupBy(*key).agg(F.count(F.lit(1)).alias("dup_count")).where(F.col("dup_count") > 1)
    return r.join(dupes, key).select("device_id", "mrn", "time", "heartrate", "dup_count")


def null_shares(df: DataFrame) -> DataFrame:
    """(column_name, null_share) for every column, from one aggregate over the table."""
    n_col = "__rows"
    row = df.agg(F.count(F.lit(1)).alias(n_col),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]).first()
    n = row[n_col]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, (row[c] / n) if n else None) for c in df.columns],
        "column_name string, null_share double")


def drop_sparse_columns(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Report each contact column's null share; write contacts without columns above ``threshold``."""
    contacts = read_table(spark, folder, "contacts")
    report = null_shares(contacts).withColumn(
        "kept", ~F.coalesce(F.col("null_share") > F.lit(threshold), F.lit(False)))
    dropped = [r["column_name"] for r in report.where(~F.col("kept")).collect()]
    materialize(spark, contacts.drop(*dropped), "contacts_dense")
    return report


CATALOG_TABLES = ["order_lines", "stock_moves", "purchase_lines", "products", "buyers", "contacts"]


def register_tables(spark: SparkSession, folder: str, database: str,
                    tables=CATALOG_TABLES) -> str:
    """Create ``database`` and register each stored table in it as a view over its files."""
    location = run_folder(spark, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in tables:
        cols = ", ".join(
            f"CAST(`{f.name}` AS TIMESTAMP) AS `{f.name}`" if f.dataType.simpleString() == "timestamp_ntz"
            else f"`{f.name}`"
            for f in spark.read.parquet(table_path(folder, name)).schema.fields)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
                  f"SELECT {cols} FROM parquet.`{table_path(folder, name)}`")
    return database


def catalog_describe(spark: SparkSession, folder: str, database: str = "granary_sales") -> DataFrame:
    """Register the business tables in one database and list every column with its type."""
    register_tables(spark, folder, database)
    rows = []
    for name in CATALOG_TABLES:
        for pos, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), start=1):
            rows.append((name, col.name, pos, col.dataType.lower()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


# Reference SQL for the maintenance jobs, over views named like the stored tables.

BUYER_COLUMNS = [
    "customer_id", "company", "last_name", "first_name", "email_address", "job_title",
    "business_phone", "fax_number", "address", "city", "state_province", "zip_postal_code",
    "country_region", "notes",
]
CONTACT_COLUMNS = [
    "contact_id", "contact_kind", "company", "last_name", "first_name", "email_address",
    "job_title", "business_phone", "home_phone", "mobile_phone", "fax_number", "address", "city",
    "state_province", "zip_postal_code", "country_region", "web_page", "notes",
]

LATEST_CHANGE_SQL = """
SELECT * FROM buyer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
"""


def _merge_select(on_match, inserted):
    out = ["coalesce(b.customer_id, s.customer_id) AS customer_id"]
    for c in BUYER_COLUMNS[1:]:
        matched = f"s.{c}" if c in on_match else f"b.{c}"
        new = f"s.{c}" if c in inserted else "NULL"
        out.append(f"CASE WHEN b.customer_id IS NULL THEN {new} "
                   f"WHEN s.customer_id IS NOT NULL THEN {matched} ELSE b.{c} END AS {c}")
    return ",\n       ".join(out)


CUSTOMER_MERGE_SQL = f"""
WITH s AS ({LATEST_CHANGE_SQL})
SELECT {_merge_select(FEED_ATTRIBUTES, FEED_ATTRIBUTES)}
FROM buyers b FULL OUTER JOIN s ON b.customer_id = s.customer_id
"""

CUSTOMER_INSERT_OR_UPDATE_SQL = f"""
WITH s AS ({LATEST_CHANGE_SQL})
SELECT {_merge_select(ADDRESS_ATTRIBUTES, FEED_ATTRIBUTES)}
FROM buyers b FULL OUTER JOIN s ON b.customer_id = s.customer_id
"""

CUSTOMER_UPSERT_NON_NULL_SQL = f"""
WITH l AS (
  SELECT customer_id,
         {", ".join(f"last({c} ORDER BY changed_at, change_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                    for c in FEED_ATTRIBUTES)}
  FROM buyer_updates GROUP BY customer_id),
m AS (
  SELECT coalesce(b.customer_id, l.customer_id) AS customer_id,
         {", ".join(f"coalesce(l.{c}, b.{c}) AS {c}" if c in FEED_ATTRIBUTES else f"b.{c} AS {c}"
                    for c in BUYER_COLUMNS[1:])}
  FROM buyers b FULL OUTER JOIN l ON b.customer_id = l.customer_id)
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM m
"""

CUSTOMER_MERGE_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT * FROM buyer_updates),
w AS (SELECT *, lag(company) OVER w AS pc, lag(email_address) OVER w AS pe, lag(city) OVER w AS pci,
             row_number() OVER w AS rn
      FROM u WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id))
SELECT w.change_id, w.customer_id,
       CASE WHEN w.rn = 1 AND b.customer_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action,
       CASE WHEN w.rn = 1 THEN b.company ELSE w.pc END AS old_company, w.company AS new_company,
       CASE WHEN w.rn = 1 THEN b.email_address ELSE w.pe END AS old_email_address,
       w.email_address AS new_email_address,
       CASE WHEN w.rn = 1 THEN b.city ELSE w.pci END AS old_city, w.city AS new_city
FROM w LEFT JOIN buyers b USING (customer_id)
"""

CUSTOMER_DIMENSION_MERGE_SQL = f"""
WITH d AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM buyers),
s AS ({LATEST_CHANGE_SQL})
SELECT d.customer_key, d.customer_id,
       {", ".join(f"CASE WHEN s.customer_id IS NOT NULL THEN s.{c} ELSE d.{c} END AS {c}"
                  if c in DIMENSION_ATTRIBUTES else f"d.{c}"
                  for c in ["company", "last_name", "first_name", "job_title", "business_phone",
                            "fax_number", "address", "city", "state_province", "zip_postal_code",
                            "country_region"])}
FROM d LEFT JOIN s USING (customer_id)
UNION ALL
SELECT (SELECT max(customer_key) FROM d) + row_number() OVER (ORDER BY s.customer_id), s.customer_id,
       s.company, s.last_name, s.first_name, NULL, s.business_phone, NULL, s.address, s.city,
       s.state_province, s.zip_postal_code, s.country_region
FROM s WHERE s.customer_id NOT IN (SELECT customer_id FROM buyers)
"""

CUSTOMER_RECORD_UPDATE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN customer_id = {DEFAULT_CUSTOMER} THEN '{DEFAULT_CORRECTION[c]}' ELSE {c} END AS {c}"
    if c in DEFAULT_CORRECTION else c for c in BUYER_COLUMNS) + " FROM buyers"

ZERO_STOCK_MOVES_DELETE_SQL = "SELECT * FROM stock_moves WHERE quantity IS NULL OR quantity <> 0"

DUPLICATE_READINGS_SQL = """
SELECT device_id, mrn, time, heartrate, count(*) OVER (PARTITION BY device_id, mrn, time) AS dup_count
FROM heart_readings QUALIFY dup_count > 1
"""

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.5 AS kept FROM contacts"
    for c in CONTACT_COLUMNS)

CATALOG_DESCRIBE_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INT) AS position,
       CASE lower(data_type) WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('order_lines', 'stock_moves', 'purchase_lines', 'products', 'buyers', 'contacts')
"""
