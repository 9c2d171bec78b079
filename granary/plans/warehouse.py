"""Star-schema jobs: dimensions, facts and key integration over the landed business tables.

Each job takes the session and the folder that holds the stored tables, builds one
lazy plan per output table, writes it where a step says so, and returns the result.

Landed streams repeat lines across files, so every fact first keeps one line per
business id from its earliest landing file. Bounded dimensions (products, contacts)
are broadcast; the customer dimension grows with the business and is joined after a
size check, with adaptive execution splitting the hot customer's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.dimensions import (date_dimension, date_key, extended_date_dimension,
                                          keyed_dimension, lookup_key)
from granary.operators.keys import distinct_first_landing, surrogate_key
from granary.session import join_small
from granary.sources.files import materialize
from granary.sources.tables import read_table

PRODUCT_DIMENSION_COLUMNS = [
    "product_id", "product_code", "product_name", "category", "quantity_per_unit",
    "standard_cost", "list_price", "reorder_level", "target_level",
    "minimum_reorder_quantity", "discontinued",
]
CUSTOMER_DIMENSION_COLUMNS = [
    "customer_id", "company", "last_name", "first_name", "job_title", "business_phone",
    "fax_number", "address", "city", "state_province", "zip_postal_code", "country_region",
]
EMPLOYEE_DIMENSION_COLUMNS = [
    "contact_id", "last_name", "first_name", "email_address", "job_title", "business_phone",
    "home_phone", "mobile_phone", "fax_number", "address", "city", "state_province",
    "zip_postal_code", "country_region", "web_page", "notes",
]
# The literal text some source systems export for a missing value.
NULL_TEXT = "NULL"


def build_product_dimension(products: DataFrame) -> DataFrame:
    return keyed_dimension(products, "product_id", "product_key", PRODUCT_DIMENSION_COLUMNS)


def build_customer_dimension(buyers: DataFrame) -> DataFrame:
    return keyed_dimension(buyers, "customer_id", "customer_key", CUSTOMER_DIMENSION_COLUMNS)


def null_text_to_null(df: DataFrame, marker: str = NULL_TEXT) -> DataFrame:
    """Turn string values exactly equal to ``marker`` into real nulls."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == marker, None).otherwise(F.col(c)) for c in strings})


def build_employee_dimension(contacts: DataFrame) -> DataFrame:
    employees = null_text_to_null(contacts.where(F.col("contact_kind") == "employee"))
    return keyed_dimension(employees, "contact_id", "employee_key", EMPLOYEE_DIMENSION_COLUMNS,
                           {"contact_id": "employee_id"})


def build_contact_keys(contacts: DataFrame, kind: str, key_name: str) -> DataFrame:
    """(contact_id, key) for one contact kind, keys 1..n by contact_id."""
    return surrogate_key(contacts.where(F.col("contact_kind") == kind).select("contact_id"),
                         ["contact_id"], key_name)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: gapless product_key in product_id order, written as a table."""
    return materialize(spark, build_product_dimension(read_table(spark, folder, "products")),
                       "product_dimension")


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: gapless customer_key in customer_id order, written as a table."""
    return materialize(spark, build_customer_dimension(read_table(spark, folder, "buyers")),
                       "customer_dimension")


def employee_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Employee dimension from contacts, with literal 'NULL' text made null."""
    return materialize(spark, build_employee_dimension(read_table(spark, folder, "contacts")),
                       "employee_dimension")


def order_date_range(order_lines: DataFrame) -> tuple[dt.date, dt.date]:
    """Earliest and latest order day (one small aggregate)."""
    row = order_lines.agg(F.min(F.to_date("order_date")).alias("lo"),
                          F.max(F.to_date("order_date")).alias("hi")).first()
    return row["lo"], row["hi"]


def date_dimension_for_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 23-column date dimension spanning every order day, written as a table."""
    lo, hi = order_date_range(read_table(spark, folder, "order_lines"))
    return materialize(spark, date_dimension(spark, lo, hi), "date_dimension")


def extended_date_dimension_for_orders(spark: SparkSession, folder: str,
                                       as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """The 41-column extended calendar over the order period (end exclusive), offsets from ``as_of``."""
    lo, hi = order_date_range(read_table(spark, folder, "order_lines"))
    return extended_date_dimension(spark, lo, hi + dt.timedelta(days=1), as_of)


def build_order_fact(order_lines: DataFrame, buyers: DataFrame, contacts: DataFrame,
                     products: DataFrame) -> DataFrame:
    lines = distinct_first_landing(order_lines, "order_detail_id")
    customers = build_customer_dimension(buyers)
    employees = build_employee_dimension(contacts)
    product_dim = build_product_dimension(products)
    shippers = build_contact_keys(contacts, "shipper", "shipper_key")
    fact = lookup_key(lines, customers, "customer_id", "customer_id", "customer_key", how="inner")
    fact = lookup_key(fact, employees, "employee_id", "employee_id", "employee_key", how="inner",
                      broadcast_bounded=True)
    fact = lookup_key(fact, product_dim, "product_id", "product_id", "product_key", how="inner",
                      broadcast_bounded=True)
    fact = lookup_key(fact, shippers, "shipper_id", "contact_id", "shipper_key",
                      broadcast_bounded=True)
    fact = fact.select(
        "order_id", "order_detail_id", "customer_key", "employee_key", "product_key", "shipper_key",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("paid_date")).alias("paid_date_key"),
        date_key(F.col("shipped_date")).alias("shipped_date_key"),
        "quantity", "unit_price", "discount", "shipping_fee", "taxes", "tax_rate",
        "payment_type", "order_status", "order_details_status",
    )
    # The fact has at most as many rows as the landed lines: a bound from a plain scan count.
    return surrogate_key(fact, ["order_detail_id"], "fact_order_key", max_rows=order_lines.count())


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Line-grain sales fact with customer, employee, product, shipper and date keys."""
    fact = build_order_fact(*(read_table(spark, folder, n)
                              for n in ("order_lines", "buyers", "contacts", "products")))
    return materialize(spark, fact, "order_fact")


def build_inventory_fact(stock_moves: DataFrame, products: DataFrame) -> DataFrame:
    moves = distinct_first_landing(stock_moves.select(
        "inventory_transaction_id", "landing_file", "product_id", "transaction_type",
        "transaction_created_date", "transaction_modified_date", "quantity"), "inventory_transaction_id")
    fact = lookup_key(moves, build_product_dimension(products), "product_id", "product_id",
                      "product_key", how="inner", broadcast_bounded=True)
    return fact.select(
        "inventory_transaction_id", "product_key", "transaction_type",
        date_key(F.col("transaction_created_date")).alias("created_date_key"),
        date_key(F.col("transaction_modified_date")).alias("modified_date_key"),
        "quantity",
    )


def inventory_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct stock movement of a known product, with product and date keys."""
    fact = build_inventory_fact(read_table(spark, folder, "stock_moves"),
                                read_table(spark, folder, "products"))
    return materialize(spark, fact, "inventory_fact")


def build_purchase_fact(purchase_lines: DataFrame, contacts: DataFrame,
                        products: DataFrame) -> DataFrame:
    lines = distinct_first_landing(purchase_lines, "purchase_order_detail_id")
    employees = build_employee_dimension(contacts).select("employee_id", "employee_key")
    suppliers = build_contact_keys(contacts, "supplier", "supplier_key")
    fact = lookup_key(lines, build_product_dimension(products), "product_id", "product_id",
                      "product_key", how="inner", broadcast_bounded=True)
    fact = lookup_key(fact, suppliers, "supplier_id", "contact_id", "supplier_key",
                      broadcast_bounded=True)
    for role in ("created_by", "approved_by", "submitted_by"):
        fact = lookup_key(fact, employees, role, "employee_id", "employee_key", f"{role}_key",
                          broadcast_bounded=True)
    return fact.select(
        "purchase_order_id", "purchase_order_detail_id", "product_key", "supplier_key",
        "created_by_key", "approved_by_key", "submitted_by_key",
        date_key(F.col("submitted_date")).alias("submitted_date_key"),
        date_key(F.col("creation_date")).alias("creation_date_key"),
        date_key(F.col("approved_date")).alias("approved_date_key"),
        date_key(F.col("date_received")).alias("received_date_key"),
        "inventory_id", "posted_to_inventory", "quantity", "unit_cost", "shipping_fee", "taxes",
        "payment_amount", "payment_method", "purchase_order_status",
    )


def purchase_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase fact: supplier, product, three employee roles, four date roles, inventory link."""
    fact = build_purchase_fact(read_table(spark, folder, "purchase_lines"),
                               read_table(spark, folder, "contacts"),
                               read_table(spark, folder, "products"))
    return materialize(spark, fact, "purchase_fact")


def purchase_inventory_link(spark: SparkSession, folder: str) -> DataFrame:
    """Attach to each purchase line the inventory fact key of the movement it was posted to.

    The inventory fact acts as a dimension of the purchase fact; it grows with the
    data, so the join is not hinted.
    """
    landed = read_table(spark, folder, "purchase_lines").select(
        "purchase_order_id", "purchase_order_detail_id", "landing_file", "product_id", "inventory_id",
        "quantity", "unit_cost")
    lines = distinct_first_landing(landed, "purchase_order_detail_id")
    inv = build_inventory_fact(read_table(spark, folder, "stock_moves"),
                               read_table(spark, folder, "products"))
    inv_keys = surrogate_key(inv.select("inventory_transaction_id"), ["inventory_transaction_id"],
                             "inventory_fact_key",
                             max_rows=read_table(spark, folder, "stock_moves").count())
    linked = lines.join(inv_keys, lines["inventory_id"] == inv_keys["inventory_transaction_id"], "left")
    return linked.select("purchase_order_id", "purchase_order_detail_id", "product_id",
                         "inventory_id", "inventory_fact_key", "quantity", "unit_cost")


def order_date_key_integration(spark: SparkSession, folder: str) -> DataFrame:
    """Add order, shipped and paid date keys to the stored order lines by a joined update.

    The stored lines gain three empty key columns, then a left join against the date
    dimension fills them; dates outside the dimension keep null keys. The rewritten
    fact goes to a new location, and re-running gives the same keys.
    """
    lines = read_table(spark, folder, "order_lines").select(
        "order_detail_id", "landing_file", "order_date", "shipped_date", "paid_date")
    lo, hi = order_date_range(lines)
    dim = date_dimension(spark, lo, hi).select("full_date", "date_key")
    stored = materialize(spark, lines.withColumns(
        {f"{c}_key": F.lit(None).cast("int") for c in ("order_date", "shipped_date", "paid_date")}),
        "order_lines_with_date_keys")
    filled = stored
    for c in ("order_date", "shipped_date", "paid_date"):
        keyed = dim.select(F.col("full_date").alias(f"_{c}_day"), F.col("date_key").alias(f"_{c}_k"))
        filled = join_small(filled, keyed, F.to_date(filled[c]) == keyed[f"_{c}_day"], "left")
        filled = filled.withColumn(f"{c}_key", F.coalesce(F.col(f"_{c}_k"), F.col(f"{c}_key")))
    filled = filled.select("order_detail_id", "landing_file", "order_date", "order_date_key",
                           "shipped_date", "shipped_date_key", "paid_date", "paid_date_key")
    return materialize(spark, filled, "order_lines_with_date_keys")


# Reference SQL for the warehouse jobs, over views named like the stored tables.

LANDED_COLUMNS = {
    "order_lines": ["order_id", "order_detail_id", "customer_id", "employee_id", "product_id", "shipper_id",
                    "order_date", "paid_date", "shipped_date", "payment_type", "quantity", "unit_price",
                    "discount", "shipping_fee", "taxes", "tax_rate", "order_status", "order_details_status",
                    "landing_file"],
    "stock_moves": ["inventory_transaction_id", "transaction_type", "transaction_created_date",
                    "transaction_modified_date", "product_id", "quantity", "comments", "landing_file"],
    "purchase_lines": ["purchase_order_id", "purchase_order_detail_id", "product_id", "supplier_id",
                       "inventory_id", "created_by", "approved_by", "submitted_by", "posted_to_inventory",
                       "submitted_date", "creation_date", "approved_date", "date_received", "quantity",
                       "unit_cost", "shipping_fee", "taxes", "payment_amount", "payment_method",
                       "purchase_order_status", "landing_file"],
}


def first_landing_sql(table: str, key: str) -> str:
    """One row per ``key`` from its earliest landing file; copies in that file tie-break on the whole row."""
    rest = [c for c in LANDED_COLUMNS[table] if c not in (key, "landing_file")]
    order = ", ".join(["landing_file"] + [f"{c} ASC NULLS FIRST" for c in rest])
    return (f"SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1")


PRODUCT_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_code, product_name,
       category, quantity_per_unit, standard_cost, list_price, reorder_level, target_level,
       minimum_reorder_quantity, discontinued
FROM products
"""

CUSTOMER_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, company, last_name,
       first_name, job_title, business_phone, fax_number, address, city, state_province,
       zip_postal_code, country_region
FROM buyers
"""

EMPLOYEE_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY contact_id) AS employee_key, contact_id AS employee_id,
       nullif(last_name, 'NULL') AS last_name, nullif(first_name, 'NULL') AS first_name,
       nullif(email_address, 'NULL') AS email_address, nullif(job_title, 'NULL') AS job_title,
       nullif(business_phone, 'NULL') AS business_phone, nullif(home_phone, 'NULL') AS home_phone,
       nullif(mobile_phone, 'NULL') AS mobile_phone, nullif(fax_number, 'NULL') AS fax_number,
       nullif(address, 'NULL') AS address, nullif(city, 'NULL') AS city,
       nullif(state_province, 'NULL') AS state_province, nullif(zip_postal_code, 'NULL') AS zip_postal_code,
       nullif(country_region, 'NULL') AS country_region, nullif(web_page, 'NULL') AS web_page,
       nullif(notes, 'NULL') AS notes
FROM contacts WHERE contact_kind = 'employee'
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_lines),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
f AS (SELECT d, CAST(d + INTERVAL 6 MONTH AS DATE) AS fd FROM s)
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d AS full_date,
       strftime(d, '%Y/%m/%d') AS date_name, strftime(d, '%m/%d/%Y') AS date_name_us,
       strftime(d, '%d/%m/%Y') AS date_name_eu, CAST(dayofweek(d) + 1 AS INT) AS day_of_week,
       dayname(d) AS day_name_of_week, CAST(day(d) AS INT) AS day_of_month,
       CAST(dayofyear(d) AS INT) AS day_of_year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_weekend,
       CAST(weekofyear(d) AS INT) AS week_of_year, monthname(d) AS month_name,
       CAST(month(d) AS INT) AS month_of_year,
       CASE WHEN last_day(d) = d THEN 'Y' ELSE 'N' END AS is_last_day_of_month,
       CAST(quarter(d) AS INT) AS calendar_quarter, CAST(year(d) AS INT) AS calendar_year,
       strftime(d, '%Y-%m') AS calendar_year_month, strftime(d, '%Y') || 'Q' || quarter(d) AS calendar_year_qtr,
       CAST(month(fd) AS INT) AS fiscal_month_of_year, CAST(quarter(fd) AS INT) AS fiscal_quarter,
       CAST(year(fd) AS INT) AS fiscal_year, strftime(fd, '%Y-%m') AS fiscal_year_month,
       strftime(fd, '%Y') || 'Q' || quarter(fd) AS fiscal_year_qtr
FROM f
"""

ORDER_FACT_SQL = f"""
WITH l AS ({first_landing_sql("order_lines", "order_detail_id")}),
c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM buyers),
e AS (SELECT contact_id, row_number() OVER (ORDER BY contact_id) AS employee_key FROM contacts
      WHERE contact_kind = 'employee'),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM products),
s AS (SELECT contact_id, row_number() OVER (ORDER BY contact_id) AS shipper_key FROM contacts
      WHERE contact_kind = 'shipper'),
f AS (
  SELECT l.order_id, l.order_detail_id, c.customer_key, e.employee_key, p.product_key, s.shipper_key,
         CAST(strftime(l.order_date, '%Y%m%d') AS INT) AS order_date_key,
         CAST(strftime(l.paid_date, '%Y%m%d') AS INT) AS paid_date_key,
         CAST(strftime(l.shipped_date, '%Y%m%d') AS INT) AS shipped_date_key,
         l.quantity, l.unit_price, l.discount, l.shipping_fee, l.taxes, l.tax_rate,
         l.payment_type, l.order_status, l.order_details_status
  FROM l JOIN c ON c.customer_id = l.customer_id JOIN e ON e.contact_id = l.employee_id
  JOIN p ON p.product_id = l.product_id LEFT JOIN s ON s.contact_id = l.shipper_id)
SELECT row_number() OVER (ORDER BY order_detail_id) AS fact_order_key, * FROM f
"""

INVENTORY_FACT_SQL = f"""
WITH m AS ({first_landing_sql("stock_moves", "inventory_transaction_id")}),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM products)
SELECT m.inventory_transaction_id, p.product_key, m.transaction_type,
       CAST(strftime(m.transaction_created_date, '%Y%m%d') AS INT) AS created_date_key,
       CAST(strftime(m.transaction_modified_date, '%Y%m%d') AS INT) AS modified_date_key, m.quantity
FROM m JOIN p USING (product_id)
"""

PURCHASE_FACT_SQL = f"""
WITH l AS ({first_landing_sql("purchase_lines", "purchase_order_detail_id")}),
e AS (SELECT contact_id, row_number() OVER (ORDER BY contact_id) AS k FROM contacts
      WHERE contact_kind = 'employee'),
s AS (SELECT contact_id, row_number() OVER (ORDER BY contact_id) AS k FROM contacts
      WHERE contact_kind = 'supplier'),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM products)
SELECT l.purchase_order_id, l.purchase_order_detail_id, p.product_key, s.k AS supplier_key,
       ec.k AS created_by_key, ea.k AS approved_by_key, es.k AS submitted_by_key,
       CAST(strftime(l.submitted_date, '%Y%m%d') AS INT) AS submitted_date_key,
       CAST(strftime(l.creation_date, '%Y%m%d') AS INT) AS creation_date_key,
       CAST(strftime(l.approved_date, '%Y%m%d') AS INT) AS approved_date_key,
       CAST(strftime(l.date_received, '%Y%m%d') AS INT) AS received_date_key,
       l.inventory_id, l.posted_to_inventory, l.quantity, l.unit_cost, l.shipping_fee, l.taxes,
       l.payment_amount, l.payment_method, l.purchase_order_status
FROM l JOIN p USING (product_id)
LEFT JOIN s ON s.contact_id = l.supplier_id
LEFT JOIN e ec ON ec.contact_id = l.created_by
LEFT JOIN e ea ON ea.contact_id = l.approved_by
LEFT JOIN e es ON es.contact_id = l.submitted_by
"""

PURCHASE_INVENTORY_LINK_SQL = f"""
WITH l AS ({first_landing_sql("purchase_lines", "purchase_order_detail_id")}),
m AS (SELECT inventory_transaction_id FROM ({first_landing_sql("stock_moves", "inventory_transaction_id")})
      WHERE product_id IN (SELECT product_id FROM products)),
k AS (SELECT inventory_transaction_id, row_number() OVER (ORDER BY inventory_transaction_id) AS inventory_fact_key FROM m)
SELECT l.purchase_order_id, l.purchase_order_detail_id, l.product_id, l.inventory_id, k.inventory_fact_key,
       l.quantity, l.unit_cost
FROM l LEFT JOIN k ON k.inventory_transaction_id = l.inventory_id
"""

ORDER_DATE_KEY_INTEGRATION_SQL = """
WITH b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_lines)
SELECT order_detail_id, landing_file,
       order_date, CASE WHEN CAST(order_date AS DATE) BETWEEN lo AND hi THEN CAST(strftime(order_date, '%Y%m%d') AS INT) END AS order_date_key,
       shipped_date, CASE WHEN CAST(shipped_date AS DATE) BETWEEN lo AND hi THEN CAST(strftime(shipped_date, '%Y%m%d') AS INT) END AS shipped_date_key,
       paid_date, CASE WHEN CAST(paid_date AS DATE) BETWEEN lo AND hi THEN CAST(strftime(paid_date, '%Y%m%d') AS INT) END AS paid_date_key
FROM order_lines, b
"""
