"""Business reports over the product, customer and order tables.

Every report reads whole tables. Heavy inputs are aggregated first (map-side
combined, so the hot customer shrinks before any shuffle) and only then joined
to the bounded master tables. Scalar statistics are computed once and passed
as literals, never joined as a one-row table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.dates import utc_instant
from granary.operators.dimensions import day_spine
from granary.operators.keys import all_latest_per_key, distinct_first_landing, last_per_key
from granary.operators.maintenance import check_unique
from granary.plans.warehouse import first_landing_sql
from granary.session import join_small, run_folder
from granary.sources.files import export_key_ranges
from granary.sources.tables import read_table

log = logging.getLogger(__name__)


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` (top-k, then number k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_priced_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten dearest products, ties by product_id."""
    p = read_table(spark, folder, "products").select("product_id", "product_name", "list_price")
    ranked = _ranked(p, [F.desc("list_price"), F.asc("product_id")], k)
    return ranked.select("rank", "product_id", "product_name", "list_price")


def price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product tying for the highest ('max') or lowest ('min') list price."""
    p = read_table(spark, folder, "products").select("product_id", "product_name", "list_price")
    hi, lo = p.agg(F.max("list_price"), F.min("list_price")).first()
    at_max = p.where(F.col("list_price") == F.lit(hi)).withColumn("extreme", F.lit("max"))
    at_min = p.where(F.col("list_price") == F.lit(lo)).withColumn("extreme", F.lit("min"))
    return at_max.unionByName(at_min).select("extreme", "product_id", "product_name", "list_price")


def above_average_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products priced strictly above the exact mean list price (compared as price * n > total)."""
    p = read_table(spark, folder, "products").select("product_id", "product_name", "list_price")
    n, total = p.agg(F.count(F.lit(1)), F.sum("list_price")).first()
    return p.where(F.col("list_price") * F.lit(n) > F.lit(total))


def category_stock_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: current, discontinued, and reorder level at most a fifth of target."""
    p = read_table(spark, folder, "products")
    return p.groupBy("category").agg(
        F.count_if(~F.col("discontinued")).alias("current_count"),
        F.count_if(F.col("discontinued")).alias("discontinued_count"),
        F.count_if(F.col("reorder_level") * 5 <= F.col("target_level")).alias("low_reorder_count"),
    )


def suppliers_of(contacts: DataFrame) -> DataFrame:
    return contacts.where(F.col("contact_kind") == "supplier")


def product_supplier_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product and listed supplier (the ';'-separated list flattened)."""
    p = read_table(spark, folder, "products")
    pieces = p.select("product_id", "product_name", "category",
                      F.explode(F.split("supplier_ids", ";")).alias("piece"))
    ids = pieces.select("product_id", "product_name", "category",
                        F.expr("try_cast(trim(piece) AS BIGINT)").alias("supplier_id"),
                        F.trim("piece").alias("piece")).where(F.col("piece") != "")
    ids = ids.where(F.col("supplier_id").isNotNull()).drop("piece").distinct()
    sup = suppliers_of(read_table(spark, folder, "contacts")).select(
        F.col("contact_id").alias("supplier_id"), F.col("company").alias("supplier_company"),
        F.col("country_region").alias("supplier_country"))
    return ids.join(F.broadcast(sup), "supplier_id", "left").select(
        "product_id", "product_name", "category", "supplier_id", "supplier_company", "supplier_country")


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with its distinct order count and its row count in a left join to orders."""
    buyers = read_table(spark, folder, "buyers").select("customer_id", "company")
    orders = read_table(spark, folder, "order_lines").select("order_id", "customer_id").distinct()
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = buyers.join(per, "customer_id", "left")
    return joined.select("customer_id", "company",
                         F.coalesce("_n", F.lit(0)).cast("bigint").alias("order_count"),
                         F.coalesce("_n", F.lit(1)).cast("bigint").alias("joined_rows"))


def orphan_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer is missing from the customer master, with their line counts."""
    lines = read_table(spark, folder, "order_lines").select("order_id", "customer_id")
    per = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("line_rows"))
    buyers = read_table(spark, folder, "buyers").select("customer_id")
    return per.join(buyers, "customer_id", "left_anti").select("order_id", "customer_id", "line_rows")


def distinct_order_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns of each order line, taken from its earliest landing file."""
    lines = read_table(spark, folder, "order_lines").select("order_detail_id", "landing_file", *columns)
    return distinct_first_landing(lines, "order_detail_id")


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and unit price totals per customer last name over distinct order lines."""
    per_customer = distinct_order_lines(spark, folder, "customer_id", "quantity", "unit_price").groupBy("customer_id").agg(
        F.sum("quantity").alias("q"), F.sum("unit_price").alias("p"))
    buyers = read_table(spark, folder, "buyers").select("customer_id", "last_name")
    joined = per_customer.join(buyers, "customer_id")
    return joined.groupBy("last_name").agg(F.sum("q").alias("total_quantity"),
                                           F.sum("p").alias("total_unit_price"))


def shipping_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping fee per shipper, each order's fee counted once."""
    lines = read_table(spark, folder, "order_lines").where(F.col("shipper_id").isNotNull())
    orders = lines.groupBy("order_id", "shipper_id").agg(F.max("shipping_fee").alias("fee"))
    per = orders.groupBy("shipper_id").agg(F.count(F.lit(1)).alias("order_count"),
                                           F.sum("fee").alias("total_shipping_fee"))
    shippers = read_table(spark, folder, "contacts").where(F.col("contact_kind") == "shipper") \
        .select(F.col("contact_id").alias("shipper_id"), "company")
    return per.join(F.broadcast(shippers), "shipper_id", "left").select(
        "shipper_id", "company", "order_count", "total_shipping_fee")


def customer_monthly_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per customer and month, with the customer's total beside each row."""
    lines = read_table(spark, folder, "order_lines").where(F.col("order_date").isNotNull())
    monthly = lines.groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("line_count"))
    # The window runs over the monthly aggregate: a handful of rows per customer.
    return monthly.withColumn("customer_total",
                              F.sum("line_count").over(Window.partitionBy("customer_id")))


def best_customers(spark: SparkSession, folder: str, min_units: int = 750) -> DataFrame:
    """Customers whose floored unit total over distinct lines reaches ``min_units``."""
    per = distinct_order_lines(spark, folder, "customer_id", "quantity").groupBy("customer_id").agg(
        F.floor(F.sum("quantity")).cast("bigint").alias("total_units"))
    best = per.where(F.col("total_units") >= min_units)
    buyers = read_table(spark, folder, "buyers").select("customer_id", "company")
    return best.join(buyers, "customer_id", "left").select("customer_id", "company", "total_units")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines").select("customer_id", "order_id", "order_date") \
        .where(F.col("order_date").isNotNull()).distinct()


def latest_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on each customer's latest order date, ties kept."""
    return all_latest_per_key(_orders(spark, folder), "customer_id", "order_date") \
        .select("customer_id", "order_id", "order_date")


def latest_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one latest order per customer, date ties broken by the higher order id."""
    return last_per_key(_orders(spark, folder), ["customer_id"], ["order_date", "order_id"]) \
        .select("customer_id", "order_id", "order_date")


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten products with the highest net revenue over distinct lines."""
    lines = distinct_order_lines(spark, folder, "product_id", "quantity", "unit_price", "discount")
    rev = (F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount")))
    per = lines.where(rev.isNotNull()).groupBy("product_id").agg(F.sum(rev).alias("revenue"))
    names = read_table(spark, folder, "products").select("product_id", "product_name")
    named = per.join(F.broadcast(names), "product_id", "left")
    ranked = _ranked(named, [F.desc("revenue"), F.asc("product_id")], k)
    return ranked.select("rank", "product_id", "product_name", "revenue")


def city_set_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union, intersection and both differences of customer and contact cities."""
    a = read_table(spark, folder, "buyers").select("city")
    b = read_table(spark, folder, "contacts").select("city")
    parts = [(a.union(b).distinct(), "union"), (a.intersect(b), "intersect"),
             (a.subtract(b), "buyers_only"), (b.subtract(a), "contacts_only")]
    tagged = [df.select(F.lit(op).alias("set_op"), "city") for df, op in parts]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def approx_monthly_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order month, estimated with a HyperLogLog++ sketch (1% error)."""
    lines = read_table(spark, folder, "order_lines").where(F.col("order_date").isNotNull())
    return lines.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))


def daily_order_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the order period with its distinct order count (zero on empty days)."""
    lines = read_table(spark, folder, "order_lines").where(F.col("order_date").isNotNull())
    per_day = lines.select(F.to_date("order_date").alias("day"), "order_id").distinct() \
        .groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    lo, hi = lines.agg(F.min(F.to_date("order_date")), F.max(F.to_date("order_date"))).first()
    spine = day_spine(spark, lo, hi, name="day")
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count"),
        F.last_day("day").alias("month_end"))


def order_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line id breaking a key, not-null or foreign-key rule, with the rows breaking it."""
    lines = read_table(spark, folder, "order_lines").select(
        "order_detail_id", "order_date", "quantity", "employee_id", "customer_id", "product_id")
    buyers = read_table(spark, folder, "buyers").select("customer_id", F.lit(True).alias("_cust"))
    products = read_table(spark, folder, "products").select("product_id", F.lit(True).alias("_prod"))
    employees = read_table(spark, folder, "contacts").where(F.col("contact_kind") == "employee") \
        .select(F.col("contact_id").alias("employee_id"), F.lit(True).alias("_emp"))
    flagged = join_small(lines, buyers, "customer_id", "left") \
        .join(F.broadcast(products), "product_id", "left") \
        .join(F.broadcast(employees), "employee_id", "left")
    rules = F.array(
        F.when(F.col("order_date").isNull(), F.lit("null_order_date")),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("employee_id").isNull(), F.lit("null_employee")),
        F.when(F.col("_cust").isNull(), F.lit("unknown_customer")),
        F.when(F.col("_prod").isNull(), F.lit("unknown_product")),
        F.when(F.col("employee_id").isNotNull() & F.col("_emp").isNull(), F.lit("unknown_employee")),
    )
    broken = flagged.select("order_detail_id", F.explode(F.array_compact(rules)).alias("violation")) \
        .groupBy("order_detail_id", "violation").agg(F.count(F.lit(1)).alias("rows"))
    dupes = check_unique(lines, "order_detail_id").select(
        "order_detail_id", F.lit("duplicate_key").alias("violation"), "rows")
    return broken.unionByName(dupes)


def negative_quantity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Drop order lines with negative quantity (missing quantities stay) and log how many went."""
    lines = read_table(spark, folder, "order_lines").select("order_detail_id", "landing_file", "quantity")
    dropped = lines.where(F.col("quantity") < 0).count()
    log.info("negative_quantity_filter dropped %d order lines with negative quantity", dropped)
    return lines.where(F.col("quantity").isNull() | (F.col("quantity") >= 0))


def order_batch_export(spark: SparkSession, folder: str, width: int = 1_000_000) -> DataFrame:
    """Write order lines in order-id ranges of ``width``, one folder per batch; summarise the written batches."""
    out = run_folder(spark, "order_batch_export")
    export_key_ranges(read_table(spark, folder, "order_lines"), "order_id", out, width)
    written = spark.read.parquet(out)
    return written.groupBy(F.col("batch_start").cast("bigint").alias("batch_start")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"))


def category_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per calendar month (years pooled) and product category.

    Every landed line counts. A line is kept when its customer, employee and product
    are known and its order date is present; counts are lines, not units.
    """
    lines = read_table(spark, folder, "order_lines").where(F.col("order_date").isNotNull())
    per = lines.groupBy("customer_id", "employee_id", "product_id",
                        F.month("order_date").alias("month_of_year")).agg(F.count(F.lit(1)).alias("n"))
    buyers = read_table(spark, folder, "buyers").select("customer_id")
    employees = read_table(spark, folder, "contacts").where(F.col("contact_kind") == "employee") \
        .select(F.col("contact_id").alias("employee_id"))
    products = read_table(spark, folder, "products").select("product_id", "category")
    kept = per.join(buyers, "customer_id", "left_semi") \
        .join(F.broadcast(employees), "employee_id", "left_semi") \
        .join(F.broadcast(products), "product_id")
    return kept.groupBy("month_of_year", "category").agg(F.sum("n").alias("product_count")).select(
        "month_of_year",
        F.date_format(F.make_date(F.lit(2000), F.col("month_of_year"), F.lit(1)), "MMMM").alias("month_name"),
        "category", "product_count")


def changed_customers_since(spark: SparkSession, folder: str,
                            since: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Customer changes strictly after ``since``, exact repeats once (an incremental extract)."""
    feed = read_table(spark, folder, "buyer_updates")
    return feed.where(F.col("changed_at") > utc_instant(since)).distinct()


def latest_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most recent change (greatest changed_at, then change_id)."""
    feed = read_table(spark, folder, "buyer_updates")
    latest = last_per_key(feed, ["customer_id"], ["changed_at", "change_id"])
    return latest.select("customer_id", *[c for c in feed.columns if c != "customer_id"])


def product_listings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Product listings in long form: available (not discontinued), priced under 20, priced
    15 to 20 inclusive, and the ten dearest (ties by product_id)."""
    p = read_table(spark, folder, "products").select("product_id", "product_name", "quantity_per_unit",
                                                     "list_price", "discontinued")
    cols = ["product_id", "product_name", "quantity_per_unit", "list_price"]
    parts = [
        p.where(~F.col("discontinued")).select(F.lit("available").alias("listing"), *cols),
        p.where(F.col("list_price") < 20).select(F.lit("under_20").alias("listing"), *cols),
        p.where(F.col("list_price").between(15, 20)).select(F.lit("between_15_and_20").alias("listing"), *cols),
        p.orderBy(F.desc("list_price"), F.asc("product_id")).limit(k).select(F.lit("ten_dearest").alias("listing"), *cols),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stock movements of known products: count and quantity per category and transaction type."""
    from granary.plans.warehouse import build_inventory_fact
    fact = build_inventory_fact(read_table(spark, folder, "stock_moves"), read_table(spark, folder, "products"))
    per = fact.groupBy("product_key", "transaction_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    from granary.plans.warehouse import build_product_dimension
    cats = build_product_dimension(read_table(spark, folder, "products")).select("product_key", "category")
    return per.join(F.broadcast(cats), "product_key").groupBy("category", "transaction_type").agg(
        F.sum("n").alias("movement_count"), F.sum("q").alias("total_quantity"))


def purchases_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase lines per supplier company and product: quantity, unit cost and list price totals."""
    landed = read_table(spark, folder, "purchase_lines").select(
        "purchase_order_detail_id", "landing_file", "supplier_id", "product_id", "quantity", "unit_cost")
    lines = distinct_first_landing(landed, "purchase_order_detail_id")
    per = lines.groupBy("supplier_id", "product_id").agg(
        F.sum("quantity").alias("q"), F.sum("unit_cost").alias("c"), F.count(F.lit(1)).alias("n"))
    suppliers = suppliers_of(read_table(spark, folder, "contacts")).select(
        F.col("contact_id").alias("supplier_id"), "company")
    products = read_table(spark, folder, "products").select("product_id", "product_name", "list_price")
    joined = per.join(F.broadcast(suppliers), "supplier_id").join(F.broadcast(products), "product_id")
    return joined.groupBy("company", "product_name").agg(
        F.sum("q").alias("total_quantity"), F.sum("c").alias("total_unit_cost"),
        F.sum(F.col("list_price") * F.col("n")).alias("total_list_price"))


# Reference SQL for the reports above, over views named like the stored tables.
# Each states the same result in plain SQL, so tests can compare the two.

DISTINCT_LINES_SQL = first_landing_sql("order_lines", "order_detail_id")

CATEGORY_SALES_BY_MONTH_SQL = """
SELECT month(l.order_date) AS month_of_year, monthname(l.order_date) AS month_name,
       p.category, count(*) AS product_count
FROM order_lines l JOIN products p USING (product_id)
WHERE l.order_date IS NOT NULL
  AND l.customer_id IN (SELECT customer_id FROM buyers)
  AND l.employee_id IN (SELECT contact_id FROM contacts WHERE contact_kind = 'employee')
GROUP BY ALL
"""

TOP_PRICED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY list_price DESC, product_id) AS INT) AS rank,
       product_id, product_name, list_price
FROM products QUALIFY rank <= 10
"""

PRICE_EXTREMES_SQL = """
SELECT 'max' AS extreme, product_id, product_name, list_price FROM products
WHERE list_price = (SELECT max(list_price) FROM products)
UNION ALL
SELECT 'min', product_id, product_name, list_price FROM products
WHERE list_price = (SELECT min(list_price) FROM products)
"""

ABOVE_AVERAGE_PRODUCTS_SQL = """
SELECT product_id, product_name, list_price FROM products
WHERE list_price > (SELECT avg(list_price) FROM products)
"""

CATEGORY_STOCK_STATUS_SQL = """
SELECT category,
       count(*) FILTER (WHERE NOT discontinued) AS current_count,
       count(*) FILTER (WHERE discontinued) AS discontinued_count,
       count(*) FILTER (WHERE reorder_level <= 0.2 * target_level) AS low_reorder_count
FROM products GROUP BY category
"""

PRODUCT_SUPPLIER_LIST_SQL = """
WITH pieces AS (
  SELECT product_id, product_name, category,
         trim(unnest(string_split(supplier_ids, ';'))) AS piece
  FROM products WHERE supplier_ids IS NOT NULL)
SELECT DISTINCT p.product_id, p.product_name, p.category, TRY_CAST(p.piece AS BIGINT) AS supplier_id,
       c.company AS supplier_company, c.country_region AS supplier_country
FROM pieces p LEFT JOIN contacts c
  ON c.contact_id = TRY_CAST(p.piece AS BIGINT) AND c.contact_kind = 'supplier'
WHERE p.piece <> '' AND TRY_CAST(p.piece AS BIGINT) IS NOT NULL
"""

CUSTOMER_ORDER_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id FROM order_lines)
SELECT b.customer_id, b.company, count(o.order_id) AS order_count, count(*) AS joined_rows
FROM buyers b LEFT JOIN o USING (customer_id) GROUP BY b.customer_id, b.company
"""

ORPHAN_CUSTOMER_ORDERS_SQL = """
SELECT order_id, customer_id, count(*) AS line_rows FROM order_lines
WHERE customer_id NOT IN (SELECT customer_id FROM buyers) GROUP BY ALL
"""

SALES_BY_CUSTOMER_SQL = f"""
WITH l AS ({DISTINCT_LINES_SQL})
SELECT b.last_name, sum(l.quantity) AS total_quantity, sum(l.unit_price) AS total_unit_price
FROM l JOIN buyers b USING (customer_id) GROUP BY b.last_name
"""

SHIPPING_BY_SHIPPER_SQL = """
WITH o AS (SELECT order_id, shipper_id, max(shipping_fee) AS fee FROM order_lines
           WHERE shipper_id IS NOT NULL GROUP BY ALL)
SELECT o.shipper_id, c.company, count(*) AS order_count, sum(o.fee) AS total_shipping_fee
FROM o LEFT JOIN contacts c ON c.contact_id = o.shipper_id AND c.contact_kind = 'shipper'
GROUP BY ALL
"""

CUSTOMER_MONTHLY_LINE_COUNTS_SQL = """
SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS line_count,
       CAST(sum(count(*)) OVER (PARTITION BY customer_id) AS BIGINT) AS customer_total
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

BEST_CUSTOMERS_SQL = f"""
WITH l AS ({DISTINCT_LINES_SQL}),
t AS (SELECT customer_id, CAST(floor(sum(quantity)) AS BIGINT) AS total_units FROM l GROUP BY customer_id)
SELECT t.customer_id, b.company, t.total_units FROM t LEFT JOIN buyers b USING (customer_id)
WHERE t.total_units >= 750
"""

ORDERS_SQL = """
SELECT DISTINCT customer_id, order_id, order_date FROM order_lines WHERE order_date IS NOT NULL
"""

LATEST_ORDERS_PER_CUSTOMER_SQL = f"""
WITH o AS ({ORDERS_SQL})
SELECT customer_id, order_id, order_date FROM o
QUALIFY order_date = max(order_date) OVER (PARTITION BY customer_id)
"""

LATEST_ORDER_PER_CUSTOMER_SQL = f"""
WITH o AS ({ORDERS_SQL})
SELECT customer_id, order_id, order_date FROM o
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH l AS ({DISTINCT_LINES_SQL}),
r AS (SELECT product_id, sum(quantity * unit_price * (1 - discount)) AS revenue FROM l
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL
      GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.product_id) AS INT) AS rank,
       r.product_id, p.product_name, r.revenue
FROM r LEFT JOIN products p USING (product_id) QUALIFY rank <= 10
"""

CITY_SET_OPERATIONS_SQL = """
SELECT 'union' AS set_op, city FROM (SELECT city FROM buyers UNION SELECT city FROM contacts)
UNION ALL SELECT 'intersect', city FROM (SELECT city FROM buyers INTERSECT SELECT city FROM contacts)
UNION ALL SELECT 'buyers_only', city FROM (SELECT city FROM buyers EXCEPT SELECT city FROM contacts)
UNION ALL SELECT 'contacts_only', city FROM (SELECT city FROM contacts EXCEPT SELECT city FROM buyers)
"""

DAILY_ORDER_SPINE_SQL = """
WITH b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_lines),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT CAST(order_date AS DATE) AS day, count(DISTINCT order_id) AS n FROM order_lines
      WHERE order_date IS NOT NULL GROUP BY 1)
SELECT s.day, coalesce(c.n, 0) AS order_count, last_day(s.day) AS month_end FROM s LEFT JOIN c USING (day)
"""

ORDER_CONSTRAINT_VIOLATIONS_SQL = """
WITH l AS (
  SELECT *, customer_id IN (SELECT customer_id FROM buyers) AS kc,
         product_id IN (SELECT product_id FROM products) AS kp,
         coalesce(employee_id IN (SELECT contact_id FROM contacts WHERE contact_kind = 'employee'), false) AS ke
  FROM order_lines),
v AS (
  SELECT order_detail_id, 'null_order_date' AS violation FROM l WHERE order_date IS NULL
  UNION ALL SELECT order_detail_id, 'null_quantity' FROM l WHERE quantity IS NULL
  UNION ALL SELECT order_detail_id, 'null_employee' FROM l WHERE employee_id IS NULL
  UNION ALL SELECT order_detail_id, 'unknown_customer' FROM l WHERE NOT kc
  UNION ALL SELECT order_detail_id, 'unknown_product' FROM l WHERE NOT kp
  UNION ALL SELECT order_detail_id, 'unknown_employee' FROM l WHERE employee_id IS NOT NULL AND NOT ke)
SELECT order_detail_id, violation, count(*) AS rows FROM v GROUP BY ALL
UNION ALL
SELECT order_detail_id, 'duplicate_key', count(*) FROM order_lines GROUP BY order_detail_id HAVING count(*) > 1
"""

NEGATIVE_QUANTITY_FILTER_SQL = """
SELECT order_detail_id, landing_file, quantity FROM order_lines WHERE quantity IS NULL OR quantity >= 0
"""

ORDER_BATCH_EXPORT_SQL = """
SELECT CAST(floor(order_id / 1000000) * 1000000 AS BIGINT) AS batch_start, count(*) AS row_count,
       min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM order_lines GROUP BY 1
"""

CHANGED_CUSTOMERS_SINCE_SQL = """
SELECT DISTINCT * FROM buyer_updates WHERE changed_at > TIMESTAMP '2025-07-01 00:00:00'
"""

LATEST_CUSTOMER_CHANGES_SQL = """
SELECT customer_id, change_id, company, last_name, first_name, email_address, business_phone,
       address, city, state_province, zip_postal_code, country_region, changed_at
FROM buyer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
"""


PRODUCT_LISTINGS_SQL = """
SELECT 'available' AS listing, product_id, product_name, quantity_per_unit, list_price FROM products WHERE NOT discontinued
UNION ALL SELECT 'under_20', product_id, product_name, quantity_per_unit, list_price FROM products WHERE list_price < 20
UNION ALL SELECT 'between_15_and_20', product_id, product_name, quantity_per_unit, list_price FROM products
  WHERE list_price BETWEEN 15 AND 20
UNION ALL SELECT * FROM (SELECT 'ten_dearest', product_id, product_name, quantity_per_unit, list_price FROM products
  ORDER BY list_price DESC, product_id LIMIT 10)
"""

INVENTORY_SUMMARY_SQL = f"""
WITH m AS ({first_landing_sql("stock_moves", "inventory_transaction_id")})
SELECT p.category, m.transaction_type, count(*) AS movement_count, CAST(sum(m.quantity) AS BIGINT) AS total_quantity
FROM m JOIN products p USING (product_id) GROUP BY ALL
"""

PURCHASES_BY_SUPPLIER_SQL = f"""
WITH l AS ({first_landing_sql("purchase_lines", "purchase_order_detail_id")})
SELECT c.company, p.product_name, sum(l.quantity) AS total_quantity, sum(l.unit_cost) AS total_unit_cost,
       sum(p.list_price) AS total_list_price
FROM l JOIN contacts c ON c.contact_id = l.supplier_id AND c.contact_kind = 'supplier'
JOIN products p ON p.product_id = l.product_id GROUP BY ALL
"""
