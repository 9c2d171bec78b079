"""Stock and sales jobs: alerts, reorder proposals, order lists, order spines and store times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table

#: The clock that each store's tills show.
STORE_ZONES = {
    **dict.fromkeys(("Harbor Point", "Cedar Row", "Willow Park", "North Quay"), "Europe/Berlin"),
    **dict.fromkeys(("Juniper Yard", "Ember Hill", "Slate Market", "Kettle Square"), "America/Chicago"),
}


def units_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    """product_id and units: what was purchased less what was sold or wasted, repeats once."""
    moves = read_table(spark, folder, "stock_moves").select(
        "inventory_transaction_id", "product_id", "quantity", F.lower(F.trim("transaction_type")).alias("kind"))
    signed = (F.when(F.col("kind") == "purchased", F.col("quantity"))
              .when(F.col("kind").isin("sold", "waste"), -F.col("quantity")).otherwise(0))
    return moves.distinct().groupBy("product_id").agg(F.coalesce(F.sum(signed), F.lit(0)).alias("units"))


def sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantity and revenue by category, country, customer, employee and product, in one table.

    Lines are summed per customer, employee and product first; only these sums meet the
    master tables and are spread over the five reports.
    """
    factors = [F.col(c) for c in ("quantity", "unit_price", "discount")]
    lines = read_table(spark, folder, "order_lines").drop("landing_file").distinct()
    sold = lines.groupBy("customer_id", "employee_id", "product_id").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("total_quantity"), F.sum(factors[0] * factors[1] * (1 - factors[2])).alias("revenue"))

    def master(name: str, key: str, **columns: str) -> DataFrame:
        rows = read_table(spark, folder, name)
        rows = rows.where("contact_kind = 'employee'") if name == "contacts" else rows
        return rows.groupBy(F.col(key).alias(columns.pop("to"))).agg(*(F.min(c).alias(new) for new, c in columns.items()))

    known = (sold.join(master("products", "product_id", to="product_id", category="category", product_name="product_name"), "product_id", "left")
             .join(master("buyers", "customer_id", to="customer_id", country="country_region", company="company"), "customer_id", "left")
             .join(master("contacts", "contact_id", to="employee_id", last_name="last_name"), "employee_id", "left"))
    reports = {"Category": ("category", "category"), "Country/Region": ("country", "country"), "Customer": ("customer_id", "company"),
               "Employee": ("employee_id", "last_name"), "Product": ("product_id", "product_name")}
    entry = lambda report, key, name: F.struct(
        F.lit(report).alias("report"), F.col(key).cast("string").alias("group_key"), F.col(name).alias("group_name"))
    entries = F.explode(F.array(*(entry(report, key, name) for report, (key, name) in reports.items())))
    return (known.select(entries.alias("entry"), "line_count", "total_quantity", "revenue").groupBy("entry.report", "entry.group_key")
            .agg(F.max("entry.group_name").alias("group_name"), *(F.sum(c).alias(c) for c in ("line_count", "total_quantity", "revenue"))))


def category_stock_alerts(spark: SparkSession, folder: str, cheap: float = 20, low: int = 5) -> DataFrame:
    """Per category, how many products cost less than ``cheap`` and how many have under ``low`` units."""
    products = read_table(spark, folder, "products").select("product_id", "category", "list_price")
    stocked = products.join(units_in_stock(spark, folder), "product_id", "left")
    return stocked.groupBy("category").agg(
        F.count_if(F.col("list_price") < cheap).alias("under_20_count"),
        F.count_if(F.coalesce("units", F.lit(0)) < low).alias("low_stock_count"))


def reorder_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Products at or below their reorder level, with the quantity that fills them up."""
    products = read_table(spark, folder, "products").where("not discontinued")
    stocked = products.join(units_in_stock(spark, folder), "product_id", "left").withColumn(
        "units_in_stock", F.coalesce("units", F.lit(0)).cast("long"))
    missing = F.greatest(F.col("target_level") - F.col("units_in_stock"), F.col("minimum_reorder_quantity"))
    return (stocked.where("units_in_stock <= reorder_level and target_level is not null")
            .select("product_id", "product_name", "units_in_stock", missing.cast("long").alias("order_quantity"))
            .where("order_quantity > 0"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines").select("order_id", "customer_id", "order_date").distinct()


def customer_order_list(spark: SparkSession, folder: str) -> DataFrame:
    """All customers with their orders and all orders with their customer, either side possibly missing."""
    buyers = read_table(spark, folder, "buyers").select(
        "customer_id", (F.concat("last_name", F.lit(", "), "first_name")).alias("customer_name"))
    orders = _orders(spark, folder).withColumnRenamed("customer_id", "ordered_by")
    return buyers.join(orders, F.col("customer_id") == F.col("ordered_by"), "full").select(
        "customer_id", "customer_name", "order_id", "order_date")


def orders_by_name_pattern(spark: SparkSession, folder: str, pattern: str = "D%") -> DataFrame:
    """Orders of customers whose last name matches ``pattern`` (``%`` any run, ``_`` one character)."""
    names = read_table(spark, folder, "buyers").where(F.col("last_name").ilike(pattern.replace("\\", "\\\\")))
    return _orders(spark, folder).join(names.select("customer_id", "last_name"), "customer_id").select(
        "order_id", "order_date", "customer_id", "last_name")


def customer_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per known customer and product, with the customer's total beside each row."""
    lines = read_table(spark, folder, "order_lines").groupBy("customer_id", "product_id").agg(F.count("*").alias("line_count"))
    known = (lines.join(read_table(spark, folder, "products").select("product_id", "product_code"), "product_id")
             .join(read_table(spark, folder, "buyers").select("customer_id", "last_name"), "customer_id"))
    totals = known.groupBy("customer_id").agg(F.sum("line_count").alias("customer_total"))
    return known.join(totals, "customer_id").select(
        "customer_id", "last_name", "product_id", "product_code", "line_count", "customer_total")


def customer_region_dimension(spark: SparkSession, folder: str, view: str = "customer_region") -> DataFrame:
    """Customers with the names of their nation and region in one table, kept as the view ``view``."""
    table = lambda name: read_table(spark, folder, name)
    wide = (table("customer").join(table("nation"), F.col("c_nationkey") == F.col("n_nationkey"))
            .join(table("region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .select(F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("customer_name"),
                    F.col("c_mktsegment").alias("market_segment"), F.col("c_acctbal").alias("account_balance"),
                    F.col("n_name").alias("nation_name"), F.col("r_name").alias("region_name")))
    wide.createOrReplaceTempView(view)
    return spark.table(view)


def order_time_spine_features(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per clock hour and per month end over the whole order period, empty slots included."""
    orders = read_table(spark, folder, "order_lines").where("order_date is not null").select("order_id", "order_date")
    day_end = lambda c: F.last_day(c).cast("timestamp")
    period = orders.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b"))
    parts = []
    for step, unit, slot in (("hour", "hour", lambda c: c), ("month_end", "month", day_end)):
        spine = period.select(F.explode(F.sequence(F.date_trunc(unit, "a"), F.date_trunc(unit, "b"), F.expr(f"interval 1 {unit}"))).alias("start"))
        counts = orders.groupBy(F.date_trunc(unit, "order_date").alias("start")).agg(F.count_distinct("order_id").alias("n"))
        parts.append(spine.join(counts, "start", "left").select(
            F.lit(step).alias("step"), slot(F.col("start")).alias("slot"), F.coalesce("n", F.lit(0)).alias("order_count")))
    return parts[0].unionByName(parts[1])


def store_sales_utc(spark: SparkSession, folder: str, zones: Mapping[str, str] = STORE_ZONES, office: str = "Europe/London") -> DataFrame:
    """Basket times from each store's own clock to UTC and to the head office's clock.

    Stores outside ``zones`` have no zone and no converted times.
    """
    known = F.create_map(*(F.lit(x) for pair in zones.items() for x in pair))
    sold = read_table(spark, folder, "baskets").select("basket_id", "store_location", "sale_date", known[F.col("store_location")].alias("store_zone"))
    clock = F.col("sale_date").cast("timestamp_ntz")
    return sold.withColumns({
        "utc_time": F.convert_timezone(F.col("store_zone"), F.lit("UTC"), clock),
        "office_time": F.convert_timezone(F.col("store_zone"), F.lit(office), clock)})


_STOCK_SQL = """
stock AS (
  SELECT product_id, coalesce(sum(CASE kind WHEN 'purchased' THEN quantity WHEN 'sold' THEN -quantity WHEN 'waste' THEN -quantity ELSE 0 END), 0) AS units
  FROM (SELECT DISTINCT inventory_transaction_id, product_id, quantity, lower(trim(transaction_type)) AS kind FROM stock_moves)
  GROUP BY product_id)
"""

CATEGORY_STOCK_ALERTS_SQL = f"""
WITH {_STOCK_SQL}
SELECT category, count(*) FILTER (list_price < 20) AS under_20_count, count(*) FILTER (coalesce(units, 0) < 5) AS low_stock_count
FROM products LEFT JOIN stock USING (product_id) GROUP BY category
"""

REORDER_PROPOSAL_SQL = f"""
WITH {_STOCK_SQL}, wanted AS (
  SELECT product_id, product_name, coalesce(units, 0)::BIGINT AS units_in_stock,
         greatest(target_level - coalesce(units, 0), minimum_reorder_quantity)::BIGINT AS order_quantity
  FROM products LEFT JOIN stock USING (product_id)
  WHERE NOT discontinued AND target_level IS NOT NULL AND coalesce(units, 0) <= reorder_level)
SELECT * FROM wanted WHERE order_quantity > 0
"""

CUSTOMER_ORDER_LIST_SQL = """
SELECT b.customer_id, b.last_name || ', ' || b.first_name AS customer_name, o.order_id, o.order_date
FROM buyers b FULL JOIN (SELECT DISTINCT order_id, customer_id, order_date FROM order_lines) o ON b.customer_id = o.customer_id
"""

ORDERS_BY_NAME_PATTERN_SQL = """
SELECT DISTINCT order_id, order_date, customer_id, last_name FROM order_lines JOIN buyers USING (customer_id) WHERE last_name ILIKE 'D%'
"""

CUSTOMER_PRODUCT_COUNTS_SQL = """
WITH pairs AS (
  SELECT customer_id, last_name, product_id, product_code, count(*) AS line_count
  FROM order_lines JOIN buyers USING (customer_id) JOIN products USING (product_id) GROUP BY ALL)
SELECT *, (sum(line_count) OVER (PARTITION BY customer_id))::BIGINT AS customer_total FROM pairs
"""

CUSTOMER_REGION_DIMENSION_SQL = """
SELECT c_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS market_segment, c_acctbal AS account_balance,
       n_name AS nation_name, r_name AS region_name
FROM customer JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
"""

ORDER_TIME_SPINE_FEATURES_SQL = """
WITH o AS (SELECT order_id, order_date FROM order_lines WHERE order_date IS NOT NULL),
p AS (SELECT min(order_date) AS a, max(order_date) AS b FROM o),
h AS (SELECT unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS slot FROM p),
m AS (SELECT unnest(generate_series(date_trunc('month', a)::TIMESTAMP, date_trunc('month', b)::TIMESTAMP, INTERVAL 1 MONTH)) AS slot FROM p)
SELECT 'hour' AS step, slot, count(DISTINCT order_id) AS order_count FROM h LEFT JOIN o ON date_trunc('hour', order_date) = slot GROUP BY slot
UNION ALL
SELECT 'month_end', last_day(slot)::TIMESTAMP, count(DISTINCT order_id) FROM m LEFT JOIN o ON date_trunc('month', order_date) = slot GROUP BY slot
"""


SALES_REPORTS_SQL = """
WITH lines AS (
    SELECT l.*, p.category, p.product_name, b.country_region, b.company, e.last_name
    FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM order_lines) l
    LEFT JOIN (SELECT product_id, min(category) AS category, min(product_name) AS product_name FROM products GROUP BY ALL) p USING (product_id)
    LEFT JOIN (SELECT customer_id, min(country_region) AS country_region, min(company) AS company FROM buyers GROUP BY ALL) b USING (customer_id)
    LEFT JOIN (SELECT contact_id AS employee_id, min(last_name) AS last_name FROM contacts WHERE contact_kind = 'employee' GROUP BY ALL) e USING (employee_id)
), entries AS (
    SELECT 'Category' AS report, category AS group_key, category AS group_name, * FROM lines
    UNION ALL SELECT 'Country/Region', country_region, country_region, * FROM lines
    UNION ALL SELECT 'Customer', CAST(customer_id AS VARCHAR), company, * FROM lines
    UNION ALL SELECT 'Employee', CAST(employee_id AS VARCHAR), last_name, * FROM lines
    UNION ALL SELECT 'Product', CAST(product_id AS VARCHAR), product_name, * FROM lines
)
SELECT report, group_key, max(group_name) AS group_name, count(*) AS line_count, sum(quantity) AS total_quantity,
       sum(quantity * unit_price * (1 - discount)) AS revenue
FROM entries GROUP BY report, group_key
"""
