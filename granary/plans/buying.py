"""What customers buy: order features, customers as they stood at each order, recommendations, demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.running import MICROS_PER_DAY, running_totals
from granary.session import run_folder
from granary.sources.tables import read_table

#: What a customer change can set.
ATTRIBUTES = ["company", "last_name", "first_name", "email_address", "business_phone", "address", "city",
              "state_province", "zip_postal_code", "country_region"]
#: The moment of a customer's first state, before all others.
BEGINNING = -(1 << 60)


def written(df: DataFrame, path: str | None, job: str) -> DataFrame:
    """``df`` as the table written to ``path``, or to a new folder."""
    path = path or run_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``columns`` of the order lines, lines that landed more than once taken once."""
    return read_table(spark, folder, "order_lines").drop("landing_file").distinct().select(*columns)


def customer_order_features(spark: SparkSession, folder: str, days: int = 90, path: str | None = None) -> DataFrame:
    """Each order with its customer's earlier orders: their number, the latest one, and those of the last ``days``.

    An order adds to the recent ones at its own time and is taken off when it is too old. Its
    amount is kept as an exact decimal for that, so that nothing is left of it afterwards.
    """
    amount = F.col("quantity") * F.col("unit_price") * (1 - F.col("discount"))
    orders = distinct_lines(spark, folder, "customer_id", "order_id", "order_date", "quantity", "unit_price", "discount").groupBy(
        "customer_id", "order_id").agg(F.min("order_date").alias("ordered_at"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount")
                                       ).where("ordered_at IS NOT NULL").withColumn("moment", F.unix_micros("ordered_at"))
    exact = F.col("amount").cast("decimal(28,10)")
    names = ["customer_id", "order_id", "ordered_at", "amount"]
    placed = orders.select(*names, "moment", F.lit(1).alias("previous"), F.col("moment").alias("latest"),
                           F.lit(1).alias("recent"), exact.alias("recent_amount"))
    # Rows see only what is strictly earlier, so an order exactly that old still counts.
    gone = orders.select("customer_id", *(F.lit(None).alias(c) for c in names[1:]), (F.col("moment") + days * MICROS_PER_DAY).alias("moment"),
                         F.lit(0).alias("previous"), F.lit(None).cast("bigint").alias("latest"), F.lit(-1).alias("recent"), (-exact).alias("recent_amount"))
    told = running_totals(placed.unionByName(gone), "customer_id", "moment", ["previous", "recent", "recent_amount"], ["latest"])
    features = told.where("order_id IS NOT NULL").select(
        *names, F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous_orders"),
        ((F.col("moment") - F.col("latest")) / MICROS_PER_DAY).alias("days_since_previous"),
        F.coalesce("recent", F.lit(0)).cast("bigint").alias(f"orders_{days}d"),
        F.coalesce(F.col("recent_amount").cast("double"), F.lit(0.0)).alias(f"amount_{days}d"))
    return written(features, path, "customer_order_features")


CUSTOMER_ORDER_FEATURES_SQL = """
WITH lines AS (SELECT DISTINCT * EXCLUDE (landing_file) FROM order_lines),
orders AS (
    SELECT customer_id, order_id, min(order_date) AS ordered_at, coalesce(sum(quantity * unit_price * (1 - discount)), 0) AS amount
    FROM lines GROUP BY ALL HAVING min(order_date) IS NOT NULL
)
SELECT o.customer_id, o.order_id, o.ordered_at, o.amount, count(e.order_id) AS previous_orders,
       (epoch_us(o.ordered_at) - epoch_us(max(e.ordered_at))) / 86400e6 AS days_since_previous,
       count(e.order_id) FILTER (e.ordered_at >= o.ordered_at - INTERVAL 2160 HOUR) AS orders_90d,
       coalesce(sum(e.amount) FILTER (e.ordered_at >= o.ordered_at - INTERVAL 2160 HOUR), 0) AS amount_90d
FROM orders o LEFT JOIN orders e ON e.customer_id = o.customer_id AND e.ordered_at < o.ordered_at
GROUP BY o.customer_id, o.order_id, o.ordered_at, o.amount
"""


def customer_history(buyers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every customer, with the period [valid_from, valid_to) in which it was valid.

    The first state is the customer's row in ``buyers``, if there is one, and has no
    valid_from; the last has no valid_to. A null attribute in a change keeps the earlier value.
    Changes of the same time are applied by change_id and make one state.
    """
    first = buyers.select("customer_id", F.lit(BEGINNING).alias("moment"), F.lit(None).cast("bigint").alias("change_id"), *ATTRIBUTES)
    later = changes.select("customer_id", F.unix_micros("changed_at").alias("moment"), "change_id", *ATTRIBUTES).distinct()
    supplied = {a: F.when(F.col(a).isNotNull(), F.struct("moment", "change_id", F.col(a).alias("value"))) for a in ATTRIBUTES}
    events = first.unionByName(later).where("moment IS NOT NULL").withColumns(supplied)
    states = running_totals(events, "customer_id", "moment", greatest=ATTRIBUTES, same_moment=True).drop("change_id").distinct()
    # Looking back from the end of time, the greatest earlier moment is the next one.
    mirrored = states.withColumns({"back": -F.col("moment"), "next": -F.col("moment")})
    dated = running_totals(mirrored, "customer_id", "back", greatest=["next"])
    started = F.when(F.col("moment") > BEGINNING, F.timestamp_micros("moment"))
    return dated.select("customer_id", started.alias("valid_from"), F.timestamp_micros(-F.col("next")).alias("valid_to"),
                        *(F.col(a)["value"].alias(a) for a in ATTRIBUTES))


def as_of(rows: DataFrame, history: DataFrame, key: str, time: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` and valid_from of the state in ``history`` that was valid for the key at each row's time.

    Rows and states are lined up by time instead of joined, so no row meets more than one state.
    A row without a time, or before the first state, gets nulls.
    """
    moment = F.coalesce(F.unix_micros("valid_from"), F.lit(BEGINNING))
    states = history.select(key, moment.alias("_moment"), F.struct(moment.alias("_at"), "valid_from", *columns).alias("_state"))
    asked = rows.select(F.struct(*rows.columns).alias("_row"), key, F.unix_micros(time).alias("_moment"))
    lined_up = running_totals(asked.unionByName(states, allowMissingColumns=True), key, "_moment", greatest=["_state"], same_moment=True)
    return lined_up.where("_row IS NOT NULL").select("_row.*", *(F.col("_state")[c].alias(c) for c in [*columns, "valid_from"]))


def order_customer_as_of(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each order with its customer's company and address as they stood when it was placed.

    The customers' history is written to ``path``, or to a new folder, and read from there.
    """
    history = written(customer_history(read_table(spark, folder, "buyers"), read_table(spark, folder, "buyer_updates")), path, "customer_history")
    orders = read_table(spark, folder, "order_lines").select("order_id", "customer_id", "order_date").distinct()
    return as_of(orders, history, "customer_id", "order_date", ["company", "city", "state_province", "country_region"])


ORDER_CUSTOMER_AS_OF_SQL = """
WITH changes AS (
    SELECT DISTINCT customer_id, changed_at, change_id, company, city, state_province, country_region FROM buyer_updates
    UNION ALL SELECT customer_id, TIMESTAMP '-infinity', -1, company, city, state_province, country_region FROM buyers
), states AS (
    SELECT customer_id, changed_at, change_id, last_value(company IGNORE NULLS) OVER w AS company, last_value(city IGNORE NULLS) OVER w AS city,
           last_value(state_province IGNORE NULLS) OVER w AS state_province, last_value(country_region IGNORE NULLS) OVER w AS country_region
    FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING)
), orders AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_lines)
SELECT o.order_id, o.customer_id, o.order_date, s.company, s.city, s.state_province, s.country_region,
       CASE WHEN isfinite(s.changed_at) THEN s.changed_at END AS valid_from
FROM orders o LEFT JOIN states s ON s.customer_id = o.customer_id AND s.changed_at <= o.order_date
QUALIFY row_number() OVER (PARTITION BY o.order_id, o.customer_id, o.order_date ORDER BY s.changed_at DESC NULLS LAST, s.change_id DESC) = 1
"""


def product_likeness(lines: DataFrame) -> DataFrame:
    """How often two products are in one order: their common orders over the geometric mean of each one's orders.

    Every pair comes in both directions, and every product once with itself. The pairs of an
    order are made and counted where it lies, and an order has no more products than the
    range; so only the counts are shuffled.
    """
    orders = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    pairs = orders.select(F.explode("products").alias("product_id"), "products").select("product_id", F.explode("products").alias("other_id"))
    counts = pairs.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("common"))
    alone = counts.where("product_id = other_id")
    sizes = lambda name: alone.select(F.col("product_id").alias(name), F.col("common").alias(f"{name}_orders"))
    likeness = F.col("common") / F.sqrt(F.col("product_id_orders").cast("double") * F.col("other_id_orders"))
    return counts.join(sizes("product_id"), "product_id").join(sizes("other_id"), "other_id").select("product_id", "other_id", likeness.alias("likeness"))


#: Scores of customers for products that one task adds up at a time.
SCORES_PER_TASK = 1_000_000


def customer_scores(lines: DataFrame, likeness: DataFrame, parts: int) -> DataFrame:
    """Each customer's score for each product like those bought, and whether the customer has it.

    A customer's purchases are brought together first, in ``parts`` partitions, so the scores
    are added up where they arise and stay there.
    """
    bought = lines.select("customer_id", "product_id").repartition(parts, "customer_id").distinct()
    has = F.max(F.col("product_id") == F.col("other_id"))
    return bought.join(likeness, "product_id").groupBy("customer_id", "other_id").agg(F.round(F.sum("likeness"), 9).alias("score"), has.alias("has"))


def customer_recommendations(spark: SparkSession, folder: str, count: int = 10, path: str | None = None) -> DataFrame:
    """The products on sale that sell most closely together with those a customer has, without these.

    They are written to ``path``, or to a new folder, one row for each customer and rank.
    """
    lines = read_table(spark, folder, "order_lines").select("customer_id", "order_id", "product_id").where("product_id IS NOT NULL")
    on_sale = read_table(spark, folder, "products").where("NOT coalesce(discontinued, false)").select(F.col("product_id").alias("other_id")).distinct()
    likeness = written(product_likeness(lines.drop("customer_id")).join(on_sale, "other_id", "left_semi"), None, "product_likeness")
    customers = lines.agg(F.approx_count_distinct("customer_id")).first()[0]
    scores = customer_scores(lines, likeness, 1 + customers * on_sale.count() // SCORES_PER_TASK)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other_id")
    ranked = scores.where("NOT has AND score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return written(ranked.select("customer_id", "rank", F.col("other_id").alias("product_id"), "score"), path, "customer_recommendations")


CUSTOMER_RECOMMENDATIONS_SQL = """
WITH sold AS (SELECT DISTINCT order_id, product_id FROM order_lines),
sizes AS (SELECT product_id, count(*) AS orders FROM sold GROUP BY ALL),
likeness AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) / sqrt(any_value(x.orders) * any_value(y.orders)) AS likeness
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id GROUP BY ALL
), bought AS (SELECT DISTINCT customer_id, product_id FROM order_lines),
scores AS (
    SELECT customer_id, other_id AS product_id, round(sum(likeness), 9) AS score FROM bought JOIN likeness USING (product_id)
    WHERE other_id IN (SELECT product_id FROM products WHERE NOT coalesce(discontinued, false)) GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id) WHERE score > 0 QUALIFY rank <= 10
"""


def product_demand_series(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Units of each product for every day of the whole period, with last week's units and the mean of the 28 days before.

    Days without sales count as zero. The series is written to ``path``, or to a new folder.
    """
    lines = distinct_lines(spark, folder, "product_id", "order_date", "quantity").where("order_date IS NOT NULL")
    sold = written(lines.groupBy("product_id", F.to_date("order_date").alias("day")).agg(F.sum("quantity").alias("units")), None, "daily_units")
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    by_day = Window.partitionBy("product_id").orderBy("day")
    series = sold.select("product_id").distinct().select("product_id", days).join(sold, ["product_id", "day"], "left").fillna(0.0, ["units"])
    return written(series.select("product_id", "day", "units", F.lag("units", 7).over(by_day).alias("units_week_before"),
                                 F.avg("units").over(by_day.rowsBetween(-28, -1)).alias("mean_28_days")), path, "product_demand_series")


PRODUCT_DEMAND_SERIES_SQL = """
WITH sold AS (
    SELECT product_id, CAST(order_date AS DATE) AS day, sum(quantity) AS units
    FROM (SELECT DISTINCT * EXCLUDE (landing_file) FROM order_lines) WHERE order_date IS NOT NULL GROUP BY ALL
), days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sold),
series AS (
    SELECT product_id, day, coalesce(units, 0) AS units
    FROM (SELECT DISTINCT product_id FROM sold) CROSS JOIN days LEFT JOIN sold USING (product_id, day)
)
SELECT product_id, day, units, lag(units, 7) OVER w AS units_week_before,
       avg(units) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28_days
FROM series WINDOW w AS (PARTITION BY product_id ORDER BY day)
"""
