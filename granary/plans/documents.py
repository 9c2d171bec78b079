"""Nested shop documents (baskets) and JSON event payloads.

Filters run on the nested rows directly (higher-order array functions), unwinding is
``posexplode``, and group-and-count reports are ordinary aggregates followed by a
top-k. Exporting writes a JSON folder in replace mode and reads it back with the
declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import documents as doc
from granary.functions.dates import utc_instant
from granary.functions.json import flatten_declared
from granary.session import run_folder
from granary.sources import schemas
from granary.sources.files import read_json, write_json
from granary.sources.tables import read_table


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "baskets")


# Default search: three stores, sales from 2025 on, phone orders and minors excluded.
FIND_STORES = ["Harbor Point", "North Quay", "Online Depot"]
FIND_FROM = dt.datetime(2025, 1, 1)
FIND_EXCLUDED_METHODS = ["Phone"]


def basket_find(spark: SparkSession, folder: str, stores=FIND_STORES, since=FIND_FROM,
                excluded_methods=FIND_EXCLUDED_METHODS, min_age: int = 18) -> DataFrame:
    """Baskets by store membership, a date range and negated conditions (missing fields match)."""
    b = baskets(spark, folder)
    keep = doc.all_of(doc.any_of(F.col("store_location"), stores),
                      F.col("sale_date") >= utc_instant(since),
                      doc.none_of(F.col("purchase_method"), excluded_methods),
                      doc.negate(F.col("customer.age") < min_age))
    return b.where(keep).select("basket_id", "sale_date", "store_location", "purchase_method",
                                F.col("customer.age").alias("customer_age"))


def baskets_with_tag(spark: SparkSession, folder: str, tag: str = "electronics") -> DataFrame:
    """Whole baskets having at least one item with ``tag``, with item and matching counts."""
    b = baskets(spark, folder)
    match = doc.has_tag(tag)
    return b.where(doc.match_any(F.col("items"), match)).select(
        "basket_id", "store_location", F.size("items").alias("item_count"),
        doc.count_matching(F.col("items"), match).alias("matching_items"))


def basket_items_unwound(spark: SparkSession, folder: str) -> DataFrame:
    """One row per basket item with its position, parent fields and line amount."""
    b = baskets(spark, folder).select("basket_id", "sale_date", "store_location",
                                      F.col("customer.email").alias("customer_email"), "items")
    rows = doc.unwind(b, "items", "item_pos", "item")
    item = F.col("item")
    return rows.select("basket_id", F.col("item_pos").cast("int"), "sale_date", "store_location", "customer_email",
                       item["name"].alias("item_name"), item["price"].alias("price"),
                       item["quantity"].alias("quantity"), (item["price"] * item["quantity"]).alias("amount"),
                       F.when(item["tags"].isNotNull(), F.size(item["tags"])).alias("tag_count"))


def store_basket_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: baskets, item revenue (price x quantity inside the item lists) and coupon baskets."""
    b = baskets(spark, folder)
    counted = F.filter("items", lambda i: i["price"].isNotNull() & i["quantity"].isNotNull())
    revenue = F.aggregate(counted, F.lit(None).cast("double"),
                          lambda acc, i: F.coalesce(acc, F.lit(0.0)) + i["price"] * i["quantity"])
    per_basket = b.select("store_location", revenue.alias("revenue"), "coupon_used")
    return per_basket.groupBy("store_location").agg(
        F.count(F.lit(1)).alias("basket_count"), F.sum("revenue").alias("revenue"),
        F.count_if(F.coalesce(F.col("coupon_used"), F.lit(False))).alias("coupon_baskets"))


def top_items_by_tag(spark: SparkSession, folder: str, tag: str = "office", k: int = 5) -> DataFrame:
    """Items carrying ``tag`` counted per item name (the group key is ``_id``); the five most frequent."""
    items = baskets(spark, folder).select(F.explode("items").alias("item"))
    tagged = items.where(F.coalesce(F.array_contains(F.col("item.tags"), F.lit(tag)), F.lit(False)))
    counts = tagged.groupBy(F.col("item.name").alias("_id")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("_id")).limit(k)


def append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append return documents, whose fields differ from the baskets', to the basket collection.

    A return document is derived from each coupon basket: its id, the store, a
    ``returned_at`` time a week after the sale and a ``refund`` of its item revenue;
    it has no items, customer or method, and baskets have no refund, so each side's
    missing fields come out as nulls.
    """
    b = baskets(spark, folder)
    revenue = F.aggregate(F.filter("items", lambda i: i["price"].isNotNull() & i["quantity"].isNotNull()),
                          F.lit(0.0), lambda acc, i: acc + i["price"] * i["quantity"])
    returns = b.where(F.col("coupon_used")).select(
        F.concat(F.col("basket_id"), F.lit("-r")).alias("basket_id"), "store_location",
        (F.col("sale_date") + F.expr("INTERVAL 7 DAYS")).alias("returned_at"),
        revenue.alias("refund"))
    return doc.append_documents(b, returns)


def nested_basket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the baskets as a JSON folder in replace mode (twice: still one copy) and read them back."""
    out = run_folder(spark, "basket_export")
    b = baskets(spark, folder)
    write_json(b, out)
    write_json(b, out)
    return read_json(spark, out, schemas.BASKETS, timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


EVENT_PAYLOAD_SCHEMA = "k BIGINT"


def event_props_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Event fields beside the typed fields of their JSON payload (declared schema; misfits are null)."""
    e = read_table(spark, folder, "events")
    payload = flatten_declared(F.col("props"), EVENT_PAYLOAD_SCHEMA)
    return e.select("event_id", "user_id", "ts", "event_type", "value", payload["k"].alias("k"))


# Reference SQL for the document jobs, over views named like the stored tables.

BASKET_FIND_SQL = """
SELECT basket_id, sale_date, store_location, purchase_method, customer.age AS customer_age FROM baskets
WHERE store_location IN ('Harbor Point', 'North Quay', 'Online Depot') AND sale_date >= TIMESTAMP '2025-01-01'
  AND NOT coalesce(purchase_method IN ('Phone'), false) AND NOT coalesce(customer.age < 18, false)
"""

BASKETS_WITH_TAG_SQL = """
SELECT basket_id, store_location, CAST(len(items) AS INT) AS item_count,
       CAST(len(list_filter(items, lambda i: coalesce(list_contains(i.tags, 'electronics'), false))) AS INT)
         AS matching_items
FROM baskets WHERE len(list_filter(items, lambda i: coalesce(list_contains(i.tags, 'electronics'), false))) > 0
"""

BASKET_ITEMS_UNWOUND_SQL = """
SELECT basket_id, CAST(pos - 1 AS INT) AS item_pos, sale_date, store_location, customer.email AS customer_email,
       item.name AS item_name, item.price AS price, item.quantity AS quantity, item.price * item.quantity AS amount,
       CAST(len(item.tags) AS INT) AS tag_count
FROM (SELECT *, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos FROM baskets
      WHERE items IS NOT NULL AND len(items) > 0)
"""

STORE_BASKET_REVENUE_SQL = """
WITH r AS (SELECT store_location, coupon_used,
                  (SELECT sum(i.price * i.quantity) FROM (SELECT unnest(items) AS i)) AS revenue FROM baskets)
SELECT store_location, count(*) AS basket_count, sum(revenue) AS revenue,
       count(*) FILTER (WHERE coupon_used) AS coupon_baskets
FROM r GROUP BY store_location
"""

TOP_ITEMS_BY_TAG_SQL = """
SELECT i.name AS _id, count(*) AS count FROM (SELECT unnest(items) AS i FROM baskets)
WHERE list_contains(i.tags, 'office') GROUP BY i.name ORDER BY count DESC, _id ASC NULLS LAST LIMIT 5
"""

NESTED_BASKET_EXPORT_SQL = "SELECT * FROM baskets"

EVENT_PROPS_FLATTEN_SQL = """
SELECT event_id, user_id, ts, event_type, value,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""
