"""Time features of orders and telemetry readings: calendar and clock parts, elapsed times, zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import dates
from granary.sources.tables import read_table


def order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and clock features of each distinct (order, order date)."""
    orders = read_table(spark, folder, "order_lines").select("order_id", "order_date") \
        .where(F.col("order_date").isNotNull()).distinct()
    ts = F.col("order_date")
    parts = {**dates.date_parts(ts), **dates.week_parts(ts), **dates.time_parts(ts),
             "month_label": F.date_format(ts, "MMM-yyyy")}
    return orders.select("order_id", "order_date", *[c.alias(n) for n, c in parts.items()])


AS_OF = dt.datetime(2026, 1, 1)


def order_elapsed_times(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Order-to-shipment spans (negative when shipment precedes the order) and order age at ``as_of``."""
    orders = read_table(spark, folder, "order_lines").select("order_id", "order_date", "shipped_date") \
        .where(F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()).distinct()
    e = dates.elapsed(F.col("order_date"), F.col("shipped_date"))
    return orders.select("order_id", "order_date", "shipped_date", e["days"].alias("ship_days"),
                         e["months"].alias("ship_months"), e["seconds"].alias("ship_seconds"),
                         e["minutes"].alias("ship_minutes"),
                         dates.age_in_days(F.col("order_date"), as_of).alias("age_days_at_asof"))


def reading_time_zones(spark: SparkSession, folder: str, zone: str = "America/New_York") -> DataFrame:
    """Epoch reading times as UTC wall clocks and as local wall clocks in ``zone``."""
    r = read_table(spark, folder, "heart_readings")
    utc = F.to_timestamp_ntz(F.date_format(dates.from_epoch_seconds(F.col("time")), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    local = dates.to_zone(utc, zone)
    return r.select("mrn", "time", utc.alias("utc_time"), local.alias("local_time"),
                    F.to_date(local).alias("local_date"))


# Reference SQL for the time features, over views named like the stored tables.

ORDER_DATE_PARTS_SQL = """
SELECT order_id, order_date, CAST(order_date AS DATE) AS order_day, year(order_date) AS year,
       month(order_date) AS month, quarter(order_date) AS quarter,
       CASE WHEN month(order_date) <= 6 THEN 1 ELSE 2 END AS semester, day(order_date) AS day_of_month,
       isodow(order_date) - 1 AS weekday, dayname(order_date) AS day_name, isodow(order_date) >= 6 AS is_weekend,
       weekofyear(order_date) AS iso_week, strftime(order_date, '%H:%M:%S') AS time_text, hour(order_date) AS hour,
       minute(order_date) AS minute, second(order_date) AS second,
       hour(order_date) > 6 AND hour(order_date) < 12 AS is_morning, strftime(order_date, '%b-%Y') AS month_label
FROM (SELECT DISTINCT order_id, order_date FROM order_lines WHERE order_date IS NOT NULL)
"""

ORDER_ELAPSED_TIMES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, shipped_date FROM order_lines
           WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL),
d AS (SELECT *, epoch_us(shipped_date) - epoch_us(order_date) AS us FROM o)
SELECT order_id, order_date, shipped_date, CAST(floor(us / 86400000000) AS BIGINT) AS ship_days,
       CAST(round_even(us / 86400000000 / 30.436875, 0) AS BIGINT) AS ship_months,
       CAST(floor(us / 1000000) AS BIGINT) AS ship_seconds, floor(us / 1000000) / 60.0 AS ship_minutes,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(order_date)) / 86400000000) AS BIGINT)
         AS age_days_at_asof
FROM d
"""

READING_TIME_ZONES_SQL = """
WITH u AS (SELECT mrn, time, make_timestamp(CAST(round(time * 1000000) AS BIGINT)) AS utc_time FROM heart_readings)
SELECT mrn, time, utc_time, timezone('America/New_York', timezone('UTC', utc_time)) AS local_time,
       CAST(timezone('America/New_York', timezone('UTC', utc_time)) AS DATE) AS local_date
FROM u
"""
