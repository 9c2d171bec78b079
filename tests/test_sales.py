"""Sales and stock jobs against their SQL, and time bounds that must not depend on the machine's zone."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_for
from granary.functions.dates import utc_instant
from granary.plans import profiling, sales

JOBS = ["category_stock_alerts", "reorder_proposal", "customer_order_list", "orders_by_name_pattern",
        "customer_product_counts", "customer_region_dimension", "order_time_spine_features"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    want = duck_for(path).execute(getattr(sales, f"{job.upper()}_SQL")).fetchall()
    assert_same_rows([tuple(r) for r in getattr(sales, job)(spark, path).collect()], want)


def test_store_clocks_in_spring_and_autumn(spark, tmp_path):
    # Made-up sales: a skipped hour, a doubled hour, an unmapped store.
    rows = [("a", "Harbor Point", "2025-03-30 02:30:00"), ("b", "Harbor Point", "2025-10-26 02:30:00"),
            ("c", "Ember Hill", "2025-07-01 12:00:00"), ("d", "Elsewhere", "2025-07-01 12:00:00")]
    frame = spark.createDataFrame(rows, "basket_id string, store_location string, sale_date string")
    frame.withColumn("sale_date", F.col("sale_date").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/baskets.parquet")
    got = {r.basket_id: (r.utc_time, r.office_time) for r in sales.store_sales_utc(spark, str(tmp_path)).collect()}
    at = lambda *x: dt.datetime(2025, *x)
    assert got == {"a": (at(3, 30, 1, 30), at(3, 30, 2, 30)), "b": (at(10, 26, 0, 30), at(10, 26, 1, 30)),
                   "c": (at(7, 1, 17), at(7, 1, 18)), "d": (None, None)}


def test_bounds_ignore_the_machines_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(utc_instant(dt.datetime(2025, 7, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-07-01 00:00:00"


def test_profiles_of_classes_and_columns_without_values(spark, tmp_path):
    rows = [(1, 10.0, None), (1, 30.0, None), (0, None, None)]
    spark.createDataFrame(rows, "survived int, fare double, age double").write.parquet(f"{tmp_path}/passengers.parquet")
    bins = profiling.fare_histogram(spark, str(tmp_path), bins=2).collect()
    assert sorted((r.survived, r.bin, r["count"], r.density) for r in bins if r.survived == 1) == [(1, 0, 1, 0.05), (1, 1, 1, 0.05)]
    assert all(r["count"] == 0 and r.density is None for r in bins if r.survived == 0)
    assert {r.column_name: (r.median, r.outlier_count) for r in profiling.box_stats(spark, str(tmp_path)).collect()} == {"age": (None, 0), "fare": (20.0, 0)}
