"""File round trips, catalog helpers, document flattening, date parsing and stream SQL on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from granary.functions import dates
from granary.functions import documents as doc
from granary.session import run_folder
from granary.sources import catalog, files


def test_csv_and_collection_round_trips(spark):
    df = spark.createDataFrame([(1, " lead", None), (2, "", "x")], "id int, a string, b string")
    path = run_folder(spark, "test_csv")
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("nullValue", files.CSV_NULL).csv(path))
    back = files.read_csv(spark, path, "id int, a string, b string", null_value=files.CSV_NULL)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    coll = run_folder(spark, "test_collection")
    docs = spark.createDataFrame([("x1", 1, None), ("x2", 2, None), ("x3", 3, "k")], "_id string, v int, sparse string")
    files.write_collection(docs, coll)
    files.write_collection(docs, coll)
    read = files.read_collection(spark, coll, "_id string, v int, sparse string", null_threshold=0.5)
    assert read.columns == ["v"] and read.count() == 3


def test_catalog_helpers(spark):
    catalog.create_database(spark, "granary_test_db", location=run_folder(spark, "test_db"),
                            comment="made up for the test", properties={"purpose": "tests"})
    catalog.create_table(spark, "granary_test_db.t", "id INT, name STRING")
    catalog.add_columns(spark, "granary_test_db.t", "score DOUBLE")
    cols = [r["col_name"] for r in catalog.describe(spark, "granary_test_db.t").collect()]
    assert cols[:3] == ["id", "name", "score"]
    assert "t" in [r["tableName"] for r in catalog.list_tables(spark, "granary_test_db").collect()]
    catalog.drop_database(spark, "granary_test_db")


def test_flatten_and_normalize(spark):
    df = spark.createDataFrame([(1, '{"a": {"b": 2, "c": "x"}, "d": 1.5}')], "id int, payload string")
    flat = doc.flatten_json(df, "payload", "a struct<b int, c string>, d double")
    assert flat.columns == ["id", "payload.a.b", "payload.a.c", "payload.d"]
    rec = spark.createDataFrame([("U1", ["d1", "d2"], ["w1", "w2"]), ("U2", ["d3"], None)],
                                "name string, domains array<string>, pages array<string>")
    rows = doc.normalize(rec, "domains", ["pages"], ["name"]).collect()
    assert [tuple(r) for r in rows] == [("U1", "d1", "w1"), ("U1", "d2", "w2"), ("U2", "d3", None)]


def test_date_label_parsing_and_bounds(spark):
    df = spark.createDataFrame([("Jan-2015",), ("bad",)], "s string")
    assert [r[0] for r in df.select(dates.parse_date(F.col("s"))).collect()] == [dt.date(2015, 1, 1), None]
    ts = spark.createDataFrame([(dt.datetime(2024, 5, 17, 10, 0),)], "t timestamp")
    lo, hi = dates.period_bounds(F.col("t"), "quarter")
    assert tuple(ts.select(lo, hi).first()) == (dt.date(2024, 4, 1), dt.date(2024, 6, 30))
