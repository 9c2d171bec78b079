"""Surrogate keys, per-key pickers and the merge family on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from granary.operators import keys, maintenance


def test_surrogate_key_is_gapless_and_ordered_across_ranges(spark):
    ids = [7, 3, 11, 2, 5, 13, 17, 1, 19, 23, 29, 31]
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id bigint, name string").repartition(3)
    out = keys.surrogate_key(df, ["id"], "k", rows_per_range=3).orderBy("k").collect()
    assert [r["k"] for r in out] == list(range(1, len(ids) + 1))
    assert [r["id"] for r in out] == sorted(ids)


def test_surrogate_key_start_and_null_leading_value(spark):
    df = spark.createDataFrame([(None, "a"), (4, "b"), (2, "c")], "id bigint, v string")
    out = keys.surrogate_key(df, ["id", "v"], "k", start=30, rows_per_range=1).orderBy("k").collect()
    assert [(r["k"], r["v"]) for r in out] == [(30, "a"), (31, "c"), (32, "b")]


def test_first_per_key_takes_earliest_file(spark):
    rows = [(1, "f2", 10.0), (1, "f1", 20.0), (1, "f1", 20.0), (2, "f3", None)]
    df = spark.createDataFrame(rows, "id bigint, landing_file string, q double")
    out = {r["id"]: (r["landing_file"], r["q"]) for r in keys.distinct_first_landing(df, "id").collect()}
    assert out == {1: ("f1", 20.0), 2: ("f3", None)}


def test_latest_with_and_without_ties(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [(1, 10, t), (1, 11, t), (1, 9, t - dt.timedelta(days=1)), (2, 12, None), (None, 13, t)]
    df = spark.createDataFrame(rows, "customer_id bigint, order_id bigint, order_date timestamp")
    ties = sorted(r["order_id"] for r in keys.all_latest_per_key(df, "customer_id", "order_date").collect())
    assert ties == [10, 11]
    one = keys.last_per_key(df, ["customer_id"], ["order_date", "order_id"]).collect()
    assert [(r["customer_id"], r["order_id"]) for r in one] == [(1, 11)]


SCHEMA = "id bigint, name string, phone string"


def test_type1_merge_counts_and_null_overwrite(spark):
    target = spark.createDataFrame([(i, f"t{i}", f"p{i}") for i in range(1, 6)], SCHEMA)
    source = spark.createDataFrame([(2, "s2", None), (3, "s3", "q3"), (5, "s5", "q5"), (6, "s6", "q6"),
                                    (7, "s7", "q7")], SCHEMA)
    out = {r["id"]: (r["name"], r["phone"]) for r in maintenance.merge(target, source, "id", ["name", "phone"]).collect()}
    assert len(out) == 7
    assert out[2] == ("s2", None)
    assert out[1] == ("t1", "p1") and out[4] == ("t4", "p4")
    assert out[6] == ("s6", "q6")


def test_upsert_non_null_keeps_old_value(spark):
    target = spark.createDataFrame([(1, "a", "p1")], SCHEMA)
    changes = spark.createDataFrame([(1, None, "x", 1), (1, "b", None, 2), (2, "c", None, 1)],
                                    "id bigint, name string, phone string, seq int")
    out = {r["id"]: (r["name"], r["phone"]) for r in
           maintenance.upsert_non_null(target, changes, "id", ["name", "phone"], ["seq"]).collect()}
    assert out == {1: ("b", "x"), 2: ("c", None)}


def test_merge_dimension_gives_next_key_and_ignores_supplied_one(spark):
    dim = spark.createDataFrame([(k, 100 + k, f"n{k}") for k in range(1, 30)], "k bigint, bk bigint, name string")
    changes = spark.createDataFrame([(999, "new"), (105, "renamed")], "bk bigint, name string")
    out = {r["bk"]: (r["k"], r["name"]) for r in maintenance.merge_dimension(dim, changes, "k", "bk", ["name"]).collect()}
    assert out[999] == (30, "new")
    assert out[105] == (5, "renamed")
    assert len(out) == 30


def test_audit_insert_insert_update(spark):
    target = spark.createDataFrame([(1, "t1", "p1")], SCHEMA)
    changes = spark.createDataFrame([(10, 8, "a", "x", 1), (11, 9, "b", "y", 2), (12, 8, "c", "z", 3)],
                                    "cid bigint, id bigint, name string, phone string, seq int")
    merged, audit = maintenance.merge_with_audit(target, changes, "id", ["name", "phone"], ["seq"], ["name"], "cid")
    rows = {r["cid"]: (r["action"], r["old_name"], r["new_name"]) for r in audit.collect()}
    assert rows == {10: ("INSERT", None, "a"), 11: ("INSERT", None, "b"), 12: ("UPDATE", "a", "c")}
    assert {r["id"]: r["name"] for r in merged.collect()} == {1: "t1", 8: "c", 9: "b"}


def test_delete_and_update_where_are_null_safe_and_idempotent(spark):
    df = spark.createDataFrame([(1, 0), (2, None), (3, 5)], "id bigint, q bigint")
    kept = maintenance.delete_where(df, F.col("q") == 0)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]
    once = maintenance.update_where(df, F.col("id") == 3, {"q": 7})
    twice = maintenance.update_where(once, F.col("id") == 3, {"q": 7})
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {r["id"]: r["q"] for r in twice.collect()} == {1: 0, 2: None, 3: 7}


def test_surrogate_key_with_many_ranges(spark):
    df = spark.range(0, 3000).selectExpr("(id * 7919) % 3001 AS id", "id AS v")
    out = keys.surrogate_key(df, ["id"], "k", rows_per_range=100).orderBy("k").collect()
    assert [r["k"] for r in out] == list(range(1, 3001))
    assert [r["id"] for r in out] == sorted(r["id"] for r in out)


def test_surrogate_key_splits_a_hot_leading_value(spark):
    df = spark.range(0, 2000).selectExpr("'same' AS a", "id AS b").repartition(4)
    ranges = keys.key_ranges(df, ["a", "b"], 8).groupBy("_range").count().collect()
    assert len(ranges) > 4 and max(r["count"] for r in ranges) < 1000
    out = keys.surrogate_key(df, ["a", "b"], "k", rows_per_range=250).orderBy("k").collect()
    assert [(r["k"], r["b"]) for r in out] == [(i + 1, i) for i in range(2000)]
