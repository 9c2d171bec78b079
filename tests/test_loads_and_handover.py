"""Reloads, published tables, learned features, aligned files, pages and manifests, on made-up rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from granary.plans import handover, loads, survival
from granary.session import run_folder
from granary.sources import catalog, manifests, positions
from granary.sources.tables import read_table


def test_warehouse_loads_twice_without_doubling(spark, small_folder):
    catalog.create_database(spark, "reloaded", run_folder(spark, "test_reloaded"))
    first = sorted(map(tuple, loads.warehouse_full_load(spark, small_folder, "reloaded").collect()))
    keys = {r.order_detail_id: r.product_key for r in spark.table("reloaded.fact_orders").collect()}
    assert sorted(map(tuple, loads.warehouse_full_load(spark, small_folder, "reloaded").collect())) == first and len(first) == 8
    assert {r.order_detail_id: r.product_key for r in spark.table("reloaded.fact_orders").collect()} == keys
    catalog.drop_database(spark, "reloaded")


def test_failed_load_leaves_the_table(spark):
    catalog.create_database(spark, "kept_rows", run_folder(spark, "test_kept"))
    catalog.load_table(spark.range(5), "kept_rows.numbers")
    try:
        catalog.load_table(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "kept_rows.numbers")
        raise AssertionError("the load should have failed")
    except Exception as error:
        assert "made to fail" in str(error)
    assert spark.table("kept_rows.numbers").count() == 5
    catalog.drop_database(spark, "kept_rows")


def test_other_databases_outlive_published_tables(spark, small_folder):
    before = {d.name for d in spark.catalog.listDatabases()}
    place = run_folder(spark, "test_published")
    rows = {(r.table_name, r.table_kind): (r.published_rows, r.surviving_rows) for r in loads.published_table_lifecycle(spark, small_folder, place).collect()}
    n = read_table(spark, small_folder, "buyers").count()
    assert rows["buyers", "managed"] == (n, 0) and rows["buyers", "external"] == (n, n)
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert spark.read.parquet(f"{place}/buyers").count() == n


def test_learned_features_apply_to_new_rows(spark):
    schema = "passenger_id long, survived int, age double, fare double, sibsp int, parch int, sex string, embarked string"
    train = spark.createDataFrame([
        (1, 0, 10.0, 1.0, 0, 2, "male", "S"), (2, 1, None, 3.0, 1, 2, "female", "C"), (3, 1, 20.0, None, 2, 2, "male", "C"), (4, 0, 60.0, 5.0, 1, 2, "male", "S")], schema)
    path = run_folder(spark, "test_model")
    survival.learn(train).save(spark, path)
    model = survival.FeatureModel.load(spark, path)
    assert model.fills == {"age": 20.0, "fare": 3.0, "embarked": "C"}
    new = spark.createDataFrame([(9, None, None, 3.0, 3, 7, "other", None)], schema)
    row = model.transform(new, "passenger_id").first()
    ages = [10, 20, 20, 60]
    deviation = math.sqrt(sum((a - 27.5) ** 2 for a in ages) / 4)
    assert math.isclose(row.age, (20 - 27.5) / deviation) and row.fare == 0 and math.isclose(row.sibsp, 2 / math.sqrt(0.5))
    assert (row.parch, row.sex, row.embarked) == (5.0, None, 0)
    unknown = survival.learn(train.withColumns({"age": F.lit(None).cast("double"), "embarked": F.lit(None).cast("string")}))
    assert [unknown.transform(train).first()[c] for c in ("age", "embarked")] == [None, None]


def test_feature_table_learns_from_training_rows_only(spark, small_folder):
    path = run_folder(spark, "test_features")
    rows = survival.survival_feature_table(spark, small_folder, path=path).collect()
    passengers = read_table(spark, small_folder, "passengers")
    assert len(rows) == passengers.count()
    for outcome in (0, 1):
        n = [r.split for r in rows if r.survived == outcome]
        assert n.count("test") == math.floor(0.3 * len(n) + 0.5)
    train = passengers.join(spark.createDataFrame([(r.passenger_id,) for r in rows if r.split == "train"], "passenger_id long"), "passenger_id")
    model = survival.FeatureModel.load(spark, f"{path}/model")
    assert math.isclose(model.means["sibsp"], train.agg(F.avg("sibsp")).first()[0])
    assert math.isclose(sum(r.age for r in rows if r.split == "train"), 0, abs_tol=1e-6)


def test_rows_meet_by_position_across_files(spark):
    left, right = run_folder(spark, "test_left"), run_folder(spark, "test_right")
    spark.range(1, 1001).select(F.concat(F.lit("a,\n"), "id").alias("a")).repartitionByRange(7, "a").orderBy(F.length("a"), "a").write.options(**handover.EXACT).csv(left)
    spark.range(1, 1201).repartitionByRange(3, "id").write.options(**handover.EXACT).csv(right)
    read = lambda path, schema: spark.read.options(**handover.EXACT, multiLine="true").schema(schema).csv(path)
    rows = positions.align(read(left, "a string"), read(right, "id long")).orderBy("row_no").collect()
    assert [(r.row_no, r.a, r.id) for r in rows] == [(k, f"a,\n{k}" if k <= 1000 else None, k) for k in range(1, 1201)]
    # Large files are split between tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    plain = spark.read.options(header="true").schema("id long").csv(right)
    try:
        assert plain.rdd.getNumPartitions() > 3
        assert {(r.row_no, r.id) for r in positions.numbered(plain).collect()} == {(k, k) for k in range(1, 1201)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_pages_are_read_alone(spark):
    path = run_folder(spark, "test_pages")
    handover.write_pages(spark.range(2500, 0, -1).select(F.col("id").alias("n")), ["n"], path, 100)
    some = handover.read_lines(spark, path, 150, 420, 100)
    assert sorted(r.n for r in some.collect()) == list(range(150, 421))
    assert "GreaterThanOrEqual(page,2)" in some._jdf.queryExecution().toString()
    assert sorted(r.n for r in handover.read_last_lines(spark, path, 30, 100).collect()) == list(range(2471, 2501))
    assert handover.read_last_lines(spark, path, 9999, 100).count() == 2500


def test_manifests_tell_changes_by_content(spark, tmp_path):
    states = {"before": {"a/1": b"x", "b": b"same", "c": b"12", "gone": b""}, "after": {"a/1": b"x", "b": b"Same", "c": b"12", "new": b""}}
    for state, files in states.items():
        for name, content in files.items():
            os.makedirs(os.path.dirname(tmp_path / state / name), exist_ok=True)
            (tmp_path / state / name).write_bytes(content)
    found = manifests.compare(*(manifests.manifest(spark, str(tmp_path / state)) for state in states))
    assert sorted(map(tuple, found.collect())) == [
        ("a/1", "same", 1, 1), ("b", "changed", 4, 4), ("c", "same", 2, 2), ("gone", "removed", 0, None), ("new", "new", None, 0)]
