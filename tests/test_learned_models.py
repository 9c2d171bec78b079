"""Learned fills and tree features on small tables whose true values are known."""

from __future__ import annotations

import functools

import pytest

from granary.plans import modelling


def _passenger(i: int) -> dict:
    pclass, sibsp, parch = 1 + i % 3, i // 3 % 4, i // 12 % 2
    age = 20.0 + 10 * pclass + 2 * sibsp
    return {"passenger_id": i, "pclass": pclass, "sibsp": sibsp, "parch": parch, "age": age,
            "fare": 50.0 - 10 * pclass + 5 * parch, "survived": int(age < 37)}


PASSENGERS = [_passenger(i) for i in range(264)]
SCHEMA = "passenger_id long, pclass int, sibsp int, parch int, age double, fare double, survived int"


def _stored(spark, folder, rows) -> str:
    table = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    table.write.parquet(f"{folder}/passengers.parquet")
    return str(folder)


@pytest.mark.parametrize("job, error", [
    (modelling.impute_chained_ridge, 0.5),
    (modelling.impute_tree, 2.0),
    (functools.partial(modelling.impute_tree, forest=True), 3.0),
], ids=["ridge", "tree", "forest"])
def test_missing_values_are_learned_from_the_other_columns(spark, tmp_path, job, error):
    gaps = [r | ({"age": None} if r["passenger_id"] % 7 == 0 else {}) | ({"fare": None} if r["passenger_id"] % 11 == 0 else {})
            for r in PASSENGERS]
    filled = {r["passenger_id"]: r for r in job(spark, _stored(spark, tmp_path, gaps), rounds=4).collect()}
    assert len(filled) == len(PASSENGERS)
    for true in PASSENGERS:
        got = filled[true["passenger_id"]]
        assert (got["age"], got["fare"]) == (pytest.approx(true["age"], abs=error), pytest.approx(true["fare"], abs=error))


@pytest.mark.parametrize("job, column", [(modelling.tree_age_bins, "age_tree"), (modelling.tree_feature, "tree_feature")],
                         ids=["age", "age and fare"])
def test_trees_give_the_mean_survival_of_their_leaf(spark, tmp_path, job, column):
    got = {r["passenger_id"]: r[column] for r in job(spark, _stored(spark, tmp_path, PASSENGERS)).collect()}
    assert got == {r["passenger_id"]: pytest.approx(r["survived"]) for r in PASSENGERS}
