"""Date dimensions, exact quantiles, fitted statistics and binning, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.operators import features, stats
from granary.operators.dimensions import date_dimension, extended_date_dimension


def test_date_dimension_rows_and_example_day(spark):
    dim = date_dimension(spark, dt.date(2000, 1, 1), dt.date(2010, 12, 31))
    assert dim.count() == 4018
    r = dim.where(F.col("date_key") == 20060701).first()
    assert (r["date_name"], r["date_name_us"], r["date_name_eu"]) == ("2006/07/01", "07/01/2006", "01/07/2006")
    assert (r["weekday_weekend"], r["is_last_day_of_month"]) == ("Weekend", "N")
    assert (r["calendar_year_month"], r["calendar_year_qtr"]) == ("2006-07", "2006Q3")
    assert (r["fiscal_year_month"], r["fiscal_year_qtr"]) == ("2007-01", "2007Q1")
    assert dim.where(F.col("date_key") == 20050101).first()["week_of_year"] == 53


def test_reversed_range_is_empty(spark):
    assert date_dimension(spark, dt.date(2010, 1, 2), dt.date(2010, 1, 1)).count() == 0


def test_extended_dimension_end_exclusive_and_sunday_weeks(spark):
    dim = extended_date_dimension(spark, dt.date(2000, 1, 1), dt.date(2010, 12, 31), dt.date(2005, 1, 1))
    assert dim.count() == 4017
    assert len(dim.columns) == 41
    r = dim.where(F.col("date_key") == 20050101).first()
    assert r["week_of_year"] == 1 and r["days_from_as_of"] == 0
    thanks = dim.where((F.col("year") == 2009) & (F.col("holiday_name") == "Thanksgiving Day")).first()
    assert thanks["full_date"] == dt.date(2009, 11, 26)


def _numpy_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("per_range", [stats.VALUES_PER_RANGE, 7])
def test_exact_quantiles_match_numpy(spark, monkeypatch, per_range):
    monkeypatch.setattr(stats, "VALUES_PER_RANGE", per_range)
    rnd = random.Random(3)
    a = [rnd.choice([1.0, 2.0, 2.0, 3.5, 10.0]) for _ in range(57)]
    b = [rnd.gauss(0, 1) for _ in range(41)]
    rows = [(a[i] if i < len(a) else None, b[i] if i < len(b) else float("nan")) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = stats.exact_quantiles(df, ["a", "b"], probs)
    for p, q in zip(probs, got["a"]):
        assert q == pytest.approx(_numpy_quantile(a, p))
    for p, q in zip(probs, got["b"]):
        assert q == pytest.approx(_numpy_quantile(b, p))


def test_tail_fill_and_mode_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    q1, q3 = stats.exact_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert q3 + 1.25 * (q3 - q1) == pytest.approx(5.125)
    ties = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "c string")
    assert stats.mode(ties, "c") == "a"


def test_standard_score_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    s = features.fit_scalers(df, "x")
    out = sorted(r[0] for r in df.select(features.scaled(F.col("x"), s)["standardized"]).collect())
    assert out == [-1.0, 1.0]


def _kmeans_plain(values, k, tol=1e-9):
    lo, hi = min(values), max(values)
    w = (hi - lo) / k
    centres = [lo + w * (i + 0.5) for i in range(k)]
    for _ in range(1000):
        mids = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
        groups = {}
        for v in values:
            groups.setdefault(sum(v > m for m in mids), []).append(v)
        new = [sum(groups[i]) / len(groups[i]) if i in groups else centres[i] for i in range(k)]
        moved = max(abs(a - b) for a, b in zip(new, centres))
        centres = sorted(new)
        if moved <= tol:
            break
    return centres


def test_one_dimensional_kmeans_matches_plain_python(spark):
    rnd = random.Random(5)
    ages = [round(rnd.uniform(0, 80), 1) for _ in range(300)] + [0.42, 0.75, 80.0]
    df = spark.createDataFrame([(a,) for a in ages] + [(None,)], "age double")
    assert features.kmeans_1d(df, "age", 10) == pytest.approx(_kmeans_plain(ages, 10))


def test_power_exponent_maximises_likelihood(spark):
    rnd = random.Random(9)
    xs = [rnd.lognormvariate(2, 0.7) for _ in range(200)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    lam = features.fit_power(df, "x", "boxcox")
    arr = np.array(xs)

    def ll(lm):
        y = np.log(arr) if abs(lm) < 1e-12 else (arr ** lm - 1) / lm
        return (lm - 1) * np.log(arr).sum() - len(arr) / 2 * np.log(y.var())
    grid = np.linspace(-5, 5, 20001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert lam == pytest.approx(best, abs=1e-3)
    assert ll(lam) >= ll(best) - 1e-6


def test_stratified_split_exact_shares_and_partition_independent(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 201)]
    a = spark.createDataFrame(rows, "pid bigint, label int").repartition(1)
    b = spark.createDataFrame(rows, "pid bigint, label int").repartition(7)
    sa = features.stratified_split(a, "label", "pid", 0.3, 11)
    sb = features.stratified_split(b, "label", "pid", 0.3, 11)
    test_a = sorted(r["pid"] for r in sa.where(F.col("split") == "test").collect())
    test_b = sorted(r["pid"] for r in sb.where(F.col("split") == "test").collect())
    assert test_a == test_b
    per = {r["label"]: r["n"] for r in sa.where(F.col("split") == "test").groupBy("label")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {1: 20, 0: 40}


def test_sampling_imputation_draws_observed_values_reproducibly(spark):
    rows = [(i, float(i % 5) if i % 4 else None) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "pid bigint, age double")
    one = {r["pid"]: r["age"] for r in features.impute_by_sampling(df, "age", "pid", 3).collect()}
    two = {r["pid"]: r["age"] for r in features.impute_by_sampling(df.repartition(5), "age", "pid", 3).collect()}
    assert one == two and len(one) == 40
    observed = {float(i % 5) for i in range(1, 41) if i % 4}
    assert all(v in observed for v in one.values())


def test_exact_nearest_neighbour_means_match_brute_force(spark):
    rnd = random.Random(21)
    donors = [(i, rnd.uniform(0, 50), float(rnd.randint(0, 3)), rnd.uniform(0, 100)) for i in range(1, 301)]
    donors += [(1000 + i, 8.05, 0.0, float(i)) for i in range(40)]
    queries = [(5000 + i, rnd.uniform(-5, 60), float(rnd.randint(0, 3))) for i in range(60)] + [(6000, 8.05, 0.0)]
    d = spark.createDataFrame(donors, "id bigint, x double, z double, y double")
    q = spark.createDataFrame(queries, "id bigint, x double, z double")
    got = {r["id"]: r["mean"] for r in features.knn_mean(d, q, "id", "y", ["x", "z"], k=5, rows_per_bucket=8).collect()}
    for qid, qx, qz in queries:
        ranked = sorted(donors, key=lambda t: ((t[1] - qx) ** 2 + (t[2] - qz) ** 2, t[0]))[:5]
        assert got[qid] == pytest.approx(sum(t[3] for t in ranked) / 5)


def test_nearest_neighbours_of_common_values_are_not_all_paired(spark):
    point = ("8.05D AS x", "0 AS z")
    donors = spark.range(20_000).selectExpr("id", *point, "double(id) AS y")
    found = features.knn_mean(donors, spark.range(20_000, 40_000).selectExpr("id", *point), "id", "y", ["x", "z"], k=5)
    assert found.selectExpr("count(*)", "min(mean)", "max(mean)").first()[:] == (20_000, 2.0, 2.0)
    at = np.array([[8.05, 0.0]] * 7 + [[8.0, 1.0], [9.0, 0.0]])
    distances, rows = features.nearest_rows(at, np.array([[8.05, 0.0], [9.0, 0.0]]), np.full(2, np.inf), 3)
    assert rows.tolist() == [[0, 1, 2], [8, 0, 1]] and distances[0].tolist() == [0, 0, 0]


def test_joint_power_fit_equals_separate_fits(spark):
    rnd = random.Random(13)
    xs = [rnd.lognormvariate(1.5, 0.8) for _ in range(150)] + [0.0, -2.5, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    lb, ly = features.fit_power_pair(df, "x")
    assert lb == pytest.approx(features.fit_power(df, "x", "boxcox"))
    assert ly == pytest.approx(features.fit_power(df, "x", "yeojohnson"))
