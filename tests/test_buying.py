"""What customers buy, against SQL, and running totals for keys that span many periods."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from granary.operators.running import running_totals
from granary.plans import buying
from tests.conftest import assert_same_rows, data_root, duck_for

JOBS = ["customer_order_features", "order_customer_as_of", "customer_recommendations", "product_demand_series"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    want = duck_for(path).execute(getattr(buying, f"{job.upper()}_SQL")).fetchall()
    assert_same_rows(getattr(buying, job)(spark, path).collect(), want)


def test_scores_stay_with_their_customer(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 2)], "customer_id bigint, product_id bigint")
    likeness = spark.createDataFrame([(1, 1, 1.0), (1, 3, 0.5), (2, 2, 1.0), (2, 3, 0.25)], "product_id bigint, other_id bigint, likeness double")
    scores = buying.customer_scores(lines, F.broadcast(likeness), 3)
    assert_same_rows(scores.collect(), [(1, 1, 1.0, True), (1, 2, 1.0, True), (1, 3, 0.75, False), (2, 2, 1.0, True), (2, 3, 0.25, False)])
    plan = scores._jdf.queryExecution().sparkPlan().toString() + scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(customer_id") and "other_id#" not in "".join(
        line for line in plan.split("\n") if "hashpartitioning" in line)


@pytest.mark.parametrize("same_moment", [False, True])
def test_running_totals_match_a_plain_loop(spark, same_moment):
    chance = random.Random(5)
    rows = [(i, chance.choice("ab"), chance.randrange(-40, 40), chance.choice([None, *range(-5, 5)])) for i in range(300)]
    frame = spark.createDataFrame(rows, "id int, key string, moment bigint, value int").withColumn("top", F.col("value"))
    got = running_totals(frame, "key", "moment", ["value"], ["top"], same_moment, period=7)
    want = []
    for i, key, moment, _ in rows:
        seen = [v for _, k, m, v in rows if k == key and v is not None and (m < moment or same_moment and m == moment)]
        want.append((i, key, moment, sum(seen) if seen else None, max(seen, default=None)))
    assert_same_rows(got.collect(), want)


def test_history_periods_follow_each_other(spark):
    # Made-up customers: one changes twice at the same time, one is only known from its change.
    blank = {a: None for a in buying.ATTRIBUTES}
    text = ", ".join(f"{a} string" for a in buying.ATTRIBUTES)
    buyers = spark.createDataFrame([{"customer_id": 1, **blank, "city": "Old", "company": "One"}], f"customer_id bigint, {text}")
    changes = [(10, 1, "2025-01-01", "New"), (11, 1, "2025-01-01", "Newer"), (12, 1, "2025-02-01", None), (13, 2, "2025-03-01", "Far")]
    updates = spark.createDataFrame([{"change_id": i, "customer_id": c, "at": at, **blank, "city": city} for i, c, at, city in changes],
                                    f"change_id bigint, customer_id bigint, at string, {text}").withColumn("changed_at", F.col("at").cast("timestamp"))
    history = buying.customer_history(buyers, updates)
    day = lambda c: F.date_format(c, "MM-dd")
    assert_same_rows(history.select("customer_id", day("valid_from"), day("valid_to"), "company", "city").collect(), [
        (1, None, "01-01", "One", "Old"), (1, "01-01", "02-01", "One", "Newer"), (1, "02-01", None, "One", "Newer"), (2, "03-01", None, None, "Far")])
