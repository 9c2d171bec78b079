"""Passenger feature preparation: cleaning, imputation, outliers, scaling, encodings and bins.

Each job fits its statistics over the whole passenger table with distributed
aggregates and applies them as column expressions, one output row per passenger
(or long form where a job produces one row per passenger and feature).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.features import (Preparation, box_cox, category_codes, clamp, count_below,
                                        fit_power_pair, fit_scalers, impute_by_sampling, indicator,
                                        kmeans_1d, scaled, top_categories, yeo_johnson)
from granary.operators.stats import exact_quantiles, mode, moments, present
from granary.session import join_small, run_folder
from granary.sources.files import materialize
from granary.sources.tables import read_table


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


# ---- cleaning and imputation ---------------------------------------------------------


def complete_passengers(spark: SparkSession, folder: str, subset=("age", "fare", "embarked")) -> DataFrame:
    """Passengers with no missing value (null or NaN) in ``subset``."""
    df = passengers(spark, folder)
    cond = F.lit(True)
    for c in subset:
        col = F.col(c)
        cond = cond & (present(col) if dict(df.dtypes)[c] in ("double", "float") else col.isNotNull())
    return df.where(cond).select("passenger_id", *subset)


def _fill(column: str, value):
    """The column with missing values (null or NaN) replaced by ``value``."""
    return F.coalesce(F.when(present(F.col(column)), F.col(column)), F.lit(value))


def _div(value, norm):
    """value / norm, with a zero norm giving 0."""
    return F.when(norm == 0, F.lit(0.0)).otherwise(value / norm)


# Constant fills: a sentinel number for body and a label for cabin.
BODY_FILL = 999.0
CABIN_FILL = "Unknown"
TAIL_FACTOR = 1.25


def passenger_imputations(spark: SparkSession, folder: str) -> DataFrame:
    """Median, mean, mode, constant and end-of-tail fills, each fitted on the whole table."""
    df = passengers(spark, folder)
    q = exact_quantiles(df, ["age", "fare"], [0.25, 0.5, 0.75])
    mean_age = moments(df, ["age"])["age"]["mean"]
    q1, _, q3 = q["fare"]
    tail = q3 + TAIL_FACTOR * (q3 - q1)
    return df.select(
        "passenger_id",
        _fill("age", q["age"][1]).alias("age_median"),
        _fill("age", mean_age).alias("age_mean"),
        _fill("age", mode(df, "age")).alias("age_mode"),
        F.coalesce("embarked", F.lit(mode(df, "embarked"))).alias("embarked_mode"),
        _fill("fare", tail).alias("fare_tail"),
        _fill("body", BODY_FILL).alias("body_constant"),
        F.coalesce("cabin", F.lit(CABIN_FILL)).alias("cabin_constant"),
    )


def impute_age_by_sampling(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Fill missing ages with reproducible draws, with replacement, from the observed ages."""
    df = passengers(spark, folder).select("passenger_id", "age")
    return impute_by_sampling(df, "age", "passenger_id", seed).select("passenger_id", "age", "imputed")


MISSING_CANDIDATES = ["age", "fare", "cabin", "embarked"]


def missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 ``<column>_NA`` indicators for the passenger columns with gaps."""
    df = passengers(spark, folder)
    floating = {"age", "fare"}
    return df.select("passenger_id", *[
        (indicator(F.col(c)) if c in floating else F.col(c).isNull().cast("int")).alias(f"{c}_NA")
        for c in MISSING_CANDIDATES])


def passenger_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the column-routing preparation on all passengers, keep its statistics, and apply it."""
    df = passengers(spark, folder)
    prep = Preparation(indicators=["age", "fare"], median=["age", "fare"], most_frequent=["embarked"],
                       constants={"cabin": "Missing"}, passthrough=["pclass", "sex", "survived"]).fit(df)
    saved = run_folder(spark, "passenger_preparation")
    spark.createDataFrame([(prep.to_json(),)], "fitted string").write.mode("overwrite").text(saved)
    return prep.transform(df, keys=["passenger_id"])


# ---- outliers, clamps and scaling ----------------------------------------------------


def fare_bounds(df: DataFrame, k_gauss: float = 3.0, k_iqr: float = 1.5) -> dict:
    m = moments(df, ["fare"])["fare"]
    q1, q3, p5, p95 = exact_quantiles(df, ["fare"], [0.25, 0.75, 0.05, 0.95])["fare"]
    return {"gaussian": (m["mean"] - k_gauss * m["std"], m["mean"] + k_gauss * m["std"]),
            "iqr": (q1 - k_iqr * (q3 - q1), q3 + k_iqr * (q3 - q1)),
            "percentile": (p5, p95), "q1": q1, "q3": q3, "mean": m["mean"], "std": m["std"]}


def fare_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """For each bound method, passengers whose fare is missing or within the bounds."""
    df = passengers(spark, folder).select("passenger_id", "fare")
    b = fare_bounds(df)
    parts = [df.where(F.col("fare").isNull() | F.col("fare").between(F.lit(lo), F.lit(hi)))
             .select(F.lit(m).alias("method"), "passenger_id", "fare")
             for m, (lo, hi) in ((k, b[k]) for k in ("gaussian", "iqr", "percentile"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fare_clamps(spark: SparkSession, folder: str) -> DataFrame:
    """Fares clamped to percentile, 3 x IQR and 3-sigma bounds."""
    df = passengers(spark, folder).select("passenger_id", "fare")
    b = fare_bounds(df)
    iqr = b["q3"] - b["q1"]
    fare = F.col("fare")
    return df.select("passenger_id",
                     clamp(fare, *b["percentile"]).alias("fare_winsor"),
                     clamp(fare, b["q1"] - 3 * iqr, b["q3"] + 3 * iqr).alias("fare_iqr_cap"),
                     clamp(fare, b["mean"] - 3 * b["std"], b["mean"] + 3 * b["std"]).alias("fare_gauss_cap"))


def fare_scalings(spark: SparkSession, folder: str) -> DataFrame:
    """Fares scaled five ways (standard, mean-normalised, min-max, max-abs twice, robust)."""
    df = passengers(spark, folder).select("passenger_id", "fare")
    exprs = scaled(F.col("fare"), fit_scalers(df, "fare"))
    return df.select("passenger_id", *[e.alias(n) for n, e in exprs.items()])


def row_unit_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's (age, fare, sibsp, parch) divided by its own L2 norm; fare also by L1."""
    df = passengers(spark, folder)
    cols = ["age", "fare", "sibsp", "parch"]
    x = {c: F.col(c).cast("double") for c in cols}
    l2 = F.sqrt(sum((x[c] * x[c] for c in cols), F.lit(0.0)))
    l1 = sum((F.abs(x[c]) for c in cols), F.lit(0.0))
    return df.select("passenger_id", *[_div(x[c], l2).alias(f"l2_{c}") for c in cols],
                     _div(x["fare"], l1).alias("l1_fare"))


def fare_power_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """ln, reciprocal, square root, cube root and power 0.7 of fare, null where undefined."""
    df = passengers(spark, folder)
    f = F.col("fare")
    return df.select("passenger_id",
                     F.when(f > 0, F.log(f)).alias("log_fare"),
                     F.when(f != 0, F.lit(1.0) / f).alias("reciprocal"),
                     F.when(f >= 0, F.sqrt(f)).alias("sqrt_fare"),
                     F.cbrt(f).alias("cbrt_fare"),
                     F.when(f >= 0, F.pow(f, F.lit(0.7))).alias("pow_07"))


def fitted_power_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Box-Cox and Yeo-Johnson transforms of fare with maximum-likelihood exponents."""
    df = passengers(spark, folder).select("passenger_id", "fare")
    lb, ly = fit_power_pair(df, "fare")
    f = F.col("fare")
    return df.select("passenger_id",
                     F.when(f > 0, box_cox(f, lb)).alias("boxcox"),
                     F.when(f.isNotNull(), yeo_johnson(f, ly)).alias("yeojohnson"),
                     F.lit(lb).alias("boxcox_lambda"), F.lit(ly).alias("yeojohnson_lambda"))


# ---- encodings -----------------------------------------------------------------------


def rare_label_grouping(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Boat labels with a share at or below ``threshold`` (nulls too) become 'Other'."""
    df = passengers(spark, folder)
    n = df.count()
    frequent = df.where(F.col("boat").isNotNull()).groupBy("boat").agg(F.count(F.lit(1)).alias("c")) \
        .where(F.col("c") / F.lit(n) > F.lit(threshold)).select("boat", F.lit(True).alias("_keep"))
    joined = join_small(df.select("passenger_id", "boat"), frequent, "boat", "left")
    return joined.select("passenger_id", F.when(F.col("_keep"), F.col("boat")).otherwise("Other").alias("boat_grouped"))


def one_hot_embarked(spark: SparkSession, folder: str) -> DataFrame:
    """k-1 indicators for the embarkation port in sorted order, the first dropped (long form)."""
    df = passengers(spark, folder)
    ports = df.agg(F.array_sort(F.collect_set("embarked")).alias("ports"))
    # The list of ports is computed once, inside the query, however many there are.
    later = ports.select(F.slice("ports", F.lit(2), F.greatest(F.size("ports") - 1, F.lit(0)))).scalar()
    long = df.select("passenger_id", "embarked", F.explode(later).alias("category"))
    return long.select("passenger_id", "category",
                       F.coalesce((F.col("embarked") == F.col("category")).cast("int"), F.lit(0)).alias("indicator"))


def one_hot_top_cabins(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Indicators for the ``k`` most frequent cabins (long form)."""
    df = passengers(spark, folder)
    labels = top_categories(df, "cabin", k)
    if not labels:
        return spark.createDataFrame([], "passenger_id bigint, feature string, indicator int")
    long = df.select("passenger_id", "cabin", F.explode(F.array(*[F.lit(c) for c in labels])).alias("label"))
    return long.select("passenger_id", F.concat(F.lit("cabin_"), "label").alias("feature"),
                       F.coalesce((F.col("cabin") == F.col("label")).cast("int"), F.lit(0)).alias("indicator"))


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Embarkation port coded 0.. by sorted value and by first appearance in passenger order."""
    df = passengers(spark, folder)
    by_value = category_codes(df, "embarked").withColumnRenamed("code", "sorted_code")
    by_first = category_codes(df, "embarked", by_first_appearance="passenger_id") \
        .withColumnRenamed("code", "appearance_code")
    out = join_small(df.select("passenger_id", F.col("embarked").alias("value")), by_value, "value", "left")
    out = join_small(out, by_first, "value", "left")
    return out.select("passenger_id", "sorted_code", "appearance_code")


def count_frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket replaced by its row count and its share of all rows."""
    df = passengers(spark, folder)
    n = df.count()
    counts = df.where(F.col("ticket").isNotNull()).groupBy("ticket").agg(F.count(F.lit(1)).alias("ticket_count"))
    out = df.select("passenger_id", "ticket").join(counts, "ticket", "left")
    return out.select("passenger_id", "ticket_count", (F.col("ticket_count") / F.lit(n)).alias("ticket_freq"))


def target_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Port encoded by survival: ordinal by mean, the mean itself, and log-odds."""
    df = passengers(spark, folder)
    means = df.where(F.col("embarked").isNotNull()).groupBy(F.col("embarked").alias("value")) \
        .agg(F.avg("survived").alias("p"))
    from granary.operators.keys import surrogate_key
    coded = surrogate_key(means, ["p", "value"], "target_ordinal", start=0)
    p = F.col("p")
    coded = coded.select("value", F.col("target_ordinal").cast("int"), p.alias("target_mean"),
                         F.when((p > 0) & (p < 1), F.log(p / (1 - p))).alias("woe"))
    out = join_small(df.select("passenger_id", F.col("embarked").alias("value")), coded, "value", "left")
    return out.select("passenger_id", "target_ordinal", "target_mean", "woe")


# ---- discretisation ------------------------------------------------------------------


def fare_bins(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Fare codes from integer-width, equal-width and equal-frequency bins."""
    df = passengers(spark, folder)
    m = moments(df, ["fare"])["fare"]
    lo, hi = m["min"], m["max"]
    f = F.col("fare")
    w = int((hi - lo) / n)
    if w <= 0:
        raise ValueError("integer bin width is zero: the fare range is narrower than the bin count")
    e0 = math.floor(lo)
    int_width = F.greatest(F.ceil((f - F.lit(e0)) / F.lit(w)) - 1, F.lit(0)).cast("int")
    width = (hi - lo) / n
    uniform = F.least(F.floor((f - F.lit(lo)) / F.lit(width)), F.lit(n - 1)).cast("int") if width > 0 else F.lit(0)
    edges = sorted(set(exact_quantiles(df, ["fare"], [i / n for i in range(n + 1)])["fare"]))
    quantile = F.greatest(count_below(f, edges, inclusive=False) - 1, F.lit(0))
    return df.select("passenger_id", F.when(f.isNotNull(), int_width).alias("int_width_bin"),
                     F.when(f.isNotNull(), uniform).alias("uniform_bin"),
                     F.when(f.isNotNull(), quantile).cast("int").alias("quantile_bin"))


# Age groups: left-closed edges and their labels; anything else is 'unknown'.
AGE_EDGES = [0, 1, 13, 20, 30, 40, 50, 60, 110]
AGE_LABELS = ["Infants", "Children", "Teens", "20s", "30s", "40s", "50s", "60+"]


def age_group_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ages labelled with fixed left-closed groups; missing or out of range is 'unknown'."""
    df = passengers(spark, folder)
    a = F.col("age")
    label = F.lit("unknown")
    for lo, hi, name in reversed(list(zip(AGE_EDGES, AGE_EDGES[1:], AGE_LABELS))):
        label = F.when((a >= lo) & (a < hi), F.lit(name)).otherwise(label)
    return df.select("passenger_id", label.alias("age_group"))


def kmeans_age_bins(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ages binned by one-dimensional k-means, cut midway between sorted centres."""
    df = passengers(spark, folder)
    centres = kmeans_1d(df, "age", k)
    edges = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
    return df.select("passenger_id", count_below(F.col("age"), edges, inclusive=True).cast("int").alias("age_bin"))


# Reference SQL for the preparation jobs, over views named like the stored tables.

COMPLETE_PASSENGERS_SQL = """
SELECT passenger_id, age, fare, embarked FROM passengers
WHERE age IS NOT NULL AND NOT isnan(age) AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""

MODE_SQL = """(SELECT {c} FROM passengers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"""

PASSENGER_IMPUTATIONS_SQL = f"""
WITH s AS (SELECT quantile_cont(age, 0.5) AS med, avg(age) AS mean, quantile_cont(fare, 0.25) AS q1,
                  quantile_cont(fare, 0.75) AS q3 FROM passengers)
SELECT passenger_id, coalesce(age, med) AS age_median, coalesce(age, mean) AS age_mean,
       coalesce(age, {MODE_SQL.format(c="age")}) AS age_mode,
       coalesce(embarked, {MODE_SQL.format(c="embarked")}) AS embarked_mode,
       coalesce(fare, q3 + 1.25 * (q3 - q1)) AS fare_tail, coalesce(body, 999.0) AS body_constant,
       coalesce(cabin, 'Unknown') AS cabin_constant
FROM passengers, s
"""

MISSING_INDICATORS_SQL = """
SELECT passenger_id, CAST(age IS NULL AS INT) AS age_NA, CAST(fare IS NULL AS INT) AS fare_NA,
       CAST(cabin IS NULL AS INT) AS cabin_NA, CAST(embarked IS NULL AS INT) AS embarked_NA
FROM passengers
"""

PASSENGER_PREPARATION_SQL = f"""
WITH s AS (SELECT quantile_cont(age, 0.5) AS ma, quantile_cont(fare, 0.5) AS mf FROM passengers)
SELECT passenger_id, CAST(age IS NULL AS INT) AS age_NA, CAST(fare IS NULL AS INT) AS fare_NA,
       coalesce(age, ma) AS age, coalesce(fare, mf) AS fare,
       coalesce(embarked, {MODE_SQL.format(c="embarked")}) AS embarked, coalesce(cabin, 'Missing') AS cabin,
       pclass, sex, survived
FROM passengers, s
"""

FARE_STATS_SQL = """
SELECT avg(fare) AS mean, stddev_samp(fare) AS sd, stddev_pop(fare) AS psd, min(fare) AS lo, max(fare) AS hi,
       max(abs(fare)) AS maxabs, quantile_cont(fare, 0.05) AS p5, quantile_cont(fare, 0.25) AS q1,
       quantile_cont(fare, 0.5) AS med, quantile_cont(fare, 0.75) AS q3, quantile_cont(fare, 0.95) AS p95
FROM passengers
"""

FARE_OUTLIER_TRIM_SQL = f"""
WITH s AS ({FARE_STATS_SQL})
SELECT 'gaussian' AS method, passenger_id, fare FROM passengers, s
WHERE fare IS NULL OR fare BETWEEN mean - 3 * sd AND mean + 3 * sd
UNION ALL SELECT 'iqr', passenger_id, fare FROM passengers, s
WHERE fare IS NULL OR fare BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
UNION ALL SELECT 'percentile', passenger_id, fare FROM passengers, s
WHERE fare IS NULL OR fare BETWEEN p5 AND p95
"""

FARE_CLAMPS_SQL = f"""
WITH s AS ({FARE_STATS_SQL})
SELECT passenger_id, CASE WHEN fare IS NOT NULL THEN least(greatest(fare, p5), p95) END AS fare_winsor,
       CASE WHEN fare IS NOT NULL THEN least(greatest(fare, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) END
         AS fare_iqr_cap,
       CASE WHEN fare IS NOT NULL THEN least(greatest(fare, mean - 3 * sd), mean + 3 * sd) END AS fare_gauss_cap
FROM passengers, s
"""

FARE_SCALINGS_SQL = f"""
WITH s AS ({FARE_STATS_SQL})
SELECT passenger_id,
       (fare - mean) / CASE WHEN psd = 0 THEN 1 ELSE psd END AS standardized,
       (fare - mean) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS mean_normalized,
       (fare - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS min_max,
       fare / CASE WHEN maxabs = 0 THEN 1 ELSE maxabs END AS max_abs,
       (fare - mean) / CASE WHEN maxabs = 0 THEN 1 ELSE maxabs END AS max_abs_centered,
       (fare - med) / CASE WHEN q3 - q1 = 0 THEN 1 ELSE q3 - q1 END AS robust
FROM passengers, s
"""

ROW_UNIT_NORMS_SQL = """
WITH n AS (SELECT passenger_id, age, fare, CAST(sibsp AS DOUBLE) AS sibsp, CAST(parch AS DOUBLE) AS parch,
                  sqrt(age * age + fare * fare + sibsp * sibsp + parch * parch) AS l2,
                  abs(age) + abs(fare) + abs(sibsp) + abs(parch) AS l1 FROM passengers)
SELECT passenger_id, CASE WHEN l2 = 0 THEN 0.0 ELSE age / l2 END AS l2_age,
       CASE WHEN l2 = 0 THEN 0.0 ELSE fare / l2 END AS l2_fare,
       CASE WHEN l2 = 0 THEN 0.0 ELSE sibsp / l2 END AS l2_sibsp,
       CASE WHEN l2 = 0 THEN 0.0 ELSE parch / l2 END AS l2_parch,
       CASE WHEN l1 = 0 THEN 0.0 ELSE fare / l1 END AS l1_fare
FROM n
"""

FARE_POWER_TRANSFORMS_SQL = """
SELECT passenger_id, CASE WHEN fare > 0 THEN ln(fare) END AS log_fare,
       CASE WHEN fare <> 0 THEN 1 / fare END AS reciprocal, CASE WHEN fare >= 0 THEN sqrt(fare) END AS sqrt_fare,
       cbrt(fare) AS cbrt_fare, CASE WHEN fare >= 0 THEN pow(fare, 0.7) END AS pow_07
FROM passengers
"""

RARE_LABEL_GROUPING_SQL = """
WITH f AS (SELECT boat FROM passengers WHERE boat IS NOT NULL GROUP BY boat
           HAVING count(*) / (SELECT count(*) FROM passengers) > 0.05)
SELECT passenger_id, CASE WHEN boat IN (SELECT boat FROM f) THEN boat ELSE 'Other' END AS boat_grouped
FROM passengers
"""

ONE_HOT_EMBARKED_SQL = """
WITH c AS (SELECT DISTINCT embarked AS category FROM passengers WHERE embarked IS NOT NULL),
k AS (SELECT category FROM c WHERE category > (SELECT min(category) FROM c))
SELECT passenger_id, category, CAST(coalesce(embarked = category, false) AS INT) AS indicator FROM passengers, k
"""

ONE_HOT_TOP_CABINS_SQL = """
WITH t AS (SELECT cabin AS label FROM passengers WHERE cabin IS NOT NULL GROUP BY cabin
           ORDER BY count(*) DESC, cabin LIMIT 3)
SELECT passenger_id, 'cabin_' || label AS feature, CAST(coalesce(cabin = label, false) AS INT) AS indicator
FROM passengers, t
"""

ORDINAL_ENCODE_SQL = """
WITH v AS (SELECT embarked, CAST(row_number() OVER (ORDER BY embarked) - 1 AS INT) AS sorted_code,
                  CAST(row_number() OVER (ORDER BY min(passenger_id)) - 1 AS INT) AS appearance_code
           FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked)
SELECT p.passenger_id, v.sorted_code, v.appearance_code FROM passengers p LEFT JOIN v USING (embarked)
"""

COUNT_FREQUENCY_ENCODE_SQL = """
WITH t AS (SELECT ticket, count(*) AS c FROM passengers WHERE ticket IS NOT NULL GROUP BY ticket)
SELECT p.passenger_id, t.c AS ticket_count, t.c / (SELECT count(*) FROM passengers) AS ticket_freq
FROM passengers p LEFT JOIN t USING (ticket)
"""

TARGET_ENCODINGS_SQL = """
WITH m AS (SELECT embarked, avg(survived) AS p FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked),
o AS (SELECT embarked, CAST(row_number() OVER (ORDER BY p, embarked) - 1 AS INT) AS target_ordinal, p,
             CASE WHEN p > 0 AND p < 1 THEN ln(p / (1 - p)) END AS woe FROM m)
SELECT passengers.passenger_id, o.target_ordinal, o.p AS target_mean, o.woe FROM passengers LEFT JOIN o USING (embarked)
"""

FARE_BINS_SQL = """
WITH s AS (SELECT min(fare) AS lo, max(fare) AS hi, floor(min(fare)) AS e0,
                  CAST(trunc((max(fare) - min(fare)) / 10) AS BIGINT) AS w,
                  quantile_cont(fare, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
           FROM passengers),
e AS (SELECT list_distinct(q) AS edges, * FROM s)
SELECT passenger_id,
       CASE WHEN fare IS NOT NULL THEN CAST(greatest(ceil((fare - e0) / w) - 1, 0) AS INT) END AS int_width_bin,
       CASE WHEN fare IS NOT NULL THEN CAST(least(floor((fare - lo) / ((hi - lo) / 10)), 9) AS INT) END AS uniform_bin,
       CASE WHEN fare IS NOT NULL THEN CAST(greatest(len(list_filter(edges, lambda x: x < fare)) - 1, 0) AS INT) END AS quantile_bin
FROM passengers, e
"""

AGE_GROUP_BINS_SQL = """
SELECT passenger_id, CASE WHEN age >= 0 AND age < 1 THEN 'Infants' WHEN age >= 1 AND age < 13 THEN 'Children'
       WHEN age >= 13 AND age < 20 THEN 'Teens' WHEN age >= 20 AND age < 30 THEN '20s'
       WHEN age >= 30 AND age < 40 THEN '30s' WHEN age >= 40 AND age < 50 THEN '40s'
       WHEN age >= 50 AND age < 60 THEN '50s' WHEN age >= 60 AND age < 110 THEN '60+' ELSE 'unknown' END AS age_group
FROM passengers
"""
