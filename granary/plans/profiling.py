"""Profiling and exploration of the passenger feature table.

Charts are replaced by the tables behind them. Each profile is one or two passes:
one aggregate holding every column's statistic at once (never one job per column),
then, where a second statistic depends on the first, one more pass with the first
passed in as literals.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.operators.stats import exact_quantiles, moments, present
from granary.sources.tables import read_table

NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare", "body"]


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def _rows(df: DataFrame, rows, schema: str) -> DataFrame:
    """A small result table (one row per profiled column) built from computed statistics."""
    return df.sparkSession.createDataFrame(rows, schema)


def _c(name: str):
    return F.col(f"`{name}`")


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's type and kind (numeric, categorical or 0/1 indicator), with the table's shape."""
    df = passengers(spark, folder)
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)]
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(~_c(c).isin(0, 1)).alias(c) for c in ints]).first()
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.IntegralType):
            kind = "indicator" if row[f.name] == 0 else "numeric"
        elif isinstance(f.dataType, T.NumericType):
            kind = "numeric"
        else:
            kind = "categorical"
        out.append((f.name, f.dataType.simpleString(), kind, row["__n"], len(df.columns)))
    return _rows(df, out, "column_name string, data_type string, kind string, row_count bigint, column_count int")


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null count of every column, and whether it holds a null."""
    df = passengers(spark, folder)
    row = df.agg(*[F.count_distinct(_c(c)).alias(f"d{i}") for i, c in enumerate(df.columns)],
                 *[(F.count_if(_c(c).isNull()) > 0).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    return _rows(df, [(c, row[f"d{i}"], row[f"n{i}"]) for i, c in enumerate(df.columns)],
                 "column_name string, distinct_count bigint, null_present boolean")


def missingness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null (and NaN) count and fraction per column."""
    df = passengers(spark, folder)

    def missing(f):
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            return ~present(_c(f.name))
        return _c(f.name).isNull()
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(missing(f)).alias(f.name) for f in df.schema.fields]).first()
    n = row["__n"]
    return _rows(df, [(c, row[c], row[c] / n if n else None) for c in df.columns],
                 "column_name string, null_count bigint, null_fraction double")


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    df = passengers(spark, folder)
    m = moments(df, NUMERIC_COLUMNS)
    q = exact_quantiles(df, NUMERIC_COLUMNS, [0.25, 0.5, 0.75])
    rows = [(c, m[c]["n"], m[c]["mean"], m[c]["std"], m[c]["min"], *q[c], m[c]["max"]) for c in NUMERIC_COLUMNS]
    return _rows(df, rows, "column_name string, count bigint, mean double, std double, min double, "
                           "q25 double, q50 double, q75 double, max double")


def fare_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width fare bins over the overall range, counts and densities per survival class."""
    df = passengers(spark, folder).where(present(F.col("fare")))
    lo, hi = df.agg(F.min("fare"), F.max("fare")).first()
    width = (hi - lo) / bins if lo is not None else 0.0
    if width > 0:
        b = F.least(F.floor((F.col("fare") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(bins - 1)
    counts = df.groupBy("survived", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    classes = passengers(spark, folder).groupBy("survived").agg(
        F.count_if(present(F.col("fare"))).alias("class_n"))
    grid = classes.select("survived", "class_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    joined = grid.join(counts, ["survived", "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    density = F.try_divide(cnt, F.col("class_n") * F.lit(width)) if width > 0 else F.lit(None)
    return joined.select(
        "survived", "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).cast("double").alias("upper"),
        cnt.alias("count"), density.cast("double").alias("density"))


def box_stats(spark: SparkSession, folder: str, columns=("age", "fare"), k: float = 1.5) -> DataFrame:
    """Quartiles, k x IQR fences and the count of values strictly outside them."""
    df = passengers(spark, folder)
    q = exact_quantiles(df, list(columns), [0.25, 0.5, 0.75])
    fences = {}
    for c in columns:
        q1, med, q3 = q[c]
        iqr = None if q1 is None else q3 - q1
        fences[c] = (None,) * 6 if iqr is None else (q1, med, q3, iqr, q1 - k * iqr, q3 + k * iqr)
    row = df.agg(*[F.count_if((_c(c) < F.lit(fences[c][4])) | (_c(c) > F.lit(fences[c][5]))).alias(c)
                   for c in columns]).first()
    return _rows(df, [(c, *fences[c], row[c]) for c in columns],
                 "column_name string, q1 double, median double, q3 double, iqr double, "
                 "lower_fence double, upper_fence double, outlier_count bigint")


def frequency_table(spark: SparkSession, folder: str, columns=("sex", "embarked", "pclass", "survived"),
                    rare: float = 0.05) -> DataFrame:
    """Count and share among non-null rows of each categorical value; rare below ``rare``."""
    df = passengers(spark, folder)
    packed = F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value"))
                       for c in columns])
    long = df.select(F.explode(packed).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    share = F.col("count") / F.col("_total")
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", share.alias("share"), (share < rare).alias("is_rare"))


def class_survival_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each survival value by passenger class 1, 2 and 3."""
    df = passengers(spark, folder)
    return df.groupBy("survived").agg(*[F.count_if(F.col("pclass") == k).alias(f"class_{k}") for k in (1, 2, 3)])


def correlation_matrix(spark: SparkSession, folder: str, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over its pairwise-complete rows, in one pass."""
    df = passengers(spark, folder)
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = present(_c(a)) & present(_c(b))
            xa, xb = F.when(both, _c(a).cast("double")), F.when(both, _c(b).cast("double"))
            aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                     F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"{i}_{j}"))
    row = df.agg(*aggs).first()
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = row[f"{min(i, j)}_{max(i, j)}"]
            rows.append((a, b, None if v is None or math.isnan(v) else float(v)))
    return _rows(df, rows, "col_a string, col_b string, corr double")


def target_rate_by_category(spark: SparkSession, folder: str, columns=("sex", "pclass", "embarked"),
                            target: str = "survived") -> DataFrame:
    """Mean target and row count per value (null its own group) of each listed column."""
    df = passengers(spark, folder)
    packed = F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value"),
                                _c(target).alias("t")) for c in columns])
    long = df.select(F.explode(packed).alias("s")).select("s.*")
    return long.groupBy("column_name", "value").agg(F.avg("t").alias("target_mean"),
                                                    F.count(F.lit(1)).alias("row_count"))


def fare_density(spark: SparkSession, folder: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of fares on an even grid, Scott's bandwidth, in one aggregate pass."""
    df = passengers(spark, folder).where(present(F.col("fare")))
    m = moments(df, ["fare"])["fare"]
    n, s, lo, hi = m["n"], m["std"], m["min"], m["max"]
    h = s * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    xs = [lo + i * step for i in range(points)]
    norm = 1.0 / math.sqrt(2 * math.pi)
    sums = df.agg(*[F.sum(F.exp(-0.5 * ((F.lit(x) - F.col("fare")) / F.lit(h)) ** 2)).alias(f"p{i}")
                    for i, x in enumerate(xs)])
    structs = [F.struct(F.lit(i).alias("point"), F.lit(x).alias("x"),
                        (F.col(f"p{i}") * F.lit(norm / (n * h))).alias("density")) for i, x in enumerate(xs)]
    return sums.select(F.inline(F.array(*structs)))


QQ_PROBABILITIES = [round(i / 100, 2) for i in range(1, 100)]


def normal_qq(spark: SparkSession, folder: str, column: str = "age") -> DataFrame:
    """Sample quantiles of ``column`` against standard normal quantiles at p = 0.01 .. 0.99."""
    df = passengers(spark, folder)
    q = exact_quantiles(df, [column], QQ_PROBABILITIES)[column]
    z = NormalDist()
    return _rows(df, [(p, z.inv_cdf(p), q[i]) for i, p in enumerate(QQ_PROBABILITIES)],
                 "p double, theoretical_q double, sample_q double")


def approx_fare_quantiles(spark: SparkSession, folder: str,
                          probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate fare percentiles per class with a bounded-memory sketch (rank error 1/accuracy)."""
    df = passengers(spark, folder).where(present(F.col("fare")))
    per = df.groupBy("pclass").agg(F.percentile_approx("fare", list(probs), accuracy).alias("q"))
    return per.select("pclass", F.posexplode("q").alias("i", "fare_q")).select(
        "pclass", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "fare_q")


# Reference SQL for the profiles above, over views named like the stored tables.

PASSENGER_COLUMNS = [
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
    "cabin", "embarked", "boat", "body", "home_dest",
]
FLOAT_COLUMNS = ["age", "fare", "body"]

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS null_present FROM passengers" for c in PASSENGER_COLUMNS)

MISSINGNESS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in FLOAT_COLUMNS else ''}) "
    f"AS null_count, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in FLOAT_COLUMNS else ''}) / count(*) "
    f"AS null_fraction FROM passengers" for c in PASSENGER_COLUMNS)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM passengers" for c in NUMERIC_COLUMNS)

FARE_HISTOGRAM_SQL = """
WITH f AS (SELECT survived, fare FROM passengers WHERE fare IS NOT NULL),
b AS (SELECT min(fare) AS lo, (max(fare) - min(fare)) / 10 AS w FROM f),
g AS (SELECT survived, class_n, bin FROM (SELECT survived, count(fare) AS class_n FROM passengers GROUP BY survived),
      range(0, 10) t(bin)),
k AS (SELECT survived, CASE WHEN w > 0 THEN least(CAST(floor((fare - lo) / w) AS INT), 9) ELSE 9 END AS bin,
             count(*) AS cnt FROM f, b GROUP BY ALL)
SELECT g.survived, CAST(g.bin AS INT) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(k.cnt, 0) AS count, CASE WHEN w > 0 THEN coalesce(k.cnt, 0) / (g.class_n * w) END AS density
FROM g CROSS JOIN b LEFT JOIN k ON k.survived = g.survived AND k.bin = g.bin
"""

BOX_STATS_SQL = """
WITH v AS (SELECT 'age' AS column_name, age AS x FROM passengers WHERE age IS NOT NULL
           UNION ALL SELECT 'fare', fare FROM passengers WHERE fare IS NOT NULL),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name)
SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM q JOIN v USING (column_name) GROUP BY ALL
"""

FREQUENCY_TABLE_SQL = """
WITH l AS (SELECT 'sex' AS column_name, sex AS value FROM passengers
           UNION ALL SELECT 'embarked', embarked FROM passengers
           UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR) FROM passengers
           UNION ALL SELECT 'survived', CAST(survived AS VARCHAR) FROM passengers),
c AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
       count / sum(count) OVER (PARTITION BY column_name) < 0.05 AS is_rare
FROM c
"""

CLASS_SURVIVAL_CROSSTAB_SQL = """
SELECT survived, count(*) FILTER (WHERE pclass = 1) AS class_1, count(*) FILTER (WHERE pclass = 2) AS class_2,
       count(*) FILTER (WHERE pclass = 3) AS class_3
FROM passengers GROUP BY survived
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS corr FROM passengers"
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

TARGET_RATE_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, avg(survived) AS target_mean, "
    f"count(*) AS row_count FROM passengers GROUP BY {c}" for c in ("sex", "pclass", "embarked"))

FARE_DENSITY_SQL = """
WITH s AS (SELECT count(fare) AS n, stddev_samp(fare) AS sd, min(fare) AS lo, max(fare) AS hi FROM passengers),
g AS (SELECT CAST(i AS INT) AS point, lo + i * ((hi - lo) / 49) AS x, n, sd * pow(n, -0.2) AS h
      FROM s, range(0, 50) t(i))
SELECT point, x, sum(exp(-0.5 * pow((x - fare) / h, 2))) * (1 / sqrt(2 * pi())) / (n * h) AS density
FROM g, passengers WHERE fare IS NOT NULL GROUP BY point, x, n, h
"""
