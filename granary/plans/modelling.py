"""Derived passenger features and model-based steps: row statistics, polynomials, splits,
principal components, tree features and iterative imputation.

Learners are MLlib estimators (distributed fits); linear algebra on small fitted
matrices (a 5 x 5 covariance, a Gram matrix of a few predictors) is the only work
done on the driver.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.features import knn_mean
from granary.operators.features import stratified_split as split_rows
from granary.operators.stats import moments, present
from granary.session import work_root
from granary.sources.files import materialize
from granary.sources.tables import read_table


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


ROW_COLUMNS = ["age", "fare", "sibsp", "parch"]


def row_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row sum, product, mean, sample deviation, max and min of the present values."""
    df = passengers(spark, folder)
    x = [F.when(present(F.col(c)), F.col(c).cast("double")) for c in ROW_COLUMNS]
    n = sum((v.isNotNull().cast("int") for v in x), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in x), F.lit(0.0))
    prod = F.lit(1.0)
    for v in x:
        prod = prod * F.coalesce(v, F.lit(1.0))
    mean = total / n
    sq = sum((F.coalesce((v - mean) * (v - mean), F.lit(0.0)) for v in x), F.lit(0.0))
    return df.select("passenger_id",
                     F.when(n > 0, total).alias("row_sum"), F.when(n > 0, prod).alias("row_prod"),
                     F.when(n > 0, mean).alias("row_mean"),
                     F.when(n > 1, F.sqrt(sq / (n - 1))).alias("row_std"),
                     F.greatest(*x).alias("row_max"), F.least(*x).alias("row_min"))


def relative_features(spark: SparkSession, folder: str) -> DataFrame:
    """Differences, quotients and shares between passenger columns."""
    df = passengers(spark, folder)
    s, p, f, a = F.col("sibsp"), F.col("parch"), F.col("fare"), F.col("age")
    return df.select("passenger_id", (s - p).alias("sibsp_minus_parch"),
                     F.when(p != 0, s / p).alias("sibsp_per_parch"),
                     (f / (s + p + 1)).alias("fare_per_person"),
                     F.when((f + a) != 0, f / (f + a)).alias("fare_share"))


def monomials(names, degree: int):
    """(term name, degree, exponents) for every monomial of total degree 1..degree."""
    out = []
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(names)), d):
            exps = [combo.count(i) for i in range(len(names))]
            name = " ".join(n if e == 1 else f"{n}^{e}" for n, e in zip(names, exps) if e)
            out.append((name, d, exps))
    return out


def polynomial_features(spark: SparkSession, folder: str, names=("age", "fare", "sibsp"),
                        degree: int = 3) -> DataFrame:
    """All named monomials of age, fare and sibsp up to degree three, long form."""
    df = passengers(spark, folder)
    terms = []
    for name, d, exps in monomials(list(names), degree):
        value = F.lit(1.0)
        for n, e in zip(names, exps):
            for _ in range(e):
                value = value * F.col(n).cast("double")
        terms.append(F.struct(F.lit(name).alias("term"), F.lit(d).alias("degree"), value.alias("value")))
    return df.select("passenger_id", F.inline(F.array(*terms)))


def stratified_split(spark: SparkSession, folder: str, test: float = 0.3, seed: int = 7) -> DataFrame:
    """70/30 train/test split keeping each survival class's share; both sets are written."""
    df = passengers(spark, folder)
    labelled = split_rows(df, "survived", "passenger_id", test, seed)
    written = materialize(spark, labelled, "passenger_split", partition_by=["split"])
    return written.select("passenger_id", "survived", "split")


SEX_CODES = {"female": 0, "male": 1}


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalues and explained variance of standardised age, fare, sibsp, parch and coded sex."""
    df = passengers(spark, folder)
    num = ["age", "fare", "sibsp", "parch"]
    rows = df.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in num + ["sex"])))
    rows = rows.where(present(F.col("age")) & present(F.col("fare")))
    m = moments(rows, num)
    cols: dict[str, Column] = {
        c: (F.col(c) - F.lit(m[c]["mean"])) / F.lit(m[c]["pstd"] or 1.0) for c in num}
    sex = F.lit(2)
    for label, code in SEX_CODES.items():
        sex = F.when(F.col("sex") == label, F.lit(code)).otherwise(sex)
    cols["sex"] = sex.cast("double")
    names = list(cols)
    cov = rows.agg(*[F.covar_samp(cols[a], cols[b]).alias(f"{i}_{j}")
                     for i, a in enumerate(names) for j, b in enumerate(names) if j >= i]).first()
    mat = np.zeros((len(names), len(names)))
    for i in range(len(names)):
        for j in range(i, len(names)):
            mat[i, j] = mat[j, i] = cov[f"{i}_{j}"] or 0.0
    eig = sorted(np.linalg.eigvalsh(mat).tolist(), reverse=True)
    total = sum(eig)
    return spark.createDataFrame([(i + 1, float(e), float(e / total) if total else None) for i, e in enumerate(eig)],
                                 "component int, eigenvalue double, explained_variance_ratio double")


# Split points that a tree weighs per column: every distinct age, and fares finely.
SPLIT_POINTS = 1024


def _assembled(df: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(df)


def tree_age_bins(spark: SparkSession, folder: str, depth: int = 3, seed: int = 7) -> DataFrame:
    """Age replaced by its leaf's mean survival in a depth-3 tree fitted on the training split."""
    df = passengers(spark, folder)
    split = split_rows(df, "survived", "passenger_id", 0.3, seed)
    train = _assembled(split.where((F.col("split") == "train") & present(F.col("age"))), ["age"])
    model = DecisionTreeRegressor(maxDepth=depth, maxBins=SPLIT_POINTS, labelCol="survived", seed=seed).fit(
        train.withColumn("survived", F.col("survived").cast("double")))
    scored = model.transform(_assembled(df.where(present(F.col("age"))), ["age"]))
    out = df.select("passenger_id").join(scored.select("passenger_id", F.col("prediction").alias("age_tree")),
                                         "passenger_id", "left")
    return out


def tree_feature(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Tree prediction of survival from age and fare, depth chosen from 3, 4 or deep by 5-fold CV."""
    df = passengers(spark, folder)
    usable = _assembled(df.where(present(F.col("age")) & present(F.col("fare"))), ["age", "fare"]) \
        .withColumn("survived", F.col("survived").cast("double"))
    tree = DecisionTreeRegressor(maxBins=SPLIT_POINTS, labelCol="survived", seed=seed)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, [3, 4, 30]).build()
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, numFolds=5, seed=seed, parallelism=3,
                        evaluator=RegressionEvaluator(labelCol="survived", metricName="mse"))
    best = cv.fit(usable)
    depth = best.bestModel.getOrDefault("maxDepth")
    scored = best.bestModel.transform(usable).select("passenger_id", F.col("prediction").alias("tree_feature"))
    return df.select("passenger_id").join(scored, "passenger_id", "left").withColumn("chosen_depth", F.lit(depth))


# ---- chained-equation imputation ----------------------------------------------------------


IMPUTED = ["age", "fare"]
PREDICTORS = ["pclass", "sibsp", "parch"]


def bayesian_ridge(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, iters: int = 300, tol: float = 1e-3):
    """Evidence-maximising Bayesian ridge on centred sufficient statistics (X'X, X'y, y'y, n).

    The same updates as the usual SVD form, written with the eigenvalues of X'X, so
    only the small Gram matrix (features x features) is needed.
    """
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0, None)
    proj = vec.T @ xty
    var_y = yty / max(n, 1)
    alpha, lam = 1.0 / (var_y + 1e-12), 1.0
    coef = np.zeros(len(xty))
    a1 = a2 = l1 = l2 = 1e-6
    for _ in range(iters):
        coef_new = vec @ (proj * alpha / (lam + alpha * eig))
        rss = yty - 2 * coef_new @ xty + coef_new @ xtx @ coef_new
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * l1) / (float(coef_new @ coef_new) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (max(rss, 0.0) + 2 * a2)
        done = np.sum(np.abs(coef_new - coef)) < tol
        coef = coef_new
        if done:
            break
    return coef


def impute_chained_ridge(spark: SparkSession, folder: str, rounds: int = 10, tol: float = 1e-3) -> DataFrame:
    """Chained equations for age and fare: start from means, re-predict each from the others by Bayesian ridge.

    Each round fits one column from the current values of the others with one Gram
    aggregate over its observed rows, then updates only its missing rows. The state
    is checkpointed between rounds so plans stay small.
    """
    work_root(spark)
    df = passengers(spark, folder)
    state = df.select("passenger_id", *PREDICTORS, *[F.col(c).alias(f"{c}_orig") for c in IMPUTED])
    means = moments(df, IMPUTED)
    state = state.select("*", *[F.coalesce(F.when(present(F.col(f"{c}_orig")), F.col(f"{c}_orig")),
                                           F.lit(means[c]["mean"])).alias(c) for c in IMPUTED])
    state = state.checkpoint()
    for _ in range(rounds):
        biggest = 0.0
        scale = 0.0
        for target in IMPUTED:
            feats = [c for c in IMPUTED if c != target] + PREDICTORS
            obs = state.where(present(F.col(f"{target}_orig")))
            sums = obs.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double")).alias(c) for c in feats + [target]]).first()
            n = sums["n"]
            mu = {c: sums[c] / n for c in feats + [target]}
            cen = {c: F.col(c).cast("double") - F.lit(mu[c]) for c in feats + [target]}
            gram = obs.agg(*[F.sum(cen[a] * cen[b]).alias(f"{a}__{b}") for a in feats + [target]
                             for b in feats + [target]]).first()
            xtx = np.array([[gram[f"{a}__{b}"] for b in feats] for a in feats])
            xty = np.array([gram[f"{a}__{target}"] for a in feats])
            coef = bayesian_ridge(xtx, xty, gram[f"{target}__{target}"], n)
            pred = F.lit(mu[target])
            for w, c in zip(coef, feats):
                pred = pred + F.lit(float(w)) * cen[c]
            new = F.when(present(F.col(f"{target}_orig")), F.col(f"{target}_orig")).otherwise(pred)
            change = state.agg(F.max(F.abs(new - F.col(target))), F.max(F.abs(F.col(target)))).first()
            biggest = max(biggest, change[0] or 0.0)
            scale = max(scale, change[1] or 0.0)
            state = state.withColumn(target, new).checkpoint()
        if scale and biggest / scale < tol:
            break
    return state.select("passenger_id", *IMPUTED)


def impute_tree(spark: SparkSession, folder: str, rounds: int = 10, forest: bool = False,
                seed: int = 7, tol: float = 1e-3) -> DataFrame:
    """Chained equations for age and fare with a decision tree (or a small random forest) per column."""
    work_root(spark)
    df = passengers(spark, folder)
    state = df.select("passenger_id", *PREDICTORS, *[F.col(c).alias(f"{c}_orig") for c in IMPUTED])
    means = moments(df, IMPUTED)
    state = state.select("*", *[F.coalesce(F.when(present(F.col(f"{c}_orig")), F.col(f"{c}_orig")),
                                           F.lit(means[c]["mean"])).alias(c) for c in IMPUTED]).checkpoint()
    for _ in range(rounds):
        biggest = scale = 0.0
        for target in IMPUTED:
            feats = [c for c in IMPUTED if c != target] + PREDICTORS
            learner = (RandomForestRegressor(numTrees=10, featureSubsetStrategy="all", seed=seed)
                       if forest else DecisionTreeRegressor(seed=seed, maxDepth=10))
            learner = learner.setLabelCol(target).setFeaturesCol("features")
            assembled = _assembled(state, feats)
            model = learner.fit(assembled.where(present(F.col(f"{target}_orig"))))
            scored = model.transform(assembled.where(~present(F.col(f"{target}_orig")) | F.col(f"{target}_orig").isNull()))
            preds = scored.select("passenger_id", F.col("prediction").alias("_pred"))
            nxt = state.join(preds, "passenger_id", "left")
            new = F.coalesce(F.when(present(F.col(f"{target}_orig")), F.col(f"{target}_orig")), F.col("_pred"), F.col(target))
            change = nxt.agg(F.max(F.abs(new - F.col(target))), F.max(F.abs(F.col(target)))).first()
            biggest, scale = max(biggest, change[0] or 0.0), max(scale, change[1] or 0.0)
            state = nxt.withColumn(target, new).drop("_pred").checkpoint()
        if scale and biggest / scale < tol:
            break
    return state.select("passenger_id", *IMPUTED)


def impute_nearest_neighbours(spark: SparkSession, folder: str, k: int = 5, rounds: int = 10,
                              tol: float = 1e-3) -> DataFrame:
    """Chained equations for age and fare where each missing value is the mean of its k nearest
    rows (Euclidean over the current values of the other columns) among rows that observed it.

    The neighbour search is exact and distributed (:func:`granary.operators.features.knn_mean`).
    """
    work_root(spark)
    df = passengers(spark, folder)
    state = df.select("passenger_id", *PREDICTORS, *[F.col(c).alias(f"{c}_orig") for c in IMPUTED])
    means = moments(df, IMPUTED)
    state = state.select("*", *[F.coalesce(F.when(present(F.col(f"{c}_orig")), F.col(f"{c}_orig")),
                                           F.lit(means[c]["mean"])).alias(c) for c in IMPUTED])
    state = materialize(spark, state, "knn_impute_state")
    for _ in range(rounds):
        biggest = scale = 0.0
        for target in IMPUTED:
            feats = [c for c in IMPUTED if c != target] + PREDICTORS
            observed = present(F.col(f"{target}_orig"))
            means_k = knn_mean(state.where(observed), state.where(~observed | F.col(f"{target}_orig").isNull()),
                               "passenger_id", target, feats, k=k)
            nxt = state.join(means_k.withColumnRenamed("mean", "_pred"), "passenger_id", "left")
            new = F.coalesce(F.when(observed, F.col(f"{target}_orig")), F.col("_pred"), F.col(target))
            change = nxt.agg(F.max(F.abs(new - F.col(target))), F.max(F.abs(F.col(target)))).first()
            biggest, scale = max(biggest, change[0] or 0.0), max(scale, change[1] or 0.0)
            state = materialize(spark, nxt.withColumn(target, new).drop("_pred"), "knn_impute_state")
        if scale and biggest / scale < tol:
            break
    return state.select("passenger_id", *IMPUTED)


# Reference SQL for the closed-form derived features, over views named like the stored tables.

ROW_STATISTICS_SQL = """
WITH l AS (SELECT passenger_id, list_filter([age, fare, CAST(sibsp AS DOUBLE), CAST(parch AS DOUBLE)],
                                            lambda x: x IS NOT NULL) AS v FROM passengers)
SELECT passenger_id, list_sum(v) AS row_sum, list_product(v) AS row_prod, list_avg(v) AS row_mean,
       list_stddev_samp(v) AS row_std, list_max(v) AS row_max, list_min(v) AS row_min
FROM l
"""

RELATIVE_FEATURES_SQL = """
SELECT passenger_id, sibsp - parch AS sibsp_minus_parch,
       CASE WHEN parch <> 0 THEN sibsp / parch END AS sibsp_per_parch,
       fare / (sibsp + parch + 1) AS fare_per_person,
       CASE WHEN fare + age <> 0 THEN fare / (fare + age) END AS fare_share
FROM passengers
"""

POLYNOMIAL_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT passenger_id, '{name}' AS term, {d} AS degree, "
    f"{' * '.join(['CAST(' + n + ' AS DOUBLE)' for n, e in zip(('age', 'fare', 'sibsp'), exps) for _ in range(e)])} AS value "
    f"FROM passengers" for name, d, exps in monomials(["age", "fare", "sibsp"], 3))
