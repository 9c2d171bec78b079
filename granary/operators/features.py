"""Fitted feature operators: imputers, scalers, power transforms, encoders and binners.

``fit`` is always a distributed aggregate whose small result (a few numbers, or one
row per category) is kept; ``transform`` is a projection with those numbers as
literals, or a join with the small mapping. Fitted state is a plain dictionary, so it
can be saved next to the output and applied to new rows or to a stream.
"""

from __future__ import annotations

import functools
import json
import math
import operator
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.keys import surrogate_key
from granary.operators.stats import exact_quantiles, mode, moments, order_statistics, present
from granary.sources.files import materialize


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def indicator(col: Column) -> Column:
    """1 when the value is missing (null or NaN), else 0."""
    return F.when(col.isNull() | F.isnan(col), 1).otherwise(0).cast("int")


def indicator_any(col: Column, floating: bool) -> Column:
    if floating:
        return indicator(col)
    return F.when(col.isNull(), 1).otherwise(0).cast("int")


def clamp(col: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would skip it)."""
    return F.when(col < F.lit(lo), F.lit(lo)).when(col > F.lit(hi), F.lit(hi)).otherwise(col)


def safe_divisor(v):
    return 1.0 if v is None or v == 0 else v


# ---- preparation step ---------------------------------------------------------------


@dataclass
class Preparation:
    """Column routing: indicators, centre and mode imputation, constants, pass-through.

    Every branch reads the original columns. ``fit`` learns the medians and modes in
    distributed aggregates; the fitted values are kept in ``stats`` and can be saved.
    """
    indicators: Sequence[str] = ()
    median: Sequence[str] = ()
    most_frequent: Sequence[str] = ()
    constants: dict = field(default_factory=dict)
    passthrough: Sequence[str] = ()
    stats: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "Preparation":
        q = exact_quantiles(df, list(self.median), [0.5]) if self.median else {}
        self.stats = {"median": {c: q[c][0] for c in self.median},
                      "mode": {c: mode(df, c) for c in self.most_frequent}}
        return self

    def transform(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        floating = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")}
        out = [_c(k) for k in keys]
        out += [indicator_any(_c(c), c in floating).alias(f"{c}_NA") for c in self.indicators]
        out += [F.coalesce(F.when(present(_c(c)), _c(c)), F.lit(self.stats["median"][c])).alias(c) for c in self.median]
        out += [F.coalesce(_c(c), F.lit(self.stats["mode"][c])).alias(c) for c in self.most_frequent]
        out += [F.coalesce(_c(c), F.lit(v)).alias(c) for c, v in self.constants.items()]
        out += [_c(c) for c in self.passthrough]
        return df.select(*out)

    def to_json(self) -> str:
        return json.dumps({"indicators": list(self.indicators), "median": list(self.median),
                           "most_frequent": list(self.most_frequent), "constants": self.constants,
                           "passthrough": list(self.passthrough), "stats": self.stats}, default=str)

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls(**json.loads(text))


# ---- sampling imputation -------------------------------------------------------------


def impute_by_sampling(df: DataFrame, column: str, id_col: str, seed: int) -> DataFrame:
    """Fill missing values with draws, with replacement, from the observed values.

    Observed values are numbered 1..m (by value, then id) as donors; each missing row
    takes donor ``pmod(xxhash64(id, seed), m) + 1``. The draw depends only on the
    row's id and the seed, never on partitioning, and the donor join is an ordinary
    equi-join on a uniformly spread key.
    """
    observed = df.where(present(_c(column))).select(_c(id_col).alias("_donor_id"), _c(column).alias("_v"))
    donors = surrogate_key(observed, ["_v", "_donor_id"], "_donor")
    m = donors.count()
    gaps = df.where(~present(_c(column)) | _c(column).isNull())
    pick = (F.pmod(F.xxhash64(_c(id_col), F.lit(seed)), F.lit(max(m, 1))) + 1).cast("bigint")
    filled = gaps.withColumn("_donor", pick).join(donors.select("_donor", "_v"), "_donor", "left") \
        .withColumn(column, F.col("_v")).withColumn("imputed", F.lit(True)).drop("_donor", "_v")
    kept = df.where(present(_c(column))).withColumn("imputed", F.lit(False))
    return kept.unionByName(filled)


# ---- scaling -------------------------------------------------------------------------


def fit_scalers(df: DataFrame, column: str) -> dict:
    m = moments(df, [column])[column]
    q1, med, q3 = exact_quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    return {**m, "q1": q1, "median": med, "q3": q3}


def scaled(col: Column, s: dict) -> dict[str, Column]:
    rng = safe_divisor(None if s["max"] is None else s["max"] - s["min"])
    return {
        "standardized": (col - F.lit(s["mean"])) / F.lit(safe_divisor(s["pstd"])),
        "mean_normalized": (col - F.lit(s["mean"])) / F.lit(rng),
        "min_max": (col - F.lit(s["min"])) / F.lit(rng),
        "max_abs": col / F.lit(safe_divisor(s["maxabs"])),
        "max_abs_centered": (col - F.lit(s["mean"])) / F.lit(safe_divisor(s["maxabs"])),
        "robust": (col - F.lit(s["median"])) / F.lit(safe_divisor(None if s["q1"] is None else s["q3"] - s["q1"])),
    }


# ---- power transforms ----------------------------------------------------------------


def box_cox(x: Column, lam: float) -> Column:
    return F.log(x) if abs(lam) < 1e-12 else (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)


def yeo_johnson(x: Column, lam: float) -> Column:
    pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
    neg = -F.log1p(-x) if abs(lam - 2) < 1e-12 else -(F.pow(-x + 1, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def fit_power(df: DataFrame, column: str, kind: str, lo: float = -5.0, hi: float = 5.0,
              tol: float = 1e-6, grid: int = 17) -> float:
    """Maximum-likelihood exponent by successive grid refinement; each round is one aggregate.

    The profile log-likelihood is (l - 1) * S - n/2 * ln(var_pop(y_l)), with S the sum
    of ln x (Box-Cox) or of sign(x) ln(1 + |x|) (Yeo-Johnson). Each round scores a grid
    of exponents in one pass and narrows to the neighbourhood of the best.
    """
    x = _c(column).cast("double")
    if kind == "boxcox":
        data = df.where(present(x) & (x > 0)).select(x.alias("x"))
        s_expr, transform = F.log("x"), box_cox
    else:
        data = df.where(present(x)).select(x.alias("x"))
        s_expr, transform = F.signum("x") * F.log1p(F.abs("x")), yeo_johnson
    n, s = data.agg(F.count(F.lit(1)), F.sum(s_expr)).first()
    if not n:
        return float("nan")
    best = None
    while True:
        lams = [lo + (hi - lo) * i / (grid - 1) for i in range(grid)]
        row = data.agg(*[F.var_pop(transform(F.col("x"), l)).alias(f"v{i}") for i, l in enumerate(lams)]).first()
        scores = []
        for i, l in enumerate(lams):
            v = row[f"v{i}"]
            ll = (l - 1) * s - n / 2 * math.log(v) if v and v > 0 and math.isfinite(v) else -math.inf
            scores.append((ll, l))
        best_ll, best = max(scores)
        step = (hi - lo) / (grid - 1)
        if step <= tol:
            return best
        lo, hi = best - step, best + step



def fit_power_pair(df: DataFrame, column: str, lo: float = -5.0, hi: float = 5.0,
                   tol: float = 1e-6, grid: int = 17) -> tuple[float, float]:
    """Box-Cox and Yeo-Johnson exponents together: each refinement round scores both grids
    in one aggregate (Box-Cox over the positive values, Yeo-Johnson over all)."""
    x = _c(column).cast("double")
    data = df.where(present(x)).select(x.alias("x"))
    pos = F.col("x") > 0
    row = data.agg(F.count_if(pos), F.sum(F.when(pos, F.log("x"))), F.count(F.lit(1)),
                   F.sum(F.signum("x") * F.log1p(F.abs("x")))).first()
    fits = {"boxcox": {"n": row[0], "s": row[1], "lo": lo, "hi": hi, "best": float("nan"), "done": not row[0]},
            "yeojohnson": {"n": row[2], "s": row[3], "lo": lo, "hi": hi, "best": float("nan"), "done": not row[2]}}
    while not all(f["done"] for f in fits.values()):
        grids, aggs = {}, []
        for kind, f in fits.items():
            if f["done"]:
                continue
            lams = [f["lo"] + (f["hi"] - f["lo"]) * i / (grid - 1) for i in range(grid)]
            grids[kind] = lams
            for i, lam in enumerate(lams):
                y = F.when(pos, box_cox(F.col("x"), lam)) if kind == "boxcox" else yeo_johnson(F.col("x"), lam)
                aggs.append(F.var_pop(y).alias(f"{kind}_{i}"))
        out = data.agg(*aggs).first()
        for kind, lams in grids.items():
            f = fits[kind]
            scores = []
            for i, lam in enumerate(lams):
                v = out[f"{kind}_{i}"]
                ll = (lam - 1) * f["s"] - f["n"] / 2 * math.log(v) if v and v > 0 and math.isfinite(v) else -math.inf
                scores.append((ll, lam))
            f["best"] = max(scores)[1]
            step = (f["hi"] - f["lo"]) / (grid - 1)
            if step <= tol:
                f["done"] = True
            else:
                f["lo"], f["hi"] = f["best"] - step, f["best"] + step
    return fits["boxcox"]["best"], fits["yeojohnson"]["best"]

# ---- encoders ------------------------------------------------------------------------


def category_codes(df: DataFrame, column: str, by_first_appearance: str | None = None) -> DataFrame:
    """(value, code) with codes 0.. by sorted value, or by first appearance in ``by_first_appearance`` order."""
    vals = df.where(_c(column).isNotNull()).groupBy(_c(column).alias("value"))
    if by_first_appearance:
        firsts = vals.agg(F.min(by_first_appearance).alias("_first"))
        order = ["_first", "value"]
    else:
        firsts = vals.agg(F.count(F.lit(1)).alias("_n"))
        order = ["value"]
    return surrogate_key(firsts, order, "code", start=0).select("value", F.col("code").cast("int"))


def top_categories(df: DataFrame, column: str, k: int) -> list:
    """The ``k`` most frequent non-null values of a column, the smaller first on ties."""
    counts = df.where(_c(column).isNotNull()).groupBy(_c(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return [r["value"] for r in counts.orderBy(F.desc("n"), F.asc("value")).limit(k).collect()]


# ---- binning -------------------------------------------------------------------------


def count_below(col: Column, edges: Sequence[float], inclusive: bool) -> Column:
    """Number of edges below (or at, with ``inclusive``) the value; null stays null."""
    terms = [((col >= F.lit(e)) if inclusive else (col > F.lit(e))).cast("int") for e in edges]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.when(col.isNotNull(), total)


def kmeans_1d(df: DataFrame, column: str, k: int = 10, tol: float = 1e-9) -> list[float]:
    """One-dimensional k-means from uniform starts; returns sorted centres.

    Values are first reduced to (value, count) pairs. Each round assigns a value to
    the nearest centre (the lower on ties) by comparing with the midpoints, and moves
    each centre to its members' weighted mean in one aggregate.
    """
    values = df.where(present(_c(column))).groupBy(_c(column).cast("double").alias("v")) \
        .agg(F.count(F.lit(1)).alias("w"))
    # Reused by every round; a lost cached block is simply recomputed from the source.
    values = values.persist()
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return []
    width = (hi - lo) / k
    centres = [lo + width * (i + 0.5) for i in range(k)]
    while True:
        mids = [(a + b) / 2 for a, b in zip(centres, centres[1:])]
        cluster = count_below(F.col("v"), mids, inclusive=False)
        sums = {r["c"]: (r["sw"], r["w"]) for r in values.groupBy(cluster.alias("c")).agg(
            F.sum(F.col("v") * F.col("w")).alias("sw"), F.sum("w").alias("w")).collect()}
        new = [sums[i][0] / sums[i][1] if i in sums else centres[i] for i in range(k)]
        moved = max(abs(a - b) for a, b in zip(new, centres))
        centres = sorted(new)
        if moved <= tol:
            break
    values.unpersist()
    return centres


# ---- stratified split ----------------------------------------------------------------


def stratified_split(df: DataFrame, label: str, id_col: str, test: float, seed: int) -> DataFrame:
    """Label each row 'train' or 'test' so that each class puts exactly round(test * n) rows in test.

    Rows are ordered within their class by a seeded hash of the id (ties by id). The
    cut is the class's k-th smallest hash, found by distributed counting, so no class
    is ever sorted in one task and the split does not depend on partitioning.
    """
    h = F.xxhash64(_c(id_col), F.lit(seed))
    hashed = df.withColumn("_h", h)
    sizes = {r[0]: r[1] for r in hashed.groupBy(label).agg(F.count(F.lit(1))).collect()}
    take = {str(g): int(math.floor(test * n + 0.5)) for g, n in sizes.items()}
    values = hashed.select(_c(label).cast("string").alias("group"), F.col("_h").alias("value"))
    cuts = order_statistics(values, {g: [k - 1] for g, k in take.items() if k > 0})
    cond = F.lit(False)
    for g, k in take.items():
        if k == 0:
            continue
        t = cuts[(g, k - 1)]
        in_class = _c(label).cast("string") == F.lit(g)
        below = hashed.where(in_class & (F.col("_h") < F.lit(t))).count()
        tied = [r[0] for r in hashed.where(in_class & (F.col("_h") == F.lit(t)))
                .select(id_col).orderBy(id_col).limit(k - below).collect()]
        cond = cond | (in_class & ((F.col("_h") < F.lit(t)) | ((F.col("_h") == F.lit(t)) & _c(id_col).isin(tied))))
    return hashed.withColumn("split", F.when(cond, "test").otherwise("train")).drop("_h")


# ---- exact nearest-neighbour means -----------------------------------------------------


def nearest_rows(at: np.ndarray, points: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and row numbers of the k rows of ``at`` nearest to each point.

    Equal distances go to the earlier row. Rows farther than a point's bound (a squared
    distance) may be left out; places without a row have infinite distance.

    Rows that differ in the first column alone form a line. On each line the nearest rows
    stand beside the point's place in its order, and lines beyond the k-th distance are passed over.
    """
    distances, rows = np.full((len(points), k), np.inf), np.full((len(points), k), len(at))
    lines: dict[tuple, np.ndarray] = {}
    for line, members in _lines(at).items():
        # Of equal values, the earlier row comes first when walking up from a place, and when walking down.
        lines[line] = np.stack([members[np.lexsort((members, at[members, 0]))], members[np.lexsort((-members, at[members, 0]))]])
    steps = np.arange(k)
    for own, members in _lines(points).items():
        offsets = sorted((sum((a - b) ** 2 for a, b in zip(line, own)), line) for line in lines)
        for offset, line in offsets:
            near = members[np.minimum(distances[members, -1], bounds[members]) >= offset * (1 - 1e-12)]
            if not len(near):
                break
            up, down = lines[line]
            place = np.searchsorted(at[up, 0], points[near, 0])[:, None]
            beside = np.hstack([place + steps, place - 1 - steps])
            inside = (beside >= 0) & (beside < len(up))
            beside = np.clip(beside, 0, len(up) - 1)
            found = np.hstack([up[beside[:, :k]], down[beside[:, k:]]])
            apart = (at[found, 0] - points[near, :1]) ** 2
            for a, b in zip(line, own):
                apart += (a - b) ** 2
            apart = np.hstack([distances[near], np.where(inside, apart, np.inf)])
            found = np.hstack([rows[near], np.where(inside, found, len(at))])
            best = np.lexsort((found, apart), axis=-1)[:, :k]
            distances[near], rows[near] = np.take_along_axis(apart, best, 1), np.take_along_axis(found, best, 1)
    return distances, rows


def _lines(points: np.ndarray) -> dict[tuple, np.ndarray]:
    """Row numbers by the values of all columns but the first."""
    if not len(points):
        return {}
    order = np.lexsort(points.T)
    others = points[order, 1:]
    starts = np.flatnonzero(np.append(True, (others[1:] != others[:-1]).any(axis=1)))
    return {tuple(others[start].tolist()): members for start, members in zip(starts, np.split(order, starts[1:]))}


def knn_mean(donors: DataFrame, queries: DataFrame, id_col: str, target: str, features, k: int = 5,
             rows_per_bucket: int = 20_000) -> DataFrame:
    """(id, mean target of the k nearest donors) for every query row, exactly.

    Donors are cut into ranges of the leading feature with about ``rows_per_bucket`` rows. A
    query is searched for in its own range first; only if its k-th distance reaches over the
    range's ends, the ranges within that distance are searched too. Equal donors beyond the
    k-th and equal queries are not searched again. Ties at equal distance go to the smaller
    donor id. The features after the leading one should have few distinct combinations, as
    the work for a query can grow with these. Rows that lack a feature neither give nor get a mean.
    """
    spark = donors.sparkSession
    names = [f"f{i}" for i in range(len(features))]
    usable = functools.reduce(operator.and_, (present(F.col(n)) for n in names))

    def placed(df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), *columns,
                         *[F.col(f).cast("double").alias(n) for f, n in zip(features, names)])

    equal = F.row_number().over(Window.partitionBy(*names).orderBy("id"))
    d = placed(donors, F.col(target).cast("double").alias("y")).where(usable)
    d = materialize(spark, d.withColumn("_r", equal).where(F.col("_r") <= k).drop("_r"), "knn_donors")
    q = placed(queries)
    n = d.count()
    if not n:
        return q.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("mean"))
    buckets = math.ceil(n / rows_per_bucket)
    edges = d.approxQuantile("f0", [i / buckets for i in range(1, buckets)] or [0.5], 0.1 / buckets)
    splits = [-math.inf, *sorted(set(edges)), math.inf]

    def bucketed(df: DataFrame, **columns: str) -> DataFrame:
        return Bucketizer(splitsArray=[splits] * len(columns), inputCols=list(columns.values()), outputCols=list(columns)).transform(df)

    def search(points: pa.Table, donors: pa.Table) -> pa.Table:
        donors = donors.sort_by("id")
        at, wanted = (np.column_stack([t[n].to_numpy() for n in names]) for t in (donors, points))
        distances, rows = nearest_rows(at, wanted, points["bound"].to_numpy(), k)
        found = np.isfinite(distances)
        near = pa.StructArray.from_arrays(
            [pa.array(distances[found]), *(donors[c].combine_chunks().take(pa.array(rows[found])) for c in ("id", "y"))], ["distance", "id", "y"])
        ends = pa.array(np.append(0, np.cumsum(found.sum(axis=1))), pa.int32())
        return pa.table([*(points[n] for n in names), pa.array(distances[:, -1]), pa.ListArray.from_arrays(ends, near)], [*names, "bound", "near"])

    by_bucket = bucketed(d, bucket="f0").groupBy("bucket")
    schema = (", ".join(f"{n} double" for n in names)
              + f", bound double, near array<struct<distance: double, id: {d.schema['id'].dataType.simpleString()}, y: double>>")
    points = q.where(usable).select(*names).distinct().withColumn("bound", F.lit(math.inf))
    own = materialize(spark, bucketed(points, bucket="f0").groupBy("bucket").cogroup(by_bucket).applyInArrow(search, schema), "knn_nearest")
    reach = F.sqrt("bound") * (1 + 1e-12)
    band = bucketed(own.withColumns({"low": F.col("f0") - reach, "high": F.col("f0") + reach}), own="f0", first="low", last="high")
    beyond = (band.select(*names, "bound", "own", F.explode(F.sequence(F.col("first").cast("int"), F.col("last").cast("int"))).alias("bucket"))
              .where("bucket != own").withColumn("bucket", F.col("bucket").cast("double")))
    found = own.unionByName(beyond.groupBy("bucket").cogroup(by_bucket).applyInArrow(search, schema))
    near = q.join(found, names).groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    total = F.aggregate("near", F.lit(0.0), lambda so_far, x: so_far + x["y"])
    return materialize(spark, near.select(F.col("id").alias(id_col), (total / F.size("near")).alias("mean")), "knn_means")
