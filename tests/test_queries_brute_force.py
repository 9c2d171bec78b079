"""Jobs whose results SQL cannot state, checked against plain-Python versions or invariants
on the small tables and the odd tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from statistics import NormalDist

import numpy as np
import pyarrow.parquet as pq
import pytest

from granary.plans import documents, modelling, preparation, profiling, reports, text, warehouse
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _linear_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_monthly_customers_within_bounds(spark, name):
    folder = _folder(name)
    lines = _table(folder, "order_lines").dropna(subset=["order_date"])
    exact = lines.groupby(lines["order_date"].dt.to_period("M"))["customer_id"].nunique()
    got = {r["month"].strftime("%Y-%m"): r["approx_customers"]
           for r in reports.approx_monthly_customers(spark, folder).collect()}
    assert set(got) == {str(p) for p in exact.index}
    for period, n in exact.items():
        bound = 0.05 if n >= 1000 else 0.10
        assert abs(got[str(period)] - n) <= bound * n + 1e-9


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_fare_quantiles_rank_error(spark, name):
    folder = _folder(name)
    p = _table(folder, "passengers").dropna(subset=["fare"])
    for r in profiling.approx_fare_quantiles(spark, folder).collect():
        fares = np.sort(p.loc[p["pclass"] == r["pclass"], "fare"].to_numpy())
        n = len(fares)
        ranks = np.nonzero(fares == r["fare_q"])[0] + 1
        target = math.ceil(r["p"] * n)
        assert ranks.size and min(abs(ranks - target)) <= 0.01 * n + 1


@pytest.mark.parametrize("name", FOLDERS)
def test_normal_qq_against_numpy(spark, name):
    folder = _folder(name)
    ages = _table(folder, "passengers")["age"].dropna().to_numpy()
    rows = profiling.normal_qq(spark, folder).collect()
    assert len(rows) == 99
    z = NormalDist()
    for r in rows:
        assert r["theoretical_q"] == pytest.approx(z.inv_cdf(r["p"]))
        assert r["sample_q"] == pytest.approx(_linear_quantile(ages, r["p"]))


def test_pca_eigenvalues_against_numpy(spark, small_folder):
    p = _table(small_folder, "passengers").dropna(subset=["age", "fare", "sibsp", "parch", "sex"])
    cols = []
    for c in ["age", "fare", "sibsp", "parch"]:
        x = p[c].to_numpy(dtype=float)
        sd = x.std()
        cols.append((x - x.mean()) / (sd if sd else 1.0))
    cols.append(p["sex"].map({"female": 0.0, "male": 1.0}).fillna(2.0).to_numpy())
    eig = sorted(np.linalg.eigvalsh(np.cov(np.vstack(cols), ddof=1)), reverse=True)
    got = [r["eigenvalue"] for r in modelling.pca_components(spark, small_folder).orderBy("component").collect()]
    assert got == pytest.approx(eig)


def test_schema_profile_kinds(spark, small_folder):
    p = _table(small_folder, "passengers")
    rows = {r["column_name"]: r for r in profiling.schema_profile(spark, small_folder).collect()}
    assert list(rows) == list(p.columns)
    assert rows["survived"]["kind"] == "indicator" and rows["pclass"]["kind"] == "numeric"
    assert rows["fare"]["kind"] == "numeric" and rows["name"]["kind"] == "categorical"
    assert all(r["row_count"] == len(p) and r["column_count"] == len(p.columns) for r in rows.values())


def _tokens(t):
    return [w for w in re.findall(r"\w+", t.lower()) if len(w) >= 2]


def test_ngram_counts_against_python(spark, small_folder):
    docs = _table(small_folder, "documents")
    want = Counter()
    for doc_id, t in zip(docs["doc_id"], docs["text"]):
        toks = _tokens(t) if t is not None else []
        for n in (2, 3):
            for i in range(len(toks) - n + 1):
                want[(doc_id, n, " ".join(toks[i:i + n]))] += 1
    got = {(r["doc_id"], r["n"], r["ngram"]): r["count"] for r in text.ngram_counts(spark, small_folder).collect()}
    assert got == dict(want)


def _sentences(t):
    if t is None:
        return None
    i = t.find("Lines:")
    body = t[i + len("Lines:"):] if i >= 0 else t
    return sum(1 for piece in re.split(r"[.!?]+(?=\s|$)", body) if piece.strip())


def test_sentence_counts_against_python(spark, small_folder):
    docs = _table(small_folder, "documents")
    want = {d: _sentences(t) for d, t in zip(docs["doc_id"], docs["text"])}
    got = {r["doc_id"]: r["num_sentences"] for r in text.sentence_counts(spark, small_folder).collect()}
    assert got == want


def test_stem_corpus_keeps_word_count_and_order(spark, small_folder):
    docs = _table(small_folder, "documents")
    got = {r["doc_id"]: r["stemmed_text"] for r in text.stem_corpus(spark, small_folder).collect()}
    for d, t in zip(docs["doc_id"], docs["text"]):
        words = t.lower().split() if t else []
        out = got[d].split(" ") if got[d] else []
        assert len(out) == len(words)
        assert all(w.startswith(s) for w, s in zip(words, out))


@pytest.mark.parametrize("name", FOLDERS)
def test_imputations_keep_observed_values(spark, name):
    folder = _folder(name)
    p = _table(folder, "passengers").set_index("passenger_id")
    for job in (modelling.impute_chained_ridge, modelling.impute_tree, modelling.impute_nearest_neighbours):
        out = {r["passenger_id"]: r for r in job(spark, folder).collect()}
        assert set(out) == set(p.index)
        for pid, r in out.items():
            for c in ("age", "fare"):
                orig = p.at[pid, c]
                if orig == orig and orig is not None:
                    assert r[c] == pytest.approx(orig)
                else:
                    assert r[c] is not None and math.isfinite(r[c])


def test_sampling_imputation_query(spark, small_folder):
    p = _table(small_folder, "passengers").set_index("passenger_id")
    observed = set(p["age"].dropna())
    one = {r["passenger_id"]: (r["age"], r["imputed"]) for r in preparation.impute_age_by_sampling(spark, small_folder).collect()}
    two = {r["passenger_id"]: (r["age"], r["imputed"]) for r in preparation.impute_age_by_sampling(spark, small_folder).collect()}
    assert one == two
    for pid, (age, imputed) in one.items():
        assert imputed == (p.at[pid, "age"] != p.at[pid, "age"])
        assert age in observed


def test_stratified_split_query_shares(spark, small_folder):
    p = _table(small_folder, "passengers")
    rows = modelling.stratified_split(spark, small_folder).collect()
    assert len(rows) == len(p)
    for label, n in p["survived"].value_counts().items():
        k = sum(1 for r in rows if r["survived"] == label and r["split"] == "test")
        assert k == math.floor(0.3 * n + 0.5)


def test_kmeans_bins_are_monotone_in_age(spark, small_folder):
    rows = [r for r in preparation.kmeans_age_bins(spark, small_folder).collect()]
    ages = _table(small_folder, "passengers").set_index("passenger_id")["age"]
    pairs = sorted((ages[r["passenger_id"]], r["age_bin"]) for r in rows if r["age_bin"] is not None)
    assert all(b1 <= b2 for (_, b1), (_, b2) in zip(pairs, pairs[1:]))
    assert {b for _, b in pairs} <= set(range(10))


def test_fitted_power_lambdas_are_maximisers(spark, small_folder):
    fares = _table(small_folder, "passengers")["fare"].dropna().to_numpy()
    r = preparation.fitted_power_transforms(spark, small_folder).first()
    pos = fares[fares > 0]

    def ll(lm):
        y = np.log(pos) if abs(lm) < 1e-12 else (pos ** lm - 1) / lm
        return (lm - 1) * np.log(pos).sum() - len(pos) / 2 * np.log(y.var())
    lam = r["boxcox_lambda"]
    assert all(ll(lam) >= ll(g) - 1e-6 for g in np.linspace(-5, 5, 2001))


def test_trees_give_predictions_in_target_range(spark, small_folder):
    for job, col in ((modelling.tree_age_bins, "age_tree"), (modelling.tree_feature, "tree_feature")):
        vals = [r[col] for r in job(spark, small_folder).collect() if r[col] is not None]
        assert vals and all(0.0 <= v <= 1.0 for v in vals)


def test_extended_dimension_covers_order_days(spark, small_folder):
    lines = _table(small_folder, "order_lines").dropna(subset=["order_date"])
    dim = warehouse.extended_date_dimension_for_orders(spark, small_folder)
    days = (lines["order_date"].max().normalize() - lines["order_date"].min().normalize()).days + 1
    assert dim.count() == days and len(dim.columns) == 41


def test_user_functions_apply_whole_columns(spark, small_folder):
    p = _table(small_folder, "passengers").set_index("passenger_id")
    rows = text.user_function_apply(spark, small_folder).collect()
    for r in rows:
        if r["source"] == "passengers":
            fare = p.at[r["id"], "fare"]
            if fare == fare:
                assert r["value"] == pytest.approx(math.log1p(fare))


def test_append_documents_adds_returns(spark, small_folder):
    b = _table(small_folder, "baskets")
    out = documents.append_documents(spark, small_folder)
    assert out.count() == len(b) + int(b["coupon_used"].eq(True).sum())
    assert "refund" in out.columns and "items" in out.columns
