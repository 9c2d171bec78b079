"""Text, document and JSON column functions on rows built here, against plain Python."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from granary.functions import documents as doc
from granary.functions import text as tx
from granary.plans import text as plans


def test_text_stats_example(spark):
    df = spark.createDataFrame([("A a b",), ("  ",), (None,)], "t string")
    rows = df.select(*[c.alias(n) for n, c in tx.text_stats(F.col("t")).items()]).collect()
    r = rows[0]
    assert (r["num_chars"], r["num_words"], r["num_vocab"], r["lexical_div"]) == (5, 3, 2, 1.5)
    assert r["avg_word_length"] == pytest.approx(5 / 3)
    assert (rows[1]["num_words"], rows[1]["lexical_div"]) == (0, None)
    assert rows[2]["num_chars"] is None


def test_terms_are_counted_where_their_text_lies(spark, tmp_path):
    texts = [(1, "one two one two one"), (2, "two three"), (2, "two"), (None, "one one"), (None, "one"), (3, None), (4, "x")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = lambda df: {tuple(r)[:-1]: tuple(r)[-1] for r in df.collect()}
    terms = {(1, "one"): 3, (1, "two"): 2, (2, "two"): 2, (2, "three"): 1, (None, "one"): 3}
    assert rows(plans.bag_of_words(spark, str(tmp_path))) == terms
    assert rows(plans.bag_of_words(spark, str(tmp_path), 0.25)) == {k: v for k, v in terms.items() if k[1] != "three"}
    assert {k: round(w, 4) for k, w in rows(plans.tf_idf(spark, str(tmp_path), 0.25)).items()} == {
        (1, "one"): 0.8321, (1, "two"): 0.5547, (2, "two"): 1.0, (None, "one"): 1.0}
    grams = plans.ngram_counts(spark, str(tmp_path))
    assert rows(grams) == {(1, 2, "one two"): 2, (1, 2, "two one"): 2, (1, 3, "one two one"): 2, (1, 3, "two one two"): 1,
                           (2, 2, "two three"): 1, (None, 2, "one one"): 1}
    # Only rows that share a doc_id are brought together.
    plan = grams._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.split("Aggregate")[0] and plan.count("Aggregate") == 1


@pytest.mark.parametrize("job", ["bag_of_words", "tf_idf"])
def test_vocabulary_comes_to_the_counts(spark, tmp_path, job):
    spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    plan = getattr(plans, job)(spark, str(tmp_path))._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("Aggregate") == 1  # only for rows that share a doc_id
    assert "SortMergeJoin" not in plan.executedPlan().toString()


def test_clean_text_keeps_accents_and_whitespace(spark):
    df = spark.createDataFrame([("Été 2024, déjà-vu! Straße\tNo.5",)], "t string")
    assert df.select(tx.clean_text(F.col("t"))).first()[0] == "été  déjàvu straße\tno"


def test_stopwords_are_case_sensitive_and_punctuation_bound(spark):
    df = spark.createDataFrame([("The cat and the dog, the. a a Dog",)], "t string")
    out = df.select(tx.remove_stopwords(F.col("t"), ["the", "a", "and"])).first()[0]
    assert out == "The cat dog, the. Dog"


def test_tokens_and_ngrams_match_python(spark):
    text = "Le chat noir, le CHAT blanc: x y 42 ok"
    toks = [t for t in re.findall(r"\w+", text.lower()) if len(t) >= 2]
    df = spark.createDataFrame([(text,), ("one",)], "t string")
    got = df.select(tx.tokens(F.col("t")).alias("k")).first()["k"]
    assert got == toks
    grams = df.select(tx.ngrams(tx.tokens(F.col("t")), 3).alias("g")).collect()
    assert grams[0]["g"] == [" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)]
    assert grams[1]["g"] == []


def test_sentence_count_after_header(spark):
    df = spark.createDataFrame([("From: x\nLines: 3\nOne. Two?! Three", ), ("", ), ("No end mark",)], "t string")
    assert [r[0] for r in df.select(tx.sentence_count(F.col("t"))).collect()] == [3, 0, 1]


def test_negations_match_missing_fields(spark):
    df = spark.createDataFrame([(1, "Phone", 20), (2, None, None), (3, "Online", 12)],
                               "id int, method string, age int")
    keep = doc.none_of(F.col("method"), ["Phone"]) & doc.negate(F.col("age") < 18)
    assert [r["id"] for r in df.where(keep).collect()] == [2]


def test_match_then_unwind_keeps_non_matching_items(spark):
    schema = "id int, items array<struct<name:string,tags:array<string>>>"
    df = spark.createDataFrame([(1, [("a", ["x"]), ("b", None)]), (2, []), (3, None)], schema)
    matched = df.where(doc.match_any(F.col("items"), doc.has_tag("x")))
    assert [r["id"] for r in matched.collect()] == [1]
    assert doc.unwind(matched, "items").count() == 2
