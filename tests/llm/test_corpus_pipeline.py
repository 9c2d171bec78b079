"""All stages from raw documents to tokens, on made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from granary.llm import contamination

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, quality int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(random.Random(k).choices("aeinorstl", k=3 + k % 6)) for k in range(90)]
    return " ".join(rng.choices(words, [1 / (k + 2) for k in range(90)], k=n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    question = prose(1, 60)
    shared = "This made-up licence line stands in a good many of the documents."
    texts = {k: prose(10 + k, 400) for k in range(30)}
    texts |= {30: texts[0], 31: texts[0], 32: None, 33: "", 34: "too short", 35: prose(90, 400) + " " + question}
    texts |= {40 + k: f"{prose(100 + k, 400)}\n{shared}" for k in range(6)}
    rows = [(k, text, "en" if k % 4 else None, "web", None, "r", 7) for k, text in texts.items()]
    # Copies and contaminated documents without an id, and a repeated row.
    rows += [(None, texts[1], "en", "web", None, None, None)] * 2 + [(None, texts[35], "en", "web", None, None, None), rows[5]]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
    left = docs.collect()
    clean = {texts[k] for k in range(30)} | {texts[40 + k].split("\n")[0] for k in range(5)} | {texts[45]}
    wrong = [k for k, text in texts.items() if (text in clean) != (text in {r.text for r in left}) and k < 40]
    assert not wrong and sorted(r.text for r in left) == sorted(clean)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == len(clean) and tokens.where("n_tokens < 100").count() == 0
    assert sorted(r.decoded for r in tokens.collect()) == sorted(clean)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_items_that_share_an_id_count_by_their_own_length(spark):
    text = prose(5, 40)
    words = text.split()
    items = spark.createDataFrame([(1, " ".join(words[:5])), (1, " ".join(words[10:30]))], "item_id long, text string")
    row = contamination.contamination(spark.createDataFrame([(1, text)], "doc_id long, text string"), items).first()
    assert (row.n_hit, row["items"]) == (25, ["1"])
