"""Document operators against plain-Python versions, on rows that the tests make up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from granary.llm import classifier, components, contamination, lines, pieces, quality, secrets, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {v: k for k, v in LOWER.items()}
SHARED = "This made-up licence line stands in a good many of the documents."


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorstlé", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Ordinary, copied, empty, null, very long and oddly spaced texts, with columns that clash."""
    passage = prose(99, 70)
    texts = [prose(k, 120 + k) for k in range(12)]
    texts += [texts[0], texts[0].translate(UPPER), texts[1] + " end", None, "", " \t\n ", "\n\n\n", "one", "Ünï çødé " * 30]
    texts += [prose(50, 90) + " " + passage, passage + " " + prose(51, 30), prose(52, 30_000)]
    texts += [f"{prose(60 + k, 60)}\n {SHARED.upper() if k % 2 else SHARED}\t\n{SHARED}\ntail {k}" for k in range(6)]
    rows = [(k, text, "en" if k % 3 else None, "a", 7) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, place int").repartition(3), dict(enumerate(texts))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_components_of_chains_hubs_and_repeats(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(corpus, nothing):
    docs, texts = corpus
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    group = dict(zip(texts, texts, strict=True))
    for _ in texts:
        group = {a: min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3) for a in texts}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], group[k]) for k in texts}
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_find_every_pair_within_the_distance(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in (1, 2, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values = sorted(values)
    signed = [(k, v - 2**64 if v >= 2**63 else v) for k, v in enumerate(values)]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    for distance in (1, 3, 5):
        want = {(a, b) for a in range(len(values)) for b in range(a + 1, len(values)) if (values[a] ^ values[b]).bit_count() <= distance}
        assert {(r.a, r.b) for r in simhash.fingerprint_links(nodes, distance).collect()} == want


def test_links_are_not_found_by_broadcasting_all_chains(spark, tmp_path):
    spark.range(1000).selectExpr("id AS node", "xxhash64(id) AS fingerprint").write.parquet(str(tmp_path / "nodes"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "nodes")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_not_handed_out_by_broadcasting_all_documents(corpus):
    plan = simhash.near_duplicates(corpus[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_shared_lines_stay_in_the_last_document(corpus, nothing):
    docs, texts = corpus
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    goes = lambda doc_id, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and doc_id != max(holders[key(line)])
    want = {k: t if t is None else "\n".join(x for x in t.split("\n") if not goes(k, x)) for k, t in texts.items()}
    found = lines.deduplicated(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == want
    assert want[24] != texts[24] and want[29] == texts[29]
    assert lines.deduplicated(nothing).count() == 0


def test_contamination_counts_words_inside_benchmark_windows(spark, corpus, nothing):
    docs, texts = corpus
    long_item = " ".join(texts[3].split()[10:40])
    near = texts[4].split()[20:34]
    del near[6]
    items = spark.createDataFrame(
        [(1, long_item.translate(UPPER) + "!"), (2, "one"), (3, None), (4, "... !"), (None, texts[5]), (10, long_item), (5, " ".join(near))],
        "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(docs, items).collect()}
    assert len(found) == len(texts)
    assert (found[3].n_words, found[3].n_hit, found[3]["items"], found[3].contaminated) == (123, 30, ["1", "10"], True)
    assert (found[19].n_hit, found[19]["items"], found[19].contaminated) == (1, ["2"], True)
    assert (found[4].n_hit, found[4].near_items, found[4].contaminated) == (0, ["5"], False)
    assert [k for k, r in found.items() if r.contaminated] and found[15].n_words == found[16].n_words == 0
    assert contamination.contamination(nothing, items).count() == 0


def with_changes(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


def test_quality_measures_and_verdicts(corpus, nothing, spark):
    docs, texts = corpus
    found = {r.doc_id: r.quality for r in quality.judged(docs).collect()}
    assert [found[k].kept for k in range(12)] == [True] * 12 and not found[15].kept and found[15].n_words == 0
    odd = [(0, "a b c a b c\n\nx #\nx #\n\u00a0é"), (1, "same words here " * 40), (2, None)]
    got = {r.doc_id: r.quality for r in quality.judged(spark.createDataFrame(odd, "doc_id long, text string").withColumn("lang", F.lit("xx"))).collect()}
    assert (got[0].n_words, got[0].word_chars, got[0].n_symbols, got[0].n_dup_lines, got[0].n_repeat_words) == (11, 12, 2, 1, 6)
    assert got[1].n_repeat_words == 120 and got[1].base_failed and not got[1].kept
    assert quality.judged(nothing).count() == 0


def test_rare_languages_are_not_held_against_others(spark):
    words = lambda lang, n: " ".join(f"{lang}{k % 40}" for k in random.Random(n).choices(range(200), k=n))
    rows = [(k, words("common", 2000), "aa") for k in range(60)] + [(100 + k, words("rare", 2100), "bb") for k in range(10)] + [(200, words("single", 150), "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(quality.references(docs, share=0.5)) == {"", "aa", "bb"}
    found = {r.doc_id: r.quality for r in quality.judged(docs).collect()}
    assert found[200].word_distance == 0 and found[200].kept


def test_secrets_are_located_in_characters(spark):
    # Made-up strings in the shape of credentials.
    key = "Zq7pXv2LkT9wBn4RfYc8Hd3Js"
    texts = [f'é Token = "{"ab12" * 8}" then', "AKIA" + "Q7" * 9, "password: short", None, "", f"see {key} there", "a plain_identifier_of_some_length here",
             "token=token : abcdefgh", "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rng = random.Random(1)
    samples = [("".join(rng.choices(secrets.ALPHABET[:62], k=40)), True) for _ in range(300)]
    samples += [("this_is_an_ordinary_identifier_of_some_length_in_the_plain_text_here", False)] * 100
    ratios = secrets.train_ratios(spark.createDataFrame(samples, "string string, random boolean"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.find_secrets(docs, ratios).collect()}
    assert found[0] == [(0, 2, 43), (2, 11, 43)]
    assert found[1] == [(1, 0, 22)] and found[5] == [(3, 4, 29)]
    assert not any(found[k] for k in (2, 3, 4, 6, 7))


def test_classifier_learns_from_a_telling_passage():
    rng = random.Random(5)
    good = [prose(k, rng.randint(50, 600)) for k in range(300)]
    bad = [prose(1000 + k, rng.randint(50, 300)) + " BUY!! NOW!! " * 60 for k in range(150)]
    data = [(t, 1) for t in good] + [(t, 0) for t in bad]
    rng.shuffle(data)
    model = classifier.fit([classifier.passages([t])[0] for t, _ in data[:300]], [y for _, y in data[:300]], epochs=15)
    right = [(s >= 0.5) == y for s, (_, y) in zip(classifier.scores(model, [t for t, _ in data[300:]]), data[300:], strict=True)]
    assert sum(right) / len(right) > 0.95
    assert 0 <= classifier.scores(model, [""])[0] <= 1


def test_pieces_equal_the_library(spark, corpus):
    docs, texts = corpus
    model = pieces.read_model()
    library = pieces.Encoder(model).library
    odd = ["  two  spaces ", "\x00\x01", "①ﬁ 𝔘 😀", "a" * 3000, " " * 700, "<s></s>", "x▁y", "\r\n"]
    rows = spark.createDataFrame([(t,) for t in [*odd, *texts.values()]], "text string")
    for r in rows.select("text", pieces.encoded(F.col("text"), model).alias("e")).collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert [int.from_bytes(r.e.ids[k:k + 4], "little") for k in range(0, len(r.e.ids), 4)] == ids
        assert r.e.text == library.decode(ids)


def test_encoded_texts_leave_a_worker_group_by_group():
    texts = [prose(k, 60_000) for k in range(12)]
    batches = iter([pa.array([*texts, None])])
    found = list(pieces.encoded_groups(batches, pieces.read_model()))
    assert [x for part in found for x in part.field("text").to_pylist()] == [*texts, ""]
    assert max(sum(map(len, part.field("text").to_pylist())) for part in found) < pieces.GROUP_CHARS + max(map(len, texts))
