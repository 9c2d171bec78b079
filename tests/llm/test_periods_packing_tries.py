"""Periodic runs, packed sequences and prefix tries against plain-Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from granary.llm import packing, periods, tries


def brute_runs(words: list, min_length: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(min_length, times * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng: random.Random) -> list[str]:
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        begin = rng.randrange(len(words))
        period = 1 + (len(words) - begin) // rng.randint(3, 10)
        words = [words[k if k < begin else begin + (k - begin) % period] for k in range(len(words))]
    return words * rng.choice([1, 1, 1, 4])


def test_runs_match_a_search_over_all_periods(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng)) for _ in range(400)]
    texts += [None, "", " \t\n", "a a a a a", "a a a a " * 3, "ab " * 6, "ab " * 6, "x y " * 40_000, "a a a a a a b a a a a a a"]
    rows = spark.createDataFrame([(k if k != 7 else None, t, "?") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periods.find_runs(rows).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        if k == 7:
            continue
        words = (text or "").encode().split()
        runs = brute_runs(words) if len(words) < 1000 else [(0, 80_000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[k].runs] == runs, text
        assert found[k].n_words == len(words)
        assert found[k].collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periods.find_runs(rows.limit(0)).count() == 0


def test_run_digests(spark):
    rows = spark.createDataFrame([(1, "so it goes " * 4 + "on on on on on on"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periods.run_digests(rows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 0, 12, 3, 4000, digest("0,12,3\n12,6,1\n"), digest("so it goes on"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_every_id_is_packed_once_and_nothing_is_padded(spark):
    rng = random.Random(6)
    odd = [None, "", " ", "<|endoftext|> x", "it's é中\U0001f600", "word " * 30_000, "\n" * 5000]
    texts = odd + [" ".join(rng.choices(["some", "Words", "12", "..", "of", "text"], k=rng.choice([1, 5, 60, 300]))) for _ in range(500)]
    rows = spark.createDataFrame([(k if k > 3 else None, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    model = packing.read_tokenizer()
    library = packing.Encoder(model).library
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed(rows, model, length=256).collect():
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for k in range(4, len(texts)):
        ids = [*library.encode(texts[k], add_special_tokens=False).ids, 1]
        pieces = sorted(documents[k])
        assert sum((p[1] for p in pieces), []) == ids and {p[2] for p in pieces} == {len(ids)}
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) for p in pieces)])[:-1].tolist()
    assert sorted(sum((p[1] for p in documents[None]), []), reverse=True)[-3:] == [1, 1, 1]
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces]).tolist()
        assert [o for o, _ in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1].bit_count() == 1
    assert packing.packed(rows.limit(0), model).count() == 0


def test_differencing_gives_nearly_equal_windows():
    rng = random.Random(7)
    sizes = [rng.randint(1, 900) for _ in range(600)]
    dealt = packing.differenced(sizes, 100)
    assert sorted(k for _, items in dealt for k in items) == list(range(600))
    assert all(total == sum(sizes[k] for k in items) for total, items in dealt)
    assert dealt[0][0] - dealt[-1][0] <= 20
    assert packing.differenced([5], 3) == [(5, [0])] and packing.differenced([], 3) == []


def brute_trie(talks: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode().split()) if node else 0
    return {(min(convs), len(node)): (min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
                                      sorted(c for c in convs if len(talks[c]) == len(node))) for node, convs in members.items()}


def test_trie_of_made_up_conversations(spark):
    rng = random.Random(8)
    talks: dict[int, list[tuple[str, str]]] = {}
    for conv in range(120):
        begin = rng.choice(list(talks.values()) or [[]])
        more = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no it is", "a\tb"])) for _ in range(rng.randint(0, 3))]
        talks[conv] = begin[:rng.randint(0, 6)] + more
    talks[500] = [("user", f"step {k}") for k in range(60)]
    talks[501] = talks[500][:40] + [("user", "other")]
    # Null roles and texts are empty; the earliest turn may lack its number.
    rows = [(conv, k or None, role or None, text or None, 0) for conv, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 0)], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    everyone = spark.createDataFrame([(conv,) for conv in [*talks, None, 3]], "conv_id long")
    want = brute_trie(talks)
    for small in (5, 5000):
        found = {(r.conv_id, r.depth): tuple(r)[2:] for r in tries.prefix_trie(turns, everyone, small).collect()}
        assert found == want
    assert tries.prefix_trie(turns.limit(0)).count() == 0
    only = tries.trie_digests(turns.limit(0), everyone.where("conv_id = 3")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]


def test_repeated_turns_follow_each_other(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b")] * 2 + [(2, 1, "user", "a b")], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in tries.prefix_trie(turns).select("*", F.lit(1)).collect()}
    assert found == {(1, 0): (2, 2), (1, 1): (2, 2), (1, 2): (1, 0)}
