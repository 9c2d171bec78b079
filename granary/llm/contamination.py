"""Benchmark decontamination through a positional inverted index of the training texts.

The index is a written table of postings, cut into shards of whole documents: a row holds a
term and all its positions in one shard. A phrase is searched shard by shard. The positions
of its rarest term, moved back by the term's place in the phrase, are the candidates, and
each next rarer term's moved positions are intersected with what is left. Most shards lack
the rarest term of most phrases, so common words are hardly ever looked at.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.tables import kept
from granary.sources.tables import read_table

#: Words per shard: what a search task holds of a shard is in proportion to it.
SHARD_WORDS = 1_000_000
#: Unused positions between documents, so that near matches never reach into the next one.
GAP = 64
#: Characters of items searched for at once; a larger benchmark is searched in several blocks.
BLOCK_CHARS = 5_000_000


def _word_table() -> bytes:
    """A-Z become a-z; every other ASCII character outside 0-9 and a-z becomes a space."""
    keep = b"0123456789abcdefghijklmnopqrstuvwxyz"
    table = bytearray(c if c >= 0x80 or c in keep else 0x20 for c in range(256))
    table[ord("A"):ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
    return bytes(table)


WORDS = _word_table()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS).split()


# A shard's row with a null term lists its documents; their order is that of ``positions``,
# which then holds where each document starts and how many words it has, in turn.
INDEX = "shard string, term binary, n int, positions array<int>, documents array<{id}>"


def _shard(name: str, ids: list, texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + GAP)[:-1]])
    terms = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    positions = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    codes = terms.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(terms.dictionary)))
    places = np.column_stack([starts, sizes]).ravel()
    n = len(terms.dictionary) + 1
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends, [len(codes) + len(places)]]), pa.int32()),
                                     pa.array(np.concatenate([positions[order], places]), pa.int32()))
    documents = pa.array([None] * (n - 1) + [ids], pa.list_(id_type))
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * n), pa.concat_arrays([terms.dictionary, pa.array([None], pa.binary())]),
         lists.value_lengths(), lists, documents], ["shard", "term", "n", "positions", "documents"])


def build_index(documents: DataFrame) -> DataFrame:
    """The written index of ``documents`` (doc_id and text): shard, term, n, positions, documents.

    Every row is indexed. A null text has no words; a null doc_id stays null in results.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, shards, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        kind = None
        for batch in batches:
            kind = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(words_of(text.as_py()))
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield _shard(f"{task}-{shards}", ids, texts, kind)
                    shards, ids, texts, size = shards + 1, [], [], 0
        if ids:
            yield _shard(f"{task}-{shards}", ids, texts, kind)

    return kept(documents.select("doc_id", "text").mapInArrow(index, INDEX.format(id=id_type)), "postings")


class Phrase(NamedTuple):
    """A window of an item: its words' places, rarest word first."""

    item: object
    length: int
    terms: list[tuple[bytes, int]]


def phrases(items: list[tuple], window: int, frequency: dict[bytes, int]) -> list[Phrase]:
    """Every distinct window of ``window`` words of each item; a shorter item is one window."""
    found = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1)) if words else ():
            run = tuple(words[at:at + window])
            ranked = sorted(((word, k) for k, word in enumerate(run)), key=lambda x: frequency.get(x[0], 0))
            found[item, run] = Phrase(item, len(run), ranked)
    return list(found.values())


def search(postings: dict[bytes, np.ndarray], phrase: Phrase, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase starts in a shard, and whether exactly so.

    A near match has every term at most ``slack`` words from its place.
    """
    starts = exact = None
    for term, place in phrase.terms:
        positions = postings.get(term)
        if positions is None:
            return np.empty(0, int), np.empty(0, bool)
        if starts is None:
            starts = positions - place
            exact = np.ones(len(starts), bool)
            continue
        after = np.searchsorted(positions, starts + place)
        off = np.minimum(np.abs(positions[np.minimum(after, len(positions) - 1)] - starts - place),
                         np.abs(positions[np.maximum(after - 1, 0)] - starts - place))
        near = off <= slack
        starts, exact = starts[near], exact[near] & (off[near] == 0)
        if not len(starts):
            break
    return starts, exact


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Overlapping or touching matches of ``length`` words joined: (start, words)."""
    starts = np.unique(starts)
    first = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
    last = np.append(first[1:], len(starts)) - 1
    return list(zip(starts[first].tolist(), (starts[last] - starts[first] + length).tolist(), strict=True))


def _find_block(index: DataFrame, items: list[tuple], window: int, slack: int) -> DataFrame:
    terms = {word for _, text in items for word in words_of(text)}
    wanted = index.sparkSession.createDataFrame([(None,), *((bytearray(t),) for t in sorted(terms))], "wanted binary")
    index = index.join(F.broadcast(wanted), F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
    frequency = {bytes(r["term"]): r["n"] for r in index.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    by_item: dict = {}
    for phrase in phrases(items, window, frequency):
        by_item.setdefault((phrase.item, phrase.length), []).append(phrase)
    match_type = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32()), ("exact", pa.bool_())]))

    def match(table: pa.Table) -> pa.Table:
        postings, ids, places = {}, None, None
        for term, positions, documents in zip(table["term"], table["positions"], table["documents"], strict=True):
            if term.as_py() is None:
                ids, places = documents.values, positions.values.to_numpy().reshape(-1, 2)
            else:
                postings[term.as_py()] = positions.values.to_numpy()
        begins, sizes = places[:, 0], places[:, 1]
        found: list[list] = [[] for _ in begins]
        for (item, length), windows in by_item.items():
            matches = [search(postings, phrase, slack) for phrase in windows]
            for exact in (True, False):
                starts = np.concatenate([at[same == exact] for at, same in matches])
                for start, words in spans(starts, length) if len(starts) else ():
                    k = int(np.searchsorted(begins, start + slack, "right")) - 1
                    found[k].append((item, start - int(begins[k]), words, exact))
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()] * len(begins)),
            "place": pa.array(begins, pa.int32()),
            "doc_id": ids,
            "n_words": pa.array(sizes, pa.int64()),
            "matches": pa.array([[dict(zip(("item", "start", "words", "exact"), m, strict=True)) for m in x] for x in found], match_type),
        })

    id_type = index.schema["documents"].dataType.elementType.simpleString()
    return index.select("shard", "term", "positions", "documents").groupBy("shard").applyInArrow(
        match, f"shard string, place int, doc_id {id_type}, n_words long, "
               "matches array<struct<item: string, start: int, words: int, exact: boolean>>")


def find_passages(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 2) -> DataFrame:
    """Where windows of ``window`` consecutive words of the items occur in the indexed documents.

    ``items`` has item_id and text; rows without either are passed over. An item of fewer
    words is one window, one without words has none. Returns a row for each indexed
    document: doc_id, n_words and ``matches``, an array of item (its id as text), start (the
    word it begins at), words and exact. Overlapping windows of an item are one match. In a
    match that is not exact, some word lies up to ``slack`` words from its place.
    """
    blocks, size = [[]], 0
    for row in items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size > BLOCK_CHARS:
            blocks, size = [*blocks, []], 0
        blocks[-1].append((row["item_id"], row["text"]))
        size += len(row["text"])
    found = [_find_block(index, block, window, slack) for block in blocks]
    if len(found) == 1:
        return found[0].select("doc_id", "n_words", "matches")
    together = functools.reduce(DataFrame.unionByName, found)
    return together.groupBy("shard", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("matches")).alias("matches")).drop("shard", "place")


def covered_words(matches: Column) -> Column:
    """The number of different words inside an array of matches."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        ordered, start,
        lambda seen, m: F.struct(
            F.greatest(seen["end"], m["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(seen["end"], m["start"]))).alias("n")),
        lambda seen: seen["n"].cast("long"))


def contamination(documents: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each document stems from benchmark items.

    Returns a row for each document: doc_id, n_words, n_hit (words inside exact matches),
    items (ids of the items matched, as sorted text), near_items (those with only near
    matches) and contaminated: at least ``share`` of the words, and one at least, are hit.
    """
    found = find_passages(build_index(documents), items, window)
    exact, near = F.filter("matches", lambda m: m["exact"]), F.filter("matches", lambda m: ~m["exact"])
    ids = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"])))
    return found.select(
        "doc_id", "n_words", covered_words(exact).alias("n_hit"), ids(exact).alias("items"),
        F.array_except(ids(near), ids(exact)).alias("near_items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(Decimal(str(share))) * F.col("n_words")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document held against every stored benchmark item."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))
