"""Periodic run detection: stretches of text that repeat a few words over and over.

The word ids of many texts are compressed together by Re-Pair: the most frequent pair of
neighbours becomes a new symbol, until each text is one symbol. The rounds are parallel: at
every place the most frequent of the overlapping pairs is replaced. A run lies whole inside
the smallest symbol that holds it, and reaches over the seam between that symbol's halves.
So runs are searched for around the seam of each distinct symbol once, carried over to every
place where the symbol stands, and those inside a longer one of the same period dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose grammar is built at once; a longer text has a grammar of its own.
BLOCK_WORDS = 250_000


class Grammar(NamedTuple):
    """Where symbols stand: ``symbol`` and ``start`` of each place, and one place of each symbol."""

    symbol: np.ndarray
    start: np.ndarray
    first: np.ndarray  # start, seam and end of each symbol's first place, by symbol
    seam: np.ndarray
    end: np.ndarray


def re_pair(words: np.ndarray, text: np.ndarray) -> Grammar:
    """A grammar of ``words``, whose symbols never reach from one text into the next."""
    names, start, total = words.astype(np.int64), np.arange(len(words)), 0
    found: list[tuple[np.ndarray, ...]] = []
    fresh = int(names.max(initial=0)) + 1
    while True:
        inside = text[start[:-1]] == text[start[1:]]
        if not inside.any():
            break
        pairs, times = np.unique(names[:-1][inside] << 32 | names[1:][inside], return_inverse=True, return_counts=True)[1:]
        # Pairs of equal frequency are told apart by a mixed number, which keeps the tree low.
        mixed = np.arange(1, len(times) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        weight = np.zeros(len(names) + 1, np.int64)
        weight[1:-1][inside] = ((times << 32) + mixed.astype(np.int64))[pairs]
        here = weight[1:-1]
        # Of pairs that overlap themselves (a a a a), every second one counts.
        at = np.arange(len(here))
        same_since = np.maximum.accumulate(np.where(here != weight[:-2], at, 0))
        taken = np.flatnonzero((here > 0) & (here >= weight[:-2]) & (here >= weight[2:]) & ((at - same_since) % 2 == 0))
        _, one, symbol = np.unique(here[taken], return_index=True, return_inverse=True)
        ends = np.append(start, len(words))[taken + 2]
        found.append((total + symbol, start[taken], start[taken][one], start[taken + 1][one], ends[one]))
        names[taken] = fresh + total + symbol
        total += len(one)
        left = np.ones(len(names), bool)
        left[taken + 1] = False
        names, start = names[left], start[left]
    if not found:
        return Grammar(*(np.zeros(0, np.int64) for _ in range(5)))
    return Grammar(*(np.concatenate(column) for column in zip(*found, strict=True)))


class Repeats(NamedTuple):
    """Names of all stretches of 1, 2, 4, ... words that their text repeats; -1 where it doesn't."""

    names: list[np.ndarray]
    apart: list[np.ndarray]  # words up to the next equal stretch, if at most its length


def repeats(words: np.ndarray, text: np.ndarray) -> Repeats:
    names, apart, size = [], [], 1
    key, active = text.astype(np.int64) << 32 | words, np.arange(len(words))
    while len(active):
        order = np.argsort(key, kind="stable")
        by_key, place = key[order], active[order]
        like_next = by_key[1:] == by_key[:-1]
        again = np.append(like_next, False) | np.append(False, like_next)
        name = np.full(len(words) + size, -1, np.int32)
        name[place[again]] = np.cumsum(np.append(True, ~like_next))[again]
        distance = np.zeros(len(words), np.int32)
        gap = np.diff(place)
        near = like_next & (gap <= size) & (2 * gap > size)
        distance[place[:-1][near]] = gap[near]
        names.append(name[:len(words)])
        apart.append(distance)
        # A stretch of double length can only repeat where both its halves do.
        active = np.sort(place[again])
        active = active[name[active + size] >= 0] if size < len(words) else active[:0]
        key = name[active].astype(np.int64) << 32 | name[active + size]
        size *= 2
    return Repeats(names, apart)


def _agreeing(found: Repeats, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on (or before it, for ``step`` -1) equal the one a period later."""
    length = np.zeros(len(at), np.int64)
    for level in range(len(found.names) - 1, -1, -1):
        names, size = found.names[level], 1 << level
        here = at + length if step > 0 else at - length - size
        valid = (here >= 0) & (here + period < len(names))
        here, there = np.where(valid, here, 0), np.where(valid, here + period, 0)
        length += size * (valid & (names[here] >= 0) & (names[here] == names[there]))
    return length


def periodic_runs(words: np.ndarray, text: np.ndarray, min_length: int, repeats_at_least: int) -> np.ndarray:
    """All runs in ``words``: rows of start, length and period, by start and period.

    ``text`` numbers the text of each word, in ascending order. A run is a longest stretch
    in which words ``period`` apart are equal, and no smaller period will do.
    """
    grammar, found = re_pair(words, text), repeats(words, text)
    kept = []
    for level, apart in enumerate(found.apart):
        if not apart.any():
            continue
        size = 1 << level
        # A stretch of ``size`` words that returns after its period stands near every seam in a run.
        large = np.flatnonzero(grammar.end - grammar.first >= max(min_length, repeats_at_least * (size // 2 + 1)))
        for back in range(0, 2 * size + 1, max(1, size // 2)):
            at = grammar.seam[large] - back
            some = at >= grammar.first[large]
            symbol, at = large[some], at[some]
            some = apart[at] > 0
            symbol, at = symbol[some], at[some]
            period = apart[at].astype(np.int64)
            start = np.maximum(at - _agreeing(found, at, period, -1), grammar.first[symbol])
            end = np.minimum(at + period + _agreeing(found, at, period, 1), grammar.end[symbol])
            whole = (start < grammar.seam[symbol]) & (end > grammar.seam[symbol]) & (
                end - start >= np.maximum(min_length, repeats_at_least * period))
            kept.append(np.column_stack([symbol, start - grammar.first[symbol], end - start, period])[whole])
    rows = np.unique(np.concatenate(kept), axis=0) if kept else np.zeros((0, 4), np.int64)
    if not len(rows):
        return rows[:, :3]
    # To all places of the symbols that hold runs.
    first, last = (np.searchsorted(rows[:, 0], grammar.symbol, side) for side in ("left", "right"))
    times = last - first
    place = np.repeat(np.arange(len(times)), times)
    run = rows[np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(place))]
    start, length, period = grammar.start[place] + run[:, 1], run[:, 2], run[:, 3]
    # What a symbol cut off lies inside the whole run, which some larger symbol holds.
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    reach = np.maximum.accumulate(start + length + period * (len(words) + 1))
    longest = np.append(True, (start + length + period * (len(words) + 1))[1:] > reach[:-1])
    runs = np.column_stack([start, length, period])[longest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _block(ids: pa.Array, texts: list[list[bytes]], min_length: int, repeats_at_least: int) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    terms = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    runs = periodic_runs(terms.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), sizes), min_length, repeats_at_least)
    start, length, period = runs.T
    # A word goes if some run holds it after that run's first period.
    depth = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    gone = np.cumsum(depth)[:-1] > 0
    owner = np.searchsorted(begins, start, "right") - 1
    stays = [words for words in texts]
    for k in np.unique(owner).tolist():
        drop = gone[begins[k]:begins[k] + sizes[k]].tolist()
        stays[k] = [word for word, out in zip(texts[k], drop, strict=True) if not out]
    values = pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in (start - begins[owner], length, period)], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
         pa.array([b" ".join(words).decode() for words in stays])], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(documents: DataFrame, min_length: int = 6, repeats_at_least: int = 4) -> DataFrame:
    """The periodic runs of each text, and the text with each run cut down to its first period.

    Words are what ASCII white space parts. A run has ``min_length`` words or more and
    ``repeats_at_least`` times its period. Takes doc_id and text, and returns a row for each
    row: doc_id, n_words, runs (an array of start, length and period, counted in words, by
    start and period) and collapsed (the words that stay, one space between them). A null
    text has no words. A null or repeated doc_id is kept as it is.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, begin = [], 0, 0
            for k, text in enumerate(batch["text"], 1):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= BLOCK_WORDS or k == len(batch):
                    yield _block(batch["doc_id"].slice(begin, k - begin), texts, min_length, repeats_at_least)
                    texts, size, begin = [], 0, k

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_run(runs: Column) -> Column:
    """The run of greatest length; of equals the one with the smallest start, then period."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of what stays."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = find_runs(documents).select("doc_id", "runs", "collapsed", longest_run(F.col("runs")).alias("longest"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
