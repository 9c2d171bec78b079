"""Secret scans: patterns for known kinds of secrets, and a model of random strings.

Two character Markov models, one of random strings and one of ordinary identifiers, are
compared by their log-likelihood ratio: a string whose character pairs are likelier under
the first is reported. Both are trained from labelled samples; a corpus labels its own
through the patterns. Everything runs as built-in functions on whole texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table


class Kind(NamedTuple):
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings that the models judge.
CANDIDATE = Kind("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
#: Documents, on average, that the models are trained on; they have a few thousand parameters.
TRAINING_DOCUMENTS = 20_000
#: Observations that the overall share of a character counts for beside those after another.
SMOOTHING = 20
#: Mean log-likelihood ratio per character pair from which on a string counts as random.
LEAST_RATIO = 0.5

SPANS = "array<struct<start:int, end:int, text:string>>"


def _matches(text: Column, kind: Kind) -> Column:
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))


def located(text: Column, matches: Column, kind: Kind) -> Column:
    """Matches with their start and end in characters, from the lengths of what lies between."""
    between = F.split(text, kind.pattern, -1)
    sizes = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("before"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(seen: Column, x: Column) -> Column:
        begin = seen["at"] + F.char_length(x["before"])
        end = begin + F.char_length(x["match"])
        return F.struct(end.alias("at"), F.array_append(
            seen["spans"], F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("text"))).alias("spans"))

    spans = F.aggregate(sizes, start, add, lambda seen: seen["spans"])
    long_enough = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["text"], kind.pattern, kind.group)) >= kind.least)
    return F.when(F.size(matches) > 0, long_enough).otherwise(F.array().cast(SPANS))


def pair_codes(string: Column) -> Column:
    """The character pairs of a string over the alphabet, as numbers from 1."""
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes) - 1).alias("b"))
    return F.transform(F.filter(pairs, lambda p: (p["a"] >= 0) & (p["b"] >= 0)), lambda p: p["a"] * len(ALPHABET) + p["b"] + 1)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from strings labelled ``random`` or not.

    ``samples`` has ``string`` and ``random``. What follows a character is smoothed by how
    common the next one is in its class; a class without samples is taken as uniform. The
    result has one number per pair of letters of the alphabet, whatever the number of samples.
    """
    n = len(ALPHABET)
    counts = {True: [0] * n * n, False: [0] * n * n}
    pairs = samples.where("string is not null and random is not null").select("random", F.explode(pair_codes(F.col("string"))).alias("pair"))
    for row in pairs.groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"] - 1] += row["count"]

    def logs(table: list[int]) -> list[float]:
        total = sum(table)
        common = [(sum(table[b::n]) + 1) / (total + n) for b in range(n)]
        after = [sum(table[a * n:a * n + n]) for a in range(n)]
        return [math.log((table[i] + SMOOTHING * common[i % n]) / (after[i // n] + SMOOTHING)) for i in range(n * n)]

    return [a - b for a, b in zip(logs(counts[True]), logs(counts[False]), strict=True)]


def labelled_strings(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Strings of the documents that patterns label: secrets, and long plain words."""
    text = F.col("text")
    secrets = F.flatten(F.array(*(F.regexp_extract_all(text, F.lit(k.pattern), F.lit(k.group)) for k in kinds)))
    words = F.regexp_extract_all(text, F.lit(r"\b[A-Za-z_-]{12,}\b"), F.lit(0))
    both = [documents.select(F.explode(strings).alias("string"), F.lit(random).alias("random"))
            for strings, random in ((secrets, True), (words, False))]
    return both[0].where(F.char_length("string") >= CANDIDATE.least).unionByName(both[1])


def ratio(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of a string."""
    table = F.array(*map(F.lit, ratios))
    codes = pair_codes(string)
    return F.aggregate(codes, F.lit(0.0), lambda total, code: total + F.get(table, code - 1)) / F.greatest(F.size(codes), F.lit(1))


def find_secrets(documents: DataFrame, ratios: list[float], kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id`` and ``found``, all secrets of each text as (start, kind, end, text) by start.

    ``kind`` is the kind's place in ``kinds``, or their number for strings that the models
    report; those never overlap a pattern's match. Positions count characters, the end is
    exclusive. A null text holds nothing. Every input row has a row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    every = (*kinds, CANDIDATE)
    hits = texts.select("doc_id", "text", *(_matches(F.col("text"), k).alias(f"m{i}") for i, k in enumerate(every)))
    spans = hits.select("doc_id", *(located(F.col("text"), F.col(f"m{i}"), k).alias(f"s{i}") for i, k in enumerate(every)))
    numbered = lambda i: F.transform(f"s{i}", lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end"), s["text"].alias("text")))
    spans = spans.withColumn("known", F.sort_array(F.flatten(F.array(*map(numbered, range(len(kinds)))))))
    unlike = F.filter(numbered(len(kinds)), lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
                      & (ratio(s["text"], ratios) >= LEAST_RATIO))
    return spans.select("doc_id", F.sort_array(F.concat("known", unlike)).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every stored document.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (of the patterns'
    spans) and spans, all of them as ``kind:start:end``.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, documents.count()))
    ratios = train_ratios(labelled_strings(documents.sample(share, seed=7)))
    names = F.array(*(F.lit(k.name) for k in (*KINDS, CANDIDATE)))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    return find_secrets(documents, ratios).select(
        "doc_id", *(count(i).alias(f"n_{k.name}") for i, k in enumerate((*KINDS, CANDIDATE))),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
