"""Quality rules: counts that betray junk, and distance from a language's usual text.

A document's histograms of character classes and of common words are compared with those of
its language by the Jensen-Shannon distance (0: equal, 1: nothing in common). The references
come from all documents of the language, so most of a corpus must be ordinary text.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
#: Character classes; every other byte that begins a character counts as a letter beyond ASCII.
CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, string.whitespace, ".,;:'\"()-?", "!#*$%&|<>/\\=+~^_@[]{}`")
#: A word or language below this share is not common. At most 1 / share of each can exist.
COMMON_SHARE = 0.002
#: Words from which on a language has a reference, however small its share.
ENOUGH_WORDS = 20_000
#: Distinct words, over all languages, that a task counts before it hands them on.
COUNTED = 400_000


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint8)
    for k, members in enumerate(CLASSES):
        table[list(members.encode())] = k
    table[0x80:0xC0] = len(CLASSES) + 1  # bytes inside a character
    return table


CLASS_OF_BYTE = _class_table()


class Limits(NamedTuple):
    """What a document may have at most, and the words it needs to be judged by distance."""

    min_words: int = 50
    repeated_share: float = 0.5
    judged_words: int = 100
    class_distance: float = 0.3
    word_distance: float = 0.36


def class_counts(text: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF_BYTE[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 2)[:-1]


def language_counts(documents: DataFrame) -> DataFrame:
    """How often each character class and lower-cased word occurs: lang, kind, item, n."""
    names = ["lang", "kind", "item", "n"]

    def flush(counts: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        while counts:
            (lang, kind), items = counts.popitem()
            n = len(items)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, n), pa.repeat(kind, n), pa.array(items, pa.binary()).cast(pa.string()),
                 pa.array(items.values(), pa.int64())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = {}
        distinct = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                lang, raw = lang.as_py() or "", (text.as_py() or "").encode()
                words = counts.setdefault((lang, "word"), Counter())
                distinct -= len(words)
                words.update(raw.lower().split())
                distinct += len(words)
                counts.setdefault((lang, "class"), Counter()).update(
                    {str(k).encode(): n for k, n in enumerate(class_counts(raw).tolist())})
                if distinct > COUNTED:
                    yield from flush(counts)
                    distinct = 0
        yield from flush(counts)

    return (documents.select("lang", "text").mapInArrow(count, "lang string, kind string, item string, n long")
            .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))


class Reference(NamedTuple):
    """A language's usual text: shares of character classes, common words and their shares."""

    classes: np.ndarray
    words: dict[bytes, int]
    word_shares: np.ndarray


def references(documents: DataFrame, share: float = COMMON_SHARE) -> dict[str, Reference]:
    """A reference for each language with enough text, and one for all texts together under ``""``.

    A share of ``share`` or ``ENOUGH_WORDS`` words are enough. A language's words count as
    common from a share of ``share`` on, so 1 / share of them at most reach the driver.
    """
    stored = counts = language_counts(documents).persist()
    all_languages = counts.groupBy("kind", "item").agg(F.sum("n").alias("n")).select(F.lit("").alias("lang"), "kind", "item", "n")
    counts = counts.where("lang != ''").unionByName(all_languages)
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    whole = totals.where("lang = '' and kind = 'word'").select(F.col("total").alias("whole"))
    common = totals.where("kind = 'word'").join(F.broadcast(whole)).where(
        (F.col("total") >= share * F.col("whole")) | (F.col("total") >= ENOUGH_WORDS)).select("lang")
    rows = (counts.join(F.broadcast(totals), ["lang", "kind"]).join(F.broadcast(common), "lang")
            .where((F.col("kind") == "class") | (F.col("n") >= share * F.col("total")))
            .select("lang", "kind", "item", (F.col("n") / F.col("total")).alias("share")).collect())
    stored.unpersist()
    found = {}
    for lang in {r["lang"] for r in rows}:
        classes = np.zeros(len(CLASSES) + 1)
        for r in rows:
            if (r["lang"], r["kind"]) == (lang, "class"):
                classes[int(r["item"])] = r["share"]
        words = sorted((r["item"], r["share"]) for r in rows if (r["lang"], r["kind"]) == (lang, "word"))
        shares = np.array([s for _, s in words])
        found[lang] = Reference(classes, {w.encode(): k for k, (w, _) in enumerate(words)}, np.append(shares, max(0, 1 - shares.sum())))
    return found


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; an empty one is at distance 0 from any."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    entropy = lambda x: -float(np.sum(x[x > 0] * np.log2(x[x > 0])))
    return max(0.0, entropy(m) - (entropy(p) + entropy(q)) / 2) ** 0.5


def repeated_words(words: list[bytes], run: int = 3) -> int:
    """Words inside runs of ``run`` words that occur twice or more."""
    runs = list(zip(*(words[k:] for k in range(run)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, total = Counter(runs), 0, 0
    for at, found in enumerate(runs):
        if times[found] > 1:
            total += at + run - max(covered, at)
            covered = at + run
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measured(text: Column, lang: Column, usual: dict[str, Reference]) -> Column:
    """A struct of a text's counts and its distances from its language's usual text.

    A null text counts as empty. A text without a language is compared with all texts
    together; for a language without a reference both distances are zero.
    """
    kinds = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "class_distance": "double", "word_distance": "double"}
    nothing = Reference(np.zeros(len(CLASSES) + 1), {}, np.zeros(1))

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    def measure(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = []
        for text, lang in zip(texts, langs, strict=True):
            text = text.as_py() or ""
            raw = text.encode()
            words = raw.split()
            reference = usual.get(lang.as_py() or "", nothing)
            other = len(reference.words)
            common = np.bincount([reference.words.get(w, other) for w in raw.lower().split()], minlength=other + 1)
            rows.append((
                len(words),
                len(text) - (len(raw) - len(raw.translate(None, BLANKS))),
                len(raw) - len(raw.translate(None, SYMBOLS)),
                repeated_lines(raw),
                repeated_words(words),
                distance(class_counts(raw), reference.classes),
                distance(common, reference.word_shares),
            ))
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64() if kind == "long" else pa.float64()) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds))

    return measure(text, lang)


def judged(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``documents`` with a struct column ``quality``: the measures, ``base_failed`` and ``kept``.

    A document fails outright with fewer than ``min_words`` words or more than
    ``repeated_share`` of them in repeated runs. Others of ``judged_words`` words or more are
    kept if both distances are within their limits; shorter ones say too little and are kept.
    Rows and other columns stay; a column named ``quality`` is replaced.
    """
    usual = references(documents)
    m = lambda name: F.col(f"quality.{name}")
    failed = (m("n_words") < limits.min_words) | (m("n_repeat_words") > limits.repeated_share * m("n_words"))
    ordinary = ((m("n_words") < limits.judged_words)
                | ((m("class_distance") <= limits.class_distance) & (m("word_distance") <= limits.word_distance)))
    return (documents.withColumn("quality", measured(F.col("text"), F.col("lang"), usual))
            .withColumn("quality", F.col("quality").withField("base_failed", failed))
            .withColumn("quality", F.col("quality").withField("kept", ~m("base_failed") & ordinary)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every stored document and whether it is kept."""
    return judged(read_table(spark, folder, "documents")).select("doc_id", "quality.*")
