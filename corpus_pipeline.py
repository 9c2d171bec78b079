"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept, and its result is written and
read again, so a lost executor never costs more than one stage. All stages but the last
return the columns of ``documents``. Rows may lack any value; extra columns pass through up to
the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import contamination, lines, pieces, quality, simhash
from granary.llm.tables import kept
from granary.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` as a written table of ``row``, each under a number of its own as doc_id.

    One row of several equal ones can so be kept, with or without a doc_id.
    """
    return kept(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("row")), "rows")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judged(docs.select("text", "lang", F.struct(*docs.columns).alias("row")))
    return judged.where("quality.kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    return lines.deduplicated(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = with_row_keys(docs)
    copies = simhash.near_duplicates(rows.select("doc_id", "row.text")).where("doc_id != component_id").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a noticeable part stems from benchmark items.

    The text alone decides, so its hash stands for rows that have no doc_id or share one.
    """
    name = F.concat_ws("-", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    rows = docs.select(name.alias("doc_id"), F.struct(*docs.columns).alias("row"))
    found = contamination.contamination(rows.select("doc_id", "row.text"), read_table(spark, folder, "benchmark"))
    return rows.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left, and decode it again: what a model trained on it will have seen.

    Returns doc_id, lang, source, ids (packed unsigned 32-bit integers), n_tokens and decoded,
    the text that the ids stand for.
    """
    tokens = docs.select("doc_id", "lang", "source", pieces.encoded(F.col("text"), pieces.read_model()).alias("tokens"))
    return tokens.select("doc_id", "lang", "source", "tokens.ids", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                         F.col("tokens.text").alias("decoded"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, folder), "corpus")
    return docs
