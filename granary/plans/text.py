"""Text features over the document collection.

Whole documents are processed: tokenising is a JVM regular expression per row,
a document's terms are counted where it lies (so neither its text nor its terms are
shuffled for that), and the corpus vocabulary is bounded by the minimum document
share, which makes it safe to broadcast once its size is checked.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions import text as tx
from granary.sources.files import materialize
from granary.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: stripped length, words, vocabulary, lexical diversity, mean word length."""
    d = documents(spark, folder)
    return d.select("doc_id", *[c.alias(n) for n, c in tx.text_stats(F.col("text")).items()])


def sentence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences per document after any 'Lines:' header, by a punctuation rule."""
    d = documents(spark, folder)
    return d.select("doc_id", tx.sentence_count(F.col("text")).alias("num_sentences"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuation and digits removed, lower-cased; accented letters kept."""
    d = documents(spark, folder)
    return d.select("doc_id", tx.clean_text(F.col("text")).alias("clean"))


# Default stop words: common English, French, German and Spanish function words.
STOPWORDS = ["the", "a", "an", "and", "or", "of", "to", "in", "is", "it",
             "le", "la", "les", "der", "die", "das", "el", "los"]


def remove_stopwords(spark: SparkSession, folder: str, stopwords=STOPWORDS) -> DataFrame:
    """Listed stop words removed case-sensitively; other words keep their order and repeats."""
    d = documents(spark, folder)
    return d.select("doc_id", tx.remove_stopwords(F.col("text"), stopwords).alias("text_without_stopwords"))


def counts_per_document(d: DataFrame, counted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``counted`` finds in each row of ``d``, with the counts of rows that share a doc_id added up.

    ``counted`` returns doc_id, further keys and ``count``. A text is counted where it lies, so
    only what belongs to a shared doc_id is shuffled.
    """
    several = d.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.col("doc_id").alias("shared_id"))
    several = materialize(d.sparkSession, several, "shared_ids")
    shares = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    alone, parts = counted(d.join(several, shares, "left_anti")), counted(d.join(several, shares, "left_semi"))
    keys = [c for c in parts.columns if c != "count"]
    return alone.unionByName(parts.groupBy(*keys).agg(F.sum("count").cast("int").alias("count")))


def term_counts(d: DataFrame) -> DataFrame:
    """(doc_id, term, count) over every token of every document."""
    return counts_per_document(d.select("doc_id", "text"), lambda rows: rows.select(
        "doc_id", F.explode(tx.counts(tx.tokens(F.col("text")))).alias("x")).select("doc_id", F.col("x.value").alias("term"), "x.count"))


def vocabulary(counts: DataFrame, n_docs: int, min_df: float) -> DataFrame:
    """(term, df) for terms present in at least ``min_df`` of the documents.

    It is written as a table, so that joins know how small it is and leave the counts where they are.
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return materialize(counts.sparkSession, df.where(F.col("df") >= F.lit(min_df * n_docs)), "vocabulary")


def bag_of_words(spark: SparkSession, folder: str, min_df: float = 0.05) -> DataFrame:
    """Token counts per document over the terms found in at least 5% of documents (long form)."""
    d = documents(spark, folder)
    counts = term_counts(d)
    vocab = vocabulary(counts, d.count(), min_df).select("term")
    return counts.join(vocab, "term", "left_semi").select("doc_id", "term", "count")


def ngram_counts(spark: SparkSession, folder: str, sizes=(2, 3)) -> DataFrame:
    """Counts of contiguous token bigrams and trigrams per document."""
    def counted(rows: DataFrame) -> DataFrame:
        toks = rows.select("doc_id", tx.tokens(F.col("text")).alias("toks"))
        of_sizes = F.array(*(F.struct(F.lit(n).alias("n"), tx.counts(tx.ngrams(F.col("toks"), n)).alias("grams")) for n in sizes))
        return toks.select("doc_id", F.explode(of_sizes).alias("of")).select("doc_id", "of.n", F.explode("of.grams").alias("x")).select(
            "doc_id", "n", F.col("x.value").alias("ngram"), "x.count")

    return counts_per_document(documents(spark, folder).select("doc_id", "text"), counted)


def tf_idf(spark: SparkSession, folder: str, min_df: float = 0.05) -> DataFrame:
    """Term frequency x (ln((1 + n) / (1 + df)) + 1), L2-normalised per document, over the vocabulary."""
    d = documents(spark, folder)
    n = d.count()
    counts = term_counts(d)
    vocab = vocabulary(counts, n, min_df)
    idf = vocab.select("term", (F.log((F.lit(1.0 + n)) / (F.col("df") + 1)) + 1).alias("idf"))
    raw = counts.join(idf, "term").select("doc_id", "term", (F.col("count") * F.col("idf")).alias("w"))
    # A document's rows are bounded by its distinct tokens, so a per-document window is safe.
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term", (F.col("w") / norm).alias("weight"))


def stem_table(words: DataFrame) -> DataFrame:
    """(word, stem) for the distinct words, by the default suffix rules."""
    distinct = words.select("word").distinct()
    return distinct.select("word", tx.stem(F.col("word")).alias("stem"))


def stem_corpus(spark: SparkSession, folder: str, stems: DataFrame | None = None) -> DataFrame:
    """Every word replaced by its stem through a (word, stem) table, text reassembled in order.

    The default table stems the lower-cased distinct words of the corpus by suffix
    rules; a caller may pass any table. A document's words are gathered back in
    position order within that one document, which its own length bounds.
    """
    d = documents(spark, folder)
    pos = d.select("doc_id", F.posexplode(tx.words(F.lower(F.col("text")))).alias("pos", "word"))
    table = stems if stems is not None else stem_table(pos)
    joined = pos.join(table, "word", "left").select("doc_id", "pos", F.coalesce("stem", "word").alias("stem"))
    gathered = joined.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("s"))
    rebuilt = gathered.select("doc_id", F.array_join(F.col("s.stem"), " ").alias("stemmed"))
    return d.select("doc_id").join(rebuilt, "doc_id", "left") \
        .select("doc_id", F.coalesce("stemmed", F.lit("")).alias("stemmed_text"))


def top_terms(spark: SparkSession, folder: str, k: int = 100, buckets: int = 64) -> DataFrame:
    """The k most frequent terms per language with weights relative to the top term.

    Top-k runs in two stages: the best k within each (language, hash bucket) of terms,
    then the best k of those, so no language's whole vocabulary is ranked in one task.
    """
    d = documents(spark, folder)
    toks = d.select("lang", F.explode(tx.tokens(F.col("text"))).alias("term"))
    counts = toks.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("term")]
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("lang", "_b").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("int")) \
        .where(F.col("rank") <= k)
    top = F.max("count").over(Window.partitionBy("lang"))
    return ranked.select("lang", "rank", "term", "count", (F.col("count") / top).alias("weight"))


def text_stats_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Mean word, vocabulary and diversity statistics per (quality, toxic) label pair."""
    d = documents(spark, folder)
    stats = d.select("doc_id", *[c.alias(n) for n, c in tx.text_stats(F.col("text")).items()])
    labels = read_table(spark, folder, "labels")
    joined = stats.join(labels, "doc_id")
    return joined.groupBy("quality", "toxic").agg(
        F.count(F.lit(1)).alias("doc_count"), F.avg("num_words").alias("mean_words"),
        F.avg("num_vocab").alias("mean_vocab"), F.avg("lexical_div").alias("mean_lexical_div"))


# ---- caller-supplied functions ---------------------------------------------------------


def apply_function(df: DataFrame, columns, fn, return_type=None) -> DataFrame:
    """Apply a caller's function to whole columns.

    Without ``return_type``, ``fn`` maps a Column to a Column and stays JVM-side. With
    one, ``fn`` maps a pandas Series to a Series and runs as an Arrow-batched pandas UDF.
    """
    if return_type is None:
        return df.withColumns({c: fn(F.col(c)) for c in columns})
    udf = F.pandas_udf(fn, return_type)
    return df.withColumns({c: udf(F.col(c)) for c in columns})


def _log1p_series(s):
    import numpy as np
    return np.log1p(s)


def _word_count_series(s):
    return s.map(lambda t: None if t is None else float(len(t.split())))


def user_function_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Caller functions applied whole: log1p of fare as a pandas UDF, and a word count of each text."""
    p = read_table(spark, folder, "passengers").select(F.lit("passengers").alias("source"),
                                                       F.col("passenger_id").alias("id"),
                                                       F.lit("fare").alias("column"), F.col("fare").alias("value"))
    d = read_table(spark, folder, "documents").select(F.lit("documents").alias("source"),
                                                      F.col("doc_id").alias("id"),
                                                      F.lit("text").alias("column"), F.col("text").alias("value"))
    fares = apply_function(p, ["value"], _log1p_series, T.DoubleType())
    texts = apply_function(d, ["value"], _word_count_series, T.DoubleType())
    return fares.unionByName(texts)


# Reference SQL for the text jobs. RE2 classes are ASCII, so Unicode white space and
# word characters are spelled out with Unicode categories.

_WS = r"[\s\x{85}\p{Z}]"
_NWS = r"[^\s\x{85}\p{Z}]"
_WORDCH = r"[\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]"

TEXT_STATS_SQL = f"""
WITH w AS (SELECT doc_id, text, regexp_extract_all(text, '{_NWS}+') AS ws,
                  list_distinct(regexp_extract_all(lower(text), '{_NWS}+')) AS vs,
                  length(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g')) AS nc FROM documents)
SELECT doc_id, CAST(nc AS INT) AS num_chars, CAST(len(ws) AS INT) AS num_words, CAST(len(vs) AS INT) AS num_vocab,
       CASE WHEN len(vs) > 0 THEN len(ws) / len(vs) END AS lexical_div,
       CASE WHEN len(ws) > 0 THEN nc / len(ws) END AS avg_word_length
FROM w
"""

CLEAN_TEXT_SQL = """
SELECT doc_id, lower(regexp_replace(regexp_replace(text, '[^\\p{L}\\p{Nl}\\p{M}\\p{Nd}\\p{Pc}\\s\\x{85}\\p{Z}]', '', 'g'),
                                  '\\p{Nd}', '', 'g')) AS clean
FROM documents
"""

REMOVE_STOPWORDS_SQL = f"""
SELECT doc_id, CASE WHEN text IS NOT NULL THEN array_to_string(list_filter(regexp_extract_all(text, '{_NWS}+'),
       lambda w: NOT list_contains({STOPWORDS!r}, w)), ' ') END AS text_without_stopwords
FROM documents
"""

TERM_COUNTS_SQL = f"""
SELECT doc_id, term, CAST(count(*) AS INT) AS count
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '{_WORDCH}{{2,}}')) AS term FROM documents)
GROUP BY ALL
"""

BAG_OF_WORDS_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
v AS (SELECT term FROM c GROUP BY term HAVING count(*) >= 0.05 * (SELECT count(*) FROM documents))
SELECT doc_id, term, count FROM c WHERE term IN (SELECT term FROM v)
"""

TF_IDF_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
v AS (SELECT term, count(*) AS df FROM c GROUP BY term HAVING count(*) >= 0.05 * (SELECT count(*) FROM documents)),
w AS (SELECT c.doc_id, c.term, c.count * (ln((1 + (SELECT count(*) FROM documents)) / (1 + v.df)) + 1) AS w
      FROM c JOIN v USING (term))
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w
"""

TOP_TERMS_SQL = f"""
WITH c AS (SELECT lang, term, count(*) AS count
           FROM (SELECT lang, unnest(regexp_extract_all(lower(text), '{_WORDCH}{{2,}}')) AS term FROM documents)
           GROUP BY ALL),
r AS (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, term) AS INT) AS rank, term, count FROM c)
SELECT lang, rank, term, count, count / max(count) OVER (PARTITION BY lang) AS weight FROM r WHERE rank <= 100
"""

TEXT_STATS_BY_LABEL_SQL = f"""
WITH s AS ({TEXT_STATS_SQL})
SELECT quality, toxic, count(*) AS doc_count, avg(num_words) AS mean_words, avg(num_vocab) AS mean_vocab,
       avg(lexical_div) AS mean_lexical_div
FROM s JOIN labels USING (doc_id) GROUP BY ALL
"""
