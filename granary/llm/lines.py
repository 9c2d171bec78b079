"""Line deduplication: lines that many documents share stay in one document only.

Only 128-bit hashes of lines travel. They are combined into partial firsts (per hash and a
few blocks of documents) before they are range-partitioned by hash and sorted by document;
the first row of each hash is the document that keeps the line. What comes back for a
document is a compressed bitmap: the 64-line words in which some line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.tables import kept
from granary.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = 64  # lines per word of a bitmap
#: Blocks of documents whose partial results meet in the sorted ranges: rows per hash at most.
BLOCKS = 32


def lowered(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    """doc_id, line number from 0 and hash of each line whose key has ``min_length`` characters."""
    key = F.btrim(F.col("line"), F.lit(BLANKS))
    return (documents.where(F.char_length("text") >= min_length)
            .select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
            .select("doc_id", "position", key.alias("key"))
            .where(F.char_length("key") >= min_length)
            .select("doc_id", "position", F.unhex(F.md5(lowered(F.col("key")))).alias("hash")))


def shared_lines(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Hashes found in at least ``min_documents`` documents, with the largest doc_id of each."""
    documents = hashes.select("hash", "doc_id").distinct()
    partial = documents.groupBy("hash", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block")).agg(
        F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    by_hash = Window.partitionBy("hash")
    return (partial.repartitionByRange("hash")
            .withColumn("n", F.sum("n").over(by_hash))
            .withColumn("place", F.row_number().over(by_hash.orderBy(F.desc("keeper"))))
            .where((F.col("place") == 1) & (F.col("n") >= min_documents))
            .select("hash", "keeper"))


def drop_bitmaps(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """The lines that each document loses, as a compressed bitmap.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased.
    A key of at least ``min_length`` characters found in at least ``min_documents`` documents
    stays in the largest doc_id holding it, every time it occurs there, and goes from the others.

    Returns ``doc_id`` and ``dropped``, an array of (word, bits) by word: bit ``i`` of word
    ``w`` stands for line ``64 * w + i``. Documents that lose nothing have no row. Rows
    without a doc_id or text hold no lines and lose none. Rows that share a doc_id count as one
    document, and must be equal.
    """
    hashes = kept(line_hashes(documents.where("doc_id is not null"), min_length), "lines")
    going = hashes.join(shared_lines(hashes, min_documents), "hash").where("doc_id < keeper")
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    return (going.groupBy("doc_id", F.expr(f"position div {WORD}").cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def dropped_positions(dropped: Column) -> Column:
    """The line numbers, from 0, that a bitmap holds."""
    def positions(word: Column) -> Column:
        bits = F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda i: F.getbit(word["bits"], i) == 1)
        return F.transform(bits, lambda i: word["word"] * WORD + i)

    return F.flatten(F.transform(dropped, positions))


def without_lines(text: Column, dropped: Column) -> Column:
    """A text without the lines that its bitmap holds; a null bitmap changes nothing."""
    lines = lines_of(text)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions(dropped))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(F.transform(left, lambda i: lines[i]), "\n"))


def deduplicated(documents: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` with ``text`` freed of lines kept elsewhere; every row and column stays."""
    bitmaps = drop_bitmaps(documents, min_length, min_documents).withColumnRenamed("doc_id", "bitmap_of")
    joined = documents.join(bitmaps, documents["doc_id"] == bitmaps["bitmap_of"], "left")
    return joined.select(*(
        without_lines(documents["text"], bitmaps["dropped"]).alias(c) if c == "text" else documents[c]
        for c in documents.columns))


def document_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its number of lines, of dropped lines, and the remaining text's digest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = documents.join(drop_bitmaps(documents), "doc_id", "left")
    left = F.coalesce(without_lines(F.col("text"), F.col("dropped")), F.lit(""))
    gone = F.aggregate("dropped", F.lit(0), lambda n, word: n + F.bit_count(word["bits"]))
    return found.select(
        "doc_id",
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(left, 256).alias("kept_sha256"),
    )
