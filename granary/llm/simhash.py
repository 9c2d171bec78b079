"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Candidates come from the ring of a fingerprint's sixteen 4-bit segments. If two fingerprints
differ in at most ``d`` bits, then from some segment on every chain of ``l`` consecutive
segments differs in at most ``d * l / 16`` bits. The first segments of such a chain are
therefore equal, and the next ones differ in one bit at most, so one of their halves is
equal too: both together are the join key. The whole chain is checked before the distance.

Equal fingerprints are one node, so copies cost nothing here, and a fingerprint has a fixed
number of others within a few bits of it (43,744 within three), however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.components import components
from granary.llm.tables import kept
from granary.sources.tables import read_table

SEGMENTS, BITS = 16, 64
WIDTH = BITS // SEGMENTS
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
BLOCK = 100_000


def text_fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles, as a signed long."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
    ones = sum(np.unpackbits(hashes[k:k + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for k in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """A text's fingerprint as a long: words split at ASCII white space, A-Z lower-cased.

    A text of fewer words than ``shingle`` is one shingle; a null or wordless one gives zero.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py() or "", shingle) for text in texts], pa.int64())

    return fingerprints(text)


def _rotated(bits: Column, start: int) -> Column:
    return F.shiftleft(bits, WIDTH * start).bitwiseOR(F.shiftrightunsigned(bits, BITS - WIDTH * start)) if start else bits


def _first(bits: Column, n: int) -> Column:
    return F.shiftrightunsigned(bits, BITS - n)


def fingerprint_links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs of different fingerprints within ``distance`` bits: ``a`` and ``b``, the nodes' ids.

    ``nodes`` has ``node`` and ``fingerprint``, each fingerprint once. ``distance`` is 1 to 7.
    """
    if not 1 <= distance <= 7:
        raise ValueError("distance must be from 1 to 7 bits")
    budgets = {allowed: WIDTH * max(n for n in range(1, SEGMENTS + 1) if n * distance // SEGMENTS <= allowed)
               for allowed in range(distance + 1)}
    equal = budgets[0]
    half = (budgets[1] - equal) // 2
    rings = nodes.select("node", F.explode(F.array(*(
        F.struct(F.lit(start).alias("start"), _rotated(F.col("fingerprint"), start).alias("ring"))
        for start in range(SEGMENTS)))).alias("at")).select("node", "at.*")
    second = F.shiftrightunsigned("ring", BITS - equal - 2 * half).bitwiseAND(F.lit((1 << half) - 1))
    chains = rings.select("node", "ring", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), _first(F.col("ring"), equal + half).alias("key")),
        F.struct(F.lit(1).alias("half"), F.shiftleft(_first(F.col("ring"), equal), half).bitwiseOR(second).alias("key")),
    )).alias("at"), "start").select("node", "ring", "start", "at.*")
    # Every node is in 32 rows here, which size estimates don't see: too many for a broadcast.
    a, b = chains.hint("merge").alias("a"), chains.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    within = [F.bit_count(_first(differing, n)) <= allowed for allowed, n in budgets.items() if allowed]
    matched = F.col("a.node") < F.col("b.node")
    for test in [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("start", "half", "key")] + within:
        matched &= test
    return a.join(b, matched).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(documents: DataFrame, distance: int = 3, shingle: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints within ``distance`` bits of each other.

    Returns a row for each input row: doc_id, fingerprint (long) and component_id, the
    smallest doc_id that can be reached over links. Rows without a doc_id keep their
    fingerprint and take part through the documents they equal; a group of only such rows
    has a null component_id. Other columns of ``documents`` are not read.
    """
    prints = kept(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    reached = components(fingerprint_links(nodes.where("node is not null"), distance))
    # All documents are in these joins; their files are small, but not what a broadcast makes of them.
    labelled = nodes.hint("merge").join(reached, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.hint("merge").join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with its fingerprint in hexadecimal and its group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
