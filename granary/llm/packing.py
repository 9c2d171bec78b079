"""Packing: token sequences of one length, filled with whole documents as far as they go.

Groups of documents are dealt out by Karmarkar-Karp multiway differencing: every document
starts as a partition of its own, with one filled window and the rest empty, and the two
partitions with the largest imbalance are merged, the fullest windows of one with the emptiest
of the other. The windows end nearly equal. If one is too full all the same, the group is
dealt out again with one window more. What the windows leave free is filled up from documents
that are longer than a window and have to be cut anyway.
"""

from __future__ import annotations

import functools
import json
import math
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table

#: How a byte-level tokenizer parts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END = 1
#: Windows of a group; the share of ids that each leaves free, to be filled up from longer
#: documents; and the windows' worth of these that is kept in stock.
WINDOWS, FILL, RESERVE = 128, 1 / 64, 16
#: Rows that a task hands on at once.
BATCH = 2_000


def read_tokenizer(path: str | None = None) -> str:
    """A byte-level BPE tokenizer's JSON file; by default that of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Ids of whole texts, as the tokenizers library gives them, by tiktoken's faster merges."""

    def __init__(self, model: str):
        self.library = tokenizers.Tokenizer.from_str(model)
        content = json.loads(model)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that a vocabulary writes as they are
        hidden = [b for b in range(256) if b not in shown]
        names = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens=special, mergeable_ranks={
            bytes(names[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special})

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # millions of blanks in a row are too much for its pattern matcher
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


@functools.lru_cache(1)
def encoder(model: str) -> Encoder:
    return Encoder(model)


class Piece(NamedTuple):
    """A stretch of a document's ids."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def differenced(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """``sizes`` dealt out to at most ``count`` windows: the total and the items of each.

    A partial partition lists its filled windows, largest first; the others are empty.
    """
    heap = [(-size, k, [(size, [k])]) for k, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        a, (_, name, b) = heappop(heap)[2], heappop(heap)
        both = max(0, len(a) + len(b) - count)  # windows that are filled in either
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[len(a) - both:], reversed(b[len(b) - both:]), strict=True)]
        merged = a[:len(a) - both] + met + b[:len(b) - both]
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == count else 0
        heappush(heap, (least - merged[0][0], name, merged))
    return heap[0][2] if heap else []


def taken(stock: list[Piece], size: int) -> list[Piece]:
    """Take the first ``size`` ids off ``stock``."""
    window = []
    while size:
        head, tail = stock.pop(0).cut(size)
        window.append(head)
        size -= len(head.ids)
        if len(tail.ids):
            stock.insert(0, tail)
    return window


def filled(pool: list[Piece], stock: list[Piece], length: int) -> Iterator[list[Piece]]:
    """The documents of ``pool`` in nearly equal windows, each filled up from ``stock``.

    Where the stock doesn't reach, the longest documents of the pool are added to it.
    """
    pool.sort(key=lambda piece: len(piece.ids))
    sizes = [len(piece.ids) for piece in pool]
    total, spare = sum(sizes), sum(len(piece.ids) for piece in stock)
    while pool:
        count = math.ceil(total / (length * (1 - FILL)))
        dealt = differenced(sizes, count) if count * length <= total + spare else []
        while dealt and dealt[0][0] > length:
            count += 1
            dealt = differenced(sizes, count) if count * length <= total + spare else []
        if dealt:
            for size, items in dealt:
                yield [pool[k] for k in items] + taken(stock, length - size)
            break
        stock.append(pool.pop())
        total, spare = total - sizes[-1], spare + sizes.pop()


def windows(documents: Iterator[Piece], length: int) -> Iterator[list[Piece]]:
    """All documents as full windows of ``length`` ids, in bounded memory.

    What is left at the end goes into windows whose lengths are powers of two.
    """
    pool, stock, size, spare = [], [], 0, 0
    for piece in documents:
        if len(piece.ids) < length:
            pool.append(piece)
            size += len(piece.ids)
        else:
            stock.append(piece)
            spare = sum(len(piece.ids) for piece in stock)
        while spare > RESERVE * length:
            yield taken(stock, length)
            spare -= length
        if size >= WINDOWS * length:
            yield from filled(pool, stock, length)
            pool, size, spare = [], 0, sum(len(piece.ids) for piece in stock)
    yield from filled(pool, stock, length)
    left = sum(len(piece.ids) for piece in stock)
    while left:
        part = min(length, 1 << left.bit_length() - 1)
        yield taken(stock, part)
        left -= part


def packed(documents: DataFrame, model: str, length: int = 2048) -> DataFrame:
    """Documents as token sequences of at most ``length`` ids, with nothing to pad.

    Takes doc_id and text, and returns a row for each piece of a document: doc_id, start (its
    document's ids before it), ids (packed unsigned 32-bit integers), doc_tokens (all ids of
    the document), sequence_id, and offset (where in its sequence it stands). A document's
    ids end with id 1; a null or empty text has that id alone. Every id lies in one piece.

    Sequences are full. Documents shorter than a sequence are cut only where there are too
    few longer ones to fill up from. Each task packs the rows of its partition; what it has
    left at the end goes into sequences whose lengths are powers of two. Null and repeated
    doc_ids are packed like any others.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, sequence, rows, kind = encoder(model).ids, TaskContext.get().partitionId() << 40, [], pa.null()

        def pieces() -> Iterator[Piece]:
            nonlocal kind
            for batch in batches:
                kind = batch["doc_id"].type
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(END)).astype("<u4")
                    yield Piece(doc_id.as_py(), 0, ids, len(ids))

        def made() -> pa.RecordBatch:
            doc_id, start, ids, tokens, name, offset = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_id, kind), pa.array(start), pa.array(ids), pa.array(tokens), pa.array(name), pa.array(offset)],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for window in windows(pieces(), length):
            offset = 0
            for piece in window:
                rows.append((piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, sequence, offset))
                offset += len(piece.ids)
            sequence += 1
            if len(rows) >= BATCH:
                yield made()
                rows.clear()
        if rows:
            yield made()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in sequences of 2,048 tokens: what each piece holds and where it stands."""
    return packed(read_table(spark, folder, "documents"), read_tokenizer()).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
