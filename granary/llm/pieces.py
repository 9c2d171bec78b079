"""SentencePiece encoding and decoding of whole text columns.

A merge-type vocabulary is applied with an agenda of adjacent symbol pairs: in every
segment the pair whose piece has the best score (the leftmost of equals) is merged, the
pairs it forms with its new neighbours join the agenda, and so on until no pair is a piece.
The agenda of a whole Arrow batch of segments is worked off together, as arrays.

Texts are first cut where no piece can reach across, so a segment is mostly one word; each
worker merges it once and then looks it up. Every segment that is merged is also encoded
by the sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table

SPACE = "▁"  # the character that stands for a space inside pieces
CODE_POINTS = 0x110000
RUNS = re.compile(f"{SPACE}+[^{SPACE}]*").findall
#: Segments longer than this are merged one by one.
LONG = 200
#: Segments that a worker remembers; beyond it starts anew, which costs time only.
REMEMBERED = 250_000
#: Texts are encoded in groups of about so many characters, which bounds a worker's memory.
GROUP_CHARS = 1_000_000


class PairTable:
    """Scores and pieces of symbol pairs, looked up for whole arrays of pairs at once."""

    BITS = 20
    SPREAD = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that scatters the keys

    def __init__(self, pairs: np.ndarray):
        self.slots = np.zeros(1 << self.BITS, np.int64)
        self.keys = np.append(-1, pairs)
        waiting = np.arange(1, len(self.keys))
        slot = self._slot(pairs)
        self.steps = 0
        while len(waiting):
            free = self.slots[slot] == 0
            self.slots[slot[free]] = waiting[free]
            missed = self.slots[slot] != waiting
            waiting, slot = waiting[missed], (slot[missed] + 1) % len(self.slots)
            self.steps += 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * self.SPREAD) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair among those given, or -1."""
        slot = self._slot(pairs)
        found = self.slots[slot]
        for step in range(1, self.steps):
            other = np.flatnonzero((found > 0) & (self.keys[found] != pairs))
            if not len(other):
                break
            found[other] = self.slots[(slot[other] + step) % len(self.slots)]
        return np.where(self.keys[found] == pairs, found, 0) - 1


class Encoder:
    """One merge-type model with byte fallback, and the segments it has merged so far."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = np.zeros(256, np.int64)
        pieces = {}
        for i in range(library.vocab_size()):
            if library.is_byte(i):
                self.bytes[int(library.id_to_piece(i)[3:-1], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                pieces[library.id_to_piece(i)] = i
        if not self.bytes.any():
            raise ValueError("the model has no byte pieces to fall back on")
        joining = {c for piece in pieces if len(piece) > 1 for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or library.normalize("a b") != f"{SPACE}a{SPACE}b":
            raise ValueError("the model has pieces that reach over spaces, or puts no space mark before a text")

        # Symbols: a piece's id, or for a character that is no piece its code point above them.
        self.first = np.arange(CODE_POINTS, dtype=np.int64) + library.vocab_size()
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        symbol = {c: int(self.first[ord(c)]) for c in joining} | pieces
        self.width = CODE_POINTS + library.vocab_size()
        pairs = sorted(
            (symbol[piece[:k]] * self.width + symbol[piece[k:]], -library.get_score(i), i)
            for piece, i in pieces.items() for k in range(1, len(piece))
            if piece[:k] in symbol and piece[k:] in symbol)
        self.pairs = PairTable(np.array([p[0] for p in pairs]))
        self.ranks = np.unique([p[1] for p in pairs], return_inverse=True)[1]
        self.merged = np.array([p[2] for p in pairs])
        self.score = {pair: (int(rank), i) for (pair, _, i), rank in zip(pairs, self.ranks, strict=True)}
        self.known: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """The segments of a text, each without the space mark that it begins with."""
        text = self.library.normalize(text)
        if SPACE * 2 in text:
            return [run[1:] for run in RUNS(text)]
        return text.split(SPACE)[1:]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """One segment's symbols merged through a priority queue, for segments of any length."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pair = lambda a, b: symbols[a] * self.width + symbols[b]
        agenda = [(*found, at, at + 1, pair(at, at + 1)) for at in range(n - 1) if (found := self.score.get(pair(at, at + 1)))]
        heapq.heapify(agenda)
        while agenda:
            _, merged, left, right, was = heapq.heappop(agenda)
            if symbols[left] < 0 or after[left] != right or pair(left, right) != was:
                continue  # one of the two has joined another symbol since
            symbols[left], symbols[right] = merged, -1
            after[left] = end = after[right]
            if end < n:
                before[end] = left
            for a, b in ((before[left], left), (left, end)):
                if a >= 0 and b < n and (found := self.score.get(pair(a, b))):
                    heapq.heappush(agenda, (*found, a, b, pair(a, b)))
        return [x for x in symbols if x >= 0]

    def merge(self, segments: list[str]) -> list[bytes]:
        """The ids of each segment, as little-endian unsigned 32-bit integers."""
        symbols = self.first[np.frombuffer("".join(segments).encode("utf-32-le", "replace"), "<u4")]
        lengths = np.array([len(s) for s in segments])
        owner = np.repeat(np.arange(len(segments)), lengths)
        done = []
        for k in np.flatnonzero(lengths > LONG):
            merged = self.merge_long(symbols[owner == k].tolist())
            done.append((np.full(len(merged), k), np.array(merged)))
        short = lengths[owner] <= LONG
        owner, symbols = owner[short], symbols[short]
        while True:
            found = self.pairs.find(symbols[:-1] * self.width + symbols[1:])
            agenda = np.flatnonzero((found >= 0) & (owner[:-1] == owner[1:]))
            if not len(agenda):
                break
            starts = np.flatnonzero(np.diff(owner[agenda], prepend=-1))
            best = np.minimum.reduceat(self.ranks[found[agenda]] * len(symbols) + agenda, starts) % len(symbols)
            symbols[best] = self.merged[found[best]]
            active = np.zeros(len(segments), bool)
            active[owner[best]] = True
            symbols[best + 1] = -1
            left = symbols >= 0
            going = active[owner]
            done.append((owner[left & ~going], symbols[left & ~going]))
            owner, symbols = owner[left & going], symbols[left & going]
        done.append((owner, symbols))
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return self._ids(owner[order], symbols[order], len(segments))

    def _ids(self, owner: np.ndarray, symbols: np.ndarray, n: int) -> list[bytes]:
        """Characters that are no piece become the pieces of their bytes."""
        points = symbols - self.library.vocab_size()
        lengths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        ends = np.cumsum(lengths)
        ids = np.repeat(symbols, lengths)
        for width in range(1, 5):
            at = np.flatnonzero((points >= 0) & (lengths == width))
            if len(at):
                text = "".join(map(chr, points[at])).encode()
                spelled = self.bytes[np.frombuffer(text, np.uint8)].reshape(-1, width)
                for k in range(width):
                    ids[ends[at] - width + k] = spelled[:, k]
        packed = ids.astype("<u4").tobytes()
        bounds = [0, *(4 * np.cumsum(np.bincount(owner, lengths, n).astype(np.int64))).tolist()]
        return [packed[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def learn(self, segments: set[str]) -> None:
        """Merge the segments not yet known, and hold the results against the library's."""
        if len(self.known) + len(segments.difference(self.known)) > REMEMBERED:
            self.known = {}
        new = list(segments.difference(self.known))
        if not new:
            return
        merged = self.merge([SPACE + s for s in new])
        for segment, ours, theirs in zip(new, merged, self.library.encode(new, num_threads=1), strict=True):
            if segment and np.array(theirs, "<u4").tobytes() != ours:
                raise ValueError(f"segment {segment!r}: the library has {theirs}")
        self.known.update(zip(new, merged, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with begin and end ids, packed as by ``merge``."""
        cut = [self.cut(text) if text else [] for text in texts]
        self.learn(set().union(*cut))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [begin + b"".join(map(self.known.__getitem__, segments)) + end for segments in cut]

    def decode(self, packed: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(ids, "<u4").tolist() for ids in packed], num_threads=1)


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """The worker's encoder, kept with its segments from batch to batch."""
    return Encoder(model)


def groups(texts: pa.Array, chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """A batch's texts (null: empty) in lists of about ``chars`` characters, none empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encoded_groups(batches: Iterator[pa.Array], model: bytes, decode: bool = True) -> Iterator[pa.Array]:
    """The ids and decoded texts of all batches, handed on a group of texts at a time.

    A worker so never holds the results of a whole batch, which are larger than its texts.
    """
    encoder = _encoder(model)
    for texts in batches:
        for group in groups(texts):
            ids = encoder.encode(group)
            decoded = encoder.decode(ids) if decode else [None] * len(ids)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "text"])


def encoded(text: Column, model: bytes, decode: bool = True) -> Column:
    """A struct of a text's ``ids`` and, if ``decode``, the ``text`` that they decode to.

    ``ids`` holds begin id, pieces and end id as little-endian unsigned 32-bit integers in
    one binary value, four bytes each. A null text is encoded like an empty one.
    ``model`` is the content of a model file; it is a few hundred kilobytes whatever the data.
    """
    @F.arrow_udf("ids binary, text string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded_groups(batches, model, decode)

    return encode(text)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32,000-piece model in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to.

    One row per input row: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    tokens = documents.select("doc_id", encoded(F.col("text"), model).alias("encoded"))
    return tokens.select(
        "doc_id",
        (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2("encoded.text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document encoded with the default model."""
    return encode_documents(read_table(spark, folder, "documents"), read_model())
