"""Quality classifier: attention over a document's passages, learned from document labels.

A document is a bag of passages. Each passage is encoded; gated attention (a tanh branch
times a sigmoid branch) gives it a weight within its document; the weighted mean of the
passages is scored. Only documents carry labels, so training also finds out which passages
matter. Fitting takes a bounded sample of labelled documents, scoring runs on all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.pieces import groups
from granary.sources.tables import read_table

PASSAGE = 800  # bytes of text per passage
PAIRS = 256  # buckets for pairs of neighbouring bytes
FEATURES = PAIRS + 2
#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 6_000


class Model(NamedTuple):
    """Weights of the encoder, the two attention branches and the scorer."""

    encoder: np.ndarray
    shift: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    bias: np.ndarray


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages begin.

    A passage is described by the square roots of its byte-pair shares, by how much few
    pairs dominate it, and by its length. An empty text has one passage of zeros.
    """
    raw = [text.encode() for text in texts]
    counts = np.array([max(1, -(-len(b) // PASSAGE)) for b in raw])
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
    sizes = np.array([len(b) for b in raw])
    data = np.frombuffer(b"".join(raw) + b" ", np.uint8).astype(np.uint32)
    buckets = ((data[:-1] * 257 + data[1:]) * np.uint32(2654435761) >> np.uint32(24)).astype(np.int64)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.repeat(begins, sizes) + within // PASSAGE
    pairs = np.bincount(owner * PAIRS + buckets, minlength=counts.sum() * PAIRS).reshape(-1, PAIRS)
    length = pairs.sum(1, keepdims=True)
    shares = pairs / np.maximum(length, 1)
    return np.hstack([np.sqrt(shares), (shares ** 2).sum(1, keepdims=True) * 10, length / PASSAGE]).astype(np.float32), begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: Model, x: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(x))))
    hidden = np.tanh(x @ model.encoder + model.shift)
    tanh, sigmoid = np.tanh(hidden @ model.tanh_gate), _sigmoid(hidden @ model.sigmoid_gate)
    weight = (tanh * sigmoid) @ model.attention
    weight = np.exp(weight - np.maximum.reduceat(weight, begins)[owner])
    weight /= np.add.reduceat(weight, begins)[owner]
    document = np.add.reduceat(hidden * weight[:, None], begins)
    return owner, hidden, tanh, sigmoid, weight, document, _sigmoid(document @ model.scorer + model.bias)


def scores(model: Model, texts: list[str]) -> np.ndarray:
    """The probability of label 1 for each text."""
    return _forward(model, *passages(texts))[-1]


def _gradients(model: Model, x: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    owner, hidden, tanh, sigmoid, weight, document, score = _forward(model, x, begins)
    error = (score - labels) / len(labels)
    to_document = error[:, None] * model.scorer
    pull = (hidden * to_document[owner]).sum(1)
    to_weight = weight * (pull - np.add.reduceat(weight * pull, begins)[owner])
    gate = to_weight[:, None] * model.attention
    to_tanh, to_sigmoid = gate * sigmoid * (1 - tanh ** 2), gate * tanh * sigmoid * (1 - sigmoid)
    to_hidden = weight[:, None] * to_document[owner] + to_tanh @ model.tanh_gate.T + to_sigmoid @ model.sigmoid_gate.T
    inner = to_hidden * (1 - hidden ** 2)
    return [x.T @ inner, inner.sum(0), hidden.T @ to_tanh, hidden.T @ to_sigmoid,
            (tanh * sigmoid).T @ to_weight, document.T @ error, np.array([error.sum()])]


def fit(documents: list[np.ndarray], labels: list[int], epochs: int = 40, width: int = 32, seed: int = 7) -> Model:
    """Fit a model by Adam on mini-batches of documents, each given as its passages' features.

    Without documents the model scores 0.5 throughout.
    """
    rng = np.random.default_rng(seed)
    start = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = Model(start(FEATURES, width), np.zeros(width), start(width, width // 2), start(width, width // 2),
                  start(width // 2), np.zeros(width), np.zeros(1))
    y = np.asarray(labels, float)
    mean, square = ([np.zeros_like(w) for w in model] for _ in range(2))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(documents)), max(1, len(documents) // 64)) if documents else ():
            bags = [documents[k] for k in batch]
            sizes = np.array([len(bag) for bag in bags])
            step += 1
            for w, g, m, s in zip(model, _gradients(model, np.concatenate(bags), np.cumsum(sizes) - sizes, y[batch]), mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g ** 2 - s)
                w -= 0.005 * (m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8) + 1e-3 * w)
    return model


def passage_features(text: Column) -> Column:
    """The features of a text's passages, as 32-bit floats in one binary value."""
    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([passages([text.as_py() or ""])[0].tobytes() for text in texts], pa.binary())

    return features(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring: a third of all ids."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on up to ``most`` labelled documents that are not held out.

    Their passages are encoded where the texts are; only the features travel. The sample is drawn by a hash of doc_id, the same for the same table. Null labels, null
    ids and labels without a document say nothing.
    """
    drawn = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "doc_id", passage_features(F.col("text")).alias("features"), "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["features"]))
    return fit([np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows], [r["label"] for r in rows])


def score(text: Column, model: Model) -> Column:
    """The probability of label 1, from 0 to 1; a null text is scored like an empty one."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([s for group in groups(texts) for s in scores(model, group)], pa.float64())

    return scored(text)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every stored document: doc_id, held_out, score, predicted."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, folder, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
