"""Text quality: a small convolutional network over bytes, in numpy.

A filter gives every byte at each of its places a weight and adds them up. Its
greatest sum within a chunk is the chunk's feature; chunks overlap by half and
cover the whole text. A text's features are the means over its chunks, and a
logistic unit turns them into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_columns, texts_of
from servicelens.llm.sampling import labelled_excerpts, remainder

SAMPLE = 6_000
EXCERPTS = (255, 511, 1_023, 1_023)

_WIDTH, _FILTERS = 5, 16
_BLOCK = 256
_SLICE = 256 * _BLOCK


@dataclass
class QualityModel:
    filters: np.ndarray  # place, byte, filter
    weights: np.ndarray
    bias: float

    def _responses(self, part: np.ndarray) -> np.ndarray:
        sums = self.filters[0][part[: len(part) - _WIDTH + 1]]
        for place in range(1, _WIDTH):
            sums += self.filters[place][part[place : len(part) - _WIDTH + 1 + place]]
        return sums

    def chunks(self, text: bytes) -> np.ndarray:
        """The features of each chunk of two blocks; a text of one block is one chunk."""
        padded = np.zeros(max(len(text), 1) + _WIDTH - 1, np.uint8)
        padded[: len(text)] = np.frombuffer(text, np.uint8)
        blocks = []
        for first in range(0, len(padded) - _WIDTH + 1, _SLICE):
            sums = self._responses(padded[first : first + _SLICE + _WIDTH - 1])
            blocks.append(np.maximum.reduceat(sums, np.arange(0, len(sums), _BLOCK), axis=0))
        peaks = np.concatenate(blocks)
        return np.maximum(np.maximum(peaks[:-1], peaks[1:]) if len(peaks) > 1 else peaks, 0)

    def probability(self, text: bytes) -> float:
        return float(_logistic(self.chunks(text).mean(axis=0) @ self.weights + self.bias))


def _logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit(examples: list[tuple[bytes, int]], rounds: int = 12, rate: float = 0.02, batch: int = 64) -> QualityModel:
    """Fit on (text, 0 or 1) pairs by gradient descent; the gradient of a maximum goes to where it was reached.

    Without examples every text scores one half; with one label only, near that label.
    """
    chance = np.random.default_rng(0)
    model = QualityModel(chance.normal(0, 0.1, (_WIDTH, 256, _FILTERS)).astype(np.float32), chance.normal(0, 0.3, _FILTERS), 0.0)
    if not examples:
        return QualityModel(model.filters, np.zeros(_FILTERS), 0.0)
    longest = 2 * _BLOCK
    rows = np.zeros((len(examples), longest + _WIDTH - 1), np.uint8)
    sizes = np.array([min(max(len(text), 1), longest) for text, _ in examples])
    for row, (text, _) in zip(rows, examples):
        row[: min(len(text), longest)] = np.frombuffer(text[:longest], np.uint8)
    labels = np.array([label for _, label in examples], float)
    params = [model.filters, model.weights, np.zeros(1)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(rounds):
        order = chance.permutation(len(rows))
        for first in range(0, len(rows), batch):
            pick = order[first : first + batch]
            part = rows[pick]
            sums = sum(model.filters[place][part[:, place : place + longest]] for place in range(_WIDTH))
            sums[np.arange(longest) >= sizes[pick][:, None]] = -1e9
            where = sums.argmax(axis=1)
            peaks = np.maximum(np.take_along_axis(sums, where[:, None], axis=1)[:, 0], 0)
            error = (_logistic(peaks @ model.weights + params[2][0]) - labels[pick]) / len(pick)
            back = error[:, None] * model.weights * (peaks > 0)
            gradients = [np.zeros_like(model.filters), error @ peaks + 1e-4 * model.weights, np.array([error.sum()])]
            for place in range(_WIDTH):
                reached = part[np.arange(len(pick))[:, None], where + place]
                np.add.at(gradients[0][place], (reached, np.arange(_FILTERS)), back)
            step += 1
            for param, gradient, mean, square in zip(params, gradients, means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                param -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.filters, model.weights, float(params[2][0]))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on excerpts of at most `sample` documents whose `quality` is labelled 0 or 1."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    pairs = labelled_excerpts(documents.select("doc_id", "text").join(known, "doc_id"), "quality", sample, EXCERPTS)
    return fit([(text.encode(), int(label)) for text, label in pairs])


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document's whole text: `doc_id` and `score`, the probability of label 1.

    Null texts score as empty ones. Only doc_id and text are read; repeated rows score alike.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def work(ids, texts):
        return {"doc_id": ids, "score": [model.probability(text) for text in texts_of(texts)]}

    return map_columns(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score and decision per document; a third of the documents is held out of training."""
    held_out = remainder(F.col("doc_id"), 3) == 1
    scored = score(documents, train(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
