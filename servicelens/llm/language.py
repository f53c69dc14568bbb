"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_columns
from servicelens.llm.sampling import labelled_excerpts, remainder

UNKNOWN = "und"
SAMPLE = 8_000
#: A language that would have fewer examples in the sample gets up to so many of its own.
LEAST_EXAMPLES = 200
EXCERPTS = (40, 200, 1_000, 2_000)

_FEATURES = 1 << 14
_LONGEST = 3
_SLICE = 1 << 18
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and counts of the 1- to 3-character grams of the text's letters.

    Runs of other characters count as one space. Both are empty if the text has no letter.
    """
    counts, any_letter = np.zeros(_FEATURES, np.int64), False
    for first in range(0, len(text), _SLICE):
        part = text[first : first + _SLICE + _LONGEST - 1].lower()
        points = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[points]
        any_letter = any_letter or bool(letter.any())
        points = np.where(letter, points, np.uint32(32))
        points = points[letter | np.concatenate(([True], letter[:-1]))]
        hashed = np.zeros(len(points), np.uint32)
        for size, multiplier in enumerate(_MULTIPLIERS, 1):
            tail = points[size - 1 :]
            hashed = (hashed[: len(tail)] ^ tail) * np.uint32(multiplier)
            hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed & np.uint32(_FEATURES - 1), minlength=_FEATURES)
    if not any_letter:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's TF-IDF vector of length one, as features and values."""
        found, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.rarity[found]
        return found, values / max(np.linalg.norm(values), 1e-12)

    def probabilities(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _softmax(values @ self.weights[found] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        found, values = self.vector(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        chances = self.probabilities(found, values)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def fit(
    examples: list[tuple[str, str]], rounds: int = 3, rate: float = 0.5, smooth: float = 1.0, sparse: float = 0.05, ridge: float = 1e-3
) -> LanguageModel:
    """Fit on (text, language) pairs by following the regularised leader, with L1 (`sparse`) and L2 (`ridge`) penalties.

    A fifth of the examples is held back to set the temperature that makes the probabilities honest.
    """
    languages = sorted({language for _, language in examples})
    model = LanguageModel(languages, np.ones(_FEATURES), np.zeros((_FEATURES, len(languages))))
    grams = [(gram_counts(text)[0], languages.index(language), text) for text, language in examples]
    grams = [g for g in grams if len(g[0])]
    if not grams:
        return LanguageModel([], model.rarity, model.weights)
    seen = np.bincount(np.concatenate([g[0] for g in grams]), minlength=_FEATURES)
    model.rarity = np.log((1 + len(grams)) / (1 + seen)) + 1
    rows = [(*model.vector(text), target) for _, target, text in grams]
    held, learned = rows[::5], [row for i, row in enumerate(rows) if i % 5] or rows

    total, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(learned)):
            found, values, target = learned[i]
            z, n = total[found], squares[found]
            weights = np.where(np.abs(z) > sparse, (np.sign(z) * sparse - z) / ((smooth + np.sqrt(n)) / rate + ridge), 0)
            error = _softmax(values @ weights)
            error[target] -= 1
            gradient = values[:, None] * error
            total[found] = z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / rate * weights
            squares[found] = n + gradient**2
    model.weights = np.where(np.abs(total) > sparse, (np.sign(total) * sparse - total) / ((smooth + np.sqrt(squares)) / rate + ridge), 0)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(model.probabilities(found, values)[target] + 1e-12) for found, values, target in held)

    model.temperature = min(np.geomspace(0.05, 5, 25), key=loss)
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its whole text: `doc_id`, `lang_pred`, `score`.

    Null texts and texts without a letter get `und` and score 0, as does every
    text if the model saw no language. Only doc_id and text are read; repeated
    rows are predicted alike.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def work(ids, texts):
        found = [model.predict(text.as_py()) for text in texts]
        return {"doc_id": ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_columns(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def train(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on excerpts of documents with a known language: at most `sample`, and up to LEAST_EXAMPLES of each rare language."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    rare = [lang for lang, size in sizes.items() if size * sample < LEAST_EXAMPLES * sum(sizes.values())]
    examples = labelled_excerpts(known.where(~F.col("lang").isin(rare)), "lang", sample, EXCERPTS)
    if rare:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64(F.col("doc_id").cast("string"))))
        first = known.where(F.col("lang").isin(rare)).withColumn("place", place).where(F.col("place") <= LEAST_EXAMPLES)
        examples += labelled_excerpts(first, "lang", LEAST_EXAMPLES * len(rare), EXCERPTS)
        # Mixed, so that what is held back has its part of every language.
        examples = [examples[i] for i in np.random.default_rng(0).permutation(len(examples))]
    return fit(examples)


def report(documents: DataFrame) -> DataFrame:
    """Predicted language per document; a quarter of the documents is held out of training."""
    held_out = remainder(F.col("doc_id"), 4) == 2
    found = identify(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
