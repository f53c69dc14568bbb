"""Latent topics of ticket text (online LDA over a vocabulary of bounded size).

Tokens come from the cleaned, lemmatised combined text. The commonest terms are
words of the vocabulary themselves. All others are dealt by hash to a fixed number
of groups, and each counts as the commonest term of its group. So the driver and
the tasks hold the same few words however many distinct terms the tickets have,
no term is lost, and topics are described by terms that occur.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.operators.inference import assigned, digamma, tallies, trigamma
from servicelens.session import ship_with_tasks
from servicelens.sources.store import written

ship_with_tasks(sys.modules[__name__])

OWN_WORDS = 1 << 15
SHARED_WORDS = 1 << 12


def vocabulary(docs: DataFrame, min_df: int = 2, own: int = OWN_WORDS, shared: int = SHARED_WORDS) -> DataFrame:
    """(term, word) for every term that at least `min_df` tickets hold; at most `own + shared` distinct words."""
    terms = docs.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").count().where(F.col("count") >= min_df)
    common = terms.orderBy(F.desc("count"), "term").limit(own)
    rest = terms.join(common, "term", "left_anti").withColumn("group", F.pmod(F.xxhash64("term"), F.lit(shared)))
    words = rest.groupBy("group").agg(F.max_by("term", F.struct("count", "term")).alias("word"))
    return common.select("term", F.col("term").alias("word")).unionByName(rest.join(words, "group").select("term", "word"))


def with_known_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(number, tokens) with each token replaced by its word of the vocabulary; unknown tokens go."""
    tokens = docs.select("number", F.explode_outer("tokens").alias("term"))
    return tokens.join(words, "term", "left").groupBy("number").agg(F.collect_list("word").alias("tokens"))


@dataclass(frozen=True)
class TopicModel:
    """Weights of words in topics (words, topics) and the prior weight of each topic in a ticket."""

    weights: np.ndarray
    prior: np.ndarray

    def chances(self) -> np.ndarray:
        return np.exp(digamma(self.weights) - digamma(self.weights.sum(0)))

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `topicDistribution`: the shares of topics in each ticket's `features`."""
        chances, prior = self.chances(), self.prior

        @F.arrow_udf("array<double>")
        def shares(features: pa.Array) -> pa.Array:
            found = assigned(features, chances, prior)
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(prior), found.ravel())

        return docs.withColumn("topicDistribution", array_to_vector(shares("features")))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(topic, float(self.prior[topic]), self.weights[:, topic].tolist()) for topic in range(len(self.prior))]
        spark.createDataFrame(rows, "topic int, prior double, weights array<double>").write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> TopicModel:
        rows = spark.read.parquet(path).orderBy("topic").collect()  # one for each topic
        return TopicModel(np.array([r["weights"] for r in rows]).T, np.array([r["prior"] for r in rows]))


def _first_topics(words: int, k: int, seed: int) -> np.ndarray:
    """The random weights that MLlib's topic model begins with."""
    one = SparkSession.active().createDataFrame([(Vectors.sparse(words, [0], [1.0]),)], ["features"])
    return LDA(k=k, maxIter=0, optimizer="online", seed=seed).fit(one).topicsMatrix().toArray()


def _tally(feats: DataFrame, model: TopicModel) -> tuple[np.ndarray, np.ndarray, int]:
    """The sums of `tallies` over all tickets; Spark adds up those of the tasks word by word."""
    chances, prior = model.chances(), model.prior
    names = [f"topic{i}" for i in range(len(prior))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spoken, logs, tickets = tallies(batches, chances, prior)
        words = np.flatnonzero(spoken.any(1))
        rows = np.concatenate((spoken[words], [logs, np.full(len(logs), float(tickets))]))
        keys = np.concatenate((words, [-1, -2]))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), *map(pa.array, np.ascontiguousarray(rows.T))], ["word", *names])

    rows = feats.mapInArrow(work, ", ".join(["word int", *(f"{name} double" for name in names)]))
    sums = rows.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toArrow()  # bounded, see vocabulary
    words, found = sums["word"].to_numpy(), np.stack([sums[name].to_numpy() for name in names], 1)
    spoken = np.zeros_like(chances)
    spoken[words[words >= 0]] = found[words >= 0]
    return spoken * chances, found[words == -1].sum(0), int(found[words == -2].sum(0)[0])


def _next_prior(prior: np.ndarray, logs: np.ndarray, tickets: int, rate: float) -> np.ndarray:
    """One Newton step towards the prior that makes the tickets' shares likeliest."""
    slope = tickets * (digamma(prior.sum()) - digamma(prior)) + logs
    bend, shared = -tickets * trigamma(prior), tickets * trigamma(prior.sum())
    offset = (slope / bend).sum() / (1 / shared + (1 / bend).sum())
    moved = prior - rate * (slope - offset) / bend
    return moved if (moved > 0).all() else prior


def word_counts(words: DataFrame) -> CountVectorizerModel:
    """Counts the words of a vocabulary in `tokens`, as `features`."""
    known = [r["word"] for r in words.select("word").distinct().orderBy("word").collect()]  # bounded, see vocabulary
    return CountVectorizerModel.from_vocabulary(known or [""], inputCol="tokens", outputCol="features")


def _counted(cv: CountVectorizerModel, docs: DataFrame) -> DataFrame:
    return docs if "features" in docs.columns else cv.transform(docs)


def fit_topics(docs: DataFrame, words: DataFrame, k: int = 5, passes: int = 15, seed: int = 7) -> tuple[CountVectorizerModel, TopicModel]:
    """Fit (CountVectorizerModel, TopicModel) on rows (number, tokens) of known words, counted before or not.

    This is the online variational Bayes of MLlib's LDA with its default
    settings, but every pass takes each ticket once, and tickets are inferred
    many at a time.
    """
    cv = word_counts(words)
    feats = _counted(cv, docs.where(F.size("tokens") > 0)).select("features")
    feats = feats if "features" in docs.columns else written(feats, "ticket-words")
    model = TopicModel(_first_topics(len(cv.vocabulary), k, seed), np.full(k, 1 / k))
    for done in range(passes):
        rate = (1024 + done + 1) ** -0.51
        spoken, logs, tickets = _tally(feats, model)
        if tickets:
            weights = (1 - rate) * model.weights + rate * (spoken + 1 / k)
            model = TopicModel(weights, _next_prior(model.prior, logs, tickets, rate))
    return cv, model


def topic_words(cv: CountVectorizerModel, model: TopicModel, top: int = 10) -> DataFrame:
    """topic (from 1), term_rank (from 1), word, weight."""
    shares, vocab = model.weights / model.weights.sum(0), cv.vocabulary
    rows = [
        (topic + 1, rank + 1, vocab[word], float(shares[word, topic]))
        for topic in range(shares.shape[1])
        for rank, word in enumerate(np.argsort(-shares[:, topic], kind="stable")[:top])
    ]
    return SparkSession.active().createDataFrame(rows, "topic int, term_rank int, word string, weight double")


def assign_topics(cv, lda, docs: DataFrame) -> DataFrame:
    """(number, topic): the most probable topic (from 1); null when a ticket has no known tokens.

    The result is written, as Spark would infer a ticket's topics again for each use of `topic` in a filter.
    """
    scored = lda.transform(_counted(cv, docs))
    dist = vector_to_array("topicDistribution")
    has = F.size(F.filter(F.col("tokens"), lambda x: x.isNotNull())) > 0
    best = F.array_position(dist, F.array_max(dist)).cast("int")
    known = F.col("features").isNotNull()
    assigned = scored.select(
        "number", F.when(has & known & (F.array_max(dist) > 0), best).alias("topic")
    ).withColumn("topic", F.when(F.col("topic") > 0, F.col("topic")))
    return written(assigned, "ticket-topics")


def topic_distribution(assigned: DataFrame) -> DataFrame:
    """topic, tickets, share of assigned tickets (shares sum to 1)."""
    counts = assigned.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("tickets"))
    return counts.withColumn("share", F.col("tickets") / F.sum("tickets").over(Window.partitionBy()))


def topic_examples(assigned: DataFrame, texts: DataFrame, per_topic: int = 3) -> DataFrame:
    """The first `per_topic` tickets by number for each topic, with their text."""
    w = Window.partitionBy("topic").orderBy("number")
    firsts = assigned.where(F.col("topic").isNotNull()).withColumn("example", F.row_number().over(w)).where(
        F.col("example") <= per_topic
    )
    # Few rows: only they travel, not the texts of all tickets.
    return texts.join(F.broadcast(firsts), "number").select("topic", F.col("example").cast("int"), "number", "text")
