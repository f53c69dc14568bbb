"""Topic-model jobs over cleaned ticket tokens; the fitted model is stored per data fingerprint."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession

from servicelens.functions import columns as C
from servicelens.operators import text as TX
from servicelens.operators import topics as TP
from servicelens.operators.fingerprint import frame_fingerprint
from servicelens.plans.text import word_lists
from servicelens.sources.store import first_complete, new_attempt, store_root, written
from servicelens.sources.tables import tickets


def ticket_docs(spark: SparkSession, table_dir: str) -> DataFrame:
    t = tickets(spark, table_dir)
    return TX.clean_tokens(t, word_lists(spark, table_dir))


def fitted_topics(spark: SparkSession, docs: DataFrame, k: int = 5, passes: int = 15, store: str | None = None):
    """`docs` with their words of the vocabulary counted, and both models fitted to them, fitted once per data fingerprint."""
    key = frame_fingerprint(docs, f"lda-{k}-{passes}-{TP.OWN_WORDS}-{TP.SHARED_WORDS}")
    folder = f"{store or store_root(spark)}/topic-model/{key}"
    # The topics are saved last, so their marker means the whole attempt is complete.
    done = first_complete(spark, folder, "topics/_SUCCESS")
    if done is not None:
        cv = CountVectorizerModel.load(f"{done}/vocabulary")
        known = cv.transform(TP.with_known_words(docs, spark.read.parquet(f"{done}/words")))
        return known, cv, TP.TopicModel.load(spark, f"{done}/topics")
    done = new_attempt(folder)
    TP.vocabulary(docs).write.parquet(f"{done}/words")
    words = spark.read.parquet(f"{done}/words")
    known = written(TP.word_counts(words).transform(TP.with_known_words(docs, words)), "ticket-words")
    cv, model = TP.fit_topics(known, words, k, passes)
    cv.write().save(f"{done}/vocabulary")
    model.save(spark, f"{done}/topics")
    return known, cv, model


def lda_topics(spark: SparkSession, table_dir: str, k: int = 5, passes: int = 15) -> DataFrame:
    _, cv, model = fitted_topics(spark, written(ticket_docs(spark, table_dir), "ticket-tokens"), k, passes)
    return TP.topic_words(cv, model)


def ticket_topics(spark: SparkSession, table_dir: str, k: int = 5, passes: int = 15) -> DataFrame:
    known, cv, model = fitted_topics(spark, written(ticket_docs(spark, table_dir), "ticket-tokens"), k, passes)
    return TP.assign_topics(cv, model, known)


def topic_distribution(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    return TP.topic_distribution(ticket_topics(spark, table_dir, k))


def topic_examples(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    t = tickets(spark, table_dir)
    texts = t.select("number", C.combined_text(available=t.columns).alias("text"))
    return TP.topic_examples(ticket_topics(spark, table_dir, k), texts)
