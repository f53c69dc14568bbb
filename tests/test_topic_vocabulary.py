"""The topic model's vocabulary stays bounded, and its topics still show real words."""

import random
from types import SimpleNamespace

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from servicelens.operators import topics as TP


def test_planted_topics_among_many_rare_terms(spark):
    pick = random.Random(4)
    themes = [[f"{name}{i}" for i in range(8)] for name in ("mail", "disk", "login")]  # made-up terms
    docs = []
    for n in range(600):
        rare = [f"rare{pick.randrange(2_000)}" for _ in range(2)]
        docs.append((f"N{n:03}", [pick.choice(themes[n % 3]) for _ in range(12)] + rare))
    docs.append(("N999", []))
    frame = spark.createDataFrame(docs, "number string, tokens array<string>")
    words = TP.vocabulary(frame, own=24, shared=10).cache()
    rows = words.collect()
    terms = {t for _, tokens in docs for t in set(tokens)}
    held = {t for t in terms if sum(t in tokens for _, tokens in docs) >= 2}
    assert {r["term"] for r in rows} == held and len(held) > 100
    assert len({r["word"] for r in rows}) <= 34 and {r["word"] for r in rows} <= held
    assert all(r["term"] == r["word"] for r in rows if not r["term"].startswith("rare"))

    known = TP.with_known_words(frame, words).cache()
    assert known.count() == len(docs) and known.where("number = 'N999' and size(tokens) = 0").count() == 1
    cv, lda = TP.fit_topics(known, words, k=3, passes=30)
    shown = {}
    for r in TP.topic_words(cv, lda, 6).collect():
        shown.setdefault(r["topic"], set()).add(r["word"].rstrip("0123456789"))
    assert sorted(map(sorted, shown.values())) == [["disk"], ["login"], ["mail"]]
    topic = {r["number"]: r["topic"] for r in TP.assign_topics(cv, lda, known).collect()}
    assert topic["N999"] is None
    assert len({(n % 3, topic[f"N{n:03}"]) for n in range(600)}) == 3


def test_no_terms(spark):
    frame = spark.createDataFrame([("A", [])], "number string, tokens array<string>")
    assert TP.vocabulary(frame).collect() == []


def counted_model(spark):
    """A made-up model that counts how often it infers a ticket's topics."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf(VectorUDT())
    def infer(tokens):
        calls.add(1)
        return Vectors.dense([0.2, 0.8] if "disk" in tokens else [0.7, 0.3])

    words = SimpleNamespace(transform=lambda docs: docs.withColumn("features", F.col("tokens")))
    model = SimpleNamespace(transform=lambda docs: docs.withColumn("topicDistribution", infer("features")))
    return calls, words, model


def test_topics_are_inferred_once_for_each_ticket(spark):
    calls, words, model = counted_model(spark)
    docs = spark.createDataFrame([(f"N{n}", ["disk" if n % 4 else "mail"]) for n in range(40)], "number string, tokens array<string>")
    shares = TP.topic_distribution(TP.assign_topics(words, model, docs)).collect()
    assert {(r["topic"], r["tickets"], r["share"]) for r in shares} == {(1, 10, 0.25), (2, 30, 0.75)}
    assert calls.value == 40


def test_examples_infer_topics_once_for_each_ticket(spark):
    calls, words, model = counted_model(spark)
    docs = spark.createDataFrame([(f"N{n}", ["disk" if n % 4 else "mail"]) for n in range(8)], "number string, tokens array<string>")
    texts = docs.select("number", F.concat(F.lit("text "), "number").alias("text"))
    found = TP.topic_examples(TP.assign_topics(words, model, docs), texts, per_topic=2).collect()
    assert {tuple(r) for r in found} == {(1, 1, "N0", "text N0"), (1, 2, "N4", "text N4"), (2, 1, "N1", "text N1"), (2, 2, "N2", "text N2")}
    assert calls.value == 8
