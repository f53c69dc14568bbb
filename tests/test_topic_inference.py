"""Topics are inferred for many tickets at once, in few updates, as updates one by one would find them."""

import numpy as np
import pyarrow as pa
import pytest

from servicelens.operators import inference
from servicelens.operators import topics as TP

PRIOR = np.full(3, 1 / 3)


def made_up_tickets(rng, tickets):
    """Made-up counts of 60 words; words 0, 3, 6... are mostly of the first topic, and so on."""
    rows = []
    for n in range(tickets):
        words = np.unique(np.where(rng.random(20) < 0.8, rng.integers(0, 20, 20) * 3 + n % 3, rng.integers(0, 60, 20))[: n % 21])
        rows.append({"indices": words.tolist(), "values": rng.integers(1, 4, len(words)).astype(float).tolist()})
    return pa.array(rows, pa.struct([("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))


def one_by_one(ticket, chances):
    words, counts = ticket["indices"], np.array(ticket["values"])
    weights = np.ones(3)
    before = np.zeros(3)
    while np.abs(weights - before).max() > 1e-7:
        before, shares = weights, np.exp(inference.digamma(weights))
        weights = PRIOR + shares * ((counts / (chances[words] @ shares)) @ chances[words])
    return weights / weights.sum()


def test_shares_equal_those_of_single_updates(monkeypatch):
    rng = np.random.default_rng(3)
    chances = np.where(np.arange(60)[:, None] % 3 == np.arange(3), 0.04, 0.01)
    tickets = made_up_tickets(rng, 210).slice(5)  # a slice keeps the offsets of the whole
    calls = []
    digamma = inference.digamma
    monkeypatch.setattr(inference, "digamma", lambda x: calls.append(len(x)) or digamma(x))
    found = inference.assigned(tickets, chances, PRIOR)
    assert sum(calls) < 25 * len(tickets)
    monkeypatch.undo()
    for ticket, shares in zip(tickets.to_pylist(), found):
        assert shares == pytest.approx(one_by_one(ticket, chances) if ticket["indices"] else np.zeros(3), abs=0.01)


def test_every_pass_takes_each_ticket_once(spark):
    docs = spark.createDataFrame([(f"N{n}", ["disk", "full"] if n % 2 else ["mail"]) for n in range(50)], "number string, tokens array<string>")
    cv, model = TP.fit_topics(docs, TP.vocabulary(docs), k=2, passes=3)
    tickets = cv.transform(docs).select("features")
    spoken, _, count = TP._tally(tickets, model)
    assert count == 50
    assert dict(zip(cv.vocabulary, spoken.sum(1))) == pytest.approx({"disk": 25, "full": 25, "mail": 25})


def test_digamma_and_trigamma():
    assert inference.digamma(np.array([1.0, 0.5])) == pytest.approx([-0.5772156649, -1.9635100260])
    assert inference.trigamma(np.array([1.0, 0.5])) == pytest.approx([np.pi**2 / 6, np.pi**2 / 2])


def test_saved_topics_are_read_back(spark, tmp_path):
    model = TP.TopicModel(np.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]), np.array([0.2, 0.4]))
    model.save(spark, str(tmp_path / "topics"))
    read = TP.TopicModel.load(spark, str(tmp_path / "topics"))
    assert read.weights.tolist() == model.weights.tolist() and read.prior.tolist() == model.prior.tolist()


def test_words_are_counted_once_for_fit_and_assignment(spark):
    docs = spark.createDataFrame([(f"N{n}", ["disk", "full"] if n % 2 else ["mail"]) for n in range(20)], "number string, tokens array<string>")
    words = TP.vocabulary(docs)
    counted = TP.word_counts(words).transform(docs)
    _, model = TP.fit_topics(counted, words, k=2, passes=2)
    topics = TP.assign_topics(None, model, counted).collect()  # nothing is left to count
    assert len(topics) == 20 and all(r["topic"] in (1, 2) for r in topics)
