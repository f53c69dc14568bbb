"""Jobs that ask a language model. All tickets and the models here are made up for the tests."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from servicelens.operators import classify as CL
from servicelens.operators import recurring as RC
from servicelens.operators.prompts import _file_system, _ledger_call, complete_prompts
from servicelens.plans import classification, recurring

TEXTS = "number string, short_description string, service_offering string, assignment_group string"


def _counting_model(folder):
    """A model that leaves a file per call."""

    def model(prompt):
        with open(tempfile.mkstemp(dir=folder)[1], "w") as f:
            f.write(prompt)
        return " Network "

    return model


def test_a_repeated_job_does_not_ask_again(spark):
    calls, ledger = tempfile.mkdtemp(), tempfile.mkdtemp()
    prompts = spark.createDataFrame([("a",), ("b",), ("a",)], "prompt string")
    for _ in range(2):
        got = complete_prompts(prompts, _counting_model(calls), ledger=f"file://{ledger}").collect()
        assert [r["reply"] for r in got] == [" Network "] * 3
    assert len(os.listdir(calls)) == 2


def test_two_copies_of_a_task_call_once():
    calls, ledger = tempfile.mkdtemp(), tempfile.mkdtemp()
    ask = [_ledger_call(_counting_model(calls), ledger, 2.0) for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        for i in range(20):
            assert list(pool.map(lambda a: a(f"prompt {i}"), ask)) == [" Network "] * 2
    assert len(os.listdir(calls)) == 20


def test_cloud_addresses_of_hadoop_are_understood():
    assert _file_system("file:/x/y")[1] == _file_system("/x/y")[1] == _file_system("file:///x/y")[1] == "/x/y"
    assert _file_system("s3a://bucket/x?region=eu-west-1")[1] == "bucket/x"


def test_only_undecided_tickets_are_asked_once_per_masked_text(spark):
    t = spark.createDataFrame(
        [("1", "vpn down", None, None), ("2", "odd 10.0.0.1", None, "g"), ("3", "odd 10.0.0.2", None, "g"), ("4", "odd", None, "g"),
         ("5", "odd", None, "g"), ("6", None, None, None)], TEXTS,
    )
    rules = spark.createDataFrame([("Network", "vpn", 1)], "category string, keyword string, weight int")
    log = spark.createDataFrame(
        [("2", "ML", float("nan")), ("3", "ML", 0.5), ("4", "LLM", None), ("5", "ML", 0.6)],
        "number string, classification_method string, confidence double",
    )
    left = CL.undecided(t, rules, log)
    groups = CL.masked_groups(left)
    assert {(r[0], r[2], r["tickets"]) for r in groups.collect()} == {("odd XXX.XXX.XXX.XXX", "g", 2), (None, None, 1)}
    judged = CL.judged_replies(groups.withColumn("reply", F.when(F.col("tickets") == 2, " Network ")))
    got = {tuple(r) for r in CL.answers_by_ticket(left, judged).collect()}
    assert got == {("2", "Network", 0.85, "LLM"), ("3", "Network", 0.85, "LLM"), ("6", "Other", 0.5, "LLM")}


def test_summaries_cover_every_recurring_ticket(spark, sf_dir):
    calls, ledger = tempfile.mkdtemp(), tempfile.mkdtemp()
    out = recurring.recurring_summaries(spark, sf_dir, _counting_model(calls), ledger).collect()
    sizes = {r["cluster"]: r["occurrences"] for r in recurring.keyword_clusters(spark, sf_dir).collect()}
    for cluster, size in sizes.items():
        own = sorted(r["batch_no"] for r in out if r["cluster"] == cluster)
        assert own == list(range(1, len(own) + 1)) and sum(r["tickets"] for r in out if r["cluster"] == cluster) == size
    first = {r["cluster"]: r["prompt"] for r in out if r["batch_no"] == 1}
    assert first == {r["cluster"]: r["prompt"] for r in recurring.recurring_digest(spark, sf_dir).collect()}
    assert {r["summary"] for r in out} == {" Network "} and len(os.listdir(calls)) == len({r["prompt"] for r in out})


def test_batches_are_cut_by_number(spark):
    t = spark.createDataFrame([(f"{i}", "network", None, None) for i in (3, 1, 2)] + [("9", "mail", None, None)], TEXTS)
    t = t.withColumns({"category": F.lit(None).cast("string"), "priority": F.col("number")})
    got = {(r["cluster"], r["batch_no"]): (r["tickets"], r["prompt"]) for r in RC.recurring_batches(t, 2).collect()}
    line = "Description: network | Category: N/A | Group: N/A | Priority: "
    assert got == {("network_connectivity", 1): (2, f"{line}1\n{line}2"), ("network_connectivity", 2): (1, f"{line}3")}


def test_cascade_asks_the_model_for_open_tickets(spark, sf_dir):
    store = tempfile.mkdtemp()
    before = classification.categorize_incidents(spark, sf_dir, store)
    after = classification.categorize_incidents(spark, sf_dir, store, _counting_model(tempfile.mkdtemp()), tempfile.mkdtemp())
    open_ = before.where("classification_method = 'None'").count()
    assert after.count() == before.count() and after.where("classification_method = 'None'").count() == 0
    assert after.where("classification_method = 'LLM'").count() == before.where("classification_method = 'LLM'").count() + open_
