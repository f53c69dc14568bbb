"""Learned model, topics and embedding similarity: invariants and brute-force checks."""

import os
import tempfile
import tracemalloc
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from servicelens.plans import classification, topics
from servicelens.sources.tables import read_table, tickets


def test_ticket_model_beats_half_on_held_out_tickets(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="model-")
    assert classification.ml_holdout_accuracy(spark, sf_dir, store) >= 0.5
    pred = classification.ml_classify(spark, sf_dir, store)
    r = pred.agg(F.count("*"), F.min("confidence"), F.max("confidence"), F.count_if(F.col("predicted_category").isNull())).first()
    assert r[0] == read_table(spark, sf_dir, "incidents").select("number").distinct().count()
    assert 0 < r[1] <= r[2] <= 1 and r[3] == 0


def test_cascade_gives_every_ticket_one_decision(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="cascade-")
    out = classification.categorize_incidents(spark, sf_dir, store)
    assert out.count() == out.select("number").distinct().count()
    assert {r[0] for r in out.select("classification_method").distinct().collect()} <= {"Keyword", "ML", "LLM", "None"}
    again = classification.categorize_incidents(spark, sf_dir, store)
    assert again.select("fingerprint").first()[0] == out.select("fingerprint").first()[0]


def test_topics_invariants(spark, sf_dir):
    words = topics.lda_topics(spark, sf_dir)
    assert sorted(r[0] for r in words.groupBy("topic").count().select("count").collect()) == [10] * 5
    dist = topics.topic_distribution(spark, sf_dir).collect()
    assert abs(sum(r["share"] for r in dist) - 1.0) < 1e-9
    ex = topics.topic_examples(spark, sf_dir)
    assert ex.groupBy("topic").count().where("count > 3").count() == 0


def _truth(path, eps):
    rows = duckdb.sql(f"select vec_id, embedding from '{path}' where embedding is not null order by vec_id").fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    d = 1 - x @ x.T
    iu = np.triu_indices(len(ids), 1)
    m = d[iu] <= eps
    return ids, set(zip(ids[iu[0][m]].tolist(), ids[iu[1][m]].tolist()))


def test_export_categorisation_is_reused_by_fingerprint(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="exports-")
    first = classification.categorize_exports(spark, sf_dir, store)
    n = first.count()
    assert n == first.select("file_id", "row_no").distinct().count() > 0
    again = classification.categorize_exports(spark, sf_dir, store)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, first.collect()))


def test_shuffled_upload_keeps_each_tickets_category(spark, sf_dir):
    # Made-up uploads of the same two tickets in both orders, beside the given tables.
    folder = tempfile.mkdtemp(prefix="uploads-")
    for name in ("incidents", "keyword_rules", "model_replies"):
        os.symlink(f"{sf_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    head = "Number,Short description,Service offering,Assignment group,Created"
    rows = ["N1,the vpn is down,,,", "N2,zzz,,,"]
    uploads = [(1, "a.csv", "\n".join([head, *rows])), (2, "b.csv", "\n".join([head, *rows[::-1]]))]
    store = tempfile.mkdtemp(prefix="exports-")
    for n in (1, 2):
        path = f"{folder}/export_files.parquet"
        spark.createDataFrame(uploads[:n], "file_id bigint, file_name string, content string").write.mode("overwrite").parquet(path)
        out = classification.categorize_exports(spark, folder, store).collect()
        assert len(out) == 2 * n and len({(r["number"], *r[3:]) for r in out}) == 2
