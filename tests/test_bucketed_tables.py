"""Bucketed tables: small merges, stopped merges and versions; panels kept by adding and taking out."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from servicelens.operators import metrics as M
from servicelens.operators.panels import panel_rows
from servicelens.sources import buckets as B
from servicelens.sources.tables import current_tickets
from servicelens.streaming import panels as SP
from tests.helpers import compare, spark_rows

SCHEMA = "key string, value int"


def latest(df):
    return df.groupBy("key").agg(F.max("value").alias("value"))


def merged(spark, table, rows, **options):
    version = B.newest_version(spark, table, 8)
    return B.merge_rows(spark, version, spark.createDataFrame(rows, SCHEMA), "key", latest, **options)


def content(spark, table):
    return {tuple(r) for r in B.read_version(spark, B.newest_version(spark, table)).collect()}


def test_a_merge_rewrites_only_its_buckets(spark, tmp_path):
    table = str(tmp_path / "t")
    first = merged(spark, table, [(f"k{i}", 1) for i in range(60)])
    second = merged(spark, table, [("k3", 5)])
    assert sum(first.folders[b] != second.folders[b] for b in first.folders) == 1
    assert content(spark, table) == {(f"k{i}", 5 if i == 3 else 1) for i in range(60)}
    assert B.read_version(spark, B.open_version(spark, table, 1)).where("key = 'k3'").first()["value"] == 1


def test_a_stopped_merge_leaves_the_old_version(spark, tmp_path):
    table = str(tmp_path / "t")
    merged(spark, table, [("a", 1), ("b", 1)])

    def stop(_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        merged(spark, table, [("a", 2)], notes=stop)
    assert content(spark, table) == {("a", 1), ("b", 1)}
    merged(spark, table, [("a", 2)])
    assert content(spark, table) == {("a", 2), ("b", 1)}


def test_two_jobs_cannot_publish_the_same_version(spark, tmp_path):
    table = str(tmp_path / "t")
    old = B.newest_version(spark, table, 8)
    merged(spark, table, [("a", 1)])
    with pytest.raises(B.VersionConflict):
        B.merge_rows(spark, old, spark.createDataFrame([("b", 1)], SCHEMA), "key", latest)
    assert content(spark, table) == {("a", 1)}


def test_newest_of_many_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    for number in range(1, 12):
        version = B.merge_rows(spark, B.newest_version(spark, table, 4), spark.createDataFrame([], SCHEMA), "key", latest)
        assert version.number == number == B.newest_version(spark, table).number
    assert B.read_version(spark, version) is None


def test_a_growing_table_has_few_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(B, "PARTS_JOINED", 3)
    parts = []
    for n in range(14):
        parts = B.add_part(spark.createDataFrame([(str(n), n)], SCHEMA), str(tmp_path), "rows", parts)
    assert [level for level, _ in parts] == [2, 1, 0, 0]
    assert {r["value"] for r in B.read_parts(spark, parts).collect()} == set(range(14))
    assert B.read_parts(spark, []) is None


def recomputed(t):
    panels = ("daily_trend", "category_distribution", "country_counts", "priority_state_counts", "weekday_hour_heatmap", "reopens_by_category", "weekly_mttr")
    return panel_rows({name: getattr(M, name)(t) for name in panels})


def test_panels_are_right_after_every_batch(spark, tmp_path):
    pick = random.Random(5)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=pick.randrange(60_000))
    maybe = lambda value: value if pick.random() < 0.85 else None
    rows = []
    for number in range(40):  # made-up tickets in up to four versions
        for version in range(pick.randrange(1, 5)):
            rows.append((
                f"INC{number}", dt.datetime(2024, 3, 1 + version), maybe(moment()), maybe(moment()), maybe(moment()),
                maybe(pick.choice(["Network", " Network", "Access"])), maybe(pick.choice(["FR", "DE"])), maybe(pick.choice(["High", "Low"])), pick.choice(["New", "Closed"]),
            ))
    schema = "number string, updated timestamp_ntz, created timestamp_ntz, resolved timestamp_ntz, last_reopened_at timestamp_ntz, category string, country string, priority string, incident_state string"
    rows += rows[:20]
    pick.shuffle(rows)
    table, seen = str(tmp_path / "panels"), []
    for batch_id, at in enumerate(range(0, len(rows), 35)):
        batch = spark.createDataFrame(rows[at : at + 35], schema)
        seen += rows[at : at + 35]
        SP.update_panels(spark, batch, table, batch_id, buckets=8)
        SP.update_panels(spark, batch, table, batch_id, buckets=8)  # repeated after a stop
        want = recomputed(current_tickets(spark.createDataFrame(seen, schema)))
        assert compare(spark_rows(SP.read_panels(spark, table)), spark_rows(want)) == []
    assert batch_id > 2
