"""Results do not depend on input row order or on the number of shuffle partitions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from servicelens.operators import metrics as M
from servicelens.operators import text as TX
from servicelens.plans.text import word_lists
from servicelens.sources.tables import current_tickets, read_table
from servicelens.streaming import snapshot as SN
from tests.helpers import compare, spark_rows

PANELS = [M.kpi_metrics, M.flow_edges, M.category_distribution, M.resolution_box_stats, M.reopens_by_category, M.weekly_mttr]


@pytest.mark.parametrize("panel", PANELS, ids=lambda f: f.__name__)
def test_partitioning_and_order_do_not_matter(spark, sf_dir, panel):
    inc = read_table(spark, sf_dir, "incidents")
    args = ("Network",) if panel is M.resolution_box_stats else ()
    base = spark_rows(panel(current_tickets(inc), *args))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = inc.repartition(13).orderBy(F.rand(7))
        again = spark_rows(panel(current_tickets(shuffled), *args))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert compare(base, again, panel.__name__) == []


def test_bigrams_ignore_partitioning(spark, sf_dir):
    lists = word_lists(spark, sf_dir)
    inc = read_table(spark, sf_dir, "incidents")
    a = spark_rows(TX.bigram_counts(current_tickets(inc), lists))
    b = spark_rows(TX.bigram_counts(current_tickets(inc.repartition(11)), lists))
    assert compare(a, b) == []


def test_batch_upserts_in_any_order_give_the_snapshot(spark, sf_dir):
    inc = read_table(spark, sf_dir, "incidents")
    table = tempfile.mkdtemp(prefix="upsert-") + "/tickets"
    newest_first = [inc.where(F.year("updated") >= 2024), inc.where(F.year("updated") < 2024)]
    for i, part in enumerate(newest_first):
        SN.upsert_batch(spark, part, table, i)
    SN.upsert_batch(spark, newest_first[0], table, 0)  # a repeated batch is not written twice
    got = SN.read_ticket_table(spark, table).drop("resolve_time", "business_resolve_time")
    want = current_tickets(inc).drop("resolve_time", "business_resolve_time")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_each_flow_stage_sums_to_the_complete_tickets(spark, sf_dir):
    t = current_tickets(read_table(spark, sf_dir, "incidents"))
    complete = (
        t.where(F.col("channel").isNotNull() & F.col("priority").isNotNull() & F.col("incident_state").isNotNull())
        .where(F.regexp_replace("category", r"(?U)^\s+|\s+$", "").isNotNull())
        .count()
    )
    sums = {r["stage"]: r["n"] for r in M.flow_edges(t).groupBy("stage").agg(F.sum("tickets").alias("n")).collect()}
    assert sums == {1: complete, 2: complete, 3: complete}
    nodes = M.flow_nodes(t).orderBy("node_id").collect()
    assert [r["node_id"] for r in nodes] == list(range(len(nodes)))
    assert [r["stage"] for r in nodes] == sorted(r["stage"] for r in nodes)
