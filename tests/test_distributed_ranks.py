"""Distributed numbering and exact quantiles against single-task references, with a hot group."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from servicelens.operators.numbering import with_global_row_number
from servicelens.operators.quantiles import exact_group_quantiles


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up values: group "hot" holds most rows, spread over many partitions.
    rows = [("hot" if i % 10 else f"g{i % 7}", float((i * 7919) % 1000) / 10.0, i) for i in range(3000)]
    return spark.createDataFrame(rows, "g string, v double, k int").repartition(17)


def test_global_numbering_is_consecutive_and_ordered(spark, skewed):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = with_global_row_number(skewed, [F.col("v").asc(), F.col("k").asc()], "n").select("k", "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = skewed.select("k", F.row_number().over(Window.orderBy("v", "k")).alias("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_exact_quantiles_match_numpy(spark, skewed):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r["g"]: r for r in exact_group_quantiles(skewed, "g", "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    rows = skewed.collect()
    for g in {r["g"] for r in rows}:
        vals = np.array([r["v"] for r in rows if r["g"] == g])
        q = np.quantile(vals, [0.25, 0.5, 0.75])
        assert got[g]["n"] == len(vals)
        assert (got[g]["q1"], got[g]["median"], got[g]["q3"]) == pytest.approx(tuple(q))
