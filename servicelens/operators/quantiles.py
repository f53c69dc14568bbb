"""Exact and approximate per-group quantiles that scale past one task per group.

Spark's exact `percentile` keeps every distinct value of a group in one task's
memory, which breaks when one group (say, one priority) holds a third of all
rows. `exact_group_quantiles` instead range-partitions (group, value) across
many tasks, counts rows per (partition, group), turns those counts into rank
offsets and picks the rows at the needed ranks: two passes over a two-column
projection, no group ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpointed(df: DataFrame) -> DataFrame:
    """Freeze a range-partitioned frame so that both passes see identical partitions."""
    return df.checkpoint(eager=True)


def ranked_within_groups(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows of (group, value) with r, the 0-based rank of value inside its group, and n, the group size."""
    base = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(
        F.col("_g").isNotNull() & F.col("_v").isNotNull()
    )
    s = (
        base.repartitionByRange("_g", "_v")
        .sortWithinPartitions("_g", "_v")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    s = _checkpointed(s)
    seg = s.groupBy("_pid", "_g").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    seg = seg.withColumn(
        "_off", F.sum("_c").over(Window.partitionBy("_g").orderBy("_pid")) - F.col("_c")
    ).withColumn("_n", F.sum("_c").over(Window.partitionBy("_g")))
    return s.join(seg, ["_pid", "_g"]).select(
        F.col("_g").alias(group),
        F.col("_v").alias(value),
        (F.col("_off") + F.col("_mid") - F.col("_m0")).alias("_r"),
        F.col("_n").alias("_n"),
    )


def exact_group_quantiles(df: DataFrame, group: str, value: str, probs: dict) -> DataFrame:
    """Per group: n and, for each name -> p in `probs`, the linear interpolation at p*(n-1)."""
    ranked = ranked_within_groups(df, group, value)
    wanted = F.lit(False)
    for p in probs.values():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        wanted = wanted | (F.col("_r") == F.floor(pos)) | (F.col("_r") == F.ceil(pos))
    picked = ranked.where(wanted)
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs.append(F.max(F.when(F.col("_r") == F.floor(pos), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_r") == F.ceil(pos), F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_frac"))
    out = picked.groupBy(group).agg(*aggs)
    cols = [F.col(group), F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + fr * (hi - lo)).alias(name))
    return out.select(*cols)


def approx_group_quantiles(df: DataFrame, group: str, value: str, probs: dict, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n and approximate quantiles (rank error about 1/accuracy), mergeable sketches."""
    names = list(probs)
    arr = F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy)
    out = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_q")
    )
    return out.select(group, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
