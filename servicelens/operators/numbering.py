"""Consecutive row numbers over a global order without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the frame is range-sorted across tasks, each task numbers its own rows,
and per-partition counts (one row per partition) become offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.operators.quantiles import _checkpointed


def with_global_row_number(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Add `name` = 1, 2, ... following `order` (which must be a total order)."""
    s = df.sort(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    s = _checkpointed(s)
    seg = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    seg = seg.withColumn("_off", F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c"))
    # One row per partition.
    out = s.join(F.broadcast(seg.select("_pid", "_off", "_m0")), "_pid").withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_off", "_m0")
