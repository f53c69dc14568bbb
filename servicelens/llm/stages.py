"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from servicelens.session import new_run_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below spark.checkpoint.dir and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of earlier steps, and Spark knows the true
    size when it picks a join.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
