"""Table access and the "current version" views every job starts from.

Exports hold several versions of a ticket (and exact repeats); triage and
change logs hold several decisions per key. Each current view keeps, per key,
the row with the greatest version column. It is one hash shuffle on the key
(row_number over a key-partitioned window, which Spark turns into a
partial/final WindowGroupLimit) and keeps every column, so Catalyst prunes
the columns a downstream aggregate does not read down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<table_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(table_dir, name))


def latest_by(df: DataFrame, key, order) -> DataFrame:
    """Per key, the row with the greatest `order` columns (compared in order)."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in orders])
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_tickets(incidents: DataFrame) -> DataFrame:
    """One row per ticket number: the version with the greatest `updated`."""
    return latest_by(incidents, "number", "updated")


def current_decisions(triage_log: DataFrame) -> DataFrame:
    """One categorisation decision per ticket: latest triaged_at, then greatest triage_id."""
    return latest_by(triage_log, "number", ["triaged_at", "triage_id"])


def current_changes(change_requests: DataFrame) -> DataFrame:
    """One row per change_id: the version with the greatest `updated`."""
    return latest_by(change_requests, "change_id", "updated")


def latest_replies(model_replies: DataFrame, kind: str, ok_only: bool) -> DataFrame:
    """Per subject, the newest logged model reply of one kind (received_at, then reply_id)."""
    r = model_replies.where(F.col("kind") == kind)
    if ok_only:
        r = r.where((F.col("status") == "ok") & F.col("reply").isNotNull())
    return latest_by(r, "subject", ["received_at", "reply_id"])


def with_assigned_category(t: DataFrame, categorised: DataFrame) -> DataFrame:
    """Tickets with the category that automatic categorisation gave them in place of the agents'.

    `categorised` has one row per number with a predicted_category; tickets without one have no category.
    """
    assigned = categorised.select("number", F.col("predicted_category").alias("category"))
    return t.drop("category").join(assigned, "number", "left").select(t.columns)


def tickets(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    """Current tickets, with their assigned categories if `categorised` is given."""
    t = current_tickets(read_table(spark, table_dir, "incidents"))
    return t if categorised is None else with_assigned_category(t, categorised)


def decisions(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_decisions(read_table(spark, table_dir, "triage_log"))


def changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_changes(read_table(spark, table_dir, "change_requests"))
