"""Raise each critical or high priority ticket once as it arrives on the ticket stream.

The stream is deduplicated by ticket number for as long as it lives, restarts
included. Alerts go to a Parquet file sink, whose commit log makes each
micro-batch appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from servicelens.functions.columns import high_priority
from servicelens.streaming.common import apply_trigger, source_stream

ALERT_COLUMNS = ("number", "priority", "opened", "short_description")


def priority_alert_stream(stream: DataFrame) -> DataFrame:
    """The first matching row of each ticket number.

    Every alerted number stays in the stream's state, because a later version of a ticket may
    have any `opened`. For many alerts use the RocksDB state store, which keeps them on disk.
    """
    matched = stream.where(high_priority("priority") & F.col("opened").isNotNull())
    return matched.select(*ALERT_COLUMNS).dropDuplicates(["number"])


def start_priority_alerts(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint: str,
    interval_minutes: int | None = 5,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    alerts = priority_alert_stream(source_stream(spark, source_path, max_files_per_trigger))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return apply_trigger(writer.option("path", sink_path), interval_minutes).start()


def read_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*ALERT_COLUMNS)
