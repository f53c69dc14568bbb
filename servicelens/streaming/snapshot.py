"""Keep the current-version ticket table up to date from the ticket stream.

Each micro-batch is reduced to its newest version per number and merged into a
bucketed table, where the newest version per number stays. An older version that
arrives late never replaces a newer one, repeats collapse, and the result equals
one snapshot over all rows. The batch's number is published with the rows, so a
batch that is repeated after a stop changes nothing. No state store grows with
the number of tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from servicelens.sources.buckets import BUCKETS, merge_rows, newest_version, read_version
from servicelens.sources.tables import current_tickets
from servicelens.streaming.common import apply_trigger, source_stream


def read_ticket_table(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_version(spark, newest_version(spark, table_path))
    if rows is None:
        raise ValueError(f"no tickets in {table_path}")
    return rows


def upsert_batch(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Upsert one batch of ticket versions into the table by number.

    Safe to repeat: a batch whose id is not greater than the last one's is left out.
    Batch jobs call this with their own increasing ids; the stream uses its
    micro-batch ids.
    """
    version = newest_version(spark, table_path, buckets)
    if version.notes.get("batch", -1) >= batch_id:
        return
    incoming = current_tickets(batch).persist()
    merge_rows(spark, version, incoming, "number", current_tickets, lambda _: {"batch": batch_id})
    incoming.unpersist()


def start_ticket_snapshot(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    interval_minutes: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch, table_path, batch_id)

    stream = source_stream(spark, source_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, interval_minutes).start()
