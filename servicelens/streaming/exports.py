"""Ingest export files continuously as they are uploaded.

Each micro-batch of new `export_files` rows is judged and parsed exactly as
the batch ingest does. Its records and its rejected files with their reason
are written beside the table, and both are published together with the number of
the batch. A batch that is repeated after a stop is left out, so each file is
ingested exactly once, and reading the table lists none of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from servicelens.sources import exports as EX
from servicelens.sources.buckets import add_part, newest_version, publish_notes, read_parts
from servicelens.streaming.common import apply_trigger, source_stream


def start_export_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    interval_minutes: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def ingest(batch: DataFrame, batch_id: int) -> None:
        version = newest_version(batch.sparkSession, table_path)
        if version.notes.get("batch", -1) >= batch_id:
            return
        parsed = EX.parse_csv_files(batch).cache()
        verdicts = EX.judged(batch, parsed)
        rejects = verdicts.where(~F.col("accepted")).select("file_id", "file_name", "reason")
        records = EX.standard_rows(EX.accepted_records(parsed))
        notes = {
            "batch": batch_id,
            "records": add_part(records, table_path, "records", version.notes.get("records", [])),
            "rejects": add_part(rejects, table_path, "rejects", version.notes.get("rejects", [])),
        }
        publish_notes(batch.sparkSession, version, notes)
        parsed.unpersist()

    stream = source_stream(spark, source_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, interval_minutes).start()


def read_ingested(spark: SparkSession, table_path: str, kind: str = "records") -> DataFrame:
    """The records of all accepted files, or with kind "rejects" the rejected files and why."""
    rows = read_parts(spark, newest_version(spark, table_path).notes.get(kind, []))
    if rows is None:
        raise ValueError(f"no complete batches in {table_path}")
    return rows
