"""Keep the dashboard's panels current from the ticket stream.

A bucketed table holds what the panels need of every ticket's newest version.
For each micro-batch, the newer versions it brings are put into the panels' cells
and the ones they replace are taken out. Tickets, cells and the number of the
batch are published as one version, so a batch that is repeated after a stop
counts once, and the panels are right after every batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from servicelens.operators.counters import CELL_SCHEMA, TICKET_COLUMNS, changed_cells, panels_of_cells
from servicelens.sources.buckets import BUCKETS, merge_rows, newest_version
from servicelens.sources.tables import current_tickets
from servicelens.streaming.common import apply_trigger, source_stream


def _cells(spark: SparkSession, notes: dict) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(notes["cells"]) if "cells" in notes else spark.createDataFrame([], CELL_SCHEMA)


def update_panels(spark: SparkSession, batch: DataFrame, table: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Bring one batch of ticket versions into the panels kept in folder `table`."""
    version = newest_version(spark, table, buckets)
    if version.notes.get("batch", -1) >= batch_id:
        return
    incoming = current_tickets(batch.select(*TICKET_COLUMNS)).persist()

    def cells(stored: DataFrame | None) -> dict:
        path = f"{table}/cells/{uuid.uuid4().hex}"
        changed_cells(_cells(spark, version.notes), incoming, stored).write.parquet(path)
        return {"cells": path, "batch": batch_id}

    merge_rows(spark, version, incoming, "number", current_tickets, cells)
    incoming.unpersist()


def read_panels(spark: SparkSession, table: str) -> DataFrame:
    """All panels after the last complete batch: panel, label_1, label_2, tickets, value."""
    return panels_of_cells(_cells(spark, newest_version(spark, table).notes))


def start_panels(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    interval_minutes: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def update(batch: DataFrame, batch_id: int) -> None:
        update_panels(batch.sparkSession, batch, table, batch_id)

    stream = source_stream(spark, source_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, interval_minutes).start()
