"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

CHECK_INTERVALS_MINUTES = (5, 15, 60)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream, schema taken from the data."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def apply_trigger(writer, interval_minutes: int | None):
    """availableNow when interval is None (process what exists, then stop); else a fixed check interval."""
    if interval_minutes is None:
        return writer.trigger(availableNow=True)
    if interval_minutes not in CHECK_INTERVALS_MINUTES:
        raise ValueError(f"check interval must be one of {CHECK_INTERVALS_MINUTES} minutes")
    return writer.trigger(processingTime=f"{interval_minutes} minutes")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
