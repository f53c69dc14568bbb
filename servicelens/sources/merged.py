"""The table that all ticket exports are merged into, with what each upload changed.

The merged tickets are a bucketed table, so an upload rewrites only the buckets of
its tickets. Published with them are the files merged so far and a log of every
ticket before and after each upload, from which uploads can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.sources import exports as EX
from servicelens.sources.buckets import Version, add_part, merge_rows, newest_version, read_parts, read_version, store_beside

FIELDS = tuple(dict(EX.MERGED_COLUMNS))
STATE = ("uploaded_at", *FIELDS)

_FILES = "merge bigint, uploaded_at timestamp_ntz, file_id bigint"


def _merged_files(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.parquet(version.notes["files"]) if "files" in version.notes else spark.createDataFrame([], _FILES)


def _steps(new: DataFrame, stored: DataFrame | None, merge: int) -> DataFrame:
    """Each ticket before and after every upload in `new` (one row per file and ticket), taken one after another."""
    steps = new.withColumn("is_new", F.lit(1))
    if stored is not None:
        known = stored.join(new.select("number").distinct(), "number", "left_semi")
        steps = steps.unionByName(known.withColumns({"is_new": F.lit(0), "file_id": F.lit(None).cast("bigint")}))
    order = Window.partitionBy("number").orderBy("is_new", "uploaded_at", "file_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = steps.select("is_new", "uploaded_at", "file_id", "number", F.struct(*[F.max(c).over(so_far).alias(c) for c in STATE]).alias("after"))
    both = states.withColumn("before", F.lag("after").over(order)).where("is_new = 1")
    return both.select(F.lit(merge).cast("bigint").alias("merge"), "uploaded_at", "file_id", "number", "before", "after")


def merge_uploads(spark: SparkSession, files: DataFrame, table: str) -> Version:
    """Merge the export files that are new to `table`, by upload time, then file_id; returns the table's version.

    Merging a file twice changes nothing, so a job stopped anywhere can simply run
    again. One job at a time may write; a second one fails without changing anything.
    """
    version = newest_version(spark, table)
    merged = _merged_files(spark, version)
    files = files.join(merged.select("file_id"), "file_id", "left_anti")
    if files.isEmpty():
        return version
    new = EX.file_states(EX.accepted_records(EX.parse_csv_files(files)), files).persist()
    number = version.number + 1

    def notes(stored: DataFrame | None) -> dict:
        log = add_part(_steps(new, stored, number), table, "log", version.notes.get("log", []))
        place = F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at")
        seen = merged.unionByName(files.select(F.lit(number).cast("bigint").alias("merge"), place, "file_id"))
        return {"log": log, "files": store_beside(seen, table, "files")}

    after = merge_rows(spark, version, new.drop("file_id"), "number", EX.newest_states, notes)
    new.unpersist()
    return after


def merged_table(spark: SparkSession, version: Version) -> DataFrame:
    """One current row per ticket."""
    states = read_version(spark, version)
    return spark.createDataFrame([], EX.MERGED_SCHEMA) if states is None else EX.merged_tickets(states)


def upload_changes(spark: SparkSession, version: Version) -> DataFrame:
    """Per upload, the tickets it added and the values it changed: file_id, number, field, old_value, new_value."""
    log = read_parts(spark, version.notes.get("log", []))
    if log is None:
        return spark.createDataFrame([], "file_id bigint, number string, field string, old_value string, new_value string")

    def field(name: str, old: str, new: str):
        return F.struct(F.lit(name).alias("field"), F.expr(old).cast("string").alias("old_value"), F.expr(new).cast("string").alias("new_value"))

    fields = F.array(field("number", "if(before is null, null, number)", "number"), *[field(c, f"before.{c}.value", f"after.{c}.value") for c in FIELDS])
    rows = log.select("file_id", "number", F.explode(fields).alias("c")).select("file_id", "number", "c.*")
    return rows.where("not old_value <=> new_value")


def undo_upload(spark: SparkSession, table: str, file_id: int) -> Version:
    """Publish the tickets as they were before an upload, and forget it and all merged after it.

    Those files can then be merged again, with or without the one that did harm.
    """
    version = newest_version(spark, table)
    files = _merged_files(spark, version)
    found = files.where(F.col("file_id") == file_id).first()
    if found is None:
        raise ValueError(f"file {file_id} was not merged into {table}")
    order = F.struct("merge", "uploaded_at", "file_id")
    undone = order >= F.struct(F.lit(found["merge"]).cast("bigint"), F.lit(found["uploaded_at"]).cast("timestamp_ntz"), F.lit(file_id).cast("bigint"))
    log = read_parts(spark, version.notes["log"])
    # Only structs that are not null take part in a minimum, so a missing ticket is wrapped in one.
    past = log.where(undone).groupBy("number").agg(F.min_by(F.struct("before"), order).alias("past")).persist()

    def restore(rows: DataFrame) -> DataFrame:
        left = rows.join(past, "number", "left").where("past is null or past.before is not null")
        return left.select("number", *[F.when(F.col("past").isNull(), F.col(c)).otherwise(F.col("past")["before"][c]).alias(c) for c in STATE])

    notes = {"log": add_part(log.where(~undone), table, "log", []), "files": store_beside(files.where(~undone), table, "files")}
    after = merge_rows(spark, version, past.select("number"), "number", restore, lambda _: notes, only_keys=True)
    past.unpersist()
    return after
