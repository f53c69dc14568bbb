"""Ingest jobs: exports into the ticket table, fingerprints, CSV download."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.plans.sqlparts import DECISIONS, TICKETS
from servicelens.session import new_run_dir
from servicelens.sources import excel as XL
from servicelens.sources import exports as EX
from servicelens.sources import merged as MG
from servicelens.sources.store import path_exists
from servicelens.sources.tables import decisions, read_table, tickets


def ingest_export_files(spark: SparkSession, files: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Append the records of not-yet-ingested accepted CSV files to `table_path`; log rejects.

    Files already present in the table (by file_id) are skipped, so a rerun
    after a stop neither repeats nor loses a file. Returns the whole table.
    """
    return _ingest(spark, files, EX.parse_csv_files, ".csv", table_path, rejects_path)


def ingest_workbook_files(spark: SparkSession, files: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """ingest_export_files for .xlsx workbooks (content binary). Both can share a table."""
    return _ingest(spark, files, XL.parse_workbooks, ".xlsx", table_path, rejects_path)


def _ingest(
    spark: SparkSession, files: DataFrame, parse: Callable[[DataFrame], DataFrame], suffix: str, table_path: str, rejects_path: str
) -> DataFrame:
    if path_exists(spark, f"{table_path}/_SUCCESS"):  # else a first write was stopped
        done = spark.read.parquet(table_path).select("file_id").distinct()
        files = files.join(done, "file_id", "left_anti")
    if path_exists(spark, f"{rejects_path}/_SUCCESS"):
        files = files.join(spark.read.parquet(rejects_path).select("file_id"), "file_id", "left_anti")
    parsed = parse(files).cache()
    verdicts = EX.judged(files, parsed, suffix)
    verdicts.where(~F.col("accepted")).select("file_id", "file_name", "reason").write.mode("append").parquet(rejects_path)
    records = EX.accepted_records(parsed)
    names = EX.export_header_names(records)
    if names:
        EX.ticket_rows(records, names).write.mode("append").parquet(table_path)
    parsed.unpersist()
    if not path_exists(spark, f"{table_path}/_SUCCESS"):  # nothing accepted yet
        return spark.createDataFrame([], "file_id bigint, row_no bigint")
    return spark.read.option("mergeSchema", True).parquet(table_path)  # exports differ in their columns


def ingest_workbooks(spark: SparkSession, files: DataFrame, run_dir: str | None = None) -> DataFrame:
    """The standard ticket columns of uploaded workbooks (file_id, file_name, content)."""
    run = run_dir or new_run_dir(spark, "ingest-workbooks")
    return standard_view(ingest_workbook_files(spark, files, f"{run}/tickets", f"{run}/rejects"))


def merge_export_files(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Merge uploads that are new to the table kept in folder `table`; returns its tickets."""
    return MG.merged_table(spark, MG.merge_uploads(spark, files, table))


def merge_exports(spark: SparkSession, table_dir: str, table: str | None = None) -> DataFrame:
    """One current row per ticket over all uploaded exports."""
    return merge_export_files(spark, read_table(spark, table_dir, "export_files"), table or new_run_dir(spark, "merged-exports"))


def upload_changes(spark: SparkSession, table_dir: str, table: str | None = None) -> DataFrame:
    """Merge all uploaded exports; returns which tickets each added and which values it changed."""
    files = read_table(spark, table_dir, "export_files")
    return MG.upload_changes(spark, MG.merge_uploads(spark, files, table or new_run_dir(spark, "merged-exports")))


def export_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return EX.quality_report(read_table(spark, table_dir, "export_files"))


def ingest_exports(spark: SparkSession, table_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "ingest-exports")
    files = read_table(spark, table_dir, "export_files")
    table = ingest_export_files(spark, files, f"{run}/tickets", f"{run}/rejects")
    return standard_view(table)


def standard_view(table: DataFrame) -> DataFrame:
    """The standard ticket columns of an ingested table; columns no export carried are null."""
    present = set(table.columns)
    cols = []
    for c, header in EX.INGEST_COLUMNS:
        kind = "timestamp_ntz" if header in EX.TIMESTAMP_HEADERS else "string"
        cols.append((F.col(c) if c in present else F.lit(None)).cast(kind).alias(c))
    return table.select("file_id", "row_no", *cols)


def export_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    files = read_table(spark, table_dir, "export_files")
    return EX.file_fingerprints(EX.accepted_records(EX.parse_csv_files(files)))


def write_tickets_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header line, RFC 4180 quoting (inner quotes doubled), no index column."""
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_tickets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written ticket CSV back with every column as text."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def export_tickets_csv(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    out = path or f"{new_run_dir(spark, 'ticket-csv')}/tickets"
    write_tickets_csv(tickets(spark, table_dir), out)
    back = read_tickets_csv(spark, out)
    return back.select("number", "short_description", "work_notes", "created", "made_sla")


def export_categorized_csv(
    spark: SparkSession, table_dir: str, path: str | None = None, categorised: DataFrame | None = None
) -> DataFrame:
    """Write all tickets with their assigned category, method and confidence as CSV, and read them back.

    The decisions are the current ones of the triage log or, if given, those of a stored
    result of categorize_incidents. Tickets without one have nulls.
    """
    out = path or f"{new_run_dir(spark, 'categorized-csv')}/tickets"
    decided = decisions(spark, table_dir) if categorised is None else categorised
    decided = decided.select("number", "predicted_category", "classification_method", "confidence")
    write_tickets_csv(tickets(spark, table_dir).join(decided, "number", "left"), out)
    return read_tickets_csv(spark, out).select(
        "number", "short_description", "category", "predicted_category", "classification_method", F.col("confidence").cast("double")
    )


# ------------------------------------------------------------------ equivalent SQL

EXPORT_CATEGORIZED_CSV_SQL = f"""
WITH {TICKETS}, {DECISIONS}
SELECT t.number, nullif(t.short_description, '') AS short_description, nullif(t.category, '') AS category,
       nullif(d.predicted_category, '') AS predicted_category, nullif(d.classification_method, '') AS classification_method, d.confidence
FROM t LEFT JOIN d ON t.number = d.number
"""
