"""Uploaded ticket exports: CSV text files (and workbooks, see `excel`) into ticket rows.

An export is one row of `export_files` (file_id, file_name, uploaded_at,
source, content). A multi-line CSV file cannot be split, so parsing scales
with the number of files: each file is tokenised once on an executor
(Python's csv module inside mapInArrow, RFC 4180 quoting, \\n or \\r\\n line
ends, byte-order mark dropped). Everything else (acceptance rules, column
selection, timestamp parsing, fingerprints) is Spark SQL on the tokenised
records.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servicelens.functions import columns as C
from servicelens.operators.fingerprint import fingerprint_column, multiset_aggs
from servicelens.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

REQUIRED_HEADERS = ("Short description", "Service offering", "Assignment group", "Created")
#: The csv module's own default would reject long work notes.
_LONGEST_FIELD = 2**31 - 1
TIMESTAMP_HEADERS = ("Created", "Opened", "Resolved", "Closed", "Last reopened at", "Updated")

PARSED_SCHEMA = "file_id bigint, header array<string>, records array<array<string>>, error string"


def snake_case(name: str) -> str:
    """Export header to engine column name: 'Short description' -> 'short_description'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def tokenize_csv(content: str, delimiter: str = ",") -> tuple[list[str], list[list[str | None]]]:
    """Header names and data records of one CSV text; empty cells become None.

    A record has at least as many cells as the header; cells beyond it are kept.
    """
    csv.field_size_limit(_LONGEST_FIELD)
    if content.startswith("\ufeff"):
        content = content[1:]
    rows = csv.reader(io.StringIO(content, newline=""), delimiter=delimiter)
    header = next(rows, None) or []
    width = len(header)
    records = []
    for r in rows:
        if not r:
            continue  # blank line
        cells = [c if c != "" else None for c in r]
        cells += [None] * (width - len(cells))
        records.append(cells)
    return header, records


def read_each(read: Callable[..., tuple[list, list]], unreadable: type[Exception], reason: Callable[[Exception], str] = str) -> Callable:
    """A function for mapInArrow that applies `read` to each row's content.

    Every file is handed on before the next is read, so a task holds the records of one file only.
    """
    schema = to_arrow_schema(StructType.fromDDL(PARSED_SCHEMA))

    def run(batches):
        for batch in batches:
            for fid, content in zip(batch.column("file_id"), batch.column("content")):
                try:
                    (header, records), error = read(content.as_py()), None
                except unreadable as e:
                    header, records, error = [], [], reason(e)
                row = {"file_id": fid.as_py(), "header": header, "records": records, "error": error}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    return run


def is_csv_name(name: Column) -> Column:
    return F.coalesce(F.lower(name).endswith(".csv"), F.lit(False))


def parse_csv_files(files: DataFrame, delimiter: str = ",") -> DataFrame:
    """(file_id, header, records) for every file with a .csv name and non-null content."""
    candidates = files.where(is_csv_name(F.col("file_name")) & F.col("content").isNotNull()).select("file_id", "content")
    return candidates.mapInArrow(read_each(partial(tokenize_csv, delimiter=delimiter), csv.Error), PARSED_SCHEMA)


def judged(files: DataFrame, parsed: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Every file with accepted (bool) and reason (null when accepted)."""
    p = parsed.select("file_id", "header", "error", F.size("records").alias("records"))
    return _with_verdict(_without_content(files).join(p, "file_id", "left"), suffix).select(
        "file_id", "file_name", "accepted", "reason"
    )


def _without_content(files: DataFrame) -> DataFrame:
    return files.select("file_id", "file_name", F.col("content").isNull().alias("no_content"))


def missing_columns() -> Column:
    """The required headers that `header` lacks, in their usual order."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.array_except(required, F.coalesce(F.col("header"), F.array().cast("array<string>")))


def _with_verdict(files: DataFrame, suffix: str) -> DataFrame:
    """Add accepted and reason to (file_name, no_content, header, error, records)."""
    reason = (
        F.when(~F.coalesce(F.lower("file_name").endswith(suffix), F.lit(False)), F.lit("unsupported file type"))
        .when(F.col("no_content"), F.lit("no content"))
        .when(F.col("error").isNotNull(), F.concat(F.lit("unreadable: "), F.col("error")))
        .when(F.size(missing_columns()) > 0, F.concat(F.lit("missing required columns: "), F.array_join(missing_columns(), ", ")))
        .when(F.coalesce(F.col("records"), F.lit(0)) == 0, F.lit("no data rows"))
    )
    return files.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def quality_report(files: DataFrame) -> DataFrame:
    """Per uploaded file: whether it is accepted, why not, and what in it could not be read.

    Files without a .csv name or content have null counts.
    """
    rows = parse_csv_files(files).select("file_id", "header", "error", F.explode_outer("records").alias("cells"))
    unread = [F.when(cell(h).isNotNull() & typed_value(h).isNull(), 1).otherwise(0) for h in ("Created", "Resolved")]
    found = rows.groupBy("file_id").agg(
        F.first("header").alias("header"),
        F.first("error").alias("error"),
        F.count("cells").alias("records"),
        F.count_if(F.size("cells") > F.size("header")).alias("wide_records"),
        F.sum(unread[0] + unread[1]).alias("unread_times"),
    )
    judged_files = _with_verdict(_without_content(files).join(found, "file_id", "left"), ".csv")
    return judged_files.select(
        "file_id", "accepted", "reason", F.when(F.col("header").isNotNull(), missing_columns()).alias("missing_columns"),
        "records", "wide_records", "unread_times",
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """(file_id, header, row_no, cells) for every data record of an accepted file."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    ok = parsed.where((F.size(F.array_except(required, F.col("header"))) == 0) & (F.size("records") > 0))
    return ok.select("file_id", "header", F.posexplode("records").alias("_pos", "cells")).select(
        "file_id", "header", (F.col("_pos") + 1).cast("bigint").alias("row_no"), "cells"
    )


def cell(name: str) -> Column:
    """The cell under header `name` (first occurrence), null when the column is absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def typed_value(name: str) -> Column:
    is_time = snake_case(name) in {snake_case(h) for h in TIMESTAMP_HEADERS}
    return C.parse_timestamp(cell(name)) if is_time else cell(name)


def export_header_names(records: DataFrame) -> list[str]:
    """Distinct header names over accepted files; the written table has a column for each."""
    rows = records.select(F.explode(F.array_distinct("header")).alias("h")).distinct().collect()
    return sorted(r["h"] for r in rows)


def ticket_rows(records: DataFrame, names: list[str]) -> DataFrame:
    """All export columns under snake_case names (timestamps typed), keyed by (file_id, row_no).

    Only the exact names of the standard columns fill these. A header that is another
    spelling of one, such as PRIORITY, gets a column of its own, `other_priority`. Further
    spellings of one name share a column. `unnamed_cells` holds what a record has beyond its header.
    """
    usual = {h for _, h in INGEST_COLUMNS} | set(TIMESTAMP_HEADERS)
    taken = {snake_case(h) for h in usual} | {"file_id", "row_no", "unnamed_cells"}
    spellings: dict[str, list[str]] = {}
    for n in sorted(names):
        own = snake_case(n)
        spellings.setdefault(f"other_{own}" if n not in usual and own in taken else own, []).append(n)
    cols = [F.coalesce(*map(typed_value, own)).alias(s) for s, own in spellings.items() if s]
    width = F.size("header")
    unnamed = F.when(F.size("cells") > width, F.slice("cells", width + 1, F.size("cells") - width))
    return records.select("file_id", "row_no", *cols, unnamed.alias("unnamed_cells"))


INGEST_COLUMNS = (
    ("number", "Number"),
    ("short_description", "Short description"),
    ("service_offering", "Service offering"),
    ("assignment_group", "Assignment group"),
    ("priority", "Priority"),
    ("created", "Created"),
    ("resolved", "Resolved"),
)


def standard_rows(records: DataFrame) -> DataFrame:
    """The standard ticket columns of every accepted record (absent columns give null)."""
    return records.select("file_id", "row_no", *[typed_value(h).alias(c) for c, h in INGEST_COLUMNS])


#: Ticket columns that uploads can update.
MERGED_COLUMNS = tuple((c, h) for c, h in INGEST_COLUMNS if c != "number")


MERGED_SCHEMA = "number string, short_description string, service_offering string, assignment_group string, priority string, created timestamp_ntz, resolved timestamp_ntz, uploaded_at timestamp_ntz"


def file_states(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and ticket number, each column's last value with its place (upload time, file, row).

    Only files that have a column give it a value, so an upload without the column leaves it
    alone, and one with an empty cell empties it.
    """
    placed = records.join(files.select("file_id", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at")), "file_id")
    place = ("uploaded_at", "file_id", "row_no")
    states = [
        F.when(F.array_contains("header", h), F.struct(*place, typed_value(h).alias("value"))).alias(c) for c, h in MERGED_COLUMNS
    ]
    rows = placed.select("file_id", cell("Number").alias("number"), "uploaded_at", *states).where("number is not null")
    return newest_states(rows, "file_id", "number")


def newest_states(states: DataFrame, *keys: str) -> DataFrame:
    """Merge states of any number of uploads, by ticket number. Their order and repeats make no difference."""
    return states.groupBy(*(keys or ("number",))).agg(*[F.max(c).alias(c) for c in ("uploaded_at", *dict(MERGED_COLUMNS))])


def merged_tickets(states: DataFrame) -> DataFrame:
    return states.select("number", *[F.col(c)["value"].alias(c) for c in dict(MERGED_COLUMNS)], "uploaded_at")


def file_fingerprints(records: DataFrame) -> DataFrame:
    """Per accepted file: record count, order-insensitive fingerprint and the first file with it."""
    # Hashing skips nulls, so an empty cell gets a text that no other cell has.
    cells = F.transform("cells", lambda x: F.coalesce(F.concat(F.lit("="), F.regexp_replace(x, "\r\n", "\n")), F.lit("")))
    per = records.groupBy("file_id").agg(F.first("header").alias("header"), *multiset_aggs([cells]))
    fp = per.select(
        "file_id",
        F.col("_rows").cast("bigint").alias("n_rows"),
        fingerprint_column(F.to_json("header")).alias("fingerprint"),
    )
    first = fp.groupBy("fingerprint").agg(F.min("file_id").alias("first_file_id"))
    return fp.join(first, "fingerprint").select("file_id", "n_rows", "fingerprint", "first_file_id")


def read_export(content: str | None, file_name: str, delimiter: str = ",") -> tuple[list[str], list[list[str | None]]]:
    """Validate and tokenise one export on the driver (interactive use); raises on unusable files."""
    if not file_name.lower().endswith(".csv"):
        raise ValueError(f"unsupported file type: {file_name}")
    if content is None:
        raise ValueError(f"no content: {file_name}")
    header, records = tokenize_csv(content, delimiter)
    missing = [h for h in REQUIRED_HEADERS if h not in header]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    if not records:
        raise ValueError("no data rows")
    return header, records


def require_columns(df: DataFrame, required=REQUIRED_HEADERS) -> DataFrame:
    """Reject an empty ticket frame or one missing a required column (snake_case names), naming them."""
    names = [snake_case(h) for h in required]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    if df.isEmpty():
        raise ValueError("no data rows")
    return df
