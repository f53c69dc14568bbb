"""Export ingest, fingerprints, CSV download and workbook parsing."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from servicelens.operators.fingerprint import frame_fingerprint
from servicelens.plans import dashboard, ingest
from servicelens.sources import excel as XL
from servicelens.sources import exports as EX
from servicelens.sources.tables import read_table
from servicelens.streaming import exports as SX
from servicelens.streaming.common import run_to_end


def test_rerun_skips_files_already_written(spark, sf_dir):
    run = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.ingest_exports(spark, sf_dir, run).count()
    second = ingest.ingest_exports(spark, sf_dir, run).count()
    assert first == second > 0


def test_rejects_carry_reasons(spark):
    # Made-up uploads: one good file, one missing a column, one header-only, one spreadsheet, one text file.
    good = "﻿Short description,Service offering,Assignment group,Created,Priority\r\n\"a, \"\"b\"\"\",S,G,05-01-2023 10:43,1\r\n"
    files = spark.createDataFrame(
        [
            (1, "x.CSV", good),
            (2, "y.csv", "Short description,Service offering,Assignment group,Created \na,b,c,d\n"),
            (3, "z.csv", "Short description,Service offering,Assignment group,Created\n"),
            (4, "w.xlsx", None),
            (5, "v.txt", good),
        ],
        "file_id bigint, file_name string, content string",
    )
    parsed = EX.parse_csv_files(files)
    v = {r["file_id"]: r["reason"] for r in EX.judged(files, parsed).collect()}
    assert v[1] is None and v[2] == "missing required columns: Created" and v[3] == "no data rows"
    assert v[4] == "unsupported file type" and v[5] == "unsupported file type"
    rows = EX.standard_rows(EX.accepted_records(parsed)).collect()
    assert len(rows) == 1 and rows[0]["short_description"] == 'a, "b"' and str(rows[0]["created"]) == "2023-01-05 10:43:00"
    assert rows[0]["number"] is None and rows[0]["priority"] == "1"
    with pytest.raises(ValueError, match="missing required columns"):
        EX.read_export("Short description\nx\n", "a.csv")


def test_fingerprint_ignores_row_order_and_line_ends(spark):
    # Made-up exports: the same records reordered with other line ends, and one with a duplicated record.
    a = "Short description,Service offering,Assignment group,Created\nx,s,g,1\ny,\"multi\nline\",g,2\n"
    b = "Short description,Service offering,Assignment group,Created\r\ny,\"multi\r\nline\",g,2\r\nx,s,g,1\r\n"
    c = a + "x,s,g,1\n"
    files = spark.createDataFrame([(1, "a.csv", a), (2, "b.csv", b), (3, "c.csv", c)], "file_id bigint, file_name string, content string")
    fp = {r["file_id"]: r for r in EX.file_fingerprints(EX.accepted_records(EX.parse_csv_files(files))).collect()}
    assert fp[1]["fingerprint"] == fp[2]["fingerprint"] != fp[3]["fingerprint"]
    assert fp[2]["first_file_id"] == 1 and fp[3]["first_file_id"] == 3 and fp[3]["n_rows"] == 3


def test_csv_download_round_trip(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = ingest.export_tickets_csv(spark, sf_dir, path)
    snap = dashboard.latest_incident_snapshot(spark, sf_dir).select(
        "number",
        F.when(F.col("short_description") != "", F.col("short_description")).alias("short_description"),
        F.when(F.col("work_notes") != "", F.col("work_notes")).alias("work_notes"),
        F.date_format("created", "yyyy-MM-dd HH:mm:ss").alias("created"),
        F.when(F.col("made_sla") != "", F.col("made_sla")).alias("made_sla"),
    )
    assert back.count() == snap.count()
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0
    assert len(ingest.read_tickets_csv(spark, path).columns) == len(read_table(spark, sf_dir, "incidents").columns)


def _workbook() -> bytes:
    # A small made-up workbook: shared and inline strings, a number and a date-formatted serial.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = (
        f'<worksheet xmlns="{main}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Created</t></is></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>45000.5</v></c><c r="C2"><v>7</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3" t="b"><v>1</v></c></row>'
        "</sheetData></worksheet>"
    )
    sst = f'<sst xmlns="{main}"><si><t>Short description</t></si><si><t>Count</t></si><si><t>VPN down</t></si><si><r><t>Mail </t></r><r><t>slow</t></r></si></sst>'
    styles = f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
    wb = (
        f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_workbook_reader(spark):
    header, records = XL.read_workbook(_workbook())
    assert header == ["Short description", "Created", "Count"]
    assert records == [["VPN down", "2023-03-15 12:00:00", "7"], ["Mail slow", None, "TRUE"]]
    files = spark.createDataFrame([(9, "9.xlsx", bytearray(_workbook()))], "file_id bigint, file_name string, content binary")
    got = XL.parse_workbooks(files).first()
    assert list(got["header"]) == header and [list(r) for r in got["records"]] == records


def test_each_file_is_handed_on_before_the_next_is_read():
    seen = []

    def read(content):
        seen.append(content)
        return ["h"], [[content]]

    files = pa.RecordBatch.from_pydict({"file_id": [1, 2, 3], "content": ["a", "b", "c"]})
    for n, part in enumerate(EX.read_each(read, ValueError)(iter([files])), 1):
        assert len(seen) == n and part.column("file_id").to_pylist() == [n]
    assert seen == ["a", "b", "c"]


def test_prompt_completion_nulls_failures_and_timeouts(spark):
    import time

    from servicelens.operators.prompts import complete_prompts

    def model(prompt: str) -> str:
        # A made-up model: echoes, fails on "bad", hangs on "slow".
        if prompt == "bad":
            raise RuntimeError("no answer")
        if prompt == "slow":
            time.sleep(5)
        return prompt.upper()

    ledger = tempfile.mkdtemp(prefix="ledger-")
    df = spark.createDataFrame([("a",), ("a",), ("bad",), ("slow",), (None,)], "prompt string")
    got = {r["prompt"]: r["reply"] for r in complete_prompts(df, model, timeout_s=1.0, ledger=ledger, calls_per_task=2).collect()}
    assert got == {"a": "A", "bad": None, "slow": None, None: None}
    # The ledger remembers every call: a second run answers "a" from it and never calls again.
    again = {r["prompt"]: r["reply"] for r in complete_prompts(df, lambda p: "other", ledger=ledger).collect()}
    assert again["a"] == "A" and again["bad"] is None


def test_csv_download_keeps_awkward_text(spark):
    # Made-up values: a lone carriage return, a CRLF, quotes with padding, empty text, null, a tab.
    rows = [("1", "a\rb"), ("2", "c\r\nd"), ("3", ' lead "q", trail '), ("4", ""), ("5", None), ("6", "\ttab")]
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    ingest.write_tickets_csv(spark.createDataFrame(rows, "number string, v string"), path)
    back = {r["number"]: r["v"] for r in ingest.read_tickets_csv(spark, path).collect()}
    assert back == {"1": "a\rb", "2": "c\r\nd", "3": ' lead "q", trail ', "4": None, "5": None, "6": "\ttab"}


def test_no_accepted_file_gives_an_empty_table(spark):
    # Made-up uploads that are all unusable.
    files = spark.createDataFrame(
        [(1, "a.txt", "x"), (2, "b.csv", None), (3, "c.csv", "Short description\nx\n")], "file_id bigint, file_name string, content string"
    )
    run = tempfile.mkdtemp(prefix="ingest-empty-")
    table = ingest.ingest_export_files(spark, files, f"{run}/t", f"{run}/r")
    out = ingest.standard_view(table)
    assert out.count() == 0 and out.columns[:3] == ["file_id", "row_no", "number"]
    assert spark.read.parquet(f"{run}/r").count() == 3


HEAD = "Short description,Service offering,Assignment group,Created"


def _files(spark, *contents):
    # Made-up uploads, one per text.
    rows = [(i, f"{i}.csv", c) for i, c in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, content string")


def test_fingerprint_sees_where_an_empty_cell_is(spark):
    files = _files(spark, f"{HEAD}\nx,,g,1\n", f"{HEAD}\nx,g,,1\n", f"{HEAD}\nx,,g,1\n")
    fp = {r["file_id"]: r["fingerprint"] for r in EX.file_fingerprints(EX.accepted_records(EX.parse_csv_files(files))).collect()}
    assert fp[1] == fp[3] != fp[2]
    a, b = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert frame_fingerprint(a) != frame_fingerprint(b)


def test_long_fields_and_surplus_cells_are_kept(spark):
    parsed = EX.parse_csv_files(_files(spark, f"{HEAD}\n{'n' * 140_000},s,g,1,more,still more\n"))
    records = EX.accepted_records(parsed)
    row = EX.ticket_rows(records, EX.export_header_names(records)).first()
    assert len(row["short_description"]) == 140_000 and row["unnamed_cells"] == ["more", "still more"]


@pytest.mark.parametrize("numbered_first", [True, False])
def test_later_exports_may_have_other_columns(spark, numbered_first):
    run = tempfile.mkdtemp(prefix="ingest-")
    contents = [f"Number,{HEAD},PRIORITY\nINC1,x,s,g,1,high\n", f"{HEAD},Priority\ny,s,g,1,low\n"]
    files = _files(spark, *(contents if numbered_first else contents[::-1]))
    for file_id in (1, 2):
        table = ingest.ingest_export_files(spark, files.where(F.col("file_id") == file_id), f"{run}/t", f"{run}/r")
    rows = {(r["short_description"], r["number"], r["priority"]) for r in ingest.standard_view(table).collect()}
    assert rows == {("x", "INC1", None), ("y", None, "low")}
    assert {(r["short_description"], r["other_priority"]) for r in table.collect()} == {("x", "high"), ("y", None)}


def test_one_header_rule_for_files_streams_and_workbooks(spark, tmp_path):
    # A made-up export with PRIORITY for Priority, as text and as a workbook's parsed rows.
    files = _files(spark, f"Number,{HEAD},PRIORITY,created\nINC1,x,s,g,2024-01-02 03:04:05,high,2023-01-01 00:00:00\n")
    batch = ingest.standard_view(ingest.ingest_export_files(spark, files, str(tmp_path / "t"), str(tmp_path / "r")))
    files.write.parquet(str(tmp_path / "src"))
    run_to_end(SX.start_export_ingest(spark, str(tmp_path / "src"), *[str(tmp_path / n) for n in ("st", "sc")]))
    streamed = SX.read_ingested(spark, str(tmp_path / "st"))
    records = EX.accepted_records(EX.parse_csv_files(files))
    workbook = ingest.standard_view(EX.ticket_rows(records, EX.export_header_names(records)))
    want = [(1, 1, "INC1", "x", "s", "g", None, dt.datetime(2024, 1, 2, 3, 4, 5), None)]
    for table in (batch, streamed, workbook):
        assert [tuple(r[c] for c in batch.columns) for r in table.collect()] == want


def test_rerun_completes_a_first_write_that_was_stopped(spark):
    run = tempfile.mkdtemp(prefix="ingest-")
    os.makedirs(f"{run}/t/_temporary/0")  # what a stopped write leaves
    os.makedirs(f"{run}/r/_temporary/0")
    table = ingest.ingest_export_files(spark, _files(spark, f"{HEAD}\nx,s,g,1\n"), f"{run}/t", f"{run}/r")
    assert [r["short_description"] for r in table.collect()] == ["x"]


def test_workbooks_join_the_table_of_csv_exports(spark):
    # A workbook that lacks columns, and one that is none: both are rejected with a reason.
    run = tempfile.mkdtemp(prefix="ingest-")
    ingest.ingest_export_files(spark, _files(spark, f"{HEAD}\nx,s,g,1\n"), f"{run}/t", f"{run}/r")
    books = spark.createDataFrame(
        [(8, "8.xlsx", bytearray(_workbook())), (9, "9.XLSX", bytearray(b"no workbook"))], "file_id bigint, file_name string, content binary"
    )
    table = ingest.ingest_workbook_files(spark, books, f"{run}/t", f"{run}/r")
    assert [r["file_id"] for r in table.collect()] == [1]
    reasons = {r["file_id"]: r["reason"] for r in spark.read.parquet(f"{run}/r").collect()}
    assert reasons[8] == "missing required columns: Service offering, Assignment group" and reasons[9].startswith("unreadable: ")


def test_quality_report_names_what_is_wrong(spark):
    files = _files(spark, f"{HEAD},Resolved\nx,s,g,junk,\ny,s,g,2024-01-02 03:04:05,never,more\n", "Created\nsoon\n", f"{HEAD}\n", None)
    got = {r["file_id"]: tuple(r)[1:] for r in EX.quality_report(files).collect()}
    lacks = ["Short description", "Service offering", "Assignment group"]
    assert got[1] == (True, None, [], 2, 1, 2)
    assert got[2] == (False, "missing required columns: " + ", ".join(lacks), lacks, 1, 0, 1)
    assert got[3] == (False, "no data rows", [], 0, 0, 0)
    assert got[4] == (False, "no content", None, None, None, None)


def test_merged_uploads_do_not_depend_on_their_order(spark):
    # Made-up uploads: the second lacks Priority, the third empties it and has the latest time but one.
    contents = {
        1: (1, f"Number,{HEAD},Priority\nA,old,s,g,2024-01-01 00:00:00,high\nB,b,s,g,junk,low\n,none,s,g,1,low\n"),
        2: (3, f"Number,{HEAD}\nA,first,s,g,2024-01-02 00:00:00\nA,new,,g,2024-01-03 00:00:00\n"),
        3: (2, f"Number,{HEAD},Priority\nA,mid,s,g,junk,\n"),
    }

    def day(d):
        return dt.datetime(2024, 1, d)

    rows = [(i, f"{i}.csv", day(d), c) for i, (d, c) in contents.items()]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string")
    want = {("A", "new", None, "g", None, day(3), None, day(3)), ("B", "b", "s", "g", "low", None, None, day(1))}
    for order in ([(1, 2, 3)], [(2,), (3,), (1,)], [(1, 3), (1, 2, 3)]):
        table = tempfile.mkdtemp(prefix="merged-")
        for ids in order:
            merged = ingest.merge_export_files(spark, files.where(F.col("file_id").isin(*ids)), table)
        assert {tuple(r) for r in merged.collect()} == want
