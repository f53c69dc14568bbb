"""Spreadsheet exports (.xlsx): first sheet, first row as header, into ticket rows.

Spark has no workbook source, so each workbook (one binary row, e.g. from the
`binaryFile` reader) is unzipped and its sheet XML read on an executor inside
mapInArrow: shared and inline strings, booleans, numbers, and serial dates
(cells whose number format is a date) rendered as yyyy-MM-dd HH:mm:ss. The
output has the same (file_id, header, records) shape as the CSV tokeniser, so
acceptance, typing and fingerprints are shared with CSV exports.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.session import ship_with_tasks
from servicelens.sources.exports import PARSED_SCHEMA, read_each

ship_with_tasks(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels:
        if r.get("Id") == rid:
            target = r.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def read_workbook(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and records of the first sheet; empty cells become None, and rows keep their places."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sroot = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sroot.findall("m:si", _NS)]
    dates = _date_styles(z)
    sheet = ET.fromstring(z.read(_first_sheet(z)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        rows += [{}] * (int(row.get("r", 0)) - len(rows) - 1)  # rows without cells may be left out
        cells = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else i
            t, v = c.get("t"), c.find("m:v", _NS)
            if t == "s" and v is not None:
                val = shared[int(v.text)]
            elif t == "inlineStr":
                is_ = c.find("m:is", _NS)
                val = _text(is_) if is_ is not None else None
            elif t == "b" and v is not None:
                val = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and v.text is not None:
                val = v.text
                if t not in ("str", "e") and int(c.get("s", "0")) in dates:
                    stamp = _EPOCH + dt.timedelta(seconds=round(float(v.text) * 86_400))
                    val = stamp.isoformat(" ")
            else:
                val = None
            cells[idx] = None if val == "" else val
        rows.append(cells)
    while rows and not any(v is not None for v in rows[-1].values()):
        rows.pop()  # formatted rows below the data
    if not rows:
        return [], []
    width = max(rows[0].keys(), default=-1) + 1
    header = [rows[0].get(i) or "" for i in range(width)]
    records = []
    for cells in rows[1:]:
        records.append([cells.get(i) for i in range(max(width, max(cells, default=-1) + 1))])
    return header, records


def parse_workbooks(files: DataFrame) -> DataFrame:
    """(file_id, header, records, error) for rows (file_id, file_name, content binary) named .xlsx."""
    workbooks = files.where(F.lower("file_name").endswith(".xlsx") & F.col("content").isNotNull())
    # Damaged workbooks fail in many ways; one must not stop the others.
    read = read_each(read_workbook, Exception, lambda e: f"{type(e).__name__}: {e}")
    return workbooks.select("file_id", "content").mapInArrow(read, PARSED_SCHEMA)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks in a folder as (file_id, file_name, content); file_id is a hash of the path."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return raw.select(
        F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"
    )
