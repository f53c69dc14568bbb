"""What each upload changed in the merged tickets, checked against merging the files one by one."""

import datetime as dt
import random

from pyspark.sql import functions as F

from servicelens.plans import ingest
from servicelens.sources import merged as MG
from servicelens.sources.buckets import newest_version

HEAD = "Short description,Service offering,Assignment group,Created"


def uploads(spark, seed: int, count: int = 9):
    """Made-up exports that overlap, repeat tickets and leave columns out."""
    pick = random.Random(seed)
    rows = []
    for file_id in range(1, count + 1):
        extra = pick.choice(["", ",Priority", ",Priority,Resolved"])
        lines = [f"Number,{HEAD}{extra}"]
        for _ in range(pick.randrange(1, 7)):
            cells = [f"T{pick.randrange(6)}", pick.choice(["a", "b", ""]), "s", "g", pick.choice(["2024-01-01 10:00:00", "junk"])]
            cells += ["high" if pick.random() < 0.5 else ""] * (extra.count(",") > 0) + ["2024-02-01 00:00:00"] * (extra.count(",") > 1)
            lines.append(",".join(cells))
        rows.append((file_id, f"{file_id}.csv", dt.datetime(2024, 1, pick.randrange(1, 5)), "\n".join(lines)))
    rows.append((99, "99.csv", dt.datetime(2024, 1, 2), "Number\nT1"))  # not accepted
    return spark.createDataFrame(rows, "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string").coalesce(1)


def tickets(df):
    return {r["number"]: r.asDict() for r in df.collect()}


def test_changes_are_the_differences_between_merges(spark, tmp_path):
    files = uploads(spark, 1)
    order = [r["file_id"] for r in files.orderBy("uploaded_at", "file_id").collect()]
    before, want = {}, set()
    for step in range(1, len(order) + 1, 2):  # two files at a time, and the changes of both
        for file_id in order[step - 1 : step + 1]:
            done = files.where(F.col("file_id").isin(*order[: order.index(file_id) + 1]))
            after = tickets(ingest.merge_export_files(spark, done, str(tmp_path / f"upto{file_id}")))
            for number, row in after.items():
                for field in ("number", *MG.FIELDS):
                    old, new = before.get(number, {}).get(field), row[field]
                    if old != new:
                        want.add((file_id, number, field, *(None if v is None else str(v) for v in (old, new))))
            before = after
        MG.merge_uploads(spark, files.where(F.col("file_id").isin(*order[: step + 1])), str(tmp_path / "steps"))
    got = [tuple(r) for r in MG.upload_changes(spark, newest_version(spark, str(tmp_path / "steps"))).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    at_once = MG.upload_changes(spark, MG.merge_uploads(spark, files, str(tmp_path / "once")))
    assert {tuple(r) for r in at_once.collect()} == want


def test_an_upload_can_be_undone_and_merged_again(spark, tmp_path):
    files, table = uploads(spark, 2), str(tmp_path / "t")
    order = [r["file_id"] for r in files.orderBy("uploaded_at", "file_id").collect()]
    MG.merge_uploads(spark, files.where(F.col("file_id").isin(*order[:6])), table)
    everything = MG.merged_table(spark, MG.merge_uploads(spark, files, table))
    undone = MG.merged_table(spark, MG.undo_upload(spark, table, order[3]))
    assert tickets(undone) == tickets(ingest.merge_export_files(spark, files.where(F.col("file_id").isin(*order[:3])), str(tmp_path / "first")))
    changed = {r["file_id"] for r in MG.upload_changes(spark, newest_version(spark, table)).collect()}
    assert changed <= set(order[:3])
    bad = order[4]
    without = files.where(F.col("file_id") != bad)
    assert tickets(ingest.merge_export_files(spark, without, table)) == tickets(ingest.merge_export_files(spark, without, str(tmp_path / "without")))
    assert tickets(ingest.merge_export_files(spark, files, table)) == tickets(everything)


def test_no_uploads(spark, tmp_path):
    files = uploads(spark, 3).limit(0)
    version = MG.merge_uploads(spark, files, str(tmp_path / "t"))
    assert MG.merged_table(spark, version).collect() == MG.upload_changes(spark, version).collect() == []
