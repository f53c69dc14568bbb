"""Streaming jobs: a stop between chunks of input and a restart give the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from servicelens.plans import dashboard, ingest
from servicelens.sources import exports as EX
from servicelens.sources.tables import read_table, table_path
from servicelens.streaming import alerts as AL
from servicelens.streaming import exports as SX
from servicelens.streaming import snapshot as SN
from servicelens.streaming.common import run_to_end


def _two_chunks(df, first_cond, root):
    """Write rows matching first_cond to chunk=0 and the rest to chunk=1 (both derived from the table)."""
    df.where(first_cond).write.parquet(os.path.join(root, "all", "chunk=0"))
    df.where(~first_cond).write.parquet(os.path.join(root, "all", "chunk=1"))


def test_snapshot_stream_survives_restart_and_late_versions(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-snap-")
    inc = read_table(spark, sf_dir, "incidents")
    cut = inc.select(F.percentile_approx("updated", 0.5)).first()[0]
    # Newer versions first, older versions arrive late in the second chunk.
    inc.where(F.col("updated") >= F.lit(cut)).write.parquet(f"{root}/src/chunk=0")
    out, ck = f"{root}/tickets", f"{root}/checkpoint"
    run_to_end(SN.start_ticket_snapshot(spark, f"{root}/src", out, ck))
    inc.where(F.col("updated") < F.lit(cut)).write.parquet(f"{root}/src/chunk=1")
    run_to_end(SN.start_ticket_snapshot(spark, f"{root}/src", out, ck))
    got = SN.read_ticket_table(spark, out).drop("chunk")
    want = dashboard.latest_incident_snapshot(spark, sf_dir)
    cols = [c for c in want.columns if c not in ("resolve_time", "business_resolve_time")]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_alert_stream_never_repeats_a_number(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-alert-")
    inc = read_table(spark, sf_dir, "incidents")
    inc.where(F.col("number") < "INC0000001500").write.parquet(f"{root}/src/chunk=0")
    sink, ck = f"{root}/alerts", f"{root}/checkpoint"
    run_to_end(AL.start_priority_alerts(spark, f"{root}/src", sink, ck, interval_minutes=None))
    inc.where(F.col("number") >= "INC0000001500").write.parquet(f"{root}/src/chunk=1")
    run_to_end(AL.start_priority_alerts(spark, f"{root}/src", sink, ck, interval_minutes=None))
    alerts = AL.read_alerts(spark, sink)
    assert alerts.count() == alerts.select("number").distinct().count() > 0
    hit = (F.lower("priority").contains("critical") | F.lower("priority").contains("high")) & F.col("opened").isNotNull()
    matching = inc.where(hit).select("number")
    assert alerts.select("number").subtract(matching).count() == 0
    # Must appear: every matching number of the first chunk, and second-chunk numbers whose
    # opened is within 7 days of the greatest opened read in the first chunk.
    first = inc.where(F.col("number") < "INC0000001500")
    latest = first.agg(F.max("opened")).first()[0]
    second_ok = inc.where((F.col("number") >= "INC0000001500") & hit & (F.col("opened") >= F.lit(latest) - F.expr("INTERVAL 7 DAYS")))
    must = first.where(hit).select("number").union(second_ok.select("number")).distinct()
    assert must.subtract(alerts.select("number")).count() == 0


def test_alert_stream_single_pass_alerts_every_matching_ticket(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-alert1-")
    q = AL.start_priority_alerts(spark, table_path(sf_dir, "incidents"), f"{root}/a", f"{root}/c", interval_minutes=None)
    run_to_end(q)
    inc = read_table(spark, sf_dir, "incidents")
    matching = inc.where(
        (F.lower("priority").contains("critical") | F.lower("priority").contains("high")) & F.col("opened").isNotNull()
    ).select("number").distinct()
    assert AL.read_alerts(spark, f"{root}/a").select("number").distinct().count() == matching.count()


def test_export_stream_ingests_each_file_once(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-exp-")
    files = read_table(spark, sf_dir, "export_files")
    # A made-up upload that is rejected.
    files = files.unionByName(files.where("file_name is not null").limit(1).withColumns({"file_id": F.lit(-1).cast("bigint"), "file_name": F.lit("notes.txt")}))
    mid = files.select(F.percentile_approx("file_id", 0.5)).first()[0]
    files.where(F.col("file_id") <= mid).write.parquet(f"{root}/src/chunk=0")
    args = (f"{root}/src", f"{root}/t", f"{root}/c")
    run_to_end(SX.start_export_ingest(spark, *args))
    files.where(F.col("file_id") > mid).write.parquet(f"{root}/src/chunk=1")
    run_to_end(SX.start_export_ingest(spark, *args))
    got = SX.read_ingested(spark, f"{root}/t")
    want = ingest.ingest_exports(spark, sf_dir, tempfile.mkdtemp(prefix="ingest-"))
    assert got.count() == want.count() == got.select("file_id", "row_no").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    judged = EX.judged(files, EX.parse_csv_files(files)).where("not accepted").select("file_id", "file_name", "reason")
    rejects = SX.read_ingested(spark, f"{root}/t", "rejects")
    assert rejects.count() == judged.count() > 0 and rejects.exceptAll(judged).count() == 0
