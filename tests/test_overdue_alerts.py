"""Overdue alerts: one per ticket, also when the time is up without a further row, and across restarts."""

import datetime as dt

from servicelens.streaming import overdue as OD
from servicelens.streaming.common import run_to_end
from tests.helpers import spark_rows

SCHEMA = "number string, updated timestamp_ntz, priority string, incident_state string, opened timestamp_ntz, assignment_group string"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_timers_survive_restarts(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("src", "alerts", "checkpoint"))

    def read(*rows):
        """More made-up versions arrive, and the stopped stream is started again."""
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_to_end(OD.start_overdue_alerts(spark, source, sink, checkpoint, interval_minutes=None))
        return sorted(spark_rows(OD.read_overdue_alerts(spark, sink)))

    late = ("LATE", "1 - Critical", at(1), "G1")
    assert read(
        ("LATE", at(1, 1), "1 - Critical", "New", at(1), "G1"),
        ("SOLVED", at(1, 2), "2 - High", "New", at(1), "G1"),
        ("LOW", at(1, 2), "4 - Low", "New", at(1), "G1"),
        ("UNKNOWN", at(1, 3), "2 - High", "New", None, "G1"),
    ) == []
    # SOLVED ends in time; the clock has not passed the timer of LATE.
    assert read(("SOLVED", at(1, 20), "2 - High", "Resolved", at(1), "G1")) == []
    # No further row of LATE, but the clock moves on.
    assert read(("OTHER", at(3), "4 - Low", "New", at(3), "G2")) == [late]
    # LATE is not alerted again; MOVED is alerted as it was when its time was up.
    assert read(
        ("LATE", at(4), "1 - Critical", "In Progress", at(1), "G9"),
        ("MOVED", at(4, 1), "2 - High", "New", at(4), "G1"),
        ("MOVED", at(5, 1), "2 - High", "New", at(4), "G2"),
        ("MOVED", at(5, 2), "2 - High", "Closed", at(4), "G2"),
    ) == [late, ("MOVED", "2 - High", at(4), "G1")]


def test_many_tickets_share_few_groups(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("src", "alerts", "checkpoint"))
    # Made-up tickets: all stay open, every other one was opened too long ago.
    rows = [(f"N{i}", at(3), "2 - High", "New", at(1 if i % 2 else 3), "G1") for i in range(2 * OD.GROUPS)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(source)
    query = OD.start_overdue_alerts(spark, source, sink, checkpoint, interval_minutes=None)
    run_to_end(query)
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= OD.GROUPS
    assert sorted(r["number"] for r in OD.read_overdue_alerts(spark, sink).collect()) == sorted(f"N{i}" for i in range(1, 2 * OD.GROUPS, 2))
