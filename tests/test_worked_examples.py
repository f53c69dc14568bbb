"""Small made-up tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicelens.functions.masking import mask_sensitive
from servicelens.operators import alerts, insights, metrics, recurring, triage

TICKET = {
    "number": "string", "priority": "string", "incident_state": "string", "opened": "timestamp_ntz", "created": "timestamp_ntz", "resolved": "timestamp_ntz",
    "last_reopened_at": "timestamp_ntz", "short_description": "string", "assignment_group": "string", "category": "string", "service_offering": "string",
    "domain": "string", "made_sla": "string", "is_critical": "boolean",
}


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def tickets(spark, *rows: dict):
    schema = ", ".join(f"{name} {kind}" for name, kind in TICKET.items())
    return spark.createDataFrame([tuple(row.get(name) for name in TICKET) for row in rows], schema)


def decisions(spark, *rows):
    return spark.createDataFrame(list(rows), "number string, classification_method string, predicted_category string, confidence double")


def result(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(map(str, rows)))
    return set(rows)


def test_weekly_priority_alerts(spark):
    t = tickets(
        spark,
        {"number": "D", "priority": "2 - HIGH", "opened": at(1, 8, 12), "category": "Network"},
        {"number": "A", "priority": "1 - Critical", "opened": at(1, 8, 12), "assignment_group": "G"},
        {"number": "B", "priority": "2 - High", "opened": at(1, 2, 1)},
        {"number": "C", "priority": "2 - High", "opened": at(1, 2)},  # exactly seven days before the latest
        {"number": "E", "priority": "4 - Low", "opened": at(1, 9)},
        {"number": "F", "priority": None, "opened": at(1, 8)},
        {"number": "H", "priority": "1 - Critical", "opened": None},
    )
    assert result(alerts.weekly_priority_alerts(t)) == {
        ("INC_1", "B", "2 - High", at(1, 2, 1), None, None, None, None, False),
        ("INC_2", "A", "1 - Critical", at(1, 8, 12), None, "G", None, None, True),
        ("INC_3", "D", "2 - HIGH", at(1, 8, 12), None, None, "Network", None, False),
    }
    earlier = alerts.weekly_priority_alerts(t, as_of=at(1, 2))
    assert [r["number"] for r in earlier.collect()] == ["C"]


def test_keyword_clusters(spark):
    t = tickets(
        spark,
        {"number": "C", "short_description": "Network PERFORMANCE poor", "created": at(1, 1), "resolved": at(1, 1, 4)},
        {"number": "A", "short_description": "reconnection fails", "created": at(1, 1), "resolved": at(1, 1, 2)},
        {"number": "B", "short_description": "No connectivity", "created": at(1, 1)},
        {"number": "D", "short_description": "printer jam", "created": at(1, 1), "resolved": at(1, 2)},
        {"number": "E"},
    )
    got = {r["cluster"]: (r["occurrences"], r["avg_mttr"], [e["number"] for e in r["examples"]]) for r in recurring.keyword_clusters(t).collect()}
    assert got == {"performance_issues": (1, 4.0, ["C"]), "network_connectivity": (3, 3.0, ["A", "B", "C"])}
    none = {r["cluster"]: tuple(r)[1:] for r in recurring.keyword_clusters(t.where("number = 'E'")).collect()}
    assert none == {"performance_issues": (0, None, []), "network_connectivity": (0, None, [])}


def test_triage_agreement(spark):
    t = tickets(spark, {"number": "A", "category": " Network\n"}, {"number": "B", "category": "network"}, {"number": "C"}, {"number": "D", "category": "Other"})
    d = decisions(
        spark, ("A", "ML", "Network", 0.5), ("B", "ML", "Network", 0.75), ("C", "ML", "Network", 1.0), ("D", "LLM", "Other", None), ("E", "Keyword", "Other", 1.0), ("A", None, "Network", 1.0)
    )
    assert result(triage.triage_agreement(t, d)) == {("ML", 2, 1, 50.0, 0.625), ("LLM", 1, 1, 100.0, None)}


def test_distinct_values(spark):
    t = tickets(spark, {"domain": "EU", "category": "Network "}, {"domain": "EU", "category": "Network"}, {"domain": None, "category": None})
    d = decisions(spark, ("A", "ML", "x", 1.0), ("B", None, "x", 1.0), ("C", None, "x", 1.0))
    assert result(triage.distinct_values(t, d)) == {("domain", "EU"), ("domain", None), ("method", "ML"), ("method", None), ("category", "Network")}


def test_group_scorecard(spark):
    t = tickets(
        spark,
        {"assignment_group": "G", "incident_state": "New", "is_critical": True, "made_sla": "TRUE", "created": at(1, 1), "resolved": at(1, 1, 6)},
        {"assignment_group": "G", "incident_state": "Closed", "made_sla": "1", "created": at(1, 1, 2), "resolved": at(1, 1), "last_reopened_at": at(1, 2)},
        {"assignment_group": "G", "incident_state": None, "is_critical": False},
        {"assignment_group": "G", "incident_state": "Canceled", "made_sla": "true"},
        {"assignment_group": None, "incident_state": "New"},
    )
    assert result(metrics.group_scorecard(t)) == {("G", 4, 2, 1, 2.0, 50.0, 25.0)}


def test_reopens_by_category(spark):
    again = {"last_reopened_at": at(1, 1)}
    t = tickets(
        spark, {"category": "B", **again}, {"category": "B "}, {"category": "A", **again}, {"category": "C", **again}, {"category": "C", **again}, {"category": "D"}, again
    )
    assert result(metrics.reopens_by_category(t)) == {("C", 2, 2, 100.0, 1), ("A", 1, 1, 100.0, 2), ("B", 2, 1, 50.0, 3), ("D", 1, 0, 0.0, 4)}


def test_monthly_sla_trend(spark):
    t = tickets(
        spark,
        {"category": "A", "created": at(1, 31, 23), "resolved": at(2, 1, 1), "made_sla": "true"},
        {"category": " A", "created": at(1, 1), "made_sla": None},
        {"category": "A", "created": at(2, 1), "resolved": at(2, 1, 3), "made_sla": "yes"},
        {"category": "A", "created": None, "made_sla": "true"},
        {"category": None, "created": at(2, 1), "made_sla": "true"},
    )
    assert result(insights.monthly_sla_trend(t)) == {("2024-01", "A", 2, 50.0, 2.0), ("2024-02", "A", 1, 0.0, 3.0)}


def test_backlog_aging(spark):
    open_ = {"assignment_group": "G", "incident_state": "New"}
    t = tickets(
        spark,
        {**open_, "created": at(3, 1)},  # the latest: age 0
        {**open_, "created": at(2, 29)},  # exactly one day
        {**open_, "created": at(2, 28)},
        {**open_, "created": at(1, 1), "incident_state": None},
        {**open_, "created": at(1, 1), "incident_state": "Resolved"},
        {**open_, "created": None},
        {**open_, "created": at(1, 1), "assignment_group": None},
    )
    assert result(insights.backlog_aging(t)) == {("G", 1, "0-1d", 1, 0.0), ("G", 2, "1-3d", 2, 2.0), ("G", 5, ">30d", 1, 60.0)}


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("host 10.0.0.1, also 999.1.1.1", "host XXX.XXX.XXX.XXX, also XXX.XXX.XXX.XXX"),
        ("version 1.2.3 and 1234.1.1.1", "version 1.2.3 and 1234.1.1.1"),
        ("1.2.3.4.5", "XXX.XXX.XXX.XXX.5"),
        ("mail josé@exämple.com. Thanks", "mail user@domain.com Thanks"),
        ("a.b-c@d.e,f@g", "user@domain.com,user@domain.com"),
        ("10.0.0.1@host", "user@domain.com"),
        ("INC0042 inc12 RITM7 RITM", "INCXXXXX inc12 RITMXXXXX RITM"),
        ("at 2023-01-05T10:43:34 or 1999-12-31 23:59:59.5", "at 2025-XX-XX XX:XX:XX or 2025-XX-XX XX:XX:XX.5"),
        ("2023-01-05", "2023-01-05"),
        ("", ""),
        (None, None),
    ],
)
def test_masked_texts(spark, text, masked):
    assert spark.createDataFrame([(text,)], "t string").select(mask_sensitive(F.col("t"))).first()[0] == masked
