"""Worked-out cases of the SLA drivers, change overlap, box plots and forecast accuracy (made-up rows)."""

import datetime as dt

import pytest

from servicelens.operators import forecast as FC
from servicelens.operators import insights as IN
from servicelens.operators import metrics as M

T0 = dt.datetime(2024, 3, 1, 12)


def test_sla_misses_are_shared_out_per_driver(spark):
    rows = [(T0, "true", "A", "web", None), (T0, "1", "A", "web", "db"), (T0, "FALSE", None, "mail", "db"), (T0, None, "A", "mail", "db"), (None, "no", "A", "web", "db")]
    t = spark.createDataFrame(rows, "created timestamp_ntz, made_sla string, assignment_group string, channel string, configuration_item string")
    got = {(r["driver"], r["value"]): tuple(r[3:]) for r in IN.sla_breach_drivers(t).collect()}
    assert got == {
        ("assignment_group", "A"): (3, 1, 1, pytest.approx(100 / 3), 50.0),
        ("assignment_group", None): (1, 1, 0, 100.0, 50.0),
        ("channel", "web"): (2, 1, 0, 50.0, 50.0),
        ("channel", "mail"): (2, 1, 1, 50.0, 50.0),
        ("configuration_item", "db"): (3, 2, 1, pytest.approx(200 / 3), 100.0),
    }


def test_change_overlap_counts_both_ends_of_a_window(spark):
    hour = dt.timedelta(hours=1)
    at = [T0 - hour, T0, T0 + hour, T0 + 20 * hour, T0 + 20 * hour + dt.timedelta(seconds=1), T0 + 44 * hour, T0 + 45 * hour]
    t = spark.createDataFrame([("db", a) for a in at] + [("web", T0), (None, T0)], "configuration_item string, created timestamp_ntz")
    c = spark.createDataFrame(
        [("C1", "db", " High", T0, T0 + 20 * hour), ("C2", "db", None, T0, T0 - hour), ("C3", None, "low", T0, T0), ("C4", "web", "low", T0, T0)],
        "change_id string, configuration_item string, risk string, planned_start timestamp_ntz, planned_end timestamp_ntz",
    )
    got = {r["change_id"]: (r["risk"], r["tickets_during"], r["tickets_after"]) for r in IN.change_incident_overlap(c, t).collect()}
    assert got == {"C1": ("high", 3, 2), "C2": (None, 0, 0), "C3": ("low", 0, 0), "C4": ("low", 1, 0)}


def test_box_plots_and_their_outliers_agree(spark):
    rows = [(f"N{h}", " Network", "1", T0, T0 + dt.timedelta(hours=h)) for h in (1, 2, 3, 4, 50)]
    rows += [("D1", "Database", "1", T0, T0 - dt.timedelta(hours=1)), ("X", None, "1", T0, T0), ("Y", "Network", "1", T0, None)]
    t = spark.createDataFrame(rows, "number string, category string, priority string, created timestamp_ntz, resolved timestamp_ntz")
    boxes = {r["category"]: tuple(r)[2:] for r in M.resolution_boxes(t).collect()}
    assert boxes == {"Network": (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), "Database": (1, -1.0, -1.0, -1.0, -1.0, -1.0, 0)}
    assert [tuple(r) for r in M.resolution_outliers(t).collect()] == [("N50", "Network", "1", 50.0, 2.0, 3.0, 4.0)]


def test_forecast_accuracy_uses_earlier_months_only(spark):
    counts = {"A": (2, 4, 6), "B": (4, 0, 0)}
    rows = [(c, f"2024-0{t + 1}", t, n) for c, ns in counts.items() for t, n in enumerate(ns)]
    series = spark.createDataFrame(rows, "category string, month string, t int, tickets bigint")
    got = {r["month"]: tuple(r)[1:] for r in FC.forecast_accuracy(series, k=1).collect()}
    # February: 2 and 4 predicted, 4 and 0 counted. March: 6 and 0 (not -4) predicted, as counted.
    assert got == {"2024-02": (6.0, 4, 0.0, 0), "2024-03": (pytest.approx(6.0), 6, pytest.approx(100.0), 1)}
