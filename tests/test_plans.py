"""Physical-plan checks: pruning reaches the scan, no Python on ticket rows in the dashboard."""

import pytest

from servicelens.plans import dashboard, forecasting, text, triage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [dashboard.kpi_metrics, dashboard.flow_edges, dashboard.weekly_mttr, dashboard.resolution_box_stats, triage.triage_agreement,
     forecasting.forecast_next, text.sentiment_summary, text.bigram_counts, text.clean_tokens, text.mask_sensitive_text],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(n in plan for n in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(dashboard.country_counts(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    cols = scan.split("[", 1)[1].split("]", 1)[0]
    assert {c.split("#")[0] for c in cols.split(",")} == {"number", "updated", "country"}


def test_snapshot_limits_rows_before_the_shuffle(spark, sf_dir):
    plan = _plan(dashboard.kpi_metrics(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _nodes(node):
    """Depth-first walk of a physical plan (through adaptive and query-stage wrappers)."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(node.executedPlan())
        return
    yield node
    kids = node.children()
    for i in range(kids.size()):
        yield from _nodes(kids.apply(i))


def _unpartitioned_windows_above_aggregates(df) -> bool:
    root = df._jdf.queryExecution().executedPlan()
    for node in _nodes(root):
        if node.getClass().getSimpleName() == "WindowExec" and node.partitionSpec().size() == 0:
            below = [n.getClass().getSimpleName() for n in _nodes(node.child())]
            first_agg = next((i for i, n in enumerate(below) if "Aggregate" in n), None)
            first_scan = next((i for i, n in enumerate(below) if "Scan" in n), None)
            if first_agg is None or (first_scan is not None and first_scan < first_agg):
                return False
    return True


@pytest.mark.parametrize(
    "job",
    [dashboard.category_distribution, dashboard.reopens_by_category, dashboard.flow_nodes, dashboard.change_risk_distribution,
     forecasting.monthly_series, forecasting.top_forecasts, text.bigram_counts],
    ids=lambda f: f.__name__,
)
def test_global_windows_run_only_on_aggregated_rows(spark, sf_dir, job):
    assert _unpartitioned_windows_above_aggregates(job(spark, sf_dir))


def test_global_window_check_flags_ticket_sized_input(spark, sf_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from servicelens.sources.tables import read_table

    raw = read_table(spark, sf_dir, "incidents").withColumn("n", F.row_number().over(Window.orderBy("number")))
    assert not _unpartitioned_windows_above_aggregates(raw)
