"""Each job against its equivalent SQL (DuckDB over the same Parquet tables)."""

import pytest

from servicelens.plans import classification, dashboard, forecasting, ingest, insights, recurring, refresh, streams, text, triage
from tests.helpers import compare, duck, duck_rows, spark_rows

JOBS = [
    (dashboard, n)
    for n in (
        "kpi_metrics kpi_by_domain ticket_features daily_trend category_distribution weekday_hour_heatmap "
        "weekday_counts country_counts priority_state_counts priority_state_hierarchy category_subcategory_tree "
        "channel_category_tree resolution_box_stats reopen_summary reopens_by_category weekly_mttr flow_edges "
        "flow_nodes facet_counts period_report change_risk_distribution domain_tickets category_tickets "
        "ticket_preview group_scorecard latest_incident_snapshot weekly_priority_alerts "
        "resolution_outliers"
    ).split()
]
JOBS += [(triage, n) for n in "method_distribution classification_summary confidence_histogram distinct_values triage_agreement triage_by_method".split()]
JOBS += [(forecasting, n) for n in "monthly_series forecast_calendar train_forecast forecast_next top_forecasts forecast_history monthly_forecast forecast_alerts forecast_accuracy".split()]
JOBS += [(text, n) for n in "mask_sensitive_text reopened_subset clean_tokens bigram_counts sentiment_scores sentiment_summary category_scorecard".split()]
JOBS += [(classification, n) for n in "keyword_classify llm_classify".split()]
JOBS += [(recurring, n) for n in "keyword_clusters recurring_digest reopen_digest cluster_rca recurring_incident_report reopen_insights change_review".split()]
JOBS += [(insights, n) for n in "monthly_sla_trend backlog_aging change_incident_overlap sla_breach_drivers backlog_history".split()]
JOBS += [(refresh, "assigned_category_panels"), (ingest, "export_categorized_csv"), (streams, "stream_dashboard_panels"), (streams, "stream_overdue_alerts")]


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_equivalent_sql(spark, sf_dir, con, module, name):
    got = spark_rows(getattr(module, name)(spark, sf_dir))
    want = duck_rows(con, getattr(module, name.upper() + "_SQL"))
    assert compare(got, want, name) == []


ODD = [(dashboard, "kpi_metrics"), (dashboard, "flow_edges"), (dashboard, "resolution_box_stats"), (text, "bigram_counts"),
       (text, "sentiment_summary"), (triage, "confidence_histogram"), (forecasting, "forecast_next"),
       (classification, "keyword_classify"), (recurring, "reopen_digest"), (insights, "change_incident_overlap"),
       (insights, "sla_breach_drivers"), (dashboard, "resolution_outliers"), (forecasting, "forecast_accuracy"), (text, "reopened_subset"),
       (insights, "backlog_history"), (refresh, "assigned_category_panels"), (ingest, "export_categorized_csv"), (streams, "stream_dashboard_panels"), (streams, "stream_overdue_alerts")]


@pytest.mark.parametrize("module,name", ODD, ids=[n for _, n in ODD])
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, module, name):
    got = spark_rows(getattr(module, name)(spark, odd_dir))
    want = duck_rows(duck(odd_dir), getattr(module, name.upper() + "_SQL"))
    assert compare(got, want, name) == []
