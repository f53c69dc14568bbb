"""Panels and downloads by the category that automatic categorisation assigned."""

import datetime as dt

import pytest

from servicelens.plans import dashboard, ingest, refresh


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Three made-up tickets whose agents' categories differ from the assigned ones."""
    root = str(tmp_path_factory.mktemp("assigned"))
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    columns = (
        "number string, updated timestamp_ntz, created timestamp_ntz, resolved timestamp_ntz, last_reopened_at timestamp_ntz, priority string, "
        "incident_state string, channel string, category string, category_2 string, short_description string, country string, domain string, "
        "company string, service_offering string, assignment_group string, made_sla string, is_critical boolean, is_resolved boolean"
    )
    rest = ("FR", "EU", "Acme", "Mail", "G1", "true", False, True)
    rows = [
        ("A", day(9), day(1), day(1, 2), None, "High", "Closed", "Email", "Hardware", "X", ' say "hi",\n ok ', *rest),
        ("B", day(9), day(2), day(2, 4), day(3), "High", "Closed", "Phone", "Hardware", "X", "b", *rest),
        ("C", day(9), day(3), None, None, "Low", "New", "Phone", "Software", None, "c", *rest),
    ]
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/incidents.parquet")
    decided = [(1, "A", "Network", "ML", 0.1, day(4)), (2, "A", " Network", "Keyword", 0.7, day(5)), (3, "B", "Network", "LLM", 0.85, day(4)), (4, "Z", "Storage", "ML", 0.5, day(4))]
    log = "triage_id bigint, number string, predicted_category string, classification_method string, confidence double, triaged_at timestamp_ntz"
    spark.createDataFrame(decided, log).write.parquet(f"{root}/triage_log.parquet")
    spark.createDataFrame([("the", "general")], "word string, list_name string").write.parquet(f"{root}/stop_words.parquet")
    spark.createDataFrame([], "word string, lemma string").write.parquet(f"{root}/lemma_exceptions.parquet")
    lexicon = "word string, kind string, polarity int, subjectivity int, multiplier int"
    spark.createDataFrame([("ok", "polarity", 50, 50, None)], lexicon).write.parquet(f"{root}/sentiment_lexicon.parquet")
    return root


def test_panels_use_the_assigned_category(spark, folder):
    rows = {tuple(r) for r in refresh.assigned_category_panels(spark, folder).collect()}
    assert rows == {
        ("daily_trend", "2024-01-01", "Network", 1, None),
        ("daily_trend", "2024-01-02", "Network", 1, None),
        ("category_distribution", "Network", None, 2, 1.0),
        ("category_subcategory_tree", "Network", None, 2, None),
        ("category_subcategory_tree", "Network", "X", 2, None),
        ("channel_category_tree", "Email", None, 1, None),
        ("channel_category_tree", "Email", "Network", 1, None),
        ("channel_category_tree", "Phone", None, 1, None),
        ("channel_category_tree", "Phone", "Network", 1, None),
        ("resolution_box_stats", "Network", "High", 2, 3.0),
        ("reopens_by_category", "Network", None, 2, 50.0),
        ("weekly_mttr", "2024-01-01", "Network", 2, 3.0),
    }


def test_a_stored_categorisation_takes_the_place_of_the_log(spark, folder):
    stored = spark.createDataFrame([("C", "Storage", "ML", 0.9)], "number string, predicted_category string, classification_method string, confidence double")
    assert [r["category"] for r in dashboard.category_distribution(spark, folder, stored).collect()] == ["Storage"]
    panels = refresh.assigned_category_panels(spark, folder, stored)
    assert {(r["label_1"], r["tickets"]) for r in panels.where("panel = 'reopens_by_category'").collect()} == {("Storage", 1)}
    refreshed = {r["panel"]: r["path"] for r in dashboard_paths(spark, folder, stored)}
    assert [r["category"] for r in spark.read.parquet(refreshed["category_distribution"]).collect()] == ["Storage"]
    table = {r["number"]: r["predicted_category"] for r in ingest.export_categorized_csv(spark, folder, categorised=stored).collect()}
    assert table == {"A": None, "B": None, "C": "Storage"}


def dashboard_paths(spark, folder, stored):
    return refresh.dashboard_refresh(spark, folder, categorised=stored).collect()


def test_download_reads_back_without_loss(spark, folder):
    rows = {tuple(r) for r in ingest.export_categorized_csv(spark, folder).collect()}
    assert rows == {
        ("A", ' say "hi",\n ok ', "Hardware", " Network", "Keyword", 0.7),
        ("B", "b", "Hardware", "Network", "LLM", 0.85),
        ("C", "c", "Software", None, None, None),
    }
