"""Hand-computed cases on small rows built here (all values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicelens.functions.masking import mask_sensitive
from servicelens.functions import columns as C
from servicelens.operators import classify as CL
from servicelens.operators import forecast as FC
from servicelens.operators import metrics as M
from servicelens.operators import recurring as RC
from servicelens.operators import text as TX
from servicelens.operators import triage as TR
from servicelens.operators.fingerprint import frame_fingerprint
from tests.helpers import lexicon, word_lists

FC_SCHEMA = "rank int, category string, month string, forecast double, confidence_score double"
TICKET_SCHEMA = (
    "number string, created timestamp_ntz, resolved timestamp_ntz, made_sla string, is_critical boolean, "
    "is_resolved boolean, priority string, category string, last_reopened_at timestamp_ntz"
)


def T(spark, rows):
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_sla_counts_only_true_text(spark):
    rows = [(f"INC{i}", None, None, v, None, None, None, None, None) for i, v in enumerate(["TRUE", "true", "1", "yes", None])]
    r = M.kpi_metrics(T(spark, rows)).first()
    assert r["total_incidents"] == 5 and r["sla_compliance_pct"] == 40.0


def test_empty_input_gives_zero_kpis(spark):
    r = M.kpi_metrics(T(spark, [])).first()
    assert tuple(r) == (0, 0, 0.0, 0.0, 0.0)


def test_negative_resolution_is_kept(spark):
    rows = [("INC1", ts("2024-01-01 10:00:00"), ts("2024-01-01 08:30:00"), None, None, None, None, None, None)]
    r = M.ticket_features(T(spark, rows)).first()
    assert r["resolution_hours"] == -1.5


def test_sunday_belongs_to_week_starting_monday(spark):
    rows = [("INC1", ts("2024-01-07 23:00:00"), None, None, None, None, None, None, None)]
    r = M.ticket_features(T(spark, rows)).first()
    assert r["week_start"] == dt.date(2024, 1, 1) and r["weekday"] == "Sunday"


def test_box_stats_example(spark):
    base = ts("2024-01-01 00:00:00")
    rows = [(f"INC{h}", base, base + dt.timedelta(hours=h), None, None, None, "1 - Critical", "Network", None) for h in (1, 2, 3, 10)]
    r = M.resolution_box_stats(T(spark, rows), "Network").first()
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (4, 1.75, 2.5, 4.75)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 3.0, 1)


def test_null_priority_not_counted_in_heatmap_or_tree(spark):
    base = ts("2024-01-01 09:00:00")
    rows = [("INC1", base, None, None, None, None, None, "A", None), ("INC2", base, None, None, None, None, "P1", "A", None)]
    t = T(spark, rows)
    assert M.weekday_hour_heatmap(t).first()["tickets"] == 1
    assert M.priority_state_counts(t.withColumn("incident_state", F.lit("New"))).count() == 1


def test_confidence_one_falls_in_last_bin_and_null_method_is_not_llm(spark):
    d = spark.createDataFrame(
        [("A", "ML", 1.0), ("B", None, 0.0), ("C", "LLM", 0.5)], "number string, classification_method string, confidence double"
    )
    h = {r["bin"]: r["decisions"] for r in TR.confidence_histogram(d).collect()}
    assert len(h) == 20 and h[20] == 1 and h[1] == 1 and sum(h.values()) == 2
    s = TR.classification_summary(d).first()
    assert s["avg_confidence_non_llm"] == 0.5


def test_masking_rules(spark):
    # Made-up notes holding an address, an impossible IP, a ticket id, a request id and a timestamp.
    df = spark.createDataFrame(
        [("mail josé@exämple.com. now",), ("host 999.1.1.1 down",), ("see inc12 and INC0042",), ("RITM77 at 2023-01-05T10:43:34",), (None,)],
        "x string",
    )
    got = [r[0] for r in df.select(mask_sensitive("x")).collect()]
    assert got == [
        "mail user@domain.com now",
        "host XXX.XXX.XXX.XXX down",
        "see inc12 and INCXXXXX",
        "RITMXXXXX at 2025-XX-XX XX:XX:XX",
        None,
    ]


def test_reply_validation(spark):
    df = spark.createDataFrame([("Network\n",), ("network",), (None,), ("Category: Network",), (" Backup & Recovery ",)], "reply string")
    got = [tuple(r[0]) for r in df.select(CL.validate_reply(F.col("reply"))).collect()]
    assert got == [("Network", 0.85), ("Other", 0.5), ("Other", 0.5), ("Other", 0.5), ("Backup & Recovery", 0.85)]


def test_rca_split(spark):
    df = spark.createDataFrame(
        [("Root Cause Analysis: disk full\nRecommendations: add space",), ("no marker here",),
         ("a Recommendations: b Recommendations: c",)],
        "reply string",
    )
    got = [tuple(r[0]) for r in df.select(RC.split_rca(F.col("reply"))).collect()]
    assert got == [("disk full", "add space"), ("no marker here", None), ("a", "b")]


def test_forecast_alert_severity(spark):
    df = spark.createDataFrame(
        [(1, "A", "2025-01", 5.0, 70.0), (2, "B", "2025-01", 4.0, 70.1), (3, "C", "2025-01", 3.0, None)], FC_SCHEMA
    )
    assert [r["severity"] for r in FC.forecast_alerts(df).orderBy("alert_id").collect()] == ["Warning", "Critical", "Critical"]



def test_linear_series_is_extrapolated(spark):
    base = [("2024-10-15", 10), ("2024-11-15", 20), ("2024-12-15", 30)]
    rows = []
    for day, n in base:
        for i in range(n):
            rows.append((f"INC{day}{i}", ts(day + " 08:00:00"), None, None, None, None, None, "Network", None))
    series = FC.monthly_series(T(spark, rows))
    r = FC.forecast_next(series).first()
    assert r["month"] == "2025-01" and r["forecast"] == pytest.approx(40.0)
    assert r["confidence_score"] == pytest.approx(100.0 * (1 - 10 / 50))


def test_fingerprint_ignores_order_but_not_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(3, "z"), (1, "x"), (2, "y")], "k int, v string")
    c = spark.createDataFrame([(3, "z"), (1, "x"), (2, "y"), (2, "y")], "k int, v string")
    assert frame_fingerprint(a) == frame_fingerprint(b) != frame_fingerprint(c)


def small_lists(spark):
    return word_lists(spark, general=("the", "and"), bigram=("issue",), lemmas={"mice": "mouse"})


def test_tokens_and_lemmas(spark):
    t = spark.createDataFrame([("1", "The MICE and batteries,  boxes classes status virus ties"), ("2", "")], "number string, short_description string")
    got = {r["number"]: r["tokens"] for r in TX.clean_tokens(t, small_lists(spark)).collect()}
    assert got == {"1": ["mouse", "batteries,", "box", "class", "status", "virus", "tie"], "2": []}


def test_bigrams_stay_within_one_text(spark):
    rows = [("1", "A", "Printer issue jammed again"), ("2", "A", "x"), ("3", "A", "jammed again"), ("4", None, "jammed again")]
    t = spark.createDataFrame(rows, "number string, category string, short_description string")
    got = {tuple(r) for r in TX.bigram_counts(t, small_lists(spark)).collect()}
    assert got == {("A", "printer jammed", 1), ("A", "jammed again", 2)}


def test_sentiment_negation_and_intensifier(spark):
    texts = ["not very good", "good and slow", "nothing here", "don't good"]
    t = spark.createDataFrame([(str(i), x) for i, x in enumerate(texts)], "number string, short_description string")
    lex = lexicon(spark, {"good": (70, 60), "slow": (-30, 39)}, {"very": 130}, ["not"])
    got = [tuple(r)[1:] for r in TX.sentiment_scores(t, lex).orderBy("number").collect()]
    assert got[0] == pytest.approx((-0.455, 0.78))
    assert got[1] == pytest.approx((0.2, 0.495))
    assert got[2] == (0.0, 0.0)
    assert got[3] == pytest.approx((-0.35, 0.6))


def test_spellings_of_one_word_are_settled_by_their_order(spark):
    # Neither spelling is in lower case.
    t = spark.createDataFrame([("1", "slow")], "number string, short_description string")
    assert TX.sentiment_scores(t, lexicon(spark, {"Slow": (-80, 10), "SLOW": (-20, 10)})).first()["polarity"] == -0.2


def test_keyword_rules_whole_words_and_ties(spark):
    rules = spark.createDataFrame(
        [("Network", " VPN", 2), ("Network", "vpn", 4), ("Security", "vpn token", 4), ("Hardware", "server", 1), ("Infra", "server", 1)],
        "category string, keyword string, weight int",
    )
    t = spark.createDataFrame(
        [("1", "VPN   Token broken", None, None), ("2", "myvpn down", None, None), ("3", "server", None, None), ("4", None, None, None)],
        "number string, short_description string, service_offering string, assignment_group string",
    )
    got = {r["number"]: (r["category"], r["confidence"]) for r in CL.keyword_classify(t, rules).collect()}
    assert got["1"] == ("Network", 0.5) and got["2"] == (None, 0.0)
    assert got["3"] == ("Hardware", 0.5) and got["4"] == (None, 0.0)


def test_category_trimmed_but_case_kept(spark):
    rows = [("INC1", None, None, None, None, None, None, " Network", None), ("INC2", None, None, None, None, None, None, "network", None)]
    got = {r["category"]: r["tickets"] for r in M.category_distribution(T(spark, rows)).collect()}
    assert got == {"Network": 1, "network": 1}


def test_keywords_may_have_punctuation_at_their_edges(spark):
    rules = spark.createDataFrame(
        [("Software", "c++", 3), ("Network", "vpn  client", 2), ("Network", "vpn", 1)], "category string, keyword string, weight int"
    )
    t = spark.createDataFrame(
        [("1", "C++ build fails", None, None), ("2", "vpn client-side", None, None), ("3", "ac++x", None, None)],
        "number string, short_description string, service_offering string, assignment_group string",
    )
    got = {r["number"]: (r["category"], r["confidence"]) for r in CL.keyword_classify(t, rules).collect()}
    assert got == {"1": ("Software", 1.0), "2": ("Network", 1.0), "3": (None, 0.0)}


def test_kpi_formulas_follow_column_presence(spark):
    rows = [("INC1", 2.0, True, None), ("INC2", float("nan"), None, True), ("INC3", 4.0, None, None)]
    t = spark.createDataFrame(rows, "number string, resolve_time double, is_closed boolean, is_critical boolean")
    r = M.kpi_metrics(t).first()
    # No created/resolved: mean resolve_time (NaN ignored); no is_resolved: is_closed; no made_sla: 0.
    assert tuple(r) == (3, 1, 3.0, 33.33, 0.0)


def test_required_columns_are_named(spark):
    from servicelens.sources.exports import require_columns

    df = spark.createDataFrame([("a", "b", "c")], "short_description string, service_offering string, assignment_group string")
    with pytest.raises(ValueError, match="missing required columns: created"):
        require_columns(df)
    empty = spark.createDataFrame([], "short_description string, service_offering string, assignment_group string, created timestamp_ntz")
    with pytest.raises(ValueError, match="no data rows"):
        require_columns(empty)


def test_junk_created_is_null_counted_but_not_trended(spark):
    raw = spark.createDataFrame([("INC1", "junk"), ("INC2", "2024-01-07 23:00:00")], "number string, created_text string")
    t = raw.select("number", C.parse_timestamp("created_text").alias("created")).withColumn("category", F.lit("Network"))
    assert [r["created"] for r in t.orderBy("number").collect()] == [None, ts("2024-01-07 23:00:00")]
    assert M.kpi_metrics(t).first()["total_incidents"] == 2
    assert M.daily_trend(t).first()["tickets"] == 1


def test_all_text_null_gives_empty_text_neutral_and_no_tokens(spark):
    cols = "number string, short_description string, additional_comments string, work_notes string, comments_and_work_notes string, description string"
    t = spark.createDataFrame([("INC1", None, None, None, None, None)], cols)
    lex = lexicon(spark, {"good": (70, 60)})
    assert TX.sentiment_scores(t, lex).first()[1:] == (0.0, 0.0)
    assert TX.clean_tokens(t, small_lists(spark)).first()["tokens"] == []
    assert M.ticket_features(
        t.withColumn("created", F.lit(None).cast("timestamp_ntz")).withColumn("resolved", F.lit(None).cast("timestamp_ntz"))
        .withColumn("made_sla", F.lit(None).cast("string")).withColumn("last_reopened_at", F.lit(None).cast("timestamp_ntz"))
    ).first()["text"] == ""


def test_weekday_counts_has_seven_rows_with_null_for_empty_days(spark):
    rows = [("INC1", ts("2024-01-01 09:00:00"), None, None, None, None, None, None, None),
            ("INC2", ts("2024-01-08 10:00:00"), None, None, None, None, None, None, None)]
    got = [(r["weekday"], r["day_no"], r["tickets"]) for r in M.weekday_counts(T(spark, rows)).orderBy("day_no").collect()]
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert got == [(d, i + 1, 2 if i == 0 else None) for i, d in enumerate(days)]


def test_heatmap_zero_fills_observed_grid(spark):
    rows = [("INC1", ts("2024-01-01 09:00:00"), None, None, None, None, "P1", None, None),
            ("INC2", ts("2024-01-02 14:00:00"), None, None, None, None, "P2", None, None)]
    got = {(r["weekday"], r["hour"]): r["tickets"] for r in M.weekday_hour_heatmap(T(spark, rows)).collect()}
    assert got == {("Monday", 9): 1, ("Monday", 14): 0, ("Tuesday", 9): 0, ("Tuesday", 14): 1}


def test_period_report_without_previous_tickets(spark):
    base = ts("2024-03-01 08:00:00")
    rows = [(f"INC{i}", base + dt.timedelta(days=i), base + dt.timedelta(days=i, hours=2), None, None, None, None, None, None) for i in range(3)]
    r = M.period_report(T(spark, rows), days=30).first()
    assert (r["period_start"], r["period_end"]) == (dt.date(2024, 2, 3), dt.date(2024, 3, 3))
    assert (r["tickets"], r["prev_tickets"], r["ticket_change_pct"], r["mttr_hours"]) == (3, 0, None, 2.0)
    assert r["prev_mttr_hours"] is None and r["mttr_change_pct"] is None


def test_method_filter_names_null_explicitly(spark):
    d = spark.createDataFrame([(1, "ML"), (2, None), (3, "LLM")], "triage_id bigint, classification_method string")
    assert sorted(r[0] for r in M.filter_methods(d, ["ML"]).collect()) == [1]
    assert sorted(r[0] for r in M.filter_methods(d, ["ML", None]).collect()) == [1, 2]
    assert sorted(r[0] for r in M.filter_methods(d, None).collect()) == [1, 2, 3]
