"""Dashboard aggregates over current tickets (one row per ticket number).

Every function takes the current-ticket frame (see sources.tables) and returns
the table behind one dashboard panel. All are hash aggregates with map-side
partial aggregation; windows only ever run over already-aggregated rows whose
count is bounded by a label vocabulary (categories, priorities, days).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.operators.quantiles import approx_group_quantiles, exact_group_quantiles

CLOSED_STATES = ("Resolved", "Closed", "Canceled")


def _cat() -> Column:
    return C.clean_category("category")


# ---------------------------------------------------------------- filters


def filter_domain(t: DataFrame, domain: str | None = "All") -> DataFrame:
    """Keep one business domain; 'All' (or no domain column) keeps everything."""
    if domain is None or domain == "All" or "domain" not in t.columns:
        return t
    return t.where(F.col("domain") == F.lit(domain))


def filter_category(t: DataFrame, category: str | None = None) -> DataFrame:
    """Keep tickets whose stripped category equals `category` exactly; None keeps all."""
    if category is None:
        return t
    return t.where(_cat() == F.lit(category))


def filter_methods(decisions: DataFrame, methods=None) -> DataFrame:
    """Keep decisions whose method is in `methods` (None in the set keeps null methods)."""
    if methods is None:
        return decisions
    methods = list(methods)
    named = [m for m in methods if m is not None]
    cond = F.col("classification_method").isin(named) if named else F.lit(False)
    if any(m is None for m in methods):
        cond = cond | F.col("classification_method").isNull()
    return decisions.where(F.coalesce(cond, F.lit(False)))


def complete_cases(t: DataFrame, cols) -> DataFrame:
    return t.select(*cols).dropna()


# ---------------------------------------------------------------- features


def ticket_features(t: DataFrame) -> DataFrame:
    """Per-ticket derived columns shared by the dashboard panels."""
    created = F.col("created")
    d = F.to_date(created)
    return t.select(
        "number",
        C.resolution_hours().alias("resolution_hours"),
        d.alias("created_date"),
        F.hour(created).alias("created_hour"),
        C.weekday_name(created).alias("weekday"),
        C.week_start(d).alias("week_start"),
        C.month_label(created).alias("month"),
        C.sla_met().alias("sla_met"),
        F.col("last_reopened_at").isNotNull().alias("reopened"),
        C.combined_text(available=t.columns).alias("text"),
    )


# ---------------------------------------------------------------- headline numbers


def _kpi_aggs(columns) -> list[Column]:
    """The five headline numbers; each formula is chosen by column presence."""
    n = F.count(F.lit(1))
    if "created" in columns and "resolved" in columns:
        avg_h = F.avg(C.resolution_hours())
    elif "resolve_time" in columns:
        avg_h = F.avg(F.when(~F.isnan("resolve_time"), F.col("resolve_time")))
    elif "business_resolve_time" in columns:
        avg_h = F.avg(F.when(~F.isnan("business_resolve_time"), F.col("business_resolve_time")))
    else:
        avg_h = F.lit(None).cast("double")
    crit = F.count_if(C.is_true("is_critical")) if "is_critical" in columns else F.lit(0).cast("bigint")
    if "is_resolved" in columns:
        res = F.count_if(C.is_true("is_resolved"))
    elif "is_closed" in columns:
        res = F.count_if(C.is_true("is_closed"))
    else:
        res = F.lit(0).cast("bigint")
    sla = F.count_if(C.sla_met()) if "made_sla" in columns else F.lit(0).cast("bigint")
    return [
        n.alias("total_incidents"),
        crit.cast("bigint").alias("critical_incidents"),
        C.round_half_even(F.coalesce(avg_h, F.lit(0.0))).alias("avg_resolution_hours"),
        C.round_half_even(F.coalesce(C.pct(res, n), F.lit(0.0))).alias("resolution_rate_pct"),
        C.round_half_even(F.coalesce(C.pct(sla, n), F.lit(0.0))).alias("sla_compliance_pct"),
    ]


def kpi_metrics(t: DataFrame) -> DataFrame:
    """One row of headline numbers; zeros on empty input."""
    return t.agg(*_kpi_aggs(t.columns))


def kpi_by_domain(t: DataFrame) -> DataFrame:
    return t.where(F.col("domain").isNotNull()).groupBy("domain").agg(*_kpi_aggs(t.columns))


# ---------------------------------------------------------------- counts and trends


def daily_trend(t: DataFrame) -> DataFrame:
    return (
        t.where(F.col("created").isNotNull())
        .select(F.to_date("created").alias("created_date"), _cat().alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("created_date", "category")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def _shared_and_ranked(counts: DataFrame, count_col: str, key: str) -> DataFrame:
    """Add share of total and a 1-based rank; runs on the aggregated rows only."""
    everything = Window.partitionBy()
    order = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(everything)).withColumn(
        "rank", F.row_number().over(order)
    )


def category_distribution(t: DataFrame) -> DataFrame:
    counts = (
        t.select(_cat().alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    return _shared_and_ranked(counts, "tickets", "category").select("category", "tickets", "share", "rank")


def weekday_hour_heatmap(t: DataFrame) -> DataFrame:
    """Tickets with a priority per (weekday, hour), zero-filled over observed weekdays x hours."""
    cells = (
        t.where(F.col("created").isNotNull())
        .groupBy(C.weekday_name("created").alias("weekday"), F.hour("created").alias("hour"))
        .agg(F.count("priority").alias("tickets"))
    )
    axes = cells.agg(F.collect_set("weekday").alias("wd"), F.collect_set("hour").alias("hr"))
    grid = axes.select(F.explode("wd").alias("weekday"), "hr").select("weekday", F.explode("hr").alias("hour"))
    return grid.join(cells, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets")
    )


def weekday_counts(t: DataFrame) -> DataFrame:
    """Seven rows Monday..Sunday; a weekday without tickets has null tickets."""
    spark = t.sparkSession
    counts = (
        t.where(F.col("created").isNotNull())
        .groupBy((F.weekday(F.to_date("created")) + 1).alias("day_no"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    # 2024-01-01 is a Monday; days 1..7 give the English weekday names in order.
    spine = spark.range(1, 8).select(F.col("id").cast("int").alias("day_no")).withColumn(
        "weekday", F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("day_no") - 1), "EEEE")
    )
    return spine.join(counts, "day_no", "left").select("weekday", "day_no", F.col("tickets").cast("bigint"))


def country_counts(t: DataFrame) -> DataFrame:
    if "country" not in t.columns:
        return t.sparkSession.createDataFrame([], "country string, tickets bigint")
    return t.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("tickets"))


def priority_state_counts(t: DataFrame, category: str | None = None) -> DataFrame:
    t = filter_category(t, category)
    return (
        t.where(F.col("priority").isNotNull() & F.col("incident_state").isNotNull())
        .groupBy("priority", "incident_state")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def _two_level_tree(df: DataFrame, parent: str, child: str) -> DataFrame:
    """rollup(parent, child) without the grand total; level 1 = parent subtotal."""
    out = (
        df.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
        .rollup(parent, child)
        .agg(F.count(F.lit(1)).alias("tickets"), F.grouping_id().alias("_gid"))
        .where(F.col("_gid") < 3)
    )
    return out.select(
        F.when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"), parent, child, "tickets"
    )


def priority_state_hierarchy(t: DataFrame, category: str | None = None) -> DataFrame:
    return _two_level_tree(filter_category(t, category), "priority", "incident_state")


def category_subcategory_tree(t: DataFrame) -> DataFrame:
    return _two_level_tree(t.select(_cat().alias("category"), "category_2"), "category", "category_2")


def channel_category_tree(t: DataFrame) -> DataFrame:
    return _two_level_tree(t.select("channel", _cat().alias("category")), "channel", "category")


def facet_counts(t: DataFrame) -> DataFrame:
    keys = ["company", "service_offering", "channel"]
    return t.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("tickets"))


# ---------------------------------------------------------------- resolution time


def _resolution_values(t: DataFrame) -> DataFrame:
    return t.select("priority", C.resolution_hours().alias("hours")).where(
        F.col("priority").isNotNull() & F.col("hours").isNotNull()
    )


def _boxes(values: DataFrame, group: str) -> DataFrame:
    """Per group of (group, hours): size, exact quartiles and the fences 1.5 IQR beyond them."""
    q = exact_group_quantiles(values, group, "hours", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return q.withColumns({"low_fence": F.col("q1") - reach, "high_fence": F.col("q3") + reach})


def _box_stats(values: DataFrame, group: str) -> DataFrame:
    inside = F.col("hours").between(F.col("low_fence"), F.col("high_fence"))
    return values.join(_boxes(values, group), group).groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("hours") >= F.col("low_fence"), F.col("hours"))).alias("lower_whisker"),
        F.max(F.when(F.col("hours") <= F.col("high_fence"), F.col("hours"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )


def resolution_box_stats(t: DataFrame, category: str) -> DataFrame:
    """Exact quartiles (linear interpolation), 1.5 IQR whiskers and outlier count per priority."""
    return _box_stats(_resolution_values(filter_category(t, category)), "priority")


def _grouped_resolutions(t: DataFrame) -> DataFrame:
    """number, hours and box (category, priority) of tickets that have all of them."""
    return t.select("number", _cat().alias("category"), "priority", C.resolution_hours().alias("hours")).dropna(
        subset=["category", "priority", "hours"]
    ).select("number", "hours", F.struct("category", "priority").alias("box"))


def resolution_boxes(t: DataFrame) -> DataFrame:
    """The box plot of every category and priority, as in resolution_box_stats."""
    return _box_stats(_grouped_resolutions(t).select("box", "hours"), "box").select("box.*", "*").drop("box")


def resolution_outliers(t: DataFrame) -> DataFrame:
    """Tickets beyond the fences of their category's and priority's box plot."""
    values = _grouped_resolutions(t)
    return values.join(_boxes(values.select("box", "hours"), "box"), "box").where(~F.col("hours").between(F.col("low_fence"), F.col("high_fence"))).select(
        "number", "box.category", "box.priority", F.col("hours").alias("resolution_hours"), "q1", "median", "q3"
    )


def approx_resolution_quantiles(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and p95 per priority from mergeable sketches (partial aggregation)."""
    out = approx_group_quantiles(
        _resolution_values(t), "priority", "hours", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}, accuracy
    )
    return out.select("priority", F.col("n").cast("bigint"), "q1", "median", "q3", "p95")


def weekly_mttr(t: DataFrame) -> DataFrame:
    kept = t.where(F.col("created").isNotNull() & F.col("resolved").isNotNull()).select(
        C.week_start(F.to_date("created")).alias("week_start"),
        _cat().alias("category"),
        C.resolution_hours().alias("hours"),
    )
    return (
        kept.where(F.col("category").isNotNull())
        .groupBy("week_start", "category")
        .agg(F.count(F.lit(1)).alias("tickets"), F.avg("hours").alias("mttr_hours"))
    )


# ---------------------------------------------------------------- reopen analysis


def reopen_summary(t: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    r = F.count("last_reopened_at") if "last_reopened_at" in t.columns else F.lit(0).cast("bigint")
    return t.agg(
        r.cast("bigint").alias("reopened"),
        C.round_half_even(F.coalesce(C.pct(r, n), F.lit(0.0))).alias("reopen_pct"),
    )


def reopens_by_category(t: DataFrame) -> DataFrame:
    counts = (
        t.select(_cat().alias("category"), "last_reopened_at")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("total"), F.count("last_reopened_at").alias("reopened"))
        .withColumn("reopen_pct", C.pct(F.col("reopened"), F.col("total")))
    )
    order = Window.orderBy(F.col("reopened").desc(), F.col("category").asc())
    return counts.withColumn("rank", F.row_number().over(order)).select(
        "category", "total", "reopened", "reopen_pct", "rank"
    )


# ---------------------------------------------------------------- ticket flow


def _flow_kept(t: DataFrame) -> DataFrame:
    return t.select("channel", _cat().alias("category"), "priority", "incident_state").dropna()


def flow_edges(t: DataFrame) -> DataFrame:
    """Counts of channel->category, category->priority, priority->state on complete tickets."""
    k = _flow_kept(t)
    pairs = F.array(
        F.struct(F.lit(1).alias("stage"), F.col("channel").alias("source"), F.col("category").alias("target")),
        F.struct(F.lit(2).alias("stage"), F.col("category").alias("source"), F.col("priority").alias("target")),
        F.struct(F.lit(3).alias("stage"), F.col("priority").alias("source"), F.col("incident_state").alias("target")),
    )
    return (
        k.select(F.explode(pairs).alias("e"))
        .groupBy(F.col("e.stage").alias("stage"), F.col("e.source").alias("source"), F.col("e.target").alias("target"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def flow_nodes(t: DataFrame) -> DataFrame:
    """One numbered node per (stage, label), numbered stage by stage, then by label."""
    k = _flow_kept(t)
    labels = F.array(
        *[F.struct(F.lit(i + 1).alias("stage"), F.col(c).alias("label")) for i, c in enumerate(k.columns)]
    )
    nodes = k.select(F.explode(labels).alias("n")).select("n.stage", "n.label").distinct()
    order = Window.orderBy("stage", "label")
    return nodes.select(
        (F.row_number().over(order) - 1).cast("int").alias("node_id"), F.col("stage").cast("int"), "label"
    )


# ---------------------------------------------------------------- period and change reports


def period_report(t: DataFrame, end=None, days: int = 30) -> DataFrame:
    """Volume and mean resolution time over [end-days+1, end] against the range just before it."""
    t = t.where(F.col("created").isNotNull()).select(
        F.to_date("created").alias("d"), C.resolution_hours().alias("hours"), "resolved"
    )
    end_col = F.lit(end).cast("date") if end is not None else t.select(F.max("d")).scalar()
    start = F.date_sub(end_col, days - 1)
    prev_start, prev_end = F.date_sub(end_col, 2 * days - 1), F.date_sub(end_col, days)
    cur = (F.col("d") >= start) & (F.col("d") <= end_col)
    prev = (F.col("d") >= prev_start) & (F.col("d") <= prev_end)
    r = t.agg(
        F.count_if(cur).alias("tickets"),
        F.count_if(prev).alias("prev_tickets"),
        F.avg(F.when(cur & F.col("resolved").isNotNull(), F.col("hours"))).alias("mttr_hours"),
        F.avg(F.when(prev & F.col("resolved").isNotNull(), F.col("hours"))).alias("prev_mttr_hours"),
    )

    def change(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, 100.0 * (F.col(a) - F.col(b)) / F.col(b))

    return r.select(
        start.alias("period_start"),
        end_col.alias("period_end"),
        "tickets",
        "prev_tickets",
        change("tickets", "prev_tickets").cast("double").alias("ticket_change_pct"),
        "mttr_hours",
        "prev_mttr_hours",
        change("mttr_hours", "prev_mttr_hours").cast("double").alias("mttr_change_pct"),
    )


def change_risk_distribution(changes: DataFrame) -> DataFrame:
    counts = changes.groupBy(F.lower(C.strip("risk")).alias("risk")).agg(F.count(F.lit(1)).alias("changes"))
    return counts.withColumn("share", F.col("changes") / F.sum("changes").over(Window.partitionBy()))


# ---------------------------------------------------------------- previews and subsets


def domain_tickets(t: DataFrame, domain: str = "All") -> DataFrame:
    return filter_domain(t, domain).select("number", "domain", "category", "created")


def category_tickets(t: DataFrame, category: str | None = None) -> DataFrame:
    return filter_category(t, category).select("number", "category", "priority", "incident_state")


def ticket_preview(t: DataFrame, n: int = 10) -> DataFrame:
    if n not in (10, 50):
        raise ValueError("preview size must be 10 or 50")
    cols = ["number", "short_description", "created", "priority", "incident_state", "category"]
    return t.select(*cols).orderBy("number").limit(n)


def group_scorecard(t: DataFrame) -> DataFrame:
    return (
        t.where(F.col("assignment_group").isNotNull())
        .groupBy("assignment_group")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(~F.coalesce(F.col("incident_state").isin(*CLOSED_STATES), F.lit(False))).alias("open"),
            F.count_if(C.is_true("is_critical")).alias("critical"),
            F.avg(C.resolution_hours()).alias("mttr_hours"),
            C.pct(F.count_if(C.sla_met()), F.count(F.lit(1))).alias("sla_pct"),
            C.pct(F.count("last_reopened_at"), F.count(F.lit(1))).alias("reopen_pct"),
        )
    )
