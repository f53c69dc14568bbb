"""Recompute every dashboard panel and store the tables together, for one domain or by assigned category.

The current-ticket snapshot of the domain is written once (cutting lineage,
so the shuffle that builds it runs once, not once per panel) and every panel
is computed from that stored copy into `<out>/<panel>`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import metrics as M
from servicelens.operators import text as TX
from servicelens.operators.panels import panel_rows
from servicelens.plans.sqlparts import CAT, DECISIONS, HOURS, TICKETS
from servicelens.plans.text import lexicon, word_lists
from servicelens.session import new_run_dir
from servicelens.sources.tables import decisions, tickets

PANELS = {
    "kpi_metrics": M.kpi_metrics,
    "daily_trend": M.daily_trend,
    "category_distribution": M.category_distribution,
    "weekday_hour_heatmap": M.weekday_hour_heatmap,
    "weekday_counts": M.weekday_counts,
    "country_counts": M.country_counts,
    "priority_state_counts": M.priority_state_counts,
    "priority_state_hierarchy": M.priority_state_hierarchy,
    "category_subcategory_tree": M.category_subcategory_tree,
    "channel_category_tree": M.channel_category_tree,
    "reopen_summary": M.reopen_summary,
    "reopens_by_category": M.reopens_by_category,
    "weekly_mttr": M.weekly_mttr,
    "flow_edges": M.flow_edges,
    "flow_nodes": M.flow_nodes,
    "facet_counts": M.facet_counts,
    "group_scorecard": M.group_scorecard,
    "resolution_boxes": M.resolution_boxes,
    "approx_resolution_quantiles": M.approx_resolution_quantiles,
}


def busiest_domain(t: DataFrame) -> str | None:
    r = t.where(F.col("domain").isNotNull()).groupBy("domain").count().orderBy(F.desc("count"), "domain").first()
    return r["domain"] if r else None


def store_panels(spark: SparkSession, table_dir: str, base: DataFrame, run: str, parallelism: int = 4) -> dict[str, str]:
    """Write every panel of the stored tickets `base` to `<run>/panels/<panel>`; returns each one's path."""
    panels = dict(PANELS)
    lists = word_lists(spark, table_dir)
    TX.scored_tickets(base, lexicon(spark, table_dir)).write.parquet(f"{run}/sentiment")
    scored = spark.read.parquet(f"{run}/sentiment")
    panels["bigram_counts"] = lambda x: TX.bigram_counts(x, lists)
    panels["sentiment_summary"] = lambda _: TX.summarise_sentiment(scored)
    panels["category_scorecard"] = lambda _: TX.score_categories(scored)

    def build(item):
        name, fn = item
        path = f"{run}/panels/{name}"
        fn(base).write.parquet(path)
        return name, path

    # Panels are independent jobs: submit them concurrently so small ones share the cluster.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(build, panels.items()))


def dashboard_refresh(
    spark: SparkSession,
    table_dir: str,
    domain: str | None = None,
    out: str | None = None,
    parallelism: int = 4,
    categorised: DataFrame | None = None,
) -> DataFrame:
    """Write every panel table for `domain` (default: the busiest domain); returns (panel, rows, path).

    With `categorised` (a stored result of categorize_incidents) the panels use its categories.
    """
    run = out or new_run_dir(spark, "dashboard")
    t = tickets(spark, table_dir, categorised)
    domain = domain if domain is not None else busiest_domain(t)
    M.filter_domain(t, domain).write.parquet(f"{run}/tickets")
    paths = store_panels(spark, table_dir, spark.read.parquet(f"{run}/tickets"), run, parallelism)
    written = [(domain, name, spark.read.parquet(path).count(), path) for name, path in paths.items()]
    return spark.createDataFrame(written, "domain string, panel string, rows bigint, path string")


#: The panels by category that are shown together, and where each is stored.
CATEGORY_PANELS = {
    "daily_trend": "daily_trend",
    "category_distribution": "category_distribution",
    "category_subcategory_tree": "category_subcategory_tree",
    "channel_category_tree": "channel_category_tree",
    "resolution_box_stats": "resolution_boxes",
    "reopens_by_category": "reopens_by_category",
    "weekly_mttr": "weekly_mttr",
}


def assigned_category_panels(
    spark: SparkSession, table_dir: str, categorised: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """The panels by the category that automatic categorisation assigned to each ticket.

    That is the current decision of the triage log or, if given, of a stored result of
    categorize_incidents. Every dashboard panel is stored below `out` with all its columns;
    returned are those by category, as rows of one table.
    """
    run = out or new_run_dir(spark, "assigned-category-panels")
    t = tickets(spark, table_dir, decisions(spark, table_dir) if categorised is None else categorised)
    t.write.parquet(f"{run}/tickets")
    paths = store_panels(spark, table_dir, spark.read.parquet(f"{run}/tickets"), run)
    return panel_rows({panel: spark.read.parquet(paths[stored]) for panel, stored in CATEGORY_PANELS.items()})


# ------------------------------------------------------------------ equivalent SQL

ASSIGNED_CATEGORY_PANELS_SQL = f"""
WITH {TICKETS}, {DECISIONS},
a AS (SELECT t.* EXCLUDE (category), {CAT.replace("category", "d.predicted_category")} AS category FROM t LEFT JOIN d ON t.number = d.number),
h AS (SELECT *, {HOURS} AS hours FROM a WHERE category IS NOT NULL AND created IS NOT NULL AND resolved IS NOT NULL)
SELECT 'daily_trend' AS panel, created::DATE::VARCHAR AS label_1, category AS label_2, count(*)::BIGINT AS tickets, NULL::DOUBLE AS value
FROM a WHERE created IS NOT NULL AND category IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'category_distribution', category, NULL, count(*), count(*) / sum(count(*)) OVER () FROM a WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'category_subcategory_tree', category, category_2, count(*), NULL
FROM a WHERE category IS NOT NULL AND category_2 IS NOT NULL GROUP BY GROUPING SETS ((category), (category, category_2))
UNION ALL SELECT 'channel_category_tree', channel, category, count(*), NULL
FROM a WHERE category IS NOT NULL AND channel IS NOT NULL GROUP BY GROUPING SETS ((channel), (channel, category))
UNION ALL SELECT 'resolution_box_stats', category, priority, count(*), quantile_cont(hours, 0.5) FROM h WHERE priority IS NOT NULL GROUP BY category, priority
UNION ALL SELECT 'reopens_by_category', category, NULL, count(*), 100.0 * count(last_reopened_at) / count(*) FROM a WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'weekly_mttr', date_trunc('week', created)::DATE::VARCHAR, category, count(*), avg(hours) FROM h GROUP BY 2, 3
"""
