"""Dashboard jobs: headline numbers, trends, distributions, trees, flows.

Panels by category use the agents' category. Given `categorised` (a stored
result of categorize_incidents, or current triage decisions), they use the
category that automatic categorisation assigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators import alerts as AL
from servicelens.operators import metrics as M
from servicelens.plans.sqlparts import CAT, CHANGES, HOURS, SLA, TICKETS
from servicelens.sources.tables import changes, read_table, tickets

DEFAULT_CATEGORY = "Network"


def ticket_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.ticket_features(tickets(spark, table_dir))


def kpi_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.kpi_metrics(tickets(spark, table_dir))


def kpi_by_domain(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.kpi_by_domain(tickets(spark, table_dir))


def daily_trend(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.daily_trend(tickets(spark, table_dir, categorised))


def category_distribution(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.category_distribution(tickets(spark, table_dir, categorised))


def weekday_hour_heatmap(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.weekday_hour_heatmap(tickets(spark, table_dir))


def weekday_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.weekday_counts(tickets(spark, table_dir))


def country_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.country_counts(tickets(spark, table_dir))


def priority_state_counts(spark: SparkSession, table_dir: str, category: str | None = None, categorised: DataFrame | None = None) -> DataFrame:
    return M.priority_state_counts(tickets(spark, table_dir, categorised), category)


def priority_state_hierarchy(spark: SparkSession, table_dir: str, category: str | None = None, categorised: DataFrame | None = None) -> DataFrame:
    return M.priority_state_hierarchy(tickets(spark, table_dir, categorised), category)


def category_subcategory_tree(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.category_subcategory_tree(tickets(spark, table_dir, categorised))


def channel_category_tree(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.channel_category_tree(tickets(spark, table_dir, categorised))


def resolution_box_stats(spark: SparkSession, table_dir: str, category: str = DEFAULT_CATEGORY, categorised: DataFrame | None = None) -> DataFrame:
    return M.resolution_box_stats(tickets(spark, table_dir, categorised), category)


def resolution_outliers(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.resolution_outliers(tickets(spark, table_dir, categorised))


def approx_resolution_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.approx_resolution_quantiles(tickets(spark, table_dir))


def reopen_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.reopen_summary(tickets(spark, table_dir))


def reopens_by_category(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.reopens_by_category(tickets(spark, table_dir, categorised))


def weekly_mttr(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.weekly_mttr(tickets(spark, table_dir, categorised))


def flow_edges(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.flow_edges(tickets(spark, table_dir, categorised))


def flow_nodes(spark: SparkSession, table_dir: str, categorised: DataFrame | None = None) -> DataFrame:
    return M.flow_nodes(tickets(spark, table_dir, categorised))


def facet_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.facet_counts(tickets(spark, table_dir))


def period_report(spark: SparkSession, table_dir: str, end=None, days: int = 30) -> DataFrame:
    return M.period_report(tickets(spark, table_dir), end, days)


def change_risk_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.change_risk_distribution(changes(spark, table_dir))


def domain_tickets(spark: SparkSession, table_dir: str, domain: str = "All") -> DataFrame:
    return M.domain_tickets(tickets(spark, table_dir), domain)


def category_tickets(spark: SparkSession, table_dir: str, category: str | None = None, categorised: DataFrame | None = None) -> DataFrame:
    return M.category_tickets(tickets(spark, table_dir, categorised), category)


def ticket_preview(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    return M.ticket_preview(tickets(spark, table_dir), n)


def group_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.group_scorecard(tickets(spark, table_dir))


def weekly_priority_alerts(spark: SparkSession, table_dir: str, as_of=None) -> DataFrame:
    return AL.weekly_priority_alerts(tickets(spark, table_dir), as_of)


def latest_incident_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current row per ticket number, every column unchanged."""
    return tickets(spark, table_dir)


def raw_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "incidents")


# ------------------------------------------------------------------ equivalent SQL

KPI_METRICS_SQL = f"""
WITH {TICKETS}
SELECT count(*)::BIGINT AS total_incidents,
       count_if(coalesce(is_critical, false))::BIGINT AS critical_incidents,
       round_even(coalesce(avg({HOURS}), 0.0), 2)::DOUBLE AS avg_resolution_hours,
       round_even(coalesce(100.0 * count_if(coalesce(is_resolved, false)) / nullif(count(*), 0), 0.0), 2)::DOUBLE AS resolution_rate_pct,
       round_even(coalesce(100.0 * count_if({SLA}) / nullif(count(*), 0), 0.0), 2)::DOUBLE AS sla_compliance_pct
FROM t
"""

KPI_BY_DOMAIN_SQL = f"""
WITH {TICKETS}
SELECT domain,
       count(*)::BIGINT AS total_incidents,
       count_if(coalesce(is_critical, false))::BIGINT AS critical_incidents,
       round_even(coalesce(avg({HOURS}), 0.0), 2)::DOUBLE AS avg_resolution_hours,
       round_even(100.0 * count_if(coalesce(is_resolved, false)) / count(*), 2)::DOUBLE AS resolution_rate_pct,
       round_even(100.0 * count_if({SLA}) / count(*), 2)::DOUBLE AS sla_compliance_pct
FROM t WHERE domain IS NOT NULL GROUP BY domain
"""

TICKET_FEATURES_SQL = f"""
WITH {TICKETS}
SELECT number, {HOURS}::DOUBLE AS resolution_hours,
       created::DATE AS created_date, hour(created)::INT AS created_hour,
       dayname(created) AS weekday, date_trunc('week', created)::DATE AS week_start,
       strftime(created, '%Y-%m') AS month, {SLA} AS sla_met,
       last_reopened_at IS NOT NULL AS reopened,
       concat_ws(' ', short_description, additional_comments, work_notes, comments_and_work_notes, description) AS text
FROM t
"""

DAILY_TREND_SQL = f"""
WITH {TICKETS}
SELECT created::DATE AS created_date, {CAT} AS category, count(*)::BIGINT AS tickets
FROM t WHERE created IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_DISTRIBUTION_SQL = f"""
WITH {TICKETS}, g AS (SELECT {CAT} AS category, count(*) AS tickets FROM t WHERE category IS NOT NULL GROUP BY 1)
SELECT category, tickets::BIGINT AS tickets, (tickets / sum(tickets) OVER ())::DOUBLE AS share,
       row_number() OVER (ORDER BY tickets DESC, category)::INT AS rank
FROM g
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {TICKETS}, k AS (SELECT dayname(created) AS weekday, hour(created) AS hour, priority FROM t WHERE created IS NOT NULL),
grid AS (SELECT w.weekday, h.hour FROM (SELECT DISTINCT weekday FROM k) w, (SELECT DISTINCT hour FROM k) h)
SELECT grid.weekday, grid.hour::INT AS hour, count(k.priority)::BIGINT AS tickets
FROM grid LEFT JOIN k ON grid.weekday = k.weekday AND grid.hour = k.hour GROUP BY 1, 2
"""

WEEKDAY_COUNTS_SQL = f"""
WITH {TICKETS}, c AS (SELECT isodow(created) AS day_no, count(*) AS n FROM t WHERE created IS NOT NULL GROUP BY 1),
s AS (SELECT d::INT AS day_no, dayname(DATE '2024-01-01' + (d - 1)::INT) AS weekday FROM range(1, 8) r(d))
SELECT s.weekday, s.day_no, c.n::BIGINT AS tickets FROM s LEFT JOIN c ON s.day_no = c.day_no
"""

COUNTRY_COUNTS_SQL = f"""
WITH {TICKETS}
SELECT country, count(*)::BIGINT AS tickets FROM t WHERE country IS NOT NULL GROUP BY 1
"""

PRIORITY_STATE_COUNTS_SQL = f"""
WITH {TICKETS}
SELECT priority, incident_state, count(*)::BIGINT AS tickets
FROM t WHERE priority IS NOT NULL AND incident_state IS NOT NULL GROUP BY 1, 2
"""

PRIORITY_STATE_HIERARCHY_SQL = f"""
WITH {TICKETS}, k AS (SELECT priority, incident_state FROM t WHERE priority IS NOT NULL AND incident_state IS NOT NULL)
SELECT 1 AS level, priority, NULL::VARCHAR AS incident_state, count(*)::BIGINT AS tickets FROM k GROUP BY priority
UNION ALL
SELECT 2, priority, incident_state, count(*)::BIGINT FROM k GROUP BY priority, incident_state
"""

CATEGORY_SUBCATEGORY_TREE_SQL = f"""
WITH {TICKETS}, k AS (SELECT {CAT} AS category, category_2 FROM t WHERE category IS NOT NULL AND category_2 IS NOT NULL)
SELECT 1 AS level, category, NULL::VARCHAR AS category_2, count(*)::BIGINT AS tickets FROM k GROUP BY category
UNION ALL
SELECT 2, category, category_2, count(*)::BIGINT FROM k GROUP BY category, category_2
"""

CHANNEL_CATEGORY_TREE_SQL = f"""
WITH {TICKETS}, k AS (SELECT channel, {CAT} AS category FROM t WHERE channel IS NOT NULL AND category IS NOT NULL)
SELECT 1 AS level, channel, NULL::VARCHAR AS category, count(*)::BIGINT AS tickets FROM k GROUP BY channel
UNION ALL
SELECT 2, channel, category, count(*)::BIGINT FROM k GROUP BY channel, category
"""

RESOLUTION_BOX_STATS_SQL = f"""
WITH {TICKETS}, v AS (SELECT priority, {HOURS} AS h FROM t
    WHERE {CAT} = '{DEFAULT_CATEGORY}' AND priority IS NOT NULL AND created IS NOT NULL AND resolved IS NOT NULL),
q AS (SELECT priority, count(*) AS n, quantile_cont(h, 0.25) AS q1, quantile_cont(h, 0.5) AS median,
             quantile_cont(h, 0.75) AS q3 FROM v GROUP BY priority)
SELECT q.priority, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(h) FILTER (WHERE h >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(h) FILTER (WHERE h <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count_if(h < q1 - 1.5 * (q3 - q1) OR h > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v USING (priority) GROUP BY q.priority, q.n, q.q1, q.median, q.q3
"""

RESOLUTION_OUTLIERS_SQL = f"""
WITH {TICKETS}, v AS (SELECT number, {CAT} AS category, priority, {HOURS} AS h FROM t
    WHERE category IS NOT NULL AND priority IS NOT NULL AND created IS NOT NULL AND resolved IS NOT NULL),
q AS (SELECT category, priority, quantile_cont(h, 0.25) AS q1, quantile_cont(h, 0.5) AS median, quantile_cont(h, 0.75) AS q3
      FROM v GROUP BY 1, 2)
SELECT number, category, priority, h AS resolution_hours, q1, median, q3 FROM v JOIN q USING (category, priority)
WHERE h < q1 - 1.5 * (q3 - q1) OR h > q3 + 1.5 * (q3 - q1)
"""

REOPEN_SUMMARY_SQL = f"""
WITH {TICKETS}
SELECT count(last_reopened_at)::BIGINT AS reopened,
       round_even(coalesce(100.0 * count(last_reopened_at) / nullif(count(*), 0), 0.0), 2)::DOUBLE AS reopen_pct
FROM t
"""

REOPENS_BY_CATEGORY_SQL = f"""
WITH {TICKETS}, g AS (SELECT {CAT} AS category, count(*) AS total, count(last_reopened_at) AS reopened
                     FROM t WHERE category IS NOT NULL GROUP BY 1)
SELECT category, total::BIGINT AS total, reopened::BIGINT AS reopened, (100.0 * reopened / total)::DOUBLE AS reopen_pct,
       row_number() OVER (ORDER BY reopened DESC, category)::INT AS rank
FROM g
"""

WEEKLY_MTTR_SQL = f"""
WITH {TICKETS}
SELECT date_trunc('week', created)::DATE AS week_start, {CAT} AS category, count(*)::BIGINT AS tickets,
       avg({HOURS})::DOUBLE AS mttr_hours
FROM t WHERE created IS NOT NULL AND resolved IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""

_FLOW_KEPT = f"""k AS (SELECT channel, {CAT} AS category, priority, incident_state FROM t
    WHERE channel IS NOT NULL AND category IS NOT NULL AND priority IS NOT NULL AND incident_state IS NOT NULL)"""

FLOW_EDGES_SQL = f"""
WITH {TICKETS}, {_FLOW_KEPT}
SELECT 1 AS stage, channel AS source, category AS target, count(*)::BIGINT AS tickets FROM k GROUP BY 2, 3
UNION ALL SELECT 2, category, priority, count(*)::BIGINT FROM k GROUP BY 2, 3
UNION ALL SELECT 3, priority, incident_state, count(*)::BIGINT FROM k GROUP BY 2, 3
"""

FLOW_NODES_SQL = f"""
WITH {TICKETS}, {_FLOW_KEPT},
n AS (SELECT DISTINCT 1 AS stage, channel AS label FROM k UNION SELECT DISTINCT 2, category FROM k
      UNION SELECT DISTINCT 3, priority FROM k UNION SELECT DISTINCT 4, incident_state FROM k)
SELECT (row_number() OVER (ORDER BY stage, label COLLATE "C") - 1)::INT AS node_id, stage::INT AS stage, label FROM n
"""

FACET_COUNTS_SQL = f"""
WITH {TICKETS}
SELECT company, service_offering, channel, count(*)::BIGINT AS tickets FROM t
WHERE company IS NOT NULL AND service_offering IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3
"""

PERIOD_REPORT_SQL = f"""
WITH {TICKETS}, k AS (SELECT created::DATE AS d, {HOURS} AS h, resolved FROM t WHERE created IS NOT NULL),
e AS (SELECT max(d) AS e FROM k),
r AS (SELECT (e - 29) AS s, e,
        count_if(d BETWEEN e - 29 AND e) AS tickets, count_if(d BETWEEN e - 59 AND e - 30) AS prev,
        avg(h) FILTER (WHERE d BETWEEN e - 29 AND e AND resolved IS NOT NULL) AS m,
        avg(h) FILTER (WHERE d BETWEEN e - 59 AND e - 30 AND resolved IS NOT NULL) AS pm
      FROM k, e GROUP BY e)
SELECT s::DATE AS period_start, e::DATE AS period_end, tickets::BIGINT AS tickets, prev::BIGINT AS prev_tickets,
       CASE WHEN prev <> 0 THEN 100.0 * (tickets - prev) / prev END::DOUBLE AS ticket_change_pct,
       m::DOUBLE AS mttr_hours, pm::DOUBLE AS prev_mttr_hours,
       CASE WHEN pm <> 0 THEN 100.0 * (m - pm) / pm END::DOUBLE AS mttr_change_pct
FROM r
"""

CHANGE_RISK_DISTRIBUTION_SQL = f"""
WITH {CHANGES}, g AS (SELECT lower(regexp_replace(risk, '^\\s+|\\s+$', '', 'g')) AS risk, count(*) AS changes FROM c GROUP BY 1)
SELECT risk, changes::BIGINT AS changes, (changes / sum(changes) OVER ())::DOUBLE AS share FROM g
"""

DOMAIN_TICKETS_SQL = f"""
WITH {TICKETS} SELECT number, domain, category, created FROM t
"""

CATEGORY_TICKETS_SQL = f"""
WITH {TICKETS} SELECT number, category, priority, incident_state FROM t
"""

TICKET_PREVIEW_SQL = f"""
WITH {TICKETS}
SELECT number, short_description, created, priority, incident_state, category FROM t ORDER BY number LIMIT 10
"""

GROUP_SCORECARD_SQL = f"""
WITH {TICKETS}
SELECT assignment_group, count(*)::BIGINT AS tickets,
       count_if(incident_state IS NULL OR incident_state NOT IN ('Resolved', 'Closed', 'Canceled'))::BIGINT AS open,
       count_if(coalesce(is_critical, false))::BIGINT AS critical,
       avg({HOURS})::DOUBLE AS mttr_hours,
       (100.0 * count_if({SLA}) / count(*))::DOUBLE AS sla_pct,
       (100.0 * count(last_reopened_at) / count(*))::DOUBLE AS reopen_pct
FROM t WHERE assignment_group IS NOT NULL GROUP BY 1
"""

LATEST_INCIDENT_SNAPSHOT_SQL = f"""
WITH {TICKETS} SELECT * FROM t
"""

WEEKLY_PRIORITY_ALERTS_SQL = f"""
WITH {TICKETS}, e AS (SELECT max(opened) AS e FROM t),
k AS (SELECT t.* FROM t, e WHERE (contains(lower(priority), 'critical') OR contains(lower(priority), 'high'))
      AND opened > e.e - INTERVAL 7 DAY AND opened <= e.e)
SELECT 'INC_' || row_number() OVER (ORDER BY opened, number) AS alert_id, number, priority, opened, short_description,
       assignment_group, category, service_offering, contains(lower(priority), 'critical') AS flagged
FROM k
"""
