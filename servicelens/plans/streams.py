"""Streaming jobs run to completion over a table folder (availableNow trigger).

Each run uses a fresh output and checkpoint folder below the work root; to
keep a job running, call the `start_*` functions in `servicelens.streaming`
with a check interval and stable folders instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.plans.sqlparts import CAT, HOURS, TICKETS
from servicelens.session import new_run_dir
from servicelens.sources.tables import table_path
from servicelens.streaming import alerts as AL
from servicelens.streaming import exports as SX
from servicelens.streaming import overdue as OD
from servicelens.streaming import panels as SP
from servicelens.streaming import snapshot as SN
from servicelens.streaming.common import run_to_end


def stream_ticket_snapshot(spark: SparkSession, table_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "ticket-snapshot-stream")
    q = SN.start_ticket_snapshot(spark, table_path(table_dir, "incidents"), f"{run}/tickets", f"{run}/checkpoint")
    run_to_end(q)
    return SN.read_ticket_table(spark, f"{run}/tickets").select(
        "number", "updated", "incident_state", "priority", "resolved", "category"
    )


def stream_dashboard_panels(spark: SparkSession, table_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "panel-stream")
    run_to_end(SP.start_panels(spark, table_path(table_dir, "incidents"), f"{run}/panels", f"{run}/checkpoint"))
    return SP.read_panels(spark, f"{run}/panels")


def stream_priority_alerts(spark: SparkSession, table_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "priority-alert-stream")
    q = AL.start_priority_alerts(
        spark, table_path(table_dir, "incidents"), f"{run}/alerts", f"{run}/checkpoint", interval_minutes=None
    )
    run_to_end(q)
    return AL.read_alerts(spark, f"{run}/alerts")


def stream_overdue_alerts(spark: SparkSession, table_dir: str, hours: int = OD.HOURS, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "overdue-alert-stream")
    source = table_path(table_dir, "incidents")
    run_to_end(OD.start_overdue_alerts(spark, source, f"{run}/alerts", f"{run}/checkpoint", hours, interval_minutes=None))
    return OD.read_overdue_alerts(spark, f"{run}/alerts")


def stream_ingest_exports(spark: SparkSession, table_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "export-ingest-stream")
    q = SX.start_export_ingest(
        spark, table_path(table_dir, "export_files"), f"{run}/tickets", f"{run}/checkpoint"
    )
    run_to_end(q)
    return SX.read_ingested(spark, f"{run}/tickets")


# ------------------------------------------------------------------ equivalent SQL

STREAM_DASHBOARD_PANELS_SQL = f"""
WITH {TICKETS}, a AS (SELECT t.* EXCLUDE (category), {CAT} AS category, {HOURS} AS hours FROM t)
SELECT 'daily_trend' AS panel, created::DATE::VARCHAR AS label_1, category AS label_2, count(*)::BIGINT AS tickets, NULL::DOUBLE AS value
FROM a WHERE created IS NOT NULL AND category IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'category_distribution', category, NULL, count(*), count(*) / sum(count(*)) OVER () FROM a WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'country_counts', country, NULL, count(*), NULL FROM a WHERE country IS NOT NULL GROUP BY country
UNION ALL SELECT 'priority_state_counts', priority, incident_state, count(*), NULL FROM a WHERE priority IS NOT NULL GROUP BY priority, incident_state
UNION ALL SELECT 'weekday_hour_heatmap', d.day, h.hour::VARCHAR, count(a.priority), NULL
FROM (SELECT DISTINCT dayname(created) AS day FROM a WHERE created IS NOT NULL) d
CROSS JOIN (SELECT DISTINCT hour(created) AS hour FROM a WHERE created IS NOT NULL) h
LEFT JOIN a ON dayname(a.created) = d.day AND hour(a.created) = h.hour GROUP BY d.day, h.hour
UNION ALL SELECT 'reopens_by_category', category, NULL, count(*), 100.0 * count(last_reopened_at) / count(*) FROM a WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'weekly_mttr', date_trunc('week', created)::DATE::VARCHAR, category, count(*), avg(hours)
FROM a WHERE hours IS NOT NULL AND category IS NOT NULL GROUP BY 2, 3
"""

STREAM_OVERDUE_ALERTS_SQL = f"""
WITH v AS (SELECT DISTINCT number, updated, priority, opened, assignment_group, incident_state FROM incidents),
h AS (SELECT *, coalesce(lead(updated) OVER (PARTITION BY number ORDER BY updated), (SELECT max(updated) FROM incidents)) AS until FROM v)
SELECT number, priority, opened, assignment_group FROM h
WHERE (lower(priority) LIKE '%critical%' OR lower(priority) LIKE '%high%') AND incident_state NOT IN ('Resolved', 'Closed', 'Canceled')
  AND until > opened + INTERVAL {OD.HOURS} HOUR
QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated) = 1
"""
