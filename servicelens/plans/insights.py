"""Jobs for the further service views (SLA trend, backlog ageing, change overlap)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators import insights as IN
from servicelens.operators import summaries as SU
from servicelens.plans.sqlparts import CAT, CHANGES, HOURS, SLA, TICKETS
from servicelens.session import new_run_dir
from servicelens.sources.store import cached_parquet
from servicelens.sources.tables import changes, tickets


def monthly_sla_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return IN.monthly_sla_trend(tickets(spark, table_dir))


def backlog_aging(spark: SparkSession, table_dir: str, as_of=None) -> DataFrame:
    return IN.backlog_aging(tickets(spark, table_dir), as_of)


def change_incident_overlap(spark: SparkSession, table_dir: str, after_hours: int = 24) -> DataFrame:
    return IN.change_incident_overlap(changes(spark, table_dir), tickets(spark, table_dir), after_hours)


def sla_breach_drivers(spark: SparkSession, table_dir: str) -> DataFrame:
    return IN.sla_breach_drivers(tickets(spark, table_dir))


def backlog_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return IN.backlog_history(tickets(spark, table_dir))


def rolling_resolution_quantiles(spark: SparkSession, table_dir: str, days: int = 30, store: str | None = None) -> DataFrame:
    """Approximate quartiles of resolution hours per priority over the `days` days up to each day.

    The daily summaries are kept in folder `store`. While they are there, they are used again
    instead of the tickets; operators.summaries.quartiles_between takes any range of days from them.
    """
    folder = store or new_run_dir(spark, "daily-resolution-times")
    return SU.rolling_quartiles(cached_parquet(spark, folder, lambda: SU.daily_summaries(tickets(spark, table_dir))), days)


# ------------------------------------------------------------------ equivalent SQL

BACKLOG_HISTORY_SQL = f"""
WITH {TICKETS},
k AS (SELECT assignment_group AS g, created::DATE AS opened,
             CASE WHEN incident_state IN ('Resolved', 'Closed', 'Canceled')
                  THEN greatest(created, coalesce(resolved, closed, updated))::DATE END AS ended
      FROM t WHERE created IS NOT NULL),
s AS (SELECT d.day::DATE AS day, g.g FROM (SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY)) AS day FROM k) d
      CROSS JOIN (SELECT DISTINCT g FROM k) g),
o AS (SELECT opened AS day, g, count(*) AS n FROM k GROUP BY ALL),
e AS (SELECT ended AS day, g, count(*) AS n FROM k WHERE ended IS NOT NULL GROUP BY ALL)
SELECT s.day, s.g AS assignment_group, coalesce(o.n, 0)::BIGINT AS opened, coalesce(e.n, 0)::BIGINT AS ended,
       sum(coalesce(o.n, 0) - coalesce(e.n, 0)) OVER (PARTITION BY s.g ORDER BY s.day)::BIGINT AS backlog
FROM s LEFT JOIN o ON o.day = s.day AND o.g IS NOT DISTINCT FROM s.g LEFT JOIN e ON e.day = s.day AND e.g IS NOT DISTINCT FROM s.g
"""

SLA_BREACH_DRIVERS_SQL = f"""
WITH {TICKETS},
x AS (SELECT strftime(created, '%Y-%m') AS month, lower(made_sla) AS sla, assignment_group, channel, configuration_item
      FROM t WHERE created IS NOT NULL),
d AS (SELECT month, sla, 'assignment_group' AS driver, assignment_group AS value FROM x
      UNION ALL SELECT month, sla, 'channel', channel FROM x
      UNION ALL SELECT month, sla, 'configuration_item', configuration_item FROM x),
m AS (SELECT month, count(*) AS missed FROM x WHERE sla <> 'true' GROUP BY 1)
SELECT d.month, driver, value, count(*)::BIGINT AS tickets, count_if(sla <> 'true')::BIGINT AS missed,
       count_if(sla IS NULL)::BIGINT AS unjudged, 100.0 * count_if(sla <> 'true') / count(*) AS missed_pct,
       100.0 * count_if(sla <> 'true') / any_value(m.missed) AS share_pct
FROM d JOIN m USING (month) GROUP BY 1, 2, 3 HAVING count_if(sla <> 'true') > 0
"""

MONTHLY_SLA_TREND_SQL = f"""
WITH {TICKETS}
SELECT strftime(created, '%Y-%m') AS month, {CAT} AS category, count(*)::BIGINT AS tickets,
       (100.0 * count_if({SLA}) / count(*))::DOUBLE AS sla_pct, avg({HOURS})::DOUBLE AS mttr_hours
FROM t WHERE created IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""

BACKLOG_AGING_SQL = f"""
WITH {TICKETS}, e AS (SELECT max(created) AS e FROM t),
o AS (SELECT assignment_group, (epoch_us(e.e) - epoch_us(created)) / 86400000000.0 AS age FROM t, e
      WHERE assignment_group IS NOT NULL AND created IS NOT NULL AND created <= e.e
        AND (incident_state IS NULL OR incident_state NOT IN ('Resolved', 'Closed', 'Canceled'))),
b AS (SELECT assignment_group, age, CASE WHEN age < 1 THEN 1 WHEN age < 3 THEN 2 WHEN age < 7 THEN 3 WHEN age < 30 THEN 4 ELSE 5 END AS band_no FROM o)
SELECT assignment_group, band_no::INT AS band_no,
       ['0-1d', '1-3d', '3-7d', '7-30d', '>30d'][band_no] AS age_band, count(*)::BIGINT AS tickets, max(age)::DOUBLE AS oldest_days
FROM b GROUP BY assignment_group, b.band_no
"""

CHANGE_INCIDENT_OVERLAP_SQL = f"""
WITH {TICKETS}, {CHANGES},
hits AS (SELECT c.change_id,
           count_if(t.created BETWEEN c.planned_start AND c.planned_end) AS during,
           count_if(t.created > c.planned_end AND t.created <= c.planned_end + INTERVAL 24 HOUR) AS after
         FROM c JOIN t ON t.configuration_item = c.configuration_item
         WHERE c.planned_end >= c.planned_start AND t.created BETWEEN c.planned_start AND c.planned_end + INTERVAL 24 HOUR
         GROUP BY 1)
SELECT c.change_id, c.configuration_item, lower(regexp_replace(c.risk, '^\\s+|\\s+$', '', 'g')) AS risk,
       coalesce(hits.during, 0)::BIGINT AS tickets_during, coalesce(hits.after, 0)::BIGINT AS tickets_after
FROM c LEFT JOIN hits USING (change_id)
"""
