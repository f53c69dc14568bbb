"""Recurring-incident, reopen and change-review jobs, and model-backed summaries."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import patterns as PT
from servicelens.operators import recurring as RC
from servicelens.operators.prompts import complete_prompts
from servicelens.plans.sqlparts import CHANGES, HOURS, TICKETS
from servicelens.plans.text import _mask_sql, _ts, word_lists
from servicelens.session import new_run_dir
from servicelens.sources.store import store_root, write_once
from servicelens.sources.tables import changes, latest_replies, read_table, tickets


def keyword_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    return RC.keyword_clusters(tickets(spark, table_dir))


def recurring_patterns(spark: SparkSession, table_dir: str, min_share: float = PT.MIN_SHARE) -> DataFrame:
    """Sets of words that at least `min_share` of all tickets have in common, as recurring problems."""
    return PT.recurring_patterns(tickets(spark, table_dir), word_lists(spark, table_dir), min_share)


def recurring_digest(spark: SparkSession, table_dir: str) -> DataFrame:
    return RC.recurring_digest(tickets(spark, table_dir))


def reopen_digest(spark: SparkSession, table_dir: str) -> DataFrame:
    return RC.reopen_digest(tickets(spark, table_dir))


def cluster_rca(spark: SparkSession, table_dir: str) -> DataFrame:
    return RC.cluster_rca(latest_replies(read_table(spark, table_dir, "model_replies"), "rca", ok_only=True))


def recurring_incident_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return RC.recurring_incident_report(keyword_clusters(spark, table_dir), cluster_rca(spark, table_dir))


def reopen_insights(spark: SparkSession, table_dir: str) -> DataFrame:
    replies = latest_replies(read_table(spark, table_dir, "model_replies"), "reopen", ok_only=True)
    return RC.reopen_insights(tickets(spark, table_dir), replies)


def change_review(spark: SparkSession, table_dir: str) -> DataFrame:
    return RC.change_batches(changes(spark, table_dir))


def ask_model(
    spark: SparkSession, prompts: DataFrame, model: Callable[[str], str], purpose: str, ledger: str | None = None
) -> DataFrame:
    """`prompts` with the model's `reply` to each distinct prompt (null on failure).

    Calls are recorded in `ledger`, by default one lasting folder per named model, so that a
    repeated job asks nothing twice. A local function or lambda has no lasting name; its
    calls are recorded for this run only.
    """
    run = new_run_dir(spark, purpose)
    if ledger is None:
        kind = model if hasattr(model, "__qualname__") else type(model)
        name = f"{kind.__module__}.{kind.__qualname__}"
        ledger = f"{run}/calls" if "<" in name or "__main__" in name else f"{store_root(spark)}/model-calls/{name}"
    return complete_prompts(prompts, model, ledger=ledger, replies_path=f"{run}/replies")


def recurring_summaries(
    spark: SparkSession, table_dir: str, model: Callable[[str], str] | None = None, ledger: str | None = None
) -> DataFrame:
    """Every recurring ticket in batches, with the model's summary of each (null without a model).

    Summaries are stored below the work folder.
    """
    batches = RC.recurring_batches(tickets(spark, table_dir))
    if model is None:
        return batches.withColumn("summary", F.lit(None).cast("string"))
    batches = ask_model(spark, batches, model, "recurring-summaries", ledger).withColumnRenamed("reply", "summary")
    stored = write_once(
        spark, batches.select("cluster", "batch_no", "tickets", "prompt", "summary"), new_run_dir(spark, "stored-summaries")
    )
    return spark.read.parquet(stored)


def review_changes(spark: SparkSession, table_dir: str, model: Callable[[str], str]) -> DataFrame:
    """Change batches with the model's review of each (null on failure)."""
    prompts = RC.change_review_prompt(change_review(spark, table_dir))
    return ask_model(spark, prompts, model, "change-review")


def ask_reopen_insights(spark: SparkSession, table_dir: str, model: Callable[[str], str]) -> DataFrame:
    """Per domain: reopened count and a fresh model insight on its masked digest."""
    t = tickets(spark, table_dir)
    digest = RC.reopen_digest(t)
    answered = ask_model(spark, digest, model, "reopen-insights")
    return RC.reopen_counts(t).join(answered.select("domain", F.col("reply").alias("insight")), "domain", "left")


def ask_root_causes(spark: SparkSession, table_dir: str, model: Callable[[str], str]) -> DataFrame:
    """Per keyword cluster: a fresh root-cause analysis and advice from the model."""
    clusters = RC.keyword_clusters(tickets(spark, table_dir)).where(F.col("occurrences") > 0)
    answered = ask_model(spark, RC.rca_prompt(clusters), model, "cluster-rca")
    s = RC.split_rca(F.col("reply"))
    return answered.select(
        "cluster", s["rca"].alias("rca"), F.coalesce(s["recommendations"], F.lit(RC.FALLBACK_RECOMMENDATIONS)).alias("recommendations")
    )


# ------------------------------------------------------------------ equivalent SQL

_MEMBERS = f"""{TICKETS},
mem AS (SELECT 'performance_issues' AS cluster, * FROM t WHERE contains(lower(short_description), 'performance')
        UNION ALL
        SELECT 'network_connectivity', * FROM t WHERE contains(lower(short_description), 'network')
          OR contains(lower(short_description), 'connection') OR contains(lower(short_description), 'connectivity'))"""

KEYWORD_CLUSTERS_SQL = f"""
WITH {_MEMBERS},
spine AS (SELECT * FROM (VALUES ('performance_issues'), ('network_connectivity')) v(cluster)),
st AS (SELECT cluster, count(*) AS occurrences, avg({HOURS}) AS avg_mttr FROM mem GROUP BY 1),
ex AS (SELECT cluster, list({{'number': number, 'short_description': short_description}} ORDER BY number) AS examples
       FROM (SELECT * FROM mem QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY number) <= 5) GROUP BY 1)
SELECT spine.cluster, coalesce(st.occurrences, 0)::BIGINT AS occurrences, st.avg_mttr::DOUBLE AS avg_mttr,
       coalesce(ex.examples, []) AS examples
FROM spine LEFT JOIN st USING (cluster) LEFT JOIN ex USING (cluster)
"""


def _na(x: str) -> str:
    return f"coalesce({x}, 'N/A')"


RECURRING_DIGEST_SQL = f"""
WITH {_MEMBERS},
l AS (SELECT cluster, number, 'Description: ' || {_na(_mask_sql('short_description'))} || ' | Category: ' || {_na(_mask_sql('category'))}
        || ' | Group: ' || {_na(_mask_sql('assignment_group'))} || ' | Priority: ' || {_na(_mask_sql('priority'))} AS line
      FROM mem QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY number) <= 50)
SELECT cluster, count(*)::INT AS tickets_in_prompt, string_agg(line, chr(10) ORDER BY number) AS prompt FROM l GROUP BY 1
"""

REOPEN_DIGEST_SQL = f"""
WITH {TICKETS},
l AS (SELECT domain, number,
        'Incident: ' || {_na(f"substring({_mask_sql('short_description')}, 1, 150)")}
        || ' | Created: ' || {_na(_mask_sql(_ts('created')))} || ' | Channel: ' || {_na(_mask_sql('channel'))}
        || ' | CI: ' || {_na(_mask_sql('configuration_item'))} || ' | Reopened: ' || {_na(_mask_sql(_ts('last_reopened_at')))}
        || ' | Notes: ' || {_na(f"substring({_mask_sql('work_notes')}, 1, 100)")} AS line
      FROM t WHERE last_reopened_at IS NOT NULL AND domain IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY domain ORDER BY number) <= 20)
SELECT domain, count(*)::INT AS tickets_in_prompt, string_agg(line, chr(10) ORDER BY number) AS prompt FROM l GROUP BY 1
"""

_STRIP = "regexp_replace({x}, '^[\\s\\x{{0B}}]+|[\\s\\x{{0B}}]+$', '', 'g')"

_RCA = f"""r AS (SELECT * FROM model_replies WHERE kind = 'rca' AND status = 'ok' AND reply IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY subject ORDER BY received_at DESC, reply_id DESC) = 1),
p AS (SELECT subject, string_split(reply, 'Recommendations:') AS parts FROM r),
rca AS (SELECT subject AS cluster, {_STRIP.format(x="replace(parts[1], 'Root Cause Analysis:', '')")} AS rca,
               CASE WHEN len(parts) > 1 THEN {_STRIP.format(x="parts[2]")} END AS recommendations FROM p)"""

CLUSTER_RCA_SQL = f"WITH {_RCA} SELECT * FROM rca"

RECURRING_INCIDENT_REPORT_SQL = f"""
WITH {_MEMBERS}, {_RCA},
spine AS (SELECT * FROM (VALUES ('performance_issues'), ('network_connectivity')) v(cluster)),
st AS (SELECT cluster, count(*) AS occurrences, avg({HOURS}) AS avg_mttr FROM mem GROUP BY 1)
SELECT spine.cluster, coalesce(st.occurrences, 0)::BIGINT AS occurrences, st.avg_mttr::DOUBLE AS avg_mttr, rca.rca, rca.recommendations
FROM spine LEFT JOIN st USING (cluster) LEFT JOIN rca USING (cluster)
"""

REOPEN_INSIGHTS_SQL = f"""
WITH {TICKETS},
r AS (SELECT * FROM model_replies WHERE kind = 'reopen' AND status = 'ok' AND reply IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY subject ORDER BY received_at DESC, reply_id DESC) = 1),
c AS (SELECT domain, count(*) AS reopened FROM t WHERE last_reopened_at IS NOT NULL AND domain IS NOT NULL GROUP BY 1)
SELECT c.domain, c.reopened::BIGINT AS reopened, r.reply AS insight FROM c LEFT JOIN r ON r.subject = c.domain
"""

CHANGE_REVIEW_SQL = f"""
WITH {CHANGES},
n AS (SELECT ((row_number() OVER (ORDER BY change_id) - 1) // 50 + 1)::INT AS batch_no, change_id, type, risk, status FROM c)
SELECT batch_no, count(*)::INT AS changes,
       '[' || string_agg(json_object('change_id', change_id, 'type', type, 'risk', risk, 'status', status)::VARCHAR, ',' ORDER BY change_id) || ']' AS payload
FROM n GROUP BY 1
"""
