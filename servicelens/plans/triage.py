"""Jobs over categorisation decisions (triage log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators import triage as TR
from servicelens.plans.sqlparts import CAT, DECISIONS, TICKETS
from servicelens.sources.tables import decisions, read_table, tickets


def method_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    return TR.method_distribution(decisions(spark, table_dir))


def classification_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return TR.classification_summary(decisions(spark, table_dir))


def confidence_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return TR.confidence_histogram(decisions(spark, table_dir))


def distinct_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return TR.distinct_values(tickets(spark, table_dir), decisions(spark, table_dir))


def triage_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    return TR.triage_agreement(tickets(spark, table_dir), decisions(spark, table_dir))


def triage_by_method(spark: SparkSession, table_dir: str, methods=None) -> DataFrame:
    return TR.triage_by_method(read_table(spark, table_dir, "triage_log"), methods)


# ------------------------------------------------------------------ equivalent SQL

METHOD_DISTRIBUTION_SQL = f"""
WITH {DECISIONS}
SELECT classification_method, count(*)::BIGINT AS decisions FROM d WHERE classification_method IS NOT NULL GROUP BY 1
"""

CLASSIFICATION_SUMMARY_SQL = f"""
WITH {DECISIONS}
SELECT count(*)::BIGINT AS total, count_if(classification_method = 'ML')::BIGINT AS ml,
       count_if(classification_method = 'LLM')::BIGINT AS llm,
       avg(confidence) FILTER (WHERE classification_method IS DISTINCT FROM 'LLM')::DOUBLE AS avg_confidence_non_llm
FROM d
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {DECISIONS},
k AS (SELECT least(20, floor(confidence::DOUBLE * 20) + 1)::INT AS bin FROM d
      WHERE classification_method IS DISTINCT FROM 'LLM' AND confidence BETWEEN 0 AND 1),
c AS (SELECT bin, count(*) AS n FROM k GROUP BY 1)
SELECT b::INT AS bin, ((b - 1) / 20.0)::DOUBLE AS lower, (b / 20.0)::DOUBLE AS upper, coalesce(c.n, 0)::BIGINT AS decisions
FROM range(1, 21) r(b) LEFT JOIN c ON c.bin = b
"""

DISTINCT_VALUES_SQL = f"""
WITH {TICKETS}, {DECISIONS}
SELECT DISTINCT 'domain' AS field, domain AS value FROM t
UNION SELECT DISTINCT 'method', classification_method FROM d
UNION SELECT DISTINCT 'category', {CAT} FROM t WHERE category IS NOT NULL
"""

TRIAGE_AGREEMENT_SQL = f"""
WITH {TICKETS}, {DECISIONS},
p AS (SELECT d.classification_method AS m, d.predicted_category AS pc, d.confidence, {CAT} AS cat
      FROM d JOIN t USING (number) WHERE t.category IS NOT NULL AND d.classification_method IS NOT NULL)
SELECT m AS classification_method, count(*)::BIGINT AS decisions, count_if(pc = cat)::BIGINT AS agreed,
       (100.0 * count_if(pc = cat) / count(*))::DOUBLE AS agreement_pct, avg(confidence)::DOUBLE AS mean_confidence
FROM p GROUP BY 1
"""

TRIAGE_BY_METHOD_SQL = """
SELECT triage_id, number, predicted_category, classification_method, confidence FROM triage_log
"""
