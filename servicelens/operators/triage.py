"""Summaries of automatic categorisation decisions (one current decision per ticket)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import columns as C


def _not_llm() -> F.Column:
    return ~F.coalesce(F.col("classification_method") == F.lit("LLM"), F.lit(False))


def method_distribution(decisions: DataFrame) -> DataFrame:
    return (
        decisions.where(F.col("classification_method").isNotNull())
        .groupBy("classification_method")
        .agg(F.count(F.lit(1)).alias("decisions"))
    )


def classification_summary(decisions: DataFrame) -> DataFrame:
    m = F.col("classification_method")
    return decisions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(m == "ML").alias("ml"),
        F.count_if(m == "LLM").alias("llm"),
        F.avg(F.when(_not_llm(), F.col("confidence"))).alias("avg_confidence_non_llm"),
    )


def confidence_histogram(decisions: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of non-LLM confidence in `bins` equal bins on [0, 1]; 1.0 falls in the last bin."""
    c = F.col("confidence").cast("double")
    kept = decisions.where(_not_llm() & c.isNotNull() & (c >= 0) & (c <= 1))
    counts = kept.groupBy(F.least(F.lit(bins), F.floor(c * bins) + 1).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("decisions")
    )
    spine = decisions.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce("decisions", F.lit(0)).cast("bigint").alias("decisions"),
    )


def distinct_values(tickets: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter-menu values: domains and methods (null kept once), categories (stripped, null dropped)."""
    domains = tickets.select(F.lit("domain").alias("field"), F.col("domain").alias("value")).distinct()
    methods = decisions.select(F.lit("method").alias("field"), F.col("classification_method").alias("value")).distinct()
    cats = (
        tickets.select(F.lit("category").alias("field"), C.clean_category().alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return domains.unionByName(methods).unionByName(cats)


def triage_agreement(tickets: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per method: decisions paired with a ticket, how many match the agent's category, mean confidence."""
    t = tickets.select("number", C.clean_category().alias("agent_category")).where(
        F.col("agent_category").isNotNull()
    )
    d = decisions.where(F.col("classification_method").isNotNull()).select(
        "number", "classification_method", "predicted_category", "confidence"
    )
    pairs = d.join(t, "number")
    agreed = F.count_if(F.col("predicted_category") == F.col("agent_category"))
    return pairs.groupBy("classification_method").agg(
        F.count(F.lit(1)).alias("decisions"),
        agreed.alias("agreed"),
        C.pct(agreed, F.count(F.lit(1))).alias("agreement_pct"),
        F.avg("confidence").alias("mean_confidence"),
    )


def triage_by_method(triage_log: DataFrame, methods=None) -> DataFrame:
    from servicelens.operators.metrics import filter_methods

    return filter_methods(triage_log, methods).select(
        "triage_id", "number", "predicted_category", "classification_method", "confidence"
    )
