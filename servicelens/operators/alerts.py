"""Batch alerts: last week's critical and high priority tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions.columns import high_priority
from servicelens.operators.numbering import with_global_row_number


def weekly_priority_alerts(t: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Critical/high tickets opened in (as_of - days, as_of]; as_of defaults to the latest opened."""
    end = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else t.select(F.max("opened")).scalar()
    start = end - F.make_dt_interval(F.lit(days))
    kept = t.where(high_priority("priority") & (F.col("opened") > start) & (F.col("opened") <= end)).select(
        "number", "priority", "opened", "short_description", "assignment_group", "category", "service_offering"
    )
    numbered = with_global_row_number(kept, [F.col("opened").asc(), F.col("number").asc()], "_n")
    return numbered.select(
        F.concat(F.lit("INC_"), F.col("_n").cast("string")).alias("alert_id"),
        "number",
        "priority",
        "opened",
        "short_description",
        "assignment_group",
        "category",
        "service_offering",
        F.coalesce(F.lower("priority").contains("critical"), F.lit(False)).alias("flagged"),
    )
