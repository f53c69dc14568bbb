"""Resolution times summed up by day, so that any range of days can be described without the tickets.

A day's summary is a mergeable quantile sketch of fixed size. The quantile it gives
at a fraction p is one of the summed-up values; its rank is off by well under 1% of
them, and not at all while there are no more values than the sketch holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import columns as C

SKETCH_SIZE = 1_000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_summaries(t: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(day, priority, n, sketch) of the hours to resolution of the tickets created that day."""
    values = t.select(F.to_date("created").alias("day"), "priority", C.resolution_hours().alias("hours")).dropna()
    return values.groupBy("day", "priority").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("hours", F.lit(size)).alias("sketch"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()])


def quartiles_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(priority, n, q1, median, q3) of the tickets created from `first` to `last`, both included."""
    return _merged(summaries.where(F.col("day").between(F.lit(first), F.lit(last))), "priority")


def rolling_quartiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, priority, n, q1, median, q3) over the `days` days up to each day from the first to the last."""
    end = summaries.select(F.max("day")).scalar()
    # Every summary counts on each day that it is within reach of.
    reached = F.explode(F.sequence("day", F.least(end, F.date_add("day", days - 1)))).alias("day")
    return _merged(summaries.select(reached, "priority", "n", "sketch"), "day", "priority")
