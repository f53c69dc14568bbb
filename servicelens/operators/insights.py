"""Further service views: SLA trend, backlog ageing, and tickets around planned changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.operators.metrics import CLOSED_STATES

# Age bands of open tickets: label and upper bound in days (None = no bound).
AGE_BANDS = (("0-1d", 1), ("1-3d", 3), ("3-7d", 7), ("7-30d", 30), (">30d", None))


def monthly_sla_trend(t: DataFrame) -> DataFrame:
    """Per creation month and category: tickets, SLA compliance and mean resolution hours."""
    kept = t.where(F.col("created").isNotNull()).select(
        C.month_label("created").alias("month"), C.clean_category().alias("category"), C.sla_met().alias("met"),
        C.resolution_hours().alias("hours"),
    ).where(F.col("category").isNotNull())
    n = F.count(F.lit(1))
    return kept.groupBy("month", "category").agg(
        n.alias("tickets"), C.pct(F.count_if("met"), n).alias("sla_pct"), F.avg("hours").alias("mttr_hours")
    )


def backlog_aging(t: DataFrame, as_of=None) -> DataFrame:
    """Open tickets (state not Resolved, Closed or Canceled) per assignment group and age band."""
    end = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else t.select(F.max("created")).scalar()
    open_ = t.where(
        F.col("assignment_group").isNotNull()
        & F.col("created").isNotNull()
        & (F.col("created") <= end)
        & ~F.coalesce(F.col("incident_state").isin(*CLOSED_STATES), F.lit(False))
    )
    age = C.hours_between(F.col("created"), end) / 24.0
    band = None
    for label, upper in AGE_BANDS:
        cond = F.lit(True) if upper is None else age < upper
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    order = F.create_map(*[x for i, (label, _) in enumerate(AGE_BANDS) for x in (F.lit(label), F.lit(i + 1))])
    return (
        open_.select("assignment_group", band.alias("age_band"), age.alias("age_days"))
        .groupBy("assignment_group", "age_band")
        .agg(F.count(F.lit(1)).alias("tickets"), F.max("age_days").alias("oldest_days"))
        .withColumn("band_no", order[F.col("age_band")].cast("int"))
        .select("assignment_group", "band_no", "age_band", "tickets", "oldest_days")
    )


def backlog_history(t: DataFrame) -> DataFrame:
    """Per day and assignment group: tickets opened, ended, and still open at the end of the day.

    A resolved, closed or canceled ticket has ended when it was resolved, else closed, else
    last updated, but never before it was created. Days run from the first to the last creation.
    """
    known = t.where("created is not null")
    is_over = F.coalesce(F.col("incident_state").isin(*CLOSED_STATES), F.lit(False))
    end = F.when(is_over, F.greatest("created", F.coalesce("resolved", "closed", "updated")))
    first, last = (known.select(F.to_date(f("created"))).scalar() for f in (F.min, F.max))
    moves = F.array(
        F.struct(F.to_date("created").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.to_date(end).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("ended")),
    )
    moved = known.select("assignment_group", F.explode(moves).alias("m")).select("assignment_group", "m.*").where(F.col("day") <= last)
    days = known.select("assignment_group").distinct().select(
        "assignment_group", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("ended")
    )
    daily = moved.unionByName(days).groupBy("day", "assignment_group").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("assignment_group").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("backlog", F.sum(F.col("opened") - F.col("ended")).over(so_far))


def sla_breach_drivers(t: DataFrame) -> DataFrame:
    """Missed SLAs per creation month and value of each driver: group, channel and configuration item.

    A ticket with an SLA value other than 'true' missed it; one without a value is unjudged.
    `share_pct` is the value's share of all that the month missed.
    """
    drivers = [
        F.struct(F.lit(c).alias("driver"), F.col(c).cast("string").alias("value"))
        for c in ("assignment_group", "channel", "configuration_item")
    ]
    counts = (
        t.where(F.col("created").isNotNull())
        .select(C.month_label("created").alias("month"), "made_sla", F.inline(F.array(*drivers)))
        .groupBy("month", "driver", "value")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(F.col("made_sla").isNotNull() & ~C.sla_met()).alias("missed"),
            F.count_if(F.col("made_sla").isNull()).alias("unjudged"),
        )
        .where(F.col("missed") > 0)
    )
    of_month = F.sum("missed").over(Window.partitionBy("month", "driver"))
    return counts.withColumn("share_pct", C.pct(F.col("missed"), of_month)).select(
        "month", "driver", "value", "tickets", "missed", "unjudged",
        C.pct(F.col("missed"), F.col("tickets")).alias("missed_pct"), "share_pct",
    )


def change_incident_overlap(changes: DataFrame, t: DataFrame, after_hours: int = 24) -> DataFrame:
    """Per current change: tickets on its configuration item created during the planned
    window, and within `after_hours` after it.

    No ticket is paired with a change. How many tickets an item had by a given time is a
    running count, and a change needs it at three times: before its start, at its end and
    `after_hours` later. Running counts restart each day, so that a busy item spreads over
    many tasks, and the totals of earlier days are added.
    """
    horizon = F.col("planned_end") + F.make_dt_interval(F.lit(0), F.lit(after_hours))
    c = changes.select(
        "change_id", "configuration_item", F.lower(C.strip("risk")).alias("risk"), "planned_start", "planned_end",
        horizon.alias("_until"),
    )
    created = (
        t.where(F.col("configuration_item").isNotNull() & F.col("created").isNotNull())
        .groupBy("configuration_item", F.col("created").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At equal times a window's start comes before the tickets, and its other limits after them.
    limits = F.array(
        F.struct(F.col("planned_start").alias("at"), F.lit(0).alias("turn"), F.lit("before").alias("limit")),
        F.struct(F.col("planned_end").alias("at"), F.lit(2).alias("turn"), F.lit("end").alias("limit")),
        F.struct(F.col("_until").alias("at"), F.lit(2).alias("turn"), F.lit("until").alias("limit")),
    )
    asked = c.where(F.col("configuration_item").isNotNull() & (F.col("planned_end") >= F.col("planned_start"))).select(
        "configuration_item", F.inline(limits), "change_id"
    )
    events = created.withColumn("turn", F.lit(1)).unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    within_day = Window.partitionBy("configuration_item", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy("configuration_item").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = events.groupBy("configuration_item", "day").agg(F.sum("n").alias("n")).select(
        "configuration_item", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("earlier")
    )
    reached = (
        events.withColumn("today", F.coalesce(F.sum("n").over(within_day), F.lit(0)))
        .where(F.col("change_id").isNotNull())
        .join(by_day, ["configuration_item", "day"])
        .withColumn("by_then", F.col("earlier") + F.col("today"))
    )

    def count_at(limit: str):
        return F.max(F.when(F.col("limit") == limit, F.col("by_then")))

    hits = reached.groupBy("change_id").agg(
        (count_at("end") - count_at("before")).alias("during"), (count_at("until") - count_at("end")).alias("after")
    )
    return c.join(hits, "change_id", "left").select(
        "change_id",
        "configuration_item",
        "risk",
        F.coalesce("during", F.lit(0)).cast("bigint").alias("tickets_during"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("tickets_after"),
    )
