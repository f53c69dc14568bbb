"""Dashboard panels as sums that tickets can be added to and taken out of again.

Each ticket adds to one cell of every panel it shows up in. Cells hold whole
numbers only, so taking a ticket's old version out and putting the new one in
gives exactly what counting all tickets anew would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import columns as C

#: What of a ticket the panels depend on.
TICKET_COLUMNS = ("number", "updated", "created", "resolved", "last_reopened_at", "category", "country", "priority", "incident_state")

CELL_SCHEMA = "panel string, label_1 string, label_2 string, tickets bigint, amount decimal(38,0)"


def _cells() -> Column:
    """The cells a ticket adds to, with what it adds; a cell needs both its labels."""
    category, created = C.clean_category("category"), F.col("created")
    day = F.to_date(created)
    has_priority, reopened = F.col("priority").isNotNull(), F.col("last_reopened_at").isNotNull()

    def cell(panel: str, first: Column, second: Column | None = None, tickets: Column = F.lit(1), amount: Column = F.lit(0)) -> Column:
        labels = first.isNotNull() if second is None else first.isNotNull() & second.isNotNull()
        parts = F.struct(
            F.lit(panel).alias("panel"),
            first.cast("string").alias("label_1"),
            (F.lit(None) if second is None else second).cast("string").alias("label_2"),
            tickets.cast("bigint").alias("tickets"),
            amount.cast("decimal(38,0)").alias("amount"),
        )
        return F.when(labels & amount.isNotNull(), parts)

    cells = F.array(
        cell("daily_trend", day, category),
        cell("category_distribution", category),
        cell("country_counts", F.col("country")),
        cell("priority_state_counts", F.col("priority"), F.col("incident_state")),
        # The amount counts all tickets, as also those without a priority put a weekday and an hour on the map.
        cell("weekday_hour_heatmap", C.weekday_name(created), F.hour(created), has_priority.cast("int"), F.lit(1)),
        cell("reopens_by_category", category, amount=reopened.cast("int")),
        cell("weekly_mttr", C.week_start(day), category, amount=C.micros_between("created", "resolved")),
    )
    return F.filter(cells, lambda c: c.isNotNull())


def _sums(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("panel", "label_1", "label_2").agg(F.sum("tickets").alias("tickets"), F.sum("amount").cast("decimal(38,0)").alias("amount"))
    return sums.where("tickets <> 0 or amount <> 0")


def ticket_cells(t: DataFrame, sign: int = 1) -> DataFrame:
    """What current tickets add to the panels' cells, or take out of them."""
    parts = t.select(F.explode(_cells()).alias("c")).select("c.*")
    return _sums(parts.withColumns({c: F.col(c) * sign for c in ("tickets", "amount")}))


def changed_cells(cells: DataFrame, incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The cells after `incoming` tickets (one row each) come to or replace older `stored` ones."""
    if stored is None:
        return _sums(cells.unionByName(ticket_cells(incoming)))
    old = stored.select("number", F.col("updated").alias("_updated"))
    new = incoming.join(old, "number", "left").where("_updated is null or updated > _updated")
    replaced = stored.join(new.select("number"), "number", "left_semi")
    return _sums(cells.unionByName(ticket_cells(new)).unionByName(ticket_cells(replaced, -1)))


def panels_of_cells(cells: DataFrame) -> DataFrame:
    """The panels' rows: panel, label_1, label_2, tickets and value.

    The value is a category's share of all tickets, its percentage of reopened
    ones, or the mean hours to resolution of a week and category.
    """
    all_tickets = F.sum("tickets").over(Window.partitionBy("panel"))
    value = (
        F.when(F.col("panel") == "category_distribution", F.col("tickets") / all_tickets)
        .when(F.col("panel") == "reopens_by_category", C.pct(F.col("amount"), F.col("tickets")))
        .when(F.col("panel") == "weekly_mttr", F.col("amount").cast("double") / C.MICROS_PER_HOUR / F.col("tickets"))
    )
    seen = cells.where("panel = 'weekday_hour_heatmap'")
    # Every weekday with every hour: at most 7 by 24 rows.
    axes = seen.agg(F.collect_set("label_1").alias("days"), F.collect_set("label_2").alias("hours"))
    grid = axes.select(F.explode("days").alias("label_1"), "hours").select("label_1", F.explode("hours").alias("label_2"))
    heatmap = grid.join(seen, ["label_1", "label_2"], "left").select(
        F.lit("weekday_hour_heatmap").alias("panel"), "label_1", "label_2", F.coalesce("tickets", F.lit(0)).alias("tickets"), F.lit(None).cast("double").alias("value")
    )
    others = cells.where("panel <> 'weekday_hour_heatmap'")
    return others.select("panel", "label_1", "label_2", "tickets", value.alias("value")).unionByName(heatmap)
