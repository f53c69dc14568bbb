"""Dashboard panels of different shapes as rows of one table: panel, label_1, label_2, tickets, value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Per panel, the columns that serve as its labels, count and value.
PANEL_COLUMNS = {
    "daily_trend": ("created_date", "category", "tickets", None),
    "category_distribution": ("category", None, "tickets", "share"),
    "category_subcategory_tree": ("category", "category_2", "tickets", None),
    "channel_category_tree": ("channel", "category", "tickets", None),
    "country_counts": ("country", None, "tickets", None),
    "priority_state_counts": ("priority", "incident_state", "tickets", None),
    "weekday_hour_heatmap": ("weekday", "hour", "tickets", None),
    "resolution_box_stats": ("category", "priority", "n", "median"),
    "reopens_by_category": ("category", None, "total", "reopen_pct"),
    "weekly_mttr": ("week_start", "category", "tickets", "mttr_hours"),
}


def _as(name: str | None, kind: str, alias: str) -> Column:
    return (F.col(name) if name else F.lit(None)).cast(kind).alias(alias)


def panel_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All given panels (see PANEL_COLUMNS) in one table. Dates read yyyy-MM-dd."""
    rows = []
    for panel, table in panels.items():
        first, second, tickets, value = PANEL_COLUMNS[panel]
        rows.append(
            table.select(
                F.lit(panel).alias("panel"),
                _as(first, "string", "label_1"),
                _as(second, "string", "label_2"),
                _as(tickets, "bigint", "tickets"),
                _as(value, "double", "value"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
