"""Alert once for each critical or high priority ticket that stays open too long.

The stream keeps, per ticket, its newest version while that is open and urgent, until
the moment when it will have been open too long. Tickets are kept in groups, each with
a timer for the first of these moments. The clock is the greatest `updated` read so
far: when it passes that moment, the ticket is alerted, even if no further row of it
arrives. A newer version read in time resets it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from servicelens.functions.columns import high_priority
from servicelens.operators.metrics import CLOSED_STATES
from servicelens.session import ship_with_tasks
from servicelens.streaming.common import apply_trigger, source_stream

ship_with_tasks(sys.modules[__name__])

HOURS = 24
ALERT_SCHEMA = "number string, priority string, opened timestamp, assignment_group string"

#: Tickets are followed in so many groups, since each call into Python costs far more than a ticket.
GROUPS = 1 << 11

#: Per ticket: its number; its newest version's time and deadline, and what the alert will say. Times in ms; only the number once it was alerted.
_VERSION = ["updated_ms", "deadline", "priority", "opened_ms", "assignment_group"]
_STATE = "number array<string>, updated array<bigint>, deadline array<bigint>, priority array<string>, opened array<bigint>, assignment_group array<string>"


def _overdue(versions: list[tuple], clock: int) -> tuple | None:
    """The first of a ticket's versions, in order of time, that held beyond its deadline."""
    for version, following in zip(versions, [*versions[1:], None]):
        # A version holds until the next one; the last one until now, at least.
        end = max(version[0], clock) if following is None else following[0]
        if version[1] is not None and end > version[1]:
            return version
    return None


def _follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new versions of a group's tickets, or the end of a timer."""
    clock = state.getCurrentWatermarkMs()
    tickets = {number: [tuple(last)] for number, *last in zip(*state.get)} if state.exists else {}
    for part in parts:
        columns = [part[c].astype(object).where(part[c].notna(), None) for c in ["number", *_VERSION]]
        for number, *version in zip(*columns):
            tickets.setdefault(number, []).append(tuple(version))
    kept, alerts = [], []
    for number, versions in tickets.items():
        if versions[0][0] is None:  # alerted before
            kept.append((number, *versions[0]))
            continue
        versions.sort(key=lambda version: version[0])
        late = _overdue(versions, clock)
        if late is not None:
            alerts.append((number, late[2], pd.Timestamp(late[3], unit="ms"), late[4]))
            kept.append((number, None, None, None, None, None))
        elif versions[-1][1] is not None:  # else the clock leaves out whatever older version may still come
            updated, deadline, priority, opened, group = versions[-1]
            kept.append((number, int(updated), int(deadline), priority, int(opened), group))
    if kept:
        state.update(tuple(map(list, zip(*kept))))
        deadlines = [ticket[2] for ticket in kept if ticket[2] is not None]
        if deadlines:
            state.setTimeoutTimestamp(max(min(deadlines), clock + 1))
    elif state.exists:
        state.remove()
    if alerts:
        yield pd.DataFrame(alerts, columns=["number", "priority", "opened", "assignment_group"])


def overdue_alert_stream(stream: DataFrame, hours: int = HOURS) -> DataFrame:
    """Each ticket that a version leaves open for more than `hours` after it was opened, once.

    Rows read after others with a greater `updated` can be left out by the clock. Only
    tickets that were alerted or can become overdue stay in the stream's state.
    """
    millis = lambda c: F.unix_millis(F.col(c).cast("timestamp"))
    urgent = high_priority("priority") & ~F.coalesce(F.col("incident_state").isin(*CLOSED_STATES), F.lit(False))
    versions = stream.select(
        F.pmod(F.xxhash64("number"), F.lit(GROUPS)).alias("group"),
        "number",
        F.col("updated").cast("timestamp").alias("updated"),
        millis("updated").alias("updated_ms"),
        F.when(urgent, millis("opened") + hours * 3_600_000).alias("deadline"),
        "priority",
        millis("opened").alias("opened_ms"),
        "assignment_group",
    )
    alerts = versions.withWatermark("updated", "0 seconds").groupBy("group")
    return alerts.applyInPandasWithState(_follow, ALERT_SCHEMA, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_overdue_alerts(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint: str,
    hours: int = HOURS,
    interval_minutes: int | None = 5,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    alerts = overdue_alert_stream(source_stream(spark, source_path, max_files_per_trigger), hours)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return apply_trigger(writer.option("path", sink_path), interval_minutes).start()


def read_overdue_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).withColumn("opened", F.col("opened").cast("timestamp_ntz"))
