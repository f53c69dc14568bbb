"""Scalar column helpers: timestamps, durations, calendar parts, flags, text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as used by str.strip() / str.split().
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Export timestamp formats accepted at ingest, tried in this order.
EXPORT_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy HH:mm",
    "MM/dd/yyyy hh:mm:ss a",
    "yyyy-MM-dd'T'HH:mm:ss",
)

MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode, newlines and tabs included)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def clean_category(c: str | Column = "category") -> Column:
    """Stored category with surrounding white space removed, case kept."""
    return strip(c)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in whole microseconds; null if either side is null, negatives kept.

    Naive timestamps are subtracted as wall-clock values (an exact day-time
    interval), so the result does not depend on the session time zone.
    """
    iv = col(end) - col(start)

    def part(field: str) -> Column:
        return F.extract(F.lit(field), iv).cast("bigint")

    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in fractional hours; null if either side is null, negatives kept."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def resolution_hours(created: str = "created", resolved: str = "resolved") -> Column:
    return hours_between(created, resolved)


def parse_timestamp(c: str | Column, formats=EXPORT_TIMESTAMP_FORMATS) -> Column:
    """Lenient parse of text into timestamp_ntz: the first format that fits, else null."""
    # try_to_timestamp guards against unparsable text; the value itself is parsed as a
    # naive wall-clock time so the session time zone never shifts it.
    parsed = [
        F.when(F.try_to_timestamp(col(c), F.lit(f)).isNotNull(), F.to_timestamp_ntz(col(c), F.lit(f))) for f in formats
    ]
    return F.coalesce(*parsed)


def sla_met(c: str | Column = "made_sla") -> Column:
    """True exactly when the value, lower-cased, is 'true' ('1', 'yes' and null are not)."""
    return F.coalesce(F.lower(col(c).cast("string")) == F.lit("true"), F.lit(False))


def is_true(c: str | Column) -> Column:
    """Boolean flag where null counts as false."""
    return F.coalesce(col(c), F.lit(False))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col(d), F.weekday(col(d)))


def weekday_name(ts: str | Column) -> Column:
    return F.date_format(col(ts), "EEEE")


def month_label(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round the binary value to `digits` decimals, halves to even (NumPy semantics)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


TEXT_COLUMNS = (
    "short_description",
    "additional_comments",
    "work_notes",
    "comments_and_work_notes",
    "description",
)


def combined_text(columns=TEXT_COLUMNS, available=None) -> Column:
    """Space-join the non-null text columns in order; '' when all are null."""
    cols = [c for c in columns if available is None or c in available]
    if not cols:
        return F.lit("")
    return F.concat_ws(" ", *[F.col(c) for c in cols])


def contains_any(c: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def high_priority(priority: str | Column = "priority") -> Column:
    """Priority that, lower-cased, contains 'critical' or 'high'."""
    p = F.lower(col(priority))
    return F.coalesce(p.contains("critical") | p.contains("high"), F.lit(False))
