"""Shared fragments of the equivalent SQL (DuckDB dialect)."""

# Current version of each ticket, decision and change.
TICKETS = (
    "t AS (SELECT * FROM incidents "
    "QUALIFY row_number() OVER (PARTITION BY number ORDER BY updated DESC) = 1)"
)
DECISIONS = (
    "d AS (SELECT * FROM triage_log "
    "QUALIFY row_number() OVER (PARTITION BY number ORDER BY triaged_at DESC, triage_id DESC) = 1)"
)
CHANGES = (
    "c AS (SELECT * FROM change_requests "
    "QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY updated DESC) = 1)"
)
# Category with surrounding white space removed.
CAT = r"regexp_replace(category, '^\s+|\s+$', '', 'g')"
HOURS = "((epoch_us(resolved) - epoch_us(created)) / 3600000000.0)"
SLA = "coalesce(lower(made_sla) = 'true', false)"
