"""Masking of sensitive values in free text before it leaves the cluster.

Five case-sensitive replacements run in this order on every match; `(?U)`
makes \\b, \\d and \\w Unicode-aware so that non-ASCII addresses are caught.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs, applied in order.
MASK_RULES = (
    (r"(?U)\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b", "XXX.XXX.XXX.XXX"),  # IPv4-like
    (r"(?U)[\w.-]+@[\w.-]+", "user@domain.com"),  # e-mail addresses
    (r"(?U)INC\d+", "INCXXXXX"),  # ticket ids
    (r"(?U)RITM\d+", "RITMXXXXX"),  # request ids
    (r"(?U)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", "2025-XX-XX XX:XX:XX"),  # timestamps
)


def mask_sensitive(c: str | Column) -> Column:
    """Apply the five masking rules; null stays null."""
    out = F.col(c) if isinstance(c, str) else c
    for pattern, replacement in MASK_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def as_text(c: str | Column, data_type: str) -> Column:
    """Column as text; timestamps as yyyy-MM-dd HH:mm:ss with any fraction dropped."""
    cc = F.col(c) if isinstance(c, str) else c
    if data_type.startswith("timestamp"):
        return F.date_format(cc, "yyyy-MM-dd HH:mm:ss")
    return cc.cast("string")
