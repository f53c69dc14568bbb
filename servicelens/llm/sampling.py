"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 40


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo `divisor`: a split that does not depend on row order."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(divisor))


def labelled_excerpts(rows: DataFrame, label: str, most: int, lengths: tuple[int, ...]) -> list[tuple[str, str]]:
    """At most `most` pairs of (excerpt, label) from rows with a doc_id, text and label.

    The rows with the least hashes of their id are taken. An excerpt starts
    anywhere in its text and has one of the given lengths, so that what reaches
    the driver is bounded whatever the texts' lengths.
    """
    known = rows.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    order = F.xxhash64(F.col("doc_id").cast("string"))
    # Only rows that can be among the least come into the sort, so that tasks send the driver little more than the sample.
    share = min(1.0, 1.2 * most / max(known.count(), 1))
    near = F.pmod(order, F.lit(_HASHES)) <= int(share * _HASHES)
    size = F.array(*map(F.lit, lengths))[F.pmod(order, F.lit(len(lengths))).cast("int")]
    spare = F.greatest(F.char_length("text") - size, F.lit(0)) + 1
    start = F.pmod(F.shiftright(order, 8), spare).cast("int") + 1
    picked = known.where(near).select(
        "doc_id", F.pmod(order, F.lit(_HASHES)).alias("order"), F.substring("text", start, size).alias("excerpt"), F.col(label).alias("label")
    )
    return [(r["excerpt"], r["label"]) for r in picked.orderBy("order", "doc_id").limit(most).collect()]
