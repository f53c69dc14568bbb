"""Order-insensitive content fingerprints of DataFrames.

Each row is hashed twice (xxhash64 with two different salts) and the hashes
are summed as decimals: a multiset hash that ignores row order, changes with
any duplicated or altered row, and costs one partial/final aggregate (no sort).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hashes(cols: list[Column]) -> tuple[Column, Column]:
    """Two hashes over all columns. Hashing skips nulls, so each value is preceded by whether it is one."""
    marked = [part for c in cols for part in (c.isNull(), c)]
    return F.xxhash64(F.lit("servicelens/a"), *marked), F.xxhash64(F.lit("servicelens/b"), *marked)


def multiset_aggs(cols: list[Column]) -> list[Column]:
    h1, h2 = row_hashes(cols)
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(h1.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("_s1"),
        F.coalesce(F.sum(h2.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("_s2"),
    ]


def fingerprint_column(header: Column) -> Column:
    """sha-256 text over the header, row count and both hash sums (after multiset_aggs)."""
    return F.sha2(
        F.concat_ws("|", header, F.col("_rows").cast("string"), F.col("_s1").cast("string"), F.col("_s2").cast("string")),
        256,
    )


def frame_fingerprint(df: DataFrame, salt: str = "") -> str:
    """Fingerprint of a whole frame (schema + multiset of rows) as a hex string."""
    cols = [F.col(c) for c in df.columns]
    r = df.agg(*multiset_aggs(cols)).first()
    text = f"{salt}|{df.schema.simpleString()}|{r['_rows']}|{r['_s1']}|{r['_s2']}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
