"""Write-once result folders and stores keyed by a data fingerprint.

Nothing is overwritten or deleted. Every write goes to a fresh
`<folder>/attempt=<id>` and is complete only once its `_SUCCESS` marker (or a
saved model's `metadata/_SUCCESS`) exists; readers take the first complete
attempt. A job stopped halfway leaves an incomplete attempt that is ignored,
and a retried step that finds a complete attempt reuses it instead of
writing again.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from servicelens.session import new_run_dir, work_root


def store_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/servicelens-store"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def new_attempt(folder: str) -> str:
    return f"{folder}/attempt={uuid.uuid4().hex[:16]}"


def complete_attempts(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Complete attempt folders directly below `folder`, in name order."""
    p, fs = _fs(spark, f"{folder}/attempt=*/{marker}")
    found = fs.globStatus(p) or []
    depth = marker.count("/") + 1
    out = []
    for st in found:
        q = st.getPath()
        for _ in range(depth):
            q = q.getParent()
        out.append(q.toString())
    return sorted(out)


def first_complete(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    done = complete_attempts(spark, folder, marker)
    return done[0] if done else None


def write_once(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write `df` into a fresh attempt below `folder` unless a complete one exists; return it."""
    done = first_complete(spark, folder)
    if done is not None:
        return done
    target = new_attempt(folder)
    df.write.format(fmt).save(target)
    return target


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table below the work folder and read it back.

    Unlike a cache it survives lost executors, holds no memory, and shows its true size to later joins.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cached_parquet(spark: SparkSession, folder: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read the complete copy in `folder`, computing and writing it first if there is none."""
    done = first_complete(spark, folder)
    if done is None:
        done = write_once(spark, compute(), folder)
    return spark.read.parquet(done)
