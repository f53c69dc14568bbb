"""Session-level helpers: the shared work folder and code shipped with tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Intermediate tables, stream checkpoints and model stores live below it, so
    every executor can reach them and they survive the loss of any executor.
    The configured folder is preferred over the per-application subfolder so
    that stores keyed by data fingerprints are reused by later runs.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_with_tasks(module) -> None:
    """Pickle the functions of `module` by value, so Python tasks run them even
    when the package is not installed on the executors."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        import cloudpickle
    cloudpickle.register_pickle_by_value(module)
