"""Keyed tables in hash buckets, with one small manifest for each version.

A row's bucket follows from its key. A merge reads and rewrites only the buckets
that its new rows fall into, under fresh folders, and then publishes a manifest
that names the folder of every bucket. Until that file appears, readers see the
version before; a merge that was stopped leaves only folders that nothing names.
Versions are numbered without gaps, so the newest is found by probing a few
numbers, without listing what the table has gone through.

A manifest can also carry notes, such as the place of a table derived from this
one, or how far a stream has come. They are published together with the rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.sources.store import path_exists

BUCKETS = 64
#: So many parts of one level are joined into one of the next, see add_part.
PARTS_JOINED = 16


class VersionConflict(RuntimeError):
    """Another job has published the version that this one was about to."""


@dataclass(frozen=True)
class Version:
    """One state of a table: its number (0: nothing written yet) and the folder of each bucket that has rows."""

    table: str
    number: int
    buckets: int
    folders: dict[int, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def _manifest(table: str, number: int) -> str:
    return f"{table}/versions/{number}.json"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def open_version(spark: SparkSession, table: str, number: int) -> Version:
    jvm, place, files = _hadoop(spark, _manifest(table, number))
    stream = files.open(place)
    try:
        content = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(table, number, content["buckets"], {int(b): f for b, f in content["folders"].items()}, content["notes"])


def newest_version(spark: SparkSession, table: str, buckets: int = BUCKETS) -> Version:
    """The newest version; `buckets` counts only for a table that has none yet."""
    known, beyond = 0, 1
    while path_exists(spark, _manifest(table, beyond)):
        known, beyond = beyond, 2 * beyond
    while beyond - known > 1:
        middle = (known + beyond) // 2
        known, beyond = (middle, beyond) if path_exists(spark, _manifest(table, middle)) else (known, middle)
    return open_version(spark, table, known) if known else Version(table, 0, buckets)


def _publish(spark: SparkSession, version: Version) -> None:
    """Write the manifest under another name first, so that it appears whole or not at all."""
    content = json.dumps({"buckets": version.buckets, "folders": version.folders, "notes": version.notes})
    jvm, place, files = _hadoop(spark, _manifest(version.table, version.number))
    draft = jvm.org.apache.hadoop.fs.Path(f"{version.table}/drafts/{uuid.uuid4().hex}.json")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(content, "utf-8"))
    finally:
        stream.close()
    files.mkdirs(place.getParent())
    if files.exists(place) or not files.rename(draft, place):
        raise VersionConflict(f"version {version.number} of {version.table} was published by another job")


def bucket_of(version: Version, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(version.buckets)).cast("int")


def read_version(spark: SparkSession, version: Version, buckets: list[int] | None = None) -> DataFrame | None:
    """The rows of a version, or of some of its buckets; None if there are none."""
    chosen = [f"{folder}/bucket={b}" for b, folder in sorted(version.folders.items()) if buckets is None or b in buckets]
    return spark.read.parquet(*chosen) if chosen else None


def merge_rows(
    spark: SparkSession,
    version: Version,
    rows: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
    notes: Callable[[DataFrame | None], dict] = lambda before: {},
    only_keys: bool = False,
) -> Version:
    """Merge `rows` into a table and publish the next version.

    `combine` turns the stored and new rows of the touched buckets into those to
    keep, treating each key by itself. `notes` gets the stored rows of these buckets
    and returns what else to publish. With `only_keys`, `rows` just say which stored
    rows to combine. `rows` are read several times, so they should be stored or cached.
    """
    touched = [r[0] for r in rows.select(bucket_of(version, key)).distinct().collect()]  # at most one per bucket
    before = read_version(spark, version, touched)
    folders = version.folders
    if touched:
        both = before if only_keys else rows if before is None else before.unionByName(rows)
        merged = combine(both).withColumn("bucket", bucket_of(version, key))
        folder = f"{version.table}/data/{uuid.uuid4().hex}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        left = {b: folder for b in touched if path_exists(spark, f"{folder}/bucket={b}")}
        folders = {b: f for b, f in folders.items() if b not in touched} | left
    after = Version(version.table, version.number + 1, version.buckets, folders, version.notes | notes(before))
    _publish(spark, after)
    return after


def store_beside(df: DataFrame, table: str, kind: str) -> str:
    """Write `df` to a fresh folder of the table, for a manifest to name; returns its path."""
    path = f"{table}/{kind}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def add_part(df: DataFrame, table: str, kind: str, parts: list) -> list:
    """The parts of a table that only grows, after `df` has come to them. A part is a level and a path.

    Parts of one level are joined as soon as there are enough of them, so a manifest names few
    parts however many were added, and each row is written again only a few times.
    """
    parts = [*parts, [0, store_beside(df, table, kind)]]
    while len(same := [path for level, path in parts if level == parts[-1][0]]) >= PARTS_JOINED:
        level = parts[-1][0]
        joined = store_beside(df.sparkSession.read.parquet(*same), table, kind)
        parts = [*[part for part in parts if part[0] != level], [level + 1, joined]]
    return parts


def read_parts(spark: SparkSession, parts: list) -> DataFrame | None:
    return spark.read.parquet(*[path for _, path in parts]) if parts else None


def publish_notes(spark: SparkSession, version: Version, notes: dict) -> Version:
    """Publish the next version of a table with the same rows and other notes."""
    after = Version(version.table, version.number + 1, version.buckets, version.folders, version.notes | notes)
    _publish(spark, after)
    return after
