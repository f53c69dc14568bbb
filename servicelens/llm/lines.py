"""Removal of lines that many documents share.

The index of lines is a set of runs: written tables of line hashes, sorted, of
which no two hold the same line. Documents come in batches. A batch's lines are
anti-joined with the runs; the new ones become a run of their own, the known
ones go to a list of recurring lines. When a level has gathered enough runs
they are compacted into one run of the next level.
"""

from __future__ import annotations

from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_columns, texts_of
from servicelens.llm.stages import written

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2

_KEY = ["key", "check"]
_SPACE = b" \t\n\x0b\f\r"


def _hashed_lines(lines: list[bytes], min_chars: int) -> tuple[list[int], np.ndarray]:
    """The numbers of the lines with `min_chars` or more characters, and their hashes (key and check)."""
    at, digests = [], []
    for number, line in enumerate(lines):
        line = line.strip(_SPACE).lower()
        if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
            continue
        at.append(number)
        digests.append(xxhash.xxh128_digest(line))
    return at, np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The hashes of each text's lines of `min_chars` or more characters, each once: doc_id, key and check."""

    def split(ids, texts):
        found = [np.unique(_hashed_lines(text.split(b"\n"), min_chars)[1], axis=0) for text in texts_of(texts)]
        rows = np.repeat(np.arange(len(found)), [len(own) for own in found])
        hashes = np.concatenate([np.zeros((0, 2), np.int64), *found])
        return {"doc_id": ids.take(pa.array(rows, pa.int64())), "key": hashes[:, 0], "check": hashes[:, 1]}

    return map_columns(docs, split, "doc_id long, key long, check long")


def _once_per_document(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Each line once per doc_id, also where several texts share one; only their lines need a shuffle for it."""
    repeated = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    several = lines.join(repeated, "doc_id", "left_semi").distinct()
    return lines.join(repeated, "doc_id", "left_anti").unionByName(several)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class LineIndex:
    """In how many documents each line was seen, and the greatest doc_id among them."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]
        self.recurring: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (key, check, doc_id), each once per document; no document may come in two batches."""
        own = lines.groupBy(_KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        runs = [run for level in self.levels for run in level]
        if runs:
            known = _union(runs).select(*_KEY, F.lit(True).alias("known"))
            own = written(own.join(known, _KEY, "left"), "batch-lines")
            self.recurring.append(own.where("known").drop("known"))
            own = own.where("known is null").drop("known")
        self._place(own, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions(_KEY), f"line-run-{level}"))
        if len(self.levels[level]) > self.runs_per_level:
            runs, self.levels[level] = self.levels[level], []
            self._place(_union(runs).repartition(*_KEY), level + 1)

    def shared(self, min_documents: int) -> DataFrame:
        """The lines seen in at least `min_documents` documents: key, check, last."""
        entries = _union([run for level in self.levels for run in level] + self.recurring)
        totals = entries.groupBy(_KEY).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))
        return totals.where(F.col("documents") >= min_documents).select(*_KEY, "last")


def drop_shared_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Drop lines found in at least `min_documents` documents from all of them but the one with the greatest doc_id.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; only lines with `min_chars` or more characters then are
    dropped, each time they occur. Returns `doc_id`, `text` (the other lines,
    joined by newlines), `n_lines` (before dropping), `n_dropped` and the
    columns named in `carry`, one row per input row.

    Null and empty texts are one empty line. Rows without a doc_id are kept
    whole and not counted. Rows that share a doc_id count as one document, and
    each loses only lines of its own text. Other columns are ignored.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.struct(F.lit(True).alias("_"), *(documents[c] for c in carry)).alias("carried"),
    )
    keyed = docs.where("doc_id is not null").select("doc_id", "text")
    lines = _once_per_document(written(_long_lines(keyed, min_chars), "lines"), keyed)

    index = LineIndex()
    for batch in range(batches):
        mine = F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch
        index.add(lines.where(mine).select(*_KEY, "doc_id"))
    shared = written(index.shared(min_documents), "shared-lines")
    dropped = lines.join(shared, _KEY).where("doc_id < last").groupBy("doc_id").agg(F.collect_list("key").alias("dropped"))

    def keep(ids, texts, dropped, carried):
        kept, n_lines, n_dropped = [], [], []
        for text, gone in zip(texts_of(texts), dropped):
            parts = text.split(b"\n")
            stay = np.ones(len(parts), bool)
            if gone.is_valid:
                at, hashes = _hashed_lines(parts, min_chars)
                stay[at] = ~np.isin(hashes[:, 0], gone.values.to_numpy())
            kept.append(b"\n".join(compress(parts, stay)))
            n_lines.append(len(parts))
            n_dropped.append(len(parts) - int(stay.sum()))
        return {"doc_id": ids, "text": pa.array(kept, pa.binary()), "n_lines": n_lines, "n_dropped": n_dropped, "carried": carried}

    # Hashing the dropped lines spares a sort of all texts.
    dropped = written(dropped, "dropped-lines").hint("shuffle_hash")
    joined = docs.join(dropped, "doc_id", "left").select("doc_id", "text", "dropped", "carried")
    carried = docs.schema["carried"].dataType.simpleString()
    kept = map_columns(joined, keep, f"doc_id long, text string, n_lines long, n_dropped long, carried {carried}")
    return kept.select("doc_id", "text", "n_lines", "n_dropped", *(F.col(f"carried.{c}").alias(c) for c in carry))


def report(documents: DataFrame) -> DataFrame:
    """Lines dropped per document, with a digest of the kept text."""
    return drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
