"""Stretches of a text that repeat the same words over and over.

A run with period q is a longest stretch in which words q apart are equal. Runs
of at least three periods are found through string synchronising sets: at scale
t, a position is picked if, of the t + 1 windows of t words from there on, the
first or the last has the least hash. What is picked depends only on the 2t words
that follow, so a run picks the same places in each of its periods. Two
neighbouring picks before equal words propose their distance as a period, which
is then compared word by word and extended to both sides.

Windows that are themselves highly periodic are left out of the picking, as
they would pick nearly everything or nothing. They lie in runs of a small
period, which the smaller scales have already found; the least periods of all
are found by comparing each word with those shortly before it.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_batches, texts_of
from servicelens.llm.words import window_hashes, word_hashes

PERIODS = 3
LENGTH = 24

_FIRST_SCALE = 4
_GROUP_WORDS = 1 << 18
_NEVER = np.uint64(2**64 - 1)


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of true values, of at least `least`."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every `span` consecutive values."""
    blocks = np.append(values, np.full(-len(values) % span, _NEVER)).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - span + 1], ahead[span - 1 : len(values)])


def _picks(words: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set at a scale. runs: start, end and period of all runs of smaller periods."""
    ids = window_hashes(words, scale)
    for start, end, _ in runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]:
        ids[start : end - scale + 1] = _NEVER
    least = _sliding_minimum(ids, scale + 1)
    return np.flatnonzero(((ids[: len(least)] == least) | (ids[scale:] == least)) & (least != _NEVER))


def _proposals(words: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions and periods of more than 3 and up to 6 times the scale, sorted by period, then position."""
    picks, found = _picks(words, scale, runs), [np.zeros((0, 2), np.int64)]
    for multiple in (4, 5, 6):
        # Equal contexts at least as long as the period leave no equal one between two neighbours.
        context = multiple * scale
        at = picks[picks <= len(words) - context]
        hashes = window_hashes(words, context)[at]
        order = np.lexsort((at, hashes))
        at, hashes = at[order], hashes[order]
        apart = np.diff(at)
        near = (np.diff(hashes) == 0) & (apart > context - scale) & (apart <= context)
        found.append(np.column_stack((at[:-1][near], apart[near])))
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 0], found[:, 1]))]


def _equal_steps(words: np.ndarray, others: np.ndarray) -> int:
    """How many values from the start on are equal."""
    at, step, size = 0, 64, min(len(words), len(others))
    while at < size:
        end = min(at + step, size)
        different = np.flatnonzero(words[at:end] != others[at:end])
        if len(different):
            return at + int(different[0])
        at, step = end, 2 * step
    return size


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run of at least three periods, by start, then period.

    No run is longer than `longest`.
    """
    found = []
    for period in range(1, min(3 * _FIRST_SCALE, longest // PERIODS) + 1):
        starts, ends = _stretches(words[period:] == words[:-period], (PERIODS - 1) * period)
        found += zip(starts.tolist(), (ends + period).tolist(), [period] * len(starts))
    scale = _FIRST_SCALE
    while PERIODS * 3 * scale < longest:
        last = (0, 0, 0)
        for at, period in _proposals(words, scale, np.array(found, np.int64).reshape(-1, 3)).tolist():
            if period == last[2] and at + 2 * period <= last[1]:
                continue
            end = at + period + _equal_steps(words[at:], words[at + period :])
            start = at - _equal_steps(words[:at][::-1], words[: at + period][::-1])
            last = (start, end, period)
            if end - start >= PERIODS * period:
                found.append(last)
        scale *= 2
    # A multiple of a run's smallest period gives the same stretch again.
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return np.array(sorted((start, period, end) for (start, end), period in smallest.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _groups(texts: list[np.ndarray]) -> list[list[int]]:
    """Texts of similar length, taken together so that short ones cost little each."""
    groups, size = [], _GROUP_WORDS
    for row in sorted(range(len(texts)), key=lambda row: len(texts[row])):
        if size + len(texts[row]) >= _GROUP_WORDS:
            groups.append([])
            size = 0
        groups[-1].append(row)
        size += len(texts[row]) + 1
    return groups


def text_runs(texts: list[np.ndarray], length: int) -> dict[int, np.ndarray]:
    """The runs (start, length, period) of at least `length` words, for each text that has any."""
    found = {}
    for rows in _groups(texts):
        # Marks that occur once each keep runs from crossing into the next text.
        marks = np.random.default_rng(len(rows)).integers(1 << 63, size=len(rows), dtype=np.uint64)
        runs = find_runs(np.concatenate([part for row, mark in zip(rows, marks) for part in (texts[row], [mark])]), len(texts[rows[-1]]))
        runs = runs[runs[:, 1] - runs[:, 0] >= length]
        starts = np.cumsum([0] + [len(texts[row]) + 1 for row in rows])
        owners = np.searchsorted(starts, runs[:, 0], "right") - 1
        for owner in np.unique(owners).tolist():
            start, end, period = runs[owners == owner].T
            found[rows[owner]] = np.column_stack((start - starts[owner], end - start, period))
    return found


def collapse_runs(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Find every run of at least three periods and `length` words, and keep only the first period of each.

    Words are what lies between ASCII white space. Returns `doc_id`, `runs` (an
    array of start, length and period in words, by start, then period) and
    `text` (the words that are left, joined by one space), one row per input
    row. Runs can overlap; a word goes if any run holds it after its first period.

    Null and empty texts have no runs and come back empty. Repeated rows and rows
    without a doc_id are treated like any other. Other columns are ignored. A text
    is worked on as a whole, in memory in proportion to its number of words.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = "array<struct<start: long, length: long, period: long>>"

    def work(batches):
        for batch in batches:
            texts = list(texts_of(batch.column(1)))
            runs = text_runs([word_hashes(text) for text in texts], length)
            kept = []
            for row, text in enumerate(texts):
                words = text.split()
                if row in runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, size, period = runs[row].T
                    np.add.at(edges, start + period, 1)
                    np.add.at(edges, start + size, -1)
                    words = compress(words, np.cumsum(edges)[:-1] == 0)
                kept.append(b" ".join(words))
            rows = [[dict(zip(("start", "length", "period"), run)) for run in runs[row].tolist()] if row in runs else [] for row in range(len(texts))]
            yield {"doc_id": batch.column(0), "runs": rows, "text": pa.array(kept, pa.binary())}

    return map_batches(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {kind}, text string")


def report(documents: DataFrame) -> DataFrame:
    """Number of runs per document, the one with most periods, and digests of all runs and of the text left."""
    ahead = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(ahead(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
