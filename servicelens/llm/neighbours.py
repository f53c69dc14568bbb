"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of code words is a cell
of a product grid. A vector lies in the cell of its nearest code words and
looks for neighbours in the cells nearest to it, taken in the order of the sum
of both distances. How many cells that takes is measured on sampled vectors
and made-up neighbours exactly at the wanted similarity. All pairs met in a
cell are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.arrow import map_batches, map_columns
from servicelens.llm.components import components
from servicelens.llm.stages import written

SIMILARITY = 0.9
RECALL = 0.97
SAMPLE = 20_000
CELL_ROWS = 512

_BLOCK = 4096
_MOST_CODES = 512


@dataclass
class ProductGrid:
    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to their code words, without the part that all share."""
        half = self.codebooks[0].shape[1]
        return tuple((c**2).sum(axis=1) - 2 * v @ c.T for c, v in zip(self.codebooks, (vectors[:, :half], vectors[:, half:])))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.codebooks[1]) + second.argmin(axis=1)

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The `count` nearest cells of each vector, nearest first."""
        first, second = self.distances(vectors)
        orders = np.argsort(first, axis=1), np.argsort(second, axis=1)
        near = [np.take_along_axis(d, o, axis=1) for d, o in zip((first, second), orders)]
        ranks = np.array([list(multi_sequence(a, b, count)) for a, b in zip(*near)]).reshape(len(vectors), -1, 2)
        left, right = (np.take_along_axis(order, ranks[:, :, i], axis=1) for i, order in enumerate(orders))
        return left * len(self.codebooks[1]) + right


def multi_sequence(first: np.ndarray, second: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """The `count` pairs of positions with the least sums of two ascending sequences, in order."""
    queue, done = [(first[0] + second[0], 0, 0)], {(0, 0)}
    for _ in range(min(count, len(first) * len(second))):
        _, i, j = heappop(queue)
        yield i, j
        for pair in ((i + 1, j), (i, j + 1)):
            if pair[0] < len(first) and pair[1] < len(second) and pair not in done:
                done.add(pair)
                heappush(queue, (first[pair[0]] + second[pair[1]], *pair))


def _codebook(vectors: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    centres = vectors[np.linspace(0, len(vectors) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def fit_grid(sample: np.ndarray, rows: int, similarity: float = SIMILARITY, recall: float = RECALL) -> ProductGrid:
    """Fit codebooks on unit vectors for an index of `rows` rows, and measure how many cells to visit."""
    size = int(np.clip(np.ceil(np.sqrt(rows / CELL_ROWS)), 1, min(_MOST_CODES, len(sample))))
    half = (sample.shape[1] + 1) // 2
    grid = ProductGrid((_codebook(sample[:, :half], size), _codebook(sample[:, half:], size)))
    probes = sample[np.linspace(0, len(sample) - 1, min(len(sample), 500)).astype(int)]
    aside = np.random.default_rng(0).normal(size=probes.shape)
    aside -= (aside * probes).sum(axis=1, keepdims=True) * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    homes = grid.homes(similarity * probes + np.sqrt(1 - similarity**2) * aside)
    found = grid.cells(probes, size * size) == homes[:, None]
    grid.visits = int(np.quantile(found.argmax(axis=1), recall, method="higher")) + 1
    return grid


def _unit_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and unit vector of the rows that can have neighbours."""

    def scale(ids, vectors):
        keep, units = [], []
        for row, vector in enumerate(vectors):
            values = np.array(vector.as_py() or [np.nan], float)  # null components become NaN
            top = np.abs(values).max()
            if np.isfinite(top) and top > 0:
                values = values / top
                keep.append(row)
                units.append((values / np.linalg.norm(values)).tolist())
        return {"vec_id": ids.take(pa.array(keep, pa.int64())), "unit": units}

    return map_columns(embeddings, scale, "vec_id long, unit array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def link_neighbours(embeddings: DataFrame, similarity: float = SIMILARITY, sample: int = SAMPLE) -> DataFrame:
    """Link vectors whose cosine is `similarity` or more, and group what links connect.

    Returns `vec_id`, `n_links` (other vectors linked directly), `component_id`
    (the smallest vec_id reachable) and `kept` (whether it is its own), one row
    per input row. The codebooks come from at most `sample` vectors; every
    vector is indexed and searched for.

    Null, empty and zero vectors and such with a null or non-finite component
    link with nothing, nor do vectors of another length than most (of equally
    frequent lengths, the shortest counts). Equal vectors link with each other.
    Rows without a vec_id come back without links. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    units = _unit_vectors(rows.where("vec_id is not null and embedding is not null"))
    usual = units.groupBy(F.size("unit").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    units = written(units.where(F.size("unit") == length), "unit-vectors")
    # Copies are searched for once; the first stands for all.
    distinct = written(units.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    picked = distinct.orderBy(F.xxhash64("first")).limit(sample).select("unit").toArrow()
    if not picked.num_rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    grid = fit_grid(_matrix(picked["unit"].combine_chunks()), distinct.count(), similarity)

    homes = map_columns(
        distinct.select("first", "copies", "unit"),
        lambda first, copies, unit: {"first": first, "copies": copies, "unit": unit, "home": grid.homes(_matrix(unit)) if len(unit) else []},
        "first long, copies long, unit array<double>, home int",
    )
    homes = written(homes, "homes")
    # A full cell is split into blocks, of which every visitor sees each.
    loads = homes.groupBy("home").count().select("home", F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    split = {r["home"]: r["blocks"] for r in loads.collect()}  # at most one row per cell

    def place(first, copies, unit, home):
        if not len(first):
            return {c: [] for c in ("cell", "block", "visitor", "first", "copies", "unit")}
        vectors, home, ids = _matrix(unit), home.to_numpy(), first.to_numpy()
        cells = grid.cells(vectors, grid.visits)
        rows, out = [], []
        for row, own in enumerate(home.tolist()):
            block = int(ids[row] % split.get(own, 1))
            out.append((own, block, False))
            out += [(own, b, True) for b in range(block + 1, split.get(own, 1))]
            # Each pair of cells is compared in the one with the greater number.
            out += [(c, b, True) for c in cells[row].tolist() if c > own for b in range(split.get(c, 1))]
            rows += [row] * (len(out) - len(rows))
        take = pa.array(rows)
        cell, block, visitor = zip(*out)
        return {"cell": cell, "block": block, "visitor": visitor, "first": first.take(take), "copies": copies.take(take), "unit": unit.take(take)}

    placed = map_columns(homes, place, "cell int, block int, visitor boolean, first long, copies long, unit array<double>")
    meetings = placed.repartition("cell", "block").sortWithinPartitions("cell", "block", "visitor")
    found = written(map_batches(meetings, lambda batches: _compare(batches, similarity), "vec_id long, n long, other long"), "neighbour-links")

    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    named = (
        distinct.join(links, distinct["first"] == links["vec_id"], "left")
        .join(groups, distinct["first"] == groups["node"], "left")
        .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = units.join(named, "unit").select(F.col("vec_id").alias("id"), "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, rows.vec_id == linked.id, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[dict]:
    """Count links in each block of a cell: its own vectors come first and are held, visitors stream past.

    Yields counts, and enough links to connect all that is connected.
    """
    block = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cell, part, visitor, ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
        vectors = _matrix(batch.column(5))
        edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0)) + 1
        for first, last in zip([0, *edges], [*edges, len(cell)]):
            key = (cell[first], part[first])
            if block is None or block.key != key:
                if block is not None:
                    yield block.members()
                block = _Block(key, similarity)
            guests = first + int(np.searchsorted(visitor[first:last], True))
            block.add(ids[first:guests], copies[first:guests], vectors[first:guests])
            for at in range(guests, last, 1024):
                to = min(at + 1024, last)
                if len(block.ids):
                    yield block.visit(ids[at:to], copies[at:to], vectors[at:to])
    if block is not None:
        yield block.members()


class _Block:
    def __init__(self, key: tuple[int, int], similarity: float):
        self.key, self.similarity = key, similarity
        self.ids, self.copies, self.counts, self.roots = (np.zeros(0, np.int64) for _ in range(4))
        self.vectors = None

    def add(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        for at in range(0, len(ids), 1024):
            new = slice(at, at + 1024)
            size = len(self.ids)
            self.vectors = vectors[new] if self.vectors is None else np.concatenate((self.vectors, vectors[new]))
            self.ids, self.copies = np.concatenate((self.ids, ids[new])), np.concatenate((self.copies, copies[new]))
            self.counts = np.concatenate((self.counts, np.zeros(len(self.ids) - size, np.int64)))
            self.roots = np.concatenate((self.roots, np.arange(size, len(self.ids))))
            near = vectors[new] @ self.vectors.T >= self.similarity
            near &= np.arange(len(self.ids)) < np.arange(size, len(self.ids))[:, None]  # each pair once
            self.counts[size:] += near @ self.copies
            self.counts += copies[new] @ near
            for row in np.flatnonzero(near.any(axis=1)):
                near[row, size + row] = True
                self._join(near[row])

    def _join(self, near: np.ndarray) -> None:
        roots = np.unique(self.roots[near])
        if len(roots) > 1:
            self.roots[np.isin(self.roots, roots)] = roots[0]

    def visit(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> dict:
        near = vectors @ self.vectors.T >= self.similarity
        self.counts += copies @ near
        linked = np.flatnonzero(near.any(axis=1))
        for row in linked:
            self._join(near[row])
        return {"vec_id": ids[linked], "n": near[linked] @ self.copies, "other": self.ids[near[linked].argmax(axis=1)]}

    def members(self) -> dict:
        linked = np.flatnonzero(self.counts)
        return {"vec_id": self.ids[linked], "n": self.counts[linked], "other": self.ids[self.roots[linked]]}
