"""Variational inference of topics for many tickets at once.

A ticket's topic weights are the fixed point of one update. Tickets of similar
length are updated together as arrays, and every second update is extrapolated
along the way the last two went, so that few updates are needed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from servicelens.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

_CELLS = 1 << 16
_TOLERANCE = 1e-3
_EXTRAPOLATED = 100
_LONGEST = 50.0


def digamma(x: np.ndarray) -> np.ndarray:
    pairs = x * (x + 5)  # 1 / x + 1 / (x + 5), and so on, summed pair by pair
    below = (2 * x + 5) * (1 / pairs + 1 / (pairs + 4) + 1 / (pairs + 6))
    y = x + 6
    s = 1 / (y * y)
    return np.log(y) - 0.5 / y - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132)))) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    below = sum(1 / (x + i) ** 2 for i in range(6))
    y = x + 6
    s = 1 / (y * y)
    return below + 1 / y + s / 2 + s / y * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30)))


def blocks(features: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tickets with words, of similar length: their places in the batch, words and counts, padded with zeros."""
    indices, values = pc.struct_field(features, "indices"), pc.struct_field(features, "values")
    starts = indices.offsets.to_numpy()
    sizes = np.diff(starts)
    words, counts = indices.values.to_numpy(), values.values.to_numpy()
    shift = values.offsets[0].as_py() - starts[0]
    order = np.argsort(sizes, kind="stable")[::-1]
    order = order[sizes[order] > 0]
    while len(order):
        longest = sizes[order[0]]
        rows, order = np.split(order, [max(_CELLS // longest, 1)])
        inside = np.arange(longest) < sizes[rows, None]
        at = np.where(inside, starts[rows, None] + np.arange(longest), starts[rows, None])
        yield rows, words[at], np.where(inside, counts[at + shift], 0.0)


def infer(words: np.ndarray, counts: np.ndarray, chances: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights (tickets, topics), given each word's `chances` (words, topics)."""
    result = np.empty((len(words), len(prior)))
    left = np.arange(len(words))
    own = np.ascontiguousarray(chances[words].transpose(0, 2, 1))
    totals = counts.sum(1, keepdims=True)
    weights = np.ones_like(result)

    def update(weights: np.ndarray) -> np.ndarray:
        shares = np.exp(digamma(weights))
        norm = np.matmul(shares[:, None, :], own)[:, 0] + 1e-100
        return prior + shares * np.einsum("nkl,nl->nk", own, counts / norm)

    rounds = 0
    while True:
        once = update(weights)
        moving = np.abs(once - weights).mean(1) >= _TOLERANCE
        result[left] = once
        if not moving.all():
            left, own, counts, totals, weights, once = (x[moving] for x in (left, own, counts, totals, weights, once))
            if not len(left):
                return result
        rounds += 1
        weights = _further(weights, once, update(once), prior, totals) if rounds <= _EXTRAPOLATED else once


def assigned(features: pa.StructArray, chances: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Each ticket's share of every topic; zeros for tickets without words."""
    shares = np.zeros((len(features), len(prior)))
    for rows, words, counts in blocks(features):
        weights = infer(words, counts, chances, prior)
        shares[rows] = weights / weights.sum(1, keepdims=True)
    return shares


def tallies(batches: Iterator[pa.RecordBatch], chances: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums over tickets: how often each word speaks for each topic (to be multiplied by `chances`), log shares, tickets."""
    spoken, logs, tickets = np.zeros_like(chances), np.zeros_like(prior), 0
    for batch in batches:
        for _, words, counts in blocks(batch.column(0)):
            expected = digamma(weights := infer(words, counts, chances, prior))
            shares = np.exp(expected)
            norm = np.einsum("nlk,nk->nl", chances[words], shares) + 1e-100
            for topic in range(len(prior)):
                spoken[:, topic] += np.bincount(words.ravel(), (counts / norm * shares[:, topic, None]).ravel(), len(chances))
            logs += (expected - digamma(weights.sum(1, keepdims=True))).sum(0)
            tickets += len(words)
    return spoken, logs, tickets


def _further(start: np.ndarray, once: np.ndarray, twice: np.ndarray, prior: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Where two updates lead to if they go on likewise; what exceeds the prior stays positive and adds up to `totals`."""
    a, b, c = (np.log(np.maximum(x - prior, 1e-12)) for x in (start, once, twice))
    step, bend = b - a, c - 2 * b + a
    length = np.sqrt((step**2).sum(1, keepdims=True) / np.maximum((bend**2).sum(1, keepdims=True), 1e-300))
    length = np.clip(length, 1, _LONGEST)
    goal = a + 2 * length * step + length**2 * bend
    goal = np.exp(goal - goal.max(1, keepdims=True))
    return prior + goal * totals / goal.sum(1, keepdims=True)
