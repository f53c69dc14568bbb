"""Whitened embeddings against numpy's own eigendecomposition."""

import math

import numpy as np
import pytest

from servicelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string, steps int, usable string"


def frame(spark, rows, partitions=40):
    """The rows with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, "x", 2, "y") for i, v in rows], SCHEMA).repartition(partitions)


def vectors(seed: int, size: int, length: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(size, length)) * np.linspace(0.3, 2, length) + draw.normal(size=length)).astype(np.float32)


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_rank_one_updates(size):
    draw = np.random.default_rng(size)
    values, basis = np.zeros(size), np.eye(size)
    total = np.zeros((size, size))
    for step in range(3 * size):
        change = draw.normal(size=size) * 10.0 ** draw.integers(-6, 3)
        if step % 3 == 0:
            change[::2] = 0  # touches only some eigenvectors
        values, basis = whitening.rank_one_update(values, basis, change, 0.5)
        total += 0.5 * np.outer(change, change)
        scale = np.abs(total).max()
        assert np.abs(basis.T @ basis - np.eye(size)).max() < 1e-12
        assert np.abs(total @ basis - basis * values).max() <= 1e-9 * scale
        assert (np.diff(values) >= 0).all()


def test_same_components_as_numpy(spark):
    found = vectors(1, 900, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    rows += [(5_000 + i, found[0].tolist()) for i in range(300)]  # copies count once
    rows += [(None, found[1].tolist()), (7, found[2].tolist())]
    odd = [(9_000, None), (9_001, []), (9_002, [math.nan] * 12), (9_003, [None] * 12), (9_004, [math.inf] + [0.0] * 11), (9_005, [1.0, 2.0])]
    got = whitening.whiten(frame(spark, rows + odd)).collect()
    assert len(got) == 4 * len(rows)

    steps = lambda v: np.floor(256 * np.array(v, float)).astype(int)
    distinct = np.unique(steps(found), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for number in range(1, 5):
        axis = components[:, -number]
        expected = sorted((str(i), sum((n * steps(v) - sums) ** 2), (steps(v) - sums / n) @ axis / variances[-number] ** 0.5) for i, v in rows)
        mine = [r for r in got if r["component"] == number]
        sign = max((1, -1), key=lambda s: sum(s * r["whitened"] * ((steps(found[3]) - sums / n) @ axis) for r in mine if r["vec_id"] == 3))
        own = sorted((str(r["vec_id"]), int(r["deviation"]), sign * r["whitened"]) for r in mine)
        assert [o[:2] for o in own] == [e[:2] for e in expected]
        assert np.allclose([o[2] for o in own], [e[2] for e in expected], atol=1e-9)
        assert {r["n"] for r in mine} == {n}
        assert math.isclose(mine[0]["explained"], variances[-number] / variances.sum(), rel_tol=1e-9)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_components_without_variance(spark):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]
    got = whitening.report(frame(spark, line)).collect()
    assert {r["component"] for r in got} == {1} and len(got) == 20
    assert math.isclose(got[0]["explained"], 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_too_few_vectors(spark, rows):
    assert whitening.report(frame(spark, rows, 2)).collect() == []


def test_exact_deviations_of_great_values():
    steps = np.array([[1 << 39, -5], [3, 1 << 39]])
    sums = [10**13, -(10**12)]
    assert whitening._deviations(steps, 1_000, sums) == [sum((1_000 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in steps]
