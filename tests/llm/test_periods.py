"""Runs of repeated words against a direct search."""

import random

import numpy as np

from servicelens.llm import periods
from tests.llm.documents import corpus, frame


def direct_runs(words: list, length: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by comparing at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at >= 2 * period:
                found.setdefault((at, end + period), period)
            at = end + 1
    runs = [(start, end - start, period) for (start, end), period in found.items() if end - start >= length]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_words(pick: random.Random) -> list[str]:
    """Made-up word lists with periods of all sizes, also within each other."""
    words: list[str] = []
    for _ in range(pick.randrange(1, 6)):
        kinds = pick.choice([1, 2, 3, 300])
        root = [f"w{pick.randrange(kinds)}" for _ in range(pick.choice([1, 2, 5, 13, 25, 37, 64, 110]))]
        if pick.random() < 0.5:
            root = root[: pick.randrange(1, 5)] * pick.randrange(3, 25) + root
        words += (root * pick.randrange(1, 7))[pick.randrange(len(root)) :][:600]
    return words


def test_every_run_is_found():
    pick = random.Random(7)
    texts = [periodic_words(pick) for _ in range(300)]
    hashes = dict(zip(sorted({w for t in texts for w in t}), np.random.default_rng(1).integers(1 << 63, size=400, dtype=np.uint64)))
    found = periods.text_runs([np.array([hashes[w] for w in t], np.uint64) for t in texts], 24)
    expected = {i: runs for i, t in enumerate(texts) if (runs := direct_runs(t, 24))}
    assert {i: [tuple(run) for run in runs.tolist()] for i, runs in found.items()} == expected
    assert {p > 12 * 2**k for runs in expected.values() for _, _, p in runs for k in range(4)} == {True, False}


def test_only_the_first_period_stays(spark):
    pick = random.Random(3)
    rows = corpus(4, 30) + [(5_000_000 + i, "\n".join(periodic_words(pick))) for i in range(40)]
    rows += [(None, "a b " * 20), (5_000_000, "again " * 30)]
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = direct_runs(words, 24)
        gone = {i for start, size, period in runs for i in range(start + period, start + size)}
        expected.append((doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in periods.collapse_runs(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_report_names_the_run_with_most_periods(spark):
    words = ["x"] * 24 + ["-"] + ["a", "b", "c"] * 30 + ["a"] + ["-"] + ["y"] * 24
    rows = [(1, " ".join(words)), (2, None), (3, "no runs here")]
    got = {r["doc_id"]: r for r in periods.report(frame(spark, rows)).collect()}
    assert tuple(got[1])[1:6] == (3, 25, 91, 3, 30333)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    tie = periods.report(frame(spark, [(1, " ".join(["x"] * 24 + ["-"] + ["y"] * 24))])).first()
    assert (tie["n_runs"], tie["start"]) == (2, 0)


def test_no_documents(spark):
    assert periods.report(frame(spark, [])).collect() == []
