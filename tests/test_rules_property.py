"""Properties: keyword scoring and trend forecasts against direct Python computations."""

import datetime as dt
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicelens.operators import classify as CL
from servicelens.operators import forecast as FC

RULES = [("Network", "vpn", 4), ("Network", "vpn client", 2), ("Security", "vpn token", 4), ("Hardware", "server", 1),
         ("Infra", "server", 2), ("Software", "c++", 3), ("Storage", "disk", 2), ("Other", "--", 1)]


def py_keyword(text: str):
    t = re.sub(r"\s+", " ", text.lower())
    scores = {}
    for cat, kw, w in RULES:
        if re.search(r"(?<![^\W_])" + re.escape(kw) + r"(?![^\W_])", t):
            scores[cat] = scores.get(cat, 0) + w
    total = sum(scores.values())
    if not total:
        return None, 0.0
    best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    return best[0], best[1] / total


tokens = st.sampled_from(["VPN", "vpn", "client", "token", "server", "C++", "c++x", "disk", "disks", "x", "-", "--", "a--", "  ", "\t", "myvpn", "é"])


@settings(max_examples=30, deadline=None)
@given(docs=st.lists(st.lists(tokens, max_size=6).map(" ".join), min_size=1, max_size=6))
def test_keyword_scores_match_python(spark, docs):
    rules = spark.createDataFrame(RULES, "category string, keyword string, weight int")
    t = spark.createDataFrame(
        [(str(i), d, None, None) for i, d in enumerate(docs)],
        "number string, short_description string, service_offering string, assignment_group string",
    )
    got = {r["number"]: (r["category"], r["confidence"]) for r in CL.keyword_classify(t, rules).collect()}
    for i, d in enumerate(docs):
        cat, conf = py_keyword(d)
        assert got[str(i)][0] == cat and got[str(i)][1] == pytest.approx(conf)


def py_fit(y):
    t = np.arange(len(y), dtype=float)
    if len(y) == 1:
        return float(y[0]), 0.0
    b, a = np.polyfit(t, np.asarray(y, dtype=float), 1)
    return a, b


@settings(max_examples=15, deadline=None)
@given(counts=st.lists(st.integers(0, 6), min_size=1, max_size=7))
def test_forecast_matches_least_squares(spark, counts):
    if sum(counts) == 0:
        counts = counts[:-1] + [1]
    rows = []
    for m, n in enumerate(counts):
        day = dt.datetime(2024 + (m // 12), m % 12 + 1, 15, 9, 0)
        rows += [(f"{m}-{i}", day, "Network") for i in range(n)]
    # Leading and trailing empty months are outside the observed range.
    first = next(i for i, n in enumerate(counts) if n)
    last = max(i for i, n in enumerate(counts) if n)
    y = counts[first : last + 1]
    t = spark.createDataFrame(rows, "number string, created timestamp_ntz, category string")
    got = FC.forecast_next(FC.monthly_series(t)).first()
    a, b = py_fit(y)
    M = len(y)
    assert got["forecast"] == pytest.approx(max(0.0, a + b * M), abs=1e-9)
    errs, acts = [], []
    for j in range(max(1, M - 3), M):
        aj, bj = py_fit(y[:j])
        errs.append(abs(max(0.0, aj + bj * j) - y[j]))
        acts.append(y[j])
    if not acts or sum(acts) == 0:
        assert got["confidence_score"] is None
    else:
        assert got["confidence_score"] == pytest.approx(100 * max(0.0, 1 - sum(errs) / sum(acts)), abs=1e-7)
