"""Recurring word patterns against an enumeration of all word sets."""

import datetime as dt
import random
import re
from itertools import combinations

from servicelens.operators import patterns as PT
from tests.helpers import word_lists

SCHEMA = "number string, short_description string, created timestamp_ntz, resolved timestamp_ntz"


def enumerated(tickets, stops, lemmas, share):
    """Every set of two or more words that enough tickets hold and no further word always joins."""
    words = {}
    for number, text, *_ in tickets:
        if text is not None:
            found = {w for w in re.findall(r"[^\W\d_]+", text.lower()) if len(w) >= 3 and w not in stops}
            words[number] = {lemmas.get(w) or (w[:-1] if w.endswith("s") else w) for w in found}
    known, out = sorted(set().union(*words.values())), {}
    for size in range(2, 8):
        for pattern in combinations(known, size):
            holders = {n for n, own in words.items() if own >= set(pattern)}
            if len(holders) >= share * len(words) and holders and set.intersection(*[words[n] for n in holders]) == set(pattern):
                out[" ".join(pattern)] = holders
    return out


def test_same_patterns_as_enumeration(spark):
    pick = random.Random(1)
    vocabulary = ["Mail", "queue", "stuck", "the", "disks", "Disk", "full", "vpn", "geräte", "mice"]
    start = dt.datetime(2024, 1, 1)
    tickets = []
    for n in range(60):  # made-up tickets
        text = " ".join(pick.choice(vocabulary) + pick.choice(["", "!", "42"]) for _ in range(pick.randrange(1, 6)))
        tickets.append((f"T{n:02}", text, start, start + dt.timedelta(hours=n) if n % 3 else None))
    tickets += [("T90", None, start, start), ("T91", "-", start, start)]
    tickets += [(f"U{n}", "Printer in Lobby out of paper today again please help soon thanks", start, None) for n in range(25)]
    lists = word_lists(spark, general=("the", "out"), lemmas={"mice": "mouse"})
    want = enumerated(tickets[:62], {"the", "out"}, {"mice": "mouse"}, 0.05 * 86 / 61)
    long = "again help lobby paper please printer soon thank today"
    got = {r["pattern"]: r for r in PT.recurring_patterns(spark.createDataFrame(tickets, SCHEMA), lists, 0.05).collect()}
    assert len(want) > 10 and set(got) == {*want, long}
    assert got[long]["occurrences"] == 25 and got[long]["avg_mttr"] is None
    by_number = {t[0]: t for t in tickets}
    for pattern, holders in want.items():
        row = got[pattern]
        hours = [(by_number[n][3] - start).total_seconds() / 3600 for n in holders if by_number[n][3]]
        assert row["occurrences"] == len(holders)
        assert (row["avg_mttr"] is None and not hours) or abs(row["avg_mttr"] - sum(hours) / len(hours)) < 1e-9
        assert [tuple(e) for e in row["examples"]] == [(n, by_number[n][1]) for n in sorted(holders)[:5]]


def test_no_tickets(spark):
    assert PT.recurring_patterns(spark.createDataFrame([], SCHEMA), word_lists(spark, general=("the",), lemmas={"a": "b"})).collect() == []
