"""Quartiles from daily summaries stay within their error bound for any range of days."""

import datetime as dt
import random

from servicelens.operators import summaries as SU

SCHEMA = "priority string, created timestamp_ntz, resolved timestamp_ntz"


def within_bound(values: list[float], value: float, share: float) -> bool:
    n = len(values)
    below, upto = sum(v < value for v in values), sum(v <= value for v in values)
    return value in values and below <= (share + 0.01) * n + 1 and upto >= (share - 0.01) * n


def test_error_bound(spark):
    pick, start = random.Random(1), dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(60_000):  # made-up tickets, most of them of one priority
        created = start + dt.timedelta(minutes=pick.randrange(60 * 24 * 12))
        rows.append((pick.choice(["High"] * 9 + ["Low"]), created, created + dt.timedelta(seconds=int(pick.lognormvariate(9, 2)))))
    rows += [(None, start, start), ("Low", None, start), ("Low", start, None), ("Rare", start + dt.timedelta(days=3), start)]
    summaries = SU.daily_summaries(spark.createDataFrame(rows, SCHEMA)).cache()
    known = [(p, c.date(), (r - c).total_seconds() / 3600) for p, c, r in rows if p and c and r]

    def check(found, first, last, priority):
        values = [round(h, 9) for p, d, h in known if p == priority and first <= d <= last]
        assert found["n"] == len(values)
        for name, share in SU.QUARTILES.items():
            assert within_bound(values, round(found[name], 9), share)

    rolling = SU.rolling_quartiles(summaries, days=5).collect()
    assert len(rolling) == 12 * 2 + 5
    for r in rolling:
        check(r, r["day"] - dt.timedelta(days=4), r["day"], r["priority"])
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 11)
    for r in SU.quartiles_between(summaries, first, last).collect():
        check(r, first, last, r["priority"])
