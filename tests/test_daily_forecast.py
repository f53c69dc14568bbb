"""Daily forecasts: planted rhythms, the straight line as the least to beat, and the job's two kinds of rows."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from servicelens.operators import daily as DY
from servicelens.plans import forecasting


def test_finds_a_planted_week_and_slope():
    draw = np.random.default_rng(2)
    days = np.arange(400)
    week = np.array([30, 28, 26, 25, 20, 4, 2])
    truth = lambda d: week[d % 7] + 0.02 * d
    method, level, slope, season = DY.fit_series(truth(days) + draw.normal(size=400), 30)
    assert method == "smoothing"
    assert np.abs(DY.forecast_values(level, slope, season, 30)[0] - truth(np.arange(400, 430))).mean() < 2


@pytest.mark.parametrize("values", [[3.0], [0.0] * 40, list(range(60)), [5.0, 0.0] * 3])
def test_short_and_plain_series(values):
    method, level, slope, season = DY.fit_series(np.array(values), 7)
    found = DY.forecast_values(level, slope, season, 7)[0]
    assert np.isfinite(found).all() and (found >= 0).all()
    if values == list(range(60)):
        assert method == "line" and np.allclose(found, np.arange(60, 67))


def test_choice_is_no_worse_than_the_line_on_past_windows():
    draw = np.random.default_rng(3)
    for _ in range(10):
        values = draw.poisson(draw.uniform(0, 9), 200) + draw.uniform(-0.02, 0.05) * np.arange(200)
        errors = {"line": 0.0, "chosen": 0.0}
        for end in (200 - 7 * k for k in range(1, 5)):
            actual = values[end : end + 7]
            errors["line"] += ((DY.forecast_values(*DY._line(values[:end]), np.zeros(7), 7)[0] - actual) ** 2).sum()
        states = DY._smoothed(values, [200 - 7 * k for k in range(1, 5)])
        best = sum(((DY.forecast_values(*states[e], 7) - values[e : e + 7]) ** 2).sum(axis=1) for e in states).min()
        method = DY.fit_series(values, 7)[0]
        assert (method == "smoothing") == (best < errors["line"])


def test_backtest_halves_the_error_of_a_line(spark, data_root):
    rows = forecasting.daily_forecast(spark, f"{data_root}/sf0.1", store=tempfile.mkdtemp(prefix="daily-")).collect()
    assert len(rows) == len({(r["category"], r["day"], r["kind"]) for r in rows})
    forecast, backtest = ([r for r in rows if r["kind"] == kind] for kind in ("forecast", "backtest"))
    categories = {r["category"] for r in rows}
    assert len(forecast) == len(backtest) == 30 * len(categories)
    assert min(r["day"] for r in forecast) == max(r["day"] for r in backtest) + dt.timedelta(days=1)
    assert all(r["actual"] is None and r["forecast"] >= 0 for r in forecast)
    series = {}
    for r in DY.daily_series(forecasting.tickets(spark, f"{data_root}/sf0.1")).collect():
        series[r["day"]] = series.get(r["day"], 0) + r["tickets"]
    totals = np.array([series[d] for d in sorted(series)], float)
    level, slope = DY._line(totals[:-30])
    line = ((level + slope * np.arange(1, 31) - totals[-30:]) ** 2).sum()
    mine = {}
    for r in backtest:
        mine[r["day"]] = mine.get(r["day"], 0) + r["forecast"]
    assert ((np.array([mine[d] for d in sorted(mine)]) - totals[-30:]) ** 2).sum() <= line / 2


def test_only_offered_windows(spark):
    with pytest.raises(ValueError):
        forecasting.daily_forecast(spark, "unused", window=3)
