"""Daily ticket forecasts per category, weekly rhythm included.

Each category gets the model that would have forecast its latest past windows best:
exponential smoothing of level, slope and a factor for each weekday, with the
smoothing weights tried on a grid, or a straight line. Both come down to a level, a
slope and seven weekday terms, from which Spark computes the forecasts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

WINDOWS = (1, 7, 30)
MODEL_SCHEMA = "category string, method string, level double, slope double, season array<double>, last_day date"

_WEEK = 7
_TRIALS = 4
#: Weights of the newest day in level, slope and season.
_WEIGHTS = np.array([(a, b, g) for a in (0.0, 0.02, 0.1, 0.3) for b in (0.0, 0.01) for g in (0.01, 0.05, 0.2)])


def daily_series(t: DataFrame) -> DataFrame:
    """(category, day, tickets) for every category and every day of the tickets' range, zeros included."""
    kept = t.select(C.clean_category().alias("category"), F.to_date("created").alias("day")).dropna()
    counts = kept.groupBy("category", "day").agg(F.count("*").alias("tickets"))
    first, last = (counts.select(f("day")).scalar() for f in (F.min, F.max))
    days = counts.select("category").distinct().select("category", F.explode(F.sequence(first, last)).alias("day"))
    return days.join(counts, ["category", "day"], "left").select("category", "day", F.coalesce("tickets", F.lit(0)).alias("tickets"))


def _smoothed(values: np.ndarray, stops: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Level, slope and coming week of all weights of the grid after each of the `stops` days."""
    alpha, beta, gamma = _WEIGHTS.T
    start = values[: 4 * _WEEK]
    week = np.array([start[i::_WEEK].mean() if i < len(start) else start.mean() for i in range(_WEEK)]) - start.mean()
    level, slope, season = np.full(len(alpha), start.mean()), np.zeros(len(alpha)), np.tile(week, (len(alpha), 1))
    states = {}
    for day in range(len(values) + 1):
        if day in stops:
            states[day] = level, slope, np.roll(season, -(day % _WEEK), axis=1)
        if day < len(values):
            at = day % _WEEK
            error = values[day] - level - slope - season[:, at]
            level, slope = level + slope + alpha * error, slope + alpha * beta * error
            season = season.copy()
            season[:, at] += gamma * error
    return states


def _line(values: np.ndarray) -> tuple[float, float]:
    """The least-squares line's value on the last day, and its slope."""
    if len(values) < 2:
        return float(values.mean()), 0.0
    slope, start = np.polyfit(np.arange(len(values)), values, 1)
    return start + slope * (len(values) - 1), slope


def forecast_values(level, slope, season: np.ndarray, window: int) -> np.ndarray:
    """One row of forecasts for each model; never below 0."""
    ahead = np.arange(window)
    return np.maximum(0, np.reshape(level, (-1, 1)) + np.reshape(slope, (-1, 1)) * (ahead + 1) + np.atleast_2d(season)[:, ahead % _WEEK])


def fit_series(values: np.ndarray, window: int) -> tuple[str, float, float, np.ndarray]:
    """Method, level, slope and the coming week's terms of the model that forecast the latest windows best."""
    past = [len(values) - window * trial for trial in range(1, _TRIALS + 1) if len(values) - window * trial >= 2 * _WEEK]
    states, flat = _smoothed(values, [*past, len(values)]), np.zeros(_WEEK)
    errors, line_errors = np.zeros(len(_WEIGHTS)), 0.0
    for day in past:
        actual = values[day : day + window]
        errors += ((forecast_values(*states[day], window) - actual) ** 2).sum(axis=1)
        line_errors += ((forecast_values(*_line(values[:day]), flat, window) - actual) ** 2).sum()
    if not past or line_errors <= errors.min():
        return "line", *_line(values), flat
    best = int(errors.argmin())
    level, slope, season = states[len(values)]
    return "smoothing", float(level[best]), float(slope[best]), season[best]


def fit_daily_models(series: DataFrame, window: int) -> DataFrame:
    """One model per category (see MODEL_SCHEMA). A series has one value a day, so each fits into a task."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        method, level, slope, season = fit_series(rows["tickets"].to_numpy(float), window)
        return pd.DataFrame({
            "category": rows["category"].iloc[:1], "method": method, "level": level, "slope": slope, "season": [season.tolist()], "last_day": rows["day"].iloc[-1],
        })

    return series.groupBy("category").applyInPandas(fit, MODEL_SCHEMA)


def forecast_days(models: DataFrame, window: int) -> DataFrame:
    """(category, day, forecast) for the `window` days after each model's last one."""
    ahead = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(window))).alias("ahead"))
    value = F.col("level") + F.col("slope") * F.col("ahead") + F.get("season", (F.col("ahead") - 1) % _WEEK)
    return ahead.select("category", F.date_add("last_day", F.col("ahead")).alias("day"), F.greatest(F.lit(0.0), value).alias("forecast"))
