"""Forecast jobs: monthly series, trend fit, next-month forecast, top list, alerts.

`monthly_forecast` is the publishing job: it stores the fitted coefficients
under the series fingerprint (reused while the data is unchanged) and writes
the top forecasts as JSON Lines, which `forecast_alerts` reads back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import daily as DY
from servicelens.operators import forecast as FC
from servicelens.operators.fingerprint import frame_fingerprint
from servicelens.plans.sqlparts import CAT, TICKETS
from servicelens.sources.store import cached_parquet, first_complete, path_exists, store_root, write_once, written
from servicelens.sources.tables import tickets

FORECAST_SCHEMA = "rank int, category string, month string, forecast double, confidence_score double"


def monthly_series(spark: SparkSession, table_dir: str) -> DataFrame:
    return FC.monthly_series(tickets(spark, table_dir))


def forecast_calendar(spark: SparkSession, table_dir: str) -> DataFrame:
    return FC.forecast_calendar(FC.monthly_series(tickets(spark, table_dir)))


def stored_coefficients(spark: SparkSession, series: DataFrame, store: str | None = None) -> DataFrame:
    """Trend coefficients, fitted once per distinct series and reused afterwards."""
    key = frame_fingerprint(series, "monthly-series")
    root = store or store_root(spark)
    return cached_parquet(spark, f"{root}/forecast-coefficients/{key}", lambda: FC.train_forecast(series))


def train_forecast(spark: SparkSession, table_dir: str, store: str | None = None) -> DataFrame:
    series = FC.monthly_series(tickets(spark, table_dir))
    return stored_coefficients(spark, series, store)


def forecast_next(spark: SparkSession, table_dir: str) -> DataFrame:
    return FC.forecast_next(FC.monthly_series(tickets(spark, table_dir)))


def top_forecasts(spark: SparkSession, table_dir: str, positive_only: bool = False) -> DataFrame:
    return FC.top_forecasts(forecast_next(spark, table_dir), positive_only)


def forecast_history(spark: SparkSession, table_dir: str) -> DataFrame:
    series = FC.monthly_series(tickets(spark, table_dir))
    return FC.forecast_history(series, FC.top_forecasts(FC.forecast_next(series)))


def forecast_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    return FC.forecast_accuracy(FC.monthly_series(tickets(spark, table_dir)))


def daily_forecast(spark: SparkSession, table_dir: str, window: int = 30, store: str | None = None) -> DataFrame:
    """Forecast tickets per category for each of the next 1, 7 or 30 days, and for the last as many as a backtest.

    The backtest uses only the days before its window, and has the true counts beside it.
    Models are stored and used again while the daily counts are unchanged.
    """
    if window not in DY.WINDOWS:
        raise ValueError(f"window must be one of {DY.WINDOWS} days")
    series = written(DY.daily_series(tickets(spark, table_dir)), "daily-series")
    past = series.where(F.col("day") <= F.date_sub(series.select(F.max("day")).scalar(), window))

    def fitted() -> DataFrame:
        kinds = {"forecast": series, "backtest": past}
        return reduce(DataFrame.unionByName, [DY.fit_daily_models(s, window).withColumn("kind", F.lit(k)) for k, s in kinds.items()])

    key = frame_fingerprint(series, f"daily-series-{window}")
    models = cached_parquet(spark, f"{store or store_root(spark)}/daily-models/{key}", fitted)
    forecast = DY.forecast_days(models.where("kind = 'forecast'"), window).withColumns({"kind": F.lit("forecast"), "actual": F.lit(None).cast("bigint")})
    backtest = DY.forecast_days(models.where("kind = 'backtest'"), window).join(series, ["category", "day"])
    backtest = backtest.withColumns({"kind": F.lit("backtest"), "actual": F.col("tickets").cast("bigint")})
    columns = ("category", "day", "kind", "forecast", "actual")
    return forecast.select(*columns).unionByName(backtest.select(*columns))


def publish_forecasts(spark: SparkSession, table_dir: str, store: str | None = None) -> str:
    """Fit (or reuse) coefficients, forecast, and write the top three as JSON Lines; returns the path."""
    series = written(FC.monthly_series(tickets(spark, table_dir)), "monthly-series")
    key = frame_fingerprint(series, "monthly-series")
    root = store or store_root(spark)
    out = f"{root}/top-forecasts/{key}"
    done = first_complete(spark, out)
    if done is None:
        coef = cached_parquet(spark, f"{root}/forecast-coefficients/{key}", lambda: FC.train_forecast(series))
        top = FC.top_forecasts(FC.forecast_next(series, coef))
        done = write_once(spark, top.coalesce(1), out, fmt="json")  # at most three rows
    return done


def read_published(spark: SparkSession, path: str | None) -> DataFrame:
    """The stored top forecasts; a missing file means no forecasts."""
    if path is None or not path_exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], FORECAST_SCHEMA)
    return spark.read.schema(FORECAST_SCHEMA).json(path)


def monthly_forecast(spark: SparkSession, table_dir: str, store: str | None = None) -> DataFrame:
    path = publish_forecasts(spark, table_dir, store)
    return read_published(spark, path).select("rank", "category", "month", "forecast")


def forecast_alerts(spark: SparkSession, table_dir: str, store: str | None = None) -> DataFrame:
    path = publish_forecasts(spark, table_dir, store)
    return FC.forecast_alerts(read_published(spark, path))


# ------------------------------------------------------------------ equivalent SQL

_SERIES = f"""{TICKETS},
k AS (SELECT {CAT} AS category, date_trunc('month', created)::DATE AS m FROM t WHERE created IS NOT NULL AND category IS NOT NULL),
r AS (SELECT min(m) AS lo, max(m) AS hi FROM k),
mo AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM r),
cats AS (SELECT DISTINCT category FROM k),
cnt AS (SELECT category, m, count(*) AS n FROM k GROUP BY 1, 2),
s AS (SELECT cats.category, strftime(mo.m, '%Y-%m') AS month, datediff('month', r.lo, mo.m)::INT AS t,
             coalesce(cnt.n, 0)::BIGINT AS tickets
      FROM cats CROSS JOIN mo CROSS JOIN r LEFT JOIN cnt ON cnt.category = cats.category AND cnt.m = mo.m)"""

MONTHLY_SERIES_SQL = f"WITH {_SERIES} SELECT * FROM s"

FORECAST_CALENDAR_SQL = f"""
WITH {_SERIES}
SELECT min(month) AS first_month, max(month) AS last_month, (max(t) + 1)::INT AS months,
       strftime(strptime(max(month) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS target_month
FROM s HAVING count(*) > 0
"""

_FIT = """fit AS (SELECT category, count(*)::INT AS months,
        CASE WHEN count(*) > 1 THEN regr_intercept(tickets, t) ELSE avg(tickets) END AS intercept,
        CASE WHEN count(*) > 1 THEN regr_slope(tickets, t) ELSE 0.0 END AS slope FROM s GROUP BY 1)"""

TRAIN_FORECAST_SQL = f"WITH {_SERIES}, {_FIT} SELECT category, intercept::DOUBLE AS intercept, slope::DOUBLE AS slope, months FROM fit"

_NEXT = f"""{_SERIES}, {_FIT},
mm AS (SELECT max(t) + 1 AS M, max(month) AS last FROM s),
cut AS (SELECT unnest([M - 3, M - 2, M - 1]) AS j FROM mm),
bt AS (SELECT s.category, cut.j, count(*) AS n, regr_intercept(tickets, t) AS a, regr_slope(tickets, t) AS b,
              avg(tickets) AS mean FROM s JOIN cut ON cut.j >= 1 AND s.t < cut.j GROUP BY 1, 2),
pr AS (SELECT bt.category, greatest(0.0, CASE WHEN n > 1 THEN a + b * bt.j ELSE mean END) AS p, s.tickets AS y
       FROM bt JOIN s ON s.category = bt.category AND s.t = bt.j),
sc AS (SELECT category, CASE WHEN sum(y) > 0 THEN 100.0 * greatest(0.0, 1.0 - sum(abs(p - y)) / sum(y)) END AS score
       FROM pr GROUP BY 1),
fc AS (SELECT fit.category,
              strftime(strptime(mm.last || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS month,
              greatest(0.0, intercept + slope * mm.M)::DOUBLE AS forecast, sc.score::DOUBLE AS confidence_score
       FROM fit CROSS JOIN mm LEFT JOIN sc ON sc.category = fit.category)"""

FORECAST_NEXT_SQL = f"WITH {_NEXT} SELECT * FROM fc"

TOP_FORECASTS_SQL = f"""
WITH {_NEXT}, ranked AS (SELECT row_number() OVER (ORDER BY forecast DESC, category)::INT AS rank, * FROM fc)
SELECT rank, category, month, forecast, confidence_score FROM ranked WHERE rank <= 3
"""

MONTHLY_FORECAST_SQL = f"""
WITH {_NEXT}, ranked AS (SELECT row_number() OVER (ORDER BY forecast DESC, category)::INT AS rank, * FROM fc)
SELECT rank, category, month, forecast FROM ranked WHERE rank <= 3
"""

FORECAST_ALERTS_SQL = f"""
WITH {_NEXT}, ranked AS (SELECT row_number() OVER (ORDER BY forecast DESC, category)::INT AS rank, * FROM fc)
SELECT 'ML_' || rank AS alert_id, category, month, forecast,
       CASE WHEN confidence_score IS NULL OR confidence_score > 70 THEN 'Critical' ELSE 'Warning' END AS severity
FROM ranked WHERE rank <= 3
"""

FORECAST_HISTORY_SQL = f"""
WITH {_NEXT}, top AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY forecast DESC, category) AS rank, * FROM fc) WHERE rank <= 3)
SELECT s.category, s.month, 'actual' AS kind, s.tickets::DOUBLE AS value FROM s JOIN top USING (category)
UNION ALL SELECT category, month, 'forecast', forecast FROM top
"""

FORECAST_ACCURACY_SQL = f"""
WITH {_SERIES},
past_fit AS (SELECT now.t, now.month, now.category, now.tickets,
             CASE WHEN now.t = 1 THEN avg(past.tickets)
                  ELSE greatest(0.0, regr_intercept(past.tickets, past.t) + regr_slope(past.tickets, past.t) * now.t) END AS p
      FROM s now JOIN s past ON past.category = now.category AND past.t < now.t GROUP BY 1, 2, 3, 4),
placed AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY round(p, 6) DESC, category) AS pr,
             row_number() OVER (PARTITION BY t ORDER BY tickets DESC, category) AS ar FROM past_fit)
SELECT month, sum(p) AS predicted, sum(tickets)::BIGINT AS actual,
       CASE WHEN sum(tickets) > 0 THEN 100.0 * greatest(0.0, 1.0 - sum(abs(p - tickets)) / sum(tickets)) END AS accuracy_pct,
       count_if(pr <= 3 AND ar <= 3)::INT AS top_hits
FROM placed GROUP BY month
"""
