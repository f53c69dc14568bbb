"""Monthly ticket forecasting per category.

The only large step is the monthly count (a hash aggregate over tickets).
Everything after it runs on the small category x month series: the month
spine is built per category row with `sequence` (no join), trends are
least-squares fits (`regr_slope`/`regr_intercept`) and the backtest refits on
expanding windows by exploding each series row into the cut-offs it feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import columns as C


def monthly_series(t: DataFrame) -> DataFrame:
    """(category, month 'yyyy-MM', t, tickets) zero-filled over the whole observed month range."""
    kept = t.where(F.col("created").isNotNull()).select(
        C.clean_category().alias("category"), F.trunc(F.to_date("created"), "month").alias("m")
    ).where(F.col("category").isNotNull())
    counts = kept.groupBy("category", "m").agg(F.count(F.lit(1)).alias("tickets"))
    everything = Window.partitionBy()
    spans = (
        counts.groupBy("category")
        .agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
        .select("category", F.min("lo").over(everything).alias("lo"), F.max("hi").over(everything).alias("hi"))
    )
    spine = spans.select(
        "category", "lo", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    return spine.join(counts, ["category", "m"], "left").select(
        "category",
        C.month_label("m").alias("month"),
        F.months_between("m", "lo").cast("int").alias("t"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
    )


def forecast_calendar(series: DataFrame) -> DataFrame:
    """First and last month, month count and the target month (the month after the last)."""
    r = series.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.max("t").alias("_tmax"))
    last = F.to_date(F.concat(F.col("last_month"), F.lit("-01")))
    return r.where(F.col("first_month").isNotNull()).select(
        "first_month",
        "last_month",
        (F.col("_tmax") + 1).cast("int").alias("months"),
        C.month_label(F.add_months(last, 1)).alias("target_month"),
    )


def _fit(df: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares line tickets = intercept + slope * t per key; a single point gives the mean."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope("tickets", "t").alias("_b"),
        F.regr_intercept("tickets", "t").alias("_a"),
        F.avg("tickets").alias("_mean"),
    ).select(
        *keys,
        F.when(F.col("months") > 1, F.col("_a")).otherwise(F.col("_mean")).cast("double").alias("intercept"),
        F.when(F.col("months") > 1, F.col("_b")).otherwise(F.lit(0.0)).cast("double").alias("slope"),
        "months",
    )


def train_forecast(series: DataFrame) -> DataFrame:
    return _fit(series, ["category"]).select("category", "intercept", "slope", "months")


def forecast_next(series: DataFrame, coefficients: DataFrame | None = None) -> DataFrame:
    """Next-month forecast per category with a one-step backtest score over the last 3 months."""
    coef = coefficients if coefficients is not None else train_forecast(series)
    m_total = F.max("t").over(Window.partitionBy("category")) + 1
    s = series.withColumn("_M", m_total)
    # Every category spans the same zero-filled range, so its own last month gives the target.
    target = series.groupBy("category").agg(
        F.max(F.to_date(F.concat(F.col("month"), F.lit("-01")))).alias("_last"), (F.max("t") + 1).alias("_T")
    )
    fc = coef.join(target, "category").select(
        "category",
        C.month_label(F.add_months("_last", 1)).alias("target_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("_T")).alias("forecast"),
    )
    # Backtest: every row feeds the cut-offs j (last three months, j >= 1) that lie after it.
    cuts = s.select(
        "category",
        "t",
        "tickets",
        F.explode(
            F.filter(
                F.array(F.col("_M") - 3, F.col("_M") - 2, F.col("_M") - 1),
                lambda j: (j >= 1) & (F.col("t") < j),
            )
        ).alias("j"),
    )
    fits = _fit(cuts, ["category", "j"])
    actual = s.select("category", F.col("t").alias("j"), F.col("tickets").alias("actual"))
    bt = fits.join(actual, ["category", "j"]).select(
        "category",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("j")).alias("pred"),
        "actual",
    )
    score = bt.groupBy("category").agg(
        F.sum(F.abs(F.col("pred") - F.col("actual"))).alias("_err"), F.sum("actual").alias("_act")
    ).select(
        "category",
        F.when(
            F.col("_act") > 0, 100.0 * F.greatest(F.lit(0.0), 1.0 - F.col("_err") / F.col("_act"))
        ).alias("confidence_score"),
    )
    return fc.join(score, "category", "left").select(
        "category", F.col("target_month").alias("month"), "forecast", F.col("confidence_score").cast("double")
    )


def forecast_accuracy(series: DataFrame, k: int = 3) -> DataFrame:
    """Per month from the second on: how well the months before it would have predicted it.

    Each category's line is fitted to its earlier months only, as a running aggregate.
    `top_hits` counts categories that are both among the `k` largest forecasts and the
    `k` largest counts.
    """
    earlier = Window.partitionBy("category").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    line = F.regr_intercept("tickets", "t").over(earlier) + F.regr_slope("tickets", "t").over(earlier) * F.col("t")
    first_count = F.avg("tickets").over(earlier)
    known = series.withColumn("predicted", F.greatest(F.lit(0.0), F.when(F.col("t") > 1, line).otherwise(first_count)))

    def place(value) -> Column:
        return F.row_number().over(Window.partitionBy("t").orderBy(value.desc(), F.col("category").asc()))

    placed = known.where(F.col("t") > 0).select(
        "month", "predicted", "tickets",
        ((place(F.round("predicted", 6)) <= k) & (place(F.col("tickets")) <= k)).alias("hit"),
    )
    missed_by = F.sum(F.abs(F.col("predicted") - F.col("tickets")))
    return placed.groupBy("month").agg(
        F.sum("predicted").alias("predicted"),
        F.sum("tickets").alias("actual"),
        (F.greatest(F.lit(0.0), 1.0 - F.try_divide(missed_by, F.sum("tickets"))) * 100.0).alias("_accuracy"),
        F.count_if("hit").cast("int").alias("top_hits"),
    ).select("month", "predicted", "actual", F.when(F.col("actual") > 0, F.col("_accuracy")).alias("accuracy_pct"), "top_hits")


def top_forecasts(forecasts: DataFrame, positive_only: bool = False, k: int = 3) -> DataFrame:
    f = forecasts.where(F.col("forecast") > 0) if positive_only else forecasts
    order = Window.orderBy(F.col("forecast").desc(), F.col("category").asc())
    return (
        f.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "category", "month", "forecast", "confidence_score")
    )


def forecast_history(series: DataFrame, top: DataFrame) -> DataFrame:
    """Monthly actuals plus the forecast point for each top category."""
    cats = F.broadcast(top.select("category", "month", "forecast"))  # at most k rows
    actual = series.join(cats.select("category"), "category", "left_semi").select(
        "category", "month", F.lit("actual").alias("kind"), F.col("tickets").cast("double").alias("value")
    )
    point = cats.select("category", "month", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return actual.unionByName(point)


def forecast_alerts(stored: DataFrame) -> DataFrame:
    """One alert per stored forecast; Critical when the score is absent or above 70."""
    score = F.col("confidence_score")
    return stored.select(
        F.concat(F.lit("ML_"), F.col("rank").cast("string")).alias("alert_id"),
        "category",
        "month",
        F.col("forecast").cast("double"),
        F.when(score.isNull() | (score > 70), "Critical").otherwise("Warning").alias("severity"),
    )
