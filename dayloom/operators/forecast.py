"""Forecasts of concurrent users per app.

Player numbers scatter by a share of their size, so they are modelled as
``ln(1 + ccu)``: an app's level is the weighted mean of its past values, where a
value counts half as much for every half-life that it is older than the app's
newest one.  The half-life is chosen by a back-test on the last week of the
history.  The shortest one practically repeats the last value, so the choice
includes that forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.values import day_date

HALF_LIVES = [0.05, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]
WEEK = 7


def _known(apps: DataFrame) -> DataFrame:
    """App-days with a usable ccu; a negative one counts as unknown."""
    return apps.where(F.col("ccu") >= 0).select(
        "appid", "dt", "ccu", F.unix_date(day_date("dt")).alias("day"), F.log1p("ccu").alias("size")
    )


def _weight(age: Column, half_life: float) -> Column:
    return F.pow(F.lit(2.0), -age / F.lit(half_life))


def best_half_life(history: DataFrame, last_day: str) -> float:
    """The half-life whose levels, taken a week before ``last_day``, came
    closest to the values of that week.

    One window per app gives the levels of all candidates; only their mean
    errors come to the driver.  Without values to compare, a week."""
    week_start = F.unix_date(day_date(F.lit(last_day))) - WEEK
    app = Window.partitionBy("appid")
    known = _known(history).withColumn("past", F.col("day") <= week_start)
    aged = known.withColumn("age", F.max(F.when(F.col("past"), F.col("day"))).over(app) - F.col("day"))

    def error(half_life: float) -> Column:
        weight = F.when(F.col("past"), _weight(F.col("age"), half_life))
        return F.abs(F.sum(weight * F.col("size")).over(app) / F.sum(weight).over(app) - F.col("size"))

    errors = aged.select("past", *[error(h).alias(f"error_{i}") for i, h in enumerate(HALF_LIVES)]).where(~F.col("past"))
    means = errors.agg(*[F.avg(f"error_{i}") for i in range(len(HALF_LIVES))]).first()
    scored = [(round(mean, 9), h) for mean, h in zip(means, HALF_LIVES) if mean is not None]
    return min(scored)[1] if scored else float(WEEK)


def forecast_week(apps: DataFrame, last_day: str) -> DataFrame:
    """``(dt, appid, ccu_forecast, last_ccu)`` for the seven days after
    ``last_day`` and every app with a known ccu up to it.

    ``apps`` are deduplicated app-days; those after ``last_day`` are not read.
    ``last_ccu`` is the app's last known value, to compare with."""
    history = apps.where(F.col("dt") <= last_day)
    half_life = best_half_life(history, last_day)
    aged = _known(history).withColumn("age", F.max("day").over(Window.partitionBy("appid")) - F.col("day"))
    weight = _weight(F.col("age"), half_life)
    levels = aged.groupBy("appid").agg(
        (F.sum(weight * F.col("size")) / F.sum(weight)).alias("level"), F.max_by("ccu", "day").alias("last_ccu")
    )
    return levels.select(
        F.explode(F.sequence(F.lit(1), F.lit(WEEK))).alias("ahead"), "appid", "level", "last_ccu"
    ).select(
        F.date_format(F.date_add(day_date(F.lit(last_day)), F.col("ahead")), "yyyy-MM-dd").alias("dt"),
        "appid",
        F.greatest(F.round(F.expm1("level"), 6), F.lit(0.0)).alias("ccu_forecast"),
        "last_ccu",
    )


def forecast_errors(forecasts: DataFrame, apps: DataFrame) -> DataFrame:
    """One row: over the forecast app-days whose ccu is known by now, their
    number and the mean of ``|ln(1 + forecast) - ln(1 + actual)|``, for the
    forecasts and for repeating the last value."""
    actual = _known(apps).select("dt", "appid", "size")

    def error(column: str) -> Column:
        return F.avg(F.abs(F.log1p(column) - F.col("size")))

    return forecasts.join(actual, ["dt", "appid"]).agg(
        F.count(F.lit(1)).alias("compared"),
        error("ccu_forecast").alias("mean_error"),
        error("last_ccu").alias("last_value_error"),
    )
